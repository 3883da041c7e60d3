"""Access to the eight input tables in a data directory."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = (
    "receipt_lines",
    "line_discounts",
    "receipt_feed",
    "discount_feed",
    "promo_dictionary",
    "promo_journal",
    "goods_catalog",
    "receipt_cards",
)


@dataclass(frozen=True)
class Tables:
    """Reader for a directory with one Parquet file or folder, `<name>.parquet`, per input table. See `schemas`."""

    spark: SparkSession
    data_dir: str

    def read(self, name: str) -> DataFrame:
        """Read a table by name."""
        return self.spark.read.parquet(f"{self.data_dir}/{name}.parquet")

    @cached_property
    def lines(self) -> DataFrame:
        """Raw receipt lines."""
        return self.read("receipt_lines")

    @cached_property
    def discounts(self) -> DataFrame:
        """Discounts applied to lines."""
        return self.read("line_discounts")

    @cached_property
    def receipt_files(self) -> DataFrame:
        """Delivered receipt XML files."""
        return self.read("receipt_feed")

    @cached_property
    def discount_files(self) -> DataFrame:
        """Delivered discount XML files."""
        return self.read("discount_feed")

    @cached_property
    def dictionary(self) -> DataFrame:
        """Lookup of promotion, mechanic and product names by goods code and promotion code."""
        return self.read("promo_dictionary")

    @cached_property
    def journal(self) -> DataFrame:
        """The promotion plan."""
        return self.read("promo_journal")

    @cached_property
    def catalog(self) -> DataFrame:
        """The buyers' product catalog."""
        return self.read("goods_catalog")

    @cached_property
    def card_scans(self) -> DataFrame:
        """Loyalty cards scanned on receipts."""
        return self.read("receipt_cards")
