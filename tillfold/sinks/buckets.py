"""Bucketed tables, which can be joined to each other without a shuffle."""

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession

from tillfold.sinks.commits import CommitLog
from tillfold.sinks.files import Location


class BucketedTable:
    """A Parquet table in `<folder>/rows`, partitioned by day and bucketed and sorted by one column.

    Spark reads bucketing metadata only from its catalog. The layout is therefore stored next to the data, and each
    session registers it as an external table, so no persistent metastore is required.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self._rows = Location(spark, folder) / "rows"
        self._layouts = CommitLog(Location(spark, folder) / "layout")

    def create(
        self, template: DataFrame, day_col: str, bucket_col: str, num_buckets: int
    ) -> None:
        """Create the table with the schema of `template` and the given layout, unless it already exists."""
        if not self._layouts.last():
            self._rows.make_folder()
            self._layouts.add(
                1,
                columns=template.schema.toNullable().toDDL(),
                day_col=day_col,
                key=bucket_col,
                buckets=num_buckets,
            )

    def put(self, rows: DataFrame) -> None:
        """Overwrite the day partitions in `rows`, with one file per day and bucket. Rerun if interrupted."""
        table_name, layout = self._registered()
        repartitioned = rows.select(*self.spark.table(table_name).columns).repartition(
            layout["buckets"], layout["key"]
        )
        repartitioned.write.insertInto(table_name, overwrite=True)

    def read(self) -> DataFrame:
        """Read all rows, including partitions added by other sessions. The day column comes last."""
        table_name, _ = self._registered()
        self.spark.catalog.recoverPartitions(table_name)
        return self.spark.table(table_name)

    def _registered(self) -> tuple[str, dict]:
        if not self._layouts.last():
            raise FileNotFoundError(f"Nothing has been stored in {self._rows.path}")
        layout = self._layouts.read(1)
        uri = self._rows.address()
        table_name = f"tillfold_{sha256(f'{uri}{layout}'.encode()).hexdigest()[:24]}"
        escaped_uri = uri.replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(f"""
            CREATE TABLE IF NOT EXISTS {table_name} ({layout["columns"]})
            USING parquet OPTIONS (partitionOverwriteMode 'dynamic')
            PARTITIONED BY ({layout["day_col"]})
            CLUSTERED BY ({layout["key"]}) SORTED BY ({layout["key"]}) INTO {layout["buckets"]:d} BUCKETS
            LOCATION '{escaped_uri}'
            """)
        return table_name, layout
