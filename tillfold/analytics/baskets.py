"""Market basket analysis. A basket is the set of distinct items sold on one receipt."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillfold.domain import RECEIPT_KEY
from tillfold.functions.numbers import ratio
from tillfold.operators.graph import page_rank
from tillfold.operators.itemsets import Baskets
from tillfold.operators.joins import join_null_safe


def _get_basket_items(lines: DataFrame) -> DataFrame:
    sale_lines = lines.filter("goods_code IS NOT NULL AND line_qty > 0")
    return sale_lines.select(
        F.struct(*RECEIPT_KEY).alias("basket"), F.col("goods_code").alias("item")
    )


def basket_pair_affinity(lines: DataFrame, min_baskets: int = 5) -> DataFrame:
    """Find bundle candidates: item pairs that co-occur in at least `min_baskets` baskets, with confidence and lift."""
    items = _get_basket_items(lines)
    baskets = Baskets.of(items, min_baskets)
    pairs = baskets.frequent_pairs().toDF("goods_a", "goods_b", "together")
    supports = baskets.item_supports()
    for side in ("a", "b"):
        pairs = join_null_safe(
            pairs, supports.toDF(f"goods_{side}", f"baskets_{side}"), [f"goods_{side}"]
        )
    basket_count = items.agg(F.count_distinct("basket").cast("double")).scalar()
    return pairs.withColumns(
        {
            "confidence_ab": ratio("together", "baskets_a"),
            "confidence_ba": ratio("together", "baskets_b"),
            "lift": F.col("together")
            * basket_count
            / (F.col("baskets_a").cast("double") * F.col("baskets_b")),
        }
    )


def frequent_baskets(
    lines: DataFrame, min_baskets: int = 20, max_size: int = 4
) -> DataFrame:
    """Find itemsets of size 2 to `max_size` with support of at least `min_baskets`, for multi-item offers."""
    itemsets = Baskets.of(_get_basket_items(lines), min_baskets).frequent_sets(max_size)
    goods_codes = F.array_join(F.col("items").cast("array<string>"), ",")
    return itemsets.select(
        goods_codes.alias("goods"), F.size("items").alias("set_size"), "baskets"
    )


def goods_basket_rank(
    lines: DataFrame, min_baskets: int = 2, iterations: int = 20
) -> DataFrame:
    """Score item centrality with PageRank on the co-purchase graph, weighting edges by shared basket count."""
    items = _get_basket_items(lines)
    # Pruning items that were sold only once is not worth the extra shuffle.
    edges = Baskets.of(items, min_baskets, prune=min_baskets > 2).frequent_pairs()
    return page_rank(
        items.select("item").distinct(), edges, iterations
    ).withColumnRenamed("node", "goods_code")
