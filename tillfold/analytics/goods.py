"""Product analytics derived from receipt lines: price history, ABC classification and identity resolution."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillfold.functions.numbers import sum_money, coalesce_zero, ratio
from tillfold.functions.predicates import all_not_null
from tillfold.operators.graph import connected_components
from tillfold.operators.joins import join_null_safe
from tillfold.operators.ranking import with_running_totals
from tillfold.sinks.scratch import materialize


def shelf_price_history(lines: DataFrame) -> DataFrame:
    """Build an SCD Type 2 shelf price history per shop and item; the current period has a null `valid_to`.

    The daily price is the mode, with ties broken by the higher price. Days without sales do not end a period.
    """
    shop_item_key = ("shop", "goods_code")
    daily_prices = (
        lines.filter(
            all_not_null(*shop_item_key, "oper_day")
            & (F.col("line_qty") > 0)
            & (F.col("unit_price") > 0)
        )
        .groupBy(*shop_item_key, "oper_day", "unit_price")
        .count()
        .groupBy(*shop_item_key, "oper_day")
        .agg(
            F.max_by("unit_price", F.struct("count", "unit_price")).alias("unit_price")
        )
    )
    day_window = Window.partitionBy(*shop_item_key).orderBy("oper_day")
    period_days = daily_prices.withColumn(
        "price_before", F.lag("unit_price").over(day_window)
    ).withColumn(
        "period_no",
        F.count_if(F.col("price_before") != F.col("unit_price")).over(day_window),
    )
    periods = period_days.groupBy(*shop_item_key, "period_no", "unit_price").agg(
        F.min("oper_day").alias("valid_from"),
        F.count("*").cast("int").alias("days_seen"),
    )
    period_window = Window.partitionBy(*shop_item_key).orderBy("valid_from")
    return periods.select(
        *shop_item_key,
        "valid_from",
        F.date_sub(F.lead("valid_from").over(period_window), 1).alias("valid_to"),
        "unit_price",
        F.lag("unit_price").over(period_window).alias("price_before"),
        "days_seen",
    )


def goods_abc_classes(
    lines: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank items by sales: class A until the cumulative share reaches `a_percent`, B until `b_percent`, then C."""
    item_sales = (
        lines.filter(F.col("goods_code").isNotNull())
        .groupBy("goods_code")
        .agg(
            sum_money("line_amount").alias("sales"),
            sum_money("line_discount").alias("discount"),
        )
        .filter(F.col("sales") > 0)
    )
    running_total_cols = {"rank": F.lit(1), "sales_so_far": F.col("sales")}
    ranked = with_running_totals(
        item_sales, [F.desc("sales"), "goods_code"], running_total_cols
    )
    total = F.col("final_sales_so_far")
    preceding_sales_x100 = (F.col("sales_so_far") - F.col("sales")) * 100
    abc_class = (
        F.when(preceding_sales_x100 < total * a_percent, "A")
        .when(preceding_sales_x100 < total * b_percent, "B")
        .otherwise("C")
    )
    return ranked.select(
        "goods_code",
        "rank",
        "sales",
        "discount",
        ratio("sales_so_far", total).alias("cumulative_share"),
        abc_class.alias("abc_class"),
        ratio("discount", "sales").alias("discount_share"),
    )


def product_identity_groups(lines: DataFrame) -> DataFrame:
    """Group goods codes into products by connected components of shared barcodes; `group_id` is the minimum code."""
    item_barcodes = (
        lines.filter(F.col("goods_code").isNotNull())
        .select("goods_code", "bar_code")
        .distinct()
    )
    item_barcodes = materialize(item_barcodes, "barcodes")
    valid_barcodes = item_barcodes.filter(F.col("bar_code") != "")
    # Linking each code to the minimum code for its barcode yields the same components as linking all pairs.
    min_codes = valid_barcodes.groupBy("bar_code").agg(
        F.min("goods_code").alias("least_code")
    )
    edges = join_null_safe(valid_barcodes, min_codes, ["bar_code"]).select(
        "goods_code", "least_code"
    )
    code_mapping = connected_components(edges).toDF("goods_code", "group_id")
    mapped_code_counts = code_mapping.groupBy("group_id").count()

    items = join_null_safe(
        item_barcodes.select("goods_code").distinct(),
        code_mapping,
        ["goods_code"],
        "left",
    )
    items = items.withColumn("group_id", F.coalesce("group_id", "goods_code"))
    return join_null_safe(items, mapped_code_counts, ["group_id"], "left").select(
        "goods_code", "group_id", (coalesce_zero("count") + 1).alias("group_size")
    )
