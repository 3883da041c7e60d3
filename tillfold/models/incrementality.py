"""Estimate each promotion's incremental sales and margin, net of displaced demand.

An item's baseline is its sales per chain-wide receipt on baseline days, when it is neither promoted nor in a
post-promotion period. Four effects are measured against that baseline:

- uplift: extra sales of the promoted items while the promotion runs;
- stock-up: the change in their sales, usually a dip, in the post-promotion period;
- cannibalisation: sales lost by unpromoted items in the same department, estimated by regressing their daily
  deviation from baseline on the department's daily uplift;
- basket effect: extra unpromoted spend in other departments on receipts with the promotion's lines, relative to
  unpromoted lines from the same department.

Promotions that overlap on an item-day or a receipt split its effect equally. The estimates are observational,
not experimental. None is clipped; the two noisy ones are reported with standard errors.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillfold.domain import LINE_KEY, MONEY_TOTAL, RECEIPT_KEY, TILL_CODES
from tillfold.functions.numbers import (
    count_distinct_keys,
    coalesce_zero,
    ratio,
    ratio_or_null,
    sum_if,
)
from tillfold.functions.predicates import all_not_null
from tillfold.operators.joins import join_null_safe
from tillfold.plans.schedule import (
    has_valid_period,
    journal_periods,
    expand_to_trading_days,
    planned_items,
    trading_days,
)
from tillfold.report.enrichment import align_discounts
from tillfold.sinks.scratch import materialize

_ITEM_DAY_KEYS = ("goods_code", "oper_day")
_EFFECT_COLUMNS = (
    "uplift_sales",
    "stock_up_sales",
    "cannibalised_sales",
    "basket_sales",
)


def net_incremental_effect(
    lines: DataFrame, discounts: DataFrame, journal: DataFrame, days_after: int = 7
) -> DataFrame:
    """Return the four sales effects, their sum `net_sales`, and `net_margin` for each journal with discounts.

    `cannibalised_error` and `basket_error` are standard errors; an effect within about two of them may be noise.
    `items` counts the items in the estimate. Their margin uses the plan's purchase costs; other goods, and items
    without such costs, use the plan's mean margin rate. `status` is the first of these that applies:

    - "not_running": its period has no trading day, so its discounts fall outside it; only the basket effect is known;
    - "no_baseline": only the basket effect is known, as none of its items sold in a department with baseline days;
    - "observed_period": the plan has no period, so it is inferred from the first and last discount dates;
    - "department_baseline": at least one item has no baseline days and falls back to its department's mean;
    - "estimated".
    """
    lines = lines.filter(all_not_null(*_ITEM_DAY_KEYS))
    promo_discounts = align_discounts(discounts).filter(
        ~F.col("promo_code").isin(*TILL_CODES)
    )
    promo_discounts = promo_discounts.select(
        *LINE_KEY, F.col("promo_code").alias("journal_id")
    )
    has_trading_day = F.exists(
        "calendar", lambda day: day.between(F.col("first_day"), F.col("last_day"))
    )
    periods = (
        _resolve_promo_periods(journal, promo_discounts)
        .withColumn("calendar", trading_days(lines))
        .withColumn("ran", has_trading_day)
    )
    periods = materialize(periods.drop("calendar"), "periods")
    plan = join_null_safe(
        planned_items(journal), periods.drop("observed", "ran"), ["journal_id"]
    )
    plan_days = (
        expand_to_trading_days(plan, lines, days_after=days_after)
        .withColumnRenamed("item_id", "goods_code")
        .withColumn("running", F.col("oper_day") <= F.col("last_day"))
    )
    plan_days = materialize(
        plan_days.withColumn("margin_rate", _mean_margin_rate(journal)), "plan-days"
    )
    item_days = materialize(_compare_to_baseline(lines, plan_days), "item-days")

    effects = join_null_safe(
        periods, _item_effects(plan_days, item_days), ["journal_id"], "left"
    )
    effects = join_null_safe(
        effects, _basket_effects(lines, promo_discounts), ["journal_id"], "left"
    ).fillna({"basket_sales": 0})
    cross_item_sales = F.col("cannibalised_sales") + F.col("basket_sales")
    amounts = {
        **{name: F.col(name) for name in _EFFECT_COLUMNS},
        "net_sales": F.col("uplift_sales") + F.col("stock_up_sales") + cross_item_sales,
        "net_margin": F.col("own_margin") + F.col("margin_rate") * cross_item_sales,
        **{name: F.col(name) for name in ("cannibalised_error", "basket_error")},
    }
    status = (
        F.when(F.isnull("items") & ~F.col("ran"), "not_running")
        .when(F.isnull("items"), "no_baseline")
        .when(F.col("observed"), "observed_period")
        .when(F.col("borrowed"), "department_baseline")
        .otherwise("estimated")
    )
    money_cols = [
        amount.try_cast(MONEY_TOTAL).alias(name) for name, amount in amounts.items()
    ]
    return effects.select(
        "journal_id",
        coalesce_zero("items").alias("items"),
        *money_cols,
        status.alias("status"),
    )


def _resolve_promo_periods(journal: DataFrame, promo_discounts: DataFrame) -> DataFrame:
    """Return the planned period of each journal with discounts, falling back to the `observed` period."""
    observed_periods = promo_discounts.groupBy("journal_id").agg(
        F.min("oper_day").alias("first_seen"), F.max("oper_day").alias("last_seen")
    )
    use_observed = ~has_valid_period().eqNullSafe(True)
    bounds = [
        F.when(use_observed, F.col(f"{bound}_seen")).otherwise(F.col(f"{bound}_day"))
        for bound in ("first", "last")
    ]
    periods = join_null_safe(
        journal_periods(journal), observed_periods, ["journal_id"]
    ).select("journal_id", *bounds, use_observed)
    return periods.toDF("journal_id", "first_day", "last_day", "observed")


def _mean_margin_rate(journal: DataFrame) -> Column:
    priced_items = (
        journal.select("item_id", "last_cost", "previous_price").dropna().distinct()
    )
    return priced_items.agg(
        coalesce_zero(1 - ratio_or_null(F.sum("last_cost"), F.sum("previous_price")))
    ).scalar()


def _compare_to_baseline(lines: DataFrame, plan_days: DataFrame) -> DataFrame:
    """Compute `extra_sales` and `base_units` per trading day for each item that has a baseline.

    `running` is true during a promotion, false in the post-promotion period and null on baseline days. `journals`
    counts the overlapping promotions. `borrowed` flags items without baseline days, which use the department baseline.
    """
    daily_sales = lines.groupBy(*_ITEM_DAY_KEYS).agg(
        F.sum("line_amount").alias("sales"), F.sum("line_qty").alias("units")
    )
    promo_phases = plan_days.groupBy(*_ITEM_DAY_KEYS).agg(
        F.bool_or("running").alias("running"),
        F.when(F.bool_or("running"), F.count_if("running"))
        .otherwise(F.count("*"))
        .alias("journals"),
    )
    traffic = lines.groupBy("oper_day").agg(
        count_distinct_keys(*RECEIPT_KEY).alias("receipts")
    )
    item_days = (
        lines.groupBy("goods_code")
        .agg(F.mode("depart_number", deterministic=True).alias("department"))
        .withColumn(
            "calendar",
            traffic.agg(F.collect_list(F.struct("oper_day", "receipts"))).scalar(),
        )
        .select("goods_code", "department", F.inline("calendar"))
    )
    item_days = join_null_safe(
        join_null_safe(item_days, daily_sales, _ITEM_DAY_KEYS, "left"),
        promo_phases,
        _ITEM_DAY_KEYS,
        "left",
    )
    item_days = materialize(item_days, "article-days")

    def compute_baseline_rates(key: str, output_col: str) -> DataFrame:
        rates = [
            ratio(F.sum(coalesce_zero(measure)), F.sum("receipts")).alias(measure)
            for measure in ("sales", "units")
        ]
        return (
            item_days.filter(F.isnull("running"))
            .groupBy(key)
            .agg(F.struct(*rates).alias(output_col))
        )

    items = item_days.select("goods_code", "department").distinct()
    items = join_null_safe(
        items, compute_baseline_rates("department", "usual"), ["department"]
    )
    items = join_null_safe(
        items, compute_baseline_rates("goods_code", "own"), ["goods_code"], "left"
    ).drop("department")
    baseline_rate = F.coalesce("own", "usual")
    return join_null_safe(item_days, items, ["goods_code"]).select(
        *item_days.columns,
        (coalesce_zero("sales") - F.col("receipts") * baseline_rate["sales"]).alias(
            "extra_sales"
        ),
        (F.col("receipts") * baseline_rate["units"]).alias("base_units"),
        F.isnull("own").alias("borrowed"),
    )


def _cannibalisation_rates(item_days: DataFrame) -> DataFrame:
    """Estimate each department's change in unpromoted sales per unit of uplift, with its standard error."""
    department_days = item_days.groupBy("department", "oper_day").agg(
        F.round(sum_if("running", "extra_sales"), 2).alias("promoted"),
        sum_if(F.col("running").isNull(), "extra_sales").alias("quiet"),
    )
    regression_cols = ("quiet", "promoted")
    slope = F.regr_slope(*regression_cols)
    residual_ss = F.abs(
        F.regr_syy(*regression_cols) - slope * F.regr_sxy(*regression_cols)
    )
    std_error = F.sqrt(
        ratio_or_null(residual_ss, (F.count("*") - 2) * F.regr_sxx(*regression_cols))
    )
    return department_days.groupBy("department").agg(
        coalesce_zero(slope).alias("rate"), std_error.alias("rate_error")
    )


def _item_effects(plan_days: DataFrame, item_days: DataFrame) -> DataFrame:
    """Compute each journal's uplift, stock-up, cannibalisation and margin from its share of its items' extra sales."""
    is_running = F.col("running")
    attributed_sales = F.col("extra_sales") / F.col("journals")
    unit_cost = F.when(is_running, F.coalesce("promo_cost", "last_cost")).otherwise(
        F.col("last_cost")
    )
    attributed_cost = (
        coalesce_zero("units") * unit_cost - F.col("base_units") * F.col("last_cost")
    ) / F.col("journals")
    by_department = (
        join_null_safe(plan_days, item_days, (*_ITEM_DAY_KEYS, "running"))
        .groupBy("journal_id", "margin_rate", "department")
        .agg(
            F.count_distinct("goods_code").alias("items"),
            sum_if(is_running, attributed_sales).alias("uplift_sales"),
            sum_if(~is_running, attributed_sales).alias("stock_up_sales"),
            F.sum(
                F.coalesce(
                    attributed_sales - attributed_cost,
                    attributed_sales * F.col("margin_rate"),
                )
            ).alias("own_margin"),
            F.bool_or("borrowed").alias("borrowed"),
        )
    )
    return (
        join_null_safe(by_department, _cannibalisation_rates(item_days), ["department"])
        .groupBy("journal_id", "margin_rate")
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("items", "uplift_sales", "stock_up_sales", "own_margin")
            ],
            F.sum(F.col("uplift_sales") * F.col("rate")).alias("cannibalised_sales"),
            _combined_standard_error(F.col("uplift_sales") * F.col("rate_error")).alias(
                "cannibalised_error"
            ),
            F.bool_or("borrowed").alias("borrowed"),
        )
    )


def _combined_standard_error(std_error: Column) -> Column:
    """Aggregate the standard errors of independent estimates into the standard error of their sum."""
    return F.sqrt(F.sum(std_error**2))


def _basket_effects(lines: DataFrame, promo_discounts: DataFrame) -> DataFrame:
    """Estimate each journal's extra unpromoted spend in other departments, over its share of receipts."""
    spend_stats = materialize(
        _cross_department_spend(lines, promo_discounts), "companions"
    )
    is_unpromoted = F.col("journal_id").isNull()
    baseline = spend_stats.filter(is_unpromoted).select(
        "depart_number", F.struct("mean", "spread", "lines").alias("usual")
    )
    mean_diff = F.col("mean") - F.col("usual.mean")
    std_error = F.col("usual.spread") * F.sqrt(
        1 / F.col("receipts") + 1 / F.col("usual.lines")
    )
    return (
        join_null_safe(spend_stats.filter(~is_unpromoted), baseline, ["depart_number"])
        .groupBy("journal_id")
        .agg(
            F.sum(mean_diff * F.col("receipts")).alias("basket_sales"),
            _combined_standard_error(std_error * F.col("receipts")).alias(
                "basket_error"
            ),
        )
    )


def _cross_department_spend(lines: DataFrame, promo_discounts: DataFrame) -> DataFrame:
    """Summarise same-receipt unpromoted spend in other departments, per department and journal (null if unpromoted).

    Means are taken over lines, so large baskets have the same weight with and without a promotion. Lines and
    discounts are shuffled once, by receipt, and all window functions reuse that partitioning.
    """
    department_keys = (*RECEIPT_KEY, "depart_number")
    combined = lines.select(*LINE_KEY, "depart_number", "line_amount").unionByName(
        promo_discounts, allowMissingColumns=True
    )
    journal_ids = F.collect_set("journal_id").over(Window.partitionBy(*LINE_KEY[::-1]))
    tagged_lines = (
        combined.repartition(*RECEIPT_KEY)
        .withColumn("journals", journal_ids)
        .filter(F.isnull("journal_id"))
    )
    tagged_lines = tagged_lines.select(
        *department_keys, "line_amount", F.explode_outer("journals").alias("journal_id")
    )
    receipt_window = Window.partitionBy(*RECEIPT_KEY)
    department_window = Window.partitionBy(*department_keys)
    unpromoted_spend = F.sum(F.when(F.isnull("journal_id"), F.col("line_amount")))
    receipt_spend, department_spend = (
        coalesce_zero(unpromoted_spend.over(window)).cast("double")
        for window in (receipt_window, department_window)
    )
    other_department_spend = F.col("elsewhere")
    return (
        tagged_lines.withColumns(
            {
                "elsewhere": receipt_spend - department_spend,
                "uses": F.count("journal_id").over(receipt_window),
            }
        )
        .groupBy("depart_number", "journal_id")
        .agg(
            F.avg(other_department_spend).alias("mean"),
            F.stddev_pop(other_department_spend).alias("spread"),
            F.count("*").alias("lines"),
            F.sum(ratio(F.lit(1), "uses")).alias("receipts"),
        )
    )
