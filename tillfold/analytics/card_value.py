"""RFM (recency, frequency, monetary) scoring of loyalty cards, including receipts without discounts."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillfold.domain import MONEY_TOTAL, RECEIPT_KEY
from tillfold.functions.numbers import sum_money, ratio_or_zero
from tillfold.functions.predicates import all_not_null
from tillfold.operators.joins import join_salted
from tillfold.operators.ranking import first_per_group, with_running_totals
from tillfold.sinks.scratch import materialize

NUM_SCORE_BUCKETS = 5


def card_value_scores(scans: DataFrame, lines: DataFrame, as_of: date) -> DataFrame:
    """Compute each card's receipt count, spend, discounts and recency, plus its RFM quintile scores.

    Each receipt is deduplicated to its latest load and attributed to the last card scanned on it. A score of 5
    means that at least 80% of cards rank strictly lower, so tied values get the same score.
    """
    has_receipt_key = all_not_null(*RECEIPT_KEY)
    receipt_loads = lines.filter(has_receipt_key).groupBy(*RECEIPT_KEY, "loaded_at")
    receipt_loads = receipt_loads.agg(
        F.sum("line_amount").alias("spend"), F.sum("line_discount").alias("discount")
    )
    valid_scans = scans.filter(has_receipt_key & all_not_null("card_number")).select(
        *RECEIPT_KEY, "card_number", "scanned_at"
    )
    cards = (
        first_per_group(receipt_loads, RECEIPT_KEY, [F.desc("loaded_at")])
        .join(
            first_per_group(
                valid_scans, RECEIPT_KEY, [F.desc("scanned_at"), F.desc("card_number")]
            ),
            list(RECEIPT_KEY),
        )
        .groupBy("card_number")
        .agg(
            F.count("*").alias("receipts"),
            sum_money("spend").alias("spend"),
            sum_money("discount").alias("discount"),
            ratio_or_zero(sum_money("discount"), sum_money("spend")).alias(
                "discount_share"
            ),
            F.datediff(F.lit(as_of), F.max("oper_day")).alias("recency_days"),
        )
    )
    cards = materialize(cards, "cards")
    return cards.join(_score_cards(cards), "card_number")


def _score_cards(cards: DataFrame) -> DataFrame:
    metrics = {
        "recency_score": -cards.recency_days,
        "frequency_score": cards.receipts,
        "spend_score": cards.spend,
    }
    metric_cols = [
        metric.cast(MONEY_TOTAL).alias(name) for name, metric in metrics.items()
    ]
    unpivoted = cards.unpivot("card_number", metric_cols, "measure", "merit")
    distribution = unpivoted.groupBy("measure", "merit").agg(F.count("*").alias("tied"))
    distribution = with_running_totals(
        distribution, ["measure", "merit"], {"entries": F.col("tied")}
    )
    # Every card has one row per measure, so each measure spans an equal range of the running count.
    distribution = distribution.withColumn(
        "cards", F.expr(f"final_entries DIV {len(metrics)}")
    )
    distribution = distribution.selectExpr(
        "measure",
        "merit",
        f"int(1 + {NUM_SCORE_BUCKETS} * ((entries - tied) % cards) DIV cards) AS score",
    )
    scored = join_salted(unpivoted, distribution, ["measure", "merit"], ["card_number"])
    return scored.groupBy("card_number").pivot("measure", list(metrics)).max("score")
