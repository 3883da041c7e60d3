"""Audits of the manually maintained promotion dictionary."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillfold.domain import DICTIONARY_KEY, DICTIONARY_NAME_COLUMNS
from tillfold.functions.numbers import count_distinct_keys, sum_money, coalesce_zero
from tillfold.functions.text import plain_form
from tillfold.operators.joins import join_null_safe
from tillfold.operators.similarity import find_one_edit_pairs
from tillfold.sinks.scratch import materialize


def dictionary_coverage(discounts: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Return used (goods code, promo code) keys without exactly one dictionary entry, with discount totals.

    A missing entry makes the report treat a line as non-promotional. Duplicate or conflicting entries cause
    join fan-out, so the line is counted more than once.
    """
    key_usage = (
        discounts.filter(F.col("promo_code").isNotNull())
        .groupBy(*DICTIONARY_KEY)
        .agg(
            F.count("*").alias("discount_rows"),
            sum_money("discount_amount").alias("discount"),
        )
    )
    entry_counts = dictionary.groupBy(*DICTIONARY_KEY).agg(
        F.count("*").alias("entries"),
        count_distinct_keys(*DICTIONARY_NAME_COLUMNS).alias("versions"),
    )
    known_codes = (
        dictionary.select("promo_code").distinct().withColumn("known", F.lit(True))
    )
    invalid_keys = join_null_safe(
        key_usage, entry_counts, DICTIONARY_KEY, "left"
    ).filter(coalesce_zero("entries") != 1)
    status = F.when(F.col("versions") == 1, "repeated").when(
        F.col("versions") > 1, "conflicting"
    )
    return join_null_safe(invalid_keys, known_codes, ["promo_code"], "left").select(
        *DICTIONARY_KEY,
        coalesce_zero("entries").alias("entries"),
        status.otherwise("missing").alias("status"),
        F.col("known").isNotNull().alias("code_known"),
        "discount_rows",
        "discount",
    )


def product_name_near_duplicates(dictionary: DataFrame) -> DataFrame:
    """Return pairs of near-duplicate product names, which split one product across several summary rows.

    `distance` is the edit distance (0 or 1) after normalizing case, whitespace and Unicode form.
    """
    names = dictionary.select(F.col("product_name").alias("name")).dropna().distinct()
    names = materialize(names.withColumn("text", plain_form("name")), "names").filter(
        F.col("text") != ""
    )
    normalized_names = names.select("text").distinct()
    normalized_pairs = (
        find_one_edit_pairs(normalized_names)
        .withColumn("distance", F.lit(1))
        .union(normalized_names.select("text", "text", F.lit(0)))
    )
    name_pairs = normalized_pairs.join(names.toDF("one", "text_a"), "text_a").join(
        names.toDF("other", "text_b"), "text_b"
    )
    return name_pairs.filter("distance = 1 OR one < other").select(
        F.least("one", "other").alias("name_a"),
        F.greatest("one", "other").alias("name_b"),
        "distance",
    )
