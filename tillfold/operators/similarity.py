"""Find strings at edit distance one without an all-pairs comparison."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillfold.sinks.scratch import materialize


def find_one_edit_pairs(texts: DataFrame) -> DataFrame:
    """Return each distinct pair (`text_a`, `text_b`) that differs by one inserted, deleted or substituted code point.

    `texts` must be a single column of distinct, non-empty strings. In a matching pair, either deleting one code
    point from the longer string gives the shorter, or deleting the same position from both gives the same string.
    Joining on hashes of these deletion variants produces only true matches, regardless of shared prefixes; a final
    Levenshtein check removes hash collisions.
    """
    texts = materialize(
        texts.toDF("text").withColumn("id", F.monotonically_increasing_id()), "texts"
    )
    positions = texts.withColumn(
        "place", F.explode(F.sequence(F.lit(1), F.length("text")))
    )
    deletion_hash = F.xxhash64(F.overlay("text", F.lit(""), "place", F.lit(1)))
    # The planner estimates exploded rows at the size of their source table and would broadcast them without the hint.
    deletions = positions.select(
        F.col("id").alias("id_a"), "place", deletion_hash.alias("remainder")
    ).hint("merge")
    text_hashes = texts.select(
        F.col("id").alias("id_b"), F.xxhash64("text").alias("remainder")
    )

    substitution_pairs = deletions.join(
        deletions.withColumnRenamed("id_a", "id_b"), ["remainder", "place"]
    )
    deletion_pairs = deletions.join(text_hashes, "remainder")
    pairs = (
        substitution_pairs.filter("id_a < id_b")
        .select("id_a", "id_b")
        .union(deletion_pairs.select("id_a", "id_b"))
    )
    return (
        pairs.distinct()
        .join(texts.toDF("text_a", "id_a"), "id_a")
        .join(texts.toDF("text_b", "id_b"), "id_b")
        .filter(F.levenshtein("text_a", "text_b", 1) == 1)
        .select("text_a", "text_b")
    )
