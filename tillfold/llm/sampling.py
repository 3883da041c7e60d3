"""Deterministic fold assignment and bounded sampling for classifier training."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillfold.llm.tasks import sanitise_text
from tillfold.operators.ranking import top_k_per_group
from tillfold.sinks.scratch import WorkingTable, materialize


def in_fold(n_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of `doc_id` as a string, modulo `n_folds`, equals `fold`. False for a null id."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds == fold,
        F.lit(False),
    )


def label_counts(docs: DataFrame, label: Column, max_labels: int) -> dict[str, int]:
    """Count rows per non-null label, sorted by label. Raises `ValueError` if there are over `max_labels` labels."""
    counts = (
        docs.filter(label.isNotNull())
        .groupBy(label)
        .count()
        .limit(max_labels + 1)
        .collect()
    )
    if len(counts) > max_labels:
        raise ValueError(
            f"There are more than {max_labels} labels; clean them or raise the limit"
        )
    return dict(sorted(map(tuple, counts)))


def draw(*columns: Column | str) -> Column:
    """Return a sampling key: a hash of `columns` that is uniformly distributed over [0, 2^63)."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 1)


def text_sampling_key() -> Column:
    """Return the sampling key (`draw`) of the sanitised `text` column."""
    return draw(sanitise_text())


def _find_sampling_thresholds(keys: DataFrame, size: int) -> dict[str, int]:
    """Return the largest of the `size` smallest distinct `draw` values per `label`. Assumes few distinct labels.

    Keys are bucketed by bit length so that only the shortest need ranking, at most about twice `size` of them.
    """
    with WorkingTable("draws") as working_table:
        keys = working_table.replace(
            keys.distinct().withColumn("bits", F.length(F.bin("draw")))
        )
        n_shorter = F.sum("count").over(
            Window.partitionBy("label").orderBy("bits")
        ) - F.col("count")
        buckets = (
            keys.groupBy("label", "bits")
            .count()
            .withColumn("shorter", n_shorter)
            .filter(F.col("shorter") < size)
        )
        candidates = keys.join(F.broadcast(buckets), ["label", "bits"], "left_semi")
        return dict(
            top_k_per_group(candidates, ["label"], ["draw"], size)
            .groupBy("label")
            .max("draw")
            .collect()
        )


def bottom_k_sample(df: DataFrame, row_count: int, size: int) -> DataFrame:
    """Return one row for each of the `size` smallest distinct `draw` values in `df`, which has `row_count` rows."""
    if row_count > size:
        thresholds = _find_sampling_thresholds(
            df.select(F.lit("").alias("label"), "draw"), size
        )
        df = df.filter(F.col("draw") <= thresholds.get("", -1))
    return df.dropDuplicates(["draw"]).orderBy("draw").limit(size)


def _lookup_by_label(values: Mapping[str, int]) -> Column:
    return F.map_from_arrays(F.lit(list(values)), F.lit(list(values.values())))[
        F.col("label")
    ]


def sample_texts(
    docs: DataFrame, label: Column, counts: Mapping[str, int], size: int
) -> DataFrame:
    """Sample up to `size` distinct texts per `label`, taking those with the smallest `draw`.

    `counts` is the result of `label_counts`. The sampling key is a hash of the text, so the sample does not depend
    on partitioning and duplicate texts carry no extra weight.
    """
    texts = docs.select(label.alias("label"), sanitise_text().alias("text"))
    texts = texts.filter(F.col("label").isNotNull()).withColumn("draw", draw("text"))
    if max(counts.values(), default=0) > size:
        thresholds = dict.fromkeys(counts, -1) | _find_sampling_thresholds(
            texts.select("label", "draw"), size
        )
        texts = texts.filter(F.col("draw") <= _lookup_by_label(thresholds))
    return materialize(texts.dropDuplicates(["label", "draw"]), "sample")
