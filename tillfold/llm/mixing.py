"""Mix sources to target weights by weighted sampling without replacement (Efraimidis and Spirakis, 2006).

Each source is first repeated for as many full epochs as fit its target. For the remaining fraction, each document
gets an exponential random key divided by its quality weight. Documents are selected in key order until their sizes
add up to the remainder, so each draw picks a document with probability proportional to its quality.

Only built-in Spark functions are used. The texts are scanned once; all later steps use only ids, sizes and keys.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillfold.functions import ColumnOrName
from tillfold.functions.numbers import coalesce_zero
from tillfold.llm.tasks import sanitise_text
from tillfold.operators.joins import join_null_safe
from tillfold.operators.partitioning import spread
from tillfold.operators.ranking import first_per_group, with_running_totals
from tillfold.sinks.scratch import materialize

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_QUALITY_RANGE = 1e-100, 1e100
_RANDOM_BITS = 52


def _words(text: ColumnOrName) -> Column:
    return F.regexp_extract_all(sanitise_text(text), F.lit(_WORD_PATTERN), 0)


def word_count(text: ColumnOrName = "text") -> Column:
    """Count the words separated by ASCII whitespace. A null text counts as 0."""
    return F.array_size(_words(text))


def lexical_diversity(text: ColumnOrName = "text") -> Column:
    """Compute Herdan's C, a nearly length-independent quality weight: near 1 for prose, lower for repetitive text."""
    return F.log(F.array_size(F.array_distinct(_words(text))) + 2) / F.log(
        word_count(text) + 2
    )


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` from `cycle`, round-robin over the sources in code point order, nulls last."""
    sources = with_running_totals(
        docs.select("source").distinct(), [F.asc_nulls_last("source")], {"no": F.lit(1)}
    )
    weight = F.get(
        F.lit([float(value) for value in cycle]),
        ((F.col("no") - 1) % len(cycle)).cast("int"),
    )
    return sources.select("source", weight.alias("weight"))


def compute_source_targets(
    sizes: DataFrame, weights: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Add a `target` to each `source` and `source_size`: its share of the budget by `weight`, up to a cap.

    The cap is `max_epochs` times the size, and any excess is redistributed to the other sources. This is
    water-filling: all sources are filled to one level, in words per unit of weight. With the sources sorted in
    saturation order, capping each prefix gives a candidate level, and the highest candidate is the solution.
    """
    is_valid = (F.col("weight") > 0) & (F.col("weight") < math.inf)
    weights = weights.select("source", F.col("weight").cast("double")).filter(is_valid)
    sources = join_null_safe(
        sizes,
        weights.groupBy("source").agg(F.max("weight").alias("weight")),
        ["source"],
        "left",
    )
    sources = materialize(
        sources.withColumn("cap", F.col("source_size") * max_epochs), "sources"
    )
    reverse_saturation_order = [
        (F.col("cap") / F.col("weight")).desc(),
        F.col("source"),
    ]
    uncapped_totals = {"open_cap": F.col("cap"), "open_weight": F.col("weight")}
    cumulative = with_running_totals(
        sources.filter(is_valid), reverse_saturation_order, uncapped_totals
    )
    candidate_level = (
        F.lit(float(budget)) - F.col("final_open_cap") + F.col("open_cap")
    ) / F.col("open_weight")
    level = cumulative.agg(F.max(candidate_level)).first()[0] or 0.0
    target = F.least(F.col("cap").cast("double"), coalesce_zero("weight") * level)
    return sources.select("source", "source_size", target.alias("target"))


def _document_hash(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), "doc_id", sanitise_text())


def _log_sampling_key(doc_hash: Column, quality: Column) -> Column:
    """Return the log of an exponential variate divided by the quality weight. The log preserves the key order."""
    uniform = (
        F.shiftrightunsigned(doc_hash, 64 - _RANDOM_BITS) + 0.5
    ) / 2.0**_RANDOM_BITS
    min_quality, max_quality = map(F.lit, _QUALITY_RANGE)
    weight = F.least(
        F.greatest(F.nanvl(quality.cast("double"), min_quality), min_quality),
        max_quality,
    )
    return F.log(-F.log(uniform)) - F.log(weight)


def _exclusive_running_sum(
    column: str, partition_by: Sequence[str], order_by: Sequence[str]
) -> Column:
    window = (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce_zero(F.sum(column).over(window))


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    size: Column | None = None,
    quality: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute the copies of each row of `docs` so that sources split `budget_share` of the total size by `weights`.

    `weights` has `source` and `weight` columns; see `compute_source_targets`. `size` and `quality` are expressions
    over `docs`, defaulting to `word_count` and `lexical_diversity`. The result has one row per input row: `doc_id`,
    `source`, `draw`, `size`, `source_size`, `target`, the number of `copies` and their total size `taken`.
    Documents are never split, so a source misses its target by at most half a document. The mix is deterministic
    for a given seed, regardless of input partitioning.

    A null source is treated like any other. A source without a positive, finite weight is not sampled, and duplicate
    weights resolve to the maximum. Null and negative sizes, and null and blank texts, have size 0. Documents with a
    null, NaN or non-positive quality are sampled last. Null and duplicate ids are included, and identical rows may
    differ by one copy. Each task holds the words of only one text at a time. Other columns are ignored, and empty
    input returns no rows.
    """
    size = word_count() if size is None else size
    quality = lexical_diversity() if quality is None else quality
    keyed = spread(docs).select(
        "doc_id",
        "source",
        _document_hash(seed).alias("draw"),
        F.greatest(size.cast("long"), F.lit(0)).alias("size"),
        _log_sampling_key(_document_hash(seed), quality).alias("key"),
    )
    keyed = materialize(keyed, "mix-keys")
    num_rows, total_size = keyed.agg(F.count("*"), coalesce_zero(F.sum("size"))).first()
    source_sizes = keyed.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = compute_source_targets(
        source_sizes, weights, budget_share * total_size, max_epochs
    )

    # Sort and sum each source in narrow key bands to avoid skew. For any quality distribution, rows per band and
    # bands per source are both O(sqrt(num_rows)), so a hot source does not produce an oversized task.
    keyed = keyed.withColumn("band", F.floor(F.col("key") * (math.sqrt(num_rows) / 8)))
    bands = keyed.groupBy("source", "band").agg(F.sum("size").alias("band_size"))
    bands = bands.withColumn(
        "before_band", _exclusive_running_sum("band_size", ["source"], ["band"])
    )
    keyed = keyed.withColumn(
        "before",
        _exclusive_running_sum("size", ["source", "band"], ["key", "draw", "size"]),
    )
    keyed = join_null_safe(
        keyed, join_null_safe(bands, targets, ["source"]), ["source", "band"]
    )

    full_epochs = coalesce_zero(F.floor(F.try_divide("target", "source_size")))
    remainder = F.col("target") - full_epochs * F.col("source_size")
    is_sampled = F.col("before_band") + F.col("before") + F.col("size") / 2 < remainder
    mix = keyed.withColumn("copies", (full_epochs + is_sampled.cast("int")).cast("int"))
    output_columns = (
        "doc_id",
        "source",
        "draw",
        "size",
        "source_size",
        "target",
        "copies",
    )
    return mix.select(*output_columns, (F.col("copies") * F.col("size")).alias("taken"))


def build_mixed_corpus(docs: DataFrame, mix: DataFrame, seed: int = 0) -> DataFrame:
    """Build the corpus `mix_sources` sampled with the same seed: a 0-based `epoch` and the full row as `document`.

    Rows with the same id, source and text are deduplicated, and epochs are numbered across their combined copies.
    """
    join_keys = ["doc_id", "source", "draw"]
    copies = (
        mix.filter(F.col("copies") > 0)
        .groupBy(*join_keys)
        .agg(F.sum("copies").alias("copies"))
    )
    keyed = docs.select(
        "doc_id",
        "source",
        _document_hash(seed).alias("draw"),
        F.struct("*").alias("document"),
    )
    keyed = join_null_safe(
        first_per_group(keyed, join_keys, [F.lit(0)]), copies, join_keys
    )
    return keyed.select(
        F.explode(F.sequence(F.lit(0), F.col("copies") - 1)).alias("epoch"), "document"
    )
