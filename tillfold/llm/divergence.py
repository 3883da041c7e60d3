"""Measure how term distributions diverge between the sources of a language, and which terms contribute most.

A source's profile assigns a smoothed probability (`share`) to each frequent term of its language. Probabilities are
integer billionths, so every sum is exact. Profiles are sparse: only the terms that occur in a source are stored, and
all other terms have the same default probability.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillfold.llm.iceberg import count_terms, find_frequent_terms
from tillfold.llm.tasks import sanitise_text
from tillfold.operators.joins import join_lookup
from tillfold.operators.partitioning import num_shuffle_partitions
from tillfold.operators.ranking import top_k_per_group
from tillfold.sinks.scratch import materialize

SCALE = 10**9

_GROUP_KEYS = ("lang", "source")
_BLOCK_KEYS = ("lang", "bucket", "low", "high")
_MIN_BUCKET_TERMS = 32
_DISTANCE_SCHEMA = "lang string, source string, other_source string, distance long"


def _scaled_probability(count_col: str, total_col: str, smoothing: int) -> Column:
    """Compute `1 + floor(SCALE * (count + smoothing) / (total + smoothing * terms))` in decimals to avoid overflow."""
    return F.expr(
        f"1 + CAST({count_col} + {smoothing:d} AS decimal(20)) * {SCALE} div greatest({total_col} + {smoothing:d} * terms, 1)"
    )


def _compute_block_distances(cells: pa.Table) -> pa.Table:
    """Compute one term bucket's contribution to the distances between the sources of two tiles, in both directions.

    The first bucket adds a baseline that treats all of the language's terms as unused. Each bucket then corrects
    that baseline for the terms that occur in it.
    """
    sources, terms = (
        cells[name].combine_chunks().dictionary_encode() for name in ("source", "term")
    )
    source_ids = sources.indices.to_numpy()
    has_term = terms.is_valid().to_numpy(zero_copy_only=False)
    source_rows = cells.take(np.unique(source_ids, return_index=True)[1])
    unused_share = source_rows["unused_share"].to_numpy()
    tile = source_rows["tile"].to_numpy()
    shares = np.repeat(unused_share[:, None], len(terms.dictionary), axis=1)
    shares[source_ids[has_term], terms.indices.drop_null().to_numpy()] = cells[
        "share"
    ].to_numpy()[has_term]

    block = source_rows.slice(0, 1).to_pylist()[0]
    unused_weight = block["terms"] * (block["bucket"] == 0) - len(terms.dictionary)
    pair_mask = (tile[:, None] == block["low"]) & (tile == block["high"])
    pair_mask = np.triu(pair_mask, 1) if block["low"] == block["high"] else pair_mask
    distances = np.concatenate(
        [
            np.abs(shares[mask] - profile).sum(axis=1)
            for profile, mask in zip(shares, pair_mask)
        ]
    )
    left, right = np.nonzero(pair_mask)
    distances += unused_weight * np.abs(unused_share[left] - unused_share[right])
    pairs = source_rows.select(_GROUP_KEYS).take(np.r_[left, right])
    pairs = pairs.append_column(
        "other_source", source_rows["source"].take(np.r_[right, left])
    )
    return pairs.append_column("distance", pa.array(np.r_[distances, distances]))


@dataclass(frozen=True)
class SourceProfiles:
    """Smoothed term distributions for every language and source.

    Attributes:
        groups: One row per `lang` and `source`, with the language's number of `sources`, number of frequent `terms`
            and their total occurrences (`lang_total`), plus the source's own `total` and the `unused_share` it
            assigns to absent terms.
        shares: The same columns for each `term` that occurs in a source, with its `count` and `share`.
        smoothing: The pseudocount added to every count.
    """

    groups: DataFrame
    shares: DataFrame
    smoothing: int

    @classmethod
    def build(
        cls, docs: DataFrame, min_documents: int = 30, smoothing: int = 5
    ) -> "SourceProfiles":
        """Build profiles from the full texts, counting terms found in at least `min_documents` rows of a language.

        Terms come from `find_frequent_terms`. A null `text`, `lang` or `source` is treated as '', and duplicate rows
        are counted each time. A source gets a profile even if it has no frequent terms. Other columns are ignored,
        and empty input produces no profiles.
        """
        frequent_terms = find_frequent_terms(docs, min_documents, ["lang"])
        counts = materialize(
            count_terms(docs, frequent_terms.drop("documents"), _GROUP_KEYS),
            "term-counts",
        )

        groups = docs.select(
            *[sanitise_text(name).alias(name) for name in _GROUP_KEYS]
        ).distinct()
        groups = groups.join(
            counts.groupBy(*_GROUP_KEYS).agg(F.sum("count").alias("total")),
            list(_GROUP_KEYS),
            "left",
        )
        groups = groups.join(
            frequent_terms.groupBy("lang").agg(F.count("*").alias("terms")),
            "lang",
            "left",
        ).fillna(0)
        lang_window = Window.partitionBy("lang")
        stats_cols = {
            "sources": F.count("*").over(lang_window),
            "lang_total": F.sum("total").over(lang_window),
            "unused_share": _scaled_probability("0", "total", smoothing),
        }
        groups = materialize(groups.withColumns(stats_cols), "source-totals")
        shares = join_lookup(counts, groups, _GROUP_KEYS, ["term"]).withColumn(
            "share", _scaled_probability("count", "total", smoothing)
        )
        return cls(groups, shares, smoothing)

    def distances(self, tile_sources: int = 128, bucket_terms: int = 4096) -> DataFrame:
        """Return the L1 `distance` between the profiles of each `source` and each `other_source` in its `lang`.

        The distance is 0 if the language has no frequent terms. `rank` orders by descending distance, with ties
        broken by name. The source-term matrix is processed in blocks of about 2 * `tile_sources` by `bucket_terms`,
        or smaller ones if tasks would otherwise be idle. Block size does not affect the result.
        """
        num_partitions = num_shuffle_partitions(self.groups)
        num_tiles = F.ceil(F.col("sources") / tile_sources)
        min_buckets = F.least(
            F.ceil(num_partitions / num_tiles**2),
            F.ceil(F.col("terms") / _MIN_BUCKET_TERMS),
        )
        layout = {
            "tiles": num_tiles,
            "buckets": F.greatest(
                F.ceil(F.col("terms") / bucket_terms), min_buckets, F.lit(1)
            ),
        }
        term_rows = self.shares.withColumns(layout).withColumn(
            "bucket", F.pmod(F.xxhash64("term"), F.col("buckets"))
        )
        # Placeholder rows with a null term put each source in every bucket, even those where it has no terms.
        placeholders = self.groups.withColumns(layout).withColumn(
            "bucket", F.explode(F.expr("sequence(0, buckets - 1)"))
        )
        cells = term_rows.unionByName(placeholders, allowMissingColumns=True).select(
            *_GROUP_KEYS,
            "term",
            "share",
            "unused_share",
            "terms",
            "bucket",
            F.pmod(F.xxhash64("source"), F.col("tiles")).alias("tile"),
            F.explode(F.expr("sequence(0, tiles - 1)")).alias("other_tile"),
        )
        cells = cells.withColumns(
            {
                "low": F.least("tile", "other_tile"),
                "high": F.greatest("tile", "other_tile"),
            }
        )
        blocks = (
            cells.drop("other_tile")
            .repartition(num_partitions, *_BLOCK_KEYS)
            .groupBy(*_BLOCK_KEYS)
        )
        partial_distances = blocks.applyInArrow(
            _compute_block_distances, _DISTANCE_SCHEMA
        )
        distances = partial_distances.groupBy(*_GROUP_KEYS, "other_source").agg(
            F.sum("distance").alias("distance")
        )
        rank_window = Window.partitionBy(*_GROUP_KEYS).orderBy(
            F.desc("distance"), "other_source"
        )
        return distances.withColumn("rank", F.row_number().over(rank_window))

    def overused_terms(self, k: int = 50) -> DataFrame:
        """Return each source's top `k` terms by the `excess` of their share over the language's, with their `rank`.

        Only terms that occur in the source and have a positive excess are included. Ties are broken by term in
        code point order.
        """
        shares = self.shares.withColumn(
            "lang_count", F.sum("count").over(Window.partitionBy("term", "lang"))
        )
        excess = F.col("share") - _scaled_probability(
            "lang_count", "lang_total", self.smoothing
        )
        overused = shares.select(*_GROUP_KEYS, "term", excess.alias("excess")).filter(
            F.col("excess") > 0
        )
        return top_k_per_group(overused, _GROUP_KEYS, [F.desc("excess"), "term"], k)
