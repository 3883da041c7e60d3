"""Corpus-wide counts of linked id pairs. All functions expect a persisted table with `links` from `align_tokens`."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillfold.functions import ColumnOrName, as_column
from tillfold.llm import blocks
from tillfold.llm.arrays import as_lists
from tillfold.llm.tasks import (
    Columns,
    map_batches,
    map_binary_column,
    iter_key_runs,
    slice_by_size,
)
from tillfold.sinks.scratch import materialize

MAX_BROADCAST_PAIRS = 1 << 22

_SLICE_BYTES = 2 << 20
_DOCUMENTS_PER_BUNDLE = 1024
_SCORES_SCHEMA = "n_best long, count_sum long"


def _keys(a_ids: np.ndarray, b_ids: np.ndarray) -> np.ndarray:
    return a_ids.astype(np.int64, copy=False) << 32 | b_ids


def _unpack_links(links: pa.BinaryArray) -> Iterator[np.ndarray]:
    return map(blocks.unpack, links.to_pylist())


def list_links(links: ColumnOrName = "links") -> Column:
    """Unpack a document's linked id pairs into `array<struct<a_id, b_id, links>>`, sorted by id."""

    def unpack_to_lists(column: pa.BinaryArray) -> pa.ListArray:
        records = list(_unpack_links(column))
        entries = pa.StructArray.from_arrays(
            list(np.hstack(records)), ["a_id", "b_id", "links"]
        )
        return as_lists(
            entries, np.array([doc_records.shape[1] for doc_records in records])
        )

    return map_binary_column(
        unpack_to_lists,
        "array<struct<a_id: int, b_id: int, links: long>>",
        as_column(links),
    )


def _count_documents_per_pair(aligned_df: DataFrame, bundle_id: Column) -> DataFrame:
    """Count the `documents` that link each (`a_id`, `b_id`) pair, as partial counts per slice of a `bundle`."""

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for bundle_key, batch in iter_key_runs(batches, "bundle"):
            for row_slice in slice_by_size(
                pc.binary_length(batch["links"]).to_numpy(), _SLICE_BYTES
            ):
                keys = np.concatenate(
                    [
                        _keys(*records[:2])
                        for records in _unpack_links(batch["links"][row_slice])
                    ]
                )
                keys, doc_counts = np.unique(keys, return_counts=True)
                yield np.full(
                    len(keys), bundle_key
                ), keys >> 32, keys & 0xFFFFFFFF, doc_counts

    bundled_df = aligned_df.select(bundle_id.cast("long").alias("bundle"), "links")
    return map_batches(
        bundled_df, count_batches, "bundle long, a_id int, b_id int, documents long"
    )


def count_pairs(aligned_df: DataFrame) -> DataFrame:
    """Return each linked (`a_id`, `b_id`) pair with its `documents` count and an `is_best` flag.

    A pair is best if it has the highest document count for its A id, including ties. Duplicate rows are counted
    separately. Each pair is shuffled once per task, and the pairs per A id are bounded by B's vocabulary size.
    """
    counts_df = (
        _count_documents_per_pair(aligned_df, F.lit(0))
        .groupBy("a_id", "b_id")
        .agg(F.sum("documents").alias("documents"))
    )
    is_best = F.col("documents") == F.max("documents").over(Window.partitionBy("a_id"))
    return materialize(counts_df.withColumn("is_best", is_best), "pair-counts")


class _PairLookupTable:
    """The output of `count_pairs`, sorted by pair key for binary search."""

    def __init__(self, counts: pa.Table):
        keys = _keys(counts["a_id"].to_numpy(), counts["b_id"].to_numpy())
        order = np.argsort(keys)
        # Append a sentinel greater than any pair key so that every search result is in bounds.
        self._keys = np.append(keys[order], np.iinfo(np.int64).max)
        self._is_best = np.append(counts["is_best"].to_numpy()[order], False)
        self._documents = np.append(counts["documents"].to_numpy()[order], 0)

    def scores(self, links: pa.BinaryArray) -> list[np.ndarray]:
        """Compute `n_best` and `count_sum` for each document."""
        scores = np.zeros((2, len(links)), np.int64)
        for row, (a_ids, b_ids, link_counts) in enumerate(_unpack_links(links)):
            keys = _keys(a_ids, b_ids)
            indices = np.searchsorted(self._keys, keys)
            matched_counts = link_counts * (self._keys[indices] == keys)
            scores[:, row] = (
                matched_counts @ self._is_best[indices],
                matched_counts @ self._documents[indices],
            )
        return list(scores)


def _score_by_join(aligned_df: DataFrame, counts_df: DataFrame) -> DataFrame:
    """Score links by joining on each document bundle's distinct pairs, so common pairs do not become hot keys."""
    bundle_id = F.floor(F.monotonically_increasing_id() / _DOCUMENTS_PER_BUNDLE).alias(
        "bundle"
    )
    passthrough = F.struct(*aligned_df.drop("links").columns).alias("kept")
    bundles_df = materialize(
        aligned_df.select(bundle_id, passthrough, "links"), "bundles"
    )
    bundle_pairs_df = (
        _count_documents_per_pair(bundles_df, F.col("bundle"))
        .drop("documents")
        .join(counts_df, ["a_id", "b_id"])
    )

    def score_bundle(rows: pa.Table, pairs: pa.Table) -> pa.Table:
        return pa.table(
            [rows["kept"], *_PairLookupTable(pairs).scores(rows["links"])],
            ["kept", "n_best", "count_sum"],
        )

    schema = StructType(
        [bundles_df.schema["kept"], *StructType.fromDDL(_SCORES_SCHEMA)]
    )
    scored_df = (
        bundles_df.groupBy("bundle")
        .cogroup(bundle_pairs_df.groupBy("bundle"))
        .applyInArrow(score_bundle, schema)
    )
    return scored_df.select("kept.*", "n_best", "count_sum")


def score_links(
    aligned_df: DataFrame,
    counts_df: DataFrame,
    max_broadcast_pairs: int = MAX_BROADCAST_PAIRS,
) -> DataFrame:
    """Replace `links` with `n_best` (links whose pair is best) and `count_sum` (sum of the pairs' document counts).

    Both scores count every link in a document; pairs missing from `counts_df` contribute zero. Existing scores are
    overwritten and other columns are preserved. `counts_df` is broadcast if it has at most `max_broadcast_pairs` rows
    and joined otherwise, with identical results.
    """
    aligned_df = aligned_df.drop("n_best", "count_sum")
    if counts_df.count() > max_broadcast_pairs:
        return _score_by_join(aligned_df, counts_df)
    lookup = aligned_df.sparkSession.sparkContext.broadcast(
        _PairLookupTable(counts_df.toArrow())
    )
    scored_df = aligned_df.withColumn(
        "links",
        map_binary_column(
            lambda links: lookup.value.scores(links), _SCORES_SCHEMA, F.col("links")
        ),
    )
    return scored_df.select(*aligned_df.drop("links").columns, "links.*")
