"""Steps for training one order of a back-off model and passing its n-grams to the next order."""

from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillfold.llm.arrays import lengths_to_run_ids, sum_runs, find_runs
from tillfold.llm.blocks import BLOCKS_SCHEMA, pack, sum_by_shard, unpack
from tillfold.llm.katz.tables import (
    NgramOrder,
    Unigrams,
    discounted,
    find_sorted,
    hash_words,
    quantise_log_probs,
    build_ngram_records,
    normalise,
    together,
    iter_token_slices,
)
from tillfold.llm.tasks import map_batches, iter_rows

_TABLE_SCHEMA = (
    "shard long, histories binary, ngrams binary, "
    "hot array<long>, total array<long>, freed array<double>, lower_mass array<double>"
)


def build_initial_blocks(
    encoded: DataFrame, bigrams: NgramOrder, max_order: int
) -> DataFrame:
    """Count the `max_order`-grams in each slice and route them to the partition of their last two words.

    At each order, a record holds the current n-gram, the remaining older words, the count and C(h) of the next
    lower order (trigrams and above only), and the count of the full `max_order`-gram.
    """
    bigrams_bc = encoded.sparkSession.sparkContext.broadcast(bigrams)

    def count_ngrams(batches: Iterator[pa.RecordBatch]):
        for _, tokens, lengths in iter_token_slices(batches):
            records = build_ngram_records(tokens, lengths, max_order, 1)[
                [0, max_order - 1, *range(1, max_order - 1), max_order]
            ]
            yield bigrams_bc.value.route(records, merge_by=max_order)

    return map_batches(encoded.select("word_ids"), count_ngrams, BLOCKS_SCHEMA)


def count_order(
    blocks: DataFrame,
    order: NgramOrder,
    max_order: int,
    max_discounted: int,
    hot_threshold: int,
) -> DataFrame:
    """Return each shard's merged records, its count-of-counts for small counts (`having`) and its `hot` n-gram hashes."""
    n = order.n
    shuffled = together(order.forwarded(blocks), order.shards)

    def merge_shards(batches: Iterator[pa.RecordBatch]):
        for shard, records in sum_by_shard(batches, max_order):
            starts, lengths = find_runs(records[:n])
            counts = sum_runs(records[-1], lengths)
            count_of_counts = np.bincount(
                counts[counts < max_discounted + 2], minlength=max_discounted + 2
            )
            hot_histories = np.roll(
                records[:n, starts[counts > hot_threshold]], 1, axis=0
            )
            yield [shard], [pack(records)], [count_of_counts], [
                hash_words(hot_histories)
            ]

    return map_batches(
        shuffled, merge_shards, f"{BLOCKS_SCHEMA}, having array<long>, hot array<long>"
    )


def write_order(
    ngram_counts: DataFrame,
    order: NgramOrder,
    lower_discounts: np.ndarray,
    unigrams: Unigrams,
) -> None:
    """Write an order's n-grams and normalised histories, along with each partition's partial sums for hot histories."""
    model_bc = ngram_counts.sparkSession.sparkContext.broadcast((order, unigrams))
    n = order.n

    def estimate_weights(batches: Iterator[pa.RecordBatch]):
        order, unigrams = model_bc.value
        for shard, block in iter_rows(batches):
            ngrams = unpack(block)
            starts, lengths = find_runs(ngrams[:n])
            counts = sum_runs(ngrams[-1], lengths)
            ngrams = ngrams[:-1].take(starts, axis=1)
            lower_counts, lower_totals = (
                (unigrams.words[ngrams[1]], unigrams.total) if n == 2 else ngrams[-2:]
            )
            starts, lengths = find_runs(ngrams[: n - 1])
            sums = [
                sum_runs(counts, lengths),
                sum_runs(counts - discounted(counts, order.discounts), lengths),
                sum_runs(
                    discounted(lower_counts, lower_discounts) / lower_totals, lengths
                ),
            ]
            totals, weights = normalise(*sums)
            histories = ngrams[: n - 1, starts]
            hashes = hash_words(histories)
            is_hot = order.hot_places(hashes) >= 0
            yield (
                [shard],
                [pack([*histories, totals, quantise_log_probs(weights)])],
                [pack([lengths_to_run_ids(lengths), ngrams[n - 1], counts])],
                *[[values[is_hot]] for values in (hashes, *sums)],
            )

    map_batches(
        ngram_counts.select("shard", "block"), estimate_weights, _TABLE_SCHEMA
    ).write.parquet(order.table, partitionBy="shard")


def with_hot_weights(spark: SparkSession, order: NgramOrder) -> NgramOrder:
    """Return `order` with totals and back-off weights for its hot histories, whose n-grams span many partitions."""
    partial_sums = spark.read.schema(_TABLE_SCHEMA).parquet(order.table)
    partial_sums = partial_sums.select(
        F.inline(F.arrays_zip("hot", "total", "freed", "lower_mass"))
    )
    hashes, *sum_columns = (
        partial_sums.groupBy("hot")
        .sum("total", "freed", "lower_mass")
        .toArrow()
        .columns
    )
    sums = np.zeros((3, len(order.hot)))
    sums[:, find_sorted(order.hot, hashes.to_numpy())] = [
        column.to_numpy() for column in sum_columns
    ]
    totals, weights = normalise(*sums)
    return replace(order, hot_totals=totals.astype(np.int64), hot_weights=weights)


def build_next_blocks(
    ngram_counts: DataFrame, order: NgramOrder, next_order: NgramOrder, max_order: int
) -> DataFrame:
    """Route records to the next order, attaching their count and C(h) from the current order."""
    orders_bc = ngram_counts.sparkSession.sparkContext.broadcast((order, next_order))
    n = order.n

    def route_to_next_order(batches: Iterator[pa.RecordBatch]):
        order, next_order = orders_bc.value
        for (block,) in iter_rows(batches):
            records = unpack(block)
            _, records_per_ngram = find_runs(records[:n])
            starts, records_per_history = find_runs(records[: n - 1])
            counts = np.repeat(
                sum_runs(records[-1], records_per_ngram), records_per_ngram
            )
            is_undiscounted = (
                sum_runs(
                    discounted(counts, order.discounts) < counts, records_per_history
                )
                == 0
            )
            totals = sum_runs(records[-1], records_per_history) + is_undiscounted
            hot_indices = order.hot_places(hash_words(records[: n - 1, starts]))
            totals[hot_indices >= 0] = order.hot_totals[hot_indices[hot_indices >= 0]]
            words = [
                *records[: n - 1],
                records[n],
                records[n - 1],
                *records[n + 1 : max_order],
            ]
            yield next_order.route(
                np.stack(
                    [
                        *words,
                        counts,
                        np.repeat(totals, records_per_history),
                        records[-1],
                    ]
                )
            )

    return map_batches(ngram_counts.select("block"), route_to_next_order, BLOCKS_SCHEMA)
