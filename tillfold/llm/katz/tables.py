"""Back-off model tables: the metadata shared with every task, and n-gram lookup within a partition."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillfold.llm.arrays import (
    flatten_lists,
    splitmix64,
    lengths_to_offsets,
    lengths_to_run_ids,
    find_runs,
)
from tillfold.llm.blocks import (
    BLOCKS_SCHEMA,
    RECORDS_PER_CHUNK,
    add_up,
    group_by_shard,
    partition_records,
    in_order,
    unpack,
)
from tillfold.llm.storage import read_shard
from tillfold.llm.tasks import map_batches, slice_by_size
from tillfold.llm.vocabulary import BOUNDARY_ID, WordCounts, unpack_word_ids
from tillfold.operators.partitioning import num_shuffle_partitions

# Log probabilities are stored and summed as integer multiples of this unit, so they pack well and sum in any order.
LOG_PROB_UNIT = 2.0**-32
# Maximum number of blocks per slice of records. Beyond this, a second shuffle is cheaper than even smaller blocks.
MAX_FAN_OUT = 4096

_SHARDS_PER_TASK = 32


def good_turing_discounts(count_of_counts: np.ndarray) -> np.ndarray:
    """Return Katz's discount ratio for each count from 0 to k + 1, given the number of n-grams with each count.

    Counts above k are not discounted, nor are counts whose ratio is undefined or outside (0, 1), as in tiny corpora.
    """
    n = count_of_counts.astype(float)
    counts = np.arange(1, len(n) - 1)
    with np.errstate(all="ignore"):
        cutoff_correction = (len(n) - 1) * n[-1] / n[1]
        ratios = ((counts + 1) * n[2:] / (counts * n[1:-1]) - cutoff_correction) / (
            1 - cutoff_correction
        )
    return np.r_[1, np.where((ratios > 0) & (ratios < 1 - 1e-9), ratios, 1), 1]


def discounted(counts: np.ndarray, discounts: np.ndarray) -> np.ndarray:
    return counts * discounts.take(counts, mode="clip")


def normalise(
    totals: np.ndarray, freed_mass: np.ndarray, lower_mass: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute C(h) and log10 a(h) from the mass freed by discounting and the lower-order probability of seen words."""
    pseudocount = freed_mass == 0
    return totals + pseudocount, np.log10(
        (freed_mass + pseudocount) / (totals + pseudocount) / (1 - lower_mass)
    )


def quantise_log_probs(log_probs: np.ndarray) -> np.ndarray:
    return np.rint(log_probs / LOG_PROB_UNIT).astype(np.int64)


def hash_words(words: np.ndarray) -> np.ndarray:
    return reduce(lambda acc, word: splitmix64(acc ^ word).view(np.int64), words, 0)


def find_sorted(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in the sorted `keys`, or -1 if it is missing."""
    if not len(keys):
        return np.full(len(values), -1)
    indices = np.searchsorted(keys, values)
    return np.where(keys.take(indices, mode="clip") == values, indices, -1)


@dataclass(frozen=True)
class Unigrams:
    words: WordCounts
    discounts: np.ndarray
    total: int
    freed: float

    @classmethod
    def of(cls, word_counts: WordCounts, max_discounted: int) -> "Unigrams":
        count_of_counts = [
            word_counts.step_sizes[word_counts.counts == count].sum()
            for count in range(max_discounted + 2)
        ]
        discounts = good_turing_discounts(np.array(count_of_counts))
        freed_mass = float(
            (word_counts.counts - discounted(word_counts.counts, discounts))
            @ word_counts.step_sizes
        )
        return cls(
            word_counts,
            discounts,
            word_counts.tokens + (not freed_mass),
            freed_mass or 1.0,
        )

    def log_probabilities(self, word_ids: np.ndarray) -> np.ndarray:
        counts = self.words[word_ids]
        return np.log10(
            np.where(counts > 0, discounted(counts, self.discounts), self.freed)
            / self.total
        )


@dataclass(frozen=True)
class NgramOrder:
    """Metadata for the `n`-gram table, shared with every task. `hot` holds the sorted hashes of frequent histories."""

    n: int
    table: str
    shards: int
    hot: np.ndarray
    discounts: np.ndarray | None = None
    hot_totals: np.ndarray | None = None
    hot_weights: np.ndarray | None = None
    max_fan_out: int = MAX_FAN_OUT

    @property
    def strides(self) -> list[int]:
        """The number of adjacent partitions that a block targets at each shuffle hop. The last stride is always 1."""
        num_hops = next(
            hops for hops in count(1) if self.max_fan_out**hops >= self.shards
        )
        return [
            math.ceil(self.shards ** (1 / num_hops)) ** hops_left
            for hops_left in reversed(range(num_hops))
        ]

    def hot_places(self, hashes: np.ndarray) -> np.ndarray:
        """Return the index of each hash in `hot`, or -1. Hashes are uniform, so their leading bits narrow the search."""
        if not len(self.hot):
            return np.full(len(hashes), -1)
        bits = min(16 * len(self.hot), len(hashes) + 1).bit_length()
        bucket_starts = np.searchsorted(self.hot, np.arange(1 << bits) << (64 - bits))
        indices = bucket_starts.take((hashes >> (64 - bits)) & ((1 << bits) - 1))
        candidates = self.hot.take(indices, mode="clip")
        unresolved = np.flatnonzero(candidates < hashes)
        indices = np.where(candidates == hashes, indices, -1)
        indices[unresolved] = find_sorted(self.hot, hashes[unresolved])
        return indices

    def route(
        self, records: np.ndarray, hop: int = 0, merge_by: int = 0
    ) -> tuple[np.ndarray, list[bytes]]:
        """Partition records that start with an n-gram into blocks for the given shuffle hop; see `forwarded`.

        Each block is sorted by history or, if `merge_by` is set, summed with its first `merge_by` fields as the key.
        """
        shard_ids = hash_words(records[: self.n - 1])
        hot_indices = np.flatnonzero(self.hot_places(shard_ids) >= 0)
        shard_ids[hot_indices] = hash_words(
            [shard_ids[hot_indices] ^ records[self.n - 1][hot_indices]]
        )
        shard_ids %= self.shards
        if self.strides[hop] > 1:
            shard_ids //= self.strides[hop]
        return partition_records(
            records,
            shard_ids,
            (
                partial(add_up, keys=merge_by)
                if merge_by
                else partial(in_order, keys=self.n - 1)
            ),
        )

    def forwarded(self, blocks: DataFrame) -> DataFrame:
        """Shuffle routed blocks through any remaining hops, so that each block belongs to a single partition."""

        def reroute(hop: int, batches: Iterator[pa.RecordBatch]):
            for _, chunks in group_by_shard(batches):
                yield from (self.route(records, hop) for records in chunks)

        for hop in range(1, len(self.strides)):
            grouped = blocks.hint("rebalance", "shard").sortWithinPartitions("shard")
            blocks = map_batches(grouped, partial(reroute, hop), BLOCKS_SCHEMA)
        return blocks


class NgramPartition:
    """One partition of an n-gram table, loaded by a task. Each value array ends with a "not found" sentinel."""

    def __init__(self, order: NgramOrder, shard: int, id_count: int):
        self.order, self.id_count = order, id_count
        shard_table = read_shard(order.table, shard)
        if shard_table is None:
            histories = np.zeros((order.n + 1, 0), np.int64)
            ngrams = np.zeros((3, 0), np.int64)
        else:
            histories, ngrams = (
                unpack(shard_table[name][0].as_py()) for name in ("histories", "ngrams")
            )
        self.totals = np.append(histories[-2], 1)
        self.weights = np.append(histories[-1] * LOG_PROB_UNIT, 0)
        self.counts = np.append(ngrams[2], 0)
        self.ngram_keys = ngrams[0] * id_count + ngrams[1]
        self.history_keys, parent_ids = [], 0
        for words in self._levels(histories[:-2]):
            keys = parent_ids * id_count + words
            starts, lengths = find_runs([keys])
            self.history_keys.append(keys[starts])
            parent_ids = lengths_to_run_ids(lengths)

    def _levels(self, histories: np.ndarray) -> list[np.ndarray]:
        """Return the history words for each trie level, combining the first two if they fit in one int64."""
        if len(histories) < 2 or self.id_count**2 >= 2**63:
            return list(histories)
        return [histories[0] * self.id_count + histories[1], *histories[2:]]

    def look_up(self, records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return whether each n-gram was seen, and its log10 probability if so or its log10 back-off weight if not."""
        order, history_ids = self.order, 0
        for keys, words in zip(self.history_keys, self._levels(records[: order.n - 1])):
            history_ids = find_sorted(keys, history_ids * self.id_count + words)
        counts = self.counts[
            find_sorted(
                self.ngram_keys, history_ids * self.id_count + records[order.n - 1]
            )
        ]
        totals = self.totals[history_ids]
        log_probs = self.weights[history_ids]
        hot_indices = order.hot_places(hash_words(records[: order.n - 1]))
        is_hot, is_seen = hot_indices >= 0, counts > 0
        totals[is_hot], log_probs[is_hot] = (
            order.hot_totals[hot_indices[is_hot]],
            order.hot_weights[hot_indices[is_hot]],
        )
        log_probs[is_seen] = np.log10(
            discounted(counts[is_seen], order.discounts) / totals[is_seen]
        )
        return is_seen, log_probs


def iter_token_slices(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield slices of encoded documents with their tokens and per-document token counts, including end-of-text tokens."""
    for batch in batches:
        word_ids = unpack_word_ids(batch["word_ids"])
        for row_slice in slice_by_size(
            word_ids.value_lengths().to_numpy() + 1, RECORDS_PER_CHUNK
        ):
            ids, lengths = flatten_lists(word_ids[row_slice])
            yield batch[row_slice], np.insert(
                ids, lengths_to_offsets(lengths)[1:], BOUNDARY_ID
            ), lengths + 1


def build_ngram_records(
    tokens: np.ndarray, lengths: np.ndarray, n: int, payload: np.ndarray | int
) -> np.ndarray:
    records = np.empty((n + 1, len(tokens)), np.int64)
    doc_starts = lengths_to_offsets(lengths)[:-1]
    next_words = tokens
    for prev_words in records[: n - 1]:
        prev_words[1:] = next_words[:-1]
        prev_words[doc_starts] = BOUNDARY_ID
        next_words = prev_words
    records[n - 1], records[n] = tokens, payload
    return records


def together(blocks: DataFrame, num_shards: int = 0) -> DataFrame:
    """Co-locate each shard's blocks in one task, using more partitions than the session default for large `num_shards`."""
    num_partitions = num_shards // _SHARDS_PER_TASK
    shuffled = (
        blocks.repartition(num_partitions, "shard")
        if num_partitions > num_shuffle_partitions(blocks)
        else blocks.repartition("shard")
    )
    return shuffled.sortWithinPartitions("shard")
