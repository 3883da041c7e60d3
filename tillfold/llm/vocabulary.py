"""Build a corpus's full vocabulary, with ids in descending frequency order, and encode texts as word ids."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import groupby, repeat
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from xxhash import xxh64_intdigest

from tillfold.llm.arrays import (
    as_binaries,
    as_lists,
    flatten_bytes,
    flatten_lists,
    splitmix64,
    ranges,
    sum_runs,
    find_runs,
    sort_order,
)
from tillfold.llm.storage import resolve_output_folder, read_shard
from tillfold.llm.tasks import (
    SPARK_HASH_SEED,
    map_batches,
    iter_key_runs,
    slice_by_size,
    iter_text_slices,
    sanitise_text,
)
from tillfold.llm.words import count_words, lower_words, lookup_indices
from tillfold.operators.partitioning import spread
from tillfold.operators.ranking import with_running_totals
from tillfold.sinks.outputs import save
from tillfold.sinks.scratch import WorkingTable, materialize, releasing_shuffles

# Reserved ids for the text boundary (both start and end) and for out-of-vocabulary words.
BOUNDARY_ID = 0
UNKNOWN_ID = 1

_BROADCAST_WORD_BYTES = 32
_WORD_BATCH_SIZE = 1 << 20
_PACKED_ID_DTYPE = np.dtype("<i4")


@dataclass(frozen=True)
class WordCounts:
    """Run-length encoded counts per word id: the run starting at `first_ids[i]` has count `counts[i]`.

    N tokens have fewer than sqrt(2N) distinct counts, so this can be broadcast even when the vocabulary cannot.
    """

    first_ids: np.ndarray
    counts: np.ndarray
    id_count: int

    @classmethod
    def of(cls, vocab_df: DataFrame, num_texts: int) -> "WordCounts":
        """Build the counts from the vocabulary of a corpus of `num_texts` texts."""
        id_ranges = vocab_df.groupBy("count").agg(
            F.min("id").alias("first"), F.max("id").alias("last")
        )
        counts, first_ids, last_ids = (
            column.to_numpy() for column in id_ranges.toArrow().sort_by("first").columns
        )
        return cls(
            np.r_[BOUNDARY_ID, UNKNOWN_ID, first_ids],
            np.r_[num_texts, 0, counts],
            int(last_ids.max(initial=UNKNOWN_ID)) + 1,
        )

    def __getitem__(self, ids: np.ndarray) -> np.ndarray:
        counts = self._first_counts.take(ids, mode="clip")
        uncached = np.flatnonzero(ids >= len(self._first_counts))
        counts[uncached] = self._search(ids[uncached])
        return counts

    def _search(self, ids: np.ndarray) -> np.ndarray:
        return self.counts[np.searchsorted(self.first_ids, ids, "right") - 1]

    @cached_property
    def _first_counts(self) -> np.ndarray:
        return self._search(np.arange(min(self.id_count, 1 << 16)))

    @property
    def step_sizes(self) -> np.ndarray:
        """The number of ids in each run, aligned with `counts`."""
        return np.diff(self.first_ids, append=self.id_count)

    @property
    def tokens(self) -> int:
        """The total token count, including one boundary token per text."""
        return int(self.counts @ self.step_sizes)

    @property
    def types(self) -> int:
        """The number of distinct tokens."""
        return int(self.step_sizes[self.counts > 0].sum())


def _words_and_ids(rows: pa.Table | None) -> tuple[pa.StringArray, np.ndarray]:
    """Return the words and their ids, with `UNKNOWN_ID` appended so that index -1 maps to it."""
    if rows is None:
        return pa.array([], pa.string()), np.array([UNKNOWN_ID])
    return rows["word"].combine_chunks().cast(pa.string()), np.append(
        rows["id"].to_numpy(), UNKNOWN_ID
    )


def unpack_word_ids(word_ids: pa.Array) -> pa.ListArray:
    """Return the `word_ids` of encoded documents as lists, unpacking them if necessary."""
    if pa.types.is_list(word_ids.type):
        return word_ids
    data, sizes = flatten_bytes(word_ids.cast(pa.binary()))
    return as_lists(
        data.copy().view(_PACKED_ID_DTYPE), sizes // _PACKED_ID_DTYPE.itemsize
    )


def _hash_signatures(words: pa.StringArray) -> np.ndarray:
    """Hash each word's length and its first `_BROADCAST_WORD_BYTES` bytes, reading eight bytes at a time."""
    data, sizes = flatten_bytes(words)
    uint64_view = np.ndarray(
        len(data) + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), strides=1
    )
    starts = np.cumsum(sizes) - sizes
    hashes = splitmix64(sizes)
    for offset in range(0, _BROADCAST_WORD_BYTES, 8):
        active = np.flatnonzero(sizes > offset)
        excess_bits = 8 * np.maximum(offset + 8 - sizes[active], 0).astype(np.uint64)
        hashes[active] = splitmix64(
            hashes[active] ^ (uint64_view[starts[active] + offset] << excess_bits)
        )
    return hashes


class WordIndex:
    """A word-to-id index, hashed up front so that each lookup only hashes the queried words."""

    def __init__(self, rows: pa.Table):
        words = rows["word"].combine_chunks().cast(pa.string())
        self._hashes, unique_indices = np.unique(
            _hash_signatures(words), return_index=True
        )
        self._words = words.take(unique_indices)
        self._ids = rows["id"].to_numpy()[unique_indices]

    def ids_of(self, words: pa.StringArray) -> np.ndarray:
        """Return each word's id, or -1 if not found. On a hash collision, only the first indexed word is found."""
        ids = np.full(len(words), -1, self._ids.dtype)
        if len(self._ids):
            hashes = _hash_signatures(words)
            order = np.argsort(hashes)
            positions = np.searchsorted(self._hashes[:-1], hashes[order])
            is_match = pc.equal(
                self._words.take(positions), words.take(order)
            ).to_numpy(False)
            ids[order[is_match]] = self._ids[positions[is_match]]
        return ids


@dataclass(frozen=True)
class Vocabulary:
    """A table of `size` words stored in `folder` and hash-partitioned into `shards`. Create one with `build`."""

    folder: str
    size: int
    shards: int

    @classmethod
    def build(
        cls, docs: DataFrame, folder: str | None = None, shard_words: int = 1 << 20
    ) -> "Vocabulary":
        """Count all ASCII-lowercased words and assign ids in descending frequency order."""
        folder = resolve_output_folder(docs.sparkSession, folder, "vocabulary")
        with releasing_shuffles(docs.sparkSession), WorkingTable(
            "word-counts"
        ) as working_table:
            counts = working_table.replace(count_words(docs, lower_words))
            size = counts.count()
            num_shards = size // shard_words + 1
            ranked = with_running_totals(
                counts, [F.desc("count"), "word"], {"rank": F.lit(1)}
            )
            index_columns = {
                "id": F.col("rank") + UNKNOWN_ID,
                "shard": F.pmod(F.xxhash64("word"), F.lit(num_shards)),
            }
            save(
                ranked.withColumns(index_columns).select(
                    "word", "count", *index_columns
                ),
                folder,
                split_by=["shard"],
            )
        return cls(folder, size, num_shards)

    def rows(self, spark: SparkSession) -> DataFrame:
        """Read the vocabulary as a DataFrame of `word`, `count` and `id`."""
        return (
            spark.read.schema("word string, count long, id long, shard long")
            .parquet(self.folder)
            .drop("shard")
        )

    def encode(
        self, docs: DataFrame, broadcast_words: int = 1 << 20, packed: bool = False
    ) -> DataFrame:
        """Encode each document as its `doc_id`, a unique `row` number and its `word_ids`.

        Short words among the `broadcast_words` most frequent are looked up in a broadcast index. All others are
        shuffled to their vocabulary shard, so the result does not depend on `broadcast_words`.

        If `packed` is set and all ids fit in 32 bits, `word_ids` is a binary of little-endian integers instead of an
        array, which Spark stores and shuffles without per-element overhead. `unpack_word_ids` reads both formats.
        """
        spark = docs.sparkSession
        id_type, id_dtype = (
            ("int", _PACKED_ID_DTYPE)
            if UNKNOWN_ID + self.size < 2**31
            else ("long", np.dtype("<i8"))
        )
        output_type, to_output = (
            ("binary", as_binaries)
            if packed and id_type == "int"
            else (f"array<{id_type}>", as_lists)
        )
        frequent_df = self.rows(spark).filter(
            F.col("id") <= UNKNOWN_ID + broadcast_words
        )
        frequent_df = frequent_df.filter(
            F.octet_length("word") <= _BROADCAST_WORD_BYTES
        )
        broadcast_index = spark.sparkContext.broadcast(
            WordIndex(frequent_df.select("word", F.col("id").cast(id_type)).toArrow())
        )

        def encode_frequent(batches: Iterator[pa.RecordBatch]):
            for batch in iter_text_slices(batches):
                words = lower_words(batch["text"].cast(pa.string()))
                ids = (
                    broadcast_index.value.ids_of(words.distinct)
                    .astype(id_dtype)
                    .take(words.codes)
                )
                is_rare = ids < 0
                rare_words = as_lists(
                    words.distinct.take(words.codes[is_rare]),
                    sum_runs(is_rare, words.lengths),
                )
                yield batch["doc_id"], as_binaries(ids, words.lengths), rare_words

        def fill_rare_ids(batches: Iterator[pa.RecordBatch]):
            for batch in batches:
                data, sizes = flatten_bytes(batch["ids"].cast(pa.binary()))
                ids = data.copy().view(id_dtype)
                ids[ids < 0] = batch["rare_ids"].flatten().to_numpy()
                yield batch["doc_id"], batch["row"], to_output(
                    ids, sizes // id_dtype.itemsize
                )

        texts = spread(docs.select("doc_id", sanitise_text().alias("text")))
        # Intermediate ids are always raw bytes, with a -1 placeholder for each rare word until it is looked up.
        partial_schema, output_schema = (
            StructType([texts.schema["doc_id"], *StructType.fromDDL(ddl)])
            for ddl in (
                "ids binary, rare array<string>",
                f"row long, word_ids {output_type}",
            )
        )
        partial_df = map_batches(texts, encode_frequent, partial_schema).withColumn(
            "row", F.monotonically_increasing_id()
        )
        with releasing_shuffles(spark), WorkingTable(
            "words", compression="zstd"
        ) as working_table:
            partial_df = working_table.replace(partial_df)
            resolved_df = partial_df.drop("rare").join(
                self._rare_ids(partial_df.select("row", "rare")), "row", "left"
            )
            return materialize(
                map_batches(resolved_df, fill_rare_ids, output_schema),
                "words",
                compression="zstd",
            )

    def _rare_ids(self, rows: DataFrame) -> DataFrame:
        """Look up the `rare_ids` of each `row` that has `rare` words.

        Words are shuffled as one list per shard. Any task can read any shard, so even a very frequent
        out-of-vocabulary word does not cause skew.
        """

        def group_by_shard(batches: Iterator[pa.RecordBatch]):
            for batch in batches:
                lengths = batch["rare"].value_lengths().to_numpy()
                for chunk in slice_by_size(lengths, _WORD_BATCH_SIZE):
                    words = batch["rare"][chunk].flatten()
                    counts = lengths[chunk]
                    hashes = map(
                        xxh64_intdigest,
                        words.cast(pa.binary()).to_numpy(False),
                        repeat(SPARK_HASH_SEED),
                    )
                    shards = np.fromiter(hashes, np.uint64).view(np.int64) % self.shards
                    order = sort_order([shards])
                    starts, sizes = find_runs([shards[order]])
                    fields = (
                        words,
                        np.repeat(batch["row"][chunk], counts),
                        ranges(np.zeros_like(counts), counts),
                    )
                    yield shards[order[starts]], *[
                        as_lists(field.take(order), sizes) for field in fields
                    ]

        def lookup_ids(batches: Iterator[pa.RecordBatch]):
            for shard, runs in groupby(iter_key_runs(batches, "shard"), itemgetter(0)):
                vocab_words, vocab_ids = _words_and_ids(read_shard(self.folder, shard))
                for _, batch in runs:
                    words = (
                        batch["words"].flatten().cast(pa.string()).dictionary_encode()
                    )
                    ids = vocab_ids[lookup_indices(vocab_words, words.dictionary)][
                        words.indices.to_numpy()
                    ]
                    row_ids = flatten_lists(batch["rows"])[0]
                    starts, sizes = find_runs([row_ids])
                    yield row_ids[starts], as_lists(
                        batch["places"].flatten(), sizes
                    ), as_lists(ids, sizes)

        requests_df = map_batches(
            rows,
            group_by_shard,
            "shard long, words array<string>, rows array<long>, places array<int>",
        )
        requests_df = requests_df.hint("rebalance", "shard").sortWithinPartitions(
            "shard"
        )
        results_df = map_batches(
            requests_df, lookup_ids, "row long, places array<int>, ids array<long>"
        )
        sorted_pairs = F.sort_array(
            F.flatten(F.collect_list(F.arrays_zip("places", "ids")))
        )
        return results_df.groupBy("row").agg(sorted_pairs["ids"].alias("rare_ids"))
