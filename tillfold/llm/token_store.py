"""Token ids stored in raw binary shards, with a minimal perfect hash index for random access by document key.

Store layout:

    shards/NNNNNN.ids   raw little-endian token ids, 16 bits wide if they fit, in ascending `doc_id` order
    index/NNNNNN.mph    the key count (uint64), the displacements, and one `ENTRY_DTYPE` record per key
    keys/               the keys as Parquet, since the index itself does not store them
    store.json          the id dtype and the number of index files; written last

A key's hash selects the index file, and that file's perfect hash function selects the entry. The entry's
fingerprint rejects unknown keys with a false positive rate of about 2^-45. A lookup takes four small reads,
regardless of store size.
"""

import json
import math
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from tillfold.llm import perfect_hash
from tillfold.llm.arrays import as_binaries, lengths_to_offsets
from tillfold.llm.perfect_hash import DISPLACEMENT_TYPE
from tillfold.llm.storage import (
    create_file,
    open_file,
    resolve_output_folder,
    read_file,
    write_file,
)
from tillfold.llm.tasks import (
    SPARK_HASH_SEED,
    map_batches,
    numbered,
    iter_key_runs,
    slice_by_size,
    iter_text_slices,
    sanitise_text,
)
from tillfold.llm.tokenizing import ID_DTYPE, worker_encoder
from tillfold.operators.joins import join_salted
from tillfold.operators.ranking import with_running_totals
from tillfold.sinks.scratch import materialize

# A document's location: `offset` is its token offset within the shard, `start` its token offset in the whole store.
ENTRY_DTYPE = np.dtype(
    [
        ("fingerprint", "<u8"),
        ("shard", "<u4"),
        ("n_tokens", "<u4"),
        ("offset", "<u8"),
        ("start", "<u8"),
    ]
)

_LOCATION_FIELDS = ENTRY_DTYPE.names[1:]
_HEADER_BYTES = 8
_ID_BATCH_SIZE = 1 << 20


def _key_text() -> Column:
    return F.concat_ws(
        ":", F.col("copy").cast("string"), F.col("doc_id").cast("string")
    )


def _hashes(key_texts: Sequence[str]) -> np.ndarray:
    digests = b"".join(xxhash.xxh3_128_digest(text.encode()) for text in key_texts)
    return np.frombuffer(digests, "<u8").reshape(-1, 2)


def _entries_offset(keys: int) -> int:
    return _HEADER_BYTES + perfect_hash.bucket_count(keys) * DISPLACEMENT_TYPE.itemsize


@dataclass(frozen=True)
class TokenStore:
    """A handle to a persisted token store. Create one with `write` or `open`.

    Documents are keyed by (`doc_id`, `copy`), where `copy` is a zero-based index among rows with the same id.
    """

    folder: str
    id_type: str
    index_files: int

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        tokenizer: str,
        end_id: int,
        folder: str | None = None,
        keys_per_index: int = 1 << 17,
    ) -> "TokenStore":
        """Tokenize each row's `text`, append `end_id` and store the token ids under its `doc_id`.

        An empty or null text is stored as just `end_id`. A null `doc_id` is a valid key and sorts first;
        rows with the same id are ordered by a hash of their text. Empty input produces an empty store.

        Args:
            tokenizer: The JSON definition of a `tokenizers` tokenizer.
            folder: An empty folder on shared storage. Defaults to a temporary one that lasts until the application ends.
            keys_per_index: The average number of keys per index file. Each file is built in memory by one task.
        """
        max_token_id = max(end_id, *Tokenizer.from_str(tokenizer).get_vocab().values())
        folder = resolve_output_folder(docs.sparkSession, folder, "tokens")
        id_type = "<u2" if max_token_id < 1 << 16 else "<u4"
        locations = _with_start_and_copy(
            materialize(
                cls(folder, id_type, 0)._write_shards(docs, tokenizer, end_id), "places"
            )
        )
        store = cls(
            folder, id_type, max(math.ceil(locations.count() / keys_per_index), 1)
        )
        store._write_index(locations)
        locations.select("doc_id", "copy").write.parquet(f"{folder}/keys")
        metadata = {
            name: value for name, value in asdict(store).items() if name != "folder"
        }
        write_file(f"{folder}/store.json", json.dumps(metadata).encode())
        return store

    @classmethod
    def open(cls, folder: str) -> "TokenStore":
        """Open a fully written store. Neither this method nor `get` requires Spark."""
        return cls(folder, **json.loads(read_file(f"{folder}/store.json")))

    def get(self, doc_id: int | str | None, copy: int = 0) -> np.ndarray | None:
        """Return the token ids of one document, or None if the key is not in the store."""
        key_text = f"{copy}" if doc_id is None else f"{copy}:{doc_id}"
        hashes = _hashes([key_text])
        spark_hash = int.from_bytes(
            xxhash.xxh64_digest(key_text.encode(), SPARK_HASH_SEED), "big", signed=True
        )
        with open_file(self._index_path(spark_hash % self.index_files)) as index:
            num_keys = int.from_bytes(index.read_at(_HEADER_BYTES, 0), "little")
            if not num_keys:
                return None
            bucket = perfect_hash.compute_buckets(hashes, num_keys)[0]
            displacement = _read(index, DISPLACEMENT_TYPE, bucket, 1, _HEADER_BYTES)
            slot = perfect_hash.compute_slots(hashes, displacement, num_keys)[0]
            entry = _read(index, ENTRY_DTYPE, slot, 1, _entries_offset(num_keys))[0]
        if entry["fingerprint"] != hashes[0, 0]:
            return None
        with open_file(self.shard_path(entry["shard"])) as shard:
            return _read(
                shard, np.dtype(self.id_type), entry["offset"], entry["n_tokens"]
            )

    def keys(self, spark: SparkSession) -> DataFrame:
        """Return the `doc_id` and `copy` of every stored document."""
        return spark.read.parquet(f"{self.folder}/keys")

    def fetch(self, keys: DataFrame) -> DataFrame:
        """Look up each (`doc_id`, `copy`) row and return the key with its `start`, `n_tokens` and `ids`.

        Keys not in the store are dropped. `ids` is a binary column of little-endian unsigned 32-bit integers.
        """
        keys = keys.select("doc_id", "copy")

        def lookup_locations(batches: Iterator[pa.RecordBatch]):
            for file_id, batch in iter_key_runs(batches, "index_file"):
                index_bytes = read_file(self._index_path(file_id))
                if num_keys := int.from_bytes(index_bytes[:_HEADER_BYTES], "little"):
                    hashes = _hashes(batch["key_text"].to_pylist())
                    displacements = np.frombuffer(
                        index_bytes[_HEADER_BYTES : _entries_offset(num_keys)],
                        DISPLACEMENT_TYPE,
                    )
                    slots = perfect_hash.compute_slots(
                        hashes,
                        displacements[perfect_hash.compute_buckets(hashes, num_keys)],
                        num_keys,
                    )
                    entries = np.frombuffer(
                        index_bytes, ENTRY_DTYPE, offset=_entries_offset(num_keys)
                    )[slots]
                    is_match = entries["fingerprint"] == hashes[:, 0]
                    yield *batch.filter(is_match).columns[:2], *[
                        entries[name][is_match].astype(np.int64)
                        for name in _LOCATION_FIELDS
                    ]

        def read_tokens(batches: Iterator[pa.RecordBatch]):
            for shard_id, batch in iter_key_runs(batches, "shard"):
                offsets, lengths = (
                    batch["offset"].to_numpy(),
                    batch["n_tokens"].to_numpy(),
                )
                with open_file(self.shard_path(shard_id)) as shard:
                    for chunk in slice_by_size(lengths, _ID_BATCH_SIZE):
                        ids = [
                            _read(shard, id_type, *span)
                            for span in zip(offsets[chunk], lengths[chunk])
                        ]
                        ids = as_binaries(
                            np.concatenate(ids, dtype=ID_DTYPE), lengths[chunk]
                        )
                        yield *batch[chunk].select(
                            ["doc_id", "copy", "start", "n_tokens"]
                        ).columns, ids

        id_type = np.dtype(self.id_type)
        routed_keys = (
            self._routed(keys)
            .hint("rebalance", "index_file")
            .sortWithinPartitions("index_file")
        )
        location_schema = StructType.fromDDL(
            ", ".join(f"{name} long" for name in _LOCATION_FIELDS)
        )
        locations = map_batches(
            routed_keys, lookup_locations, StructType([*keys.schema, *location_schema])
        )
        # Small location rows expand into many token ids, so the partition count must not be based on their size.
        num_partitions = max(
            keys.sparkSession.sparkContext.defaultParallelism * 4, self.index_files
        )
        locations = locations.repartition(
            num_partitions, "shard", F.shiftright("offset", 18)
        )
        output_schema = StructType(
            [*keys.schema, *StructType.fromDDL("start long, n_tokens long, ids binary")]
        )
        return map_batches(
            locations.sortWithinPartitions("shard", "offset"),
            read_tokens,
            output_schema,
        )

    def shard_path(self, shard_id: int) -> str:
        """Return the path of a shard file."""
        return f"{self.folder}/shards/{shard_id:06d}.ids"

    def _index_path(self, file_id: int) -> str:
        return f"{self.folder}/index/{file_id:06d}.mph"

    def _routed(self, keys: DataFrame) -> DataFrame:
        index_file = F.pmod(F.xxhash64(_key_text()), F.lit(self.index_files))
        return keys.withColumns({"key_text": _key_text(), "index_file": index_file})

    def _write_shards(self, docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
        """Range-partition by `doc_id`, stream each partition to one shard and return the document locations."""
        tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(tokenizer)

        def write_partition(batches: Iterator[pa.RecordBatch]):
            first_batch = next(batches, None)
            if first_batch is None:
                return
            with create_file(self.shard_path(first_batch["shard"][0].as_py())) as shard:
                tokens_written = 0
                for batch in iter_text_slices(chain([first_batch], batches)):
                    ids, lengths = worker_encoder(tokenizer_broadcast.value).encode(
                        batch["text"], end_id
                    )
                    shard.write(ids.astype(self.id_type))
                    yield batch["doc_id"], batch[
                        "shard"
                    ], lengths, tokens_written + lengths_to_offsets(lengths)[:-1]
                    tokens_written += len(ids)

        # The row id is a tiebreaker that lets range partitioning split any number of duplicate rows, avoiding skew.
        sort_cols = ["doc_id", "text_hash", "row"]
        texts = docs.select("doc_id", sanitise_text().alias("text"))
        texts = numbered(
            texts.withColumn("text_hash", F.xxhash64("text")), "doc_id", "text_hash"
        )
        texts = texts.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
        schema = StructType(
            [
                texts.schema["doc_id"],
                *StructType.fromDDL("shard long, n_tokens long, offset long"),
            ]
        )
        return map_batches(
            texts.select("doc_id", "text", F.spark_partition_id().alias("shard")),
            write_partition,
            schema,
        )

    def _write_index(self, locations: DataFrame) -> None:
        def write_index_file(group_key: tuple[pa.Scalar], rows: pa.Table) -> pa.Table:
            rows = rows.drop_null()
            hashes = _hashes(rows["key_text"].to_pylist())
            displacements = perfect_hash.find_displacements(hashes)
            slots = perfect_hash.compute_slots(
                hashes,
                displacements[perfect_hash.compute_buckets(hashes, len(rows))],
                len(rows),
            )
            entries = np.zeros(len(rows), ENTRY_DTYPE)
            entries["fingerprint"][slots] = hashes[:, 0]
            for name in _LOCATION_FIELDS:
                entries[name][slots] = rows[name].to_numpy()
            header = len(rows).to_bytes(_HEADER_BYTES, "little")
            write_file(
                self._index_path(group_key[0].as_py()),
                header + displacements.tobytes() + entries.tobytes(),
            )
            return pa.table({"keys": [len(rows)]})

        # One placeholder row per file ensures empty index files are written too, so a missing file is always an error.
        placeholders = locations.sparkSession.range(self.index_files).toDF("index_file")
        index_rows = (
            self._routed(locations)
            .select("index_file", "key_text", *_LOCATION_FIELDS)
            .unionByName(placeholders, True)
        )
        index_rows.groupBy("index_file").applyInArrow(
            write_index_file, "keys long"
        ).agg(F.sum("keys")).collect()


def _read(
    file: pa.NativeFile, dtype: np.dtype, start: int, count: int, byte_offset: int = 0
) -> np.ndarray:
    return np.frombuffer(
        file.read_at(
            int(count) * dtype.itemsize, byte_offset + int(start) * dtype.itemsize
        ),
        dtype,
        count,
    )


def _with_start_and_copy(locations: DataFrame) -> DataFrame:
    """Add each document's global token offset (`start`) and its index among rows with the same id (`copy`)."""
    locations = with_running_totals(
        locations, ["shard", "offset"], {"end": F.col("n_tokens"), "row": F.lit(1)}
    )
    doc_id_stats = locations.groupBy("doc_id").agg(
        F.min("row").alias("first_row"), F.count("*").alias("rows")
    )
    locations = join_salted(
        locations, doc_id_stats.filter("rows > 1"), ["doc_id"], ["row"], "left"
    )
    copy = F.coalesce(F.col("row") - F.col("first_row"), F.lit(0))
    locations = locations.withColumns(
        {"copy": copy, "start": F.col("end") - F.col("n_tokens")}
    )
    return materialize(locations.select("doc_id", "copy", *_LOCATION_FIELDS), "places")
