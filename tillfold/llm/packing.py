"""Pack tokenised documents into fixed-capacity sequences, splitting only documents that exceed the capacity.

Only the length histogram, which has at most one entry per possible length, is collected to the driver. The packing
plan built from it is broadcast, and each piece is assigned a position by its rank among pieces of the same length.
"""

from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillfold.llm.arrays import as_binaries, lengths_to_run_ids, ranges
from tillfold.llm.cutting_stock import plan_sequences
from tillfold.llm.storage import resolve_output_folder, read_shard
from tillfold.llm.tasks import (
    map_batches,
    iter_key_runs,
    iter_text_slices,
    sanitise_text,
)
from tillfold.llm.tokenizing import worker_encoder
from tillfold.operators.partitioning import spread
from tillfold.sinks.scratch import materialize

_RUN_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "first_sequence",
    "per_sequence",
    "first_offset",
)
# Rank pieces in buckets of 2^16 rows to avoid skew: a common length is never ranked by a single task.
_RANK_BUCKET_BITS = 16


def chunk_documents(
    docs: DataFrame, tokenizer: str, end_id: int, capacity: int
) -> DataFrame:
    """Tokenise each row's `text`, append `end_id`, and split the ids into pieces of `capacity` plus a remainder.

    Returns `doc_id`, `piece` (zero-based), `start` (token offset in the document), `length` and `ids` (binary,
    little-endian uint32). An empty or null text yields one piece containing only the end id. Rows with a null or
    duplicate `doc_id` get no special handling. `tokenizer` is the JSON definition of a `tokenizers` tokenizer.
    """
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def chunk_batches(batches: Iterator[pa.RecordBatch]):
        for batch in iter_text_slices(batches):
            ids, doc_lengths = worker_encoder(tokenizer_broadcast.value).encode(
                batch["text"], end_id
            )
            piece_counts = -(-doc_lengths // capacity)
            doc_idx = lengths_to_run_ids(piece_counts)
            piece_idx = ranges(np.zeros_like(piece_counts), piece_counts)
            lengths = np.minimum(doc_lengths[doc_idx] - piece_idx * capacity, capacity)
            yield batch["doc_id"].take(
                doc_idx
            ), piece_idx, piece_idx * capacity, lengths, as_binaries(ids, lengths)

    texts = spread(docs.select("doc_id", sanitise_text().alias("text")))
    piece_schema = StructType.fromDDL("piece int, start long, length long, ids binary")
    return map_batches(
        texts, chunk_batches, StructType([texts.schema["doc_id"], *piece_schema])
    )


def _runs(plan: list[tuple[Counter, int]]) -> pa.Table:
    """Convert the plan to rank ranges of equal-length pieces that fill the same slots of consecutive sequences."""
    runs, next_rank, first_sequence = [], Counter(), 0
    for pattern, n_sequences in plan:
        offset = 0
        for length, count in sorted(pattern.items(), reverse=True):
            runs.append(
                (
                    length,
                    next_rank[length],
                    next_rank[length] + count * n_sequences,
                    first_sequence,
                    count,
                    offset,
                )
            )
            next_rank[length] += count * n_sequences
            offset += count * length
        first_sequence += n_sequences
    return pa.table(
        list(np.array(runs, np.int64).reshape(-1, len(_RUN_COLUMNS)).T), _RUN_COLUMNS
    )


def _stored(pieces: DataFrame) -> DataFrame:
    """Materialize each piece's `content` and `length` with a `row` id, consecutive within its bucket (`stretch`)."""
    content = F.struct(
        *[
            pieces[name]
            for name in pieces.columns
            if name not in ("sequence_id", "offset")
        ]
    )
    rows = pieces.select(
        content.alias("content"), "length", F.monotonically_increasing_id().alias("row")
    )
    return materialize(rows, "pieces").withColumn(
        "stretch", F.shiftright("row", _RANK_BUCKET_BITS)
    )


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each row a `sequence_id` and an `offset` within that sequence.

    Rows need a `length` from 1 to `capacity`; other columns pass through. Sequences are numbered from 0 and have no
    gaps. Pieces of equal length are assigned in read order. Existing `sequence_id` and `offset` columns are
    replaced, and empty input returns no rows.
    """
    rows = _stored(pieces)
    counts = rows.groupBy("length", "stretch").count()
    histogram = dict(
        counts.groupBy("length").sum("count").limit(capacity + 1).collect()
    )
    if any(length is None or not 1 <= length <= capacity for length in histogram):
        raise ValueError(f"Every piece must have a length from 1 to {capacity}")
    # Each plan step exhausts a length or a pattern, so the run count is bounded by the capacity, not the piece count.
    runs = pieces.sparkSession.createDataFrame(
        _runs(plan_sequences(histogram, capacity))
    )

    bucket_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("stretch")
    ) - F.col("count")
    rank_in_bucket = (
        F.row_number().over(Window.partitionBy("length", "stretch").orderBy("row")) - 1
    )
    ranked = rows.join(
        counts.withColumn("before", bucket_offset), ["length", "stretch"]
    )
    ranked = ranked.withColumn("rank", F.col("before") + rank_in_bucket)
    rank_in_run = F.col("rank") - F.col("first_rank")
    slot = rank_in_run % F.col("per_sequence")
    return (
        ranked.join(F.broadcast(runs), "length")
        .filter("rank >= first_rank AND rank < end_rank")
        .select(
            "content.*",
            (
                F.col("first_sequence") + F.expr("(rank - first_rank) DIV per_sequence")
            ).alias("sequence_id"),
            (F.col("first_offset") + slot * F.col("length")).alias("offset"),
        )
    )


def pack_in_place(pieces: DataFrame, capacity: int) -> DataFrame:
    """Apply `pack` to wide rows, such as pieces with their token ids, without shuffling them.

    Only the lengths are packed. The assignments are written partitioned by bucket, and each task loads the
    partitions for its own rows.
    """
    rows = _stored(pieces)
    folder = resolve_output_folder(pieces.sparkSession, None, "places")
    assignments = pack(rows.selectExpr("stretch AS shard", "row", "length"), capacity)
    assignments.repartition("shard").write.parquet(
        f"{folder}/rows", partitionBy="shard"
    )

    def attach_assignments(batches: Iterator[pa.RecordBatch]):
        load_assignments = lru_cache(1)(
            lambda bucket: read_shard(f"{folder}/rows", bucket).sort_by("row")
        )
        for bucket, batch in iter_key_runs(batches, "stretch"):
            matched = load_assignments(bucket).take(
                batch["row"].to_numpy() - (bucket << _RANK_BUCKET_BITS)
            )
            yield batch["content"], matched["sequence_id"].to_numpy(), matched[
                "offset"
            ].to_numpy()

    schema = StructType(
        [rows.schema["content"], *StructType.fromDDL("sequence_id long, offset long")]
    )
    return map_batches(rows.drop("length"), attach_assignments, schema).select(
        "content.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with the concatenated `ids` and start `offsets` of its pieces."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    sequence_tokens = F.aggregate(
        sorted_pieces["ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return packed.groupBy("sequence_id").agg(
        sequence_tokens.alias("ids"), sorted_pieces["offset"].alias("offsets")
    )
