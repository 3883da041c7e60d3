"""Split text files of any size into numbered records, reading each file in parallel across tasks.

A task that starts mid-file cannot tell whether it is inside a comment or a quoted field, where record start markers
must be ignored. Each block is therefore first scanned once per possible initial state. Chaining these small summaries
in file order resolves each block's actual state and the number of preceding records. Records are then extracted
locally within each block, and only those that cross a block boundary are shuffled.
"""

import re
import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillfold.operators.partitioning import limit_arrow_batch_size, spread
from tillfold.sinks.scratch import materialize

# Pickle this module's functions by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_BYTES = 2 * 2**20

_MAX_BROADCAST_BLOCKS = 2**20
_DEFAULT_SCAN_STATE = 0
_FILE_PREFIX_BYTES = 256
# Readers decompress a whole row group at once. Parquet sizes row groups after compression, so cap them by row count.
_BLOCK_WRITE_OPTIONS = {
    "parquet.block.row.count.limit": 8 * 2**20,
    "maxRecordsPerFile": 128 * 2**20,
}
_BLOCK_KEY_FIELDS = {"file_key": pa.int64(), "split": pa.int64(), "block": pa.int64()}
_SCAN_RESULT_TYPE = pa.struct(
    dict.fromkeys(("state", "records", "first", "last"), pa.int32())
)
# Per file, `unread` sums to the number of bytes dropped by the text reader. `endings` is indexed by initial state.
_BLOCK_SUMMARY_FIELDS = {
    "unread": pa.int64(),
    "opening": pa.binary(),
    "endings": pa.list_(pa.list_(_SCAN_RESULT_TYPE)),
}
_BLOCK_SCHEMA = pa.schema(
    {**_BLOCK_KEY_FIELDS, **_BLOCK_SUMMARY_FIELDS, "text": pa.binary()}
)
_PLAN_SCHEMA = pa.schema(
    [
        *_BLOCK_KEY_FIELDS.items(),
        *_SCAN_RESULT_TYPE,
        ("before", pa.int64()),
        ("lost", pa.binary()),
        ("opening", pa.binary()),
    ]
)
_RECORD_SCHEMA = pa.schema(
    {"file_key": pa.int64(), "record_no": pa.int64(), "text": pa.binary()}
)


@dataclass(frozen=True)
class RecordSyntax:
    """Regex patterns that define record boundaries. They must not contain capturing groups.

    Attributes:
        separator: A frequent ASCII character before which a file can be split without breaking a marker.
        start: The marker that starts a record. The record extends to the next start marker.
        hidden: One pair of patterns per type of escaped region, in which start markers are ignored: its opening
            marker, and the remainder through its closing marker. An opening marker that is never closed has no effect.
    """

    separator: bytes
    start: bytes
    hidden: tuple[tuple[bytes, bytes], ...]

    def scan(self, text: bytes, state: int) -> tuple[list[int], dict[int, int]]:
        """Find candidate record offsets in a block, given its initial `state`: 0, or a 1-based index into `hidden`.

        Also returns the possible end states, each mapped to the number of offsets that are valid in that case. The
        actual end state is the first one that a later block closes, or else the last one, which is unescaped text.
        """
        escaped_prefix = re.match(
            self.hidden[state - 1][1] if state else b"", text, re.DOTALL
        )
        if not escaped_prefix:
            return [], {state: 0}
        pattern = b"|".join(
            [self.start + b"()", *[b"%s(?:%s|())" % region for region in self.hidden]]
        )
        offsets, end_states = [], {}
        for match in re.compile(pattern, re.DOTALL).finditer(
            text, escaped_prefix.end()
        ):
            if match.lastindex == 1:
                offsets.append(match.start())
            elif match.lastindex:
                end_states.setdefault(match.lastindex - 1, len(offsets))
        return offsets, end_states | {_DEFAULT_SCAN_STATE: len(offsets)}


@dataclass(frozen=True)
class SplitRecords:
    """The result of `read_records`. `file_key` is the `xxhash64` of a file's `_metadata.file_path`.

    Attributes:
        records: `file_key`, `record_no` and the binary `text`. Record 0 is the content before the first record.
        openings: `file_key` and `opening`, the leading bytes of each non-empty file.
    """

    records: DataFrame
    openings: DataFrame


def _reassemble_split_texts(
    separator: bytes, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[tuple, bytes]]:
    """Concatenate the text reader's rows into chunks, each keyed by its file, split and file size."""
    for batch in batches:
        *keys, pieces = (
            column.to_numpy(zero_copy_only=False) for column in batch.columns
        )
        keys = np.stack(keys, axis=1)
        boundaries = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
        for start, end in pairwise([0, *boundaries, len(pieces)]):
            yield tuple(keys[start].tolist()), separator + separator.join(
                pieces[start:end]
            )


def _iter_blocks(
    chunks: Iterator[bytes], separator: bytes, size: int
) -> Iterator[bytes]:
    buffer = b""
    for chunk in chunks:
        buffer, start = buffer + chunk, 0
        while (end := buffer.find(separator, start + size)) > 0:
            yield buffer[start:end]
            start = end
        buffer = buffer[start:]
    yield buffer


def _scan_blocks(
    syntax: RecordSyntax, size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for (file_key, split, file_size), chunks in groupby(
        _reassemble_split_texts(syntax.separator, batches), itemgetter(0)
    ):
        for block_index, text in enumerate(
            _iter_blocks(map(itemgetter(1), chunks), syntax.separator, size)
        ):
            is_first_block = split == block_index == 0
            text = text[is_first_block:]
            scan_results = []
            for state in range(len(syntax.hidden) + 1):
                offsets, counts = syntax.scan(text, state)
                bounds = {
                    count: (offsets[0], offsets[count - 1]) if count else (None, None)
                    for count in counts.values()
                }
                scan_results.append(
                    [
                        (end_state, count, *bounds[count])
                        for end_state, count in counts.items()
                    ]
                )
            unread_bytes = file_size * is_first_block - len(text)
            file_prefix = text[:_FILE_PREFIX_BYTES] if is_first_block else None
            row = (
                file_key,
                split,
                block_index,
                unread_bytes,
                file_prefix,
                scan_results,
                text,
            )
            yield pa.record_batch([[value] for value in row], _BLOCK_SCHEMA)


def _resolve_block_states(separator: bytes, blocks: pa.Table) -> pa.Table:
    """Resolve the initial `state`, record count (`records`) and record offset (`before`) of each block in one file."""
    blocks = blocks.sort_by(
        [("split", "ascending"), ("block", "ascending")]
    ).to_pylist()
    last_closing_block = {_DEFAULT_SCAN_STATE: len(blocks)}
    for index, block in enumerate(blocks):
        closed_states = [
            initial
            for initial, results in enumerate(block["endings"])
            if initial and results[-1]["state"] == _DEFAULT_SCAN_STATE
        ]
        last_closing_block |= dict.fromkeys(closed_states, index)
    plan, state, record_offset = [], _DEFAULT_SCAN_STATE, 0
    for index, block in enumerate(blocks):
        scan_result = next(
            result
            for result in block["endings"][state]
            if last_closing_block.get(result["state"], 0) > index
        )
        plan.append(
            block | scan_result | {"state": state, "before": record_offset, "lost": b""}
        )
        state, record_offset = (
            scan_result["state"],
            record_offset + scan_result["records"],
        )
    # The text reader drops a byte order mark (three bytes) and a trailing separator (one byte). Restore the separator.
    if sum(block["unread"] for block in blocks) in (1, 4):
        plan[-1]["lost"] = separator
    return pa.Table.from_pylist(plan, _PLAN_SCHEMA)


def _extract_block_records(
    syntax: RecordSyntax, per_row: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the records that are fully contained in a single block."""
    for batch in batches:
        for row_index in range(len(batch)):
            (block,) = batch.slice(row_index, 1).to_pylist()
            offsets = syntax.scan(block["text"], block["state"])[0][: block["records"]]
            texts = [
                block["text"][start:end]
                for start, end in pairwise([*offsets[:-1:per_row], offsets[-1]])
            ]
            record_numbers = block["before"] + 1 + per_row * np.arange(len(texts))
            yield pa.record_batch(
                [np.full(len(texts), block["file_key"]), record_numbers, texts],
                _RECORD_SCHEMA,
            )


def _merge_cross_block_records(blocks_df: DataFrame) -> DataFrame:
    """Concatenate each block's last record with its continuation in later blocks, up to the next record start."""
    text = F.concat("text", "lost")
    head = F.struct(
        F.col("before").alias("record_no"),
        F.coalesce(F.substring(text, 1, "first"), text).alias("part"),
    )
    tail = F.struct(
        F.expr("before + records AS record_no"),
        F.substr(text, F.col("last") + 1).alias("part"),
    )
    parts_df = blocks_df.select(
        *_BLOCK_KEY_FIELDS, F.inline(F.array(head, tail))
    ).where(F.col("part").isNotNull())
    sorted_parts = F.sort_array(
        F.collect_list(
            F.struct("split", "block", F.col("part").cast("string").alias("part"))
        )
    )
    return parts_df.groupBy("file_key", "record_no").agg(
        F.array_join(sorted_parts["part"], "").cast("binary").alias("text")
    )


def read_records(
    spark: SparkSession,
    paths: str | list[str],
    syntax: RecordSyntax,
    per_row: int = 1,
    block_bytes: int = BLOCK_BYTES,
) -> SplitRecords:
    """Split files into records, numbered from 1 within each file.

    Concatenating a file's rows reproduces the file without its byte order mark. Files are read once, using Spark's
    input splits, and materialized as compressed blocks on shared storage. Neither the splits nor `block_bytes` affect
    the records. Each row holds up to `per_row` records and takes the number of the first. A single record must fit
    in a task's memory, as must the small block summaries of one file.
    """
    limit_arrow_batch_size(spark)
    pieces_df = spark.read.text(paths, lineSep=syntax.separator.decode()).select(
        F.xxhash64("_metadata.file_path"),
        "_metadata.file_block_start",
        "_metadata.file_size",
        F.expr("binary(value)"),
    )
    blocks_df = pieces_df.toDF("file_key", "split", "file_size", "piece")
    blocks_df = blocks_df.mapInArrow(
        partial(_scan_blocks, syntax, block_bytes), from_arrow_schema(_BLOCK_SCHEMA)
    )
    write_options = {
        option: str(max(size // block_bytes, 1))
        for option, size in _BLOCK_WRITE_OPTIONS.items()
    }
    observation = Observation()
    blocks_df = materialize(
        blocks_df.observe(observation, F.count("*").alias("blocks")),
        "blocks",
        **write_options,
    )

    summaries_by_file = blocks_df.drop("text").groupBy("file_key")
    plan_df = summaries_by_file.applyInArrow(
        lambda group: _resolve_block_states(syntax.separator, group),
        from_arrow_schema(_PLAN_SCHEMA),
    )
    plan_df = materialize(plan_df, "block-plan")
    # Prefer a broadcast join: any other would shuffle and sort all the text, in tasks sized by its compressed bytes.
    lookup_df = (
        F.broadcast(plan_df.drop("opening"))
        if observation.get["blocks"] <= _MAX_BROADCAST_BLOCKS
        else plan_df.drop("opening")
    )

    def join_plan(df: DataFrame) -> DataFrame:
        return df.select(*_BLOCK_KEY_FIELDS, "text").join(
            lookup_df, list(_BLOCK_KEY_FIELDS)
        )

    in_block_df = join_plan(spread(blocks_df)).where(F.col("records") > 1)
    in_block_df = in_block_df.mapInArrow(
        partial(_extract_block_records, syntax, per_row),
        from_arrow_schema(_RECORD_SCHEMA),
    )
    file_prefixes_df = plan_df.where(F.col("opening").isNotNull()).select(
        "file_key", "opening"
    )
    return SplitRecords(
        in_block_df.union(_merge_cross_block_records(join_plan(blocks_df))),
        file_prefixes_df,
    )
