"""Compressed blocks for shuffling large numbers of small integer records.

One Spark row per n-gram takes at least 50 bytes. Sorted and compressed by byte plane, the same record
takes about five. Records are stored as an int64 matrix with one row per field.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard

from tillfold.llm.arrays import sum_runs, find_runs, sort_order
from tillfold.llm.tasks import iter_rows

BLOCKS_SCHEMA = "shard long, block binary"
RECORDS_PER_CHUNK = 1 << 20


def pack(records: np.ndarray) -> bytes:
    """Compress records into a block. The first field is delta-encoded, so records sorted by it compress best."""
    fields = [np.diff(records[0], prepend=0), *records[1:]]
    fields = [np.ascontiguousarray(field, "<i8").view("<u8") for field in fields]
    widths = [(int(field.max(initial=1)).bit_length() + 7) // 8 for field in fields]
    stream = zstandard.ZstdCompressor(level=1).compressobj(
        size=sum(widths) * len(fields[0])
    )
    parts = [bytes([len(widths), *widths])]
    for field, width in zip(fields, widths):
        for plane in field.view(np.uint8).reshape(-1, 8).T[:width]:
            parts += [
                stream.compress(plane.copy()),
                stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK),
            ]
    return b"".join([*parts, stream.flush()])


def unpack(block: bytes) -> np.ndarray:
    """Decompress a block created by `pack` into its records."""
    widths = block[1 : 1 + block[0]]
    payload = np.frombuffer(zstandard.decompress(block[1 + len(widths) :]), np.uint8)
    num_records = len(payload) // sum(widths)
    planes = iter(payload.reshape(sum(widths), num_records))
    records = np.zeros((len(widths), num_records, 8), np.uint8)
    for field, width in zip(records, widths):
        for byte_index in range(width):
            field[:, byte_index] = next(planes)
    records = records.view("<i8")[:, :, 0]
    np.cumsum(records[0], out=records[0])
    return records


def partition_records(
    records: np.ndarray,
    shard_ids: np.ndarray,
    transform: Callable[[np.ndarray], np.ndarray] | None = None,
) -> tuple[np.ndarray, list[bytes]]:
    """Partition records by shard into `BLOCKS_SCHEMA` columns, in input order unless `transform` sorts or merges them.

    `transform` is applied per shard, where the records fit in the CPU cache and take fewer passes to sort.
    """
    order = sort_order([shard_ids])
    # Scattering to one write position per shard causes far fewer cache misses than a random-access gather.
    destinations = np.empty_like(order)
    partitioned = np.empty((len(records) + 1, len(order)), np.int64)
    destinations[order] = np.arange(len(order))
    for output_field, field in zip(partitioned, [shard_ids, *records]):
        output_field[destinations] = field
    starts, lengths = find_runs(partitioned[:1])
    partitions = (
        partitioned[1:, start : start + length]
        for start, length in zip(starts, lengths)
    )
    return partitioned[0, starts], [
        pack(transform(partition) if transform else partition)
        for partition in partitions
    ]


def in_order(records: np.ndarray, keys: int) -> np.ndarray:
    """Stably sort records by their first `keys` fields."""
    return records.take(sort_order(records[:keys]), axis=1)


def add_up(records: np.ndarray, keys: int) -> np.ndarray:
    """Sort and group records by their first `keys` fields, summing the last field."""
    records = in_order(records, keys)
    starts, _ = find_runs(records[:keys])
    if len(starts) == records.shape[1]:
        return records
    aggregated = records.take(starts, axis=1)
    aggregated[-1] = np.add.reduceat(records[-1], starts)
    return aggregated


def _iter_chunks(blocks: Iterable[bytes]) -> Iterator[np.ndarray]:
    buffer, num_records = [], 0
    for block in blocks:
        buffer.append(unpack(block))
        num_records += buffer[-1].shape[1]
        if num_records >= RECORDS_PER_CHUNK:
            chunk = np.hstack(buffer)
            buffer = []
            num_records = 0
            yield chunk
    if buffer:
        chunk, buffer = np.hstack(buffer), []
        yield chunk


def group_by_shard(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, Iterator[np.ndarray]]]:
    """Yield each shard with its records in bounded chunks. Expects `BLOCKS_SCHEMA` batches sorted by shard."""
    for shard, rows in groupby(iter_rows(batches), itemgetter(0)):
        yield shard, _iter_chunks(block for _, block in rows)


def sum_by_shard(
    batches: Iterable[pa.RecordBatch], keys: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each shard with its records summed by key, chunk by chunk so that memory scales with distinct keys."""
    for shard, chunks in group_by_shard(batches):
        totals = add_up(next(chunks), keys)
        for chunk in chunks:
            totals = add_up(np.hstack([totals, chunk]), keys)
        yield shard, totals
