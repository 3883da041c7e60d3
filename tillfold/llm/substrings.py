"""Multi-index hashing for batched Hamming radius search over binary codes. Each code is a row of 64-bit words."""

import math
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tillfold.llm.arrays import (
    as_binaries,
    flatten_bytes,
    lengths_to_offsets,
    ranges,
    sort_order,
)
from tillfold.llm.tasks import slice_by_size

SUBSTRING_BITS = 16

_PROBE_BATCH_SIZE = 1 << 15
_QUERY_BATCH_SIZE = 128


def codes_from_arrow(codes: pa.BinaryArray) -> np.ndarray:
    """Convert a non-empty Arrow binary array to a uint64 matrix with one code per row."""
    return flatten_bytes(codes.cast(pa.binary()))[0].view("<u8").reshape(len(codes), -1)


def codes_to_arrow(codes: np.ndarray) -> pa.BinaryArray:
    """Convert a matrix of codes to an Arrow binary array."""
    return as_binaries(codes.ravel(), np.full(len(codes), codes.shape[1]))


def distances(codes: np.ndarray, other_codes: np.ndarray) -> np.ndarray:
    """Compute row-wise Hamming distances between `codes` and `other_codes`, which may be a single code."""
    return sum(
        np.bitwise_count(left ^ right).astype(np.int32)
        for left, right in zip(codes.T, other_codes.T)
    )


@lru_cache(maxsize=64)
def flips(width: int, errors: int) -> np.ndarray:
    """Return all `width`-bit masks with at most `errors` bits set."""
    masks = np.zeros(int(errors >= 0), np.int64)
    for bit in range(width):
        masks = np.r_[masks, masks[np.bitwise_count(masks) < errors] | 1 << bit]
    return masks


def allocate_search_radii(radius: int, num_substrings: int) -> list[int]:
    """Return a search radius per substring such that no code within `radius` is missed; -1 skips the substring.

    By the pigeonhole principle, with radius = num_substrings * base_radius + remainder, a matching code is within
    `base_radius` bits on one of the first remainder + 1 substrings, or within `base_radius - 1` on one of the others.
    """
    base_radius, remainder = divmod(radius, num_substrings)
    return [base_radius - (i > remainder) for i in range(num_substrings)]


class Substring(NamedTuple):
    """A contiguous bit range of a code, narrower than 64 bits."""

    start: int
    width: int

    def of(self, codes: np.ndarray) -> np.ndarray:
        """Extract this substring from each code as an integer."""
        word_index, shift = divmod(self.start, 64)
        values = codes[:, word_index] >> shift
        if shift + self.width > 64:
            values |= codes[:, word_index + 1] << 64 - shift
        return (values & (1 << self.width) - 1).astype(np.int64)


def split_into_substrings(num_bits: int, width: int) -> list[Substring]:
    """Split a code as evenly as possible into the fewest substrings of at most `width` bits."""
    count = math.ceil(num_bits / width)
    return [
        Substring(start, end - start)
        for start, end in pairwise(num_bits * i // count for i in range(count + 1))
    ]


class SubstringTable:
    """A lookup table that buckets codes by the value of one substring."""

    def __init__(self, codes: np.ndarray, substring: Substring):
        values = substring.of(codes)
        self._substring = substring
        self._places = sort_order([values])
        self._codes = codes.take(self._places, axis=0)
        self._sizes = np.bincount(values, minlength=1 << substring.width)
        self._starts = lengths_to_offsets(self._sizes)
        self._filled = self._sizes > 0

    def probe(
        self, queries: np.ndarray, errors: int, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield query and stored-code indices of pairs within `errors` bits on this substring and `radius` overall.

        Pairs are yielded in batches of bounded size, regardless of the radius or bucket skew.
        """
        masks = flips(self._substring.width, errors)
        values = self._substring.of(queries)
        for batch in slice_by_size(
            np.full(len(queries), len(masks)), _PROBE_BATCH_SIZE
        ):
            buckets = values[batch, None] ^ masks
            probes = np.flatnonzero(self._filled.take(buckets))
            probe_query_ids = probes // max(len(masks), 1) + batch.start
            buckets = buckets.take(probes)
            starts = self._starts.take(buckets)
            sizes = self._sizes.take(buckets)
            is_oversized = sizes.sum() > 4 * _PROBE_BATCH_SIZE
            for chunk in (
                slice_by_size(sizes, _PROBE_BATCH_SIZE)
                if is_oversized
                else [slice(None)]
            ):
                query_ids = np.repeat(probe_query_ids[chunk], sizes[chunk])
                candidates = ranges(starts[chunk], sizes[chunk])
                pair_distances = distances(
                    self._codes.take(candidates, axis=0),
                    queries.take(query_ids, axis=0),
                )
                matches = np.flatnonzero(pair_distances <= radius)
                yield query_ids[matches], self._places[candidates[matches]]


class SubstringTables:
    """A multi-index over a set of codes, with one `SubstringTable` per substring."""

    def __init__(self, codes: np.ndarray):
        self._size = len(codes)
        self._tables = [
            SubstringTable(codes, substring)
            for substring in split_into_substrings(64 * codes.shape[1], SUBSTRING_BITS)
        ]

    def within(self, queries: np.ndarray, radius: int) -> Iterator[np.ndarray]:
        """For each query, yield the indices of all stored codes within Hamming distance `radius`."""
        for start in range(0, len(queries), _QUERY_BATCH_SIZE):
            batch = queries[start : start + _QUERY_BATCH_SIZE]
            match_mask = np.zeros((len(batch), self._size), bool)
            for table, errors in zip(
                self._tables, allocate_search_radii(radius, len(self._tables))
            ):
                for query_ids, code_ids in table.probe(batch, errors, radius):
                    match_mask.put(query_ids * self._size + code_ids, True)
            yield from map(np.flatnonzero, match_mask)
