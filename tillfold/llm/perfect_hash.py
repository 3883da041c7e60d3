"""Minimal perfect hashing by hash and displace (Belazzougui, Botelho and Dietzfelbinger, 2009).

Each key has two independent 64-bit hashes. The first selects a bucket of about two keys. The second is mixed with
the bucket's displacement to give the slot; a single-key bucket stores the slot directly, encoded as a negative
number. n keys map to exactly the slots 0 to n - 1, using two bytes per key.
"""

import numpy as np

from tillfold.llm.arrays import splitmix64, lengths_to_offsets

DISPLACEMENT_TYPE = np.dtype("<i4")

_MAX_DISPLACEMENT = 100_000


def bucket_count(keys: int) -> int:
    """Return the number of buckets, and therefore displacements, for the given number of keys."""
    return keys // 2 + 1


def compute_buckets(hashes: np.ndarray, keys: int) -> np.ndarray:
    """Return the bucket index of each hash pair, where `keys` is the total number of keys."""
    return (hashes[..., 0] % np.uint64(bucket_count(keys))).astype(np.int64)


def compute_slots(
    hashes: np.ndarray, displacements: np.ndarray, keys: int
) -> np.ndarray:
    """Return the slot of each hash pair, given its bucket's displacement. Unknown keys map to an arbitrary slot."""
    displaced = (
        splitmix64(hashes[..., 1] ^ splitmix64(displacements)) % np.uint64(keys)
    ).astype(np.int64)
    return np.where(displacements < 0, -1 - displacements, displaced)


def find_displacements(hashes: np.ndarray) -> np.ndarray:
    """Find displacements that map each distinct hash pair to a unique slot.

    Buckets are placed largest first. Each displacement is tried on all pending buckets of the same size at once,
    and is accepted for those whose slots are free and do not collide with another key's.
    """
    n_keys = len(hashes)
    buckets = compute_buckets(hashes, n_keys)
    sizes = np.bincount(buckets, minlength=bucket_count(n_keys))
    starts = lengths_to_offsets(sizes)
    hashes = hashes[np.argsort(buckets)]
    displacements = np.zeros(len(sizes), DISPLACEMENT_TYPE)
    occupied = np.zeros(n_keys, bool)
    for size in range(sizes.max(), 1, -1):
        pending = np.flatnonzero(sizes == size)
        while len(pending):
            displacements[pending] += 1
            if displacements[pending[0]] > _MAX_DISPLACEMENT:
                raise ValueError("The keys are not distinct")
            slots = compute_slots(
                hashes[starts[pending, None] + np.arange(size)],
                displacements[pending, None],
                n_keys,
            )
            candidates = np.flatnonzero(~occupied[slots].any(axis=1))
            _, inverse, slot_counts = np.unique(
                slots[candidates], return_inverse=True, return_counts=True
            )
            placed = candidates[
                (slot_counts[inverse].reshape(-1, size) == 1).all(axis=1)
            ]
            occupied[slots[placed]] = True
            pending = np.delete(pending, placed)
    displacements[sizes == 1] = -1 - np.flatnonzero(~occupied)
    return displacements
