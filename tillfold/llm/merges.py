"""Byte-pair encoding (BPE) merges. The lowest-ranked pair in a word is merged first; ties go to the leftmost."""

import heapq
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tillfold.llm.arrays import as_lists, flatten_bytes, lengths_to_offsets

# Words of up to this many bytes use vectorised merging; longer ones use a heap to stay O(n log n).
_SHORT_WORD_LENGTH = 48
_TOMBSTONE = -1


def _bytes_to_unicode() -> list[str]:
    """Map each byte to its vocabulary character: itself if visible in Latin-1, else a code point from U+0100 up."""
    remapped = [
        byte for byte in range(256) if chr(byte) == " " or not chr(byte).isprintable()
    ]
    return [
        chr(256 + remapped.index(byte) if byte in remapped else byte)
        for byte in range(256)
    ]


@dataclass(frozen=True)
class Merges:
    """The merge rules of a byte-level BPE model with an end-of-word suffix.

    Attributes:
        byte_ids: The token id of each byte inside a word (row 0) and at the end of a word (row 1).
        pairs: The sorted pairs of mergeable token ids, each packed as `left << 32 | right`.
        ranks: The merge rank of each entry in `pairs`.
        results: The merged token id, indexed by rank.
    """

    byte_ids: np.ndarray
    pairs: np.ndarray
    ranks: np.ndarray
    results: np.ndarray

    @classmethod
    def of(cls, model: dict) -> "Merges":
        """Build the merge rules from the `model` section of a tokenizer's JSON definition."""
        vocab = model["vocab"]
        suffix = model["end_of_word_suffix"]
        rules = [
            rule.split(" ") if isinstance(rule, str) else rule
            for rule in model["merges"]
        ]
        pair_to_rank = {
            vocab[left] << 32 | vocab[right]: rank
            for rank, (left, right) in enumerate(rules)
        }
        pairs, ranks = np.array(sorted(pair_to_rank.items())).T.copy()
        byte_ids = np.array(
            [
                [vocab[character + end] for character in _bytes_to_unicode()]
                for end in ("", suffix)
            ]
        )
        return cls(
            byte_ids,
            pairs,
            ranks,
            np.array([vocab[left + right] for left, right in rules]),
        )

    def encode(self, words: pa.StringArray) -> pa.ListArray:
        """Return the token ids of each word. Words must be non-empty."""
        data, lengths = flatten_bytes(words)
        offsets = lengths_to_offsets(lengths)
        symbols = self.byte_ids[0][data]
        symbols[offsets[1:] - 1] = self.byte_ids[1][data[offsets[1:] - 1]]
        ranks = self._rank(symbols, np.roll(symbols, -1))
        ranks[offsets[1:] - 1] = len(self.results)

        token_ids = np.full(len(data), _TOMBSTONE, np.int32)
        token_counts = np.zeros(len(words), np.int64)
        for word_idx in np.flatnonzero(lengths > _SHORT_WORD_LENGTH):
            span = slice(offsets[word_idx], offsets[word_idx + 1])
            token_ids[span] = self._merge_long(
                symbols[span].tolist(), ranks[span].tolist()
            )
            token_counts[word_idx] = np.count_nonzero(token_ids[span] != _TOMBSTONE)

        # Batch words of equal current length into a matrix. Each merge moves them into the next shorter batch.
        max_width = int(lengths[lengths <= _SHORT_WORD_LENGTH].max(initial=0))
        active = np.zeros(0, np.int64)
        state = np.zeros((2, 0, max_width), np.int64)
        for width in range(max_width, 0, -1):
            new_words = np.flatnonzero(lengths == width)
            positions = offsets[new_words, None] + np.arange(width)
            active = np.r_[active, new_words]
            state = np.hstack([state, [symbols[positions], ranks[positions]]])
            done = state[1].min(axis=1) == len(self.results)
            token_ids[offsets[active[done], None] + np.arange(width)] = state[0, done]
            token_counts[active[done]] = width
            active = active[~done]
            state = self._merge_once(state[:, ~done])
        return as_lists(token_ids[token_ids != _TOMBSTONE], token_counts)

    def _rank(self, left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray:
        """Look up each pair's merge rank, returning the number of rules as a sentinel if it has none."""
        pairs = left << 32 | right
        indices = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        return np.where(
            self.pairs[indices] == pairs, self.ranks[indices], len(self.results)
        )

    def _merge_once(self, state: np.ndarray) -> np.ndarray:
        """Apply one merge per word. `state` holds the symbols and the rank of each paired with its right neighbour."""
        _, num_words, width = state.shape
        rows = np.arange(num_words)
        merge_pos = state[1].argmin(axis=1)
        state[0, rows, merge_pos + 1] = self.results[state[1, rows, merge_pos]]
        state = state[:, np.arange(width) != merge_pos[:, None]].reshape(
            2, num_words, width - 1
        )
        for positions in (merge_pos - 1, merge_pos):
            in_bounds = (positions >= 0) & (positions < width - 2)
            words = rows[in_bounds]
            positions = positions[in_bounds]
            state[1, words, positions] = self._rank(
                state[0, words, positions], state[0, words, positions + 1]
            )
        return state

    def _merge_long(self, symbols: list[int], ranks: list[int]) -> list[int]:
        """Merge one word using a heap and a linked list, replacing removed symbols with `_TOMBSTONE`."""
        size, no_merge = len(symbols), len(self.results)
        prev_pos = list(range(-1, size))
        next_pos = list(range(1, size + 1))
        heap = sorted((rank, pos) for pos, rank in enumerate(ranks) if rank != no_merge)
        while heap:
            rank, pos = heapq.heappop(heap)
            if ranks[pos] != rank:
                continue
            right = next_pos[pos]
            symbols[pos], symbols[right] = int(self.results[rank]), _TOMBSTONE
            ranks[pos] = ranks[right] = no_merge
            next_pos[pos] = next_pos[right]
            prev_pos[next_pos[pos]] = pos
            for left in (prev_pos[pos], pos):
                if left >= 0 and next_pos[left] < size:
                    ranks[left] = int(
                        self._rank(symbols[left], symbols[next_pos[left]])
                    )
                    if ranks[left] != no_merge:
                        heapq.heappush(heap, (ranks[left], left))
        return symbols
