"""A minimal acyclic finite-state transducer from words to id sequences (Mihov and Maurel, 2001), in a flat file.

Each id is emitted on the earliest arc that determines it, and equivalent states are merged, so words share
both prefixes and suffixes.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import chain, groupby
from os.path import commonprefix

import numpy as np
import pyarrow as pa

from tillfold.llm.arrays import (
    as_lists,
    flatten_bytes,
    lengths_to_offsets,
    ranges,
    sum_runs,
)

# Arc labels are the bytes of a word followed by this end-of-word marker, which never occurs in valid UTF-8.
_END_MARKER = 0xFF
_CELL_DTYPE = np.dtype("<i4")


@dataclass(frozen=True)
class Transducer:
    """A transducer whose arcs are sorted by `keys`, where key = 256 * state + label. The last state is the start state.

    Arc i leads to the state `targets[i]` and emits `outputs[output_starts[i]:output_starts[i + 1]]`.
    """

    states: int
    keys: np.ndarray
    targets: np.ndarray
    output_starts: np.ndarray
    outputs: np.ndarray

    @classmethod
    def compile(cls, lexicon: Mapping[str, Sequence[int]]) -> "Transducer":
        """Build the minimal transducer that maps exactly the words in `lexicon` to their ids."""
        state_registry: dict[tuple, int] = {(): 0}

        def build_state(
            entries: list[tuple[bytes, tuple]], depth: int, num_emitted: int
        ) -> int:
            arcs = []
            for label, group in groupby(entries, lambda entry: entry[0][depth]):
                group = list(group)
                output_prefix = (
                    group[0][1]
                    if len(group) == 1
                    else commonprefix([ids for _, ids in group])
                )
                target = (
                    0
                    if label == _END_MARKER
                    else build_state(group, depth + 1, len(output_prefix))
                )
                arcs.append((label, target, output_prefix[num_emitted:]))
            return state_registry.setdefault(tuple(arcs), len(state_registry))

        build_state(
            sorted(
                (word.encode() + bytes([_END_MARKER]), tuple(ids))
                for word, ids in lexicon.items()
            ),
            0,
            0,
        )
        arcs = [
            (256 * state + label, *rest)
            for out_arcs, state in state_registry.items()
            for label, *rest in out_arcs
        ]
        keys, targets, outputs = zip(*arcs) if arcs else ((), (), ())
        arrays = (
            keys,
            targets,
            lengths_to_offsets([len(ids) for ids in outputs]),
            list(chain.from_iterable(outputs)),
        )
        return cls(
            len(state_registry), *[np.array(values, _CELL_DTYPE) for values in arrays]
        )

    def to_bytes(self) -> bytes:
        """Serialize the state and arc counts followed by the four arrays, all as little-endian 32-bit integers."""
        parts = (
            [self.states, len(self.keys)],
            self.keys,
            self.targets,
            self.output_starts,
            self.outputs,
        )
        return np.concatenate(parts).astype(_CELL_DTYPE).tobytes()

    @classmethod
    def memory_map(cls, path: str) -> "Transducer":
        """Memory-map a local file in the `to_bytes` format, so that all workers on a host share one copy."""
        data = np.asarray(np.memmap(path, _CELL_DTYPE, "r"))
        num_states, num_arcs = data[:2].tolist()
        return cls(
            num_states, *np.split(data[2:], [num_arcs, 2 * num_arcs, 3 * num_arcs + 1])
        )

    def look_up(self, words: pa.StringArray) -> tuple[np.ndarray, pa.ListArray]:
        """Look up all words in one vectorised traversal. Return a mask of the accepted words, and their ids."""
        labels, lengths = flatten_bytes(words)
        labels = np.insert(labels, lengths_to_offsets(lengths)[1:], _END_MARKER)
        lengths = lengths + 1
        starts = lengths_to_offsets(lengths)
        arcs = np.full(len(labels), -1)
        positions = starts[:-1] if len(self.keys) else starts[:0]
        states = np.full(len(positions), self.states - 1, _CELL_DTYPE)
        while len(positions):
            lookup_keys = 256 * states + labels[positions]
            candidate_arcs = np.searchsorted(self.keys, lookup_keys).clip(
                max=len(self.keys) - 1
            )
            has_arc = self.keys[candidate_arcs] == lookup_keys
            arcs[positions[has_arc]] = candidate_arcs[has_arc]
            is_active = has_arc & (labels[positions] != _END_MARKER)
            positions = positions[is_active] + 1
            states = self.targets[candidate_arcs[is_active]]
        is_accepted = arcs[starts[1:] - 1] >= 0
        arcs = arcs[np.repeat(is_accepted, lengths)]
        output_lengths = self.output_starts[arcs + 1] - self.output_starts[arcs]
        ids = self.outputs[ranges(self.output_starts[arcs], output_lengths)]
        return is_accepted, as_lists(
            ids, sum_runs(output_lengths, lengths[is_accepted])
        )
