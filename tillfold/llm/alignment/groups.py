"""Align byte-level BPE (A) and SentencePiece (B) tokens into groups that cover the same bytes.

Neither tokenizer produces tokens that cross the word boundaries of `split_with_leading_space`. Each distinct word in a
slice is therefore encoded, grouped and linked once, and the per-text results are assembled from the per-word results.
"""

import json
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from sentencepiece import SentencePieceProcessor

from tillfold.functions import ColumnOrName
from tillfold.llm import blocks
from tillfold.llm.arrays import (
    as_binaries,
    as_lists,
    flatten_bytes,
    flatten_lists,
    lengths_to_offsets,
    lengths_to_run_ids,
    ranges,
    sum_runs,
)
from tillfold.llm.tasks import Columns, map_batches, slice_by_size, sanitise_text
from tillfold.llm.tokenizing import (
    WordCache,
    id_lists,
    make_library_encoder,
    read_tokenizer_file,
    supports_wordwise_encoding,
)
from tillfold.llm.words import Words, split_with_leading_space
from tillfold.operators.partitioning import spread

_SLICE_BYTES = 2 << 20
_SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
# Appending this protobuf fragment to a SentencePiece model sets `normalizer_spec.add_dummy_prefix` to false.
_NO_DUMMY_PREFIX_PROTO = b"\x1a\x02\x18\x00"
_ALIGNED_SCHEMA = (
    "n_a long, n_b long, n_groups long, n_links long, groups string, links binary"
)


@dataclass(frozen=True)
class TokenizerPair:
    """A byte-level BPE JSON definition without added tokens, and a SentencePiece model without a dummy prefix."""

    byte_level: str
    piece_model: bytes

    @classmethod
    def read(
        cls, byte_level_file: str, sentencepiece_file: str, folder: str | None = None
    ) -> "TokenizerPair":
        """Load both tokenizers with `read_tokenizer_file`, rejecting models that alter words or span boundaries."""
        config = json.loads(read_tokenizer_file(byte_level_file, folder)) | {
            "added_tokens": []
        }
        if not supports_wordwise_encoding(config) or config["model"].get(
            "end_of_word_suffix"
        ):
            raise ValueError(f"{byte_level_file} is not a plain byte-level BPE")
        model = read_tokenizer_file(sentencepiece_file, folder) + _NO_DUMMY_PREFIX_PROTO
        processor = SentencePieceProcessor(model_proto=model)
        spans_words = any(
            set(piece.lstrip()) & set(b" \n")
            for piece in _decode_sentencepiece_vocab(processor)
        )
        if (
            spans_words
            or processor.normalize("  a \n").replace(_SPACE_MARK, " ") != "  a \n"
        ):
            raise ValueError(
                f"{sentencepiece_file} changes white space or has pieces that span words"
            )
        return cls(json.dumps(config), model)


def _decode_byte_level_vocab(vocab: dict[str, int]) -> list[bytes]:
    """Return the bytes of each token id. Printable Latin-1 maps to itself, U+0100 onwards to the remaining bytes."""
    remapped_bytes = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    to_latin1 = dict(enumerate(remapped_bytes, 0x100))
    bytes_by_id = {
        token_id: token.translate(to_latin1).encode("latin-1")
        for token, token_id in vocab.items()
    }
    return [bytes_by_id.get(token_id, b"") for token_id in range(max(bytes_by_id) + 1)]


def _decode_sentencepiece_vocab(processor: SentencePieceProcessor) -> list[bytes]:
    pieces = processor.id_to_piece(list(range(len(processor))))
    return [
        (
            bytes.fromhex(piece[3:5])
            if processor.is_byte(token_id)
            else piece.replace(_SPACE_MARK, " ").encode()
        )
        for token_id, piece in enumerate(pieces)
    ]


def find_common_boundaries(
    a_ends: np.ndarray, b_ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the number of A and B tokens before each shared token boundary, in ascending byte offset order.

    Builds a hash table from B's cumulative end offsets to their indices and probes it with A's ascending end offsets.
    """
    b_index = (
        pc.index_in(pa.array(a_ends), value_set=pa.array(b_ends))
        .fill_null(-1)
        .to_numpy()
    )
    a_index = np.flatnonzero(b_index >= 0)
    return a_index + 1, b_index[a_index] + 1


def _expand_links(a: Words, b: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the (A id, B id, link count) records ordered by group, and the number of records per group.

    Ids are deduplicated within each group first, which keeps the cross product small for a long repetitive run
    where the two tokenizers' boundaries never line up.
    """
    (a, a_counts), (b, b_counts) = a.bags(), b.bags()
    group_indices = lengths_to_run_ids(a.lengths)
    left = lengths_to_run_ids(b.lengths[group_indices])
    right = ranges(
        lengths_to_offsets(b.lengths)[group_indices], b.lengths[group_indices]
    )
    return (
        np.stack([a.codes[left], b.codes[right], a_counts[left] * b_counts[right]]),
        a.lengths * b.lengths,
    )


def _aggregate_links_by_text(
    words: Words, links: np.ndarray, pairs_per_word: np.ndarray
) -> tuple[np.ndarray, list[bytes]]:
    """Return each text's total link count and a compressed block of its distinct id pairs with their link counts."""
    bags, word_counts = words.bags()
    pair_counts = pairs_per_word[bags.codes]
    text_links = links.take(
        ranges(lengths_to_offsets(pairs_per_word)[bags.codes], pair_counts), axis=1
    )
    text_links[2] *= np.repeat(word_counts, pair_counts)
    records = blocks.add_up(
        np.vstack(
            [np.repeat(lengths_to_run_ids(bags.lengths), pair_counts), text_links]
        ),
        keys=3,
    )
    lengths = np.bincount(records[0], minlength=len(words.lengths))
    packed = [
        blocks.pack(records[1:, start:end])
        for start, end in pairwise(lengths_to_offsets(lengths))
    ]
    return sum_runs(records[3], lengths), packed


def _join_parts(parts: Words, separator: str) -> pa.StringArray:
    return pc.binary_join(
        as_lists(parts.distinct.take(parts.codes), parts.lengths), separator
    )


class Aligner:
    """Aligns the output of two tokenizers, one slice of texts at a time."""

    def __init__(self, tokenizers: TokenizerPair):
        processor = SentencePieceProcessor(model_proto=tokenizers.piece_model)
        encoders = make_library_encoder(tokenizers.byte_level), partial(
            id_lists, partial(processor.encode, num_threads=1)
        )
        self._ids = WordCache(
            lambda words: pa.StructArray.from_arrays(
                [encode(words) for encode in encoders], ["a", "b"]
            )
        )
        vocab = json.loads(tokenizers.byte_level)["model"]["vocab"]
        self._spellings = pa.array(_decode_byte_level_vocab(vocab)), pa.array(
            _decode_sentencepiece_vocab(processor)
        )
        self._numerals = pa.array(np.arange(max(map(len, self._spellings)))).cast(
            pa.string()
        )

    def align(self, texts: pa.StringArray) -> Columns:
        """Compute the columns added by `align_tokens`. The texts must already have their leading space."""
        words = split_with_leading_space(texts)
        is_lossless = np.ones(len(words.distinct), bool)
        encodings = []
        for word_token_ids, token_bytes in zip(
            self._ids(words.distinct).flatten(), self._spellings
        ):
            ids, tokens_per_word = flatten_lists(word_token_ids)
            data, token_sizes = flatten_bytes(token_bytes.take(ids))
            decoded = as_binaries(data, sum_runs(token_sizes, tokens_per_word))
            is_lossless &= pc.equal(decoded, words.distinct.cast(pa.binary())).to_numpy(
                zero_copy_only=False
            )
            encodings.append((ids, tokens_per_word, np.cumsum(token_sizes)))
        if not is_lossless.all():
            return self.align(
                pc.if_else(
                    sum_runs(~is_lossless[words.codes], words.lengths) > 0, "", texts
                )
            )

        (a_ids, a_per_word, a_ends), (b_ids, b_per_word, b_ends) = encodings
        a_boundaries, b_boundaries = find_common_boundaries(a_ends, b_ends)
        a = Words(self._numerals, a_ids, np.diff(a_boundaries, prepend=0))
        b = Words(self._numerals, b_ids, np.diff(b_boundaries, prepend=0))
        groups_per_word = np.diff(
            np.searchsorted(a_boundaries, lengths_to_offsets(a_per_word), side="right")
        )

        links, pairs_per_group = _expand_links(a, b)
        n_links, packed = _aggregate_links_by_text(
            words, links, sum_runs(pairs_per_group, groups_per_word)
        )
        groups = pc.binary_join_element_wise(
            _join_parts(a, ","), _join_parts(b, ","), "|"
        )
        serialized = Words(
            pc.binary_join(as_lists(groups, groups_per_word), ";"),
            words.codes,
            words.lengths,
        )
        totals = [
            sum_runs(counts[words.codes], words.lengths)
            for counts in (a_per_word, b_per_word, groups_per_word)
        ]
        return [*totals, n_links, _join_parts(serialized, ";"), packed]


@lru_cache(maxsize=1)
def _get_worker_aligner(tokenizers: TokenizerPair) -> Aligner:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Aligner(tokenizers)


def align_tokens(docs: DataFrame, tokenizers: TokenizerPair) -> DataFrame:
    """Encode each `text`, prefixed with a space, with both tokenizers and group the ids that cover the same bytes.

    Each output row has `doc_id`; the token counts `n_a` and `n_b`; the group count `n_groups`; `n_links`, the number
    of (A token, B token) pairs that share a group; `groups`, serialized as `a1,a2|b1;a3|b2,b3` (see `group_ids`); and
    `links`, a compressed block (see `list_links`). Special token strings are treated as plain text.

    Null and empty texts yield no tokens, as do texts that fail to round-trip through either tokenizer (for example,
    those containing U+2581). Null and duplicate ids are passed through, other columns are ignored, and empty input
    returns no rows. A text longer than one slice can use up to 100 times its size in memory.
    """

    def align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            texts = batch["text"].cast(pa.string())
            for row_slice in slice_by_size(
                pc.binary_length(texts).to_numpy(), _SLICE_BYTES
            ):
                yield batch["doc_id"][row_slice], *_get_worker_aligner(
                    tokenizers
                ).align(texts[row_slice])

    prefixed_text = F.when(
        F.octet_length("text") > 0, F.concat(F.lit(" "), sanitise_text())
    ).otherwise("")
    texts = spread(docs.select("doc_id", prefixed_text.alias("text")))
    return map_batches(
        texts,
        align_batches,
        StructType([texts.schema["doc_id"], *StructType.fromDDL(_ALIGNED_SCHEMA)]),
    )


def group_ids(groups: ColumnOrName = "groups") -> Column:
    """Parse serialized groups into `array<struct<a: array<int>, b: array<int>>>`."""

    def parse_group(group: Column) -> Column:
        a, b = (
            F.split(F.substring_index(group, "|", side), ",").cast("array<int>")
            for side in (1, -1)
        )
        return F.struct(a.alias("a"), b.alias("b"))

    return F.transform(F.array_remove(F.split(groups, ";"), ""), parse_group)
