"""Tokenization with the `tokenizers` library, using a per-worker cache to avoid re-encoding repeated words."""

import json
import os
from collections.abc import Callable
from functools import lru_cache, partial
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tillfold.llm.arrays import as_lists, flatten_lists, lengths_to_offsets
from tillfold.llm.storage import read_file
from tillfold.llm.words import lookup_indices, split_with_leading_space

# Tables store a document's token ids as a binary value of little-endian unsigned 32-bit integers.
ID_DTYPE = np.dtype("<u4")

_CACHE_BYTES = 64 << 20
_WORDS_PER_CALL = 512


def read_tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """Read the file `name` from `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError("Pass the folder of the tokenizer files or set TOKENIZER_DIR")
    return read_file(f"{folder}/{name}")


def read_tokenizer(name: str, folder: str | None = None) -> str:
    """Read a tokenizer's JSON definition as a string, using `read_tokenizer_file`."""
    return read_tokenizer_file(name, folder).decode()


def supports_wordwise_encoding(config: dict) -> bool:
    """Return whether encoding each word from `split_with_leading_space` gives the same ids as encoding the full text.

    This holds for byte-level BPE and for BPE with an end-of-word suffix.
    """
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    is_byte_level = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer["use_regex"]
        and not pre_tokenizer["add_prefix_space"]
    )
    has_cross_word_tokens = any(
        token["rstrip"] or len(f".{token['content']}.".split()) > 1
        for token in config["added_tokens"]
    )
    return (
        bool(
            is_byte_level
            and not config["normalizer"]
            or model.get("end_of_word_suffix")
        )
        and not has_cross_word_tokens
    )


def id_lists(
    encode: Callable[[list[str]], list[list[int]]], texts: pa.StringArray
) -> pa.ListArray:
    """Return the token ids of each text, calling `encode` in small batches to limit the Python strings in memory."""
    ids, lengths = [], []
    for start in range(0, len(texts), _WORDS_PER_CALL):
        batch_ids = encode(texts.slice(start, _WORDS_PER_CALL).to_pylist())
        ids += chain.from_iterable(batch_ids)
        lengths += map(len, batch_ids)
    return as_lists(pa.array(ids, pa.uint32()), np.array(lengths, np.int64))


def make_library_encoder(definition: str) -> Callable[[pa.StringArray], pa.ListArray]:
    """Return a function that encodes texts with `tokenizers`, without special tokens, truncation or padding."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]

    return partial(id_lists, encode)


class WordCache:
    """Memoizes a vectorised function over arrays of distinct words, using about `max_bytes` of memory."""

    def __init__(
        self, func: Callable[[pa.StringArray], pa.Array], max_bytes: int = _CACHE_BYTES
    ):
        self._function = func
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.string())
        self._answers = func(self._words)

    def __call__(self, words: pa.StringArray) -> pa.Array:
        while (
            len(self._words)
            and self._words.nbytes + self._answers.nbytes > self._max_bytes
        ):
            # Evict the newer half of the cache, since frequent words tend to be seen first.
            self._words, self._answers = (
                cached[: len(cached) // 2] for cached in (self._words, self._answers)
            )
        indices = lookup_indices(self._words, words)
        misses = words.filter(indices < 0)
        indices[indices < 0] = len(self._words) + np.arange(len(misses))
        results = self._function(misses)
        self._words, self._answers = pa.concat_arrays(
            [self._words, misses]
        ), pa.concat_arrays([self._answers, results])
        return self._answers.take(indices)


class TextEncoder:
    """Encodes batches of texts like `Tokenizer.encode` without special tokens, truncation or padding."""

    def __init__(self, definition: str, memo_bytes: int = _CACHE_BYTES):
        self._ask_library = make_library_encoder(definition)
        self._remembered = WordCache(self._ask_library, memo_bytes)
        self._by_word = supports_wordwise_encoding(json.loads(definition))

    def encode(
        self, texts: pa.StringArray, end_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with `end_id` appended to each text, and the token count per text."""
        texts = texts.cast(pa.string())
        if self._by_word:
            words = split_with_leading_space(texts)
            ids, lengths = words.expand(self._remembered(words.distinct))
        else:
            ids, lengths = flatten_lists(self._ask_library(texts))
        return (
            np.insert(ids, lengths_to_offsets(lengths)[1:], end_id).astype(
                ID_DTYPE, copy=False
            ),
            lengths + 1,
        )


@lru_cache(maxsize=1)
def worker_encoder(definition: str) -> TextEncoder:
    """Return the encoder shared by a Python worker's tasks. It is single-threaded by default, as a task has one core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return TextEncoder(definition)
