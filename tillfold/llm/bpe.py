"""BPE encoding and decoding, using a precomputed lexicon of frequent words to speed up encoding.

Spark counts words across the corpus. The most frequent are encoded once and compiled into a minimal finite-state
transducer, which executors memory-map. All other words go through the exact BPE merges on demand, so the ids match
the `tokenizers` library regardless of the lexicon's contents.
"""

import json
import re
from dataclasses import dataclass
from functools import lru_cache
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast, SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex, normalizers, pre_tokenizers

from tillfold.functions import ColumnOrName, as_column
from tillfold.llm.arrays import as_binaries, as_lists, flatten_bytes
from tillfold.llm.merges import Merges
from tillfold.llm.storage import resolve_output_folder
from tillfold.llm.tasks import map_text_column, map_binary_column
from tillfold.llm.tokenizing import ID_DTYPE
from tillfold.llm.transducer import Transducer
from tillfold.llm.words import Words, count_words, most_frequent_words, split_words
from tillfold.sinks.files import Location

_MAX_LEXICON_WORD_BYTES = 64

# The normaliser sequence that a tokenizer must have to be supported.
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
# Latin and Cyrillic characters: unchanged by NFC, and classified and lowercased identically in all Unicode versions.
_PLAIN_WORD_PATTERN = r"^[!-~\x{A1}-\x{17F}\x{400}-\x{45F}]+$"


def _interleave(
    mask: np.ndarray, true_values: pa.Array, false_values: pa.Array
) -> pa.Array:
    """Recombine two arrays that were split by a boolean mask, restoring the original order."""
    indices = np.where(mask, np.cumsum(mask), len(true_values) + np.cumsum(~mask)) - 1
    return pa.concat_arrays([true_values, false_values]).take(indices)


class _TokenizerRules:
    """Pre-tokenization rules, merges and vocabulary of a BPE tokenizer with an end-of-word suffix."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        model = config["model"]
        steps = (config["pre_tokenizer"] or {}).get("pretokenizers", [])
        if not (
            model.get("end_of_word_suffix")
            and not any(
                model.get(name)
                for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
            )
            and [(step["type"], step.get("behavior")) for step in steps]
            == [("Split", "Removed"), ("ByteLevel", None)]
            and (config["normalizer"] or {}).get("normalizers") == _NORMALIZERS
            and not config["decoder"]
        ):
            raise ValueError(
                "Only lower-casing byte-level BPE with word ends and no decoder is supported"
            )
        pattern = steps[0]["pattern"]["Regex"]
        self.merges = Merges.of(model)
        self.specials = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        id_to_token = {
            token_id: token
            for token, token_id in (model["vocab"] | self.specials).items()
        }
        self.tokens = pa.array(
            [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)]
        )
        self._find_words = regex.compile(pattern).findall
        self._special = (
            "|".join(map(re.escape, sorted(self.specials, key=len, reverse=True)))
            or r"[^\s\S]"
        )
        self._normalizer = normalizers.Sequence(
            [normalizers.NFC(), normalizers.Lowercase()]
        )
        self._splitter = pre_tokenizers.Split(Regex(pattern), "removed", invert=True)

    def split(self, texts: pa.StringArray) -> Words:
        """Pre-tokenize texts into normalised words and special tokens."""
        raw_words = split_words(texts)
        has_special = pc.match_substring_regex(raw_words.distinct, self._special)
        is_plain = pc.and_not(
            pc.match_substring_regex(raw_words.distinct, _PLAIN_WORD_PATTERN),
            has_special,
        ).to_numpy(False)
        plain_splits = map(
            self._find_words,
            map(str.lower, raw_words.distinct.filter(is_plain).to_numpy(False)),
        )
        other_splits = map(
            self._split_any, raw_words.distinct.filter(~is_plain).to_pylist()
        )
        parts = _interleave(
            is_plain,
            *[
                pa.array(list(splits), pa.list_(pa.string()))
                for splits in (plain_splits, other_splits)
            ],
        )
        return raw_words.refine(
            Words.of(parts.flatten(), parts.value_lengths().to_numpy())
        )

    def _split_any(self, text: str) -> list[str]:
        words = []
        for part in re.split(f"({self._special})", text):
            if part in self.specials:
                words.append(part)
            else:
                words += [
                    word
                    for word, _ in self._splitter.pre_tokenize_str(
                        self._normalizer.normalize_str(part)
                    )
                ]
        return words


_rules = lru_cache(maxsize=1)(_TokenizerRules)


def _get_broadcast_rules(definition: Broadcast) -> _TokenizerRules:
    return _rules(definition.value)


@dataclass(frozen=True)
class LexiconCodec:
    """A BPE encoder and decoder backed by the lexicon file at `path`. Create one with `compile` or `load`.

    Token ids are serialized as little-endian unsigned 32-bit integers.
    """

    definition: Broadcast
    path: str

    @classmethod
    def compile(
        cls,
        docs: DataFrame,
        tokenizer_json: str,
        folder: str | None = None,
        lexicon_size: int = 100_000,
    ) -> "LexiconCodec":
        """Compile a lexicon of the most frequent words in the `text` column. Empty input gives an empty lexicon.

        Args:
            tokenizer_json: The JSON definition of a lowercasing BPE tokenizer with an end-of-word suffix.
            folder: An empty folder on shared storage. Defaults to a temporary one kept until the application ends.
            lexicon_size: The maximum number of words to compile. Bounds the file size and affects speed, not output.
        """
        spark = docs.sparkSession
        rules = _rules(tokenizer_json)
        definition = spark.sparkContext.broadcast(tokenizer_json)
        counts_df = count_words(
            docs, lambda texts: _get_broadcast_rules(definition).split(texts)
        )
        counts_df = counts_df.filter(
            (F.col("count") > 1) & (F.octet_length("word") <= _MAX_LEXICON_WORD_BYTES)
        )
        words = most_frequent_words(counts_df, lexicon_size)
        lexicon = dict(zip(words.to_pylist(), rules.merges.encode(words).to_pylist()))
        lexicon |= {token: [token_id] for token, token_id in rules.specials.items()}
        path = f"{resolve_output_folder(spark, folder, 'lexicon')}/lexicon-{uuid4().hex}.fst"
        Location(spark, path).write_bytes(Transducer.compile(lexicon).to_bytes())
        return cls.load(spark, tokenizer_json, path)

    @classmethod
    def load(
        cls, spark: SparkSession, tokenizer_json: str, path: str
    ) -> "LexiconCodec":
        """Load a lexicon that was compiled for this tokenizer. Each executor fetches the file once."""
        spark.sparkContext.addFile(path)
        return cls(spark.sparkContext.broadcast(tokenizer_json), path)

    def encode(self, text: ColumnOrName = "text") -> Column:
        """Encode the full text without adding special tokens. Null, empty or blank text yields no ids."""
        definition = self.definition
        file_name = self.path.rpartition("/")[2]

        def encode_batch(texts: pa.StringArray) -> pa.BinaryArray:
            rules = _get_broadcast_rules(definition)
            words = rules.split(texts)
            in_lexicon, lexicon_ids = Transducer.memory_map(
                SparkFiles.get(file_name)
            ).look_up(words.distinct)
            fallback_ids = rules.merges.encode(words.distinct.filter(~in_lexicon))
            ids, lengths = words.expand(
                _interleave(in_lexicon, lexicon_ids, fallback_ids)
            )
            return as_binaries(ids.astype(ID_DTYPE), lengths)

        return map_text_column(encode_batch, "binary", text)

    def decode(self, ids: ColumnOrName) -> Column:
        """Decode ids to space-separated tokens, special ones included, as the tokenizer does. Null gives empty text."""
        definition = self.definition

        def decode_batch(encoded: pa.BinaryArray) -> pa.StringArray:
            data, byte_lengths = flatten_bytes(encoded.cast(pa.binary()))
            tokens = _get_broadcast_rules(definition).tokens.take(data.view(ID_DTYPE))
            return pc.binary_join(
                as_lists(tokens, byte_lengths // ID_DTYPE.itemsize), " "
            )

        return map_binary_column(
            decode_batch, "string", F.coalesce(as_column(ids), F.lit(b""))
        )
