"""Tokenize batches of texts into dictionary-encoded words, so downstream work runs once per distinct word."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillfold.llm.arrays import (
    as_lists,
    flatten_bytes,
    flatten_lists,
    lengths_to_offsets,
    lengths_to_run_ids,
    sum_runs,
    find_runs,
)
from tillfold.llm.tasks import map_batches, iter_text_slices, sanitise_text
from tillfold.operators.partitioning import spread
from tillfold.sinks.scratch import WorkingTable


@dataclass(frozen=True)
class Words:
    """The dictionary-encoded words of a batch of texts.

    Attributes:
        distinct: The dictionary of distinct words.
        codes: The index into `distinct` of every word, concatenated across texts.
        lengths: The number of words in each text.
    """

    distinct: pa.StringArray
    codes: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, words: pa.StringArray, lengths: np.ndarray) -> "Words":
        """Dictionary-encode a flat array of words in text order."""
        encoded = words.dictionary_encode()
        return cls(
            encoded.dictionary, encoded.indices.to_numpy(), lengths.astype(np.int64)
        )

    def expand(self, replacements: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        """Map each distinct word to a list of numbers; return the flattened values and their count per text."""
        values, sizes = flatten_lists(replacements.take(self.codes))
        return values, sum_runs(sizes, self.lengths)

    def refine(self, subwords: "Words") -> "Words":
        """Replace each distinct word with its `subwords`."""
        return Words(
            subwords.distinct, *self.expand(as_lists(subwords.codes, subwords.lengths))
        )

    def bags(self) -> tuple["Words", np.ndarray]:
        """Return each text as a bag of words: its deduplicated words and their term frequencies."""
        pairs = np.sort(lengths_to_run_ids(self.lengths) << 32 | self.codes)
        starts, term_counts = find_runs([pairs])
        lengths = np.bincount(pairs[starts] >> 32, minlength=len(self.lengths))
        return Words(self.distinct, pairs[starts] & 0xFFFFFFFF, lengths), term_counts


def split_words(texts: pa.StringArray) -> Words:
    """Split texts on ASCII whitespace (space and U+0009 to U+000D)."""
    parts = pc.ascii_split_whitespace(texts)
    words = parts.flatten()
    non_empty = pc.binary_length(words).to_numpy() > 0
    return Words.of(
        words.filter(non_empty), sum_runs(non_empty, parts.value_lengths().to_numpy())
    )


def lower_words(texts: pa.StringArray) -> Words:
    """Lowercase ASCII letters, then apply `split_words`."""
    return split_words(pc.ascii_lower(texts))


def letter_words(texts: pa.StringArray) -> Words:
    """Split texts into lowercased runs of Unicode letters and combining marks."""
    return extract_letter_runs(split_words(texts))


def extract_letter_runs(words: Words) -> Words:
    """Extract the `letter_words` from already tokenized words."""
    lowercased = pc.utf8_lower(words.distinct)
    has_non_alpha = pc.invert(pc.utf8_is_alpha(lowercased))
    cleaned = pc.replace_substring_regex(
        lowercased.filter(has_non_alpha), r"[^\p{L}\p{M}]+", " "
    )
    return words.refine(
        split_words(pc.replace_with_mask(lowercased, has_non_alpha, cleaned))
    )


def split_with_leading_space(texts: pa.StringArray) -> Words:
    """Split texts into words that keep their leading whitespace, so concatenating them restores the text.

    Never splits after a character that a Unicode-aware tokenizer might itself treat as whitespace: control
    characters, and those whose UTF-8 encoding starts with C2 or E1 to E3.
    """
    data, sizes = flatten_bytes(texts)
    text_starts = lengths_to_offsets(sizes)
    candidates = np.flatnonzero((data == 0x20) | (data == 0x0A))
    prev1, prev2, prev3 = (
        data.take(candidates - offset, mode="clip") for offset in (1, 2, 3)
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[
        candidates[(prev1 > 0x20) & (prev2 != 0xC2) & ((prev3 < 0xE1) | (prev3 > 0xE3))]
    ] = True
    is_boundary[text_starts] = True
    starts = np.flatnonzero(is_boundary).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(starts) - 1, pa.py_buffer(starts), pa.py_buffer(data)
    )
    return Words.of(words, np.diff(np.searchsorted(starts, text_starts)))


def lookup_indices(vocab: pa.Array, words: pa.Array) -> np.ndarray:
    """Return each word's index in `vocab`, or -1. Both arrays must be duplicate-free; the smaller is hashed."""
    if len(vocab) <= len(words):
        return pc.index_in(words, vocab).fill_null(-1).to_numpy().astype(np.int64)
    matches = pc.index_in(vocab, words).fill_null(-1).to_numpy()
    found = np.flatnonzero(matches >= 0)
    indices = np.full(len(words), -1)
    indices[matches[found]] = found
    return indices


def count_words(
    docs: DataFrame,
    tokenize: Callable[[pa.StringArray], Words],
    label: Column | None = None,
) -> DataFrame:
    """Return the `count` of each `word` across all texts, per non-null string `label` if one is given.

    Counts are pre-aggregated within each slice, so a frequent word is shuffled once per task.
    """

    def count_batches(batches: Iterator[pa.RecordBatch]):
        for batch in iter_text_slices(batches):
            for label_value, texts in group_texts_by_label(batch):
                words = tokenize(texts)
                yield pa.repeat(
                    label_value, len(words.distinct)
                ), words.distinct, np.bincount(words.codes)

    texts = docs.select(
        (F.lit("") if label is None else label).alias("label"),
        sanitise_text().alias("text"),
    )
    counts = map_batches(
        spread(texts), count_batches, "label string, word string, count long"
    )
    return counts.groupBy(["word"] if label is None else ["label", "word"]).agg(
        F.sum("count").alias("count")
    )


def most_frequent_words(counts: DataFrame, size: int) -> pa.StringArray:
    """Return the top `size` words by `count`, breaking ties in code point order.

    A small histogram of the counts gives the minimum count that can qualify. Without filtering on it first,
    every task would send its own top `size` words.
    """
    with WorkingTable("word-counts") as working_table:
        counts = working_table.replace(counts)
        count_values, num_words = (
            counts.groupBy("count")
            .agg(F.count("*"))
            .toArrow()
            .sort_by([("count", "descending")])
            .columns
        )
        min_count = count_values.to_numpy()[
            np.cumsum(num_words.to_numpy()) >= size
        ].max(initial=0)
        top_words = (
            counts.filter(F.col("count") >= int(min_count))
            .orderBy(F.desc("count"), "word")
            .limit(size)
        )
        return top_words.toArrow()["word"].combine_chunks().cast(pa.string())


def group_texts_by_label(
    batch: pa.RecordBatch,
) -> Iterator[tuple[pa.Scalar, pa.StringArray]]:
    """Yield each non-null `label` in the batch with its texts."""
    for label in batch["label"].unique().drop_null():
        yield label, batch["text"].filter(pc.equal(batch["label"], label)).cast(
            pa.string()
        )
