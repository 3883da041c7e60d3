"""Text quality filtering based on per-language character and common-word distributions.

Each language in the corpus gets two reference histograms: character classes and most common words. A text is kept
if both of its histograms are close to one language's references in Jensen-Shannon distance. Lists, all-caps text
and symbol noise are far from every language.
"""

import logging
import math
import sys
import unicodedata
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillfold.llm.arrays import (
    as_lists,
    flatten_lists,
    lengths_to_run_ids,
    ranges,
    sum_runs,
    find_runs,
    sort_order,
)
from tillfold.llm.sampling import label_counts
from tillfold.llm.tasks import (
    map_batches,
    map_text_column,
    slice_by_size,
    sanitise_text,
)
from tillfold.llm.words import (
    Words,
    count_words,
    letter_words,
    extract_letter_runs,
    lookup_indices,
    split_words,
)
from tillfold.operators.partitioning import spread
from tillfold.operators.ranking import top_k_per_group
from tillfold.sinks.scratch import materialize

log = logging.getLogger(__name__)

# Maps each character class to its Unicode general categories. Whitespace is a separate class.
CHARACTER_CLASSES = {
    "small or caseless letter": "Ll Lm Lo Mn Mc Me",
    "capital letter": "Lu Lt",
    "digit": "Nd Nl No",
    "punctuation": "Pc Pd Ps Pe Pi Pf Po",
    "symbol": "Sm Sc Sk So",
    "control or unassigned": "Cc Cf Cs Co Cn",
    "white space": "Zs Zl Zp",
}
SYMBOLS = "#*$%&|<>"

_WHITESPACE_BYTES = list(b" \t\n\v\f\r")
_MAX_HISTOGRAM_CELLS = 1 << 21
_BASE_METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_PROFILE_SCHEMA = ", ".join(f"{name} long" for name in _BASE_METRICS) + (
    ", letter_words long, classes array<long>, common array<long>, common_counts array<long>"
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for `evaluate_quality`.

    Attributes:
        min_words: Texts with fewer words fail the base rules, as their histograms would be unreliable.
        max_repeat_percent: Texts with a higher percentage of words in repeated trigrams fail the base rules.
        common_words: Number of words per language that get their own bin; all other words share one bin.
        max_char_distance: Maximum character-class distance for a long text, from 0 (identical) to 1 (disjoint).
        max_word_distance: Maximum common-word distance for a long text, on the same scale.
        noise_allowance: Tolerance for sampling noise in short texts. The squared thresholds are increased by this
            multiple of the divergence expected for a sample of the text's size.
        min_reference_texts: Minimum number of distinct usable texts needed to fit a language's reference.
        max_languages: Maximum number of distinct `lang` values. More raise an error, as references are broadcast.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    common_words: int = 16
    max_char_distance: float = 0.17
    max_word_distance: float = 0.22
    noise_allowance: float = 2.0
    min_reference_texts: int = 3
    max_languages: int = 512


def jensen_shannon_distance(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Return the base-2 distance from each row of `counts` to the `reference` distribution; 1 for an all-zero row."""
    totals = counts.sum(axis=1, keepdims=True)
    probs = counts / np.maximum(totals, 1)
    divergence = (
        _entropy((probs + reference) / 2) - (_entropy(probs) + _entropy(reference)) / 2
    )
    return np.where(totals[:, 0] > 0, np.sqrt(divergence.clip(0, 1)), 1.0)


def _entropy(probs: np.ndarray) -> np.ndarray:
    return -(probs * np.log2(np.where(probs > 0, probs, 1))).sum(axis=-1)


@cache
def _build_char_class_table() -> np.ndarray:
    names = list(CHARACTER_CLASSES)
    category_to_class = {
        category: names.index(name)
        for name in names
        for category in CHARACTER_CLASSES[name].split()
    }
    categories = map(unicodedata.category, map(chr, range(sys.maxunicode + 1)))
    table = np.fromiter(map(category_to_class.get, categories), np.uint8)
    table[_WHITESPACE_BYTES] = names.index("white space")
    table[list(SYMBOLS.encode())] = names.index("symbol")
    return table


def _character_counts(text: str) -> list[int]:
    """Count the characters in words, the symbols, the duplicate lines, and the characters in each class."""
    encoded = text.encode()
    byte_counts = np.bincount(np.frombuffer(encoded, np.uint8), minlength=256)
    lines = [line for line in encoded.split(b"\n") if line.strip()]
    classes = _build_char_class_table()[np.frombuffer(text.encode("utf-32-le"), "<u4")]
    return [
        len(text) - byte_counts[_WHITESPACE_BYTES].sum(),
        byte_counts[list(SYMBOLS.encode())].sum(),
        len(lines) - len(set(lines)),
        *np.bincount(classes, minlength=len(CHARACTER_CLASSES)),
    ]


def _count_repeated_words(words: Words, ngram_size: int = 3) -> np.ndarray:
    """For each text, count the words covered by an n-gram that occurs more than once in that text."""
    n_ngrams = np.maximum(words.lengths - ngram_size + 1, 0)
    starts = ranges(np.cumsum(words.lengths) - words.lengths, n_ngrams)
    keys = [
        lengths_to_run_ids(n_ngrams),
        *[words.codes[starts + offset] for offset in range(ngram_size)],
    ]
    order = sort_order(keys)
    _, run_lengths = find_runs([key[order] for key in keys])
    covered = np.zeros(len(words.codes), bool)
    covered[
        starts[order[np.repeat(run_lengths > 1, run_lengths)], None]
        + np.arange(ngram_size)
    ] = True
    return sum_runs(covered, words.lengths)


def _profile_texts(
    docs: DataFrame, vocabulary: list[str], rules: QualityRules
) -> DataFrame:
    """Materialize the per-text metrics that the rules need, so later steps do not reread the text."""

    def compute_metrics(texts: pa.StringArray):
        words = split_words(texts)
        letters = extract_letter_runs(words)
        bins = lookup_indices(pa.array(vocabulary, pa.string()), letters.distinct)[
            letters.codes
        ]
        common, common_counts = Words(
            letters.distinct, bins[bins >= 0], sum_runs(bins >= 0, letters.lengths)
        ).bags()
        char_counts = np.array([_character_counts(text) for text in texts.to_pylist()])
        return (
            words.lengths,
            *char_counts.T[:3],
            _count_repeated_words(words),
            letters.lengths,
            list(char_counts[:, 3:]),
            as_lists(common.codes, common.lengths),
            as_lists(common_counts, common.lengths),
        )

    profiles = spread(docs.select("doc_id", "lang", "text")).select(
        "doc_id",
        "lang",
        F.xxhash64(sanitise_text()).alias("text_hash"),
        map_text_column(compute_metrics, _PROFILE_SCHEMA, "text").alias("of"),
    )
    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    profiles = profiles.select("doc_id", "lang", "text_hash", "of.*")
    return materialize(
        profiles.withColumn(
            "base_failed", (F.col("n_words") < rules.min_words) | is_repetitive
        ),
        "profiles",
    )


def _iter_histograms(
    batch: pa.RecordBatch, bins: Mapping[str, list[int]]
) -> Iterator[tuple[str, np.ndarray, np.ndarray]]:
    """Yield each language with every text's character-class histogram and word histogram over that language's bins."""
    class_counts = flatten_lists(batch["classes"])[0].reshape(len(batch), -1)
    word_ids, lengths = flatten_lists(batch["common"])
    counts = np.zeros((len(batch), sum(map(len, bins.values()))), np.int64)
    counts[lengths_to_run_ids(lengths), word_ids] = flatten_lists(
        batch["common_counts"]
    )[0]
    for language, lang_bins in bins.items():
        yield language, class_counts, np.c_[
            counts[:, lang_bins],
            batch["letter_words"].to_numpy() - counts[:, lang_bins].sum(axis=1),
        ]


def _split_batches(
    batches: Iterator[pa.RecordBatch], bins: Mapping[str, list[int]]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in slice_by_size(
            np.full(len(batch), sum(map(len, bins.values()))), _MAX_HISTOGRAM_CELLS
        ):
            yield batch[row_slice]


def _compare_to_references(
    batch: pa.RecordBatch, bins: Mapping, references: Mapping, rules: QualityRules
):
    """Return each text's nearest language, the two distances to it, and whether both are within the thresholds."""
    nearest = np.full(len(batch), None)
    distances = np.full((2, len(batch)), np.nan)
    best_ratio = np.full(len(batch), np.inf)
    for language, *histograms in _iter_histograms(batch, bins):
        if language in references:
            lang_distances = np.array(
                [
                    jensen_shannon_distance(*pair)
                    for pair in zip(histograms, references[language])
                ]
            )
            noise = [
                (counts.shape[1] - 1) / (8 * math.log(2) * counts.sum(axis=1).clip(1))
                for counts in histograms
            ]
            squared_thresholds = np.square(
                [[rules.max_char_distance], [rules.max_word_distance]]
            )
            ratio = (
                lang_distances
                / np.sqrt(squared_thresholds + rules.noise_allowance * np.array(noise))
            ).max(axis=0)
            closer = ratio < best_ratio
            nearest[closer], distances[:, closer], best_ratio[closer] = (
                language,
                lang_distances[:, closer],
                ratio[closer],
            )
    return nearest, distances, (best_ratio <= 1) | np.isinf(best_ratio)


def _fit_references(
    examples: DataFrame, bins: Mapping, prior_references: Mapping, rules: QualityRules
) -> dict:
    """Compute each language's mean histograms over its texts that are accepted by `prior_references`."""

    def sum_frequencies(batches: Iterator[pa.RecordBatch]):
        for batch in _split_batches(batches, bins):
            accepted = _compare_to_references(batch, bins, prior_references, rules)[2]
            languages = batch["lang"].to_numpy(False)
            for language, *histograms in _iter_histograms(batch, bins):
                selected = [
                    counts[accepted & (languages == language)] for counts in histograms
                ]
                sums = np.concatenate(
                    [
                        (counts / counts.sum(axis=1, keepdims=True)).sum(axis=0)
                        for counts in selected
                    ]
                )
                yield [language] * len(sums), np.arange(len(sums)), sums

    grouped = map_batches(
        examples, sum_frequencies, "lang string, bin long, share double"
    ).groupBy("lang", "bin")
    totals_by_language = {}
    for language, _, total in sorted(grouped.sum("share").collect()):
        totals_by_language.setdefault(language, []).append(total)
    references = dict(prior_references)
    for language, totals in totals_by_language.items():
        class_totals, word_totals = np.split(totals, [len(CHARACTER_CLASSES)])
        if round(class_totals.sum()) >= max(rules.min_reference_texts, 1):
            references[language] = (
                class_totals / class_totals.sum(),
                word_totals / word_totals.sum(),
            )
    return references


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Evaluate each row's `text` against references fitted on all rows with a non-null `lang`.

    A reference is the mean over a language's distinct texts that pass the base rules, refitted once without the
    texts that the first fit rejects. Each text is compared with every language, so its own `lang` may be wrong or
    null; ties are broken by language name. An empty or null text has no words and fails the base rules. If no
    language has a reference, distances are null and only the base rules apply. Other columns are ignored, and
    empty input returns no rows.

    Returns one row per input row: `doc_id`, `n_words`, `word_chars` (code points in words), `n_symbols` (characters
    in `SYMBOLS`), `n_dup_lines` (non-blank lines that duplicate an earlier one), `n_repeat_words`, `base_failed`,
    `kept`, `nearest_lang`, `char_distance` and `word_distance`.
    """
    language = F.col("lang").cast("string")
    common_words = {
        lang: [] for lang in label_counts(docs, language, rules.max_languages)
    }
    word_counts = count_words(docs, letter_words, language)
    top_words = top_k_per_group(
        word_counts, ["label"], [F.desc("count"), "word"], rules.common_words
    )
    for lang, _, word in sorted(top_words.select("label", "rank", "word").collect()):
        common_words[lang].append(word)
    word_to_index = {
        word: index
        for index, word in enumerate(sorted(set().union(*common_words.values())))
    }
    bins = {
        lang: [word_to_index[word] for word in words]
        for lang, words in common_words.items()
    }

    profiles = _profile_texts(
        docs.select("doc_id", language.alias("lang"), "text"),
        list(word_to_index),
        rules,
    )
    examples = profiles.where(
        "NOT base_failed AND letter_words > 0 AND lang IS NOT NULL"
    )
    examples = materialize(examples.dropDuplicates(["lang", "text_hash"]), "examples")
    references = _fit_references(
        examples, bins, _fit_references(examples, bins, {}, rules), rules
    )
    if missing_languages := sorted(bins.keys() - references.keys()):
        log.warning(
            "Too few usable texts for a quality reference of: %s",
            ", ".join(missing_languages),
        )
    base_columns = ["doc_id", *_BASE_METRICS, "base_failed"]

    def evaluate_batches(batches: Iterator[pa.RecordBatch]):
        for batch in _split_batches(batches, bins):
            nearest, distances, accepted = _compare_to_references(
                batch, bins, references, rules
            )
            passed = accepted & ~batch["base_failed"].to_numpy(False)
            yield *batch.select(base_columns).columns, passed, nearest, *[
                pa.array(row, from_pandas=True) for row in distances
            ]

    result_schema = StructType.fromDDL(
        "kept boolean, nearest_lang string, char_distance double, word_distance double"
    )
    return map_batches(
        profiles,
        evaluate_batches,
        StructType([*profiles.select(base_columns).schema, *result_schema]),
    )
