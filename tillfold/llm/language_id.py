"""Language identification by error-correcting output codes (Dietterich and Bakiri, 1995).

Each language has a codeword of +1/-1 bits. For each bit, a naive Bayes classifier over character n-grams separates
the positive languages from the negative ones. A text is assigned the language whose codeword minimises the loss,
with each bit weighted by its accuracy for that language (Escalera, Pujol and Radeva, 2010). Decoding tolerates a few
misclassified bits, and a text that is almost as close to a second codeword is flagged as ambiguous.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillfold.functions import ColumnOrName
from tillfold.llm.arrays import flatten_bytes, splitmix64, lengths_to_offsets, sum_runs
from tillfold.llm.sampling import label_counts, sample_texts
from tillfold.llm.tasks import map_batches, map_text_column, iter_text_slices
from tillfold.llm.words import letter_words, group_texts_by_label
from tillfold.operators.partitioning import spread

UNDETERMINED = "und"
MAX_NGRAM = 4
BUCKET_BITS = 17

# N-grams are hashed into buckets. An extra zero-weight bucket holds those that cross a word boundary.
_NO_NGRAM = 1 << BUCKET_BITS
_MAX_EXHAUSTIVE_LANGUAGES = 6
_SMOOTHING = 0.01
_PREDICTION_SCHEMA = (
    "lang_pred string, score double, ambiguous boolean, rejected boolean"
)


def build_codewords(num_languages: int) -> np.ndarray:
    """Build a +1/-1 row per language: an exhaustive code for few languages, else the best-separated of 100 random."""
    if num_languages <= _MAX_EXHAUSTIVE_LANGUAGES:
        splits = np.arange(1, 1 << max(num_languages - 1, 0))
        return np.where(splits >> np.arange(num_languages)[:, None] & 1, 1, -1)
    rng = np.random.default_rng(num_languages)
    balanced = np.tile(
        np.resize([1, -1], num_languages)[:, None],
        math.ceil(10 * math.log2(num_languages)),
    )
    off_diag = ~np.eye(num_languages, dtype=bool)
    return min(
        (rng.permuted(balanced, axis=0) for _ in range(100)),
        key=lambda code: (code @ code.T)[off_diag].max(),
    )


def decode(
    margins: np.ndarray, code: np.ndarray, reliability: np.ndarray
) -> np.ndarray:
    """Return each text's language probabilities, computed from the weighted logistic loss of its margins."""
    weights = reliability / reliability.sum(axis=1, keepdims=True)
    losses = (
        np.logaddexp(0, -margins) @ (weights * (code > 0)).T
        + np.logaddexp(0, margins) @ (weights * (code < 0)).T
    )
    # Two codewords differ in about half their bits, so doubling the loss difference puts it on the margins' scale.
    likelihoods = np.exp(2 * (losses.min(axis=1, keepdims=True) - losses))
    return likelihoods / likelihoods.sum(axis=1, keepdims=True)


def _ngram_buckets(words: pa.StringArray) -> tuple[list[np.ndarray], np.ndarray]:
    """Return, for each n, the n-gram bucket at every position of the space-padded words, and the positions per word."""
    data, byte_lengths = flatten_bytes(words)
    padded = (
        np.insert(data, lengths_to_offsets(byte_lengths)[:-1], ord(" "))
        .tobytes()
        .decode()
        + " " * MAX_NGRAM
    )
    code_points = np.frombuffer(padded.encode("utf-32-le"), "<u4")
    num_positions = len(code_points) - MAX_NGRAM
    hashes = np.zeros(num_positions, np.uint64)
    past_word_end = np.zeros(num_positions, bool)
    buckets = []
    for offset in range(MAX_NGRAM):
        next_chars = code_points[offset : offset + num_positions]
        hashes = splitmix64(hashes ^ next_chars)
        buckets.append(
            np.where(
                past_word_end,
                _NO_NGRAM,
                (hashes >> np.uint64(64 - BUCKET_BITS)).view(np.int64),
            )
        )
        past_word_end |= (next_chars == ord(" ")) & (offset > 0)
    return buckets, pc.utf8_length(words).to_numpy() + 1


def _compute_margins(texts: pa.StringArray, classifiers: np.ndarray) -> np.ndarray:
    """Compute each classifier's log odds per text, weighting words by the square root of their term frequency.

    Overlapping n-grams are strongly correlated, so the sum is divided by the square root of their count.
    """
    words, term_freqs = letter_words(texts).bags()
    buckets, widths = _ngram_buckets(words.distinct)
    margins = np.zeros((len(texts), len(classifiers)))
    sqrt_tf = np.sqrt(term_freqs)
    for bit, weights in enumerate(classifiers):
        word_scores = sum_runs(
            sum(weights[bucket_ids] for bucket_ids in buckets), widths
        )
        margins[:, bit] = sum_runs(sqrt_tf * word_scores[words.codes], words.lengths)
    return (
        margins
        / np.sqrt(
            MAX_NGRAM * sum_runs(sqrt_tf * widths[words.codes], words.lengths).clip(1)
        )[:, None]
    )


def _sum_by_language(
    sample: DataFrame, languages: list[str], width: int, count_fn
) -> np.ndarray:
    """Sum, per language, the vectors of `width` counts that `count_fn` returns for each batch of texts."""
    language_to_row = {language: row for row, language in enumerate(languages)}

    def emit_counts(batches: Iterator[pa.RecordBatch]):
        for batch in iter_text_slices(batches):
            for language, texts in group_texts_by_label(batch):
                counts = count_fn(texts)
                nonzero = np.flatnonzero(counts)
                yield language_to_row[language.as_py()] * width + nonzero, counts[
                    nonzero
                ].astype(np.int64)

    sums = (
        map_batches(spread(sample), emit_counts, "cell long, count long")
        .groupBy("cell")
        .sum("count")
        .toArrow()
    )
    totals = np.zeros(len(languages) * width)
    totals[sums[0].to_numpy()] = sums[1].to_numpy()
    return totals.reshape(len(languages), width)


def _count_ngrams(texts: pa.StringArray) -> np.ndarray:
    words, _ = letter_words(texts).bags()
    buckets, widths = _ngram_buckets(words.distinct)
    doc_freqs = np.repeat(np.bincount(words.codes), widths)
    return sum(
        np.bincount(bucket_ids, doc_freqs, _NO_NGRAM + 1) for bucket_ids in buckets
    )[:_NO_NGRAM]


@dataclass(frozen=True)
class LanguageIdentifier:
    """A fitted model: the `languages`, their `code` matrix, per-bit n-gram weights and per-bit `reliability`."""

    languages: list[str]
    code: np.ndarray
    classifiers: np.ndarray
    reliability: np.ndarray

    @classmethod
    def fit(
        cls, docs: DataFrame, texts_per_language: int = 4000, max_languages: int = 256
    ) -> "LanguageIdentifier":
        """Train on the `text` and `lang` columns, using at most `texts_per_language` distinct texts per language.

        Rows with a null `lang` are ignored. Exceeding `max_languages` is an error, because the model is broadcast.
        """
        label = F.col("lang").cast("string")
        lang_counts = label_counts(docs, label, max_languages)
        sample = sample_texts(docs, label, lang_counts, texts_per_language)
        ngram_counts = _sum_by_language(
            sample, list(lang_counts), _NO_NGRAM, _count_ngrams
        )
        has_ngrams = ngram_counts.any(axis=1)
        code = build_codewords(has_ngrams.sum())
        freqs = ngram_counts[has_ngrams] / ngram_counts[has_ngrams].sum(
            axis=1, keepdims=True
        )
        smoothing = _SMOOTHING * (
            freqs.sum(axis=0) / max(len(freqs), 1) + 1 / _NO_NGRAM
        )
        classifiers = np.zeros((code.shape[1], _NO_NGRAM + 1), np.float32)
        for weights, signs in zip(classifiers, code.T):
            positive, negative = (
                (signs == sign) @ freqs / np.sum(signs == sign) + smoothing
                for sign in (1, -1)
            )
            weights[:_NO_NGRAM] = np.log(positive / negative)
        broadcast_classifiers = docs.sparkSession.sparkContext.broadcast(classifiers)

        def count_votes(texts: pa.StringArray) -> np.ndarray:
            margins = _compute_margins(texts, broadcast_classifiers.value)
            return np.r_[(margins > 0).sum(axis=0), (margins < 0).sum(axis=0)]

        votes = _sum_by_language(
            sample, list(lang_counts), 2 * len(classifiers), count_votes
        )[has_ngrams]
        positive, negative = np.hsplit(votes, 2)
        reliability = (np.where(code > 0, positive, negative) + 1) / (
            positive + negative + 2
        )
        return cls(
            [lang for lang, trained in zip(lang_counts, has_ngrams) if trained],
            code,
            classifiers,
            reliability,
        )

    def predict(
        self, text: ColumnOrName = "text", min_score_gap: float = 0.2
    ) -> Column:
        """Classify the full text into a struct of `lang_pred`, its `score` from 0 to 1, `ambiguous` and `rejected`.

        A text is ambiguous if the top two scores differ by less than `min_score_gap`; ties are broken by language
        name. It is rejected if it is ambiguous or contains no letters. Null texts and texts without letters are
        labelled `und` with score 0, as is every text if the model has no languages.
        """
        broadcast_model = SparkSession.active().sparkContext.broadcast(self)

        def predict_batch(texts: pa.StringArray):
            model = broadcast_model.value
            has_letter = pc.match_substring_regex(texts, r"\p{L}").to_numpy(False)
            probs = np.zeros((len(texts), 2 + len(model.languages)))
            if model.languages:
                probs[:, 2:] = decode(
                    _compute_margins(texts, model.classifiers),
                    model.code,
                    model.reliability,
                )
            probs[~has_letter] = 0
            second_score, top_score = np.sort(probs)[:, -2:].T
            ambiguous = (top_score > 0) & (top_score - second_score < min_score_gap)
            labels = pa.array([UNDETERMINED, UNDETERMINED, *model.languages]).take(
                probs.argmax(axis=1)
            )
            return labels, top_score, ambiguous, ambiguous | ~has_letter

        return map_text_column(predict_batch, _PREDICTION_SCHEMA, text)
