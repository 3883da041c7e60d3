"""Toxicity scoring by positive-unlabelled (PU) learning from confirmed toxic texts, with no negative examples.

Unlabelled text is a mixture in which a known fraction, the class prior, is toxic. The loss on clean text is
therefore the loss on unlabelled text minus the prior times the loss on toxic text. A flexible model can overfit
and drive that estimate below zero; the non-negative risk estimator (Kiryo, Niu, du Plessis and Sugiyama, 2017)
clamps it at zero and reverses the gradient.

The classifier is a logistic model. Its terms are words and word prefixes, and each has two features: term frequency
and term density. This detects a toxic passage in a long text without flagging a single incidental match.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh128_hexdigest

from tillfold.functions import ColumnOrName
from tillfold.llm.arrays import as_lists, flatten_lists, lengths_to_run_ids, sum_runs
from tillfold.llm.sampling import draw, bottom_k_sample, sample_texts, text_sampling_key
from tillfold.llm.tasks import map_text_column
from tillfold.llm.words import Words, count_words, letter_words, lookup_indices
from tillfold.operators.partitioning import spread
from tillfold.sinks.scratch import materialize

THRESHOLD = 0.7
STEM_LENGTHS = (4, 5, 6, 7)

# Longer words are replaced by a hash of the full word, which bounds the size of a term.
_MAX_TERM_LENGTH = 40
# Frequency saturates at `_SATURATION_COUNT` occurrences, and density at one occurrence per `_DENSITY_SPAN` words.
_SATURATION_COUNT = 4
_DENSITY_SPAN = 100
_PRIOR_MARGIN = 1.03
_CONFIRMED = "confirmed"
_UNLABELLED = "unlabelled"


@dataclass(frozen=True)
class TrainingConfig:
    """Size limits and hyperparameters for `ToxicityModel.fit`.

    Attributes:
        max_confirmed: Maximum number of distinct toxic texts to train on.
        max_unlabelled: Maximum number of distinct unlabelled texts to train on.
        max_features: Approximate cap on the non-zero feature values held in memory per class (confirmed or
            unlabelled). A class above the cap is randomly downsampled, and each sampled text keeps all its features.
        max_terms: Maximum vocabulary size, most significant terms first. None keeps all qualifying terms.
        min_evidence: Minimum number of standard errors by which a term is more common in toxic than unlabelled texts.
        min_precision: Minimum fraction of the texts containing a term that are toxic, estimated using the prior.
        steps: Number of full-batch Adam steps.
        learning_rate: Initial learning rate, which decays linearly to zero.
        weight_decay: L2 penalty.
    """

    max_confirmed: int = 10_000
    max_unlabelled: int = 40_000
    max_features: int = 5_000_000
    max_terms: int | None = 4096
    min_evidence: float = 2.5
    min_precision: float = 0.35
    steps: int = 400
    learning_rate: float = 0.2
    weight_decay: float = 1e-5


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


def _estimate_prior_upper_bound(num_toxic: int, num_labelled: int) -> float:
    """Return the labels' toxic fraction plus two standard errors and a margin for the unlabelled sample's own error.

    Underestimating the prior makes training treat some toxic texts as clean, whereas the non-negative risk
    tolerates an overestimate.
    """
    std_error = (num_toxic * (1 - num_toxic / max(num_labelled, 1))) ** 0.5
    return (num_toxic * _PRIOR_MARGIN + 2 * std_error) / max(num_labelled, 1)


def _expand_terms(words: pa.StringArray) -> Words:
    """Expand each word into its terms: the word itself and a hyphen-suffixed prefix for each stem length that fits."""
    lengths = pc.utf8_length(words).to_numpy()
    is_long = pa.array(lengths > _MAX_TERM_LENGTH)
    hashed = [
        f"#{xxh128_hexdigest(word.encode())}"
        for word in words.filter(is_long).to_pylist()
    ]
    word_ids = [np.arange(len(words))]
    terms = [pc.replace_with_mask(words, is_long, pa.array(hashed, pa.string()))]
    for length in STEM_LENGTHS:
        word_ids.append(np.flatnonzero(lengths >= length))
        terms.append(
            pc.binary_join_element_wise(
                pc.utf8_slice_codeunits(words.take(word_ids[-1]), 0, length), "-", ""
            )
        )
    word_ids = np.concatenate(word_ids)
    return Words.of(
        pa.concat_arrays(terms).take(np.argsort(word_ids, kind="stable")),
        np.bincount(word_ids),
    )


def _extract_term_sets(texts: pa.StringArray) -> Words:
    words, _ = letter_words(texts).bags()
    return words.refine(_expand_terms(words.distinct)).bags()[0]


def _extract_features(
    texts: pa.StringArray, vocabulary: pa.StringArray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse features as flat arrays of ids and values, plus the number of non-zero features per text."""
    words = letter_words(texts)
    terms = _expand_terms(words.distinct)
    term_ids = lookup_indices(vocabulary, terms.distinct)[terms.codes]
    known_terms = Words(
        vocabulary, term_ids[term_ids >= 0], sum_runs(term_ids >= 0, terms.lengths)
    )
    doc_terms, term_counts = words.refine(known_terms).bags()
    density = np.minimum(
        term_counts * _DENSITY_SPAN / np.repeat(words.lengths, doc_terms.lengths), 1
    )
    feature_ids = np.c_[2 * doc_terms.codes, 2 * doc_terms.codes + 1]
    values = np.c_[np.minimum(term_counts / _SATURATION_COUNT, 1), np.sqrt(density)]
    return feature_ids.ravel(), values.ravel(), 2 * doc_terms.lengths


def non_negative_risk(
    logits: np.ndarray, is_confirmed: np.ndarray, prior: float
) -> tuple[float, np.ndarray]:
    """Return the non-negative PU risk under the sigmoid loss, and the training gradient with respect to each logit.

    When the estimated risk on clean text is negative, the gradient instead pushes that risk back up to zero.
    """
    scores = _sigmoid(logits)
    toxic_weights = is_confirmed * prior / is_confirmed.sum()
    clean_weights = ~is_confirmed / (~is_confirmed).sum() - toxic_weights
    toxic_risk = toxic_weights @ (1 - scores)
    clean_risk = clean_weights @ scores
    score_grads = -clean_weights if clean_risk < 0 else clean_weights - toxic_weights
    return toxic_risk + max(clean_risk, 0), score_grads * scores * (1 - scores)


def _independent_feature_mask(
    examples: pa.Table, num_features: int, prior: float, config: TrainingConfig
) -> np.ndarray:
    """Return a mask of the features whose term meets `min_precision` on the texts not covered by a stronger term.

    This excludes benign words from a toxic text with many near-duplicates, which the model could otherwise use to
    distinguish that text from other toxic ones. The check tolerates half a confirmed text of sampling noise.
    """
    is_confirmed = examples["confirmed"].to_numpy()
    feature_ids, lengths = flatten_lists(examples["numbers"].combine_chunks())
    gains = np.where(
        is_confirmed,
        prior / is_confirmed.sum(),
        -config.min_precision / (~is_confirmed).sum(),
    )
    postings = np.split(
        lengths_to_run_ids(lengths)[np.argsort(feature_ids)],
        np.bincount(feature_ids, minlength=num_features).cumsum(),
    )
    is_covered = np.zeros(len(is_confirmed), bool)
    is_independent = np.zeros(num_features, bool)
    for feature_id in range(0, num_features, 2):
        row_ids = postings[feature_id]
        if gains[row_ids[~is_covered[row_ids]]].sum() >= -gains.max() / 2:
            is_independent[feature_id : feature_id + 2] = is_covered[row_ids] = True
    return is_independent


def _run_gradient_descent(
    examples: pa.Table, num_features: int, prior: float, config: TrainingConfig
) -> np.ndarray:
    """Train with Adam and return the weights, bias last. Feature weights stay non-negative, so no term lowers a score."""
    is_confirmed = examples["confirmed"].to_numpy()
    feature_ids, lengths = flatten_lists(examples["numbers"].combine_chunks())
    values = flatten_lists(examples["values"].combine_chunks())[0]
    row_ids = lengths_to_run_ids(lengths)
    feature_mask = _independent_feature_mask(examples, num_features, prior, config)
    weights, first_moment, second_moment = np.zeros((3, num_features + 1))
    weights[-1] = np.log(prior / (1 - prior))
    for step in range(1, config.steps + 1):
        logits = sum_runs(weights[feature_ids] * values, lengths) + weights[-1]
        _, logit_grads = non_negative_risk(logits, is_confirmed, prior)
        weight_grads = (
            np.bincount(feature_ids, logit_grads[row_ids] * values, num_features)
            + config.weight_decay * weights[:-1]
        )
        gradient = np.append(weight_grads, logit_grads.sum())
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-12)
        )
        weights -= config.learning_rate * (1 - step / config.steps) * direction
        weights[:-1] = weights[:-1].clip(0) * feature_mask
    return weights


def _select_discriminative_terms(
    sample: DataFrame, sizes: dict[str, int], prior: float, config: TrainingConfig
) -> pa.StringArray:
    """Select the terms that are significantly more common in toxic texts, using a likelihood-ratio test (G-test)."""
    counts = (
        count_words(sample, _extract_term_sets, F.col("label"))
        .groupBy("word")
        .pivot("label", list(sizes))
        .sum("count")
    )
    confirmed_count, unlabelled_count = (
        F.coalesce(name, F.lit(0)) for name in (_CONFIRMED, _UNLABELLED)
    )
    pooled_rate = (confirmed_count + unlabelled_count) / sum(sizes.values())

    def iter_g_components() -> Iterator[Column]:
        for doc_freq, size in (
            (confirmed_count, sizes[_CONFIRMED]),
            (unlabelled_count, sizes[_UNLABELLED]),
        ):
            for observed, rate in (
                (doc_freq, pooled_rate),
                (size - doc_freq, 1 - pooled_rate),
            ):
                yield F.when(
                    observed > 0, 2 * observed * F.log(observed / (size * rate))
                ).otherwise(0)

    meets_precision = (
        prior * confirmed_count / sizes[_CONFIRMED]
        >= config.min_precision * unlabelled_count / sizes[_UNLABELLED]
    )
    terms = counts.filter(
        meets_precision & (confirmed_count / sizes[_CONFIRMED] > pooled_rate)
    )
    terms = terms.withColumn("surprise", sum(iter_g_components())).filter(
        F.col("surprise") >= config.min_evidence**2
    )
    top_terms = terms.orderBy(F.desc("surprise"), "word")
    top_terms = (
        top_terms if config.max_terms is None else top_terms.limit(config.max_terms)
    )
    return top_terms.select("word").toArrow()["word"].combine_chunks().cast(pa.string())


def _build_examples(
    sample: DataFrame, terms: pa.StringArray, max_features: int
) -> pa.Table:
    """Collect training examples: a `confirmed` flag and the sparse features (`numbers`, `values`) used in scoring."""

    def featurise(texts: pa.StringArray):
        feature_ids, values, lengths = _extract_features(texts, terms)
        return as_lists(feature_ids, lengths), as_lists(values, lengths)

    features = map_text_column(
        featurise, "numbers array<int>, values array<double>", "text"
    ).alias("features")
    examples = spread(sample).select(
        (F.col("label") == _CONFIRMED).alias("confirmed"), "draw", features
    )
    examples = materialize(
        examples.select("confirmed", "draw", "features.*"), "examples"
    )
    # The sample holds the corpus's lowest sampling keys, so rehash them to downsample. Each class keeps at least one text.
    fraction = max_features / F.greatest(F.sum(F.array_size("numbers")), F.lit(1))
    thresholds = examples.groupBy("confirmed").agg(
        F.greatest(fraction * 2.0**63, F.min(draw("draw"))).alias("limit")
    )
    downsampled = (
        examples.join(F.broadcast(thresholds), "confirmed")
        .filter(draw("draw") <= F.col("limit"))
        .toArrow()
    )
    # Sort so that floating-point rounding, and hence the weights, do not depend on partitioning.
    return downsampled.sort_by([("confirmed", "ascending"), ("draw", "ascending")])


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic toxicity classifier. `terms` is the vocabulary; `weights` holds the feature weights, then the bias."""

    terms: pa.StringArray
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        confirmed: DataFrame,
        unlabelled: DataFrame,
        prior: float,
        config: TrainingConfig = TrainingConfig(),
    ) -> "ToxicityModel":
        """Train on the `text` of confirmed toxic documents and of unlabelled ones, a fraction `prior` of which is toxic.

        If either input is empty, the model has no terms and returns the prior for every text.
        """
        prior = min(max(prior, 1e-6), 1 - 1e-6)
        sources = (_CONFIRMED, confirmed, config.max_confirmed), (
            _UNLABELLED,
            unlabelled,
            config.max_unlabelled,
        )
        samples = {
            name: sample_texts(docs, F.lit(name), {name: docs.count()}, size)
            for name, docs, size in sources
        }
        sizes = {name: df.count() for name, df in samples.items()}
        if not all(sizes.values()):
            return cls(
                pa.array([], pa.string()), np.array([np.log(prior / (1 - prior))])
            )
        sample = samples[_CONFIRMED].union(samples[_UNLABELLED])
        terms = _select_discriminative_terms(sample, sizes, prior, config)
        examples = _build_examples(sample, terms, config.max_features)
        return cls(
            terms, _run_gradient_descent(examples, 2 * len(terms), prior, config)
        )

    @classmethod
    def from_labels(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        config: TrainingConfig = TrainingConfig(),
    ) -> "ToxicityModel":
        """Call `fit` with the documents whose `doc_id` has `toxic` = 1 in `labels` as confirmed, and all as unlabelled.

        Labels of 0 are used only to estimate the prior. Duplicate texts count once in that estimate, as in training.
        Null labels are ignored, and a text with conflicting labels is treated as toxic. If there are no toxic labels,
        every text scores about 0.
        """
        texts = docs.select("doc_id", "text", text_sampling_key().alias("draw"))
        text_labels = (
            labels.select("doc_id", (F.col("toxic").cast("int") == 1).alias("toxic"))
            .dropna()
            .distinct()
        )
        text_labels = (
            texts.select("doc_id", "draw")
            .distinct()
            .join(text_labels, "doc_id")
            .groupBy("draw")
        )
        text_labels = materialize(
            text_labels.agg(F.max("toxic").alias("toxic")), "labels"
        )
        num_toxic, num_labelled = text_labels.agg(
            F.count_if("toxic"), F.count("*")
        ).first()
        # Sample the toxic keys before joining to bound the size of the broadcast.
        sampled_keys = bottom_k_sample(
            text_labels.filter("toxic"), num_toxic, config.max_confirmed
        )
        confirmed = materialize(
            texts.join(F.broadcast(sampled_keys), "draw", "left_semi"), "confirmed"
        )
        return cls.fit(
            confirmed,
            docs,
            _estimate_prior_upper_bound(num_toxic, num_labelled),
            config,
        )

    def score(self, text: ColumnOrName = "text") -> Column:
        """Return the probability that the text as a whole is toxic. Empty or null texts get the lowest score."""

        def score_batch(texts: pa.StringArray) -> np.ndarray:
            feature_ids, values, lengths = _extract_features(texts, self.terms)
            return _sigmoid(
                sum_runs(self.weights[feature_ids] * values, lengths) + self.weights[-1]
            )

        return map_text_column(score_batch, "double", text)
