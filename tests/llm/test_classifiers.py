"""Test quality rules, positive-unlabeled risk and error-correcting output codes on synthetic and corrupted text."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pytest import approx

from tests.llm import plain
from tests.llm.corpus import documents, inject_toxic_terms, generate_text
from tests.support import table, values
from tillfold.llm.language_id import LanguageIdentifier, build_codewords, decode
from tillfold.llm.quality import (
    CHARACTER_CLASSES,
    jensen_shannon_distance,
    evaluate_quality,
)
from tillfold.llm.sampling import draw, label_counts, bottom_k_sample, sample_texts
from tillfold.llm.toxicity import (
    THRESHOLD,
    ToxicityModel,
    TrainingConfig,
    non_negative_risk,
)

DOCS_SCHEMA = "doc_id long, text string, lang string"


@pytest.fixture
def chance():
    return random.Random(11)


def test_jensen_shannon_distances():
    actual = jensen_shannon_distance(
        np.array([[2, 2, 0], [0, 0, 5], [0, 3, 3], [0, 0, 0]]), np.array([0.5, 0.5, 0])
    )
    assert actual == approx([0, 1, 0.5**0.5, 1])


def test_rejects_noise_even_when_duplicates_are_a_third_of_a_language(chance):
    clean_rows = [
        (i, generate_text(chance, lang, 50 + 3 * i), lang)
        for i, lang in enumerate(["aa", "bb"] * 40)
    ]
    text = generate_text(chance, "aa", 300)
    long_words_text = " ".join(word for word in text.split() if len(word) > 5)
    noisy_texts = [
        text.upper(),
        text.replace(" ", "### "),
        long_words_text,
        " ".join(map(str, range(99))),
        text[:100],
    ]
    mislabeled_rows = [(90, text, "bb"), (91, text, None)]
    rows = (
        clean_rows
        + mislabeled_rows
        + [
            (100 + i, noisy_text, "aa")
            for i, noisy_text in enumerate(noisy_texts + noisy_texts[:1] * 25)
        ]
    )
    quality_df = evaluate_quality(table(DOCS_SCHEMA, rows))
    expected = [(doc_id, lang) for doc_id, _, lang in clean_rows] + [
        (90, "aa"),
        (91, "aa"),
    ]
    assert values(quality_df.filter("kept"), "doc_id", "nearest_lang") == expected
    reference_rows = plain.quality_verdicts(
        [(lang, text) for _, text, lang in rows], CHARACTER_CLASSES.values()
    )
    actual = values(
        quality_df, "doc_id", "kept", "nearest_lang", "char_distance", "word_distance"
    )
    for row, reference_row in zip(actual, reference_rows, strict=True):
        assert row[1:3] == reference_row[:2] and row[3:] == approx(reference_row[2:])


def test_risk_is_prior_corrected_and_non_negative():
    is_positive = np.array([True, False, False, False, False])
    margins = np.array([0.3, -1.0, 0.5, 2.0, -0.2])
    scores = 1 / (1 + np.exp(-margins))
    risk, gradient = non_negative_risk(margins, is_positive, 0.25)
    assert risk == approx(0.25 * (1 - scores[0]) + scores[1:].mean() - 0.25 * scores[0])
    perturbed_risks = [
        non_negative_risk(margins + 1e-6 * direction, is_positive, 0.25)[0]
        for direction in np.eye(5)
    ]
    assert gradient == approx((np.array(perturbed_risks) - risk) / 1e-6, abs=1e-6)

    risk, gradient = non_negative_risk(
        np.array([4.0, -4, -4, -4, -4]), is_positive, 0.25
    )
    assert risk == approx(0.25 / (1 + np.exp(4))) and (gradient[1:] < 0).all()


def test_learns_toxicity_without_negative_labels_and_detects_it_at_end_of_long_text(
    chance,
):
    texts = [generate_text(chance, "aa", 80) for _ in range(440)]
    positives = [inject_toxic_terms(chance, text) for text in texts[:40]]
    unlabeled = [
        inject_toxic_terms(chance, text) if i % 5 == 0 else text
        for i, text in enumerate(texts[40:])
    ]
    model = ToxicityModel.fit(documents(positives), documents(unlabeled), prior=0.21)
    long_text = generate_text(chance, "bb", 2000)
    test_df = documents(
        [*unlabeled, f"{long_text} {' '.join(positives[:8])}", long_text, None]
    )
    assert values(test_df.filter(model.score() >= THRESHOLD), "doc_id") == [
        (doc_id,) for doc_id in range(0, 401, 5)
    ]
    for text, score in test_df.select("text", model.score()).collect():
        assert score == approx(
            plain.toxicity_score(text, model.terms.to_pylist(), model.weights)
        )


def test_long_words_are_not_truncated_and_max_features_only_downsamples_texts(chance):
    toxic_word = "x" * 60 + "a"
    benign_word = "x" * 60 + "b"
    texts = [
        f"{generate_text(chance, 'aa', 20)} {toxic_word if i % 5 == 0 else benign_word}"
        for i in range(1000)
    ]
    model = ToxicityModel.fit(
        documents(texts[::5]),
        documents(texts),
        0.21,
        TrainingConfig(max_features=300, max_terms=None),
    )
    assert values(
        documents([toxic_word, benign_word]).filter(model.score() >= THRESHOLD),
        "doc_id",
    ) == [(0,)]


def test_language_predictions_and_scores_match_reference(chance):
    training_rows = [
        (lang, generate_text(chance, lang, size))
        for lang in ("aa", "bb", "cc")
        for size in (2, 30, 30, 60)
    ]
    training_rows += [training_rows[0], ("aa", generate_text(chance, "bb", 20))]
    texts = [
        f"{generate_text(chance, lang_a, 4)} {generate_text(chance, lang_b, 3)}"
        for lang_a in ("aa", "cc")
        for lang_b in ("aa", "bb")
    ]
    model = LanguageIdentifier.fit(table("lang string, text string", training_rows))
    actual = values(
        documents(texts).select("doc_id", model.predict().alias("is")),
        "doc_id",
        "is.lang_pred",
        "is.score",
    )
    expected = plain.predicted_languages(training_rows, texts)
    assert [row[1:] for row in actual] == [
        (lang, approx(score, abs=1e-5)) for lang, score in expected
    ]


@pytest.mark.parametrize("languages", [4, 6, 40])
def test_decoding_corrects_bit_errors(languages):
    codewords = build_codewords(languages)
    min_distance = min(
        (left != right).sum()
        for i, left in enumerate(codewords)
        for right in codewords[:i]
    )
    margins = 3.0 * codewords
    margins[:, : (min_distance - 1) // 2] *= -1
    assert min_distance >= 4 and list(
        decode(margins, codewords, np.ones(codewords.shape)).argmax(axis=1)
    ) == list(range(languages))


def test_decoding_downweights_unreliable_bits():
    codewords = build_codewords(3)
    margins = np.array([[1.0, -1, -6]])
    reliability = np.ones(codewords.shape)
    assert decode(margins, codewords, reliability).argmax() == 2
    reliability[0, 2] = 0.01
    assert decode(margins, codewords, reliability).argmax() == 0


def test_unseen_language_is_ambiguous(chance):
    model = LanguageIdentifier.fit(
        table(
            DOCS_SCHEMA,
            [
                (0, generate_text(chance, lang, 200), lang)
                for lang in ["aa", "bb", "cc"] * 5
            ],
        )
    )
    predictions_df = documents(
        [generate_text(chance, "bb", 12), "日本語", "123", None]
    ).select("doc_id", model.predict().alias("is"))
    actual = values(
        predictions_df, "doc_id", "is.ambiguous", "is.rejected", "is.lang_pred"
    )
    assert [row[1:3] for row in actual] == [
        (False, False),
        (True, True),
        (False, True),
        (False, True),
    ]
    assert [actual[i][3] for i in (0, 2, 3)] == ["bb", "und", "und"]


@pytest.mark.parametrize(
    ("lang", "expected"),
    [("aa", ("aa", 1, False, False)), (None, ("und", 0, False, False))],
)
def test_fit_handles_one_or_zero_languages(lang, expected):
    docs = documents(["some words"], lang)
    assert (
        tuple(docs.select(LanguageIdentifier.fit(docs).predict()).first()[0])
        == expected
    )


def test_samples_are_bounded_distinct_and_independent_of_partitioning():
    docs = table(
        DOCS_SCHEMA, [(i, str(i % 400), "aa" if i > 4 else "bb") for i in range(600)]
    )
    counts = label_counts(docs, F.col("lang"), 2)
    sample, repartitioned_sample = (
        values(sample_texts(df, F.col("lang"), counts, 20))
        for df in (docs, docs.repartition(7))
    )
    assert sample == repartitioned_sample and len(set(sample)) == 25
    with pytest.raises(ValueError, match="more than 1 labels"):
        label_counts(docs, F.col("lang"), 1)


def test_samples_are_unaffected_by_heavy_duplication(spark):
    docs = table(
        DOCS_SCHEMA, [(i, str(i), "aa" if i > 4 else "bb") for i in range(100)]
    )
    duplicated_df = docs.union(
        spark.range(20_000).selectExpr(
            "id", "if(id % 2 = 0, '0', '9')", "if(id % 2 = 0, 'bb', 'aa')"
        )
    )
    lang_col = F.col("lang")
    sample, duplicated_sample = (
        values(sample_texts(df, lang_col, label_counts(df, lang_col, 2), 20))
        for df in (docs, duplicated_df)
    )
    assert (
        sample == duplicated_sample
        and [label for label, _, _ in sample] == ["aa"] * 20 + ["bb"] * 5
    )
    draws_df = duplicated_df.select(draw("text").alias("draw"))
    assert (
        values(bottom_k_sample(draws_df, 20_100, 30))
        == values(draws_df.distinct())[:30]
    )
