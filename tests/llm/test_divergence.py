"""Test iceberg term counts and source profiles against brute-force counts on synthetic documents."""

import random
from collections import Counter

import pytest

from tests.llm import plain
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text
from tests.support import table, values
from tillfold.llm.divergence import SourceProfiles, _scaled_probability
from tillfold.llm.iceberg import (
    count_terms,
    find_frequent_terms,
    find_frequent_prefixes,
)
from tillfold.operators import joins

DOCS_SCHEMA = "lang string, source string, text string"


@pytest.fixture(scope="module")
def docs():
    rng = random.Random(2)
    sources = ["hot"] * 5 + [None, "", "b", "é", "z", "\U0001f375", "\uffff"]
    rows = [
        (lang, rng.choice(sources), generate_text(rng, lang, 30))
        for lang in ["aa", "cc"] * 60
    ]
    rows += [
        (lang, "odd", text)
        for text in EDGE_CASE_TEXTS
        for lang in ("aa", "aa", "aa", None, "")
    ]
    return rows + [
        ("aa", "mute", None),
        ("aa", "mute too", "12"),
        ("few", "one", "word"),
        ("few", "two", "word"),
    ]


def test_prefix_search_counts_distinct_documents_and_extends_only_frequent_prefixes():
    texts = ["abcdx abcdy abcdz rareword", "ABCDX wxyza wxyzb", "abcd abc", "abc"]
    levels = find_frequent_prefixes(
        table(DOCS_SCHEMA, [("aa", "s", text) for text in texts]), 2, ["lang"]
    )
    assert [values(level, "prefix", "documents") for level in levels] == [
        [(b"abc ", 2), (b"abcd", 3)],
        [(b"abcdx ", 2)],
    ]


@pytest.mark.parametrize("broadcast_bytes", [joins.MAX_BROADCAST_BYTES, 0])
def test_frequent_terms_of_any_length_match_brute_force(
    docs, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    docs = [doc for doc in docs if broadcast_bytes or len(doc[2] or "") < 1000]
    doc_freqs = Counter(
        (lang or "", term) for lang, _, text in docs for term in set(plain.terms(text))
    )
    expected = sorted((*key, count) for key, count in doc_freqs.items() if count >= 3)
    assert (
        values(find_frequent_terms(table(DOCS_SCHEMA, docs).repartition(3), 3))
        == expected
    )


@pytest.mark.parametrize("broadcast_bytes", [1000, 0])
def test_counts_requested_terms_with_and_without_broadcast(broadcast_bytes):
    docs = table(
        DOCS_SCHEMA,
        [("aa", "s", "Ab ab, cd é1é"), ("aa", None, "ab"), ("bb", "s", "ab cd")],
    )
    terms_df = table(
        "lang string, term string", [("aa", "ab"), ("aa", "é"), ("bb", "cd")]
    )
    actual = count_terms(docs, terms_df, ["lang", "source"], broadcast_bytes)
    assert values(actual) == [
        ("aa", "", "ab", 1),
        ("aa", "s", "ab", 2),
        ("aa", "s", "é", 2),
        ("bb", "s", "cd", 1),
    ]


def test_divergences_match_dense_reference_for_any_block_size(docs):
    docs = [doc for doc in docs if len(doc[2] or "") < 1000]
    profiles = SourceProfiles.build(table(DOCS_SCHEMA, docs), min_documents=3)
    expected = plain.source_divergences(docs, min_documents=3, k=4)
    pairs, terms = (
        [row[:2] + row[3:] for row in expected if row[2] == part]
        for part in ("pair", "term")
    )
    assert (
        values(profiles.distances())
        == values(profiles.distances(tile_sources=3, bucket_terms=40))
        == pairs
    )
    assert values(profiles.overused_terms(4)) == terms
    assert ("few", "one", "two", 0, 1) in pairs


def test_scaled_probability_is_exact_for_trillions_of_occurrences():
    counts = table(
        "count long, total long, terms long", [(3 * 10**13 - 5, 9 * 10**13 - 50, 10)]
    )
    assert (
        counts.select(_scaled_probability("count", "total", 5)).first()[0]
        == 333_333_334
    )
