"""Per-stage and end-to-end tests for the corpus pipeline."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm import plain
from tests.llm.corpus import TOXIC_TERMS
from tillfold.sinks.scratch import materialize
from tillfold.sources.tables import Tables


def test_stages_filter_expected_rows_without_modifying_them(
    spark, odd_corpus, word_tokenizer
):
    stage_dfs = [Tables(spark, odd_corpus).read("documents")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], odd_corpus), "test"))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    raw, non_toxic, lang_filtered, deduped, packed = (
        Counter(df.collect()) for df in stage_dfs
    )

    # Allow a few false positives, since the classifier is trained on only twenty toxic texts.
    expected_non_toxic = Counter(
        doc
        for doc in raw.elements()
        if not any(term in (doc.text or "") for term in TOXIC_TERMS)
    )
    assert (
        non_toxic <= expected_non_toxic
        and non_toxic.total() >= 0.95 * expected_non_toxic.total()
    )
    assert lang_filtered <= non_toxic and all(
        any(map(str.isalpha, doc.text)) for doc in lang_filtered
    )
    assert all(len(plain.words(doc.text)) < 20 for doc in non_toxic - lang_filtered)

    sorted_docs = sorted(
        lang_filtered, key=lambda doc: (doc.doc_id is None, doc.doc_id or 0)
    )
    components = plain.find_connected_components(
        {i: plain.simhash(doc.text) for i, doc in enumerate(sorted_docs)}, 2
    )
    assert (
        deduped == Counter(sorted_docs[i] for i in set(components.values()))
        and deduped != lang_filtered
    )

    for doc in deduped:
        chunks = sorted(
            (chunk.piece, chunk.ids) for chunk in packed if chunk.doc_id == doc.doc_id
        )
        assert b"".join(ids for _, ids in chunks) == plain.pack_ids(
            word_tokenizer.encode(doc.text).ids + [1]
        )


def test_downstream_stages_handle_unfiltered_edge_case_corpus(
    spark, odd_corpus, word_tokenizer
):
    docs = Tables(spark, odd_corpus).read("documents")
    raw = Counter(docs.collect())
    lang_filtered, deduped, packed = (
        stage(spark, docs, odd_corpus).collect()
        for _, stage in corpus_pipeline.STAGES[1:]
    )
    assert Counter(lang_filtered) <= raw and all(
        len(plain.words(doc.text)) < 20 for doc in raw - Counter(lang_filtered)
    )

    sorted_docs = sorted(raw, key=lambda doc: (doc.doc_id is None, doc.doc_id or 0))
    components = plain.find_connected_components(
        {i: plain.simhash(doc.text) for i, doc in enumerate(sorted_docs)}, 2
    )
    assert Counter(deduped) == Counter(sorted_docs[i] for i in set(components.values()))
    assert [doc.text for doc in deduped if not plain.words(doc.text)] == [None]

    lengths, expected = Counter(), Counter()
    for chunk in packed:
        lengths[chunk.doc_id] += chunk.length
    for doc in raw.elements():
        expected[doc.doc_id] += len(word_tokenizer.encode(doc.text or "").ids) + 1
    assert lengths == expected


@pytest.mark.parametrize("corpus", ["empty_corpus", "blank_corpus"])
def test_corpus_without_text_produces_no_sequences(request, spark, corpus):
    assert corpus_pipeline.run(spark, request.getfixturevalue(corpus)).collect() == []
