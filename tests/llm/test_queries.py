"""Test corpus queries against reference implementations or held-out labels on sample, edge-case and blank corpora."""

import html
import math
import re
from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor
from hashlib import sha256
from itertools import accumulate
from zlib import crc32

import numpy as np
import pytest
from pytest import approx

from tests.llm import plain
from tests.llm.corpus import TOXIC_TERMS, read_rows
from tillfold.llm import queries

EXPECTED_SCHEMAS = {
    "katz_scores": "doc_id:bigint,held_out:boolean,n_tokens:bigint,n_known:bigint,train_tokens:bigint,"
    "base_score:double,score:double",
    "stored_token_ids": "doc_id:bigint,start:bigint,n_tokens:bigint,ids_crc32:bigint",
    "quality_verdicts": "doc_id:bigint,n_words:bigint,word_chars:bigint,n_symbols:bigint,n_dup_lines:bigint,"
    "n_repeat_words:bigint,base_failed:boolean,kept:boolean",
    "toxicity_scores": "doc_id:bigint,held_out:boolean,score:double,predicted:int",
    "bpe_round_trip": "doc_id:bigint,n_tokens:bigint,ids_sha256:string,decoded_sha256:string",
    "predicted_languages": "doc_id:bigint,held_out:boolean,lang_pred:string,score:double",
    "packed_sequences": "doc_id:bigint,piece:int,start:bigint,length:bigint,ids_crc32:bigint,sequence_id:bigint,"
    "offset:bigint",
    "page_texts": "page_id:bigint,url:string,text:string,n_chars:bigint",
    "simhash_groups": "doc_id:bigint,fingerprint:string,component_id:bigint",
    "nearest_embeddings": "query_id:bigint,rank:int,vec_id:bigint,score:double",
    "source_mix": "doc_id:bigint,size:bigint,source_size:bigint,target:double,taken:bigint",
    "token_alignments": "doc_id:bigint,n_a:bigint,n_b:bigint,n_groups:bigint,n_links:bigint,n_best:bigint,"
    "count_sum:bigint,groups_sha256:string",
    "source_divergences": "lang:string,source:string,part:string,item:string,value:bigint,rank:int",
}


def of(name, corpora=("sample", "odd", "blank")):
    return pytest.mark.parametrize(
        ("name", "corpus"), [(name, corpus) for corpus in corpora]
    )


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield futures for the schema and rows of each selected test's query.

    The queries run concurrently because each is too small to use all cores.
    """

    def run_query(name, data_dir):
        df = getattr(queries, name)(spark, data_dir)
        return df.schema.simpleString(), df.collect()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (name, corpus): pool.submit(
            run_query, name, request.getfixturevalue(f"{corpus}_corpus")
        )
        for name, corpus in dict.fromkeys(
            (case["name"], case["corpus"]) for case in cases
        )
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def rows(results, name, corpus):
    schema, result_rows = results[name, corpus].result()
    assert schema.startswith(f"struct<{EXPECTED_SCHEMAS[name]}")
    return result_rows


@pytest.fixture
def folder(request, corpus):
    return request.getfixturevalue(f"{corpus}_corpus")


@pytest.fixture
def docs(folder):
    return [
        (doc["doc_id"], doc["text"] or "") for doc in read_rows(folder, "documents")
    ]


def is_in_fold(doc_id, num_folds, fold):
    return doc_id is not None and crc32(str(doc_id).encode()) % num_folds == fold


def ids_of(tokenizer, text):
    return tokenizer.encode(text, add_special_tokens=False).ids


@of("katz_scores")
def test_katz_scores_match_reference(rows, docs):
    model = plain.KatzBackoffModel(
        text for doc_id, text in docs if not is_in_fold(doc_id, 7, 2)
    )
    counts = model.followers[()]
    total, expected = counts.total(), []
    for doc_id, text in docs:
        train_counts = [counts[word] for _, word in model.events(text)]
        base_score = sum(
            math.log10((count + 1) / (total + len(counts) + 1))
            for count in train_counts
        )
        expected.append(
            (
                doc_id,
                is_in_fold(doc_id, 7, 2),
                len(train_counts),
                sum(map(bool, train_counts)),
                total,
                base_score,
                model.score(text),
            )
        )
    for row, expected_row in zip(
        sorted(map(tuple, rows), key=str), sorted(expected, key=str), strict=True
    ):
        assert row[:5] == expected_row[:5] and row[5:] == approx(
            expected_row[5:], abs=1e-9 * expected_row[2]
        )


@of("stored_token_ids")
def test_stored_ids_match_tokenizer_and_are_ordered_by_doc_id(
    rows, docs, byte_tokenizer
):
    encoded = [(doc_id, ids_of(byte_tokenizer, text) + [2]) for doc_id, text in docs]
    expected = Counter(
        (doc_id, len(ids), crc32(plain.pack_ids(ids))) for doc_id, ids in encoded
    )
    assert (
        Counter((row.doc_id, row.n_tokens, row.ids_crc32) for row in rows) == expected
    )
    rows = sorted(
        rows, key=lambda row: (row.doc_id is not None, row.doc_id or 0, row.start)
    )
    assert [row.start + row.n_tokens for row in rows] == list(
        accumulate(row.n_tokens for row in rows)
    )


@of("quality_verdicts")
def test_base_rule_counts_match_reference(rows, docs):
    assert Counter(row[:7] for row in rows) == Counter(
        (doc_id, *plain.compute_base_counts(text)) for doc_id, text in docs
    )
    assert not any(row.kept and row.base_failed for row in rows)


@of("quality_verdicts", ["sample"])
def test_divergence_filter_agrees_with_quality_labels(rows, folder):
    quality = {
        label["doc_id"]: label["quality"] for label in read_rows(folder, "labels")
    }
    kept_by_label = {
        label: [
            row.kept
            for row in rows
            if quality.get(row.doc_id) == label and not row.base_failed
        ]
        for label in (0, 1)
    }
    assert np.mean(kept_by_label[1]) >= 0.99 and np.mean(kept_by_label[0]) <= 0.1


@of("toxicity_scores")
def test_toxicity_predictions_match_score_threshold(rows, docs):
    assert Counter(row[:2] for row in rows) == Counter(
        (doc_id, is_in_fold(doc_id, 3, 1)) for doc_id, _ in docs
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows
    )


@of("toxicity_scores", ["sample"])
def test_detects_held_out_toxic_documents(rows, folder):
    toxic = {label["doc_id"]: label["toxic"] for label in read_rows(folder, "labels")}
    predictions = {
        label: [
            row.predicted
            for row in rows
            if row.held_out and toxic.get(row.doc_id) == label
        ]
        for label in (0, 1)
    }
    assert np.mean(predictions[1]) >= 0.7 and np.mean(predictions[0]) <= 0.02


@of("toxicity_scores", ["odd"])
def test_detects_unlabelled_toxic_documents(rows, docs):
    toxic_ids = {
        doc_id for doc_id, text in docs if any(term in text for term in TOXIC_TERMS)
    }
    assert {row.doc_id for row in rows if row.predicted} == toxic_ids


@of("bpe_round_trip")
def test_bpe_ids_and_decoded_texts_match_tokenizer(rows, docs, word_tokenizer):
    expected = Counter()
    for doc_id, text in docs:
        ids = ids_of(word_tokenizer, text)
        decoded = word_tokenizer.decode(ids, skip_special_tokens=False).encode()
        expected[
            doc_id,
            len(ids),
            sha256(plain.pack_ids(ids)).hexdigest(),
            sha256(decoded).hexdigest(),
        ] += 1
    assert Counter(map(tuple, rows)) == expected


@of("predicted_languages")
def test_identifies_language_of_held_out_documents(rows, docs, folder):
    expected = Counter(
        (doc_id, is_in_fold(doc_id, 4, 2), not any(map(str.isalpha, text)))
        for doc_id, text in docs
    )
    assert (
        Counter((row.doc_id, row.held_out, row.lang_pred == "und") for row in rows)
        == expected
    )
    assert all(0 <= row.score <= 1 for row in rows)
    labels = {
        doc["doc_id"]: doc["lang"]
        for doc in read_rows(folder, "documents")
        if len(plain.words(doc["text"])) > 10
    }
    misclassified = [
        row.lang_pred != labels[row.doc_id]
        for row in rows
        if row.held_out and labels.get(row.doc_id)
    ]
    assert sum(misclassified) <= 0.01 * len(misclassified)


@of("packed_sequences")
def test_packs_every_chunk_into_near_minimal_number_of_sequences(
    rows, docs, word_tokenizer
):
    expected = Counter()
    for doc_id, text in docs:
        ids = ids_of(word_tokenizer, text) + [1]
        for chunk_index, start in enumerate(range(0, len(ids), 4096)):
            chunk = ids[start : start + 4096]
            expected[
                doc_id, chunk_index, start, len(chunk), crc32(plain.pack_ids(chunk))
            ] += 1
    assert Counter(row[:5] for row in rows) == expected
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= 4096
    assert len(sequence_lengths) <= math.ceil(sum(sequence_lengths.values()) / 4096) + 1


@of("simhash_groups")
def test_simhash_groups_match_brute_force(rows, docs):
    docs = sorted(docs, key=lambda doc: (doc[0] is None, doc[0] or 0))
    fingerprints = {i: plain.simhash(text) for i, (_, text) in enumerate(docs)}
    components = plain.find_connected_components(fingerprints, 2)
    assert Counter(map(tuple, rows)) == Counter(
        (docs[i][0], f"{fingerprints[i]:016x}", docs[components[i]][0])
        for i in fingerprints
    )


@of("nearest_embeddings")
def test_nearest_neighbours_have_exact_ranking_and_high_recall(rows, folder):
    vectors = {
        row["vec_id"]: row["embedding"] or [] for row in read_rows(folder, "embeddings")
    }
    vectors = {
        vec_id: v
        for vec_id, v in vectors.items()
        if None not in (vec_id, *v) and any(v) and np.isfinite(v).all()
    }
    query_ids = [vec_id for vec_id in vectors if vec_id % 20 == 0]
    assert sorted(row[:2] for row in rows) == [
        (vec_id, rank) for vec_id in sorted(query_ids) for rank in range(1, 21)
    ]
    hits = 0
    for query_id in query_ids:
        actual = [row[2:] for row in sorted(rows) if row.query_id == query_id]
        assert actual == sorted(
            actual, key=lambda pair: (-pair[1], pair[0])
        ) and query_id not in dict(actual)
        assert dict(actual) == approx(
            {
                vec_id: np.dot(vectors[vec_id], vectors[query_id])
                for vec_id, _ in actual
            },
            rel=1e-12,
        )
        hits += len(
            dict(actual).keys()
            & dict(plain.find_nearest_neighbors(vectors, query_id, 20))
        )
    assert hits >= 0.9 * len(rows)


@of("source_mix")
def test_each_source_is_within_half_a_document_of_its_target(rows, folder):
    docs = [
        (doc["doc_id"], doc["source"], len(plain.words(doc["text"])))
        for doc in read_rows(folder, "documents")
    ]
    assert Counter((row.doc_id, row.source, row.size) for row in rows) == Counter(docs)
    sources = sorted(
        {source for _, source, _ in docs}, key=lambda source: (source is None, source)
    )
    sizes = {
        source: sum(size for _, doc_source, size in docs if doc_source == source)
        for source in sources
    }
    targets = plain.compute_mix_targets(
        sizes,
        {name: 1 + i % 3 for i, name in enumerate(sources)},
        sum(sizes.values()),
        3,
    )
    for source in sources:
        source_rows = [row for row in rows if row.source == source]
        assert all(
            row.source_size == sizes[source] and row.target == approx(targets[source])
            for row in source_rows
        )
        assert all(
            row.taken == row.copies * row.size and row.copies <= 3
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - targets[source])
            <= max(row.size for row in source_rows) / 2
        )


@of("token_alignments")
def test_alignments_and_corpus_wide_counts_match_full_text_reference(
    rows, docs, aligned_tokenizers
):
    groups = [plain.align_token_groups(text, *aligned_tokenizers) for _, text in docs]
    links = list(map(plain.token_links, groups))
    doc_freqs = Counter(pair for doc_links in links for pair in doc_links)
    max_freqs = Counter()
    expected = Counter()
    for (a_id, _), freq in doc_freqs.items():
        max_freqs[a_id] = max(max_freqs[a_id], freq)
    for (doc_id, _), doc_groups, doc_links in zip(docs, groups, links):
        serialized = ";".join(
            "|".join(",".join(map(str, ids)) for ids in group) for group in doc_groups
        )
        sizes = (
            sum(len(a) for a, _ in doc_groups),
            sum(len(b) for _, b in doc_groups),
            len(doc_groups),
            doc_links.total(),
        )
        n_best = sum(
            count
            for pair, count in doc_links.items()
            if doc_freqs[pair] == max_freqs[pair[0]]
        )
        count_sum = sum(count * doc_freqs[pair] for pair, count in doc_links.items())
        expected[
            (
                doc_id,
                *sizes,
                n_best,
                count_sum,
                serialized and sha256(serialized.encode()).hexdigest(),
            )
        ] += 1
    assert Counter(map(tuple, rows)) == expected


@of("source_divergences")
def test_source_divergences_match_dense_reference(rows, folder):
    docs = [
        (doc["lang"], doc["source"], doc["text"])
        for doc in read_rows(folder, "documents")
    ]
    assert sorted(map(tuple, rows)) == plain.source_divergences(
        docs, min_documents=30, k=50
    )
