"""Test the Katz back-off model: discounts, normalisation, non-default n-gram orders, and persisted tables."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter
from pytest import approx

from tests.llm import plain
from tests.llm.corpus import documents
from tests.support import get_executed_plan, values
from tillfold.llm.arrays import sort_order
from tillfold.llm.blocks import pack, unpack
from tillfold.llm.katz import KatzModel
from tillfold.llm.katz.tables import NgramOrder, find_sorted, good_turing_discounts
from tillfold.llm.storage import read_shard
from tillfold.llm.vocabulary import UNKNOWN_ID, Vocabulary


@pytest.fixture(scope="module")
def texts():
    """Return texts with Zipf-like word frequencies, heavily skewed towards "the" and the bigram "of the"."""
    rng = random.Random(2)
    words = ["the", "of the", *[f"w{i}" for i in range(1500)]]
    weights = [3, 2, *[1 / rank for rank in range(1, 1501)]]
    return [
        " ".join(rng.choices(words, weights, k=rng.randrange(60))) for _ in range(200)
    ]


@pytest.fixture(scope="module")
def model(texts, tmp_path_factory):
    return KatzModel.fit(
        documents(texts[:170]),
        str(tmp_path_factory.mktemp("katz")),
        order=4,
        shard_tokens=500,
    )


def test_discounts_match_katz_formula_and_fall_back_to_no_discount():
    correction = 3 * 10 / 100
    expected = [
        1,
        (2 * 25 / 100 - correction) / (1 - correction),
        (3 * 10 / (2 * 25) - correction) / (1 - correction),
        1,
    ]
    assert good_turing_discounts(np.array([0, 100, 25, 10])) == approx(expected)
    assert list(good_turing_discounts(np.array([0, 0, 5, 0]))) == [1] * 4


def test_reloaded_4gram_model_matches_reference(spark, texts, model):
    reference = plain.KatzBackoffModel(texts[:170], order=4)
    scores = KatzModel.load(spark, model.folder).score(documents(texts))
    assert dict(values(scores, "doc_id", "score")) == approx(
        dict(enumerate(map(reference.score, texts))), abs=1e-7
    )


def test_multi_hop_routing_limits_fan_out_and_preserves_scores(texts):
    model = KatzModel.fit(documents(texts), shard_tokens=700, max_fan_out=4)
    top_order = model.orders[-1]
    assert (
        top_order.shards > 8
        and len(
            top_order.route(np.random.default_rng(1).integers(0, 999, (4, 5000)))[1]
        )
        <= 4
    )
    expected = dict(enumerate(map(plain.KatzBackoffModel(texts).score, texts)))
    assert dict(values(model.score(documents(texts)), "doc_id", "score")) == approx(
        expected, abs=1e-7
    )


def test_reference_probabilities_sum_to_one_for_every_history(texts):
    reference = plain.KatzBackoffModel(texts[:170], order=4)
    outcomes = [*reference.followers[()], "unknown"]
    for history, _ in reference.events(f"of the {texts[0]} unknown {texts[-1]}"):
        assert sum(reference.probability(history, word) for word in outcomes) == approx(
            1, abs=1e-12
        )


def test_hot_history_does_not_skew_partitions(model):
    for order in model.orders:
        sizes = [
            unpack(read_shard(order.table, i)["ngrams"][0].as_py()).shape[1]
            for i in range(order.shards)
        ]
        assert order.shards > 10 and max(sizes) < 1.6 * np.mean(sizes)


def test_word_ids_do_not_depend_on_broadcast_size():
    vocabulary = Vocabulary.build(documents(["b a B c b a " + "x" * 40]), shard_words=1)
    encoded = vocabulary.encode(
        documents(["A new c b " + "x" * 40, None]), broadcast_words=1
    )
    assert values(encoded, "doc_id", "word_ids") == [
        (0, [3, UNKNOWN_ID, 4, 2, 5]),
        (1, []),
    ]


def test_pack_and_unpack_round_trip_any_int64():
    records = np.random.default_rng(0).integers(
        -(2**63), 2**63 - 1, (4, 1000)
    ) >> np.array([[0], [20], [62], [63]])
    assert (unpack(pack(records)) == records).all() and (
        unpack(pack(np.abs(records))) == np.abs(records)
    ).all()


def test_routing_sorts_words_only_within_a_block(monkeypatch):
    sorted_sizes = []

    def spy_sort_order(columns):
        sorted_sizes.extend([len(columns[0])] * (len(columns) > 1))
        return sort_order(columns)

    monkeypatch.setattr("tillfold.llm.blocks.sort_order", spy_sort_order)
    records = np.random.default_rng(3).integers(0, 2**23, (4, 20_000))
    shards, blocks = NgramOrder(3, "", 20, np.array([0])).route(records)
    assert list(shards) == list(range(20))
    assert sorted(np.hstack([unpack(block) for block in blocks]).T.tolist()) == sorted(
        records.T.tolist()
    )
    assert sum(sorted_sizes) == 20_000 and max(sorted_sizes) < 1200


@pytest.mark.parametrize(
    "widths", [(7,), (16,), (17,), (0, 0), (2, 23, 23, 23), (40, 1, 40, 40), (62, 3)]
)
@pytest.mark.parametrize("size", [0, 1, 5000])
def test_sort_is_stable_when_columns_are_split_across_passes(widths, size):
    rng = np.random.default_rng(4)
    columns = [rng.choice(rng.integers(0, 1 << width, 6), size) for width in widths]
    assert sort_order(columns).tolist() == np.lexsort(columns[::-1]).tolist()


@pytest.mark.parametrize("size", [0, 1, 3000])
def test_hot_history_lookup_handles_hash_prefix_collisions(size):
    hashes = np.r_[
        -(2**63),
        2**63 - 1,
        -50:50,
        np.random.default_rng(5).integers(-(2**63), 2**63, 5000),
    ]
    order = NgramOrder(2, "", 1, np.unique(hashes[::2][:size]))
    assert order.hot_places(hashes).tolist() == find_sorted(order.hot, hashes).tolist()


def test_words_differing_by_one_byte_do_not_collide():
    words = [
        "a" * size + suffix
        for size in (0, 6, 7, 8, 15, 16, 31, 32, 40)
        for suffix in ("b", "c", "\0", "я")
    ]
    docs = documents([" ".join(words[::2])])
    vocabulary = Vocabulary.build(docs)
    ids = dict(values(vocabulary.rows(docs.sparkSession), "word", "id"))
    encoded = vocabulary.encode(documents([" ".join(words)]))
    assert values(encoded, "word_ids") == [
        ([ids.get(word, UNKNOWN_ID) for word in words],)
    ]


def test_encoding_writes_id_arrays_once_without_higher_order_functions(monkeypatch):
    written_dfs = []
    write_parquet = DataFrameWriter.parquet

    def spy_parquet(writer, *args, **kwargs):
        written_dfs.append(writer._df)
        write_parquet(writer, *args, **kwargs)

    vocabulary = Vocabulary.build(documents(["b a b"]))
    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    encoded = vocabulary.encode(documents(["a b c", "b", "", "c a"]), broadcast_words=1)
    assert values(encoded, "doc_id", "word_ids") == [
        (0, [3, 2, UNKNOWN_ID]),
        (1, [2]),
        (2, []),
        (3, [UNKNOWN_ID, 3]),
    ]
    assert [dtype for df in written_dfs for _, dtype in df.dtypes].count(
        "array<int>"
    ) == 1
    assert "lambdafunction" not in get_executed_plan(written_dfs[-1])


def test_packed_ids_and_id_arrays_get_the_same_scores(texts, model):
    docs = documents([None, *texts[160:180]])
    assert values(
        model.score_encoded(model.vocabulary.encode(docs, broadcast_words=9))
    ) == values(model.score(docs))
