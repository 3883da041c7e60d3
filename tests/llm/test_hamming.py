"""Test the trie join and multi-index hashing against brute-force pairwise comparison."""

import random
from dataclasses import replace

import numpy as np
import pytest

from tests.llm import plain
from tests.llm.corpus import documents, generate_text
from tests.support import get_executed_plan, table, values
from tillfold.llm.code_directory import CodeDirectory
from tillfold.llm.neighbours import HashIndex
from tillfold.llm.simhash import find_hamming_edges, near_duplicate_groups
from tillfold.llm.substrings import SubstringTables, split_into_substrings
from tillfold.operators.graph import connected_components

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


@pytest.fixture(scope="module")
def fingerprints():
    """Return random near pairs, a dense cluster differing only in high bits, and a chain across all trie branches."""
    rng = random.Random(6)
    uniform = [rng.getrandbits(64) for _ in range(150)]
    perturbed = [
        value ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(12) for value in uniform
    ]
    cluster = [uniform[0] ^ rng.getrandbits(7) << 48 for _ in range(150)]
    return [
        *uniform,
        *perturbed,
        *cluster,
        *[(1 << bits) - 1 for bits in range(0, 65, 2)],
    ]


def make_fingerprint_df(fingerprints):
    return table(
        "fingerprint long",
        zip(np.array(fingerprints, np.uint64).view(np.int64).tolist()),
    )


@pytest.mark.parametrize(("distance", "node_size"), [(2, 40), (3, 1000), (0, 1000)])
def test_trie_join_finds_each_pair_within_distance_once(
    fingerprints, distance, node_size
):
    edges = find_hamming_edges(make_fingerprint_df(fingerprints), distance, node_size)
    assert "Cartesian" not in get_executed_plan(
        edges
    ) and "NestedLoop" not in get_executed_plan(edges)
    assert sorted((a % 2**64, b % 2**64) for a, b in edges.collect()) == sorted(
        plain.hamming_pairs(fingerprints, distance)
    )


def test_spanning_mode_gives_same_components_with_fewer_edges(fingerprints):
    all_edges, spanning_edges = (
        find_hamming_edges(make_fingerprint_df(fingerprints), spanning=flag)
        for flag in (False, True)
    )
    assert spanning_edges.count() < all_edges.count() / 2
    assert values(connected_components(spanning_edges)) == values(
        connected_components(all_edges)
    )


def test_near_duplicate_groups_are_complete_when_edges_span_many_tasks(monkeypatch):
    monkeypatch.setattr("tillfold.llm.simhash._LINKS_PER_TASK", 10)
    words = generate_text(random.Random(9), "aa", 1100).split()
    texts = [" ".join(words[start : start + 1000]) for start in range(100)]
    expected = plain.find_connected_components(
        dict(enumerate(map(plain.simhash, texts))), 2
    )
    assert (
        dict(values(near_duplicate_groups(documents(texts)), "doc_id", "component_id"))
        == expected
    )


@pytest.mark.parametrize("words", [1, 2])
def test_probing_retrieves_exactly_the_codes_within_each_radius(words):
    rng = np.random.default_rng(words)
    bits = rng.random((3000, 64 * words)) < rng.random((3000, 1))
    codes = np.packbits(bits, axis=1).view("<u8")
    tables = SubstringTables(codes)
    for radius in range(64 * words + 1):
        query_slice = slice(radius, radius + (200 if radius < 20 else 2))
        assert [
            list(indices) for indices in tables.within(codes[query_slice], radius)
        ] == [
            list(np.flatnonzero((bits != query_bits).sum(1) <= radius))
            for query_bits in bits[query_slice]
        ]


@pytest.mark.parametrize("width", [16, 19, 30, 43])
def test_substrings_of_any_width_reconstruct_the_code(width):
    codes = np.random.default_rng(width).integers(0, 2**64, (20, 2), np.uint64)
    reconstructed = sum(
        part.of(codes).astype(object) << part.start
        for part in split_into_substrings(128, width)
    )
    assert list(reconstructed) == [
        int.from_bytes(code.tobytes(), "little") for code in codes
    ]


@pytest.mark.parametrize("scale", [1, 256])
def test_directory_returns_exactly_the_shards_with_a_code_within_radius(
    spark, tmp_path, scale
):
    """A third of the codes share their first 64-bit word. At the larger scale, substrings cross the word boundary."""
    rng = np.random.default_rng(scale)
    bits = (rng.random((150, 128)) < 0.5).repeat(20, axis=0) ^ (
        rng.random((3000, 128)) < 0.05
    )
    bits[2000:, :64] = bits[0, :64]
    codes = [code.tobytes() for code in np.packbits(bits, axis=1)]
    shards = rng.integers(0, 500, 3000)
    directory = CodeDirectory(str(tmp_path), 128, 3000 * scale, 200 * scale)
    directory.write(table("code binary, shard long", zip(codes, shards.tolist())))
    sizes = [
        count
        for _, count in spark.read.parquet(f"{tmp_path}/parts")
        .groupBy("shard")
        .count()
        .collect()
    ]
    assert max(sizes) < 900 * scale

    query_ids = range(0, 3000, 25)
    queries = table("query long, code binary", [(i, codes[i]) for i in query_ids])
    for radius in (0, 11, 26):
        expected = {
            (i, int(shard))
            for i in query_ids
            for shard in shards[(bits != bits[i]).sum(1) <= radius]
        }
        assert sorted(
            map(tuple, directory.shards_near(queries, radius, tasks=5).collect())
        ) == sorted(expected)
    assert directory.routes(queries, 7).count() < len(query_ids) * len(sizes) / 5
    assert directory.prunes(26, 500) and not directory.prunes(64, 500)


def test_search_with_shard_pruning_matches_searching_all_shards():
    rng = np.random.default_rng(4)
    points = rng.standard_normal((60, 32)).repeat(
        30, axis=0
    ) + 0.1 * rng.standard_normal((1800, 32))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    points[1200:] = points[20]
    vectors = dict(enumerate(points.tolist()))
    df = table(VECTORS_SCHEMA, vectors.items())
    index = HashIndex.build(df, shard_size=300)
    queries = df.filter("vec_id % 20 = 0")
    radius = int(np.searchsorted(index.recall_by_radius(queries, 10), 0.97))
    assert index.directory.prunes(radius, index.shards)

    actual = index.search(queries, 10, radius=radius)
    assert values(actual) == values(
        replace(index, directory=None).search(queries, 10, radius=radius)
    )
    expected = {
        (i, vec_id)
        for i in range(0, 1800, 20)
        for vec_id, _ in plain.find_nearest_neighbors(vectors, i, 10)
    }
    assert len(expected & set(values(actual, "query_id", "vec_id"))) >= 0.97 * len(
        expected
    )


def test_sharded_index_reaches_its_calibrated_recall(spark, tmp_path):
    rng = np.random.default_rng(3)
    points = rng.standard_normal((1500, 24)) * rng.uniform(0.2, 3, (1500, 1))
    points[1000:] = points[7]
    vectors = dict(enumerate(points.tolist()))
    df = table(VECTORS_SCHEMA, vectors.items())
    HashIndex.build(df, str(tmp_path), shard_size=300)
    sizes = [
        count
        for _, count in spark.read.parquet(f"{tmp_path}/rows")
        .groupBy("shard")
        .count()
        .collect()
    ]
    assert len(sizes) == 5 and max(sizes) < 400

    index = HashIndex.load(spark, str(tmp_path))
    queries = df.filter("vec_id % 30 = 0")
    expected = {
        (i, vec_id)
        for i in range(0, 1500, 30)
        for vec_id, _ in plain.find_nearest_neighbors(vectors, i, 10)
    }
    assert len(
        expected & set(values(index.search(queries, 10), "query_id", "vec_id"))
    ) >= 0.97 * len(expected)
    assert (
        set(values(index.search(queries, 10, radius=128), "query_id", "vec_id"))
        == expected
    )


def test_radius_expands_to_find_all_candidates_when_fewer_than_k_exist():
    df = table(
        VECTORS_SCHEMA,
        [(0, [1.0, 0.0]), (1, [-2.0, 0.0]), (2, [0.5]), (3, [0.5, 9.0, 1.0])],
    )
    actual = HashIndex.build(df).search(df.filter("vec_id = 0"), k=5, radius=0)
    assert values(actual) == [(0, 1, 2, 0.5), (0, 2, 3, 0.5), (0, 3, 1, -2.0)]


def test_duplicate_rows_are_preserved_in_index_and_queries():
    df = table(
        VECTORS_SCHEMA,
        [(0, [1.0, 0.0])] * 2 + [(1, [2.0, 1.0])] * 50 + [(2, [3.0, -1.0])],
    )
    actual = HashIndex.build(df, sample_size=3).search(df.filter("vec_id = 0"), k=3)
    assert values(actual) == sorted(
        [(0, 1, 2, 3.0), (0, 2, 1, 2.0), (0, 3, 1, 2.0)] * 2
    )
