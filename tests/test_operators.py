"""Compare the generic operators with brute-force results, using random inputs that exercise their hot-key paths."""

import random
from collections import Counter
from datetime import date, timedelta
from itertools import accumulate, combinations, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import lines, settings, table, values
from tillfold.audits.receipts import receipt_number_gaps
from tillfold.operators.graph import connected_components, page_rank
from tillfold.operators.intervals import daily_counts, find_overlapping_periods
from tillfold.operators.itemsets import Baskets
from tillfold.operators.joins import join_null_safe
from tillfold.operators.ranking import with_running_totals
from tillfold.operators.similarity import find_one_edit_pairs


@pytest.fixture
def chance():
    return random.Random(7)


@pytest.mark.parametrize("right_type", ["int", "bigint"])
@pytest.mark.parametrize("hashes_collide", [False, True])
def test_composite_key_join_handles_hash_collisions_and_mixed_types(
    monkeypatch, hashes_collide, right_type
):
    if hashes_collide:
        monkeypatch.setattr(
            "tillfold.operators.joins.key_hash", lambda *columns: F.isnull(columns[0])
        )
    keys = list(product([0, 1, None], repeat=3))
    left_df = table(
        "a int, b int, c int, x int", [(*key, i) for i, key in enumerate(keys)][1:]
    )
    right_df = table(
        f"a int, b int, c {right_type}, y int",
        [(*key, i) for i, key in enumerate(keys)][:-1],
    )
    expected = [
        (*key, i or None, i if i < len(keys) - 1 else None)
        for i, key in enumerate(keys)
    ]
    assert (
        values(join_null_safe(left_df, right_df, ["a", "b", "c"], "full")) == expected
    )


def test_running_totals_accumulate_across_range_partitions(chance):
    numbers = chance.sample(range(1000), 300)
    df = table("n int", zip(numbers))
    with settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        totals_df = with_running_totals(
            df, [F.desc("n")], {"place": F.lit(1), "total": F.col("n")}
        )
    descending = sorted(numbers, reverse=True)
    assert len(totals_df.inputFiles()) > 1
    assert values(totals_df, "place", "n", "total") == list(
        zip(range(1, 301), descending, accumulate(descending))
    )
    assert values(totals_df.select("final_total").distinct()) == [(sum(numbers),)]


@pytest.mark.parametrize(("min_support", "block_size"), [(4, 1000), (4, 5), (2, 3)])
def test_frequent_itemsets_are_independent_of_block_size(
    chance, min_support, block_size
):
    baskets = [
        chance.choices(range(14), k=chance.choice([1, 3, 4, 5, 9])) for _ in range(60)
    ] + [range(20)] * 3
    deduplicated = [sorted(set(basket)) for basket in baskets]
    counts = Counter(
        items
        for basket in deduplicated
        for size in (2, 3, 4)
        for items in combinations(basket, size)
    )
    df = table(
        "basket int, item int",
        [(i or None, item) for i, basket in enumerate(baskets) for item in basket],
    )
    itemsets_df = Baskets.of(df, min_support, block_size).frequent_sets(4)
    assert values(itemsets_df) == sorted(
        (list(items), count) for items, count in counts.items() if count >= min_support
    )


def test_oversized_basket_is_not_expanded_into_pairs(spark):
    """Enumerating the 5 billion pairs of the oversized basket would hang the test."""
    oversized_basket_df = spark.range(100_000).selectExpr("-1L AS basket", "id AS item")
    small_baskets_df = spark.range(100_000).selectExpr(
        "id div 2 AS basket", "id AS item"
    )
    pairs_df = Baskets.of(
        oversized_basket_df.union(small_baskets_df), min_support=2
    ).frequent_pairs()
    assert values(
        pairs_df.groupBy(F.col("item_b") - F.col("item_a"), "baskets").count()
    ) == [(1, 2, 50_000)]


def test_connected_components_handle_long_chains_and_hubs(chance):
    chain = chance.sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((500, spoke) for spoke in range(480, 520)),
        (600, 600),
        (701, 700),
        (700, 701),
    ]
    expected = (
        [(node, 0) for node in range(1, 200)]
        + [(node, 480) for node in range(481, 520)]
        + [(701, 700)]
    )
    assert values(connected_components(table("a int, b int", edges))) == expected


def test_page_rank_matches_power_iteration(chance):
    edges = [
        (a, b, chance.randint(1, 9))
        for a, b in combinations(range(9), 2)
        if chance.random() < 0.3
    ]
    weights = np.zeros((12, 12))
    for a, b, weight in edges:
        weights[a, b] = weights[b, a] = weight
    weights[weights.sum(axis=1) == 0] = 1
    scores = np.full(12, 1 / 12)
    for _ in range(7):
        scores = 0.15 / 12 + 0.85 * scores @ (
            weights / weights.sum(axis=1, keepdims=True)
        )

    ranks_df = page_rank(
        table("node int", zip(range(12))),
        table("a int, b int, weight int", edges),
        iterations=7,
    )
    assert [score for _, score in values(ranks_df, "node", "score")] == pytest.approx(
        scores, rel=1e-12
    )


def test_one_edit_pairs_are_complete_and_unique():
    alphabet = "aя\U0001f375"
    texts = {
        "".join(letters)
        for length in (1, 2, 3, 4)
        for letters in product(alphabet, repeat=length)
    }
    edit_pairs = {
        tuple(sorted((text, text[:i] + letter + text[i + 1 :])))
        for text in texts
        for i in range(len(text))
        for letter in ("", *alphabet)
        if letter != text[i]
    }
    actual = find_one_edit_pairs(table("text string", zip(texts))).collect()
    assert sorted(tuple(sorted(pair)) for pair in actual) == sorted(
        pair for pair in edit_pairs if all(pair)
    )


@pytest.fixture
def periods(chance):
    starts = [date(2025, 3, 1) + timedelta(chance.randrange(20)) for _ in range(40)]
    ends = [start + timedelta(chance.choice([0, 1, 5])) for start in starts]
    return [
        (chance.choice([1, None]), i, *bounds)
        for i, bounds in enumerate(zip(starts, ends))
    ]


def test_overlapping_periods_match_brute_force(periods):
    candidates = [
        (a[0], a[1], b[1], max(a[2], b[2]), min(a[3], b[3]))
        for a, b in combinations(periods, 2)
        if a[0] == b[0]
    ]
    overlaps_df = find_overlapping_periods(
        table("key int, id int, first_day date, last_day date", periods), ["key"], "id"
    )
    assert Counter(values(overlaps_df)) == Counter(
        pair for pair in candidates if pair[3] <= pair[4]
    )


def test_daily_counts_match_brute_force(periods):
    expected = Counter(
        (key, start + timedelta(n))
        for key, _, start, end in periods
        for n in range((end - start).days + 1)
    )
    counts_df = daily_counts(
        table("key int, id int, first_day date, last_day date", periods), ["key"]
    )
    assert {(key, day): count for key, day, count in counts_df.collect()} == expected


def test_number_gaps_are_found_within_and_between_blocks():
    lines_df = lines(
        *[{"receipt_no": number} for number in (-2, 0, 2, 3, 3, 4, 17, None)]
    )
    gaps_df = receipt_number_gaps(lines_df, block_bits=2)
    assert values(gaps_df, "gap_from", "gap_to", "missing") == [
        (-1, -1, 1),
        (1, 1, 1),
        (5, 16, 12),
    ]
