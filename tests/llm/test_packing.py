"""Test sequence packing: the knapsack solver, LP relaxation, rounding, and assignment of chunks to sequences."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pytest import approx

from tests.llm import plain
from tests.llm.corpus import documents
from tests.support import table, values
from tillfold.llm.cutting_stock import (
    solve_knapsack,
    plan_sequences,
    solve_lp_relaxation,
)
from tillfold.llm.packing import (
    assemble_sequences,
    chunk_documents,
    pack,
    pack_in_place,
)


def count_planned_sequences(histogram, capacity):
    """Return the planned sequence count, asserting that the plan matches the histogram and respects the capacity."""
    plan = plan_sequences(histogram, capacity)
    planned_counts = Counter()
    for pattern, repeats in plan:
        assert 0 < sum(pattern.elements()) <= capacity and repeats > 0
        planned_counts.update(
            {length: count * repeats for length, count in pattern.items()}
        )
    assert planned_counts == histogram
    return sum(repeats for _, repeats in plan)


def test_knapsack_outperforms_greedy_choice():
    prices = np.zeros(11)
    prices[[3, 4, 6]] = [3, 4.5, 5.9]
    assert solve_knapsack(prices) == (4, 3, 3)


def test_lp_relaxation_covers_demand_and_is_near_optimal():
    demand = np.zeros(101)
    demand[[45, 36, 31, 14]] = [97, 610, 395, 211]
    solution = solve_lp_relaxation(demand, passes=300, step=0.1)
    covered = sum(
        amount * np.bincount(pattern, minlength=101)
        for pattern, amount in solution.items()
    )
    # The optimum of this textbook instance is 452.25.
    assert (
        covered == approx(demand) and 452.25 <= sum(solution.values()) <= 1.02 * 452.25
    )


def test_plan_outperforms_best_fit_decreasing_on_adversarial_input():
    histogram = Counter({2080: 6000, 1088: 6000, 1056: 6000, 960: 12_000})
    assert plain.best_fit_decreasing(histogram.elements(), 4096) == 11_000
    assert 9000 <= count_planned_sequences(histogram, 4096) <= 9300


@pytest.mark.parametrize("capacity", [1, 7, 1000, 4096])
def test_plan_is_competitive_with_best_fit_decreasing_on_random_histograms(capacity):
    rng = random.Random(capacity)
    histogram = Counter(
        min(int(rng.expovariate(5 / capacity)) + 1, capacity) for _ in range(3000)
    )
    assert count_planned_sequences(
        histogram, capacity
    ) <= 1.005 * plain.best_fit_decreasing(histogram.elements(), capacity)


def test_plan_is_close_to_exhaustive_search_on_small_inputs():
    rng = random.Random(5)
    cases = [[rng.randint(2, 14) for _ in range(rng.randint(1, 9))] for _ in range(60)]
    gaps = [
        count_planned_sequences(Counter(lengths), 20)
        - plain.find_min_sequence_count(lengths, 20)
        for lengths in cases
    ]
    assert set(gaps) <= {0, 1} and sum(gaps) <= 3


def test_planning_scales_to_billions_of_chunks():
    histogram = Counter({length: 10**10 // length for length in range(1, 4097)})
    assert (
        count_planned_sequences(histogram, 4096)
        <= 1.002 * sum(length * count for length, count in histogram.items()) / 4096
    )


@pytest.mark.parametrize("packer", [pack, pack_in_place])
def test_assembled_sequences_contain_every_document(word_tokenizer, packer):
    texts = ["word " * size for size in (0, 2, 4, 7, 8, 15, 20)]
    packed = packer(chunk_documents(documents(texts), word_tokenizer.to_str(), 1, 8), 8)
    sequences = dict(values(assemble_sequences(packed), "sequence_id", "ids"))
    restored = [b""] * len(texts)
    for doc_id, _, sequence_id, offset, length in values(
        packed, "doc_id", "piece", "sequence_id", "offset", "length"
    ):
        restored[doc_id] += sequences[sequence_id][4 * offset : 4 * (offset + length)]
    assert restored == [
        plain.pack_ids(word_tokenizer.encode(text).ids + [1]) for text in texts
    ]
    assert len(sequences) == 8


@pytest.mark.parametrize("packer", [pack, pack_in_place])
def test_ranks_equal_length_chunks_across_partitions_and_preserves_other_columns(
    spark, packer
):
    chunks = spark.range(0, 3000, numPartitions=5).selectExpr(
        "id AS rank", "3 AS length", "'old' AS offset"
    )
    packed = packer(chunks, 10)
    assert packed.columns == ["rank", "length", "sequence_id", "offset"]
    assert values(packed, "sequence_id", "offset") == [
        (i, offset) for i in range(1000) for offset in (0, 3, 6)
    ]
    assert packed.select(F.count_distinct("rank")).first()[0] == 3000


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_null_or_out_of_range_length(length):
    with pytest.raises(ValueError, match="from 1 to 10"):
        pack(table("length long", [(length,)]), 10)
