"""Test source mixing targets, epochs and weighted sampling on synthetic documents."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pytest import approx

from tests.llm import plain
from tests.support import get_executed_plan, table, values
from tillfold.llm.mixing import (
    assign_cyclic_weights,
    mix_sources,
    build_mixed_corpus,
    compute_source_targets,
    lexical_diversity,
)

DOCS_SCHEMA = "doc_id long, source string, text string, quality double"
WEIGHTS_SCHEMA = "source string, weight double"


@pytest.mark.parametrize("share", [0.3, 1.0, 2.9, 5.0])
def test_targets_match_iterative_redistribution_of_excess(share):
    rng = random.Random(3)
    sizes = {
        name: int(rng.paretovariate(0.6)) - 1 for name in [None, *map(str, range(40))]
    }
    weights = {name: rng.choice([0.5, 1.0, 3.0]) for name in list(sizes)[:-3]}
    ignored_weights = [
        ("37", 0.0),
        ("38", None),
        ("39", math.nan),
        ("unknown", 9.0),
        ("0", 0.1),
    ]
    budget = share * sum(sizes.values())
    sizes_df = table("source string, source_size long", sizes.items())
    actual = compute_source_targets(
        sizes_df, table(WEIGHTS_SCHEMA, [*weights.items(), *ignored_weights]), budget, 3
    )
    assert dict(values(actual, "source", "target")) == approx(
        plain.compute_mix_targets(sizes, weights, budget, 3)
    )


def test_cyclic_weights_are_assigned_in_code_point_order_with_nulls_last():
    names = ["", "B", "a10", "a2", "\uffff", "\U0001f375", None]
    actual = assign_cyclic_weights(
        table("source string", [(name,) for name in names[::-1] * 2]), (1, 2, 3)
    )
    assert dict(values(actual)) == dict(zip(names, [1, 2, 3, 1, 2, 3, 1]))


def test_mix_takes_full_epochs_then_fills_remainder_by_smallest_sampling_key():
    rng = random.Random(4)
    rows = [
        (i, "hot" if i % 4 else "rare", "w " * rng.randint(0, 30), rng.random())
        for i in range(600)
    ]
    docs = table(DOCS_SCHEMA, rows)
    weights = table(WEIGHTS_SCHEMA, [("hot", 2.0), ("rare", 3.0)])
    mix = mix_sources(docs, weights, quality=F.col("quality"))
    assert "Python" not in get_executed_plan(mix) and "Arrow" not in get_executed_plan(
        mix
    )
    actual = mix.collect()
    assert sorted(map(tuple, actual)) == values(
        mix_sources(docs.repartition(7), weights, quality=F.col("quality"))
    )

    def sampling_key(row):
        return -math.log(((row.draw % 2**64 >> 12) + 0.5) / 2**52) / rows[row.doc_id][3]

    for source, epochs in (("hot", 0), ("rare", 2)):
        running_size = 0
        for row in sorted(
            (row for row in actual if row.source == source), key=sampling_key
        ):
            assert row.copies == epochs + (
                epochs * row.source_size + running_size + row.size / 2 < row.target
            )
            running_size += row.size


def test_documents_are_sampled_in_proportion_to_quality():
    qualities = [1.0, 4.0, 0.0, None, math.nan]
    docs = table(
        DOCS_SCHEMA, [(i, "s", "word", qualities[i % 5]) for i in range(20_000)]
    )
    mix = mix_sources(
        docs,
        table(WEIGHTS_SCHEMA, [("s", 1.0)]),
        budget_share=0.1,
        quality=F.col("quality"),
    )
    sampled = Counter(
        doc_id % 5 for (doc_id,) in values(mix.filter("copies = 1"), "doc_id")
    )
    assert sampled.keys() == {0, 1} and sampled.total() == 2000
    assert math.log(1 - sampled[1] / 4000) / math.log(1 - sampled[0] / 4000) == approx(
        4, rel=0.15
    )


def test_mixed_corpus_contains_every_copy_including_duplicate_rows():
    rows = [(1, "a", "x y", 1.0)] * 3 + [
        (None, "a", "z z", 1.0),
        (2, None, "p q", 1.0),
        (2, None, "r s", 1.0),
    ]
    docs = table(DOCS_SCHEMA, rows).withColumn("epoch", F.lit("extra"))
    mix = mix_sources(
        docs,
        table(WEIGHTS_SCHEMA, [("a", 1.0), (None, 2.0)]),
        budget_share=2.0,
        max_epochs=2,
    )
    actual = build_mixed_corpus(docs, mix).collect()
    assert Counter(row.document[:4] for row in actual) == Counter(rows * 2)
    assert len(set(actual)) == len(actual)


def test_repetitive_text_has_lower_lexical_diversity():
    texts = table(
        "text string", [("buy now " * 200,), (" ".join(map(str, range(400))),), (None,)]
    )
    assert [
        weight for (weight,) in texts.select(lexical_diversity()).collect()
    ] == approx([0.23, 1, 1], abs=0.01)
