"""Test column profiling and head sampling of arbitrary tables."""

import pytest

from tests.support import table, values
from tillfold.plans.profiling import head_sample, profile_columns


def test_profile_counts_empty_strings_but_not_nan():
    df = table(
        "`a.b` string, x double, y double",
        [("", float("nan"), None), (None, 0.0, None)],
    )
    assert values(profile_columns(df)) == [
        ("a.b", 0, "string", 1, 2, 1),
        ("x", 1, "double", 1, 2, 2),
        ("y", 2, "double", 0, 2, 2),
    ]


@pytest.mark.parametrize("size", [1, 3, 5, 6, 9])
def test_head_sample_truncates_ties_and_sorts_nulls_last(size):
    sorted_rows = [(1, 9), (2, 1), (2, 1), (2, 5), (3, None), (None, 0), (None, None)]
    sample_df = head_sample(
        table("a int, b int", sorted_rows[::-1]), ["a", "b"], size, preview=2
    )
    assert values(sample_df) == [
        (i, *row, i < 2) for i, row in enumerate(sorted_rows[:size])
    ]
