"""Test token groups and links against full-text encodings from both tokenizers, using synthetic edge-case texts."""

import random

import numpy as np
import pytest

from tests.llm import plain
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import values
from tillfold.llm.alignment import (
    TokenizerPair,
    align_tokens,
    count_pairs,
    group_ids,
    list_links,
    score_links,
)
from tillfold.llm.alignment.groups import find_common_boundaries
from tillfold.llm.queries import BYTE_TOKENIZER, PIECE_TOKENIZER, WORD_TOKENIZER
from tillfold.sinks.scratch import materialize

FRAGMENTS = [
    *"abAB'.,;)1 \t\r\n\x00\x1f\x85\xa0é日 　﻿�\U0001f375",
    *["  ", " \n", " " * 17, "the", "'s", "<s>", "<0x41>", "<unk>", "<|endoftext|>"],
]


@pytest.fixture(scope="module")
def pair():
    return TokenizerPair.read(BYTE_TOKENIZER, PIECE_TOKENIZER)


def test_finds_common_token_boundaries():
    a_boundaries, b_boundaries = find_common_boundaries(
        np.array([2, 3, 7, 9]), np.array([3, 4, 6, 8, 9])
    )
    assert (list(a_boundaries), list(b_boundaries)) == ([2, 4], [1, 5])


def test_groups_and_links_match_reference_on_random_edge_cases(
    pair, aligned_tokenizers
):
    rng = random.Random(8)
    texts = [*EDGE_CASE_TEXTS, "a▁b", "fine " * 50 + "▁"]
    texts += [
        "".join(rng.choices(FRAGMENTS, k=rng.randint(1, 12))) for _ in range(5000)
    ]
    aligned_df = align_tokens(documents(texts), pair).select(
        "doc_id", group_ids().alias("cut"), list_links().alias("own")
    )
    for row in aligned_df.collect():
        expected = plain.align_token_groups(texts[row.doc_id], *aligned_tokenizers)
        assert list(map(tuple, row.cut)) == expected
        assert [((a_id, b_id), freq) for a_id, b_id, freq in row.own] == sorted(
            plain.token_links(expected).items()
        )


def test_join_and_broadcast_paths_produce_same_scores(pair):
    rng = random.Random(9)
    texts = [*EDGE_CASE_TEXTS, *[generate_text(rng, "aa", 20) for _ in range(1500)]]
    aligned_df = materialize(
        align_tokens(documents(texts).coalesce(1), pair).drop("groups"), "test"
    )
    for counts_df in (
        count_pairs(aligned_df),
        count_pairs(aligned_df.filter("doc_id = 7")),
    ):
        joined_df = score_links(aligned_df, counts_df, max_broadcast_pairs=0)
        assert (
            values(joined_df) == values(score_links(aligned_df, counts_df))
            and joined_df.filter("n_best > 0").count()
        )


def test_rejects_tokenizer_that_modifies_text():
    with pytest.raises(ValueError, match="not a plain byte-level"):
        TokenizerPair.read(WORD_TOKENIZER, PIECE_TOKENIZER)
