"""Test per-word tokenisation, the transducer lexicon, and the token store with its perfect hash."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm import plain
from tests.llm.corpus import EDGE_CASE_TEXTS, documents
from tests.support import settings, table, values
from tillfold.llm import perfect_hash
from tillfold.llm.bpe import LexiconCodec
from tillfold.llm.token_store import TokenStore
from tillfold.llm.tokenizing import TextEncoder
from tillfold.llm.transducer import Transducer


@pytest.fixture(scope="module")
def noise():
    """Return random combinations of tokenizer edge cases, plus each of the first 12,000 code points inside a word."""
    rng = random.Random(4)
    fragments = [
        *"  \n\n\t\r\x1c\x85\xa0 　aAsS't.1éΣİß́я語",
        "'ll",
        "<|endoftext|>",
        "the",
        "ing",
    ]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(3000)
    ]
    long_words = [
        "".join(rng.choices(["a", "aa", "in", "ter"], k=length))
        for length in range(10, 200, 5)
    ]
    return [
        *filter(None, EDGE_CASE_TEXTS),
        *random_texts,
        *long_words,
        *[f"a{chr(i)}b {chr(i)} !{chr(i)}" for i in range(12_000)],
    ]


@pytest.mark.parametrize("kind", ["byte", "word"])
def test_cached_per_word_encoding_matches_full_text_encoding(request, noise, kind):
    tokenizer = request.getfixturevalue(f"{kind}_tokenizer")
    encoder = TextEncoder(tokenizer.to_str(), memo_bytes=50_000)
    for start in range(0, len(noise), 1000):
        texts = noise[start : start + 1000]
        ids, lengths = encoder.encode(pa.array(["skipped", *texts])[1:], end_id=7)
        expected = [
            encoding.ids + [7]
            for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
        ]
        assert [
            part.tolist() for part in np.split(ids, lengths.cumsum()[:-1])
        ] == expected


def test_codec_matches_tokenizer_for_lexicon_hits_and_misses(noise, word_tokenizer):
    docs = documents(noise)
    codec = LexiconCodec.compile(docs, word_tokenizer.to_str(), lexicon_size=300)
    actual = values(
        docs.withColumn("ids", codec.encode()).select(
            "doc_id", "ids", codec.decode("ids")
        )
    )
    for (_, ids, decoded), encoding in zip(
        actual, word_tokenizer.encode_batch(noise, add_special_tokens=False)
    ):
        assert (ids, decoded) == (
            plain.pack_ids(encoding.ids),
            word_tokenizer.decode(encoding.ids, False),
        )


def test_codec_rejects_unsupported_tokenizer(byte_tokenizer):
    with pytest.raises(ValueError, match="word ends"):
        LexiconCodec.compile(documents([]), byte_tokenizer.to_str())


def test_transducer_shares_suffixes_and_accepts_only_lexicon_words(tmp_path):
    suffixes = {"": [], "s": [7], "ing": [8, 9]}
    lexicon = {
        stem + suffix: [i, *ids]
        for i, stem in enumerate(["walk", "talk"])
        for suffix, ids in suffixes.items()
    }
    (tmp_path / "words.fst").write_bytes(Transducer.compile(lexicon).to_bytes())
    transducer = Transducer.memory_map(str(tmp_path / "words.fst"))
    # The start state, one state after each of "t|w", "a", "l", "k", "i", "n" and "g|s", and the final state.
    assert transducer.states == 9
    accepted, ids = transducer.look_up(
        pa.array(["wal", "", "talkings", "balk", *lexicon])
    )
    assert list(accepted) == [False] * 4 + [True] * 6 and ids.to_pylist() == list(
        lexicon.values()
    )
    assert not Transducer.compile({}).look_up(pa.array(["a"]))[0].any()


@pytest.mark.parametrize("keys", [0, 1, 2, 3, 17, 50_000])
def test_hash_is_perfect_and_minimal(keys):
    hashes = np.random.default_rng(keys).integers(0, 2**64, (keys, 2), np.uint64)
    displacements = perfect_hash.find_displacements(hashes)
    slots = perfect_hash.compute_slots(
        hashes, displacements[perfect_hash.compute_buckets(hashes, keys)], keys
    )
    assert sorted(slots) == list(range(keys))


def test_token_store_writes_raw_ids_and_supports_lookup_by_key(
    spark, byte_tokenizer, tmp_path
):
    rows = [(doc_id, f"text {doc_id} " * doc_id) for doc_id in range(0, 120, 2)] + [
        (51, "a copy")
    ] * 30
    with settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "6",
        }
    ):
        TokenStore.write(
            table("doc_id long, text string", rows),
            byte_tokenizer.to_str(),
            2,
            str(tmp_path),
            2,
        )
    ids_by_doc = {
        doc_id: byte_tokenizer.encode(text).ids + [2] for doc_id, text in rows
    }
    shards = [
        np.fromfile(path, "<u2") for path in sorted((tmp_path / "shards").iterdir())
    ]
    assert np.concatenate(shards).tolist() == [
        token for doc_id, _ in sorted(rows) for token in ids_by_doc[doc_id]
    ]
    assert max(np.count_nonzero(shard == 2) for shard in shards) < 30

    store = TokenStore.open(str(tmp_path))
    assert {
        doc_id: store.get(doc_id).tolist()
        for doc_id in range(-5, 130)
        if store.get(doc_id) is not None
    } == ids_by_doc
    assert store.get(51, copy=29) is not None and store.get(51, copy=30) is None
    fetched = store.fetch(
        spark.range(-5, 130).toDF("doc_id").withColumn("copy", F.lit(0))
    )
    assert values(fetched, "doc_id", "ids") == sorted(
        (doc_id, plain.pack_ids(ids)) for doc_id, ids in ids_by_doc.items()
    )
    with pytest.raises(FileExistsError):
        TokenStore.write(documents([]), byte_tokenizer.to_str(), 2, str(tmp_path))
