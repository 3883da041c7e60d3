"""Shared corpus and tokenizer fixtures for the corpus operator tests."""

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.corpus import generate_edge_case_tables, write_corpus
from tillfold.llm.queries import BYTE_TOKENIZER, PIECE_TOKENIZER, WORD_TOKENIZER
from tillfold.llm.tokenizing import read_tokenizer, read_tokenizer_file


@pytest.fixture(scope="session")
def odd_corpus(spark, tmp_path_factory):
    return write_corpus(
        tmp_path_factory.mktemp("odd-corpus"), generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_corpus(spark, tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty-corpus"), {})


@pytest.fixture(scope="session")
def blank_corpus(spark, tmp_path_factory):
    null_rows = [(None, None), (1, None)]
    tables = dict.fromkeys(("documents", "labels", "pages", "embeddings"), null_rows)
    return write_corpus(tmp_path_factory.mktemp("blank-corpus"), tables)


@pytest.fixture(scope="session")
def sample_corpus(sample_dir):
    return sample_dir


@pytest.fixture(scope="session")
def byte_tokenizer():
    return Tokenizer.from_str(read_tokenizer(BYTE_TOKENIZER))


@pytest.fixture(scope="session")
def word_tokenizer():
    return Tokenizer.from_str(read_tokenizer(WORD_TOKENIZER))


@pytest.fixture(scope="session")
def aligned_tokenizers():
    byte_level = Tokenizer.from_str(read_tokenizer(BYTE_TOKENIZER))
    byte_level.encode_special_tokens = True
    return byte_level, SentencePieceProcessor(
        model_proto=read_tokenizer_file(PIECE_TOKENIZER)
    )
