"""Pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. `sf_dir` is the data
directory containing `documents` and `labels`. All stages except the last only filter `docs`, preserving any extra
columns regardless of name. Every stage accepts null and duplicate ids, and returns no rows for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillfold.llm import packing, toxicity
from tillfold.llm.language_id import LanguageIdentifier
from tillfold.llm.queries import SEQUENCE_END_ID, SEQUENCE_TOKENS, WORD_TOKENIZER
from tillfold.llm.simhash import drop_near_duplicates
from tillfold.llm.tokenizing import read_tokenizer
from tillfold.operators.partitioning import spread
from tillfold.sinks.scratch import WorkingTable, releasing_shuffles
from tillfold.sources.tables import Tables


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scored as toxic. Empty and null texts are kept; without positive labels, all rows are kept."""
    model = toxicity.ToxicityModel.from_labels(
        docs, Tables(spark, sf_dir).read("labels")
    )
    return spread(docs).filter(model.score() < toxicity.THRESHOLD)


def drop_unidentified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with an ambiguous language or no letters, including empty and null texts."""
    return spread(docs).filter(~LanguageIdentifier.fit(docs).predict()["rejected"])


def drop_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping exactly one row with the lowest id per near-duplicate cluster.

    Null and blank texts form a single cluster.
    """
    return drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning one row per chunk with its `ids`, checksum and sequence position.

    A null or empty text produces a chunk containing only the end-of-sequence token.
    """
    chunks_df = packing.chunk_documents(
        docs, read_tokenizer(WORD_TOKENIZER), SEQUENCE_END_ID, SEQUENCE_TOKENS
    )
    packed_df = packing.pack_in_place(chunks_df, SEQUENCE_TOKENS).withColumn(
        "ids_crc32", F.crc32("ids")
    )
    return packed_df.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("language_id", drop_unidentified),
    ("simhash_near_dedup", drop_duplicates),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result to shared storage for the next stage to read."""
    docs = Tables(spark, sf_dir).read("documents")
    working_table = WorkingTable("corpus")
    with releasing_shuffles(spark):
        for _, stage in STAGES:
            docs = working_table.replace(stage(spark, docs, sf_dir))
    return docs
