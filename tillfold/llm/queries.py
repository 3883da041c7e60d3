"""Queries that run the corpus operators on a data folder's `documents`, `labels`, `pages` and `embeddings` tables.

One fold of the documents, flagged `held_out`, is excluded from model training and can be used for evaluation. Token
ids and decoded texts are reported as checksums.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillfold.llm import alignment, mixing, packing, toxicity
from tillfold.llm.bpe import LexiconCodec
from tillfold.llm.divergence import SourceProfiles
from tillfold.llm.katz import KatzModel
from tillfold.llm.language_id import LanguageIdentifier
from tillfold.llm.neighbours import HashIndex
from tillfold.llm.quality import evaluate_quality
from tillfold.llm.sampling import in_fold
from tillfold.llm.simhash import near_duplicate_groups
from tillfold.llm.token_store import TokenStore
from tillfold.llm.tokenizing import ID_DTYPE, read_tokenizer
from tillfold.llm.vocabulary import Vocabulary
from tillfold.operators.partitioning import spread
from tillfold.sinks.scratch import materialize
from tillfold.sources.tables import Tables

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
STORE_END_ID = 2
SEQUENCE_END_ID = 1
SEQUENCE_TOKENS = 4096


def _documents(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return Tables(spark, data_dir).read("documents").select("doc_id", "text", *columns)


def katz_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under a Katz trigram model trained on six of seven folds."""
    docs = _documents(spark, data_dir)
    held_out = in_fold(7, 2)
    vocabulary = Vocabulary.build(docs.filter(~held_out))
    encoded = vocabulary.encode(docs, packed=True)
    scores = KatzModel.fit_encoded(encoded.filter(~held_out), vocabulary).score_encoded(
        encoded
    )
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store and read each one back by key through its index."""
    store = TokenStore.write(
        _documents(spark, data_dir), read_tokenizer(BYTE_TOKENIZER), STORE_END_ID
    )
    return store.fetch(store.keys(spark)).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document's length, repetition, and distance to a language's character and word distributions."""
    return evaluate_quality(_documents(spark, data_dir, "lang"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, training on the confirmed positives and unlabelled text in two of three folds."""
    docs = _documents(spark, data_dir)
    held_out = in_fold(3, 1)
    labels = Tables(spark, data_dir).read("labels")
    model = toxicity.ToxicityModel.from_labels(
        docs.filter(~held_out), labels.filter(~held_out)
    )
    scores = spread(docs).select(
        "doc_id", held_out.alias("held_out"), model.score().alias("score")
    )
    return scores.withColumn(
        "predicted", (F.col("score") >= toxicity.THRESHOLD).cast("int")
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on three of four folds."""
    docs = _documents(spark, data_dir, "lang")
    held_out = in_fold(4, 2)
    model = LanguageIdentifier.fit(docs.filter(~held_out))
    predictions = spread(docs.drop("lang")).select(
        "doc_id", model.predict().alias("prediction")
    )
    return predictions.select("doc_id", held_out.alias("held_out"), "prediction.*")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document using a lexicon of the corpus's frequent words, then decode it."""
    docs = _documents(spark, data_dir)
    codec = LexiconCodec.compile(docs, read_tokenizer(WORD_TOKENIZER))
    return (
        spread(docs)
        .select("doc_id", codec.encode().alias("ids"))
        .select(
            "doc_id",
            (F.octet_length("ids") / ID_DTYPE.itemsize).cast("long").alias("n_tokens"),
            F.sha2("ids", 256).alias("ids_sha256"),
            F.sha2(codec.decode("ids"), 256).alias("decoded_sha256"),
        )
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document, or each piece of a long document, a position in a 4,096-token training sequence."""
    docs = _documents(spark, data_dir)
    pieces = packing.chunk_documents(
        docs, read_tokenizer(WORD_TOKENIZER), SEQUENCE_END_ID, SEQUENCE_TOKENS
    )
    return packing.pack(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = near_duplicate_groups(_documents(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for each embedding whose id is divisible by 20."""
    embeddings = Tables(spark, data_dir).read("embeddings")
    return HashIndex.build(embeddings).search(
        embeddings.filter(F.col("vec_id") % 20 == 0), k=20
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words sampled per document for a corpus-sized mix, with source weights cycling through 1, 2, 3."""
    docs = _documents(spark, data_dir, "source")
    mix = mixing.mix_sources(
        docs,
        mixing.assign_cyclic_weights(docs, (1, 2, 3)),
        budget_share=1.0,
        max_epochs=3,
    )
    return mix.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def token_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens, and score the links by corpus frequency."""
    tokenizers = alignment.TokenizerPair.read(BYTE_TOKENIZER, PIECE_TOKENIZER)
    aligned = alignment.align_tokens(_documents(spark, data_dir), tokenizers)
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    aligned = materialize(
        aligned.withColumn("groups_sha256", digest).drop("groups"), "alignments"
    )
    scored = alignment.score_links(aligned, alignment.count_pairs(aligned))
    return scored.select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    )


def source_divergences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return term-distribution distances between each language's sources, and each source's 50 most overused terms."""
    profiles = SourceProfiles.build(
        Tables(spark, data_dir).read("documents"), min_documents=30, smoothing=5
    )
    pairs = profiles.distances().selectExpr(
        "lang", "source", "'pair'", "other_source", "distance", "rank"
    )
    terms = profiles.overused_terms(50).selectExpr(
        "lang", "source", "'term'", "term", "excess", "rank"
    )
    return pairs.union(terms).toDF("lang", "source", "part", "item", "value", "rank")
