"""Train, load and score with a Katz back-off model."""

import json
import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillfold.llm.arrays import ranges, sum_runs
from tillfold.llm.blocks import (
    BLOCKS_SCHEMA,
    add_up,
    group_by_shard,
    partition_records,
    sum_by_shard,
)
from tillfold.llm.katz.tables import (
    MAX_FAN_OUT,
    LOG_PROB_UNIT,
    NgramOrder,
    NgramPartition,
    Unigrams,
    good_turing_discounts,
    hash_words,
    quantise_log_probs,
    build_ngram_records,
    together,
    iter_token_slices,
)
from tillfold.llm.katz.training import (
    count_order,
    build_initial_blocks,
    build_next_blocks,
    with_hot_weights,
    write_order,
)
from tillfold.llm.storage import resolve_output_folder, read_file, write_file
from tillfold.llm.tasks import map_batches
from tillfold.llm.vocabulary import BOUNDARY_ID, Vocabulary, WordCounts
from tillfold.sinks.files import Location
from tillfold.sinks.scratch import WorkingTable, materialize, releasing_shuffles

MAX_HOT_HISTORIES = 1 << 20

_ROWS_PER_SUM_SHARD = 4096
_SUMS_ID = 0


@dataclass(frozen=True)
class KatzModel:
    """A trained model whose tables are stored in `folder`. Create one with `fit`, `fit_encoded` or `load`."""

    folder: str
    vocabulary: Vocabulary
    unigrams: Unigrams
    orders: tuple[NgramOrder, ...]

    @classmethod
    def fit(cls, docs: DataFrame, folder: str | None = None, **options) -> "KatzModel":
        """Train on the `text` of all documents, passing `options` to `fit_encoded`.

        The model is written to `<folder>/model` and its vocabulary to `<folder>/vocabulary`.
        """
        folder = resolve_output_folder(docs.sparkSession, folder, "katz")
        vocabulary = Vocabulary.build(docs, f"{folder}/vocabulary")
        return cls.fit_encoded(
            vocabulary.encode(docs, packed=True),
            vocabulary,
            f"{folder}/model",
            **options,
        )

    @classmethod
    def fit_encoded(
        cls,
        encoded: DataFrame,
        vocabulary: Vocabulary,
        folder: str | None = None,
        order: int = 3,
        max_discounted: int = 5,
        shard_tokens: int = 1_000_000,
        max_fan_out: int = MAX_FAN_OUT,
    ) -> "KatzModel":
        """Train on the encoded documents that `vocabulary` was built from. Duplicate rows are counted each time.

        A model trained on empty input has no known words and assigns probability 1 to every token.

        Args:
            folder: An empty folder on shared storage. Defaults to a temporary one that lasts until the application ends.
            order: The maximum n-gram length, at least 2.
            max_discounted: The highest count that is discounted.
            shard_tokens: Training tokens per partition. Bounds task memory and does not affect scores.
            max_fan_out: The maximum number of target partitions per shuffle, at least 2. Does not affect scores.
        """
        if order < 2:
            raise ValueError("A back-off model needs an order of at least 2")
        spark = encoded.sparkSession
        folder = resolve_output_folder(spark, folder, "katz")
        num_docs = encoded.count()
        word_counts = WordCounts.of(vocabulary.rows(spark), num_docs)
        unigrams = Unigrams.of(word_counts, max_discounted)
        num_shards = max(
            math.ceil(word_counts.tokens / shard_tokens),
            spark.sparkContext.defaultParallelism,
        )
        hot_threshold = max(
            word_counts.tokens // min(16 * num_shards, MAX_HOT_HISTORIES), 1
        )
        is_hot = word_counts.counts > hot_threshold
        hot_hashes = hash_words(
            [ranges(word_counts.first_ids[is_hot], word_counts.step_sizes[is_hot])]
        )

        orders, ngram_counts = [], None
        with releasing_shuffles(spark), WorkingTable("ngrams") as working_table:
            for n in range(2, order + 1):
                start_hash = hash_words(np.full((n - 1, 1), BOUNDARY_ID))
                current = NgramOrder(
                    n,
                    f"{folder}/order={n}",
                    num_shards,
                    np.union1d(hot_hashes, start_hash),
                    max_fan_out=max_fan_out,
                )
                if orders:
                    blocks = build_next_blocks(ngram_counts, orders[-1], current, order)
                else:
                    blocks = build_initial_blocks(encoded, current, order)
                ngram_counts = working_table.replace(
                    count_order(blocks, current, order, max_discounted, hot_threshold)
                )
                count_of_counts = [
                    F.sum(F.col("having")[count]) for count in range(max_discounted + 2)
                ]
                hot_hashes, *count_of_counts = ngram_counts.agg(
                    F.flatten(F.collect_list("hot")), *count_of_counts
                ).first()
                hot_hashes = np.array(hot_hashes, np.int64)
                current = replace(
                    current,
                    discounts=good_turing_discounts(
                        np.array([size or 0 for size in count_of_counts])
                    ),
                )
                write_order(
                    ngram_counts,
                    current,
                    (orders[-1] if orders else unigrams).discounts,
                    unigrams,
                )
                orders.append(with_hot_weights(spark, current))

        metadata = {
            "texts": num_docs,
            "max_discounted": max_discounted,
            "shards": num_shards,
            "words": asdict(vocabulary),
        }
        metadata["orders"] = [
            {"hot": entry.hot.tolist(), "discounts": entry.discounts.tolist()}
            for entry in orders
        ]
        write_file(f"{folder}/model.json", json.dumps(metadata).encode())
        return cls(folder, vocabulary, unigrams, tuple(orders))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "KatzModel":
        """Load a fully trained model from `folder`."""
        folder = Location(spark, folder).address()
        metadata = json.loads(read_file(f"{folder}/model.json"))
        vocabulary = Vocabulary(**metadata["words"])
        unigrams = Unigrams.of(
            WordCounts.of(vocabulary.rows(spark), metadata["texts"]),
            metadata["max_discounted"],
        )
        orders = [
            NgramOrder(
                n,
                f"{folder}/order={n}",
                metadata["shards"],
                np.array(entry["hot"]),
                np.array(entry["discounts"]),
            )
            for n, entry in enumerate(metadata["orders"], 2)
        ]
        return cls(
            folder,
            vocabulary,
            unigrams,
            tuple(with_hot_weights(spark, order) for order in orders),
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Encode and score documents with `doc_id` and `text` columns. See `score_encoded` for the output."""
        return self.score_encoded(self.vocabulary.encode(docs, packed=True))

    def score_encoded(self, encoded: DataFrame) -> DataFrame:
        """Score encoded documents, returning one row per input row even if `doc_id` is null or duplicated.

        `score` is the log10 probability of the words plus the end-of-text token, so an empty text has one token.
        `n_tokens` counts all tokens and `n_known` those seen in training. `base_score` is a baseline: the same
        probability under a unigram model with add-one smoothing over the `train_tokens`.
        """
        highest_order, partial_sums = self.orders[-1], []
        order_bc = encoded.sparkSession.sparkContext.broadcast(highest_order)

        def route_ngrams(batches: Iterator[pa.RecordBatch]):
            for batch, tokens, lengths in iter_token_slices(batches):
                row_ids = np.repeat(batch["row"].to_numpy(), lengths)
                yield order_bc.value.route(
                    build_ngram_records(tokens, lengths, order_bc.value.n, row_ids)
                )

        def sum_scores(batches: Iterator[pa.RecordBatch]):
            for _, (row_ids, quantised_scores) in sum_by_shard(batches, 1):
                yield row_ids, quantised_scores * LOG_PROB_UNIT

        pending = map_batches(
            encoded.select("row", "word_ids"), route_ngrams, BLOCKS_SCHEMA
        )
        with releasing_shuffles(encoded.sparkSession):
            for order in reversed(self.orders):
                results = materialize(self._evaluate(pending, order), "answers")
                partial_sums.append(
                    results.filter(F.col("bound_for") == _SUMS_ID).drop("bound_for")
                )
                pending = results.filter(F.col("bound_for") == order.n - 1).drop(
                    "bound_for"
                )
        scores = map_batches(
            together(reduce(DataFrame.union, partial_sums)),
            sum_scores,
            "row long, score double",
        )
        return self._yardstick(encoded).join(scores, "row").drop("row")

    def _evaluate(self, tokens: DataFrame, order: NgramOrder) -> DataFrame:
        """Run one back-off step, returning blocks of per-document sums and blocks of tokens that back off further."""
        model_bc = tokens.sparkSession.sparkContext.broadcast((order, self.unigrams))

        def score_partition(batches: Iterator[pa.RecordBatch]):
            order, unigrams = model_bc.value
            for shard, chunks in group_by_shard(batches):
                partition = NgramPartition(order, shard, unigrams.words.id_count)
                for records in chunks:
                    is_seen, log_probs = partition.look_up(records)
                    backoff_records = np.delete(
                        records[:, ~is_seen], order.n - 2, axis=0
                    )
                    if order.n == 2:
                        log_probs[~is_seen] += unigrams.log_probabilities(
                            backoff_records[0]
                        )
                    else:
                        shards, blocks = lower_order_bc.value.route(backoff_records)
                        yield np.full(len(shards), order.n - 1), shards, blocks
                    totals = add_up(
                        np.stack([records[-1], quantise_log_probs(log_probs)]), 1
                    )
                    shards, blocks = partition_records(
                        totals, totals[0] // _ROWS_PER_SUM_SHARD
                    )
                    yield np.full(len(shards), _SUMS_ID), shards, blocks

        lower_order_bc = tokens.sparkSession.sparkContext.broadcast(
            self.orders[order.n - 3] if order.n > 2 else None
        )
        # Any task can read any partition, so the tokens of a frequent n-gram can be rebalanced across many tasks.
        tokens = (
            order.forwarded(tokens)
            .hint("rebalance", "shard")
            .sortWithinPartitions("shard")
        )
        return map_batches(tokens, score_partition, f"bound_for long, {BLOCKS_SCHEMA}")

    def _yardstick(self, encoded: DataFrame) -> DataFrame:
        word_counts_bc = encoded.sparkSession.sparkContext.broadcast(
            self.unigrams.words
        )

        def score_baseline(batches: Iterator[pa.RecordBatch]):
            word_counts = word_counts_bc.value
            for batch, tokens, lengths in iter_token_slices(batches):
                counts = word_counts[tokens]
                base_scores = sum_runs(
                    np.log10(
                        (counts + 1) / (word_counts.tokens + word_counts.types + 1)
                    ),
                    lengths,
                )
                num_known = sum_runs(counts > 0, lengths)
                yield batch["doc_id"], batch["row"], lengths, num_known, np.full(
                    len(batch), word_counts.tokens
                ), base_scores

        stats_schema = StructType.fromDDL(
            "row long, n_tokens long, n_known long, train_tokens long, base_score double"
        )
        return map_batches(
            encoded,
            score_baseline,
            StructType([encoded.schema["doc_id"], *stats_schema]),
        )
