"""Nearest-neighbour search by inner product, using multi-index hashing (Norouzi, Punjani and Fleet, 2012).

Vectors are encoded as binary codes with a rotation learned by iterative quantisation (Gong and Lazebnik, 2011). Each
code is split into m substrings, each with its own table. Two codes within Hamming radius r differ by at most r / m
bits on some substring, so probing each table to that distance finds every code within r. Candidates are reranked by
exact inner product. The radius is calibrated against brute-force search to reach a target recall.

Vectors are stored once, range-partitioned by code into equal-sized shards, so neighbours fall in few shards and large
groups of duplicates span several. A `CodeDirectory`, partitioned by substring value, maps each query to the shards
that hold a code within the radius. The query is routed only to those, where its candidates are retrieved and ranked.
"""

import json
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillfold.llm.arrays import flatten_lists, lengths_to_run_ids, ranges
from tillfold.llm.code_directory import CodeDirectory
from tillfold.llm.sampling import draw, bottom_k_sample
from tillfold.llm.storage import (
    resolve_output_folder,
    read_file,
    read_shard,
    write_file,
)
from tillfold.llm.substrings import (
    SUBSTRING_BITS,
    SubstringTables,
    distances,
    codes_from_arrow,
    codes_to_arrow,
)
from tillfold.llm.tasks import Columns, map_batches, numbered, iter_key_runs
from tillfold.operators.partitioning import num_shuffle_partitions
from tillfold.operators.ranking import top_k_per_group
from tillfold.sinks.files import Location
from tillfold.sinks.outputs import save
from tillfold.sinks.scratch import materialize

_VALUES_PER_SHARD = 1 << 23
_SAMPLES_PER_SHARD = 256
_QUERIES_PER_TASK = 1024
_ROTATION_STEPS = 30
_INDEX_SCHEMA = "vec_id long, vector array<double>, code binary, shard long"
_RESULT_SCHEMA = "query long, query_id long, vec_id long, score double"


def filter_valid_vectors(rows: DataFrame) -> DataFrame:
    """Select `vec_id` and a double `embedding`, dropping null ids and null, zero, incomplete or non-finite vectors."""
    rows = rows.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")
    )
    is_finite = F.forall(
        "embedding", lambda value: F.coalesce(F.abs(value) < math.inf, F.lit(False))
    )
    return rows.filter(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )


def _to_matrix(vectors: pa.ListArray, dimensions: int) -> np.ndarray:
    """Convert the vectors to matrix rows, zero-padding or truncating each to `dimensions`."""
    values, lengths = flatten_lists(vectors)
    if (lengths == dimensions).all():
        return values.reshape(len(lengths), dimensions)
    matrix = np.zeros((len(lengths), max(dimensions, lengths.max())))
    matrix[lengths_to_run_ids(lengths), ranges(np.zeros_like(lengths), lengths)] = (
        values
    )
    return matrix[:, :dimensions]


def _sample_vectors(vectors: DataFrame, num_rows: int, sample_size: int) -> pa.Table:
    return bottom_k_sample(
        vectors.withColumn("draw", draw("vec_id", "embedding")), num_rows, sample_size
    ).toArrow()


def _with_codes(
    vectors: DataFrame, dimensions: int, encode: Callable[[np.ndarray], np.ndarray]
) -> DataFrame:
    """Add a unique `row` number and a binary `code` to the output of `filter_valid_vectors`."""

    def add_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            yield *batch.columns, codes_to_arrow(
                encode(_to_matrix(batch["embedding"], dimensions))
            )

    rows = numbered(vectors, "vec_id", "embedding")
    return map_batches(
        rows, add_codes, "vec_id long, vector array<double>, row long, code binary"
    )


@dataclass(frozen=True)
class _Quantiser:
    """Encodes vectors as binary codes, each a row of 64-bit words.

    An extra component lifts the stored vectors onto a sphere, where maximising the inner product with a query
    is equivalent to minimising the angle (Neyshabur and Srebro, 2015).
    """

    max_norm: float
    centre: np.ndarray
    rotation: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, max_norm: float, bits: int) -> "_Quantiser":
        lifted = cls._lift(sample / max_norm)
        centre = lifted.sum(axis=0) / max(len(lifted), 1)
        lifted -= centre
        components = np.linalg.eigh(lifted.T @ lifted)[1][:, -bits:]
        projected = lifted @ components
        target = np.random.default_rng(0).standard_normal((projected.shape[1], bits))
        for _ in range(_ROTATION_STEPS):
            u, _, vh = np.linalg.svd(target, full_matrices=False)
            rotation = u @ vh
            target = projected.T @ np.sign(projected @ rotation)
        return cls(max_norm, centre, components @ rotation)

    @staticmethod
    def _lift(vectors: np.ndarray) -> np.ndarray:
        return np.c_[vectors, np.sqrt((1 - np.square(vectors).sum(axis=1)).clip(0))]

    def _codes(self, vectors: np.ndarray) -> np.ndarray:
        return np.packbits(
            (self._lift(vectors) - self.centre) @ self.rotation > 0, axis=1
        ).view("<u8")

    @property
    def dimensions(self) -> int:
        return len(self.centre) - 1

    @property
    def bits(self) -> int:
        return self.rotation.shape[1]

    def of_stored(self, vectors: np.ndarray) -> np.ndarray:
        return self._codes(vectors / self.max_norm)

    def of_queries(self, vectors: np.ndarray) -> np.ndarray:
        norms = np.linalg.norm(vectors, axis=1, keepdims=True)
        return self._codes(vectors / np.where(norms > 0, norms, 1))


def _shard_by_code(
    vectors: DataFrame, quantiser: _Quantiser, num_vectors: int, num_shards: int
) -> Column:
    """Assign `_with_codes` rows to shards by code range, using sampled bounds. Ties are broken pseudo-randomly."""
    if num_shards == 1:
        return F.lit(0)
    sort_key = (
        F.conv(F.hex(F.substring("code", 1, 4)), 16, 10).cast("double")
        + draw("row") / 2.0**63
    )
    sample = vectors.sample(
        min(_SAMPLES_PER_SHARD * num_shards / num_vectors, 1.0), seed=0
    )
    sample_keys = (
        _with_codes(sample, quantiser.dimensions, quantiser.of_stored)
        .select(sort_key)
        .toArrow()[0]
    )
    bounds = np.quantile(sample_keys.to_numpy(), np.arange(1, num_shards) / num_shards)

    @F.arrow_udf("long")
    def assign_shard(keys: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(bounds, keys.to_numpy()))

    return assign_shard(sort_key)


def _top_k_indices(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the k highest scores, breaking ties by the smaller id."""
    candidates = (
        np.flatnonzero(scores >= np.partition(scores, -k)[-k])
        if len(scores) > k
        else np.arange(len(scores))
    )
    return candidates[np.lexsort([ids[candidates], -scores[candidates]])[:k]]


class _Shard:
    """The rows of a shard that can appear in a query's top `k`, with their substring tables."""

    def __init__(self, rows: pa.Table, dimensions: int, k: int):
        ids = rows["vec_id"].to_numpy()
        vectors = _to_matrix(rows["vector"].combine_chunks(), dimensions)
        # Duplicate vectors tie, so keep only their first k ids, plus one in case the query's own id is among them.
        is_run_start = np.r_[
            True, (vectors[1:] != vectors[:-1]).any(axis=1) | (ids[1:] < ids[:-1])
        ]
        dense_rank = np.cumsum(is_run_start | np.r_[True, ids[1:] != ids[:-1]])
        is_eligible = dense_rank - np.maximum.accumulate(dense_rank * is_run_start) <= k
        selection = slice(None) if is_eligible.all() else is_eligible
        self._k = k
        self._ids = ids[selection]
        self._vectors = vectors[selection]
        self._tables = SubstringTables(
            codes_from_arrow(rows["code"].combine_chunks())[selection]
        )

    def search(self, batch: pa.RecordBatch, radius: int) -> Columns:
        """Return each query's row number and id with the ids and scores of its top matches within the radius."""
        query_vectors = _to_matrix(batch["vector"], self._vectors.shape[1])
        ids = []
        scores = []
        candidates_per_query = self._tables.within(
            codes_from_arrow(batch["code"]), radius
        )
        for query_id, vector, candidates in zip(
            batch["vec_id"].to_pylist(), query_vectors, candidates_per_query
        ):
            candidates = candidates[self._ids[candidates] != query_id]
            # Unlike a matrix product, einsum gives identical vectors identical scores regardless of row position.
            products = np.einsum(
                "ij,j->i", self._vectors.take(candidates, axis=0), vector
            )
            top = _top_k_indices(products, self._ids[candidates], self._k)
            ids.append(self._ids[candidates[top]])
            scores.append(products[top])
        query_keys = batch.select(["query", "vec_id"]).take(
            lengths_to_run_ids(np.fromiter(map(len, ids), int))
        )
        return *query_keys.columns, np.concatenate(ids), np.concatenate(scores)


@dataclass(frozen=True)
class HashIndex:
    """An index of `size` vectors, stored in `folder` as a table of `shards` partitions. Create with `build` or `load`.

    A single-shard index needs no `directory`.
    """

    folder: str
    size: int
    shards: int
    quantiser: _Quantiser
    directory: CodeDirectory | None

    @classmethod
    def build(
        cls,
        rows: DataFrame,
        folder: str | None = None,
        bits: int = 128,
        sample_size: int = 8192,
        shard_size: int = 1 << SUBSTRING_BITS,
    ) -> "HashIndex":
        """Index the rows that pass `filter_valid_vectors`. Rows are not deduplicated.

        Args:
            folder: An empty folder on shared storage. Defaults to a temporary one that lasts for the application.
            bits: The code length, a multiple of 64.
            sample_size: The maximum number of vectors used to learn the rotation.
            shard_size: The mean number of vectors per partition; reduced for very high-dimensional vectors.
        """
        if bits <= 0 or bits % 64:
            raise ValueError("The number of bits must be a multiple of 64")
        folder = resolve_output_folder(rows.sparkSession, folder, "vectors")
        vectors = filter_valid_vectors(rows)
        norm = F.aggregate("embedding", F.lit(0.0), F.hypot)
        size, dimensions, max_norm = vectors.agg(
            F.count("*"), F.max(F.size("embedding")), F.max(norm)
        ).first()
        dimensions = dimensions or 1
        max_norm = max_norm or 1.0
        sample = _to_matrix(
            _sample_vectors(vectors, size, sample_size)["embedding"].combine_chunks(),
            dimensions,
        )
        quantiser = _Quantiser.fit(sample, max_norm, bits)
        num_shards = max(
            math.ceil(size / shard_size),
            math.ceil(size * dimensions / _VALUES_PER_SHARD),
            1,
        )

        encoded = _with_codes(vectors, dimensions, quantiser.of_stored)
        encoded = encoded.withColumn(
            "shard", _shard_by_code(vectors, quantiser, size, num_shards)
        ).drop("row")
        save(
            encoded,
            f"{folder}/rows",
            split_by=["shard"],
            sort_by=["code", "vector", "vec_id"],
        )
        if num_shards > 1:
            index_df = rows.sparkSession.read.schema(_INDEX_SCHEMA).parquet(
                f"{folder}/rows"
            )
            CodeDirectory(f"{folder}/directory", bits, size, shard_size).write(index_df)
        layout = {
            "size": size,
            "shards": num_shards,
            "cell_size": shard_size if num_shards > 1 else None,
        }
        params = {
            "max_norm": max_norm,
            "centre": quantiser.centre.tolist(),
            "rotation": quantiser.rotation.tolist(),
        }
        write_file(f"{folder}/index.json", json.dumps(layout | params).encode())
        return cls.load(rows.sparkSession, folder)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "HashIndex":
        """Load a fully built index from `folder`."""
        folder = Location(spark, folder).address()
        metadata = json.loads(read_file(f"{folder}/index.json"))
        quantiser = _Quantiser(
            metadata["max_norm"],
            np.array(metadata["centre"]),
            np.array(metadata["rotation"]),
        )
        size = metadata["size"]
        cell_size = metadata.get("cell_size")
        directory = (
            CodeDirectory(f"{folder}/directory", quantiser.bits, size, cell_size)
            if cell_size
            else None
        )
        return cls(folder, size, metadata["shards"], quantiser, directory)

    def recall_by_radius(
        self, queries: DataFrame, k: int, sample_size: int = 256
    ) -> np.ndarray:
        """Estimate recall@k for each Hamming radius, starting at 0.

        Ground truth comes from a brute-force scan of the whole index, for at most `sample_size` queries.
        """
        quantiser = self.quantiser
        queries = filter_valid_vectors(queries)
        sample = _sample_vectors(queries, queries.count(), sample_size)
        query_ids = sample["vec_id"].to_numpy()
        query_vectors = _to_matrix(
            sample["embedding"].combine_chunks(), quantiser.dimensions
        )

        def exact_search(batches: Iterator[pa.RecordBatch]):
            for batch in batches:
                ids = batch["vec_id"].to_numpy()
                codes = codes_from_arrow(batch["code"])
                products = (
                    query_vectors @ _to_matrix(batch["vector"], quantiser.dimensions).T
                )
                matches = []
                for query_idx, (scores, code) in enumerate(
                    zip(products, quantiser.of_queries(query_vectors))
                ):
                    candidates = np.flatnonzero(ids != query_ids[query_idx])
                    top = candidates[
                        _top_k_indices(scores[candidates], ids[candidates], k)
                    ]
                    matches.append(
                        [
                            np.full(len(top), query_idx),
                            ids[top],
                            scores[top],
                            distances(codes[top], code),
                        ]
                    )
                if matches:
                    yield [np.concatenate(column) for column in zip(*matches)]

        index_df = queries.sparkSession.read.schema(_INDEX_SCHEMA).parquet(
            f"{self.folder}/rows"
        )
        nearest = map_batches(
            index_df,
            exact_search,
            "query long, vec_id long, score double, distance int",
        )
        nearest = top_k_per_group(nearest, ["query"], [F.desc("score"), "vec_id"], k)
        hamming_distances = nearest.select("distance").toArrow()["distance"].to_numpy()
        cumulative_hits = np.bincount(
            hamming_distances, minlength=quantiser.bits + 1
        ).cumsum()
        return (
            cumulative_hits / cumulative_hits[-1]
            if cumulative_hits[-1]
            else np.ones(len(cumulative_hits))
        )

    def search(
        self,
        queries: DataFrame,
        k: int,
        recall: float = 0.97,
        radius: int | None = None,
    ) -> DataFrame:
        """Find the approximate `k` nearest neighbours of each valid query vector, excluding rows with its own id.

        Returns `query_id`, a 1-based `rank`, `vec_id` and `score`, the inner product in double precision; ties go to
        the smaller id. Queries are not deduplicated. `radius` defaults to the smallest one that reaches `recall`.
        Queries with fewer than `k` results are retried with wider radii, up to the whole index. Other columns are
        ignored, and an empty index or empty `queries` returns no rows.
        """
        quantiser = self.quantiser
        bits = self.quantiser.bits
        if radius is None:
            radius = int(np.searchsorted(self.recall_by_radius(queries, k), recall))
        encoded = _with_codes(
            filter_valid_vectors(queries), quantiser.dimensions, quantiser.of_queries
        )
        pending = materialize(encoded.withColumnRenamed("row", "query"), "queries")
        results = []
        num_pending = pending.count()
        radius_step = bits // 16
        while True:
            matches = materialize(
                self._probe(pending, num_pending, k, radius), "neighbours"
            )
            completed = matches.filter(F.col("rank") == k).select("query")
            if radius >= bits or not (num_pending := num_pending - completed.count()):
                return reduce(DataFrame.union, results, matches).select(
                    "query_id", "rank", "vec_id", "score"
                )
            results.append(matches.join(completed, "query", "left_semi"))
            pending = materialize(
                pending.join(completed, "query", "left_anti"), "queries"
            )
            radius = min(radius + radius_step, bits)
            radius_step = 2 * radius_step

    def _visits(self, queries: DataFrame, radius: int, num_tasks: int) -> DataFrame:
        """Pair each query with every `shard` it must search, or with all shards if none can be pruned."""
        if self.directory and self.directory.prunes(radius, self.shards):
            return queries.join(
                self.directory.shards_near(queries, radius, num_tasks), "query"
            )
        return queries.withColumn(
            "shard", F.explode(F.sequence(F.lit(0), F.lit(self.shards - 1)))
        )

    def _probe(
        self, queries: DataFrame, num_queries: int, k: int, radius: int
    ) -> DataFrame:
        dimensions = self.quantiser.dimensions
        table_path = f"{self.folder}/rows"

        def search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for shard_id, shard_batches in groupby(
                iter_key_runs(batches, "shard"), itemgetter(0)
            ):
                if (rows := read_shard(table_path, shard_id)) is not None:
                    shard = _Shard(rows, dimensions, k)
                    yield from (
                        shard.search(batch, radius) for _, batch in shard_batches
                    )

        cores = queries.sparkSession.sparkContext.defaultParallelism
        num_tasks = max(
            cores,
            min(
                math.ceil(num_queries / _QUERIES_PER_TASK) * self.shards,
                num_shuffle_partitions(queries),
            ),
        )
        # Range partitioning limits the shards each task opens and spreads a hot shard across many tasks.
        routed = self._visits(queries, radius, num_tasks).repartitionByRange(
            num_tasks, "shard", "query"
        )
        matches = map_batches(
            routed.sortWithinPartitions("shard"), search_shards, _RESULT_SCHEMA
        )
        return top_k_per_group(matches, ["query"], [F.desc("score"), "vec_id"], k)
