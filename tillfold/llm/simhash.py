"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002) and a self-join of their binary trie.

The join traverses pairs of trie nodes top-down, tracks the Hamming distance between their prefixes, and prunes a
pair as soon as it exceeds the maximum distance. The top of the trie, where nodes are large, is traversed with Spark
joins. Once both nodes of a pair are small, a single task traverses the rest. Dense branches are split further before
they are assigned to tasks, and duplicate fingerprints share one leaf, so neither causes task skew.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tillfold.functions import ColumnOrName
from tillfold.llm.tasks import map_batches, map_text_column
from tillfold.operators.graph import connected_components
from tillfold.operators.joins import join_salted
from tillfold.operators.partitioning import num_shuffle_partitions, spread
from tillfold.operators.ranking import first_per_group
from tillfold.sinks.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SEED = 42

_FINGERPRINT_BITS = 64
_BITS_PER_JOIN = 4
_SHINGLE_BATCH_SIZE = 1 << 16
_PAIR_BATCH_SIZE = 1 << 17
_LINKS_PER_TASK = 1 << 20


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*[islice(words, offset, None) for offset in range(width)])
    )
    hashes = map(xxh64_intdigest, shingles, repeat(SEED))
    bit_counts = np.zeros(_FINGERPRINT_BITS, np.int64)
    n_shingles = 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), ">u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, _FINGERPRINT_BITS)
            .sum(axis=0, dtype=np.int32)
        )
        n_shingles += len(batch)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), "big", signed=True
    )


def simhash(text: ColumnOrName = "text", shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the 64-bit SimHash as a long, with the bits that are set in over half of the shingles' XXH64 hashes.

    A shingle is `shingle_words` consecutive words, ASCII-lowercased and joined by spaces; duplicates are counted.
    A text with fewer words is a single shingle, and a null or blank text has fingerprint 0.
    """

    def compute_fingerprints(texts: pa.StringArray) -> list[int]:
        return [
            _compute_simhash(text, shingle_words)
            for text in texts.cast(pa.binary()).to_pylist()
        ]

    return map_text_column(compute_fingerprints, "long", text)


class _Trie:
    """A binary trie of distinct fingerprints. Each node is an index range into the sorted `leaves`."""

    def __init__(self, fingerprints: np.ndarray):
        self.leaves = np.sort(fingerprints.view(np.uint64))
        self._ones_before = {}

    def children(
        self, starts: np.ndarray, ends: np.ndarray, depth: int
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return the index ranges of the 0-child and 1-child of the given nodes at `depth`. Ranges may be empty."""
        if depth not in self._ones_before:
            bits = self.leaves >> np.uint64(_FINGERPRINT_BITS - 1 - depth) & np.uint64(
                1
            )
            self._ones_before[depth] = np.r_[0, np.cumsum(bits, dtype=np.int32)].astype(
                np.int32
            )
        ones_before = self._ones_before[depth]
        splits = ends - (ones_before[ends] - ones_before[starts])
        return [(starts, splits), (splits, ends)]


def find_trie_pairs(
    left: np.ndarray, right: np.ndarray, max_distance: int
) -> np.ndarray:
    """Return a 2 x n array of the fingerprint pairs within `max_distance` bits where left < right (unsigned)."""
    left_trie, right_trie = _Trie(left), _Trie(right)
    edges = [np.zeros((2, 0), np.uint64)]
    stack = [(0, np.array([[0], [len(left)], [0], [len(right)], [0]], np.int32))]
    while stack:
        depth, pairs = stack.pop()
        # When both nodes have a single leaf, compare the fingerprints directly instead of descending further.
        is_leaf_pair = (pairs[1] - pairs[0] == 1) & (pairs[3] - pairs[2] == 1)
        leaves = np.stack(
            [
                left_trie.leaves[pairs[0, is_leaf_pair]],
                right_trie.leaves[pairs[2, is_leaf_pair]],
            ]
        )
        edges.append(
            leaves[
                :,
                (leaves[0] < leaves[1])
                & (np.bitwise_count(leaves[0] ^ leaves[1]) <= max_distance),
            ]
        )
        pairs = pairs.compress(~is_leaf_pair, axis=1)
        if not pairs.size:
            continue
        child_pairs = []
        for left_bit, (left_starts, left_ends) in enumerate(
            left_trie.children(pairs[0], pairs[1], depth)
        ):
            for right_bit, (right_starts, right_ends) in enumerate(
                right_trie.children(pairs[2], pairs[3], depth)
            ):
                distances = pairs[4] + (left_bit != right_bit)
                mask = (
                    (left_starts < left_ends)
                    & (right_starts < right_ends)
                    & (distances <= max_distance)
                )
                if left_bit > right_bit:
                    mask &= pairs[4] > 0
                child_pairs.append(
                    np.stack(
                        [left_starts, left_ends, right_starts, right_ends, distances]
                    ).compress(mask, axis=1)
                )
        pairs = np.hstack(child_pairs)
        stack += [
            (depth + 1, pairs[:, i : i + _PAIR_BATCH_SIZE])
            for i in range(0, pairs.shape[1], _PAIR_BATCH_SIZE)
        ]
    return np.hstack(edges).view(np.int64)


def _spanning_forest(edges: np.ndarray) -> np.ndarray:
    """Reduce the edges to one from each node to the smallest node in its component, preserving the components."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (roots[endpoints[0]] != roots[endpoints[1]]).any():
        np.minimum.at(roots, roots[endpoints].max(axis=0), roots[endpoints].min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return np.stack([nodes[roots], nodes])[:, nodes[roots] != nodes]


def _prefix(depth: int) -> Column:
    return F.shiftrightunsigned("fingerprint", _FINGERPRINT_BITS - depth)


def _iter_small_node_pairs(
    fingerprints: DataFrame, max_distance: int, node_size: int
) -> Iterator[DataFrame]:
    """Yield, per depth, the leaves of the node pairs within `max_distance` that first fit `node_size` at that depth."""
    if fingerprints.count() <= node_size:
        # The root is the only node. Spark would plan a join on its constant prefix as a Cartesian product.
        root = fingerprints.agg(F.collect_list("fingerprint").alias("leaves")).filter(
            F.array_size("leaves") > 0
        )
        yield root.selectExpr("leaves AS leaves_a", "leaves AS leaves_b")
        return
    root_exprs = "0L AS a", "0L AS b", "0 AS errors", "false AS small"
    pairs, depth = (
        fingerprints.sparkSession.range(0, 1, numPartitions=1).selectExpr(*root_exprs),
        0,
    )
    small_flags = {False}
    flip_masks = F.explode(
        F.lit(
            [
                mask
                for mask in range(1 << _BITS_PER_JOIN)
                if mask.bit_count() <= max_distance
            ]
        )
    )
    while True:
        if True in small_flags:
            small_pairs = pairs.filter("small")
            nodes = small_pairs.select(
                F.explode(F.array("a", "b")).alias("node")
            ).distinct()
            leaves = fingerprints.withColumn("node", _prefix(depth))
            if False in small_flags:
                leaves = join_salted(
                    leaves, nodes, ["node"], ["fingerprint"], "left_semi"
                )
            leaves = leaves.groupBy("node").agg(F.collect_list("fingerprint"))
            small_pairs = small_pairs.join(leaves.toDF("a", "leaves_a"), "a").join(
                leaves.toDF("b", "leaves_b"), "b"
            )
            yield small_pairs.select("leaves_a", "leaves_b")
        if False not in small_flags:
            return
        depth += _BITS_PER_JOIN
        nodes = fingerprints.groupBy(_prefix(depth)).count()
        children = nodes.toDF("child", "size_a").withColumn(
            "a", F.shiftrightunsigned("child", _BITS_PER_JOIN)
        )
        candidates = (
            pairs.filter("NOT small").join(children, "a").withColumn("flip", flip_masks)
        )
        candidates = candidates.selectExpr(
            "child AS a",
            f"shiftleft(a ^ b, {_BITS_PER_JOIN}) ^ child ^ flip AS b",
            "errors + bit_count(flip) AS errors",
            "size_a",
        )
        candidates = candidates.filter(
            f"errors <= {max_distance} AND (errors = 0 OR (a < b) = ((a < 0) = (b < 0)))"
        )
        candidates = candidates.join(nodes.toDF("b", "size_b"), "b")
        is_small = F.greatest("size_a", "size_b") <= node_size
        pairs = materialize(
            candidates.select("a", "b", "errors", is_small.alias("small")), "node-pairs"
        )
        small_flags = {flag for (flag,) in pairs.select("small").distinct().collect()}


def find_hamming_edges(
    df: DataFrame,
    max_distance: int = MAX_DISTANCE,
    node_size: int = 1 << 16,
    spanning: bool = False,
) -> DataFrame:
    """Return one edge `a`, `b` for each pair of distinct `fingerprint` values within `max_distance` bits.

    A task holds at most twice `node_size` fingerprints; this limit does not affect the result. With `spanning`, each
    task returns only a spanning forest of its fingerprints, whose edges may exceed `max_distance`.
    """
    fingerprints = materialize(
        df.select("fingerprint").dropna().distinct(), "fingerprints"
    )

    def find_edges(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            for left, right in zip(*batch.columns):
                edges = find_trie_pairs(
                    left.values.to_numpy(), right.values.to_numpy(), max_distance
                )
                yield list(_spanning_forest(edges) if spanning else edges)

    node_pairs = reduce(
        DataFrame.union, _iter_small_node_pairs(fingerprints, max_distance, node_size)
    )
    return map_batches(
        node_pairs.repartition(num_shuffle_partitions(node_pairs)),
        find_edges,
        "a long, b long",
    )


def _contract_edges(edges: DataFrame) -> DataFrame:
    """Contract each bounded partition of edges into star graphs, so connected components needs few iterations."""

    def contract_partition(batches: Iterator[pa.RecordBatch]):
        if edge_arrays := [np.stack([batch["a"], batch["b"]]) for batch in batches]:
            yield list(_spanning_forest(np.hstack(edge_arrays)))

    edges = materialize(edges, "links")
    return map_batches(
        edges.repartition(edges.count() // _LINKS_PER_TASK + 1),
        contract_partition,
        edges.schema,
    )


def _cluster_fingerprints(
    members: DataFrame, max_distance: int, node_size: int
) -> DataFrame:
    """Return each `fingerprint` with the smallest `member` of its connected component, as `least`."""
    leaves = materialize(
        members.groupBy("fingerprint").agg(F.min("member").alias("member")), "leaves"
    )
    roots = connected_components(
        _contract_edges(
            find_hamming_edges(leaves, max_distance, node_size, spanning=True)
        )
    )
    leaves = leaves.join(roots.toDF("fingerprint", "root"), "fingerprint", "left")
    leaves = materialize(
        leaves.withColumn("root", F.coalesce("root", "fingerprint")), "leaves"
    )
    min_members = leaves.groupBy("root").agg(F.min("member").alias("least"))
    return join_salted(leaves, min_members, ["root"], ["fingerprint"]).select(
        "fingerprint", "least"
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    node_size: int = 1 << 16,
) -> DataFrame:
    """Return each row's `doc_id`, text `fingerprint` and `component_id`, the smallest id in its near-duplicate group.

    Fingerprints within `max_distance` bits are grouped transitively. Null and blank texts share fingerprint 0. Rows
    with a duplicate id are each grouped by their own text. Rows with a null id are included, and `component_id` is
    null only if every id in the group is null. Other columns are ignored, and empty input returns no rows.
    """
    fingerprints = spread(docs.select("doc_id", "text")).select(
        "doc_id", simhash("text", shingle_words).alias("fingerprint")
    )
    fingerprints = materialize(
        fingerprints.withColumn("row", F.monotonically_increasing_id()), "prints"
    )
    clusters = _cluster_fingerprints(
        fingerprints.withColumnRenamed("doc_id", "member"), max_distance, node_size
    )
    grouped = join_salted(fingerprints, clusters, ["fingerprint"], ["row"])
    return grouped.select("doc_id", "fingerprint", F.col("least").alias("component_id"))


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    node_size: int = 1 << 16,
) -> DataFrame:
    """Keep exactly one row from each of the `near_duplicate_groups`: the one with the smallest id, nulls last.

    Ties on id are broken by a hash of the text. Null and blank texts form one group. All columns are preserved,
    whatever their names, and empty input returns no rows. Duplicates are identified from ids and fingerprints alone,
    and the texts are shuffled once.
    """
    row_key = F.struct(
        F.isnull("doc_id").alias("unnamed"),
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
    )
    members = spread(docs.select("doc_id", "text"))
    members = members.select(
        row_key.alias("member"), simhash("text", shingle_words).alias("fingerprint")
    )
    members = materialize(members.distinct(), "members")
    grouped = join_salted(
        members,
        _cluster_fingerprints(members, max_distance, node_size),
        ["fingerprint"],
        ["member"],
    )
    tombstones = grouped.filter(F.col("member") != F.col("least")).select("member")
    # Tombstones have null content, so they sort first and replace their key's rows. Exact duplicates are dropped too.
    rows = docs.select(row_key.alias("member"), F.struct("*").alias("content"))
    rows = rows.unionByName(tombstones, allowMissingColumns=True).select(
        "member.*", "content"
    )
    rows = first_per_group(
        rows, ["text_hash", "doc_id"], [F.col("content").isNotNull()]
    )
    return rows.filter(F.col("content").isNotNull()).select("content.*")
