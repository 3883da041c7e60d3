"""Exact frequent pair and itemset mining for baskets of any size.

Regular baskets are short arrays whose combinations are counted within a single task. An oversized basket,
such as all the lines with a missing receipt number, is never collected into one array or expanded in one task.
It stays as one row per item and is probed for the candidate combinations generated from other baskets.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillfold.operators.joins import join_null_safe, join_salted
from tillfold.operators.partitioning import num_shuffle_partitions
from tillfold.operators.ranking import top_k_per_group
from tillfold.sinks.scratch import materialize

BLOCK_SIZE = 512


@dataclass(frozen=True)
class Baskets:
    """Baskets prepared for mining itemsets that occur in at least `min_support` of them. Construct with `of`.

    Attributes:
        small: One row per basket of at most `block_size` rows, with its sorted distinct `items`.
        large: One row per `item` of each oversized `basket`, with the basket's `size`; None if there are none.
    """

    min_support: int
    block_size: int
    small: DataFrame
    large: DataFrame | None

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        min_support: int,
        block_size: int = BLOCK_SIZE,
        prune: bool = True,
    ) -> "Baskets":
        """Build baskets from rows of `basket` and non-null `item`. Duplicate rows are allowed.

        `prune` drops infrequent items first: the same frequent itemsets from fewer combinations, but an extra shuffle.
        """
        sizes = rows.groupBy("basket").agg(F.count("*").alias("size"))
        oversized = materialize(sizes.filter(F.col("size") > block_size), "oversized")
        if prune:
            frequent_items = (
                rows.groupBy("item").count().filter(F.col("count") >= min_support)
            )
            rows = join_salted(
                rows, frequent_items.select("item"), ["item"], ["basket"], "left_semi"
            )
        large = None
        if not oversized.isEmpty():
            large = materialize(
                join_null_safe(rows, oversized, ["basket"]).distinct(), "large-baskets"
            )
            rows = join_null_safe(rows, oversized, ["basket"], "left_anti")
        small = rows.groupBy("basket").agg(
            F.sort_array(F.collect_set("item")).alias("items")
        )
        return cls(
            min_support,
            block_size,
            materialize(small.select("items"), "baskets"),
            large,
        )

    def item_supports(self) -> DataFrame:
        """Count the `baskets` containing each `item`, for every item that was not pruned."""
        items = self.small.select(F.explode("items").alias("item"))
        if self.large is not None:
            items = items.union(self.large.select("item"))
        return items.groupBy("item").agg(F.count("*").alias("baskets"))

    def frequent_pairs(self) -> DataFrame:
        """Return each frequent pair `item_a` < `item_b` with the number of `baskets` containing both."""
        pairs = _generate_block_pairs(self.small)
        if self.large is None:
            counts = pairs.groupBy("item_a", "item_b").agg(
                F.count("*").alias("baskets")
            )
        else:
            counts = self._count_with_large_baskets(pairs)
        return counts.filter(F.col("baskets") >= self.min_support)

    def _count_with_large_baskets(self, small_pairs: DataFrame) -> DataFrame:
        """Count pairs using prefix filtering (Chaudhuri, Ganti and Kaushik, 2006), which misses no frequent pair.

        Each item is excluded from its `min_support - 1` largest baskets. A frequent pair still co-occurs in
        at least one other basket, and the excluded baskets are then probed to complete its count.
        """
        excluded = top_k_per_group(
            self.large, ["item"], [F.desc("size"), "basket"], self.min_support - 1
        )
        remaining = join_null_safe(
            self.large, excluded, ["basket", "item"], "left_anti"
        )
        candidates = small_pairs.union(self._pairs_by_blocks(remaining)).groupBy(
            "item_a", "item_b"
        )
        candidates = materialize(candidates.agg(F.count("*").alias("baskets")), "pairs")

        excluded_by_item = excluded.groupBy("item").agg(
            F.collect_list("basket").alias("held")
        )
        probes = candidates
        for side in ("a", "b"):
            probes = join_null_safe(
                probes,
                excluded_by_item.toDF(f"item_{side}", f"held_{side}"),
                [f"item_{side}"],
                "left",
            )
        unchecked_baskets = F.coalesce(
            F.array_union("held_a", "held_b"), "held_a", "held_b"
        )
        probes = probes.filter(
            F.col("baskets") + F.array_size(unchecked_baskets) >= self.min_support
        )
        probes = probes.select(
            "item_a", "item_b", F.explode(unchecked_baskets).alias("basket")
        )
        for item_col in ("item_a", "item_b"):
            probes = join_null_safe(
                probes,
                self.large.withColumnRenamed("item", item_col),
                [item_col, "basket"],
                "left_semi",
            )
        partial_counts = candidates.union(probes.select("item_a", "item_b", F.lit(1)))
        return partial_counts.groupBy("item_a", "item_b").agg(
            F.sum("baskets").alias("baskets")
        )

    def _pairs_by_blocks(self, rows: DataFrame) -> DataFrame:
        """Generate the pairs within large baskets, splitting each basket into blocks to parallelise the work."""
        block_count = F.ceil(F.col("size") / self.block_size)
        blocks = rows.groupBy(
            "basket",
            block_count.alias("blocks"),
            F.pmod(F.xxhash64("item"), block_count).alias("block"),
        ).agg(F.sort_array(F.collect_list("item")).alias("items"))
        later_blocks = F.sequence(F.col("block") + 1, F.col("blocks") - 1)
        replicas = blocks.filter(F.col("block") < F.col("blocks") - 1).select(
            "basket",
            F.col("items").alias("visiting"),
            F.explode(later_blocks).alias("block"),
        )
        # Block pairs are small but numerous and costly to expand, so size must not decide the join strategy or task count.
        block_pairs = join_null_safe(
            replicas.hint("merge"), blocks, ["basket", "block"]
        ).repartition(num_shuffle_partitions(rows))
        cross_pairs = block_pairs.withColumn("one", F.explode("items")).withColumn(
            "other", F.explode("visiting")
        )
        return _generate_block_pairs(blocks).union(
            cross_pairs.select(F.least("one", "other"), F.greatest("one", "other"))
        )

    def frequent_sets(self, max_size: int) -> DataFrame:
        """Return each frequent itemset of 2 to `max_size` sorted `items` with the number of `baskets` containing it.

        Itemsets are extended one item at a time within each basket, and only frequent ones are extended (Apriori).
        """
        pairs = materialize(self.frequent_pairs(), "frequent-pairs")
        levels = [pairs.select(F.array("item_a", "item_b").alias("items"), "baskets")]
        partners = None if self.large is None else self._commoner_partners(pairs)
        for _ in range(3, max_size + 1):
            candidates = _generate_candidates(
                levels, _singletons_with_suffix(self.small), _extend_from_suffix
            )
            if self.large is not None:
                singletons = self.large.select(
                    "basket", "item", F.array("item").alias("items")
                )
                extend = partial(
                    _extend_by_lookup, partners=partners, contents=self.large
                )
                candidates = candidates.union(
                    _generate_candidates(levels, singletons, extend)
                )
            counts = candidates.groupBy("items").agg(F.count("*").alias("baskets"))
            levels.append(
                materialize(
                    counts.filter(F.col("baskets") >= self.min_support), "frequent-sets"
                )
            )
        return reduce(DataFrame.union, levels)

    def _commoner_partners(self, pairs: DataFrame) -> DataFrame:
        """Orient each frequent pair from the rarer `item` to its `partner`, to limit the fan-out of popular items."""
        supports = self.item_supports()
        for side in ("a", "b"):
            pairs = join_null_safe(
                pairs,
                supports.toDF(f"item_{side}", f"support_{side}"),
                [f"item_{side}"],
            )
        a_is_rarer = F.col("support_a") <= F.col("support_b")
        ordered = F.when(a_is_rarer, F.array("item_a", "item_b")).otherwise(
            F.array("item_b", "item_a")
        )
        return materialize(
            pairs.select(ordered[0].alias("item"), ordered[1].alias("partner")),
            "partners",
        )


def _items_after(items: str, place: str) -> Column:
    return F.slice(items, F.col(place) + 2, F.size(items))


def _generate_block_pairs(blocks: DataFrame) -> DataFrame:
    exploded = blocks.select("items", F.posexplode("items").alias("place", "item_a"))
    return exploded.select(
        "item_a", F.explode(_items_after("items", "place")).alias("item_b")
    )


def _generate_candidates(
    levels: list[DataFrame],
    singletons: DataFrame,
    extend: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return one row per basket and next-level candidate itemset, pruning infrequent itemsets at each earlier level."""
    sets = extend(singletons)
    for frequent in levels:
        sets = extend(sets.join(frequent, "items", "left_semi"))
    return sets.select("items")


def _singletons_with_suffix(baskets: DataFrame) -> DataFrame:
    """Return each item as a singleton itemset, with the items that follow it in its basket as `rest`."""
    items = baskets.select("items", F.posexplode("items").alias("place", "item"))
    return items.select(
        F.array("item").alias("items"), _items_after("items", "place").alias("rest")
    )


def _extend_from_suffix(sets: DataFrame) -> DataFrame:
    """Extend each itemset with each item in its basket suffix, `rest`."""
    return sets.select("*", F.posexplode("rest").alias("place", "item")).select(
        F.concat("items", F.array("item")).alias("items"),
        _items_after("rest", "place").alias("rest"),
    )


def _extend_by_lookup(
    sets: DataFrame, partners: DataFrame, contents: DataFrame
) -> DataFrame:
    """Extend each itemset with each partner of its last added `item` that is also in the same `basket`."""
    candidates = join_null_safe(sets, partners, ["item"]).select(
        "basket",
        F.col("partner").alias("item"),
        F.sort_array(F.concat("items", F.array("partner"))).alias("items"),
    )
    return join_null_safe(candidates, contents, ["item", "basket"], "left_semi")
