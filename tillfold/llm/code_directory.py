"""Shard pruning: find the index shards that hold a code near a query's code, without reading those shards.

The directory is a single multi-index hash over all codes. Substring length grows with the logarithm of the number of
codes, so a bucket holds about one code at any scale. Each substring's table is partitioned into cells by prefix. A
query is routed only to cells within its error budget for that substring, and probes them with the remaining budget.
To limit skew, an oversized cell is stored in several parts and its queries are distributed across tasks.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillfold.llm.arrays import find_runs
from tillfold.llm.storage import read_shard
from tillfold.llm.substrings import (
    SUBSTRING_BITS,
    Substring,
    SubstringTable,
    split_into_substrings,
    allocate_search_radii,
    flips,
    codes_from_arrow,
)
from tillfold.llm.tasks import Columns, map_batches, iter_key_runs, slice_by_size
from tillfold.operators.joins import join_lookup
from tillfold.sinks.outputs import save, write_table

_ROUTE_BATCH_SIZE = 1 << 18
_CELLS_SCHEMA = "cell long, parts long"


@dataclass(frozen=True)
class CodeDirectory:
    """A code-to-shard index in `folder` over `size` codes of `bits` bits, with 1-2 times `cell_size` codes per cell."""

    folder: str
    bits: int
    size: int
    cell_size: int

    @property
    def _prefix_bits(self) -> int:
        return max(self.size // self.cell_size, 1).bit_length() - 1

    @property
    def _tables(self) -> list[tuple[Substring, Substring]]:
        """For each substring, the prefix that selects the cell and the suffix that selects the bucket within it."""
        substrings = split_into_substrings(
            self.bits, max(self.size.bit_length(), SUBSTRING_BITS)
        )
        splits = [
            (start, min(self._prefix_bits, width - 1), width)
            for start, width in substrings
        ]
        return [
            (
                Substring(start, prefix_width),
                Substring(start + prefix_width, width - prefix_width),
            )
            for start, prefix_width, width in splits
        ]

    @property
    def _cells(self) -> int:
        return len(self._tables) << self._prefix_bits

    def write(self, codes_df: DataFrame) -> None:
        """Write each row's `code` and `shard` to the directory, dropping consecutive duplicates."""

        def build_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for batch in batches:
                batch = batch.take(
                    find_runs(
                        [batch["shard"].to_numpy(), *codes_from_arrow(batch["code"]).T]
                    )[0]
                )
                for table_index, (prefix, _) in enumerate(self._tables):
                    cell_ids = table_index << self._prefix_bits | prefix.of(
                        codes_from_arrow(batch["code"])
                    )
                    yield cell_ids, batch["code"], batch["shard"]

        entries_df = map_batches(
            codes_df.select("code", "shard"),
            build_entries,
            "cell long, code binary, home long",
        )
        cells_df = entries_df.groupBy("cell").agg(
            F.ceil(F.count("*") / (4 * self.cell_size)).alias("parts")
        )
        entries_df = join_lookup(
            entries_df,
            write_table(cells_df, f"{self.folder}/cells"),
            ["cell"],
            ["code", "home"],
        )
        part_id = F.col("cell") + self._cells * F.pmod(
            F.xxhash64("code", "home"), F.col("parts")
        )
        save(
            entries_df.select("code", "home", part_id.alias("shard")),
            f"{self.folder}/parts",
            split_by=["shard"],
        )

    def prunes(self, radius: int, num_shards: int) -> bool:
        """Return whether pruning is worthwhile. At a large radius, even a shard of unrelated codes likely matches."""
        hamming_ball_size = sum(
            math.comb(self.bits, distance) for distance in range(radius + 1)
        )
        return hamming_ball_size * self.size < num_shards << self.bits

    def routes(self, queries_df: DataFrame, radius: int) -> DataFrame:
        """Return each `query` and its `code` once per `part` to probe, with the remaining error budget in `errors`."""

        def route_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            table_radii = allocate_search_radii(radius, len(self._tables))
            for batch in batches:
                for table_index, ((prefix, _), table_radius) in enumerate(
                    zip(self._tables, table_radii)
                ):
                    masks, query_prefixes = flips(
                        prefix.width, table_radius
                    ), prefix.of(codes_from_arrow(batch["code"]))
                    for row_slice in slice_by_size(
                        np.full(len(batch), len(masks)), _ROUTE_BATCH_SIZE
                    ):
                        rows, row_masks = (
                            grid.ravel()
                            for grid in np.meshgrid(np.r_[row_slice], masks)
                        )
                        remaining_errors = table_radius - np.bitwise_count(
                            row_masks
                        ).astype(np.int64)
                        yield table_index << self._prefix_bits | query_prefixes[
                            rows
                        ] ^ row_masks, remaining_errors, *batch.take(rows).columns

        routes_df = map_batches(
            queries_df.select("query", "code"),
            route_queries,
            "cell long, errors int, query long, code binary",
        )
        cells_df = queries_df.sparkSession.read.schema(_CELLS_SCHEMA).parquet(
            f"{self.folder}/cells"
        )
        part_ids = F.expr(f"sequence(cell, parts * {self._cells} - 1, {self._cells})")
        routes_df = join_lookup(routes_df, cells_df, ["cell"], ["query"])
        return routes_df.select(
            F.explode(part_ids).alias("part"), "errors", "query", "code"
        )

    def shards_near(self, queries_df: DataFrame, radius: int, tasks: int) -> DataFrame:
        """Return exactly the (`query`, `shard`) pairs where the shard has a code within `radius` of the query's."""

        def probe_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            @lru_cache(maxsize=1)
            def load_part(part_id: int) -> tuple[SubstringTable, np.ndarray] | None:
                if (entries := read_shard(f"{self.folder}/parts", part_id)) is None:
                    return None
                _, suffix = self._tables[part_id % self._cells >> self._prefix_bits]
                return (
                    SubstringTable(
                        codes_from_arrow(entries["code"].combine_chunks()), suffix
                    ),
                    entries["home"].to_numpy(),
                )

            for part_id, part_batch in iter_key_runs(batches, "part"):
                for remaining_errors, query_batch in (
                    iter_key_runs([part_batch], "errors") if load_part(part_id) else ()
                ):
                    table, shard_ids = load_part(part_id)
                    for query_indices, entry_indices in table.probe(
                        codes_from_arrow(query_batch["code"]), remaining_errors, radius
                    ):
                        pairs = np.unique(
                            query_indices << 32 | shard_ids[entry_indices]
                        )
                        yield query_batch["query"].take(pairs >> 32), pairs & 0xFFFFFFFF

        routes_df = self.routes(queries_df, radius).repartitionByRange(
            tasks, "part", "query"
        )
        return map_batches(
            routes_df.sortWithinPartitions("part", "errors"),
            probe_parts,
            "query long, shard long",
        ).distinct()
