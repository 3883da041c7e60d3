"""Find terms with a high document frequency using an iceberg query with prefix refinement.

A term's document frequency cannot exceed that of its prefixes. Byte prefixes are therefore counted level by level,
doubling in length, and extensions of infrequent prefixes are pruned before the shuffle. Every term is terminated
with a space, so a complete term is simply a prefix that ends in a space.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillfold.llm.arrays import as_binaries, flatten_bytes, sum_runs, find_runs
from tillfold.llm.tasks import Columns, map_batches, iter_text_slices, sanitise_text
from tillfold.llm.words import Words, lookup_indices, split_words
from tillfold.operators.joins import join_lookup
from tillfold.operators.partitioning import spread
from tillfold.sinks.scratch import materialize, create_scratch_folder

MAX_BROADCAST_TERM_BYTES = 16 << 20

_INITIAL_PREFIX_BYTES = 4
_TERM_DELIMITER = b" "
_MAX_BUFFERED_ROWS = 1 << 20
# Lowercases ASCII letters and replaces all other ASCII characters with spaces.
_NORMALISATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalpha() else _TERM_DELIMITER[0]
    for byte in range(256)
).lower()


def split_terms(texts: pa.StringArray) -> Words:
    """Tokenise texts into runs of ASCII letters and non-ASCII characters, lowercasing only A to Z."""
    data, sizes = flatten_bytes(texts.cast(pa.string()))
    normalised = np.frombuffer(data.tobytes().translate(_NORMALISATION_TABLE), np.uint8)
    return split_words(as_binaries(normalised, sizes).view(pa.string()))


def _count_items(words: Words, group_keys: pa.RecordBatch) -> pa.RecordBatch:
    """Return the `count` of each `item` in `words`, grouped by `group_keys`, which has one row per text."""
    codes = np.stack(
        [column.dictionary_encode().indices for column in group_keys.columns], axis=1
    )
    _, first_rows, group_ids = np.unique(
        codes, return_index=True, return_inverse=True, axis=0
    )
    pairs = np.sort(
        np.repeat(first_rows[group_ids.ravel()], words.lengths) << 32 | words.codes
    )
    starts, counts = find_runs([pairs])
    items = group_keys.take(pairs[starts] >> 32).append_column(
        "item", words.distinct.take(pairs[starts] & 0xFFFFFFFF)
    )
    return items.append_column("count", pa.array(counts))


def _merge_counts(partial_counts: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
    """Sum `count` by key across a task's slices, buffering a bounded number of rows at a time."""

    def merge(buffered: list[pa.RecordBatch]) -> Columns:
        keys = buffered[0].schema.names[:-1]
        totals = (
            pa.Table.from_batches(buffered)
            .group_by(keys, use_threads=False)
            .aggregate([("count", "sum")])
        )
        return [totals[name].combine_chunks() for name in (*keys, "count_sum")]

    buffered = []
    for batch in partial_counts:
        buffered.append(batch)
        if sum(map(len, buffered)) >= _MAX_BUFFERED_ROWS:
            yield merge(buffered)
            buffered = []
    if buffered:
        yield merge(buffered)


def _select_labelled_texts(
    docs: DataFrame, group_cols: Sequence[str]
) -> tuple[DataFrame, str]:
    texts = docs.select(
        *[sanitise_text(name).alias(name) for name in (*group_cols, "text")]
    )
    return spread(texts), ", ".join(f"`{name}` string" for name in group_cols)


def _count_prefixes(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Yield a slice's document frequency per prefix for each level. No text spans slices, so counts are additive."""
    terms, _ = split_terms(batch["text"]).bags()
    delimited_terms = pc.binary_join_element_wise(
        terms.distinct.cast(pa.binary()), _TERM_DELIMITER, b""
    )
    codes, lengths = terms.codes, terms.lengths
    for level in count():
        if not len(delimited_terms):
            return
        width = _INITIAL_PREFIX_BYTES << level
        prefixes = pc.binary_slice(delimited_terms, 0, width).dictionary_encode()
        doc_prefixes, _ = Words(
            prefixes.dictionary, prefixes.indices.to_numpy()[codes], lengths
        ).bags()
        prefix_counts = _count_items(doc_prefixes, batch.drop_columns("text"))
        yield prefix_counts.add_column(0, "level", pa.repeat(level, len(prefix_counts)))
        is_longer = pc.binary_length(delimited_terms).to_numpy() > width
        keep_mask = is_longer[codes]
        delimited_terms = delimited_terms.filter(is_longer)
        lengths = sum_runs(keep_mask, lengths)
        codes = (np.cumsum(is_longer) - 1)[codes[keep_mask]]


def find_frequent_prefixes(
    docs: DataFrame, min_documents: int, group_cols: Sequence[str]
) -> Iterator[DataFrame]:
    """Yield one DataFrame per level with each `prefix` found in at least `min_documents` of a group's `documents`."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return _merge_counts(
            counts
            for batch in iter_text_slices(batches)
            for counts in _count_prefixes(batch)
        )

    texts, group_schema = _select_labelled_texts(docs, group_cols)
    partial_counts = map_batches(
        texts,
        count_partition,
        f"level int, {group_schema}, prefix binary, documents long",
    )
    path = f"{create_scratch_folder(docs.sparkSession, 'prefixes')}/rows"
    partial_counts.write.partitionBy("level").parquet(path)
    partial_counts = docs.sparkSession.read.schema(partial_counts.schema).parquet(path)

    candidates = partial_counts.filter(F.col("level") == 0)
    for level in count():
        doc_counts = candidates.groupBy(*group_cols, "prefix").agg(
            F.sum("documents").alias("documents")
        )
        frequent = materialize(
            doc_counts.filter(F.col("documents") >= min_documents), "prefixes"
        )
        yield frequent
        parents = frequent.filter(~F.endswith("prefix", F.lit(_TERM_DELIMITER))).select(
            *group_cols, F.col("prefix").alias("parent")
        )
        if parents.isEmpty():
            return
        extensions = partial_counts.filter(F.col("level") == level + 1)
        extensions = extensions.withColumn(
            "parent", F.substring("prefix", 1, _INITIAL_PREFIX_BYTES << level)
        )
        candidates = join_lookup(
            extensions, parents, [*group_cols, "parent"], ["prefix"], "left_semi"
        )


def find_frequent_terms(
    docs: DataFrame, min_documents: int, group_cols: Sequence[str] = ("lang",)
) -> DataFrame:
    """Return each `term` found in at least `min_documents` rows of a group, with its document frequency (`documents`).

    Terms come from `split_terms` and can be any length. Nulls in `group_cols` and `text` are treated as '', duplicate
    rows are counted each time, other columns are ignored, and empty input produces no terms. The texts are scanned
    once; a text longer than a slice needs about twenty times its size in memory.
    """
    prefixes = reduce(
        DataFrame.union, find_frequent_prefixes(docs, min_documents, group_cols)
    )
    complete_terms = prefixes.filter(F.endswith("prefix", F.lit(_TERM_DELIMITER)))
    return complete_terms.select(
        *group_cols, F.rtrim(F.col("prefix").cast("string")).alias("term"), "documents"
    )


def count_terms(
    docs: DataFrame,
    target_terms: DataFrame,
    group_cols: Sequence[str],
    broadcast_bytes: int = MAX_BROADCAST_TERM_BYTES,
) -> DataFrame:
    """Return the `count` per group of each `term` listed for that group in the materialized table `target_terms`.

    `target_terms` has a `term` column and any subset of `group_cols`. If its terms fit in `broadcast_bytes`, they are
    broadcast so that tasks can filter out other terms early, which does not affect the result. Counts are
    pre-aggregated in each task before the shuffle.
    """
    terms = target_terms.select("term")
    can_broadcast = (
        terms.agg(F.sum(F.octet_length("term") + 4)).first()[0] or 0
    ) <= broadcast_bytes
    terms_bc = docs.sparkSession.sparkContext.broadcast(
        terms.toArrow()["term"].unique() if can_broadcast else None
    )

    def count_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = split_terms(batch["text"])
        if terms_bc.value is not None:
            is_target = (
                lookup_indices(terms_bc.value.cast(pa.string()), words.distinct) >= 0
            )[words.codes]
            words = Words(
                words.distinct,
                words.codes[is_target],
                sum_runs(is_target, words.lengths),
            )
        return _count_items(words, batch.drop_columns("text"))

    texts, group_schema = _select_labelled_texts(docs, group_cols)
    schema = f"{group_schema}, term string, count long"
    partial_counts = map_batches(
        texts,
        lambda batches: _merge_counts(map(count_batch, iter_text_slices(batches))),
        schema,
    )
    counts = partial_counts.groupBy(*group_cols, "term").agg(
        F.sum("count").alias("count")
    )
    return counts.join(target_terms, target_terms.columns, "left_semi").select(
        *counts.columns
    )
