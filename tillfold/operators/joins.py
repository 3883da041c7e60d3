"""Null-safe and skew-resistant joins used throughout the library."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillfold.functions.numbers import key_hash, coalesce_zero
from tillfold.operators.partitioning import num_shuffle_partitions

MAX_BROADCAST_BYTES = 16 * 2**20

_MIN_HASHED_KEYS = 3
_SALTS_PER_TASK = 4


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Null-safe equi-join on `keys`, which both sides share. Each key column appears once in the result.

    Also use this to join an aggregate back to its source rows. A plain join would reuse the aggregate's
    shuffle, and adaptive query execution (AQE) only splits a skewed key if both sides were shuffled for the
    join itself, which null-safe keys ensure.

    A wide composite key is shuffled and sorted by its hash, and compared in full only when the hashes match.
    """
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    if len(keys) >= _MIN_HASHED_KEYS and _key_types_match(left, right, keys):
        # `least` over booleans is a logical AND that the planner does not turn back into join keys.
        conditions = [
            key_hash(*keys) == key_hash(*aliases.values()),
            F.least(*conditions),
        ]
    joined = left.join(right.withColumnsRenamed(aliases), conditions, how)
    if how in ("full", "right"):
        joined = joined.withColumns(
            {key: F.coalesce(key, alias) for key, alias in aliases.items()}
        )
    return joined.drop(*aliases.values())


def join_on_stored_hash(
    left: DataFrame, right: DataFrame, keys: Sequence[str], hash_col: str, how: str
) -> DataFrame:
    """Shuffle-free inner or left `join_null_safe` for tables bucketed on `hash_col`, a hash of the keys."""
    aliases = {key: f"_right_{key}" for key in (hash_col, *keys)}
    keys_match = F.least(
        *[F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    )
    conditions = [F.col(hash_col) == F.col(aliases[hash_col]), keys_match]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def join_salted(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """`join_null_safe` that salts `rows` by `salt_cols` to split skewed keys across tasks, without relying on AQE.

    A key's `lookup` rows are replicated only to the salts that occur for that key, so rare keys are not
    replicated. `rows` is read twice. `how` must be inner, left, left_semi or left_anti.
    """
    num_salts = _SALTS_PER_TASK * num_shuffle_partitions(rows)
    salted = rows.withColumn("_salt", F.pmod(F.xxhash64(*salt_cols), F.lit(num_salts)))
    replicated_lookup = join_null_safe(
        salted.select(*keys, "_salt").distinct(), lookup, keys
    )
    return join_null_safe(salted, replicated_lookup, [*keys, "_salt"], how).drop(
        "_salt"
    )


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Broadcast-join a materialized, flat `lookup` if its estimated size is small; otherwise use `join_salted`."""
    lengths = [
        coalesce_zero(F.octet_length(name))
        for name, dtype in lookup.dtypes
        if dtype in ("string", "binary")
    ]
    size_bytes = lookup.agg(
        coalesce_zero(F.sum(sum(lengths, F.lit(16 * len(lookup.columns)))))
    ).first()[0]
    if size_bytes <= MAX_BROADCAST_BYTES:
        return join_null_safe(rows, F.broadcast(lookup), keys, how)
    return join_salted(rows, lookup, keys, salt_cols, how)


def _key_types_match(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> bool:
    """Check that the key types match on both sides, since equal values of different types may hash differently."""
    return all(left.schema[key].dataType == right.schema[key].dataType for key in keys)
