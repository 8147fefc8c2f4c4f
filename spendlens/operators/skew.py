"""Skew-resistant joins and splits for data in which a single key accounts for a large fraction of the rows."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from spendlens.runtime import checkpoint

# Maximum in-memory size of a broadcast table.
BROADCAST_BYTES = 128 * 2**20
# A key with more rows than this is a hot key, and its rows are never shuffled to a single task.
BUSY_ROWS = 50_000
# Target rows per task when sorting or grouping a large table, chosen to fit in memory.
TASK_ROWS = 400_000
# Maximum number of keys to salt in a salted join (largest first), and the target rows per salt value.
SALTED_KEYS = 10_000
ROWS_PER_SALT = 256
# Key counts are not known in advance for a stream, so every key gets this many salt values.
STREAM_SALTS = 32

_ROW_OVERHEAD_BYTES = 64


def join_null_safe(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the key columns from the left side."""
    aliases = {key: f"_right_{key}" for key in keys}
    join_condition = F.expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    )
    return left_df.join(right_df.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def estimate_table_bytes(df: DataFrame) -> int:
    """Estimate the in-memory hash table size of a DataFrame with numeric, string and numeric array columns.

    This scans the rows, because Spark's own estimate is based on compressed file sizes and can be far too low.
    """
    size_exprs = [f"{_ROW_OVERHEAD_BYTES + 8 * len(df.columns)}L"]
    for field in df.schema:
        if isinstance(field.dataType, StringType):
            size_exprs.append(f"coalesce(octet_length(`{field.name}`), 0)")
        elif isinstance(field.dataType, ArrayType):
            size_exprs.append(f"coalesce(8L * array_size(`{field.name}`), 0)")
    return df.selectExpr(f"coalesce(sum({' + '.join(size_exprs)}), 0)").first()[0]


def can_broadcast(df: DataFrame, max_bytes: int = BROADCAST_BYTES) -> bool:
    """Return whether ``df`` is small enough to broadcast."""
    return estimate_table_bytes(df) <= max_bytes


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], threshold: int = BUSY_ROWS
) -> DataFrame | None:
    """Return the keys with more than ``threshold`` rows, or None if there are none."""
    hot_keys_df = checkpoint(
        df.groupBy(*keys).count().filter(F.col("count") > threshold).select(*keys)
    )
    return None if hot_keys_df.isEmpty() else hot_keys_df


def repartition_by_row_count(df: DataFrame, key: str, row_count: int) -> DataFrame:
    """Repartition ``row_count`` rows by a non-skewed ``key``, targeting about `TASK_ROWS` rows per partition.

    Spark would size partitions by compressed bytes, but rows of flags are several times larger in memory.
    """
    spark = df.sparkSession
    tasks_per_wave = min(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    num_waves = math.ceil(row_count / TASK_ROWS / tasks_per_wave)
    return (
        df.repartition(num_waves * tasks_per_wave, key)
        if num_waves > 1
        else df.repartition(key)
    )


def split_by_keys(
    df: DataFrame, keys_df: DataFrame, broadcast_bytes: int = BROADCAST_BYTES
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into (unmatched, matched) rows against ``keys_df``, salting if it is too large to broadcast."""
    keys = keys_df.columns
    join_types = ("left_anti", "left_semi")
    if can_broadcast(keys_df, broadcast_bytes):
        return tuple(
            join_null_safe(df, F.broadcast(keys_df), keys, how) for how in join_types
        )
    return tuple(
        salted_join(df, keys_df, keys, how, match_nulls=True) for how in join_types
    )


def salted_join(
    facts_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    match_nulls: bool = False,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Run a shuffle join (inner, left, left semi or left anti), salting large keys to spread them across tasks.

    The lookup rows of a salted key are replicated once per salt value. Only the list of the ``SALTED_KEYS`` largest
    keys is broadcast, and any other key holds at most 1 / ``SALTED_KEYS`` of the fact rows. Callers that already have
    the fact row ``count`` per key can pass it as ``sizes``.
    """
    if facts_df.isStreaming:
        facts_df, lookup_df = (
            df.withColumn("_salts", F.lit(STREAM_SALTS)) for df in (facts_df, lookup_df)
        )
        return _join_with_salt(facts_df, lookup_df, keys, how, match_nulls)
    sizes = facts_df.groupBy(*keys).count() if sizes is None else sizes
    max_salts = 4 * int(facts_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salt_counts_df = F.broadcast(
        sizes.filter(F.col("count") > ROWS_PER_SALT)
        .orderBy(F.desc("count"), *keys)
        .limit(SALTED_KEYS)
        .select(
            *keys,
            F.least(F.ceil(F.col("count") / ROWS_PER_SALT), F.lit(max_salts))
            .cast("int")
            .alias("_salts"),
        )
    )
    facts_df, lookup_df = (
        join_null_safe(df, salt_counts_df, keys, "left") for df in (facts_df, lookup_df)
    )
    return _join_with_salt(facts_df, lookup_df, keys, how, match_nulls)


def join_lookup(
    facts_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    match_nulls: bool = False,
    broadcast_bytes: int = BROADCAST_BYTES,
    busy_rows: int = BUSY_ROWS,
) -> DataFrame:
    """Join a skewed fact table to a lookup table with few rows per key (inner, left, left semi or left anti).

    A small lookup is broadcast. For a large lookup, only the rows for hot keys are broadcast, so the hot fact rows
    avoid a shuffle and the rest use a balanced shuffle join. Falls back to a salted join if even that subset is too
    large to broadcast, or if ``facts_df`` is streaming.
    """
    if can_broadcast(lookup_df, broadcast_bytes):
        return _join(facts_df, F.broadcast(lookup_df), keys, how, match_nulls)
    if facts_df.isStreaming:
        return salted_join(facts_df, lookup_df, keys, how, match_nulls)
    hot_keys_df = find_hot_keys(facts_df, keys, busy_rows)
    if hot_keys_df is None:
        return _join(facts_df, lookup_df, keys, how, match_nulls)
    _, hot_lookup_df = split_by_keys(lookup_df, hot_keys_df, broadcast_bytes)
    if not can_broadcast(hot_lookup_df, broadcast_bytes):
        return salted_join(facts_df, lookup_df, keys, how, match_nulls)
    regular_facts_df, hot_facts_df = split_by_keys(
        facts_df, hot_keys_df, broadcast_bytes
    )
    hot_joined_df = _join(
        hot_facts_df, F.broadcast(hot_lookup_df), keys, how, match_nulls
    )
    return _join(regular_facts_df, lookup_df, keys, how, match_nulls).unionByName(
        hot_joined_df
    )


def _join_with_salt(
    facts_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str,
    match_nulls: bool,
) -> DataFrame:
    """Join on ``keys`` plus a salt. Both sides must have the same ``_salts`` count for each key.

    The salt is a hash of the fact row's values, so it is deterministic across task retries.
    """
    num_salts = F.coalesce("_salts", F.lit(1))
    hashable_cols = [
        f"`{name}`"
        for name, dtype in facts_df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    facts_df = facts_df.withColumn(
        "_salt", F.pmod(F.hash(*hashable_cols), num_salts)
    ).drop("_salts")
    lookup_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    ).drop("_salts")
    return _join(facts_df, lookup_df, [*keys, "_salt"], how, match_nulls).drop("_salt")


def _join(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    how: str,
    match_nulls: bool,
) -> DataFrame:
    return (
        join_null_safe(left_df, right_df, keys, how)
        if match_nulls
        else left_df.join(right_df, list(keys), how)
    )
