"""Joins for skewed data, where a single key may account for a large share of the rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    xxhash64,
    zeroifnull,
)

# Any key outside this many most frequent keys accounts for less than 0.01% of the rows.
MAX_SALTED_KEYS = 10_000
# Using more salts than a stage has tasks would only add copies of the other side.
MAX_SALTS = 100_000
ROWS_PER_SALT = 10_000

MAX_BROADCAST_BYTES = 32 * 1024**2
# Per-row overhead in a broadcast hash table, excluding variable-length data.
_BROADCAST_ROW_BYTES = 64


def _as_list(key: str | Sequence[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def join_group_stats(
    rows: DataFrame,
    stats: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Join per-group statistics onto the rows of each group, using null-safe key equality.

    A plain join would reuse the partitioning of the aggregate behind ``stats``, and adaptive execution
    cannot split a skewed join in such a plan. Null-safe keys give each side its own shuffle, so
    Spark broadcasts ``stats`` if it is small at runtime and otherwise splits a hot group across many tasks.

    With ``spread_by``, hot groups are salted as in :func:`salted_join`, regardless of the session configuration.
    """
    if spread_by:
        # Struct equality treats nulls in the same field as equal, so the join stays null-safe.
        keyed_rows, keyed_stats = (
            side.withColumn("_group", struct(*keys)) for side in (rows, stats)
        )
        return salted_join(
            keyed_rows, keyed_stats.drop(*keys), "_group", spread_by, how=how
        ).drop("_group")
    aliases = {key: f"_lookup_{key}" for key in keys}
    join_condition = expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    )
    return rows.join(stats.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def with_group_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str] = (),
    **aggregates: Column,
) -> DataFrame:
    """Add aggregates over each row's group. Unlike a window, this does not need the whole group in one task."""
    group_stats = rows.groupBy(*keys).agg(
        *(aggregate.alias(name) for name, aggregate in aggregates.items())
    )
    return join_group_stats(rows, group_stats, keys, spread_by=spread_by)


def salted_join(
    rows: DataFrame,
    other: DataFrame,
    key: str | Sequence[str],
    spread_by: Sequence[str],
    rows_per_salt: int = ROWS_PER_SALT,
    how: str = "inner",
) -> DataFrame:
    """Run an inner, left, semi or anti join, salting each hot key of ``rows`` into buckets of about ``rows_per_salt``.

    Adaptive execution measures skew in bytes read. This join costs an extra scan of the key column, and is for
    cases where even a modest number of rows under one key is too much work for one task. The salt is
    a hash of ``spread_by``, so it is deterministic across task retries.
    """
    keys = _as_list(key)
    salt_counts = rows.groupBy(*keys).agg(
        least(ceil(count("*") / rows_per_salt), lit(MAX_SALTS)).alias("_salts")
    )
    hot_keys = broadcast(
        salt_counts.filter("_salts > 1")
        .orderBy(desc("_salts"), *keys)
        .limit(MAX_SALTED_KEYS)
    )
    n_salts = coalesce("_salts", lit(1))
    salted = rows.join(hot_keys, keys, "left").withColumn(
        "_salt", pmod(xxhash64(*spread_by), n_salts)
    )
    replicated = other.join(hot_keys, keys, "left").withColumn(
        "_salt", explode(sequence(lit(0), n_salts - 1))
    )
    # Size estimates ignore exploded rows, so the hint keeps Spark from broadcasting based on an underestimate.
    return (
        salted.drop("_salts")
        .join(replicated.drop("_salts").hint("merge"), [*keys, "_salt"], how)
        .drop("_salt")
    )


def join_within_group(
    rows: DataFrame, other: DataFrame, group: str, key: str
) -> DataFrame:
    """Left join on ``group`` and ``key``, shuffling by ``group`` only. Every group must be small.

    Several such joins reuse one shuffle of the rows, regardless of their keys. Adjacent rows also stay together
    in the shuffle, so they compress well.
    """
    # Use a range predicate on the key, since Spark would shuffle by every column that is compared for equality.
    join_condition = (col(group) == col("_group")) & col(key).between(
        col("_key"), col("_key")
    )
    renamed = other.withColumnsRenamed({group: "_group", key: "_key"})
    return rows.join(renamed.hint("merge"), join_condition, "left").drop(
        "_group", "_key"
    )


def broadcast_bytes(table: DataFrame) -> Column:
    """Return an aggregate that estimates a table's broadcast size in bytes. Nested values are measured as strings."""
    variable_length_columns = (
        name
        for name, dtype in table.dtypes
        if dtype.startswith(("string", "binary", "struct", "array", "map"))
    )
    byte_lengths = [
        zeroifnull(octet_length(col(name).cast("string")))
        for name in variable_length_columns
    ]
    return coalesce(F.sum(sum(byte_lengths, lit(_BROADCAST_ROW_BYTES))), lit(0))


def get_max_broadcast_rows() -> int:
    """Return the maximum number of rows to broadcast for a table with a few numeric columns."""
    return MAX_BROADCAST_BYTES // _BROADCAST_ROW_BYTES


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    key: str | Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
    table_bytes: int | None = None,
) -> DataFrame:
    """Join a lookup table with few rows per key onto rows that may have hot keys.

    The table's size is estimated with :func:`broadcast_bytes` unless ``table_bytes`` is given. A small table is
    broadcast to avoid shuffling the rows; a larger one uses a salted join. Neither strategy depends on the
    session configuration.
    """
    if table_bytes is None:
        table_bytes = table.agg(broadcast_bytes(table)).first()[0]
    if table_bytes <= MAX_BROADCAST_BYTES:
        return rows.join(broadcast(table), _as_list(key), how)
    return salted_join(rows, table, key, spread_by, how=how)
