"""Reshape tables between long and wide formats."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    count_if,
    expr,
    greatest,
    inline,
    lit,
    struct,
)

from canvass.functions import sql


def _quoted_col(name: str) -> Column:
    return col(sql.quote_identifier(name))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def pivot_mean(
    df: DataFrame,
    keys: Sequence[str],
    pivot_col: str,
    value_col: str,
    columns: Mapping[str, str],
) -> DataFrame:
    """Pivot to one row per key, averaging ``value_col``. ``columns`` maps output columns to ``pivot_col`` values.

    Specifying the columns up front requires only one shuffle and keeps the schema independent of the data.
    """
    means = (
        expr(
            f"avg({value_col}) FILTER (WHERE {pivot_col} = {sql.literal(pivot_value)}) AS {sql.quote_identifier(column)}"
        )
        for column, pivot_value in columns.items()
    )
    return df.groupBy(*keys).agg(*means)


def build_indicator_columns(
    tokens: Column, columns: Mapping[str, str]
) -> dict[str, Column]:
    """Build a flag per entry of ``columns`` for whether the array contains its token; false for a null array."""
    return {
        column: coalesce(array_contains(tokens, token), lit(False))
        for column, token in columns.items()
    }


def unpivot_non_null(
    df: DataFrame, keys: Sequence[str], name_col: str, value_col: str
) -> DataFrame:
    """Unpivot the non-key columns, which must all have the same type, into one row per non-null value."""
    entries = [
        struct(lit(column).alias(name_col), _quoted_col(column).alias(value_col))
        for column in df.columns
        if column not in keys
    ]
    return df.select(*keys, inline(array(*entries))).dropna(subset=value_col)


def row_max(values: Sequence[Column]) -> Column:
    """Return the greatest non-null value across any number of columns, or null if there is none."""
    return greatest(*values, lit(None), lit(None))


def row_any(flags: Iterable[Column]) -> Column:
    """Return whether any of the flags is true. The result is never null."""
    return coalesce(reduce(or_, flags, lit(False)), lit(False))


def drop_columns_with_nulls(df: DataFrame) -> DataFrame:
    """Drop every column that contains a null, using one scan that collects a single row of null counts."""
    null_counts = df.agg(
        *(count_if(_quoted_col(column).isNull()) for column in df.columns)
    ).first()
    return df.select(
        *(
            _quoted_col(column)
            for column, count in zip(df.columns, null_counts)
            if not count
        )
    )


def split_by_column_presence(df: DataFrame, column: str) -> dict[bool, DataFrame]:
    """Split a wide table by whether ``column`` is non-null, keeping only the null-free columns in each split.

    The non-null split comes first, and empty splits are omitted. A single scan computes the null counts
    for both.
    """
    is_present = _quoted_col(column).isNotNull()
    null_counts_df = df.groupBy(is_present).agg(
        *(count_if(_quoted_col(name).isNull()) for name in df.columns)
    )
    return {
        present: df.filter(is_present == present).select(
            *(
                _quoted_col(name)
                for name, count in zip(df.columns, null_counts)
                if not count
            )
        )
        for present, *null_counts in sorted(null_counts_df.collect(), reverse=True)
    }
