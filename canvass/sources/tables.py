"""Helpers for reading and writing Parquet tables (one folder each) and materializing DataFrames for reuse."""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, isnull, lit, xxhash64
from pyspark.sql.types import StructType

from canvass.sources import files
from canvass.sources.files import ScratchFolder, create_scratch_folder, temporary_folder

# A cell takes about 6 bytes on disk but about 200 bytes in memory during a sort.
SORTED_SPLIT_BYTES = 8 * 1024**2
_MIN_PARTITIONS_SETTING = "spark.sql.files.minPartitionNum"


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format column names and types as a DDL schema string."""
    return ", ".join(f"{column} {dtype}" for column, dtype in columns.items())


def conform_to_schema(rows: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Select exactly the given columns, in order, and cast them to the given types."""
    return rows.selectExpr(
        *(f"CAST({column} AS {dtype}) AS {column}" for column, dtype in columns.items())
    )


def read_table(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a table with an explicit schema to skip schema inference."""
    return spark.read.schema(schema).parquet(path)


def read_paths(
    spark: SparkSession, paths: Sequence[str], schema: StructType | str
) -> DataFrame:
    """Read a table from a list of folders and files, or return an empty DataFrame if the list is empty."""
    return (
        spark.read.schema(schema).parquet(*paths)
        if paths
        else spark.createDataFrame([], schema).limit(0)
    )


def read_in_small_splits(
    spark: SparkSession, path: str, read: Callable[[SparkSession, str], DataFrame]
) -> DataFrame:
    """Read a highly compressed table in splits small enough for each task to sort in memory.

    Spark splits files using the settings of the session that opened them. A large table is therefore opened in a
    separate session, so the caller's settings and all other scans are unaffected.
    """
    n_splits = math.ceil(
        sum(files.size(spark, match) for match in files.find(spark, path))
        / SORTED_SPLIT_BYTES
    )
    if n_splits <= int(
        spark.conf.get(_MIN_PARTITIONS_SETTING, None)
        or spark.sparkContext.defaultParallelism
    ):
        return read(spark, path)
    scan_session = spark.newSession()
    for name, value in [
        *(spark.conf.getAll.items() - scan_session.conf.getAll.items()),
        (_MIN_PARTITIONS_SETTING, n_splits),
    ]:
        scan_session.conf.set(name, value)
    rows = read(scan_session, path)
    # A union runs in the session of its first DataFrame, so start with an empty one from the caller's session.
    null_columns = (
        lit(None).cast(column.dataType).alias(column.name) for column in rows.schema
    )
    return single_row_df(spark, *null_columns).limit(0).union(rows)


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = (), dense: bool = False
) -> None:
    """Overwrite the table with ``rows``.

    Args:
        dense: use zstd compression and row groups that allow small splits. Intended for tables with many short rows.
    """
    options = (
        {"compression": "zstd", "parquet.block.size": SORTED_SPLIT_BYTES}
        if dense
        else {}
    )
    rows.write.options(**options).parquet(
        path, mode="overwrite", partitionBy=list(partition_by) or None
    )


def replace_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = (), dense: bool = False
) -> DataFrame:
    """Overwrite a table using :func:`write_table` and read it back."""
    write_table(rows, path, partition_by, dense)
    return read_table(rows.sparkSession, path, rows.schema)


def overwrite_in_batches(batches: Sequence[DataFrame], path: str) -> DataFrame:
    """Overwrite the table with the first batch, append the remaining batches, and read it back."""
    for index, batch in enumerate(batches):
        batch.write.mode("append" if index else "overwrite").parquet(path)
    return read_table(batches[0].sparkSession, path, batches[0].schema)


def materialize(
    rows: DataFrame, partition_by: Sequence[str] = (), dense: bool = False
) -> DataFrame:
    """Write a DataFrame to a scratch table in the shared folder and read it back, so it is computed only once.

    Unlike a cache, the table survives executor loss, truncates the lineage and gives the optimizer
    accurate size statistics.
    """
    return replace_table(
        rows, create_scratch_folder(rows.sparkSession), partition_by, dense
    )


@contextmanager
def temporary(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize a DataFrame for a ``with`` block. Useful in micro-batches, which must not leave files behind."""
    with temporary_folder(rows.sparkSession) as folder:
        yield replace_table(rows, folder)


class IterationState:
    """State of an iterative algorithm. Each iteration is materialized before the previous one is deleted."""

    def __init__(self) -> None:
        self._folder: ScratchFolder | None = None

    def store(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` as the new state, invalidating DataFrames that read an earlier iteration."""
        folder = ScratchFolder(rows.sparkSession)
        materialized = replace_table(rows, folder.path)
        self.release()
        self._folder = folder
        return materialized

    def release(self) -> None:
        """Delete the materialized state."""
        if self._folder:
            self._folder.release()
        self._folder = None


def collect_bounded(rows: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small DataFrame to the driver, raising rather than truncating if it exceeds ``limit`` rows."""
    collected = rows.take(limit + 1)
    if len(collected) > limit:
        raise ValueError(f"expected at most {limit} {description}, but there are more")
    return collected


def content_digest(rows: DataFrame) -> tuple:
    """Return the row count and a checksum, both independent of row order and partitioning."""
    row_hash = xxhash64(*rows.columns, *map(isnull, rows.columns))
    return tuple(rows.agg(count("*"), F.sum(row_hash.cast("decimal(28, 0)"))).first())


def single_row_df(spark: SparkSession, *columns: Column) -> DataFrame:
    """Build a single-partition DataFrame from constant expressions, entirely in the JVM."""
    return spark.range(0, 1, numPartitions=1).select(*columns)


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``table_name`` and ``n_rows`` for each table, including empty tables."""
    spark = next(iter(tables.values())).sparkSession
    zeros = single_row_df(spark, explode(lit(list(tables))), lit(0))
    ones = (rows.select(lit(name), lit(1)) for name, rows in tables.items())
    combined = reduce(DataFrame.union, ones, zeros.toDF("table_name", "n_rows"))
    return combined.groupBy("table_name").agg(F.sum("n_rows").alias("n_rows"))
