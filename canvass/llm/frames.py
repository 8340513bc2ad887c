"""Materialize intermediate DataFrames so that large results use disk space only while they are needed."""

import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, monotonically_increasing_id

from canvass.session import default_settings
from canvass.sources.files import create_scratch_folder, temporary_folder
from canvass.sources.tables import read_table

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Stride between the buckets of a task's consecutive rows. It is prime so that the rows cycle through all buckets.
_ROUND_ROBIN_STEP = 1_000_003

_staging_cleanup_stack: ContextVar[ExitStack] = ContextVar("stages_to_free")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def freeing_stages() -> Iterator[None]:
    """On exit, delete the tables that the current thread staged inside the ``with`` block."""
    with ExitStack() as cleanup_stack:
        cleanup_stack.callback(
            _staging_cleanup_stack.reset, _staging_cleanup_stack.set(cleanup_stack)
        )
        yield


def _create_staging_folder(spark: SparkSession) -> str:
    cleanup_stack = _staging_cleanup_stack.get(None)
    return (
        cleanup_stack.enter_context(temporary_folder(spark))
        if cleanup_stack
        else create_scratch_folder(spark)
    )


def _store(rows: DataFrame, folder: str) -> DataFrame:
    with default_settings(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        rows.write.parquet(folder, mode="append", compression="zstd")
    return read_table(rows.sparkSession, folder, rows.schema)


def stage(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame as compressed Parquet in the shared folder and return a DataFrame that reads it.

    The table survives executor loss. Upstream shuffle files are never read again, so Spark deletes them immediately.
    """
    return _store(rows, _create_staging_folder(rows.sparkSession))


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`stage`, but the table is deleted when the ``with`` block exits."""
    with temporary_folder(rows.sparkSession) as folder:
        yield _store(rows, folder)


def stage_in_buckets(rows: DataFrame, *keys: str) -> DataFrame:
    """Like :func:`stage`, but bucketed, so that a later join on ``keys`` shuffles only the other side."""
    spark = rows.sparkSession
    table_name = f"canvass_{uuid.uuid4().hex}"
    with default_settings(spark, _SHUFFLE_CLEANUP_CONF):
        writer = rows.write.bucketBy(get_shuffle_partitions(spark), *keys)
        writer.saveAsTable(
            table_name,
            "parquet",
            path=_create_staging_folder(spark),
            compression="zstd",
        )
    # The DataFrame retains the file location and bucketing metadata, so the catalog entry can be dropped.
    bucketed_df = spark.table(table_name)
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed_df


def with_round_robin_key(rows: DataFrame, key_column: str) -> DataFrame:
    """Add a unique key that distributes a few large rows round-robin across the buckets of :func:`stage_in_buckets`.

    Arbitrary keys would leave some buckets empty and put several rows in others. Instead, each row gets its own range
    of candidate keys and uses the first that hashes to its target bucket. The result must be materialized.
    """
    n_buckets = get_shuffle_partitions(rows.sparkSession)
    partition_id = "shiftright(_number, 33)"
    row_index = f"_number % {2**33}"
    first_key = f"shiftleft({partition_id}, 42) + shiftleft({row_index}, 22)"
    bucket = f"({partition_id} + {_ROUND_ROBIN_STEP} * ({row_index})) % {n_buckets}"
    candidates = (
        f"sequence({first_key}, {first_key} + {min(20 * n_buckets, 2**22 - 1)})"
    )
    key_expr = f"nvl(get(filter({candidates}, number -> pmod(hash(number), {n_buckets}) = {bucket}), 0), {first_key})"
    return (
        rows.withColumn("_number", monotonically_increasing_id())
        .withColumn(key_column, expr(key_expr))
        .drop("_number")
    )
