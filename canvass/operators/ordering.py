"""Rank, number and select ordered rows without sorting an entire group in a single task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    count,
    first,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    percentile_approx,
    raise_error,
    shiftright,
    split,
    struct,
    substring,
    when,
    xxhash64,
)

from canvass.operators.joins import join_group_stats
from canvass.sources.tables import materialize

# ``monotonically_increasing_id`` stores the row index within a partition in its low 33 bits.
_ROW_BITS = 33

MEDIAN_SKETCH_ACCURACY = 50_000
MEDIAN_MARGIN = 10 / MEDIAN_SKETCH_ACCURACY


def latest(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Return the latest row of each group. With partial aggregation, each task shuffles only one row per group."""
    value_columns = [column for column in df.columns if column not in keys]
    latest_row = max_by(struct(*value_columns), struct(*order_by)).alias("_last")
    return df.groupBy(*keys).agg(latest_row).select(*keys, "_last.*")


def top_k_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    with_ties: bool = False,
) -> DataFrame:
    """Return the top ``k`` rows of each group, with their 1-based rank in ``standing``.

    Spark also applies the rank limit before the shuffle, so large groups are truncated on the map side.
    """
    rank = F.rank() if with_ties else F.row_number()
    ranked_df = df.withColumn(
        "standing", rank.over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked_df.filter(col("standing") <= k)


def range_partition_rows(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition and sort the rows, adding the partition id (``slice_no``) and 0-based index (``slice_row``).

    Spark samples the data to choose balanced range boundaries, so they can differ between evaluations.
    Materializing the result keeps them stable for all downstream uses and retries.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    materialized_df = materialize(
        sorted_df.withColumn("_id", monotonically_increasing_id()), dense=True
    )
    position_columns = {
        "slice_no": shiftright("_id", _ROW_BITS).cast("int"),
        "slice_row": col("_id") % 2**_ROW_BITS,
    }
    return materialized_df.withColumns(position_columns).drop("_id")


def with_row_number(
    df: DataFrame, order_by: Sequence[str], start: int = 0
) -> DataFrame:
    """Add a consecutive row ``number`` in the given order. Only per-partition counts are collected to the driver."""
    partitioned_df = range_partition_rows(df, order_by)
    row_counts = dict(partitioned_df.groupBy("slice_no").count().collect())
    offsets = accumulate(
        (
            row_counts.get(partition_id, 0)
            for partition_id in range(max(row_counts, default=0))
        ),
        initial=start,
    )
    offsets_array = split(lit(",".join(map(str, offsets))), ",").cast("array<bigint>")
    row_number = offsets_array[col("slice_no")] + col("slice_row")
    return partitioned_df.withColumn("number", row_number).drop("slice_no", "slice_row")


def collapse_runs(
    df: DataFrame, key: str, order_by: Sequence[str], state_col: str
) -> DataFrame:
    """Collapse each key's consecutive rows with the same non-null ``state_col`` into one row per run.

    Runs are detected within each range partition, then merged across partitions using one summary row per
    key and partition, so a key's full history never has to fit in a single task.

    Returns:
        ``key``, a 1-based ``run_no``, ``state_col``, ``n_rows``, and the value of the first ``order_by`` column
        at the start of this run (``starts``) and of the next run (``ends``, null for the last run).
    """
    segment_keys = [key, "slice_no"]
    segment_window = Window.partitionBy(*segment_keys).orderBy("slice_row")
    runs = (
        range_partition_rows(df, [key, *order_by])
        .withColumn(
            "is_start", ~col(state_col).eqNullSafe(lag(state_col).over(segment_window))
        )
        .withColumn(
            "piece_end", F.max("slice_row").over(Window.partitionBy(*segment_keys)) + 1
        )
        .filter("is_start")
        .select(
            *segment_keys,
            state_col,
            F.row_number().over(segment_window).alias("run_in_piece"),
            (
                coalesce(lead("slice_row").over(segment_window), "piece_end")
                - col("slice_row")
            ).alias("n_rows"),
            col(order_by[0]).alias("starts"),
            lead(order_by[0]).over(segment_window).alias("ends"),
        )
    )

    key_window = Window.partitionBy(key).orderBy("slice_no")
    continues_previous_run = col("first_state").eqNullSafe(
        lag("last_state").over(key_window)
    )
    segment_summaries = (
        runs.groupBy(*segment_keys)
        .agg(
            count("*").alias("n_runs"),
            F.min("starts").alias("starts"),
            min_by(state_col, "run_in_piece").alias("first_state"),
            max_by(state_col, "run_in_piece").alias("last_state"),
        )
        .withColumn("new_runs", col("n_runs") - continues_previous_run.cast("int"))
        .select(
            *segment_keys,
            (F.sum("new_runs").over(key_window) - col("n_runs")).alias("runs_before"),
            lead("starts").over(key_window).alias("next_piece_starts"),
        )
    )
    return (
        runs.join(segment_summaries, segment_keys)
        .groupBy(key, (col("runs_before") + col("run_in_piece")).alias("run_no"))
        .agg(
            first(state_col).alias(state_col),
            F.sum("n_rows").alias("n_rows"),
            F.min("starts").alias("starts"),
            max_by(coalesce("ends", "next_piece_starts"), "slice_no").alias("ends"),
        )
    )


def exact_median(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute each group's exact ``median`` of finite values, averaging the middle two for an even count.

    Spark's built-in ``median`` holds an entire group in memory. Instead, a quantile sketch first bounds the
    median with a margin of ten times the sketch's error. Values outside the bounds are only counted, so a
    task sorts about 0.04% of a group.
    """
    salt = xxhash64(*df.columns).alias("ticket")
    df = df.select(*keys, col(value_col).cast("double").alias("value"), salt).dropna(
        subset="value"
    )
    bounds = percentile_approx(
        "value", [0.5 - MEDIAN_MARGIN, 0.5 + MEDIAN_MARGIN], MEDIAN_SKETCH_ACCURACY
    )
    bucketed_value = (
        when(col("value") < col("bracket")[0], float("-inf"))
        .when(col("value") > col("bracket")[1], float("inf"))
        .otherwise(col("value"))
    )
    # The sketch depends on merge order, so materialize it to give retried tasks the same bounds.
    bounds_df = materialize(df.groupBy(*keys).agg(bounds.alias("bracket")))
    group_window = Window.partitionBy(*keys)
    median = avg("value")
    validated_median = when(F.abs(median) < float("inf"), median).otherwise(
        raise_error("median outside its bracket")
    )
    return (
        join_group_stats(df, bounds_df, keys, spread_by=["ticket"])
        .groupBy(*keys, bucketed_value.alias("value"))
        .count()
        .withColumn("up_to", F.sum("count").over(group_window.orderBy("value")))
        .withColumn("half", F.sum("count").over(group_window) / 2)
        .filter(col("half").between(col("up_to") - col("count"), col("up_to")))
        .groupBy(*keys)
        .agg(validated_median.alias("median"))
    )


def sample_groups_by_hash(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], one_in: int
) -> DataFrame:
    """Return the first ``1 / one_in`` of each group, rounded up, with a 1-based ``draw_no`` and ``group_size``.

    The first ``order_by`` column must be a hexadecimal hash. Its prefix splits each group into 4,096 uniform
    buckets. All buckets are counted, but only those that overlap the sample are sorted.
    """
    bucketed_df = df.withColumn("range", substring(order_by[0], 1, 3))
    group_window = Window.partitionBy(*keys)
    sample_size = ceil(col("group_size") / one_in)
    sampled_buckets = (
        bucketed_df.groupBy(*keys, "range")
        .count()
        .withColumn(
            "rows_before",
            F.sum("count").over(group_window.orderBy("range")) - col("count"),
        )
        .withColumn("group_size", F.sum("count").over(group_window))
        .filter(col("rows_before") < sample_size)
    )
    rank_in_bucket = F.row_number().over(
        Window.partitionBy(*keys, "range").orderBy(*order_by)
    )
    return (
        bucketed_df.join(sampled_buckets, [*keys, "range"])
        .withColumn("draw_no", col("rows_before") + rank_in_bucket)
        .filter(col("draw_no") <= sample_size)
        .select(*df.columns, "draw_no", "group_size")
    )
