"""Stateful streaming operators backed by Spark's keyed state store.

A micro-batch looks up only its own keys, so its cost doesn't depend on the total state size. Spark commits the
state with each batch, and a replayed batch sees the same state as the original attempt. Functions that run on
executors are nested so that they are serialized by value with their tasks.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    coalesce,
    col,
    concat,
    from_json,
    lit,
    lpad,
    max_by,
    nullif,
    struct,
    timestamp_micros,
    to_json,
    unix_micros,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

_SMALLEST, _GREATEST = -(2**63), 2**63 - 1
_HEX_DIGITS = 16


@dataclass(frozen=True)
class LatestVersionTracker:
    """Identifies the latest record so far for each ``key`` in a stream, ordered by the ``order`` columns.

    Only versions are stored in the state. Full records bypass it and are compared with its output in each batch.
    Both steps use built-in aggregates, so hot keys are partially aggregated in each task before the shuffle.
    """

    key: str
    order: Mapping[str, str]

    def track(self, updates: DataFrame, seeds: DataFrame | None = None) -> DataFrame:
        """Return an update-mode stream whose micro-batches should be passed to :meth:`accepted`.

        Args:
            seeds: a stream with one row of initial state per key, delivered entirely in the first batch.
        """
        records = updates.select(
            self.key, struct(*self.order).alias("_version"), struct("*").alias("_offer")
        )
        return self._known(updates, seeds).unionByName(
            records, allowMissingColumns=True
        )

    def accepted(self, batch_df: DataFrame) -> DataFrame:
        """Return each key's latest update, with its ``seed`` if seeded, unless an earlier batch had a newer one."""
        latest_record = max_by(
            "_offer", struct("_version", col("_offer").isNotNull())
        ).alias("_offer")
        seed_columns = ["seed"] if "seed" in batch_df.columns else []
        latest_df = batch_df.groupBy(self.key).agg(
            latest_record, *(F.max(column).alias(column) for column in seed_columns)
        )
        return latest_df.filter("_offer IS NOT NULL").select("_offer.*", *seed_columns)

    def _known(self, updates: DataFrame, seeds: DataFrame | None) -> DataFrame:
        """Return the latest ``_version`` so far and the ``seed`` for each key with an update in the batch."""
        versions, state_columns = updates.select(
            self.key, struct(*self.order).alias("_version")
        ), ["_version"]
        if seeds is not None:
            seed_rows = seeds.select(
                self.key, struct(*seeds.drop(self.key).columns).alias("seed")
            )
            versions, state_columns = versions.unionByName(
                seed_rows, allowMissingColumns=True
            ), ["_version", "seed"]
        state_df = versions.groupBy(self.key).agg(
            *(F.max(column).alias(column) for column in state_columns)
        )
        return state_df.filter("_version IS NOT NULL")


def _pre_aggregate(df: DataFrame, key: str, value: str, agg_func: str) -> DataFrame:
    """Take the ``min`` or ``max`` per key and Arrow batch, as custom stateful operators get no partial aggregation."""

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            aggregated = (
                pa.table(batch)
                .group_by(key, use_threads=False)
                .aggregate([(value, agg_func)])
            )
            yield from aggregated.rename_columns([key, value]).to_batches()

    pairs = df.select(key, value)
    return pairs.mapInArrow(aggregate_batches, pairs.schema)


def _to_sortable_hex(column: str, data_type: str) -> Column:
    """Encode an integer or timestamp as an order-preserving hex string, with nulls first."""
    number = (
        unix_micros(column) if data_type == "timestamp" else col(column).cast("bigint")
    )
    return lpad(
        F.hex(coalesce(number, lit(_SMALLEST)).bitwiseXOR(_SMALLEST)), _HEX_DIGITS, "0"
    )


@dataclass(frozen=True)
class LatestRecordTracker(LatestVersionTracker):
    """Also stores each key's full latest record, for jobs that must retract the previous record's contribution.

    ``order`` supports only integer and timestamp columns. Updates go through a Python UDF once per key and batch.
    Seeds stay in the built-in aggregate, so keys that are never updated incur no Python overhead.
    """

    def track(self, updates: DataFrame, seeds: DataFrame | None = None) -> DataFrame:
        state_df = self._known(updates, seeds).drop("_version")
        return state_df.unionByName(self._replace(updates), allowMissingColumns=True)

    def accepted(self, batch_df: DataFrame) -> DataFrame:
        """Return each changed key with its ``seed``, its ``newest`` record and the ``displaced`` record, if any."""
        agg_exprs = (
            any_value(column, ignoreNulls=True).alias(column)
            for column in batch_df.drop(self.key).columns
        )
        return batch_df.groupBy(self.key).agg(*agg_exprs).filter("newest IS NOT NULL")

    def _replace(self, updates: DataFrame) -> DataFrame:
        key = self.key
        prefix_len = _HEX_DIGITS * len(self.order)
        columns = pd.Index([key, "newest", "displaced"])

        def update_latest(
            group_key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState
        ) -> Iterator[pd.DataFrame]:
            (previous,) = state.getOption or ("",)
            latest = max(max(chunk["entry"].array) for chunk in chunks)
            if latest[:prefix_len] > previous[:prefix_len]:
                state.update((latest,))
                yield pd.DataFrame(
                    [(*group_key, latest[prefix_len:], previous[prefix_len:] or None)],
                    columns=columns,
                )

        # Each entry is a sortable version prefix followed by a JSON payload that is never parsed in Python.
        payload = updates.drop(key, *self.order)
        version_parts = (_to_sortable_hex(*column) for column in self.order.items())
        entries = updates.withColumn(
            "entry", concat(*version_parts, to_json(struct(*payload.columns)))
        )
        changes = (
            _pre_aggregate(entries, key, "entry", "max")
            .groupBy(key)
            .applyInPandasWithState(
                update_latest,
                f"{key} {dict(updates.dtypes)[key]}, newest string, displaced string",
                "newest string",
                "append",
                GroupStateTimeout.NoTimeout,
            )
        )
        return changes.withColumns(
            {
                column: from_json(column, payload.schema)
                for column in ("newest", "displaced")
            }
        )


def track_group_completion(members: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Return an append-mode stream with one row per group for each batch that changes the group's progress.

    A stream-stream join buffers both sides, so a membership and its arrival can come in either order. A group's state
    holds the earliest arrival time of every member, so a group should be about the size of one input row.

    Args:
        members: a stream with two string columns: a group and one of its expected members.
        arrivals: a stream of members, expected or not, and their arrival timestamps.

    Returns:
        ``group``, ``n_expected``, ``n_arrived`` and ``completed_at``, which is null until the counts are equal.
    """

    def update_progress(
        group_key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        previous = dict(zip(*state.get)) if state.exists else {}
        first_arrivals = dict(previous)
        for chunk in chunks:
            for member, micros in zip(chunk["member"], chunk["micros"]):
                first_arrivals[member] = min(micros, first_arrivals.get(member, micros))
        if first_arrivals != previous:
            times = list(first_arrivals.values())
            state.update((list(first_arrivals), times))
            progress_row = (
                *group_key,
                len(times),
                len(times) - times.count(_GREATEST),
                max(times),
            )
            yield pd.DataFrame(
                [progress_row],
                columns=["group", "n_expected", "n_arrived", "completed_at"],
            )

    expected = members.toDF("group", "member")
    arrival_times = (
        arrivals.toDF("member", "at").dropna().withColumn("micros", unix_micros("at"))
    )
    matched = expected.dropDuplicates().join(
        _pre_aggregate(arrival_times, "member", "micros", "min"), "member"
    )
    counts = (
        expected.withColumn("micros", lit(_GREATEST))
        .unionByName(matched)
        .groupBy("group")
        .applyInPandasWithState(
            update_progress,
            "group string, n_expected bigint, n_arrived bigint, completed_at bigint",
            "members array<string>, micros array<bigint>",
            "append",
            GroupStateTimeout.NoTimeout,
        )
    )
    return counts.withColumn(
        "completed_at", timestamp_micros(nullif("completed_at", lit(_GREATEST)))
    )
