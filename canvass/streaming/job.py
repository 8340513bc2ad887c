"""Base classes for streaming jobs, with a checkpoint in the output folder and two trigger modes."""

import math
from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from canvass.plans.scrape import Scrape
from canvass.session import default_settings, overriding
from canvass.sources import files
from canvass.sources.inputs import stream_input
from canvass.sources.tables import conform_to_schema, to_ddl, replace_table
from canvass.sources.upserts import BatchedTable

# Use RocksDB because the state holds every page or fetch id seen so far and would outgrow the heap.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

INPUT_BYTES_PER_STATE_PARTITION = 4 * 1024**3

SEEDED_MARKER = "_SEEDED"

_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_AQE_ENABLED_SETTING = "spark.sql.adaptive.enabled"


class StreamJob(ABC):
    """Streams the input table ``source`` of a scrape and writes its tables to ``output``.

    When restarted with the same output, a job resumes from its checkpoint and Spark replays the in-flight batch.
    Writes are keyed by batch id and the state is restored from the previous batch, so no data is lost or
    duplicated. There are no watermarks, so arbitrarily late rows still update the result.
    """

    source: str
    # Additional input tables used to seed the state before the first batch.
    seeded_from: tuple[str, ...] = ()

    def __init__(self, scrape: Scrape, output: str):
        self.spark = scrape.spark
        self.scrape = scrape
        self.profile = scrape.profile
        self.output = output
        self.checkpoint = f"{output}/_checkpoints/{type(self).__name__}"

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the job's current output."""

    def start(
        self,
        every: str | None = None,
        files_per_batch: int | None = None,
        expected_bytes: int = 0,
    ) -> StreamingQuery:
        """Start the query with trigger interval ``every`` (e.g. ``"1 minute"``), or with ``availableNow`` if unset.

        The number of state partitions is fixed permanently on the first start. It is based on the current input
        size or ``expected_bytes``, whichever is larger.
        """
        if self.source == "fetched_pages":
            self.profile.require_site()
        writer = self._writer(
            stream_input(self.spark, self.scrape.folder, self.source, files_per_batch)
        )
        writer = (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        )
        with default_settings(self.spark, ROCKSDB_STATE_SETTINGS), overriding(
            self.spark, self._state_partitions(expected_bytes)
        ):
            return writer.option("checkpointLocation", self.checkpoint).start()

    def catch_up(self, files_per_batch: int | None = None) -> DataFrame:
        """Process all new input since the last run and return the result."""
        self.start(files_per_batch=files_per_batch).awaitTermination()
        return self.read()

    @abstractmethod
    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Build the stream writer for the job's sink."""

    def _state_partitions(self, expected_bytes: int) -> dict[str, str]:
        """Return the shuffle partition override the state needs, or an empty dict if the session has enough."""
        n_bytes = sum(
            files.size(self.spark, self.scrape.path(name))
            for name in (self.source, *self.seeded_from)
        )
        n_partitions = math.ceil(
            max(n_bytes, expected_bytes) / INPUT_BYTES_PER_STATE_PARTITION
        )
        return (
            {_SHUFFLE_PARTITIONS_SETTING: str(n_partitions)}
            if n_partitions > int(self.spark.conf.get(_SHUFFLE_PARTITIONS_SETTING))
            else {}
        )


class TableJob(StreamJob):
    """A job that applies each micro-batch incrementally to a target table without reading that table.

    Args:
        table: the table written last in each batch.
    """

    output_mode: str

    def __init__(self, scrape: Scrape, output: str, table: BatchedTable):
        super().__init__(scrape, output)
        self.table = table
        # A new checkpoint restarts batch ids at 0, so new batches would be mistaken for replays.
        if table.has_batch(0) and not files.is_file(
            self.spark, f"{self.checkpoint}/metadata"
        ):
            raise ValueError(
                f"{table.folder} has lost its checkpoint; start again with a new output folder"
            )

    def read(self) -> DataFrame:
        return self.table.read()

    @abstractmethod
    def _changes(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's stateful transformations to the input stream."""

    @abstractmethod
    def _store(self, changes: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of changes, evaluating it exactly once."""

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return (
            self._changes(stream_df)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._store_once)
        )

    def _store_once(self, changes: DataFrame, batch_id: int) -> None:
        if self.table.has_batch(batch_id):
            # Spark only commits state when the batch is evaluated, so a replayed batch still needs a no-op write.
            changes.write.format("noop").mode("append").save()
        else:
            # Spark disables AQE for the stateful plan. Restore the setting, since the rest is an ordinary batch job.
            with overriding(
                changes.sparkSession,
                {_AQE_ENABLED_SETTING: self.spark.conf.get(_AQE_ENABLED_SETTING)},
            ):
                self._store(changes, batch_id)

    def _seeds(
        self, name: str, schema: dict[str, str], build_df: Callable[[], DataFrame]
    ) -> DataFrame:
        """Return a stream that emits a whole seed table in its first batch. The table is built on the first start."""
        path = f"{self.output}/{name}"
        if not files.is_file(self.spark, f"{path}/{SEEDED_MARKER}"):
            replace_table(conform_to_schema(build_df(), schema), path)
            files.write_json(self.spark, f"{path}/{SEEDED_MARKER}", {})
        return self.spark.readStream.schema(to_ddl(schema)).parquet(path)
