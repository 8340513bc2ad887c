"""Merge-on-read Parquet tables that accept batches of changes without reading or rewriting existing data."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from canvass.operators import joins
from canvass.operators.key_sets import KeySet
from canvass.sources import files
from canvass.sources.tables import conform_to_schema, to_ddl, read_paths, write_table

COMMITS_FOLDER = "_commits"
# Batch number of a table's initial load.
INITIAL_BATCH = -1

# ``_claim`` flags one row per key in a batch as superseding that key's earlier rows; ``_live`` flags data rows.
METADATA_COLUMNS = {"_batch": "bigint", "_claim": "boolean", "_live": "boolean"}


@dataclass(frozen=True)
class BatchedTable(ABC):
    """A single-writer table stored as one folder per batch and merged on read.

    A batch is committed once its commit file exists in ``_commits``, so interrupted writes are invisible and retries
    are idempotent. This class never deletes data.

    Attributes:
        columns: names and types of the table's columns.
        key: the key columns used to merge changes.
        compact_after: the folder count above which newer folders are compacted into one. Compaction starts at the
            first folder no larger than all later ones combined, so small batches never rewrite a large table.
    """

    spark: SparkSession
    folder: str
    columns: dict[str, str]
    key: Sequence[str]
    compact_after: int = field(default=32, kw_only=True)

    def has_batch(self, batch_no: int) -> bool:
        """Return whether the batch is committed."""
        return files.is_file(self.spark, self._note_path(batch_no))

    def is_initialized(self) -> bool:
        """Return whether the initial load is committed."""
        return self.has_batch(INITIAL_BATCH)

    def next_batch_no(self) -> int:
        """Return the batch number following the last committed batch."""
        return files.max_numbered_entry(self.spark, f"{self.folder}/{COMMITS_FOLDER}")

    def note(self, batch_no: int) -> dict:
        """Return a batch's commit metadata, or an empty dict if it isn't committed."""
        return files.read_json(self.spark, self._note_path(batch_no))

    @abstractmethod
    def _fold(self, parts: Sequence[str]) -> DataFrame:
        """Compact consecutive folders into the rows of a single equivalent folder."""

    def _note_path(self, batch_no: int) -> str:
        return f"{self.folder}/{COMMITS_FOLDER}/{batch_no + 1:010d}"

    def _sizes(self, before: int | None) -> dict[str, int]:
        """Return bytes per folder, oldest first, for the current snapshot or the one before the given batch."""
        return self.note((self.next_batch_no() if before is None else before) - 1).get(
            "parts", {}
        )

    def _scan(self, parts: Sequence[str], columns: dict[str, str]) -> DataFrame:
        return read_paths(
            self.spark, [f"{self.folder}/{part}" for part in parts], to_ddl(columns)
        )

    def _write(self, part: str, rows: DataFrame) -> dict[str, int]:
        write_table(rows, f"{self.folder}/{part}", dense=True)
        return {part: files.size(self.spark, f"{self.folder}/{part}")}

    def _commit(self, batch_no: int, rows: DataFrame, note: dict | None) -> None:
        if self.has_batch(batch_no):
            return
        part = "initial" if batch_no == INITIAL_BATCH else f"batch-{batch_no:010d}"
        sizes = self._sizes(before=batch_no) | self._write(part, rows)
        parts, n_bytes = list(sizes), list(sizes.values())
        compactable_indices = [
            i for i in range(len(parts) - 1) if n_bytes[i] <= sum(n_bytes[i + 1 :])
        ]
        if len(parts) > self.compact_after and compactable_indices:
            retained_parts = parts[: compactable_indices[0]]
            parts_to_compact = parts[compactable_indices[0] :]
            sizes = dict(zip(retained_parts, n_bytes)) | self._write(
                f"folded-{batch_no:010d}", self._fold(parts_to_compact)
            )
        files.write_json(
            self.spark, self._note_path(batch_no), {**(note or {}), "parts": sizes}
        )


@dataclass(frozen=True)
class RunningTotals(BatchedTable):
    """Running sums per key. Each batch stores only its deltas."""

    def add(self, batch_no: int, deltas: DataFrame, note: dict | None = None) -> None:
        """Commit a batch of deltas, with any number of rows per key. No-op if the batch is already committed."""
        self._commit(batch_no, self._add_up(deltas), note)

    def read(self) -> DataFrame:
        """Return one row per key, with the sums of the non-key columns."""
        return self._fold(list(self._sizes(None)))

    def _fold(self, parts: Sequence[str]) -> DataFrame:
        return self._add_up(self._scan(parts, self.columns))

    def _add_up(self, deltas: DataFrame) -> DataFrame:
        sums = (
            F.sum(column).alias(column)
            for column in self.columns
            if column not in self.key
        )
        return conform_to_schema(deltas.groupBy(*self.key).agg(*sums), self.columns)


@dataclass(frozen=True)
class UpsertTable(BatchedTable):
    """A table in which each batch replaces all rows for a set of keys. A key may have any number of rows.

    Attributes:
        version: names and types of the columns that order a key's versions. They are retained as a tombstone
            when a key has no rows left, so that a late-arriving older version cannot restore it.
    """

    version: dict[str, str] = field(default_factory=dict)

    def initialize(self, rows: DataFrame) -> None:
        """Commit the initial load. Any version of a key is treated as newer than these rows."""
        self._commit(
            INITIAL_BATCH,
            self._stamp(rows, INITIAL_BATCH, claim=False, live=True),
            None,
        )

    def newer(self, updates: DataFrame, batch_no: int) -> DataFrame:
        """Filter ``updates`` (one row per key) to those newer than the version stored before the batch.

        This scans the version of every key ever replaced. Streaming jobs track versions in the state store instead.
        """
        if batch_no == 0:
            return updates
        versions = self._last_claims(list(self._sizes(batch_no)))
        stored_versions = versions.select(
            *self.key, struct(*self.version).alias("_stored")
        )
        is_newer = col("_stored").isNull() | (struct(*self.version) > col("_stored"))
        return (
            updates.join(stored_versions, list(self.key), "left")
            .filter(is_newer)
            .drop("_stored")
        )

    def upsert(
        self,
        batch_no: int,
        rows: DataFrame,
        replaced: DataFrame | None = None,
        note: dict | None = None,
    ) -> None:
        """Commit a batch of upserts. No-op if the batch is already committed.

        Args:
            rows: the new rows.
            replaced: one row per key whose existing rows are superseded, with its version. May be omitted
                if ``rows`` has exactly one row for each such key.
            note: metadata committed atomically with the batch.
        """
        batch_rows = self._stamp(rows, batch_no, claim=replaced is None, live=True)
        if replaced is not None:
            replaced_keys = replaced.select(*self.key, *self.version)
            batch_rows = batch_rows.union(
                self._stamp(replaced_keys, batch_no, claim=True, live=False)
            )
        self._commit(batch_no, batch_rows, note)

    def read(self, before: int | None = None) -> DataFrame:
        """Return the current snapshot, or the snapshot before the given batch."""
        parts = list(self._sizes(before))
        replaced_keys = (
            self._scan(parts[1:], self._stored_columns)
            .filter("_claim")
            .select(*self.key)
        )
        if (
            len(parts) < 2
            or replaced_keys.agg(joins.broadcast_bytes(replaced_keys)).first()[0]
            <= joins.MAX_BROADCAST_BYTES
        ):
            return self._standing(parts).select(*self.columns)
        # Too many replaced keys to broadcast: a join would shuffle the oldest folder, which holds most of the rows.
        base_rows, delta_rows = (
            self._standing(subset).select(*self.columns)
            for subset in (parts[:1], parts[1:])
        )
        return KeySet.of(replaced_keys).omit(base_rows, *self.key).union(delta_rows)

    @property
    def _stored_columns(self) -> dict[str, str]:
        return {**self.columns, **self.version, **METADATA_COLUMNS}

    def _fold(self, parts: Sequence[str]) -> DataFrame:
        rows = self._stamp(self._standing(parts), "_batch", claim=False, live=True)
        return rows.union(
            self._stamp(self._last_claims(parts), "_batch", claim=True, live=False)
        )

    def _last_claims(self, parts: Sequence[str]) -> DataFrame:
        """Return each replaced key with the latest ``_batch`` that replaced it and the corresponding version."""
        replaced_keys = self._scan(parts, self._stored_columns).filter("_claim")
        latest = F.max(struct("_batch", *self.version)).alias("last")
        return replaced_keys.groupBy(*self.key).agg(latest).select(*self.key, "last.*")

    def _standing(self, parts: Sequence[str]) -> DataFrame:
        """Return the data rows in ``parts`` that are not superseded by a later folder in ``parts``."""
        data_rows = self._scan(parts, self._stored_columns).filter("_live")
        if len(parts) < 2:
            return data_rows
        replaced_keys = self._scan(parts[1:], self._stored_columns).filter("_claim")
        latest_batches = replaced_keys.groupBy(*self.key).agg(
            F.max("_batch").alias("_last")
        )
        return joins.lookup_join(
            data_rows, latest_batches, self.key, list(self.columns), "left"
        ).filter("nvl(_batch = _last, true)")

    def _stamp(
        self, rows: DataFrame, batch_no: int | str, claim: bool, live: bool
    ) -> DataFrame:
        """Add the metadata columns and cast to the storage schema, filling missing columns with nulls."""
        expressions = {column: column for column in rows.columns} | {
            "_batch": batch_no,
            "_claim": claim,
            "_live": live,
        }
        columns = self._stored_columns.items()
        return rows.selectExpr(
            *(
                f"CAST({expressions.get(name, 'NULL')} AS {dtype}) AS {name}"
                for name, dtype in columns
            )
        )
