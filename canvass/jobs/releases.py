"""Versioned storage for a model: its releases and their editions.

A *release* is one load of one set of inputs, which may span several runs. ``releases/<n>`` holds one folder per
table, which is complete once it has a completion marker. Readers follow the latest pointer file in ``_published``.

An *edition* is a snapshot of a release after some amendments, such as an added polling day. Its manifest in the
release's ``_editions`` lists the folders that make up each table, and readers follow the latest manifest.

In both cases, writing one small file commits all tables atomically. A failed job leaves the last good state in
place, and rolling back moves no data.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from canvass.functions import sql
from canvass.functions.names import canonical_org_name
from canvass.plans.model import (
    SNAPSHOT_SCHEMAS,
    TABLE_SPECS,
    STORED_SCHEMAS,
    VOTE_SOURCES_TABLE,
)
from canvass.profiles import Rulebook, Vocabulary
from canvass.sources import files
from canvass.sources.tables import to_ddl, read_paths, replace_table

START_MARKER = "_STARTED"
COMPLETION_MARKER = "_COMPLETE"
PUBLICATIONS_DIR = "_published"
EDITIONS_DIR = "_editions"

# Spark applies filters on this column during file listing, so excluded files are never opened.
FILE_NAME_COLUMN = "_metadata.file_name"


class IncompleteModelError(ValueError):
    """Raised when a folder has no published release, or a release lacks model tables or the requested edition."""


@dataclass(frozen=True)
class Release:
    """A release in a model's ``folder``, identified by its 1-based ``number``."""

    spark: SparkSession
    folder: str
    number: int

    @classmethod
    def latest(cls, spark: SparkSession, folder: str) -> "Release | None":
        """Return the most recently started release, complete or not."""
        number = files.max_numbered_entry(spark, f"{folder}/releases")
        return cls(spark, folder, number) if number else None

    @classmethod
    def published(cls, spark: SparkSession, folder: str) -> "Release | None":
        """Return the most recently published release, if any."""
        publications_dir = f"{folder}/{PUBLICATIONS_DIR}"
        pointer = files.read_json(
            spark,
            f"{publications_dir}/{files.max_numbered_entry(spark, publications_dir):06d}",
        )
        return cls(spark, folder, pointer["release"]) if pointer else None

    @classmethod
    def current(cls, spark: SparkSession, folder: str) -> "Release":
        """Return the published release, raising if it is missing or incomplete."""
        if not (release := cls.published(spark, folder)):
            raise IncompleteModelError(
                f"{folder} holds no complete model; run or resume the load first"
            )
        release.require_complete()
        return release

    def path(self, name: str) -> str:
        """Return the path of a table or metadata file in this release."""
        return f"{self.folder}/releases/{self.number:06d}/{name}"

    def completion_note(self, name: str) -> dict:
        """Read a table's completion marker; empty if the table is missing, partially written or partially deleted."""
        marker = files.read_json(self.spark, self.path(f"{name}/{COMPLETION_MARKER}"))
        return (
            marker
            if marker
            and files.count(self.spark, self.path(f"{name}/part-*"))
            >= marker["n_files"]
            else {}
        )

    def require_complete(self) -> None:
        """Raise :class:`IncompleteModelError` unless all ten model tables are complete."""
        if missing := [name for name in TABLE_SPECS if not self.completion_note(name)]:
            raise IncompleteModelError(
                f"{self.path('')} holds no complete model; it lacks {', '.join(missing)}"
            )

    def write(self, name: str, rows: DataFrame, run_no: int = 1) -> None:
        """Overwrite a table, then write its completion marker."""
        replace_table(rows, self.path(name), dense=True)
        marker = {
            "run_no": run_no,
            "n_files": files.count(self.spark, self.path(f"{name}/part-*")),
        }
        files.write_json(self.spark, self.path(f"{name}/{COMPLETION_MARKER}"), marker)

    def n_amendments(self) -> int:
        """Return the number of amendments, which is also the latest edition number."""
        return files.max_numbered_entry(self.spark, self.path(EDITIONS_DIR))

    def edition(self, number: int | None = None) -> "Edition":
        """Return the given edition, or the latest by default. Edition 0 is the release as originally loaded."""
        number = self.n_amendments() if number is None else number
        manifest = files.read_json(
            self.spark,
            self.path(f"{EDITIONS_DIR}/{number:06d}" if number else START_MARKER),
        )
        if not manifest:
            raise IncompleteModelError(f"{self.path('')} has no edition {number}")
        return Edition(self, number, manifest)

    def editions(self) -> list["Edition"]:
        """Return all editions, oldest first."""
        return [self.edition(number) for number in range(self.n_amendments() + 1)]

    def tables(self) -> dict[str, DataFrame]:
        """Read the ten model tables of the latest edition."""
        return self.edition().tables()

    def publish(self) -> None:
        """Make this release the current one. Publishing an older release rolls back to it."""
        self.require_complete()
        if self != Release.published(self.spark, self.folder):
            n_publications = files.max_numbered_entry(
                self.spark, f"{self.folder}/{PUBLICATIONS_DIR}"
            )
            files.write_json(
                self.spark,
                f"{self.folder}/{PUBLICATIONS_DIR}/{n_publications + 1:06d}",
                {"release": self.number},
            )


@dataclass(frozen=True)
class Edition:
    """An immutable snapshot of a release, unaffected by later publications.

    Attributes:
        note: the manifest, with the ``rules``, ``terms`` and ``compat`` mode used to build the rows. After an amendment,
            it also has its ``change`` and ``folder``, the ``parts`` of each changed table and their ``dropped`` files.
    """

    release: Release
    number: int
    note: Mapping

    @classmethod
    def current(cls, spark: SparkSession, folder: str) -> "Edition":
        """Return the latest edition of the published release."""
        return Release.current(spark, folder).edition()

    @property
    def change(self) -> str:
        """A description of the operation that created this edition."""
        return self.note.get("change", "load")

    @property
    def rulebook(self) -> Rulebook:
        """The rewrite rules applied to all rows."""
        return Rulebook.of_rows(self._setting("rules"))

    @property
    def vocabulary(self) -> Vocabulary:
        """The vocabulary used to build all rows."""
        return Vocabulary(*map(tuple, self._setting("terms")))

    @property
    def compat(self) -> bool:
        """Whether the rows reproduce the dropped cells and zero-filled nulls of legacy releases."""
        return self._setting("compat")

    def _setting(self, name: str):
        if name not in self.note:
            raise IncompleteModelError(
                f"{self.release.path('')} is too old to be amended; load it again"
            )
        return self.note[name]

    def next_vote_number(self) -> int:
        """Return the next unassigned vote id number. A load assigns contiguous ids, so the fallback is the row count."""
        return self.note.get("next_vote_number") or self.table("vote_record").count()

    def parts(self, name: str) -> list[str]:
        """Return the folders within the release that make up a table."""
        is_loaded = name in STORED_SCHEMAS or self.release.completion_note(name)
        return self.note.get("parts", {}).get(name, [name] if is_loaded else [])

    def dropped(self, name: str) -> list[str]:
        """Return the names of a table's data files that later files have superseded."""
        return self.note.get("dropped", {}).get(name, [])

    def table(self, name: str) -> DataFrame:
        """Read a model table or an auxiliary table as of this edition."""
        df = self._read(self.parts(name), SNAPSHOT_SCHEMAS[name])
        return (
            df.filter(f"NOT {sql.is_in(FILE_NAME_COLUMN, dropped)}")
            if (dropped := self.dropped(name))
            else df
        )

    def tables(self) -> dict[str, DataFrame]:
        """Read the ten model tables."""
        return {name: self.table(name) for name in TABLE_SPECS}

    def record(self, name: str, columns: Mapping[str, str]) -> DataFrame:
        """Read a table written by this edition's amendment; empty if it wrote no such table."""
        folder = f"{self.note.get('folder')}/{name}"
        return self._read(
            [folder] if self.number and self.release.completion_note(folder) else [],
            columns,
        )

    def added(self, name: str) -> DataFrame:
        """Return the rows that this edition's amendment added to a table."""
        return self.record(f"added/{name}", SNAPSHOT_SCHEMAS[name])

    def removed(self, name: str) -> DataFrame:
        """Return the rows that this edition's amendment removed from a table."""
        return self.record(f"removed/{name}", SNAPSHOT_SCHEMAS[name])

    def _read(self, parts: list[str], columns: Mapping[str, str]) -> DataFrame:
        return read_paths(
            self.release.spark, list(map(self.release.path, parts)), to_ddl(columns)
        )


def read_model(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Read a snapshot of the ten current model tables, unaffected by later publications."""
    return Edition.current(spark, folder).tables()


def _runs_with_records(edition: Edition) -> DataFrame:
    """Return candidate runs with their vote records, joining only if the denormalized vote sources are unavailable."""
    if "rules" not in edition.note or not edition.release.completion_note(
        VOTE_SOURCES_TABLE
    ):
        return edition.table("vote_record").join(
            edition.table("candidate_run"), col("vid") == col("vote_vid")
        )
    runs = edition.table(VOTE_SOURCES_TABLE).filter("candidate_cid IS NOT NULL")
    return runs.withColumn(
        "org_nid", canonical_org_name(col("raw_name"), edition.rulebook)
    )


def _read_without_vote_ids(edition: Edition, name: str) -> DataFrame:
    if name == "candidate_run":
        return (
            _runs_with_records(edition)
            .select(*TABLE_SPECS["vote_record"].columns, "candidate_cid")
            .drop("vid")
        )
    return edition.table(name).drop("vid")


def diff_row_counts(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return each row whose count differs between two DataFrames, with the new count minus the old as ``n``."""
    signed = old.withColumn("n", lit(-1)).union(new.withColumn("n", lit(1)))
    return signed.groupBy(*new.columns).agg(F.sum("n").alias("n")).filter("n != 0")


def diff_table(before: Edition, after: Edition, name: str) -> DataFrame:
    """Return each row of a table whose count differs between two editions, with ``n_added`` and ``n_removed``.

    Vote ids are reassigned in every release, so vote records and candidate runs are compared by content, not by id.
    """
    old = _read_without_vote_ids(before, name)
    new = _read_without_vote_ids(after, name)
    return diff_row_counts(old, new).selectExpr(
        *new.columns, "greatest(n, 0) AS n_added", "greatest(-n, 0) AS n_removed"
    )
