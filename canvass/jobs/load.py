"""Load a scrape into a new release of the relational model, and publish it once it is complete.

Besides the ten model tables, a release holds data quality results, the lineage tables needed to amend it and,
optionally, a ``changes`` log against the previous release.
"""

import hashlib
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import astuple
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, count, xxhash64

from canvass import __version__
from canvass.jobs.releases import START_MARKER, Release, diff_table, read_model
from canvass.operators.constraints import count_violations, find_violations
from canvass.operators.reshape import union_all
from canvass.plans import cells, model, quality, summaries
from canvass.plans.model import (
    CONSTRAINT_REPORT_TABLE,
    TABLE_SPECS,
    PLACES_TABLE,
    PRECINCT_SOURCES_TABLE,
    QUARANTINE_TABLE,
    STORED_SCHEMAS,
    SUMMARY_SOURCES_TABLE,
    VIOLATIONS_TABLE,
    VOTE_SOURCES_TABLE,
)
from canvass.plans.scrape import Scrape
from canvass.session import run_concurrently
from canvass.sources import files
from canvass.sources.inputs import require_non_null
from canvass.sources.layouts import Source
from canvass.sources.tables import conform_to_schema, materialize, replace_table

CHANGE_LOG = "changes"

# Output tables, grouped by the stage they are derived from.
METADATA_TABLES = (
    "district_hierarchy",
    "geographical_unit",
    "election",
    PLACES_TABLE,
    PRECINCT_SOURCES_TABLE,
)
_CELL_TABLES = (
    QUARANTINE_TABLE,
    "election_precinct",
    "candidate",
    SUMMARY_SOURCES_TABLE,
)
_SPELLING_TABLES = ("nominating_organization", "affiliation", "party")
_VOTE_ID_TABLES = ("vote_record", "candidate_run", VOTE_SOURCES_TABLE)
_VALIDATION_TABLES = (VIOLATIONS_TABLE, CONSTRAINT_REPORT_TABLE)

_BUILDERS: dict[str, Callable[[Scrape], DataFrame]] = {
    "district_hierarchy": lambda scrape: model.district_hierarchy(
        scrape.precincts, scrape.profile
    ),
    "geographical_unit": lambda scrape: union_all(
        model.build_geographical_units(scrape.precincts, scrape.profile)
    ),
    "election": lambda scrape: model.election(scrape.precincts),
    PLACES_TABLE: lambda scrape: model.build_places(scrape.precincts, scrape.profile),
    PRECINCT_SOURCES_TABLE: lambda scrape: scrape.precincts,
    SUMMARY_SOURCES_TABLE: lambda scrape: summaries.extract_readings(
        scrape.labelled, scrape.profile
    ),
    QUARANTINE_TABLE: lambda scrape: cells.get_rejected_cells(scrape.labelled),
    "election_precinct": lambda scrape: model.election_precinct(
        scrape.precincts, scrape.summaries, scrape.vocabulary, scrape.profile
    ),
    "candidate": lambda scrape: model.build_candidate(
        cells.extract_raw_votes(scrape.labelled)
    ),
    "nominating_organization": lambda scrape: model.nominating_organization(
        scrape.org_spellings
    ),
    "affiliation": lambda scrape: model.build_affiliation(scrape.org_spellings),
    "party": lambda scrape: model.build_party(scrape.org_spellings),
    "vote_record": lambda scrape: scrape.numbered_votes,
    "candidate_run": lambda scrape: model.candidate_run(scrape.numbered_votes),
    VOTE_SOURCES_TABLE: lambda scrape: scrape.numbered_votes,
}


def build_table(scrape: Scrape, name: str) -> DataFrame:
    """Build one output table, conformed to its declared schema."""
    return conform_to_schema(_BUILDERS[name](scrape), STORED_SCHEMAS[name])


def replace_one(scrape: Scrape, output: str, name: str) -> DataFrame:
    """Overwrite a single table in the output folder and return it as stored."""
    return replace_table(build_table(scrape, name), f"{output}/{name}")


def with_loaded_votes(scrape: Scrape, folder: str) -> Scrape:
    """Return a copy of the scrape that reads its votes, including ids, from a loaded model instead of the cells."""
    tables = read_model(scrape.spark, folder)
    # Aggregating makes the join key unique, so Spark can eliminate the join from plans that do not use candidates.
    runs = (
        tables["candidate_run"]
        .groupBy(col("vote_vid").alias("vid"))
        .agg(F.min("candidate_cid"))
    )
    votes = tables["vote_record"].join(runs.toDF("vid", "candidate_cid"), "vid", "left")
    return scrape.using(votes=votes, numbered_votes=votes)


def interrupt_after(table: str) -> Callable[[str], None]:
    """Return an ``on_written`` callback that aborts the job after ``table`` is written, to test failure recovery."""

    def interrupt(name: str) -> None:
        if name == table:
            raise InterruptedError(f"the job was stopped on purpose after {name}")

    return interrupt


class Load:
    """A single run of the load job.

    Args:
        compat: reproduce legacy releases, which removed label cells by value and filled missing precinct
            values with zero.
        log_changes: store each table's added and removed rows relative to the current release.
        on_written: callback invoked with each table's name as soon as the table is complete.
        attachments: additional tables to publish with the release, keyed by name.
    """

    def __init__(
        self,
        scrape: Scrape,
        output: str,
        compat: bool = False,
        log_changes: bool = False,
        on_written: Callable[[str], None] | None = None,
        attachments: Mapping[str, DataFrame] | None = None,
    ):
        self.spark = scrape.spark
        self.scrape = scrape
        self.output = output
        self.compat = compat
        self.log_changes = log_changes
        self.on_written = on_written
        self.attachments = attachments or {}

    def run(self, resume: bool = False, stop_after: int | None = None) -> list[str]:
        """Write the tables, publish them, and return the names of those written.

        Rejected cells and constraint violations do not fail the load; both are stored with the model. Metadata
        with nulls in the columns needed to build keys fails the load before anything is written.

        Args:
            resume: finish the latest release if its inputs, rules and settings are unchanged.
            stop_after: write at most this many tables, leaving the rest for a resumed run.
        """
        checks = [
            lambda: require_non_null(self.scrape.precincts, "precinct_meta"),
            self._fingerprint,
        ]
        _, fingerprint = run_concurrently(self.spark, checks)
        release = self._release(fingerprint, resume)
        markers = {
            name: release.completion_note(name)
            for name in (*_BUILDERS, *_VALIDATION_TABLES)
        }
        run_no = 1 + max(marker.get("run_no", 0) for marker in markers.values())
        missing = [name for name, marker in markers.items() if not marker]
        tables_to_write = missing[:stop_after]

        run_concurrently(
            self.spark, self._table_writes(release, tables_to_write, run_no)
        )
        base_edition = release.edition(0)
        if VIOLATIONS_TABLE in tables_to_write:
            release.write(
                VIOLATIONS_TABLE,
                find_violations(base_edition.tables(), TABLE_SPECS),
                run_no,
            )
        if CONSTRAINT_REPORT_TABLE in tables_to_write:
            release.write(
                CONSTRAINT_REPORT_TABLE,
                count_violations(base_edition.table(VIOLATIONS_TABLE), TABLE_SPECS),
                run_no,
            )
        if tables_to_write == missing:
            attachment_writes = (
                partial(release.write, name, df, run_no)
                for name, df in self.attachments.items()
            )
            run_concurrently(
                self.spark,
                [*attachment_writes, *self._change_log_writes(release, run_no)],
            )
            release.publish()
        return tables_to_write

    def run_if_guards_pass(self, resume: bool = False) -> DataFrame:
        """Run the quality checks and return their report. The current release is replaced only if all checks pass."""
        scrape = self._staged
        checks = quality.build_strict_load_report(
            scrape.labelled, scrape.summary_cells, scrape.precincts, scrape.vocabulary
        )
        report = materialize(checks)
        if report.filter(~col("passed")).isEmpty():
            self.run(resume)
        return report

    def _release(self, fingerprint: str, resume: bool) -> Release:
        """Return the release to resume, or start a new one."""
        latest = Release.latest(self.spark, self.output)
        if (
            resume
            and latest
            and files.read_json(self.spark, latest.path(START_MARKER)).get("inputs")
            == fingerprint
        ):
            # Amendments reference the files they replace by name, and rewriting a table changes its file names.
            if not latest.n_amendments() or all(map(latest.completion_note, _BUILDERS)):
                return latest
        release = Release(self.spark, self.output, latest.number + 1 if latest else 1)
        rules = self.scrape.rulebook.rules
        terms = astuple(self.scrape.vocabulary)
        manifest = {
            "inputs": fingerprint,
            "rules": rules,
            "terms": terms,
            "compat": self.compat,
        }
        files.write_json(self.spark, release.path(START_MARKER), manifest)
        return release

    @cached_property
    def _staged(self) -> Scrape:
        labelled = cells.label_cells(
            self.scrape.repaired, self.scrape.profile, by_value=self.compat
        )
        return self.scrape.using(labelled=cells.drop_parsed_text(labelled)).staged()

    def _table_writes(
        self, release: Release, tables_to_write: list[str], run_no: int
    ) -> Iterator[Callable[[], None]]:
        """Yield one action per table group, which materializes the shared stage and writes the tables concurrently."""

        def write_table(scrape: Scrape, name: str) -> None:
            df = build_table(scrape, name)
            is_zero_filled = self.compat and name == "election_precinct"
            release.write(
                name, model.fill_nulls_with_zero(df) if is_zero_filled else df, run_no
            )
            if self.on_written:
                self.on_written(name)

        def write_group(names: Iterable[str], prepare: Callable[[], Scrape]) -> None:
            if pending := [name for name in names if name in tables_to_write]:
                scrape = prepare()
                run_concurrently(
                    self.spark, (partial(write_table, scrape, name) for name in pending)
                )

        yield partial(write_group, METADATA_TABLES, lambda: self.scrape)
        if set(tables_to_write) - {*METADATA_TABLES, *_VALIDATION_TABLES}:
            staged = self._staged
            yield partial(
                write_group,
                _VOTE_ID_TABLES,
                lambda: staged.using(numbered_votes=staged.numbered_votes),
            )
            yield partial(write_group, _SPELLING_TABLES, staged.with_stored_spellings)
            yield partial(write_group, _CELL_TABLES, lambda: staged)

    def _change_log_writes(
        self, release: Release, run_no: int
    ) -> Iterator[Callable[[], None]]:
        if self.log_changes and (
            current := Release.published(self.spark, self.output)
        ) not in (None, release):
            before = current.edition()
            after = release.edition()
            for name in TABLE_SPECS:
                yield partial(
                    release.write,
                    f"{CHANGE_LOG}/{name}",
                    diff_table(before, after, name),
                    run_no,
                )

    def _fingerprint(self) -> str:
        """Hash everything the tables depend on. Input files are identified by path, size and modification time.

        This reads every input's schema, so an invalid input fails the load before anything is written.
        """
        scrape = self.scrape

        def fingerprint_input_files() -> tuple:
            paths = [scrape.path(name) for name in ("result_cells", "precinct_meta")]
            listing = (
                self.spark.read.format("binaryFile")
                .option("recursiveFileLookup", True)
                .load(paths)
            )
            return tuple(
                listing.agg(
                    count("*"), bit_xor(xxhash64("path", "length", "modificationTime"))
                ).first()
            )

        readers = [
            lambda: scrape.cells.dtypes,
            lambda: scrape.rulebook,
            lambda: scrape.vocabulary,
            fingerprint_input_files,
        ]
        settings = (__version__, self.compat, scrape.profile, scrape.sources)
        # File metadata cannot identify a DataFrame that overrides an input, so such a load gets a unique fingerprint.
        nonce = None if scrape.is_as_stored else uuid.uuid4()
        return hashlib.sha256(
            repr((run_concurrently(self.spark, readers), settings, nonce)).encode()
        ).hexdigest()


def load_files(
    scrape: Scrape,
    cells_path: str,
    metadata_path: str,
    output: str,
    columns: Mapping[str, str] | None = None,
) -> dict[str, DataFrame]:
    """Load cells and metadata from the given paths, in any layout :class:`Source` supports, and return the tables.

    The scrape supplies only the profile, the rules and the vocabulary.
    """
    cell_source, metadata_source = (
        Source(path, columns or {}) for path in (cells_path, metadata_path)
    )
    Load(
        scrape.reading(result_cells=cell_source, precinct_meta=metadata_source), output
    ).run()
    return read_model(scrape.spark, output)
