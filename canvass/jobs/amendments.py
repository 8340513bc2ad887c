"""Atomic multi-table updates to a stored model: readers see either all of a change or none of it."""

import hashlib
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from canvass.functions import sql
from canvass.jobs.releases import EDITIONS_DIR, FILE_NAME_COLUMN, Edition, Release
from canvass.operators import constraints
from canvass.operators.key_sets import KeySet
from canvass.plans import cells, model, summaries
from canvass.plans.model import (
    CONSTRAINT_REPORT_TABLE,
    SNAPSHOT_SCHEMAS,
    TABLE_SPECS,
    VIOLATIONS_TABLE,
    VOTE_SOURCES_TABLE,
)
from canvass.profiles import Rulebook
from canvass.session import run_concurrently
from canvass.sources import files
from canvass.sources.tables import conform_to_schema, materialize, read_table

AMENDMENTS = "amendments"

# Callback invoked with a table's name as soon as an amendment finishes writing it.
OnWritten = Callable[[str], None] | None


class Amendment:
    """A transaction that stages the next edition after ``base``.

    Writes go to a dedicated directory that is invisible to readers until :meth:`publish`. The directory name includes
    a hash of everything the change depends on, so a retry reuses its own completed tables and never picks up those
    of a different, abandoned change. Different tables may be modified concurrently.

    Args:
        change: description of the change, recorded in the model's history.
        inputs: any other values the new rows depend on. Equal inputs must have the same ``repr``.
    """

    def __init__(
        self,
        base: Edition,
        change: str,
        inputs: object = None,
        on_written: OnWritten = None,
    ):
        self.spark = base.release.spark
        self.base = base
        self._on_written = on_written
        digest = hashlib.sha256(repr((change, inputs)).encode()).hexdigest()[:16]
        self._folder = f"{AMENDMENTS}/{base.number + 1:06d}-{digest}"
        self._parts, self._dropped = (
            dict(base.note.get(key, {})) for key in ("parts", "dropped")
        )
        self._note = {
            **base.note,
            "change": change,
            "folder": self._folder,
            "parts": self._parts,
            "dropped": self._dropped,
            "next_vote_number": base.next_vote_number(),
        }
        self._added: dict[str, DataFrame] = {}
        self._removed: dict[str, DataFrame] = {}
        self._replaced: set[str] = set()

    @property
    def draft(self) -> Edition:
        """The uncommitted edition, including all changes staged so far."""
        return Edition(self.base.release, self.base.number + 1, self._note)

    def number_votes(self, votes_df: DataFrame) -> DataFrame:
        """Assign the next sequential ids to vote cells. Ids are never reused."""
        numbered_df = cells.number_votes(votes_df, self._note["next_vote_number"])
        self._note["next_vote_number"] += numbered_df.count()
        return numbered_df

    def record(self, name: str, rows: DataFrame) -> DataFrame:
        """Write a table to the amendment's directory, unless an earlier run already did, and read it back."""
        release = self.base.release
        part = f"{self._folder}/{name}"
        if not release.completion_note(part):
            release.write(part, rows)
            if self._on_written:
                self._on_written(name)
        return read_table(self.spark, release.path(part), rows.schema)

    def add(self, name: str, rows: DataFrame) -> DataFrame:
        """Append rows to a table and return them as stored."""
        self._added[name] = self._extend(name, "added", rows, self.draft.parts(name))
        return self._added[name]

    def add_missing(self, name: str, rows: DataFrame, *key_columns: str) -> DataFrame:
        """Append the rows whose ``key_columns`` match no row in the base edition, and return them as stored."""
        existing_keys_df = self.base.table(name).select(*key_columns).distinct()
        return self.add(
            name, rows.join(existing_keys_df, list(key_columns), "left_anti")
        )

    def replace(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite a table with ``rows`` and return them as stored."""
        self._replaced.add(name)
        return self._start_over(name, rows)

    def rewrite(
        self, name: str, rows: DataFrame, before_df: DataFrame, after_df: DataFrame
    ) -> None:
        """Overwrite a table with ``rows`` that differ only in some columns, so that only those are revalidated.

        Args:
            before_df, after_df: those columns of the changed rows, before and after the update.
        """
        self._removed[name], self._added[name] = before_df, after_df
        self._start_over(name, rows)

    def shrink(self, name: str, removed_df: DataFrame, remaining_df: DataFrame) -> None:
        """Delete rows from a small table that has no unique key by overwriting it with the remaining rows."""
        self._removed[name] = self.record(
            f"removed/{name}", conform_to_schema(removed_df, SNAPSHOT_SCHEMAS[name])
        )
        self._start_over(name, remaining_df)

    def remove(self, name: str, keys: KeySet, *columns: str) -> DataFrame:
        """Delete the rows whose ``columns`` match one of the keys, and return the deleted rows as recorded.

        Copy-on-write: only files with a matching row are rewritten, and only their names are collected to the driver.
        """
        base_df = self.base.table(name)
        if not self.base.parts(name):
            return base_df
        removed_df = self.record(
            f"removed/{name}",
            keys.pick(
                base_df.select("*", col(FILE_NAME_COLUMN).alias("_file")), *columns
            ),
        )
        if affected_files := sorted(
            file_name
            for (file_name,) in removed_df.select("_file").distinct().collect()
        ):
            remaining_df = keys.omit(
                base_df.filter(sql.is_in(FILE_NAME_COLUMN, affected_files)), *columns
            )
            self._extend(name, "kept", remaining_df, self.draft.parts(name))
            self._dropped[name], self._removed[name] = (
                self.base.dropped(name) + affected_files,
                removed_df,
            )
        return removed_df.drop("_file")

    def publish(self, **overrides: object) -> Edition:
        """Refresh the constraint report and commit the draft as the current edition.

        Args:
            overrides: entries to update in the edition's manifest (``note``).
        """
        violations_df = self.replace(VIOLATIONS_TABLE, self._violations())
        self.replace(
            CONSTRAINT_REPORT_TABLE,
            constraints.count_violations(violations_df, TABLE_SPECS),
        )
        return _publish(self.base, self._note | overrides)

    def _violations(self) -> DataFrame:
        """Compute violations incrementally from added and removed rows, or in full if a model table was replaced."""
        if self._replaced & TABLE_SPECS.keys():
            return constraints.find_violations(self.draft.tables(), TABLE_SPECS)
        added, removed = (
            {name: changes[name] for name in TABLE_SPECS if name in changes}
            for changes in (self._added, self._removed)
        )
        base_violations_df = self.base.table(VIOLATIONS_TABLE)
        return constraints.find_violations_incremental(
            self.base.tables(), base_violations_df, TABLE_SPECS, added, removed
        )

    def _start_over(self, name: str, rows: DataFrame) -> DataFrame:
        self._dropped.pop(name, None)
        return self._extend(name, "replaced", rows, [])

    def _extend(
        self, name: str, change_type: str, rows: DataFrame, existing_parts: list[str]
    ) -> DataFrame:
        stored_df = self.record(
            f"{change_type}/{name}", conform_to_schema(rows, SNAPSHOT_SCHEMAS[name])
        )
        self._parts[name] = [*existing_parts, f"{self._folder}/{change_type}/{name}"]
        return stored_df


def _publish(base: Edition, manifest: dict) -> Edition:
    release = base.release
    edition_number = base.number + 1
    if release.n_amendments() != base.number:
        raise RuntimeError(
            f"{release.path('')} was amended by another job meanwhile; run this one again"
        )
    files.write_json(
        release.spark, release.path(f"{EDITIONS_DIR}/{edition_number:06d}"), manifest
    )
    return release.edition(edition_number)


def restore_edition(release: Release, edition_number: int) -> Edition:
    """Roll back by publishing a new edition with the tables of an earlier one. Vote ids are never reused."""
    latest = release.edition()
    if edition_number == latest.number:
        return latest
    overrides = {
        "change": f"restore edition {edition_number}",
        "folder": None,
        "next_vote_number": latest.next_vote_number(),
    }
    return _publish(latest, {**release.edition(edition_number).note, **overrides})


def add_organizations(amendment: Amendment, records: DataFrame) -> None:
    """Insert the vote records' organizations, affiliations and parties that are not yet in the model."""
    tasks = [
        lambda: amendment.add_missing(
            "nominating_organization", model.nominating_organization(records), "nid"
        ),
        lambda: amendment.add_missing(
            "affiliation", model.build_affiliation(records), "org_nid"
        ),
        lambda: amendment.add_missing("party", model.build_party(records), "pid"),
    ]
    run_concurrently(amendment.spark, tasks)


def remove_unused_organizations(amendment: Amendment, names: DataFrame) -> None:
    """Delete the given organizations that no vote record references, with their affiliations and orphaned parties."""
    unused_keys = KeySet.of_difference(
        names, amendment.draft.table("vote_record").select("org_nid")
    )
    amendment.remove("nominating_organization", unused_keys, "nid")
    removed_members_df = amendment.remove("affiliation", unused_keys, "org_nid").select(
        "party_pid"
    )
    remaining_members_df = amendment.draft.table("affiliation").select("party_pid")
    amendment.remove(
        "party", KeySet.of_difference(removed_members_df, remaining_members_df), "pid"
    )


def add_votes(amendment: Amendment, votes_df: DataFrame) -> None:
    """Insert vote cells as records with new ids, with their candidate runs and any new organizations and candidates."""
    numbered_df = amendment.number_votes(votes_df)
    tasks = [
        partial(add_organizations, amendment, numbered_df),
        partial(amendment.add, VOTE_SOURCES_TABLE, numbered_df),
        partial(amendment.add, "vote_record", numbered_df),
        partial(amendment.add, "candidate_run", model.candidate_run(numbered_df)),
        partial(
            amendment.add_missing,
            "candidate",
            model.build_candidate(numbered_df),
            "cid",
        ),
    ]
    run_concurrently(amendment.spark, tasks)


def find_orphaned_keys(amendment: Amendment, name: str, *key_exprs: str) -> KeySet:
    """Return the values of the SQL expressions that occur in a table's removed rows but not in its remaining rows."""
    draft = amendment.draft
    return KeySet.of_difference(
        draft.removed(name).selectExpr(*key_exprs),
        draft.table(name).selectExpr(*key_exprs),
    )


def remove_runs(amendment: Amendment) -> None:
    """Delete the candidate runs of the removed votes, and any candidates this orphans."""
    removed_votes_df = amendment.draft.removed(VOTE_SOURCES_TABLE).filter(
        "candidate_cid IS NOT NULL"
    )
    amendment.remove(
        "candidate_run", KeySet.of(removed_votes_df.select("vid")), "vote_vid"
    )
    amendment.remove(
        "candidate",
        find_orphaned_keys(amendment, "candidate_run", "candidate_cid"),
        "cid",
    )


def update_electorates(
    amendment: Amendment,
    precincts_df: DataFrame,
    readings_df: DataFrame,
    rulebook: Rulebook,
) -> DataFrame:
    """Update stored precincts' ``eligible_voters`` from their readings. Return the changed rows, with ``old_voters``."""
    electorates_df = summaries.compute_electorates(
        readings_df, rulebook, amendment.base.vocabulary
    ).toDF("pid", "eligible_voters")
    updated_df = precincts_df.withColumnRenamed("eligible_voters", "old_voters").join(
        electorates_df, "pid", "left"
    )
    if amendment.base.compat:
        updated_df = updated_df.fillna(0, "eligible_voters")
    changed_df = materialize(updated_df.filter("NOT old_voters <=> eligible_voters"))
    amendment.remove("election_precinct", KeySet.of(changed_df.select("pid")), "pid")
    amendment.add("election_precinct", changed_df)
    return changed_df
