"""Delete an annulled or incorrectly loaded polling day from a stored model, without rereading the inputs."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from canvass.jobs.amendments import (
    Amendment,
    OnWritten,
    remove_runs,
    remove_unused_organizations,
    find_orphaned_keys,
)
from canvass.jobs.releases import Edition
from canvass.operators.key_sets import KeySet
from canvass.plans.model import (
    PAGE_VERSIONS_TABLE,
    PLACES_TABLE,
    PRECINCT_SOURCES_TABLE,
    QUARANTINE_TABLE,
    RETRACTED_PAGES_TABLE,
    SUMMARY_SOURCES_TABLE,
    VOTE_SOURCES_TABLE,
)
from canvass.plans.precincts import PLACE_KEY
from canvass.session import run_concurrently

# Tables in which each row belongs to one page, mapped to their page key column.
_PAGE_KEY_COLUMNS = {
    "vote_record": "precinct_pid",
    VOTE_SOURCES_TABLE: "precinct_pid",
    "election_precinct": "pid",
    PRECINCT_SOURCES_TABLE: "meta_id",
    SUMMARY_SOURCES_TABLE: "meta_id",
    QUARANTINE_TABLE: "meta_id",
    PAGE_VERSIONS_TABLE: "meta_id",
}


def retract_day(
    spark: SparkSession, folder: str, day: datetime, on_written: OnWritten = None
) -> Edition:
    """Remove the precincts whose ``held_date`` is ``day``, their votes, and any rows orphaned as a result.

    All other rows and ids are unchanged, and the removed vote ids are never reused. The returned edition exposes the
    deleted rows through :meth:`~Edition.removed`. Retracting a day that is not in the model is a no-op.
    """
    base = Edition.current(spark, folder)
    date = lit(day.isoformat()).cast("timestamp_ntz")
    page_ids = KeySet.of(
        base.table(PRECINCT_SOURCES_TABLE)
        .filter(col("held_date") == date)
        .select("meta_id")
    )
    if not page_ids:
        return base

    amendment = Amendment(base, f"retract {day}", on_written=on_written)
    run_concurrently(
        spark,
        (
            partial(amendment.remove, name, page_ids, column)
            for name, column in _PAGE_KEY_COLUMNS.items()
        ),
    )
    elections = base.table("election")
    is_retracted = col("start_date") == date
    steps = [
        partial(
            amendment.shrink,
            "election",
            elections.filter(is_retracted),
            elections.filter(~is_retracted),
        ),
        partial(
            remove_unused_organizations,
            amendment,
            amendment.draft.removed("vote_record").select("org_nid"),
        ),
        partial(amendment.add_missing, RETRACTED_PAGES_TABLE, page_ids.keys, "meta_id"),
        partial(remove_runs, amendment),
        partial(_remove_places, amendment),
    ]
    run_concurrently(spark, steps)
    return amendment.publish()


def _remove_places(amendment: Amendment) -> None:
    """Remove orphaned places, matching by name because the generated keys of two places can collide."""
    removed = amendment.remove(
        PLACES_TABLE,
        find_orphaned_keys(amendment, PRECINCT_SOURCES_TABLE, *PLACE_KEY),
        *PLACE_KEY,
    )
    amendment.shrink("district_hierarchy", removed, amendment.draft.table(PLACES_TABLE))
    orphaned_units = find_orphaned_keys(
        amendment,
        PLACES_TABLE,
        "stack(2, parent_gid, region_name, child_gid, main_name)",
    )
    amendment.remove("geographical_unit", orphaned_units, "gid", "name")
