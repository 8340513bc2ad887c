"""Process re-scraped pages: select the latest revisions, diff vote counts and compute daily running totals."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode_outer,
    inline,
    lag,
    least,
    lit,
    struct,
    when,
    zeroifnull,
)

from canvass.functions.times import utc_date
from canvass.operators.cells import POSITION_KEY
from canvass.operators.ordering import latest
from canvass.operators.reshape import union_all
from canvass.plans import cells
from canvass.plans.precincts import join_precinct_metadata
from canvass.profiles import Profile, Rulebook
from canvass.sources.tables import materialize

# Revisions are ordered by event time (scraped_at), regardless of arrival time (received_at).
REVISION_ORDER = {"scraped_at": "timestamp", "revision_id": "bigint"}


def get_latest_revisions(revisions: DataFrame) -> DataFrame:
    """Return the latest revision of each page."""
    return latest(revisions, ["inst_url"], list(REVISION_ORDER))


def explode_revision_cells(revisions: DataFrame, *keep: Column | str) -> DataFrame:
    """Explode revisions into one row per cell, keeping duplicates and dropping cells with a null position."""
    return revisions.select(*keep, inline("cells")).dropna(subset=POSITION_KEY[1:])


def extract_revision_votes(
    revisions: DataFrame,
    rulebook: Rulebook,
    profile: Profile,
    page: Column | None = None,
) -> DataFrame:
    """Extract vote cells from revisions. Expects one revision per page unless ``page`` uniquely keys each one."""
    meta_id = (col("inst_url") if page is None else page).alias("meta_id")
    repaired_blocks = cells.repair_headers(
        explode_revision_cells(revisions, meta_id), profile
    )
    return cells.votes(cells.label_cells(repaired_blocks, profile), rulebook)


def compute_recount_changes(
    votes_before: DataFrame, votes_after: DataFrame
) -> DataFrame:
    """Return the precinct and organization pairs whose votes differ between two snapshots of vote cells."""
    snapshots = {"votes_before": votes_before, "votes_after": votes_after}
    before, after = map(col, snapshots)
    change_kind = (
        when(before.isNull(), "added")
        .when(after.isNull(), "removed")
        .otherwise("changed")
    )
    return (
        union_all(
            votes.withColumnRenamed("vote_count", name)
            for name, votes in snapshots.items()
        )
        .groupBy("precinct_pid", "org_nid")
        .agg(*(F.sum(name).alias(name) for name in snapshots))
        .filter(~before.eqNullSafe(after))
        .withColumns(
            {
                "vote_change": zeroifnull(after) - zeroifnull(before),
                "change_kind": change_kind,
            }
        )
    )


def _get_end_of_day_versions(revisions: DataFrame) -> DataFrame:
    """Return the revisions that were the latest for their page as of the end of their arrival day."""
    version = struct(*REVISION_ORDER)
    dated_revisions = revisions.withColumn(
        "as_of_date", utc_date(col("received_at"))
    ).drop("received_at")
    page_window = Window.partitionBy("inst_url").orderBy("as_of_date")
    daily_latest = latest(
        dated_revisions, ["inst_url", "as_of_date"], list(REVISION_ORDER)
    )
    return daily_latest.withColumn(
        "is_newest", version == F.max(version).over(page_window)
    ).filter("is_newest")


def _build_page_states(
    votes: DataFrame, versions: DataFrame, rulebook: Rulebook, profile: Profile
) -> DataFrame:
    """Return each page's ``votes`` effective from each ``as_of_date``.

    ``n_precincts`` is 1 if the page has any vote record and 0 otherwise. The initial load has a null date,
    which sorts first.
    """
    precinct_pid = col("inst_url").alias("precinct_pid")
    version_votes = extract_revision_votes(
        versions, rulebook, profile, page=struct(precinct_pid, "as_of_date")
    )
    inputs = [
        votes.select("precinct_pid", "vote_count"),
        version_votes.select("precinct_pid.*", "vote_count"),
        # A withdrawn page has no votes, but still needs a tombstone row to retract its earlier ones.
        versions.select(precinct_pid, "as_of_date"),
    ]
    return (
        union_all(inputs)
        .groupBy("precinct_pid", "as_of_date")
        .agg(
            zeroifnull(F.sum("vote_count")).alias("votes"),
            least(count("vote_count"), lit(1)).alias("n_precincts"),
        )
    )


def compute_daily_totals(
    votes: DataFrame,
    revisions: DataFrame,
    precincts: DataFrame,
    rulebook: Rulebook,
    profile: Profile,
) -> DataFrame:
    """Compute each election's votes and reporting precincts as of the end of every UTC day in the feed.

    Totals are cumulative sums of deltas, which avoids rebuilding a snapshot per day. Each version is
    aggregated once, and its delta from the page's previous version is assigned to its arrival day.
    Window partitions hold one row per day.
    """
    metrics = ("votes", "n_precincts")
    states = _build_page_states(
        votes, materialize(_get_end_of_day_versions(revisions)), rulebook, profile
    )
    page_window = Window.partitionBy("precinct_pid").orderBy("as_of_date")
    deltas = states.withColumns(
        {name: col(name) - lag(name, default=0).over(page_window) for name in metrics}
    )

    feed_days = revisions.agg(collect_set(utc_date(col("received_at")))).scalar()
    elections = precincts.select("eid").distinct().withColumn("days", feed_days)
    date_spine = elections.select("eid", explode_outer("days").alias("as_of_date"))
    election_window = Window.partitionBy("eid").orderBy("as_of_date")
    return (
        union_all([join_precinct_metadata(deltas, precincts), date_spine])
        .groupBy("as_of_date", "eid")
        .agg(*(zeroifnull(F.sum(name)).alias(name) for name in metrics))
        .withColumns({name: F.sum(name).over(election_window) for name in metrics})
        .dropna(subset="as_of_date")
    )
