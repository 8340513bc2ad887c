"""Queries on the effects of re-scraped pages."""

from pyspark.sql import DataFrame, SparkSession

from canvass.jobs import revise
from canvass.jobs.load import Load
from canvass.jobs.releases import Edition
from canvass.operators.cells import cells_of_pages
from canvass.operators.constraints import compare_violations
from canvass.plans import revisions
from canvass.plans.model import (
    PAGE_VERSIONS_TABLE,
    VIOLATIONS_TABLE,
    join_candidate_runs_and_pages,
)
from canvass.plans.scrape import Scrape
from canvass.profiles import DEFAULT, Profile
from canvass.sources.files import create_scratch_folder
from canvass.sources.tables import materialize


def merge_page_revisions(
    spark: SparkSession, folder: str, profile: Profile = DEFAULT
) -> DataFrame:
    """Return the stored cells after replacing changed pages, inserting new ones and deleting withdrawn ones."""
    return revise.merge_cells(
        Scrape(spark, folder, profile), create_scratch_folder(spark)
    )


def refresh_vote_records(
    spark: SparkSession, folder: str, profile: Profile = DEFAULT
) -> DataFrame:
    """Return the stored votes after recomputing only the revised pages. All other records keep their IDs."""
    return revise.refresh_votes(
        Scrape(spark, folder, profile), create_scratch_folder(spark)
    )


def recount_changes(
    spark: SparkSession, folder: str, profile: Profile = DEFAULT
) -> DataFrame:
    """Return vote gains and losses per precinct and organization, for revised pages only."""
    scrape = Scrape(spark, folder, profile)
    latest_revisions = materialize(revisions.get_latest_revisions(scrape.revisions))
    revised_votes = revisions.extract_revision_votes(
        latest_revisions, scrape.rulebook, profile
    )
    original_votes = scrape.using(
        cells=cells_of_pages(scrape.cells, latest_revisions.select("inst_url"))
    ).votes
    return revisions.compute_recount_changes(original_votes, revised_votes)


def daily_totals_as_of(
    spark: SparkSession, folder: str, profile: Profile = DEFAULT
) -> DataFrame:
    """Return each election's vote totals as of the end of each day in the revision feed."""
    scrape = Scrape(spark, folder, profile)
    return revisions.compute_daily_totals(
        scrape.votes, scrape.revisions, scrape.precincts, scrape.rulebook, profile
    )
