"""Individual crawl and load steps, for tracing the lineage of values in the model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from canvass.operators.cells import CELL_COLUMNS
from canvass.operators.reshape import (
    drop_columns_with_nulls,
    split_by_column_presence,
    union_all,
)
from canvass.plans import cells, crawl, precincts
from canvass.plans.scrape import Scrape
from canvass.profiles import DEFAULT, Profile
from canvass.sources.tables import materialize


def extract_url_ids(
    spark: SparkSession, folder: str, profile: Profile = DEFAULT
) -> DataFrame:
    """Extract the polling day of each link's target, along with that of its source page."""
    return crawl.extract_polling_day_links(Scrape(spark, folder, profile).fetches)


def scan_cells(
    spark: SparkSession, folder: str, profile: Profile = DEFAULT
) -> DataFrame:
    """Return the scraped cells as read by the load, schema-validated and keyed by precinct."""
    return Scrape(spark, folder, profile).cells


def scan_precinct_meta(
    spark: SparkSession, folder: str, profile: Profile = DEFAULT
) -> DataFrame:
    """Return the precinct metadata as read by the load, with each precinct's election key and start date."""
    return (
        Scrape(spark, folder, profile)
        .precincts.withColumnRenamed("held_date", "start_date")
        .drop("election_year")
    )


def filter_cells(
    spark: SparkSession, folder: str, profile: Profile = DEFAULT
) -> DataFrame:
    """Return the raw cells that the load excludes from counts as headers, repeated headers or labels."""
    return cells.find_structural_cells(Scrape(spark, folder, profile).cells, profile)


def assert_exclusive_labels(
    spark: SparkSession, folder: str, profile: Profile = DEFAULT
) -> DataFrame:
    """Return cells whose row has all three organization labels, with those labels. A strict load allows none."""
    conflicts = Scrape(spark, folder, profile).labelled.filter(
        cells.has_conflicting_labels()
    )
    return conflicts.select(*CELL_COLUMNS, *cells.ORGANIZATION_LABELS)


def votes_lost_by_value(
    spark: SparkSession, folder: str, profile: Profile = DEFAULT
) -> DataFrame:
    """Return votes missing from earlier releases because the count equals a label, such as the serial number."""
    scrape = Scrape(spark, folder, profile)
    return cells.find_votes_lost_by_value_match(
        scrape.repaired, scrape.rulebook, profile
    ).select(*cells.VOTE_ORDER, "org_nid")


def drop_null_columns(
    spark: SparkSession, folder: str, profile: Profile = DEFAULT
) -> DataFrame:
    """Return the parseable summary cells with their scope, dropping label columns that contain nulls."""
    parsed_cells = (
        Scrape(spark, folder, profile)
        .labelled.filter(cells.is_summary())
        .dropna(subset="amount")
    )
    scoped_cells = parsed_cells.drop("is_rejected").fillna(
        {"scope": profile.counted_scopes[0]}
    )
    return drop_columns_with_nulls(materialize(scoped_cells))


def split_by_null_pattern(
    spark: SparkSession, folder: str, profile: Profile = DEFAULT
) -> DataFrame:
    """Split the page summaries by ``has_turnout``, keeping in each group only the measures with no nulls."""
    summaries = materialize(Scrape(spark, folder, profile).ballot_summaries)
    flagged = summaries.withColumn("has_turnout", col("appeared").isNotNull())
    return union_all(
        [flagged.limit(0), *split_by_column_presence(flagged, "appeared").values()]
    )


def eligible_voters(
    spark: SparkSession, folder: str, profile: Profile = DEFAULT
) -> DataFrame:
    """Return each page's eligible voter count, where reported: the maximum of the means per header variant."""
    return (
        Scrape(spark, folder, profile)
        .summaries.select("meta_id", "eligible_voters")
        .dropna()
    )


def external_votes(
    spark: SparkSession, folder: str, profile: Profile = DEFAULT
) -> DataFrame:
    """Flag whether each precinct is tagged as counting votes cast elsewhere."""
    scrape = Scrape(spark, folder, profile)
    has_external_votes = precincts.has_external_vote_tag(scrape.vocabulary)
    return scrape.precincts.select(
        "meta_id", has_external_votes.alias("external_votes")
    )
