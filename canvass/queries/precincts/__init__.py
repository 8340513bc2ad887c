"""Queries that use only precinct metadata."""

from pyspark.sql import DataFrame, SparkSession

from canvass.plans import precincts
from canvass.plans.scrape import Scrape
from canvass.profiles import DEFAULT, Profile


def precinct_tags(
    spark: SparkSession, folder: str, profile: Profile = DEFAULT
) -> DataFrame:
    """Explode each precinct's free-text notes into lower-case tags."""
    return precincts.explode_tags(Scrape(spark, folder, profile).precincts)


def tag_indicators(
    spark: SparkSession, folder: str, profile: Profile = DEFAULT
) -> DataFrame:
    """Return the precincts with one indicator column per external-vote tag."""
    return precincts.tag_indicators(Scrape(spark, folder, profile).precincts, profile)


def station_continuity(
    spark: SparkSession, folder: str, profile: Profile = DEFAULT
) -> DataFrame:
    """Link each precinct to its predecessor in the previous election year, allowing for relocation and renumbering."""
    return precincts.link_stations_across_years(
        Scrape(spark, folder, profile).precincts
    )


def audit_sample(
    spark: SparkSession, folder: str, profile: Profile = DEFAULT
) -> DataFrame:
    """Draw a reproducible 2% sample of precincts for a recount, stratified by election and region."""
    return precincts.draw_audit_sample(Scrape(spark, folder, profile).precincts)
