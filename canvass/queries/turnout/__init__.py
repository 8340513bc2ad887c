"""Queries on turnout and eligible voters."""

from pyspark.sql import DataFrame, SparkSession

from canvass.plans import summaries, turnout
from canvass.plans.scrape import Scrape
from canvass.profiles import DEFAULT, Profile


def precinct_turnout(
    spark: SparkSession, folder: str, profile: Profile = DEFAULT
) -> DataFrame:
    """Return each precinct's turnout alongside the settlement, regional and national turnout."""
    return turnout.with_area_turnouts(Scrape(spark, folder, profile).turnouts)


def approx_turnout_quantiles(
    spark: SparkSession, folder: str, profile: Profile = DEFAULT
) -> DataFrame:
    """Compute approximate percentiles of precinct turnout for each election."""
    return turnout.compute_quantiles(Scrape(spark, folder, profile).turnouts)


def turnout_outliers(
    spark: SparkSession, folder: str, profile: Profile = DEFAULT
) -> DataFrame:
    """Return the precincts whose turnout is an outlier for their region and election."""
    return turnout.find_outliers(Scrape(spark, folder, profile).turnouts)


def turnout_share_histogram(
    spark: SparkSession, folder: str, profile: Profile = DEFAULT
) -> DataFrame:
    """Build a histogram of each election's precincts by turnout and the national leader's vote share."""
    scrape = Scrape(spark, folder, profile)
    fractions = summaries.compute_turnout_fractions(
        scrape.summary_cells, scrape.vocabulary, profile
    )
    return turnout.build_share_histogram(fractions, scrape.org_votes)
