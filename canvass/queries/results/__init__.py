"""Queries for election results by organization and area."""

from pyspark.sql import DataFrame, SparkSession

from canvass.plans import results
from canvass.plans.cells import sum_votes_by_precinct
from canvass.plans.scrape import Scrape
from canvass.profiles import DEFAULT, Profile


def results_rollup(
    spark: SparkSession, folder: str, profile: Profile = DEFAULT
) -> DataFrame:
    """Roll up each organization's votes and vote share per election to settlement, region and country level."""
    return results.rollup(Scrape(spark, folder, profile).org_votes)


def precinct_winners(
    spark: SparkSession, folder: str, profile: Profile = DEFAULT
) -> DataFrame:
    """Return each precinct's leading organization, runner-up and margin."""
    scrape = Scrape(spark, folder, profile)
    return results.precinct_winners(
        sum_votes_by_precinct(scrape.votes, "org_nid"), scrape.precincts
    )


def precinct_results_wide(
    spark: SparkSession, folder: str, profile: Profile = DEFAULT
) -> DataFrame:
    """Pivot results to one row per precinct, with a column for each of the election's top five organizations."""
    return results.precinct_results_wide(Scrape(spark, folder, profile).org_votes)


def split_ticket_gap(
    spark: SparkSession, folder: str, profile: Profile = DEFAULT
) -> DataFrame:
    """Compare each organization's candidate votes with its list votes for the same station and polling day."""
    return results.compute_split_ticket_gap(Scrape(spark, folder, profile).org_votes)


def external_vote_effect(
    spark: SparkSession, folder: str, profile: Profile = DEFAULT
) -> DataFrame:
    """Compare each organization's results in precincts that count external votes with its results elsewhere."""
    scrape = Scrape(spark, folder, profile)
    return results.external_vote_effect(
        sum_votes_by_precinct(scrape.votes, "org_nid"),
        scrape.precincts,
        scrape.vocabulary,
    )


def list_seat_allocation(
    spark: SparkSession, folder: str, profile: Profile = DEFAULT
) -> DataFrame:
    """Allocate ten list seats per election and region using the D'Hondt method."""
    return results.allocate_list_seats(Scrape(spark, folder, profile).org_votes)


def party_fragmentation(
    spark: SparkSession, folder: str, profile: Profile = DEFAULT
) -> DataFrame:
    """Compute the effective number of competing organizations per settlement and election."""
    return results.compute_fragmentation(Scrape(spark, folder, profile).org_votes)


def last_digit_test(
    spark: SparkSession, folder: str, profile: Profile = DEFAULT
) -> DataFrame:
    """Test the last digits of vote counts for uniformity. Deviations can indicate fabricated counts."""
    scrape = Scrape(spark, folder, profile)
    return results.run_last_digit_test(scrape.votes, scrape.precincts)
