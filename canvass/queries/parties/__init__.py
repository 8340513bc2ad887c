"""Queries that track individual parties across coalitions and spelling variants."""

from pyspark.sql import DataFrame, SparkSession

from canvass.plans import parties
from canvass.plans.scrape import Scrape
from canvass.profiles import DEFAULT, Profile


def party_vote_totals(
    spark: SparkSession, folder: str, profile: Profile = DEFAULT
) -> DataFrame:
    """Sum each party's votes per election, attributing coalition votes to the member parties."""
    return parties.compute_vote_totals(Scrape(spark, folder, profile).org_votes)


def party_swing(
    spark: SparkSession, folder: str, profile: Profile = DEFAULT
) -> DataFrame:
    """Compute the change in each party's list vote share per settlement between consecutive elections."""
    return parties.compute_swing(Scrape(spark, folder, profile).org_votes)


def coalition_partners(
    spark: SparkSession, folder: str, profile: Profile = DEFAULT
) -> DataFrame:
    """Find pairs of parties that ran together, with the number of joint runs and their vote total."""
    return parties.coalition_partners(
        Scrape(spark, folder, profile).located_sums("org_nid", how="left")
    )


def party_blocs(
    spark: SparkSession, folder: str, profile: Profile = DEFAULT
) -> DataFrame:
    """Group parties into blocs, the connected components of the coalition graph."""
    return parties.find_blocs(Scrape(spark, folder, profile).org_spellings)


def party_spelling_clusters(
    spark: SparkSession, folder: str, profile: Profile = DEFAULT
) -> DataFrame:
    """Cluster party names that differ only by typos, and report each cluster's most common spelling."""
    return parties.cluster_spellings(Scrape(spark, folder, profile).org_spellings)
