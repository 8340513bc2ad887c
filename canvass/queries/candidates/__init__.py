"""Queries for candidate results, careers and identity resolution."""

from pyspark.sql import DataFrame, SparkSession

from canvass.jobs.load import build_table
from canvass.plans import candidates
from canvass.plans.candidates import CONTESTANT_KEY
from canvass.plans.scrape import Scrape
from canvass.profiles import DEFAULT, Profile
from canvass.sources.files import create_scratch_folder
from canvass.sources.tables import materialize, replace_table


def top_candidates_by_place(
    spark: SparkSession, folder: str, profile: Profile = DEFAULT
) -> DataFrame:
    """Return the top three candidates per settlement and election, including ties."""
    return candidates.rank_candidates_by_place(
        Scrape(spark, folder, profile).candidate_votes
    )


def runoff_outcomes(
    spark: SparkSession, folder: str, profile: Profile = DEFAULT
) -> DataFrame:
    """Report whether each settlement's first-round leader also led the second round."""
    return candidates.compute_runoff_outcomes(
        Scrape(spark, folder, profile).candidate_votes
    )


def candidate_careers(
    spark: SparkSession, folder: str, profile: Profile = DEFAULT
) -> DataFrame:
    """Summarize each candidate's election years, votes and changes of organization."""
    return candidates.summarize_careers(Scrape(spark, folder, profile).candidate_votes)


def approx_distinct_names(
    spark: SparkSession, folder: str, profile: Profile = DEFAULT
) -> DataFrame:
    """Estimate distinct candidate and organization counts per election and region, and overall."""
    return candidates.estimate_distinct_names(
        Scrape(spark, folder, profile).located_sums("candidate_cid", "org_nid")
    )


def similar_candidate_names(
    spark: SparkSession, folder: str, profile: Profile = DEFAULT
) -> DataFrame:
    """Find pairs of candidate names that are likely spelling variants of the same name."""
    return candidates.find_similar_names(
        build_table(Scrape(spark, folder, profile), "candidate")
    )


def resolve_candidate_identities(
    spark: SparkSession, folder: str, profile: Profile = DEFAULT
) -> DataFrame:
    """Assign one ID per person, merging spelling variants and disambiguating people with the same name."""
    votes = Scrape(spark, folder, profile).located_sums(
        "candidate_cid", "org_nid", how="left"
    )
    return candidates.resolve_identities(votes.dropna(subset="candidate_cid"))


def constituency_winners(
    spark: SparkSession, folder: str, profile: Profile = DEFAULT
) -> DataFrame:
    """Infer single-member constituencies from the candidates on each ballot and return their winners."""
    candidate_votes = Scrape(spark, folder, profile).candidate_votes
    candidate_runs = materialize(
        candidate_votes.select(
            "precinct_pid",
            "is_individual",
            "election_year",
            "held_date",
            *CONTESTANT_KEY,
            "votes",
        )
    )
    precinct_constituencies = replace_table(
        candidates.infer_constituencies(candidate_runs),
        f"{create_scratch_folder(spark)}/precinct_constituency",
    )
    return candidates.find_constituency_winners(candidate_runs, precinct_constituencies)
