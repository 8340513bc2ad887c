"""Election result aggregations: vote rollups, winners, seat allocation and related statistics.

``org_votes`` always has one row per precinct and organization, with ``votes`` and the precinct's metadata.
DataFrames with one row per election are broadcast, since a calendar year has at most four elections.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    broadcast,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    grouping,
    lit,
    min_by,
    sequence,
    sort_array,
    struct,
    when,
)

from canvass.functions.tallies import top_by_votes, safe_ratio, sum_where
from canvass.operators.joins import with_group_aggregates
from canvass.operators.ordering import top_k_per_group
from canvass.plans.precincts import (
    PLACE_KEY,
    has_external_vote_tag,
    join_precinct_metadata,
)
from canvass.profiles import Vocabulary


def rollup(org_votes: DataFrame) -> DataFrame:
    """Roll up votes, precinct counts and vote share per election and organization by place, region and country."""
    grouping_sets = [["eid", "org_nid", *PLACE_KEY[:depth]] for depth in (2, 1, 0)]
    level = when(grouping("region_name") == 1, "country").when(
        grouping("main_name") == 1, "region"
    )
    area_votes = org_votes.groupingSets(grouping_sets, *grouping_sets[0]).agg(
        level.otherwise("place").alias("area_level"),
        F.sum("votes").alias("votes"),
        count("*").alias("n_precincts"),
    )
    share = safe_ratio(col("votes"), col("total")).alias("share")
    return with_group_aggregates(
        area_votes, ["eid", *PLACE_KEY], total=F.sum("votes")
    ).select("eid", "area_level", *PLACE_KEY, "org_nid", "votes", "n_precincts", share)


def _sum_national_votes(org_votes: DataFrame) -> DataFrame:
    return org_votes.groupBy("eid", "org_nid").agg(F.sum("votes").alias("votes"))


def find_national_leaders(org_votes: DataFrame) -> DataFrame:
    """Return the organization with the most votes in each election, as ``leader_nid``."""
    return (
        _sum_national_votes(org_votes)
        .groupBy("eid")
        .agg(top_by_votes(col("org_nid"), col("votes")).alias("leader_nid"))
    )


def precinct_winners(precinct_org_votes: DataFrame, precincts: DataFrame) -> DataFrame:
    """Return each precinct's winner and runner-up, and the margin between them."""
    top_two = top_k_per_group(
        precinct_org_votes, ["precinct_pid"], [desc("votes"), "org_nid"], 2
    )
    org_result = struct("org_nid", "votes")
    leaders = top_two.groupBy("precinct_pid").agg(
        min_by(org_result, "standing").alias("first"),
        F.max(when(col("standing") == 2, org_result)).alias("second"),
    )
    totals = precinct_org_votes.groupBy("precinct_pid").agg(
        F.sum("votes").alias("total_votes")
    )
    return join_precinct_metadata(
        leaders.join(totals, "precinct_pid"), precincts
    ).select(
        "precinct_pid",
        "eid",
        col("first.org_nid").alias("winner_nid"),
        col("first.votes").alias("winner_votes"),
        col("second.org_nid").alias("runner_up_nid"),
        (col("first.votes") - col("second.votes")).alias("margin"),
        "total_votes",
    )


def precinct_results_wide(org_votes: DataFrame, n_columns: int = 5) -> DataFrame:
    """Pivot to one row per precinct, with a column for each of the election's top organizations and one for the rest."""
    ranked_orgs = top_k_per_group(
        _sum_national_votes(org_votes), ["eid"], [desc("votes"), "org_nid"], n_columns
    )
    orgs_by_rank = sort_array(collect_list(struct("standing", "org_nid")))["org_nid"]
    rank, votes = col("standing"), col("votes")
    top_orgs = broadcast(ranked_orgs.groupBy("eid").agg(orgs_by_rank.alias("top_orgs")))
    return (
        org_votes.join(top_orgs, "eid")
        .withColumn("standing", array_position("top_orgs", col("org_nid")))
        .groupBy("precinct_pid", "eid", "top_orgs")
        .agg(
            *(
                F.sum(when(rank == n, votes)).alias(f"votes_{n}")
                for n in range(1, n_columns + 1)
            ),
            sum_where(rank == 0, votes).alias("votes_other"),
        )
    )


def compute_split_ticket_gap(org_votes: DataFrame) -> DataFrame:
    """Compute candidate votes minus list votes for organizations on both ballots at the same station and date."""
    is_individual = col("is_individual")
    votes = col("votes")
    return (
        org_votes.filter(col("loc_id").isNotNull())
        .groupBy("held_date", *PLACE_KEY, "loc_id", "org_nid")
        .agg(
            F.sum(when(is_individual, votes)).alias("candidate_votes"),
            F.sum(when(~is_individual, votes)).alias("list_votes"),
        )
        .withColumn("gap", col("candidate_votes") - col("list_votes"))
        .dropna(subset="gap")
    )


def external_vote_effect(
    precinct_org_votes: DataFrame, precincts: DataFrame, vocabulary: Vocabulary
) -> DataFrame:
    """Compare each organization's votes and share between precincts that count external votes and the rest."""
    flagged_precincts = precincts.select(
        "meta_id", "eid", has_external_vote_tag(vocabulary).alias("is_external")
    )
    segments = {"external": col("is_external"), "local": ~col("is_external")}
    org_totals = (
        join_precinct_metadata(precinct_org_votes, flagged_precincts)
        .groupBy("eid", "org_nid")
        .agg(
            *(
                sum_where(condition, col("votes")).alias(f"votes_{name}")
                for name, condition in segments.items()
            )
        )
    )
    election_totals = org_totals.groupBy("eid").agg(
        *(F.sum(f"votes_{name}").alias(f"total_{name}") for name in segments)
    )
    shares = (
        safe_ratio(col(f"votes_{name}"), col(f"total_{name}")).alias(f"share_{name}")
        for name in segments
    )
    return org_totals.join(broadcast(election_totals), "eid").select(
        *org_totals.columns, *shares
    )


def allocate_list_seats(org_votes: DataFrame, seats: int = 10) -> DataFrame:
    """Allocate each region's list seats using the D'Hondt method.

    Quotients are compared by integer part and then fractional part, which is exact for any vote count.
    Ties are broken by votes descending, then by organization name ascending.
    """
    district_key = ["eid", "region_name"]
    list_votes = (
        org_votes.filter(~col("is_individual"))
        .groupBy(*district_key, "org_nid")
        .agg(F.sum("votes").alias("votes"))
    )
    eligible_orgs = list_votes.filter(col("votes") > 0)
    org_divisors = eligible_orgs.withColumn(
        "divisor", explode(sequence(lit(1), lit(seats)))
    )
    quotient_order = [
        expr("votes DIV divisor").desc(),
        expr("votes % divisor / divisor").desc(),
    ]
    seats_won = top_k_per_group(
        org_divisors, district_key, [*quotient_order, desc("votes"), "org_nid"], seats
    )
    return (
        eligible_orgs.unionByName(seats_won, allowMissingColumns=True)
        .groupBy(*eligible_orgs.columns)
        .agg(count("divisor").cast("int").alias("seats"))
    )


def compute_fragmentation(org_votes: DataFrame) -> DataFrame:
    """Compute the effective number of organizations (1 / sum of squared vote shares) per election and place."""
    place_votes = org_votes.groupBy("eid", *PLACE_KEY, "org_nid").agg(
        F.sum("votes").alias("org_votes")
    )
    return (
        place_votes.filter(col("org_votes") > 0)
        .groupBy("eid", *PLACE_KEY)
        .agg(
            count("*").alias("n_orgs"),
            F.sum("org_votes").alias("votes"),
            (F.pow(F.sum("org_votes"), 2) / F.sum(F.pow("org_votes", 2))).alias(
                "effective_orgs"
            ),
        )
    )


def run_last_digit_test(
    votes: DataFrame, precincts: DataFrame, min_count: int = 100
) -> DataFrame:
    """Compute the chi-square statistic of last digits against a uniform distribution, per election and region.

    Only vote counts of at least ``min_count`` are included.
    """
    digits = (
        votes.filter(col("vote_count") >= min_count)
        .groupBy("precinct_pid", (col("vote_count") % 10).alias("digit"))
        .count()
    )
    digit_counts = array(
        *(sum_where(col("digit") == digit, col("count")) for digit in range(10))
    )
    expected = col("n_records") / 10
    chi_square = aggregate(
        "digit_counts", lit(0.0), lambda acc, n: acc + F.pow(n - expected, 2) / expected
    )
    return (
        join_precinct_metadata(digits, precincts)
        .groupBy("eid", "region_name")
        .agg(F.sum("count").alias("n_records"), digit_counts.alias("digit_counts"))
        .withColumn("chi_square", chi_square)
    )
