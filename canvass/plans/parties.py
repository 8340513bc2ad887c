"""Party-level analyses across the changing coalitions in which parties run.

``org_votes`` always has one row per precinct and organization, with ``votes`` and the precinct's metadata.
Coalitions are exploded into their members only after their votes have been aggregated.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    col,
    count,
    count_distinct,
    explode,
    get,
    length,
    posexplode_outer,
    size,
    zeroifnull,
)

from canvass.functions.names import members, coalition_members
from canvass.functions.tallies import top_by_votes, sum_where
from canvass.operators.graphs import with_connected_component
from canvass.operators.joins import join_group_stats, salted_join
from canvass.operators.reshape import union_all
from canvass.operators.similarity import link_within_two_edits
from canvass.plans.precincts import PLACE_KEY, next_election_year
from canvass.sources.tables import materialize

# Distinct short abbreviations can be within two edits of each other, so shorter names are never treated as typos.
MIN_TYPO_LENGTH = 10

PLACE_YEAR_KEY = ("election_year", *PLACE_KEY)


def _explode_members(org_totals: DataFrame) -> DataFrame:
    """Return one row per distinct member, with its allocated votes as ``part``. A member listed twice gets double."""
    member_list = members(col("org_nid"))
    n_occurrences = size(member_list) - size(
        array_remove(member_list, col("party_pid"))
    )
    return org_totals.withColumn(
        "party_pid", explode(array_distinct(member_list))
    ).withColumns(
        {
            "is_alone": size(member_list) == 1,
            "part": col("votes") / size(member_list) * n_occurrences,
        }
    )


def compute_vote_totals(org_votes: DataFrame) -> DataFrame:
    """Compute each party's votes per election: alone, in coalitions, and with coalition votes split equally."""
    org_totals = org_votes.groupBy("eid", "org_nid").agg(F.sum("votes").alias("votes"))
    return (
        _explode_members(org_totals)
        .groupBy("eid", "party_pid")
        .agg(
            sum_where(col("is_alone"), col("votes")).alias("votes_alone"),
            sum_where(~col("is_alone"), col("votes")).alias("votes_in_coalitions"),
            F.sum("part").alias("votes_credited"),
        )
    )


def filter_first_round_lists(org_votes: DataFrame) -> DataFrame:
    """Keep the first-round list votes, the only ballot held in every place in every election year."""
    return org_votes.filter(~col("is_individual") & ~col("is_second_round"))


def sum_list_votes_by_place(org_votes: DataFrame) -> DataFrame:
    """Sum first-round list ``votes`` by year, place and organization, materialized for comparisons across years."""
    list_votes = filter_first_round_lists(org_votes)
    return materialize(
        list_votes.groupBy(*PLACE_YEAR_KEY, "org_nid").agg(
            F.sum("votes").alias("votes")
        )
    )


def compute_consecutive_shares(
    place_votes: DataFrame, allocated_votes: DataFrame, key_column: str
) -> DataFrame:
    """Compute ``previous_share`` and ``share`` per key, for places with votes in two consecutive election years.

    Args:
        place_votes: provides the election years and each place's vote total.
        allocated_votes: the ``part`` of that total per year, place and ``key_column``. A key absent in one year gets 0.
    """
    shifted_year_columns = {
        "election_year": next_election_year(place_votes),
        "previous_year": col("election_year"),
    }

    def union_with_previous_year(df: DataFrame, value_column: str) -> DataFrame:
        return union_all(
            [
                df,
                df.withColumns(shifted_year_columns).withColumnRenamed(
                    value_column, f"previous_{value_column}"
                ),
            ]
        )

    place_totals = (
        union_with_previous_year(place_votes, "votes")
        .groupBy(*PLACE_YEAR_KEY)
        .agg(
            F.max("previous_year").alias("previous_year"),
            F.sum("previous_votes").alias("previous_total"),
            F.sum("votes").alias("total"),
        )
        .filter("previous_total > 0 AND total > 0")
    )
    key_totals = (
        union_with_previous_year(allocated_votes, "part")
        .groupBy(*PLACE_YEAR_KEY, key_column)
        .agg(
            *(
                zeroifnull(F.sum(column)).alias(column)
                for column in ("previous_part", "part")
            )
        )
    )
    return join_group_stats(key_totals, place_totals, PLACE_YEAR_KEY).select(
        *PLACE_YEAR_KEY,
        key_column,
        "previous_year",
        (col("previous_part") / col("previous_total")).alias("previous_share"),
        (col("part") / col("total")).alias("share"),
    )


def compute_swing(org_votes: DataFrame) -> DataFrame:
    """Compute the change in each party's list vote share per place between consecutive election years."""
    place_votes = sum_list_votes_by_place(org_votes)
    shares = compute_consecutive_shares(
        place_votes, _explode_members(place_votes), "party_pid"
    )
    return shares.withColumn("swing", col("share") - col("previous_share"))


def coalition_partners(org_votes: DataFrame) -> DataFrame:
    """Return the pairs of parties that ran together. Pairs are exploded from each coalition to avoid a self-join."""
    coalitions = org_votes.groupBy("org_nid", "eid").agg(F.sum("votes").alias("votes"))
    return (
        coalitions.withColumn("partners", coalition_members(col("org_nid")))
        .select("*", posexplode_outer("partners").alias("position", "party_a"))
        .withColumn(
            "party_b",
            explode(F.slice("partners", col("position") + 2, size("partners"))),
        )
        .groupBy("party_a", "party_b")
        .agg(
            count_distinct("org_nid").alias("n_coalitions"),
            F.sum("votes").alias("votes"),
            count_distinct("eid").alias("n_elections"),
        )
    )


def _with_component_totals(parties: DataFrame, **aggregates: Column) -> DataFrame:
    """Add aggregates over each party's ``component``. The join is salted because one may contain most parties."""
    component_totals = parties.groupBy("component").agg(
        *(aggregate.alias(name) for name, aggregate in aggregates.items())
    )
    return salted_join(parties, component_totals, "component", ["party_pid"]).select(
        *parties.columns, *aggregates
    )


def find_blocs(spellings: DataFrame) -> DataFrame:
    """Group parties into connected components, with an edge from each party to its coalition's first member."""
    member_list = coalition_members(col("org_nid"))
    edges = materialize(
        spellings.select(
            explode(member_list).alias("party_pid"), get(member_list, 0).alias("first")
        )
    )
    parties = with_connected_component(
        edges.select("party_pid").distinct(), "party_pid", edges
    )
    return _with_component_totals(parties, bloc_size=count("*")).withColumnRenamed(
        "component", "bloc_pid"
    )


def count_party_records(spellings: DataFrame) -> DataFrame:
    """Count each party's vote records across all organizations that it is a member of."""
    member = explode(array_distinct(members(col("org_nid"))))
    return (
        spellings.withColumn("party_pid", member)
        .groupBy("party_pid")
        .agg(F.sum("n_records").alias("n_records"))
    )


def cluster_spellings(spellings: DataFrame) -> DataFrame:
    """Cluster party names transitively connected by typos, and add each cluster's most frequent spelling."""
    parties = materialize(count_party_records(spellings))
    typo_edges = link_within_two_edits(
        parties.select("party_pid").filter(length("party_pid") >= MIN_TYPO_LENGTH)
    )
    return _with_component_totals(
        with_connected_component(parties, "party_pid", typo_edges),
        usual_pid=top_by_votes(col("party_pid"), col("n_records")),
        cluster_size=count("*"),
    ).drop("component")
