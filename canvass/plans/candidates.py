"""Candidate results, career summaries and entity resolution of ballot names.

``candidate_votes`` always has one row per precinct, candidate and organization, with ``votes``,
``n_records`` and the precinct's metadata.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_if,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    lit,
    max_by,
    sha1,
    struct,
    substring,
    to_json,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from canvass.functions.names import person_key
from canvass.functions.tallies import top_by_votes, safe_ratio
from canvass.functions.text import trigrams
from canvass.operators.graphs import (
    link_members_sharing_two_items,
    index_members,
    with_connected_component,
)
from canvass.operators.joins import join_group_stats, lookup_join, with_group_aggregates
from canvass.operators.key_sets import KeySet
from canvass.operators.ordering import top_k_per_group
from canvass.operators.reshape import union_all
from canvass.operators.similarity import find_jaccard_pairs, typo_signatures
from canvass.plans.precincts import PLACE_KEY
from canvass.sources.tables import materialize, single_row_df

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
SKETCH_PRECISION = 14

# Minimum name length for typo matching. In shorter names, a one-letter change is too often a different name.
MIN_TYPO_LENGTH = 8

CANDIDACY_KEY = ("candidate_cid", "election_year", *PLACE_KEY, "org_nid")
PERSON_ID_DIGITS = 24

CONTESTANT_KEY = ("candidate_cid", "org_nid")


def rank_candidates_by_place(candidate_votes: DataFrame, k: int = 3) -> DataFrame:
    """Return the top ``k`` candidates by votes per place and election. Ties share a rank and are all kept."""
    contest_keys = ["eid", *PLACE_KEY]
    candidate_totals = candidate_votes.groupBy(*contest_keys, "candidate_cid").agg(
        F.sum("votes").alias("votes")
    )
    contest_totals = candidate_totals.groupBy(*contest_keys).agg(
        F.sum("votes").alias("total")
    )
    top_candidates = join_group_stats(
        top_k_per_group(
            candidate_totals, contest_keys, [desc("votes")], k, with_ties=True
        ),
        contest_totals,
        contest_keys,
    )
    return top_candidates.withColumn(
        "share", safe_ratio(col("votes"), col("total"))
    ).drop("total")


def compute_runoff_outcomes(candidate_votes: DataFrame) -> DataFrame:
    """Return the leading candidate in each round, for every year and place that had two rounds."""
    contest_keys = ["election_year", *PLACE_KEY]
    round_filters = {"first": ~col("is_second_round"), "second": col("is_second_round")}
    candidate_totals = (
        candidate_votes.filter("is_individual")
        .groupBy(*contest_keys, "candidate_cid")
        .agg(
            *(
                F.sum(when(in_round, col("votes"))).alias(round_name)
                for round_name, in_round in round_filters.items()
            )
        )
    )
    leader_aggs = []
    for round_name in round_filters:
        leader_aggs.append(
            top_by_votes(col("candidate_cid"), col(round_name)).alias(
                f"{round_name}_leader"
            )
        )
        leader_aggs.append(F.max(round_name).alias(f"{round_name}_leader_votes"))
    outcomes = candidate_totals.groupBy(*contest_keys).agg(*leader_aggs).dropna()
    return outcomes.withColumn(
        "lead_changed", col("first_leader") != col("second_leader")
    )


def summarize_careers(candidate_votes: DataFrame) -> DataFrame:
    """Summarize each candidate name's active years, total votes and changes in its top organization by votes."""
    year = col("election_year")
    org = col("org_nid")
    return (
        candidate_votes.groupBy("candidate_cid", year, org)
        .agg(F.sum("votes").alias("votes"))
        .groupBy("candidate_cid", year)
        .agg(
            top_by_votes(org, col("votes")).alias("org_nid"),
            F.sum("votes").alias("votes"),
        )
        .withColumn(
            "switched",
            org != lag(org).over(Window.partitionBy("candidate_cid").orderBy(year)),
        )
        .groupBy("candidate_cid")
        .agg(
            F.min(year).alias("first_year"),
            F.max(year).alias("last_year"),
            count("*").cast("int").alias("n_years"),
            F.sum("votes").alias("votes"),
            max_by(org, year).alias("last_org_nid"),
            count_if("switched").cast("int").alias("n_switches"),
        )
    )


def estimate_distinct_names(located_sums: DataFrame) -> DataFrame:
    """Estimate distinct candidate and organization counts per election and region, per election, and overall.

    The rollup merges the regional HyperLogLog sketches, so names are never shuffled or double-counted.
    """
    name_columns = {"n_candidates": col("candidate_cid"), "n_orgs": col("org_nid")}
    # Sketches ignore empty strings, so add a prefix to count the empty name too.
    sketches = [
        hll_sketch_agg(concat(lit(":"), name), SKETCH_PRECISION).alias(metric)
        for metric, name in name_columns.items()
    ]
    region_sketches = located_sums.groupBy("eid", "region_name").agg(
        F.sum("n_records").alias("n_records"), *sketches
    )
    estimates = (
        hll_sketch_estimate(hll_union_agg(metric)).alias(metric)
        for metric in name_columns
    )
    rollup_df = region_sketches.rollup("eid", "region_name").agg(
        F.sum("n_records").alias("n_records"), *estimates
    )
    # A rollup of an empty DataFrame has no grand total row, so add a row of zeros as a fallback.
    zero_total_df = single_row_df(rollup_df.sparkSession, lit(0).alias("n_records"))
    metric_aggs = (
        zeroifnull(F.max(metric)).alias(metric)
        for metric in ("n_records", *name_columns)
    )
    return (
        union_all([rollup_df, zero_total_df])
        .groupBy("eid", "region_name")
        .agg(*metric_aggs)
    )


def find_similar_names(
    candidates: DataFrame, threshold: Fraction = Fraction(7, 10)
) -> DataFrame:
    """Find all pairs of names whose trigram Jaccard similarity is at least ``threshold``."""
    return find_jaccard_pairs(candidates, trigrams, threshold).toDF(
        "cid_a", "cid_b", "similarity"
    )


def _extract_candidacies(candidate_votes: DataFrame) -> DataFrame:
    """Return candidacies with a normalized ``name`` and a graph ``node`` id derived from the name and place."""
    ballot_name_window = Window.partitionBy("precinct_pid", "name")
    candidacies = materialize(
        candidate_votes.withColumn("name", person_key(col("candidate_cid")))
        .withColumn(
            "has_twin",
            F.min("org_nid").over(ballot_name_window)
            != F.max("org_nid").over(ballot_name_window),
        )
        .groupBy(*CANDIDACY_KEY, "name")
        .agg(
            F.sum("n_records").alias("n_records"),
            F.sum("votes").alias("votes"),
            bool_or("has_twin").alias("has_twin"),
        )
    )
    needs_org = col("is_shared") | col("election_year").isNull()
    node_id = sha1(to_json(array("name", *PLACE_KEY, when(needs_org, col("org_nid")))))
    return with_group_aggregates(
        candidacies, ["name", *PLACE_KEY], is_shared=bool_or("has_twin")
    ).withColumn("node", node_id)


def _filter_duplicated(rows: DataFrame, column: str) -> DataFrame:
    """Materialize the rows whose ``column`` value occurs more than once. Only that column is shuffled to find them."""
    duplicate_keys = KeySet.of(
        rows.groupBy(column).count().filter("count > 1").select(column)
    )
    return materialize(duplicate_keys.pick(rows, column))


def _link_same_person(candidacies: DataFrame) -> DataFrame:
    """Link each node to the smallest node with the same match key, avoiding pairwise comparisons."""
    located_df = candidacies.dropna(subset="election_year")
    blocking_key = xxhash64("election_year", "org_nid", *PLACE_KEY).alias("ticket")
    # Skip singletons: a name alone in its block has no typo match, and a unique match key produces no edge.
    blocked_df = _filter_duplicated(
        located_df.select("node", "name", blocking_key), "ticket"
    )
    signatures_df = typo_signatures(
        blocked_df.select("node", "name").distinct(), "node", "name", MIN_TYPO_LENGTH
    )
    fuzzy_keys = blocked_df.join(signatures_df, "node").select(
        "node", xxhash64("ticket", "signature").alias("clue")
    )
    exact_keys = located_df.select("node", xxhash64("election_year", "org_nid", "name"))
    match_keys = _filter_duplicated(materialize(fuzzy_keys.union(exact_keys)), "clue")
    key_stats = match_keys.groupBy("clue").agg(
        F.min("node").alias("first"), F.max("node").alias("last")
    )
    edges = join_group_stats(
        match_keys, key_stats.filter("first <> last"), ["clue"]
    ).select("node", "first")

    min_node_by_name_org = located_df.groupBy("name", "org_nid").agg(
        F.min("node").alias("first")
    )
    unlocated_matches = candidacies.filter("election_year IS NULL").join(
        min_node_by_name_org, ["name", "org_nid"]
    )
    return edges.union(unlocated_matches.select("node", "first"))


def resolve_identities(candidate_votes: DataFrame) -> DataFrame:
    """Assign a person id and canonical name to each candidacy (ballot name, year, place and organization).

    Name matching ignores case, accents, spacing, punctuation and titles. Candidacies resolve to the same
    person if they are transitively connected by these rules:

    * the same name in the same place, unless it appears twice on one ballot there, in which case the
      organization must also match;
    * the same name, organization and year, since a constituency spans multiple places;
    * names one typo apart with the same organization, year and place.

    A candidacy from a page without metadata has a null year and place. It is assigned to one person with the
    same name and organization, if any, and never merges two people.
    """
    candidacies = materialize(_extract_candidacies(candidate_votes))
    clustered_df = with_connected_component(
        candidacies, "node", _link_same_person(candidacies)
    )
    canonical_names = (
        clustered_df.groupBy("component", "candidate_cid")
        .agg(F.sum("n_records").alias("n_records"))
        .groupBy("component")
        .agg(top_by_votes(col("candidate_cid"), col("n_records")).alias("person_name"))
    )
    person_id = concat(lit("pe-"), substring("component", 1, PERSON_ID_DIGITS)).alias(
        "person_id"
    )
    return join_group_stats(clustered_df, canonical_names, ["component"]).select(
        *CANDIDACY_KEY, person_id, "person_name", "n_records", "votes"
    )


def infer_constituencies(candidate_votes: DataFrame) -> DataFrame:
    """Infer the constituency (``first_pid``) of each candidate-ballot precinct, since the source doesn't provide it.

    A contestant is a candidate and organization pair. Precincts that share two contestants in the same year
    voted on the same seat; a single shared contestant could be two people with the same name.
    """
    individual_votes = candidate_votes.filter("is_individual")
    contestant_hash = unhex(sha1(to_json(struct("election_year", *CONTESTANT_KEY))))
    ballots = individual_votes.select("precinct_pid", contestant_hash)
    # Each connected components iteration shuffles the edges, so use integer ids instead of URLs.
    indexed_df = index_members(ballots)
    clustered_df = materialize(
        with_connected_component(
            indexed_df.drop("n_items"),
            "number",
            link_members_sharing_two_items(ballots, indexed_df),
        )
    )
    labeled_df = with_group_aggregates(
        clustered_df, ["component"], ["number"], first_pid=F.min("member")
    )
    precincts = individual_votes.select(
        "precinct_pid", "election_year", "held_date"
    ).distinct()
    assigned_df = precincts.join(
        labeled_df.selectExpr("member AS precinct_pid", "first_pid"),
        "precinct_pid",
        "left",
    )
    return assigned_df.withColumn("first_pid", coalesce("first_pid", "precinct_pid"))


def find_constituency_winners(
    candidate_votes: DataFrame, constituency_precincts: DataFrame
) -> DataFrame:
    """Return each constituency's top contestant on its last polling day, with the ``margin`` over the runner-up."""
    seats = constituency_precincts.groupBy("first_pid", "election_year").agg(
        count("*").alias("n_precincts"), F.max("held_date").alias("decided_on")
    )
    precinct_seats = lookup_join(
        constituency_precincts.drop("election_year"),
        seats,
        "first_pid",
        ["precinct_pid"],
    )
    seat_keys = ["first_pid", "election_year", "n_precincts", "decided_on"]
    contestant_totals = (
        candidate_votes.select("precinct_pid", *CONTESTANT_KEY, "votes")
        .join(precinct_seats.filter("held_date = decided_on"), "precinct_pid")
        .groupBy(*seat_keys, *CONTESTANT_KEY)
        .agg(F.sum("votes").alias("votes"))
    )

    def value_at_rank(rank: int, column: str) -> Column:
        return F.max(when(col("standing") == rank, col(column)))

    return (
        top_k_per_group(
            contestant_totals, seat_keys, [desc("votes"), *CONTESTANT_KEY], 2
        )
        .groupBy(*seat_keys)
        .agg(
            value_at_rank(1, "candidate_cid").alias("winner_cid"),
            value_at_rank(1, "org_nid").alias("winner_nid"),
            value_at_rank(1, "votes").alias("winner_votes"),
            (value_at_rank(1, "votes") - value_at_rank(2, "votes")).alias("margin"),
        )
    )
