"""Precinct-level turnout and its distribution."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    get,
    percentile_approx,
    try_divide,
)

from canvass.functions.tallies import ratio_bin, sum_where
from canvass.operators.joins import join_group_stats, lookup_join, salted_join
from canvass.operators.ordering import exact_median
from canvass.plans.precincts import PLACE_KEY
from canvass.plans.results import find_national_leaders
from canvass.sources.tables import materialize

PERCENTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}

# Median absolute deviation (MAD) of the standard normal distribution. Makes outlier scores comparable to z-scores.
NORMAL_MAD = 0.6745


def compute_precinct_turnouts(summaries: DataFrame, precincts: DataFrame) -> DataFrame:
    """Compute ``turnout`` per ``pid`` for precincts with a non-null voter count and a positive electorate."""
    valid_summaries = summaries.filter(
        col("appeared").isNotNull() & (col("eligible_voters") > 0)
    )
    joined = valid_summaries.join(precincts, "meta_id").withColumnRenamed(
        "meta_id", "pid"
    )
    return joined.withColumn("turnout", try_divide("appeared", "eligible_voters"))


def with_area_turnouts(turnouts: DataFrame) -> DataFrame:
    """Add place, region and country turnout columns to each precinct."""
    count_cols = ("appeared", "eligible_voters")
    turnouts = materialize(
        turnouts.select("pid", "eid", *PLACE_KEY, *count_cols, "turnout")
    )
    place_totals = turnouts.groupBy("eid", *PLACE_KEY).agg(
        *(F.sum(column).alias(column) for column in count_cols)
    )
    turnout_rate = F.sum("appeared") / F.sum("eligible_voters")
    # Join the region and country aggregates at place level first, so the precincts are joined only once.
    areas = place_totals.select(
        "eid",
        *PLACE_KEY,
        (col("appeared") / col("eligible_voters")).alias("place_turnout")
    )
    for name, keys in {
        "region_turnout": ["eid", "region_name"],
        "country_turnout": ["eid"],
    }.items():
        areas = join_group_stats(
            areas, place_totals.groupBy(*keys).agg(turnout_rate.alias(name)), keys
        )
    return salted_join(turnouts, areas, ["eid", *PLACE_KEY], ["pid"]).select(
        *turnouts.columns, *areas.columns[3:]
    )


def compute_quantiles(turnouts: DataFrame) -> DataFrame:
    """Compute approximate turnout percentiles per election, with a rank error of at most 0.1%."""
    percentiles = percentile_approx(
        "turnout", list(PERCENTILES.values()), accuracy=1000
    )
    per_election = turnouts.groupBy("eid").agg(
        count("*").alias("n_precincts"), percentiles.alias("values")
    )
    return per_election.withColumns(
        {name: get("values", i) for i, name in enumerate(PERCENTILES)}
    ).drop("values")


def find_outliers(turnouts: DataFrame, threshold: float = 3.5) -> DataFrame:
    """Return precincts whose absolute modified z-score for turnout exceeds ``threshold``.

    Scores use the median and median absolute deviation of each election and region.
    """
    region_keys = ["eid", "region_name"]
    deviation = col("turnout") - col("median_turnout")
    df = materialize(turnouts.select("pid", *region_keys, "turnout"))
    medians = exact_median(df, region_keys, "turnout").withColumnRenamed(
        "median", "median_turnout"
    )
    df = lookup_join(df, materialize(medians), region_keys, ["pid"]).withColumn(
        "distance", F.abs(deviation)
    )
    mads = exact_median(df, region_keys, "distance").withColumnRenamed("median", "mad")
    score = try_divide(NORMAL_MAD * deviation, col("mad"))
    outliers = lookup_join(df, materialize(mads), region_keys, ["pid"]).filter(
        F.abs(score) > threshold
    )
    return outliers.select(
        "pid", "eid", "turnout", "median_turnout", "mad", score.alias("score")
    )


def build_share_histogram(
    turnout_fractions: DataFrame, org_votes: DataFrame, bins: int = 20
) -> DataFrame:
    """Build a 2D histogram of precincts per election, binned by turnout and the national leader's vote share.

    Ballot stuffing appears as a tail towards high turnout and high vote share.
    """
    shares = (
        org_votes.join(broadcast(find_national_leaders(org_votes)), "eid")
        .groupBy(col("precinct_pid").alias("meta_id"), "eid", "leader_nid")
        .agg(
            sum_where(col("org_nid") == col("leader_nid"), col("votes")).alias(
                "leader_votes"
            ),
            F.sum("votes").alias("total"),
        )
    )
    turnout_bin = ratio_bin(col("numerator"), col("denominator"), bins)
    share_bin = ratio_bin(col("leader_votes"), col("total"), bins)
    return (
        turnout_fractions.join(shares, "meta_id")
        .groupBy(
            "eid",
            turnout_bin.alias("turnout_bin"),
            share_bin.alias("share_bin"),
            "leader_nid",
        )
        .agg(count("*").alias("n_precincts"))
        .dropna()
    )
