"""Transformations on precinct metadata: election keys, tags, cross-year station linkage and audit sampling."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    coalesce,
    col,
    concat,
    get,
    inline,
    lit,
    md5,
    nullif,
    posexplode,
    struct,
    when,
    xxhash64,
)

from canvass.functions.keys import election_key
from canvass.functions.text import normalize_alphanumeric, split_tags
from canvass.operators.joins import join_group_stats
from canvass.operators.ordering import sample_groups_by_hash
from canvass.operators.reshape import build_indicator_columns, row_any
from canvass.profiles import Profile, Vocabulary
from canvass.sources.tables import collect_bounded

# Settlement names are not unique across regions, so places use a composite key.
PLACE_KEY = ("region_name", "main_name")

MAX_YEARS = 10_000


def with_election(metadata: DataFrame, profile: Profile) -> DataFrame:
    """Add each precinct's ``eid`` and ``election_year``."""
    eid = election_key(
        col("held_date"), col("is_individual"), col("is_second_round"), profile
    )
    return metadata.withColumns({"eid": eid, "election_year": F.year("held_date")})


def join_precinct_metadata(
    df: DataFrame, precincts: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join precinct metadata to ``df`` on ``precinct_pid``."""
    return df.join(
        precincts.withColumnRenamed("meta_id", "precinct_pid"), "precinct_pid", how
    )


def next_election_year(df: DataFrame) -> Column:
    """Return an expression mapping ``election_year`` to the next one in ``df``, or null for the latest year."""
    years = collect_bounded(
        df.select("election_year").distinct(), MAX_YEARS, "election years"
    )
    later_years = (when(col("election_year") < year, year) for (year,) in sorted(years))
    return coalesce(*later_years, lit(None).cast("int"))


def explode_tags(precincts: DataFrame) -> DataFrame:
    """Explode each precinct's ``info`` into one row per tag, keeping empty and duplicate tags."""
    return precincts.select(
        "meta_id", posexplode(split_tags(col("info"))).alias("tag_no", "tag")
    )


def has_external_vote_tag(vocabulary: Vocabulary) -> Column:
    """Return whether any of a precinct's tags exactly matches an external-vote term."""
    terms = lit(list(vocabulary.external)).cast("array<string>")
    return coalesce(arrays_overlap(split_tags(col("info")), terms), lit(False))


def tag_indicators(precincts: DataFrame, profile: Profile) -> DataFrame:
    """Return one row per precinct with a boolean column per profile tag, and ``any_external`` if any is set."""
    indicators = build_indicator_columns(col("tags"), dict(profile.indicator_tags))
    return (
        precincts.select("meta_id", split_tags(col("info")).alias("tags"))
        .withColumns(indicators)
        .withColumn("any_external", row_any(map(col, indicators)))
        .drop("tags")
    )


def link_stations_across_years(precincts: DataFrame) -> DataFrame:
    """Link each first-round precinct to the same station and ballot type in the previous election year.

    Stations move and are renumbered, so matches are ranked: address and number, then address only,
    then number only. Predecessors are deduplicated per join key before the join, so multiple stations
    at one address cannot cause fan-out.
    """
    address = col("address")
    number = col("loc_id")
    wildcard = lit("")
    match_rules = {
        "both": (address, number),
        "address": (address, wildcard),
        "number": (wildcard, number),
    }
    match_keys = [
        struct(
            lit(rank).alias("rank"),
            address_key.alias("address"),
            number_key.alias("number"),
        )
        for rank, (address_key, number_key) in enumerate(match_rules.values())
    ]
    stations = (
        precincts.filter(~col("is_second_round"))
        .withColumn("address", nullif(normalize_alphanumeric(col("loc")), lit("")))
        .select(
            "meta_id",
            "election_year",
            "is_individual",
            *PLACE_KEY,
            inline(array(*match_keys)),
        )
    )
    join_keys = [
        "address",
        "number",
        "rank",
        "election_year",
        "is_individual",
        *PLACE_KEY,
    ]
    predecessors = (
        stations.dropna(subset=["address", "number"])
        .withColumn("election_year", next_election_year(precincts))
        # min() on a string uses a sort-based aggregate; a leading hash avoids comparing every key column.
        .groupBy(xxhash64(*join_keys), *join_keys)
        .agg(F.min("meta_id").alias("previous_pid"))
    )
    match = when(col("previous_pid").isNotNull(), struct("rank", "previous_pid"))
    return (
        join_group_stats(stations, predecessors, join_keys, "left")
        .groupBy(col("meta_id").alias("pid"))
        .agg(F.min(match).alias("best"))
        .select(
            "pid",
            "best.previous_pid",
            coalesce(get(lit(list(match_rules)), "best.rank"), lit("none")).alias(
                "matched_on"
            ),
        )
    )


def draw_audit_sample(
    precincts: DataFrame, seed: str = "audit-1", one_in: int = 50
) -> DataFrame:
    """Draw a hash-based precinct sample, stratified by election and region and reproducible from the seed."""
    pid = col("meta_id")
    sample_hash = md5(concat(lit(f"{seed}:"), pid))
    hashed_precincts = precincts.select(
        pid.alias("pid"), "eid", "region_name", sample_hash.alias("ticket")
    )
    sample = sample_groups_by_hash(
        hashed_precincts, ["eid", "region_name"], ["ticket", "pid"], one_in
    )
    return sample.drop("ticket").withColumnRenamed("group_size", "stratum_size")
