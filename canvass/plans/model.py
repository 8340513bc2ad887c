"""Schemas, constraints and builders for the ten tables of the relational model."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, when, zeroifnull

from canvass.functions.keys import place_key, place_level, precinct_name, vote_id_bucket
from canvass.functions.names import members
from canvass.operators.constraints import REPORT_COLUMNS, VIOLATION_COLUMNS, TableSpec
from canvass.operators.joins import join_within_group, lookup_join
from canvass.plans.cells import REJECTED_COLUMNS
from canvass.plans.precincts import PLACE_KEY, has_external_vote_tag
from canvass.plans.revisions import REVISION_ORDER
from canvass.profiles import Profile, Vocabulary
from canvass.sources.tables import row_counts

TABLE_SPECS = {
    "district_hierarchy": TableSpec(
        {"parent_gid": "string", "child_gid": "string"},
        foreign_keys={
            "parent_gid": "geographical_unit",
            "child_gid": "geographical_unit",
        },
    ),
    "geographical_unit": TableSpec(
        {"gid": "string", "name": "string", "level_info": "string"},
        key="gid",
        optional=("name", "level_info"),
    ),
    "election": TableSpec(
        {"eid": "string", "is_individual": "boolean", "start_date": "timestamp_ntz"},
        key="eid",
    ),
    "election_precinct": TableSpec(
        {
            "pid": "string",
            "name": "string",
            "geo_info": "string",
            "eligible_voters": "double",
            "external_votes": "boolean",
            "geo_parent_gid": "string",
            "election_eid": "string",
        },
        key="pid",
        optional=("eligible_voters",),
        foreign_keys={
            "geo_parent_gid": "geographical_unit",
            "election_eid": "election",
        },
    ),
    "vote_record": TableSpec(
        {
            "vid": "string",
            "vote_count": "bigint",
            "org_nid": "string",
            "precinct_pid": "string",
        },
        key="vid",
        foreign_keys={
            "org_nid": "nominating_organization",
            "precinct_pid": "election_precinct",
        },
    ),
    "candidate_run": TableSpec(
        {"vote_vid": "string", "candidate_cid": "string"},
        foreign_keys={"vote_vid": "vote_record", "candidate_cid": "candidate"},
    ),
    "candidate": TableSpec({"cid": "string"}, key="cid"),
    "nominating_organization": TableSpec({"nid": "string"}, key="nid"),
    "affiliation": TableSpec(
        {"party_pid": "string", "org_nid": "string"},
        foreign_keys={"party_pid": "party", "org_nid": "nominating_organization"},
    ),
    "party": TableSpec({"pid": "string"}, key="pid"),
}

# Data quality tables.
QUARANTINE_TABLE = "rejected_cells"
VIOLATIONS_TABLE = "constraint_violations"
CONSTRAINT_REPORT_TABLE = "constraint_report"

# Source data that the ten tables omit but updates need: names before hashing and normalization, and polling days.
PLACES_TABLE = "place_names"
PRECINCT_SOURCES_TABLE = "precinct_sources"
VOTE_SOURCES_TABLE = "vote_sources"
SUMMARY_SOURCES_TABLE = "summary_sources"

# The schema of every table in a stored model.
STORED_SCHEMAS = {
    **{name: spec.columns for name, spec in TABLE_SPECS.items()},
    QUARANTINE_TABLE: REJECTED_COLUMNS,
    VIOLATIONS_TABLE: VIOLATION_COLUMNS,
    CONSTRAINT_REPORT_TABLE: REPORT_COLUMNS,
    PLACES_TABLE: {
        "region_name": "string",
        "main_name": "string",
        "parent_gid": "string",
        "child_gid": "string",
    },
    PRECINCT_SOURCES_TABLE: {
        "meta_id": "string",
        "held_date": "timestamp_ntz",
        **dict.fromkeys(PLACE_KEY, "string"),
    },
    VOTE_SOURCES_TABLE: {
        "vid": "string",
        "vote_count": "bigint",
        "precinct_pid": "string",
        "raw_name": "string",
        "candidate_cid": "string",
    },
    SUMMARY_SOURCES_TABLE: {
        "meta_id": "string",
        "variable": "string",
        "amount": "bigint",
    },
}

# Change tracking after the initial conversion: each page's current revision in the model, and the pages that were
# ever retracted. These tables are empty until a job writes them.
PAGE_VERSIONS_TABLE = "page_versions"
RETRACTED_PAGES_TABLE = "retracted_pages"
SNAPSHOT_SCHEMAS = {
    **STORED_SCHEMAS,
    PAGE_VERSIONS_TABLE: {"meta_id": "string", **REVISION_ORDER},
    RETRACTED_PAGES_TABLE: {"meta_id": "string"},
}


def election(precincts: DataFrame) -> DataFrame:
    """Return one row per election and polling day. A repeat poll therefore produces a duplicate key."""
    return precincts.select(
        "eid", "is_individual", col("held_date").alias("start_date")
    ).distinct()


def build_places(precincts: DataFrame, profile: Profile) -> DataFrame:
    """Return the distinct (region, main unit) pairs with their keys."""
    return precincts.groupBy(*PLACE_KEY).agg(
        place_key(col("region_name"), "region", profile).alias("parent_gid"),
        place_key(col("main_name"), "main", profile).alias("child_gid"),
    )


def build_geographical_units(precincts: DataFrame, profile: Profile) -> list[DataFrame]:
    """Return the regions and the main units as one DataFrame per tier, each deduplicated by name."""
    name = col("name")
    return [
        precincts.select(col(f"{tier}_name").alias("name"))
        .distinct()
        .select(
            place_key(name, tier, profile).alias("gid"),
            name,
            place_level(name, tier, profile).alias("level_info"),
        )
        for tier in ("region", "main")
    ]


def district_hierarchy(precincts: DataFrame, profile: Profile) -> DataFrame:
    """Return one row per place, linking its region key (parent) to its main unit key (child)."""
    return build_places(precincts, profile).drop(*PLACE_KEY)


def with_electorate(
    precincts: DataFrame, summaries: DataFrame, vocabulary: Vocabulary
) -> DataFrame:
    """Add ``eligible_voters`` (null if the page doesn't report it) and the ``external_votes`` flag."""
    flagged = precincts.withColumn("external_votes", has_external_vote_tag(vocabulary))
    return flagged.join(
        summaries.select("meta_id", "eligible_voters"), "meta_id", "left"
    )


def election_precinct(
    precincts: DataFrame, summaries: DataFrame, vocabulary: Vocabulary, profile: Profile
) -> DataFrame:
    """Return one row per precinct that has metadata. Precincts belong to one election and are not reused."""
    return with_electorate(precincts, summaries, vocabulary).select(
        col("meta_id").alias("pid"),
        precinct_name(col("main_name"), col("loc_id")).alias("name"),
        col("loc").alias("geo_info"),
        "eligible_voters",
        "external_votes",
        place_key(col("main_name"), "main", profile).alias("geo_parent_gid"),
        col("eid").alias("election_eid"),
    )


def fill_nulls_with_zero(df: DataFrame) -> DataFrame:
    """Fill nulls in numeric and string columns with zero, matching the behavior of earlier releases."""
    return df.fillna(0).fillna("0")


def nominating_organization(spellings: DataFrame) -> DataFrame:
    """Return the distinct canonical organization names."""
    return spellings.select(col("org_nid").alias("nid")).distinct()


def build_affiliation(spellings: DataFrame) -> DataFrame:
    """Return one row per organization and listed member. A member listed twice produces two rows."""
    organizations = spellings.select("org_nid").distinct()
    return organizations.select(
        explode(members(col("org_nid"))).alias("party_pid"), "org_nid"
    )


def build_party(spellings: DataFrame) -> DataFrame:
    """Return the distinct member parties of all organizations."""
    return build_affiliation(spellings).select(col("party_pid").alias("pid")).distinct()


def candidate_run(numbered_votes: DataFrame) -> DataFrame:
    """Map each vote record to its candidate, skipping records without one."""
    candidate_runs = numbered_votes.filter(col("candidate_cid").isNotNull())
    return candidate_runs.select(col("vid").alias("vote_vid"), "candidate_cid")


def build_candidate(votes: DataFrame) -> DataFrame:
    """Return the distinct candidate names, without normalization."""
    return votes.select(col("candidate_cid").alias("cid")).dropna().distinct()


def join_candidate_runs_and_pages(
    records: DataFrame, candidate_runs: DataFrame, pages: DataFrame
) -> DataFrame:
    """Enrich vote records with ``candidate_cid`` and the columns of ``pages``, joined on ``precinct_pid``.

    Records are shuffled once, into buckets of consecutive ids. Candidate runs and pages are co-partitioned with them.
    """
    bucket = vote_id_bucket(col("vid"))
    records = records.withColumn("stretch", bucket)
    candidate_runs = candidate_runs.withColumnRenamed("vote_vid", "vid").withColumn(
        "stretch", bucket
    )
    precinct_buckets = records.select("precinct_pid", "stretch").filter(
        "precinct_pid IS NOT NULL AND stretch IS NOT NULL"
    )
    pages = lookup_join(precinct_buckets.distinct(), pages, "precinct_pid", ["stretch"])
    return join_within_group(
        join_within_group(records, candidate_runs, "stretch", "vid"),
        pages,
        "stretch",
        "precinct_pid",
    ).drop("stretch")


def compute_table_sizes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``table_name`` and ``n_rows`` for each model table, plus ``total_votes`` for ``vote_record``."""
    total_votes = tables["vote_record"].agg(zeroifnull(F.sum("vote_count"))).scalar()
    return row_counts(tables).withColumn(
        "total_votes", when(col("table_name") == "vote_record", total_votes)
    )
