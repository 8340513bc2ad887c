"""Data quality and completeness reports for the scraped data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    bit_xor,
    col,
    collect_set,
    conv,
    count,
    count_if,
    element_at,
    flatten,
    inline,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    to_json,
    when,
    xxhash64,
)

from canvass.functions.keys import election_key_or_unknown, place_key
from canvass.operators.cells import TABLE_KEY, group_into_blocks
from canvass.operators.joins import join_group_stats, with_group_aggregates
from canvass.operators.reshape import union_all
from canvass.plans.cells import has_conflicting_labels, sum_votes_by_precinct
from canvass.plans.crawl import is_good
from canvass.plans.precincts import PLACE_KEY, explode_tags
from canvass.profiles import Profile, Vocabulary

# Summary amounts are means, so comparisons must allow for floating-point rounding error.
TOLERANCE = 1e-6


def build_strict_load_report(
    labelled_cells: DataFrame,
    summary_cells: DataFrame,
    precincts: DataFrame,
    vocabulary: Vocabulary,
) -> DataFrame:
    """Count the violations of each of the four strict-load checks.

    No cell may be unparseable (``bad_count``) or have three organization labels (``three_labels``), and every
    electorate term (``missing_measure``) and external-vote tag (``missing_tag``) must occur.
    """

    def count_missing_terms(
        df: DataFrame, column: str, terms: tuple[str, ...], check_name: str
    ) -> DataFrame:
        matches = df.filter(col(column).isin(list(terms)))
        return matches.agg(
            (len(terms) - size(collect_set(column))).cast("bigint").alias(check_name)
        )

    violation_counts = [
        labelled_cells.agg(
            count_if(col("amount").isNull()).alias("bad_count"),
            count_if(has_conflicting_labels()).alias("three_labels"),
        ),
        count_missing_terms(
            summary_cells, "measure", vocabulary.electorate, "missing_measure"
        ),
        count_missing_terms(
            explode_tags(precincts), "tag", vocabulary.external, "missing_tag"
        ),
    ]
    report = union_all(
        df.unpivot([], None, "guard", "n_violations") for df in violation_counts
    )
    return report.withColumn("passed", col("n_violations") == 0)


def ballot_reconciliation(summaries: DataFrame, votes: DataFrame) -> DataFrame:
    """Return one row per page and failed check, with both compared values. Checks with a null value are skipped."""
    checks = {
        "votes_vs_valid": (col("votes").cast("double"), col("valid_ballots")),
        "ballots_vs_box": (
            col("valid_ballots") + col("invalid_ballots"),
            col("in_box"),
        ),
        "turnout_over_electorate": (col("appeared"), col("eligible_voters")),
    }
    comparisons = [
        struct(
            lit(name).alias("check_name"),
            left.alias("left_value"),
            right.alias("right_value"),
        )
        for name, (left, right) in checks.items()
    ]
    diff = col("left_value") - col("right_value")
    discrepancy = when(col("check_name") == "turnout_over_electorate", diff).otherwise(
        F.abs(diff)
    )
    totals = sum_votes_by_precinct(votes).withColumnRenamed("precinct_pid", "meta_id")
    pages = summaries.join(totals, "meta_id", "left")
    return pages.select("meta_id", inline(array(*comparisons))).filter(
        discrepancy >= TOLERANCE
    )


def compute_input_coverage(
    cells: DataFrame, precincts: DataFrame, fetches: DataFrame
) -> DataFrame:
    """Count pages per election and ingestion state: converted, fetched, failed, missing or without metadata."""
    progress_dfs = [
        precincts.select("meta_id", "eid", lit(0).alias("progress")),
        fetches.select(
            col("url").alias("meta_id"),
            when(is_good(), 2).otherwise(1).alias("progress"),
        ),
        cells.select("meta_id", lit(3).alias("progress")),
    ]
    state = lit(["missing", "fetch_failed", "fetched", "converted"])[F.max("progress")]
    pages = (
        union_all(progress_dfs)
        .distinct()
        .groupBy("meta_id")
        .agg(F.max("eid").alias("eid"), state.alias("state"))
    )
    has_metadata = col("eid").isNotNull()
    return (
        pages.filter(has_metadata | (col("state") == "converted"))
        .withColumn("state", when(has_metadata, col("state")).otherwise("no_metadata"))
        .groupBy(election_key_or_unknown(col("eid")).alias("eid"), "state")
        .agg(count("*").alias("n_pages"))
    )


def find_duplicate_pages(cells: DataFrame) -> DataFrame:
    """Return pages with identical sets of cells, along with each duplicate group's first URL and size.

    Each block of cells is hashed with SHA-256, and a page's fingerprint is the XOR of the first 240 bits
    of those hashes. XOR is order-independent and supports partial aggregation, so a whole page never
    has to be collected in one task.
    """
    digest = sha2(to_json(struct("table_no", sort_array("cells").alias("cells"))), 256)
    digest_chunks = [
        conv(substring("digest", start, 15), 16, 10).cast("bigint")
        for start in (1, 16, 31, 46)
    ]
    pages = (
        group_into_blocks(cells)
        .select(
            col("meta_id").alias("inst_url"),
            digest.alias("digest"),
            size("cells").alias("n_cells"),
        )
        .groupBy("inst_url")
        .agg(array(*map(bit_xor, digest_chunks), F.sum("n_cells")).alias("content"))
    )
    groups = pages.groupBy("content").agg(
        F.min("inst_url").alias("first_url"), count("*").alias("n_pages")
    )
    duplicates = join_group_stats(
        pages, groups.filter(col("n_pages") > 1), ["content"], spread_by=["inst_url"]
    )
    return duplicates.select(
        "inst_url", "first_url", "n_pages", element_at("content", -1).alias("n_cells")
    )


def summarize_layouts(repaired_blocks: DataFrame, precincts: DataFrame) -> DataFrame:
    """Return each election's distinct sets of column headers, with table and page counts and an example URL."""
    block_headers = sort_array(array_distinct("cells.variable"))
    headers = array_join(
        sort_array(array_distinct(flatten(collect_set(block_headers)))), " | "
    ).alias("headers")
    layouts = (
        repaired_blocks.groupBy(xxhash64(*TABLE_KEY), *TABLE_KEY)
        .agg(headers)
        .groupBy("meta_id", "headers")
        .count()
    )
    return (
        layouts.join(precincts, "meta_id", "left")
        .groupBy(election_key_or_unknown(col("eid")).alias("eid"), "headers")
        .agg(
            F.sum("count").alias("n_tables"),
            count("*").alias("n_pages"),
            F.min("meta_id").alias("example_url"),
        )
    )


def find_place_key_collisions(precincts: DataFrame, profile: Profile) -> DataFrame:
    """Return places whose key is not unique, due to either a shared name or a hash collision."""
    places = precincts.groupBy(*PLACE_KEY).agg(
        place_key(col("main_name"), "main", profile).alias("gid"),
        count("*").alias("n_precincts"),
    )
    cause = when(F.min("main_name") == F.max("main_name"), "namesake").otherwise(
        "hash_collision"
    )
    return with_group_aggregates(
        places, ["gid"], n_places=count("*"), cause=cause
    ).filter(col("n_places") > 1)
