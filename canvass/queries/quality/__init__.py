"""Data quality and completeness queries."""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from canvass.jobs.load import Load, interrupt_after
from canvass.jobs.releases import Edition, Release
from canvass.jobs.retract import retract_day
from canvass.operators.reshape import union_all
from canvass.plans import quality, recovery
from canvass.plans.model import CONSTRAINT_REPORT_TABLE, VIOLATIONS_TABLE
from canvass.plans.scrape import Scrape
from canvass.profiles import DEFAULT, Profile
from canvass.sources.files import create_scratch_folder
from canvass.sources.tables import collect_bounded


def check_constraints(
    spark: SparkSession, folder: str, profile: Profile = DEFAULT
) -> DataFrame:
    """Load the model and count the violations of each primary key, not-null and foreign key constraint."""
    output = create_scratch_folder(spark)
    Load(Scrape(spark, folder, profile), output).run()
    return Edition.current(spark, output).table(CONSTRAINT_REPORT_TABLE)


def constraint_violations(
    spark: SparkSession, folder: str, profile: Profile = DEFAULT
) -> DataFrame:
    """Load the model and return each value that violates a constraint, with its row count."""
    output = create_scratch_folder(spark)
    Load(Scrape(spark, folder, profile), output).run()
    return Edition.current(spark, output).table(VIOLATIONS_TABLE)


def recover_rejected_counts(
    spark: SparkSession, folder: str, profile: Profile = DEFAULT
) -> DataFrame:
    """Infer unparseable vote counts from each page's valid ballot total, or report why they cannot be recovered."""
    scrape = Scrape(spark, folder, profile).staged()
    return recovery.recover_counts(scrape.labelled, scrape.rulebook, profile)


def ballot_reconciliation(
    spark: SparkSession, folder: str, profile: Profile = DEFAULT
) -> DataFrame:
    """Find pages whose vote, ballot, turnout and electorate counts do not reconcile."""
    scrape = Scrape(spark, folder, profile)
    return quality.ballot_reconciliation(scrape.ballot_summaries, scrape.votes)


def input_coverage(
    spark: SparkSession, folder: str, profile: Profile = DEFAULT
) -> DataFrame:
    """Count pages per election by status: converted, fetched only, failed, missing or without metadata."""
    scrape = Scrape(spark, folder, profile)
    return quality.compute_input_coverage(
        scrape.cells, scrape.precincts, scrape.fetches
    )


def duplicate_result_pages(
    spark: SparkSession, folder: str, profile: Profile = DEFAULT
) -> DataFrame:
    """Find URLs with identical cell contents, whose votes are therefore double-counted."""
    return quality.find_duplicate_pages(Scrape(spark, folder, profile).cells)


def table_layout_census(
    spark: SparkSession, folder: str, profile: Profile = DEFAULT
) -> DataFrame:
    """Summarize the table layouts per election to detect schema drift in the source."""
    scrape = Scrape(spark, folder, profile)
    return quality.summarize_layouts(scrape.repaired, scrape.precincts)


def place_namesakes(
    spark: SparkSession, folder: str, profile: Profile = DEFAULT
) -> DataFrame:
    """Find key collisions, where distinct places share the same settlement key."""
    return quality.find_place_key_collisions(
        Scrape(spark, folder, profile).precincts, profile
    )
