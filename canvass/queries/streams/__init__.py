"""Queries that run a streaming job until it has processed all available input."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import md5

from canvass.plans.scrape import Scrape
from canvass.profiles import DEFAULT, Profile
from canvass.sources.files import create_scratch_folder
from canvass.streaming.fetches import (
    CrawlProgress,
    FetchHealth,
    LinkDiscovery,
    PageArchive,
    PageVotes,
)
from canvass.streaming.revisions import LeadChanges, LiveTally


def stream_page_archive(
    spark: SparkSession, folder: str, profile: Profile = DEFAULT
) -> DataFrame:
    """Return the incrementally updated archive of result pages, with the MD5 hash of each page's HTML."""
    archive = PageArchive(
        Scrape(spark, folder, profile), create_scratch_folder(spark)
    ).catch_up()
    return archive.withColumn("html_md5", md5("html")).drop("html")


def stream_link_discovery(
    spark: SparkSession, folder: str, profile: Profile = DEFAULT
) -> DataFrame:
    """Return the crawl queue of deduplicated URLs discovered in incoming pages."""
    return LinkDiscovery(
        Scrape(spark, folder, profile), create_scratch_folder(spark)
    ).catch_up()


def stream_crawl_progress(
    spark: SparkSession, folder: str, profile: Profile = DEFAULT
) -> DataFrame:
    """Return the number of result pages received per listing and the latest arrival time."""
    return CrawlProgress(
        Scrape(spark, folder, profile), create_scratch_folder(spark)
    ).catch_up()


def stream_pages_to_votes(
    spark: SparkSession, folder: str, profile: Profile = DEFAULT
) -> DataFrame:
    """Return each precinct's votes, replaced whenever a newer version of its page is fetched."""
    return PageVotes(
        Scrape(spark, folder, profile), create_scratch_folder(spark)
    ).catch_up()


def stream_fetch_health(
    spark: SparkSession, folder: str, profile: Profile = DEFAULT
) -> DataFrame:
    """Return the crawl's fetch, failure and byte counts per hour and page kind."""
    return FetchHealth(
        Scrape(spark, folder, profile), create_scratch_folder(spark)
    ).catch_up()


def stream_live_tally(
    spark: SparkSession, folder: str, profile: Profile = DEFAULT
) -> DataFrame:
    """Return national totals per election and organization, updated as revised pages arrive."""
    return LiveTally(
        Scrape(spark, folder, profile), create_scratch_folder(spark)
    ).catch_up()


def stream_lead_changes(
    spark: SparkSession, folder: str, profile: Profile = DEFAULT
) -> DataFrame:
    """Return the precincts where a revision changed the leading organization."""
    return LeadChanges(
        Scrape(spark, folder, profile), create_scratch_folder(spark)
    ).catch_up()
