"""Queries over a stored crawl: links, listings, result pages and the crawl frontier."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import md5, octet_length

from canvass.functions.urls import POLLING_DAY_PATTERN
from canvass.jobs.harvest import Harvest
from canvass.jobs.releases import Edition
from canvass.plans import cells, crawl, model
from canvass.plans.precincts import join_precinct_metadata
from canvass.plans.scrape import Scrape
from canvass.profiles import DEFAULT, Profile
from canvass.sources.files import create_scratch_folder
from canvass.sources.tables import row_counts


def _create_harvest(spark: SparkSession, folder: str, profile: Profile) -> Harvest:
    return Harvest(Scrape(spark, folder, profile), create_scratch_folder(spark))


def extract_links(
    spark: SparkSession, folder: str, profile: Profile = DEFAULT
) -> DataFrame:
    """Extract links that reference a polling day from each successful fetch, in document order."""
    return crawl.extract_matching_links(
        Scrape(spark, folder, profile).fetches, POLLING_DAY_PATTERN
    )


def letter_index_urls(
    spark: SparkSession, folder: str, profile: Profile = DEFAULT
) -> DataFrame:
    """Build the 26 letter index URLs for each polling day linked from the start page."""
    return _create_harvest(spark, folder, profile).letter_index_urls()


def settlement_links(
    spark: SparkSession, folder: str, profile: Profile = DEFAULT
) -> DataFrame:
    """Extract the station listing links from each letter index page."""
    return _create_harvest(spark, folder, profile).settlement_links()


def station_listing_rows(
    spark: SparkSession, folder: str, profile: Profile = DEFAULT
) -> DataFrame:
    """Return each listed station's link, address and tags, or the parse error for its row."""
    return _create_harvest(spark, folder, profile).station_listing_rows()


def result_page_urls(
    spark: SparkSession, folder: str, profile: Profile = DEFAULT
) -> DataFrame:
    """Build the two result page URLs for each listed station, in the format used for its polling day."""
    harvest = _create_harvest(spark, folder, profile)
    return harvest.result_page_urls(harvest.station_listing_rows())


def archive_result_pages(
    spark: SparkSession, folder: str, profile: Profile = DEFAULT
) -> DataFrame:
    """Archive the latest successful fetch of each result page, and report the size and MD5 of the stored HTML."""
    archive = _create_harvest(spark, folder, profile).archive_result_pages()
    digest_cols = {
        "n_bytes": octet_length("html").cast("bigint"),
        "html_md5": md5("html"),
    }
    return archive.withColumns(digest_cols).drop("html")


def crawl_frontier(
    spark: SparkSession, folder: str, profile: Profile = DEFAULT
) -> DataFrame:
    """Return every discovered URL with its page kind and state, so an interrupted crawl can resume."""
    harvest = _create_harvest(spark, folder, profile)
    fetches, site = harvest.fetches, harvest.site
    return harvest.crawl_frontier(
        letters=crawl.build_letter_urls(
            crawl.polling_days(fetches, site).distinct(), site
        ),
        listings=crawl.settlement_links(fetches, site),
        results=crawl.build_result_urls(
            crawl.parse_station_rows(crawl.get_latest_pages(fetches, "listing", site)),
            site,
        ),
    )


def crawl_harvest(
    spark: SparkSession, folder: str, profile: Profile = DEFAULT
) -> DataFrame:
    """Write the link, listing, archive and frontier tables for a full crawl, and report their row counts."""
    return row_counts(_create_harvest(spark, folder, profile).run())


def html_tables_to_cells(
    spark: SparkSession, folder: str, profile: Profile = DEFAULT
) -> DataFrame:
    """Parse the HTML tables of each result page into the long-format cell rows that the load job reads."""
    return (
        _create_harvest(spark, folder, profile)
        .result_cells()
        .withColumnRenamed("inst_url", "meta_id")
    )


def pages_to_votes(
    spark: SparkSession, folder: str, profile: Profile = DEFAULT
) -> DataFrame:
    """Aggregate votes per precinct and organization directly from the fetched pages."""
    harvest = _create_harvest(spark, folder, profile)
    vote_totals = join_precinct_metadata(
        cells.sum_votes_by_precinct(harvest.vote_record(), "org_nid"),
        harvest.scrape.precincts,
        "left",
    )
    return vote_totals.select("precinct_pid", "org_nid", "eid", "votes", "n_records")


def precinct_meta_from_pages(
    spark: SparkSession, folder: str, profile: Profile = DEFAULT
) -> DataFrame:
    """Derive each result page's metadata from the crawl, calendar and region list, flagging missing values."""
    return _create_harvest(spark, folder, profile).precinct_meta()


def crawl_to_model(
    spark: SparkSession, folder: str, profile: Profile = DEFAULT
) -> DataFrame:
    """Build the ten model tables from the stored crawl alone, and report their sizes and constraint violations."""
    harvest = _create_harvest(spark, folder, profile)
    table_sizes = model.compute_table_sizes(harvest.model())
    constraint_report = Edition.current(spark, harvest.output).table(
        model.CONSTRAINT_REPORT_TABLE
    )
    return table_sizes.join(
        constraint_report.groupBy("table_name").agg(
            F.sum("n_violations").alias("n_violations")
        ),
        "table_name",
    )


def page_version_history(
    spark: SparkSession, folder: str, profile: Profile = DEFAULT
) -> DataFrame:
    """Return each page's version history, with the validity period of each version."""
    return _create_harvest(spark, folder, profile).page_version_history()


def crawl_depth(
    spark: SparkSession, folder: str, profile: Profile = DEFAULT
) -> DataFrame:
    """Compute each stored page's link depth from the start page, or null if it is unreachable."""
    scrape = Scrape(spark, folder, profile)
    return crawl.compute_link_depths(scrape.fetches, scrape.site)
