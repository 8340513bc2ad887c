"""Build one complete model from the converted cells, the stored crawl and the revision feed."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, min_by

from canvass.jobs.load import Load
from canvass.jobs.releases import Release
from canvass.operators.cells import CELL_COLUMNS, cells_of_pages
from canvass.operators.key_sets import KeySet
from canvass.operators.ordering import latest
from canvass.operators.reshape import union_all
from canvass.plans import crawl, revisions
from canvass.plans.crawl import FETCH_ORDER
from canvass.plans.scrape import Scrape
from canvass.plans.model import SNAPSHOT_SCHEMAS, PAGE_VERSIONS_TABLE
from canvass.session import run_concurrently
from canvass.sources.tables import materialize, read_table

PAGE_SOURCES = "page_sources"
# Sources of a page's cells, highest priority first. A page that appears only in the metadata is "missing".
SOURCE_PRIORITY = ("revision", "converted", "crawl", "missing")


def consolidate(scrape: Scrape, output: str) -> Release:
    """Publish a release that takes each page exclusively from its highest-priority source.

    A page withdrawn by its latest revision has no cells. Crawled pages are parsed only if no higher-priority source
    has them. The release stores each page's source and version; see :func:`read_page_sources`.
    """
    latest_revisions = materialize(
        revisions.get_latest_revisions(scrape.revisions).withColumnRenamed(
            "inst_url", "meta_id"
        )
    )
    fetches = crawl.filter_successful_fetches(scrape.fetches, "result", scrape.site)
    page_sources = materialize(_choose_sources(scrape, latest_revisions, fetches))
    get_converted_cells = partial(
        cells_of_pages, scrape.cells, latest_revisions.select("meta_id"), keep=False
    )
    cell_dfs = run_concurrently(
        scrape.spark,
        [get_converted_cells, partial(_parse_crawled_cells, fetches, page_sources)],
    )
    cells = union_all(
        df.select(*CELL_COLUMNS)
        for df in (
            *cell_dfs,
            revisions.explode_revision_cells(latest_revisions, "meta_id"),
        )
    )
    attachments = {
        PAGE_SOURCES: page_sources,
        PAGE_VERSIONS_TABLE: latest_revisions.select(
            *SNAPSHOT_SCHEMAS[PAGE_VERSIONS_TABLE]
        ),
    }
    Load(scrape.using(cells=cells), output, attachments=attachments).run()
    return Release.current(scrape.spark, output)


def read_page_sources(release: Release) -> DataFrame:
    """Read each page's ``source`` and ``version_id`` (its revision or fetch id) from a consolidated release."""
    return read_table(
        release.spark,
        release.path(PAGE_SOURCES),
        "meta_id string, source string, version_id bigint",
    )


def _choose_sources(
    scrape: Scrape, latest_revisions: DataFrame, fetches: DataFrame
) -> DataFrame:
    """Select each page's highest-priority source using only key columns, so no cell data or HTML is shuffled."""
    latest_fetches = latest(
        fetches.select("url", *FETCH_ORDER), ["url"], list(FETCH_ORDER)
    )
    source_dfs = [
        latest_revisions.selectExpr("meta_id", "revision_id AS version_id"),
        scrape.cells.select("meta_id"),
        latest_fetches.selectExpr("url AS meta_id", "fetch_id AS version_id"),
        scrape.precincts.select("meta_id"),
    ]
    ranked = union_all(
        pages.withColumn("rank", lit(rank)) for rank, pages in enumerate(source_dfs)
    )
    source = lit(list(SOURCE_PRIORITY))[F.min("rank")]
    version = min_by("version_id", "rank")
    return ranked.groupBy("meta_id").agg(
        source.alias("source"), version.alias("version_id")
    )


def _parse_crawled_cells(fetches: DataFrame, chosen: DataFrame) -> DataFrame:
    """Parse the pages sourced from the crawl. HTML is shuffled only to deduplicate fetches logged more than once."""
    fetch_ids = KeySet.of(chosen.filter("source = 'crawl'").select("version_id"))
    pages = fetch_ids.pick(fetches.select("url", *FETCH_ORDER, "html"), "fetch_id")
    duplicate_urls = KeySet.of(
        pages.groupBy("url").count().filter("count > 1").select("url")
    )
    deduplicated = duplicate_urls.omit(pages, "url").unionByName(
        latest(duplicate_urls.pick(pages, "url"), ["url"], list(FETCH_ORDER))
    )
    return materialize(crawl.page_cells(deduplicated), dense=True)
