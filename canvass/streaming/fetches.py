"""Streaming jobs that consume the fetch log of a running crawl."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, octet_length, zeroifnull
from pyspark.sql.streaming import DataStreamWriter

from canvass.functions.times import utc_hour_start
from canvass.functions.urls import page_kind
from canvass.plans import cells, crawl
from canvass.plans.crawl import FETCH_ORDER
from canvass.plans.scrape import Scrape
from canvass.sources.tables import read_table, temporary
from canvass.sources.upserts import UpsertTable
from canvass.streaming.job import StreamJob, TableJob
from canvass.streaming.state import LatestVersionTracker, track_group_completion

_PAGE_SCHEMA = {
    "url": "string",
    "fetch_id": "bigint",
    "fetched_at": "timestamp",
    "html": "string",
}


class LinkDiscovery(StreamJob):
    """Appends each URL to the crawl queue the first time it is discovered."""

    source = "fetched_pages"

    def read(self) -> DataFrame:
        return read_table(
            self.spark, f"{self.output}/crawl_queue", "url string, kind string"
        )

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        new_urls = crawl.discover_urls(stream_df, self.scrape.site).dropDuplicates()
        return new_urls.writeStream.format("parquet").option(
            "path", f"{self.output}/crawl_queue"
        )


class FetchHealth(TableJob):
    """Counts fetches, failures and bytes per UTC hour and page kind.

    The state store holds only fetch ids and running aggregates, not page content. Each micro-batch upserts only
    the affected hours.
    """

    source = "fetched_pages"
    output_mode = "update"

    def __init__(self, scrape: Scrape, output: str):
        key = {"hour_start": "timestamp", "kind": "string"}
        metrics = {"n_fetches": "bigint", "n_failed": "bigint", "n_bytes": "bigint"}
        super().__init__(
            scrape,
            output,
            UpsertTable(
                scrape.spark, f"{output}/fetch_health", key | metrics, list(key)
            ),
        )

    def _changes(self, stream_df: DataFrame) -> DataFrame:
        fetches = stream_df.select(
            "fetch_id",
            utc_hour_start(col("fetched_at")).alias("hour_start"),
            page_kind(col("url"), self.scrape.site).alias("kind"),
            (~crawl.is_good()).alias("failed"),
            zeroifnull(octet_length("html")).alias("size"),
        )
        return (
            fetches.dropDuplicates(["fetch_id"])
            .groupBy("hour_start", "kind")
            .agg(
                count("*").alias("n_fetches"),
                count_if("failed").alias("n_failed"),
                F.sum("size").alias("n_bytes"),
            )
        )

    def _store(self, changes: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch_id, changes)


class _LatestPagesJob(TableJob):
    """Tracks the latest successful fetch of each result page. The state holds its version, not its HTML."""

    source = "fetched_pages"
    output_mode = "update"
    versions = LatestVersionTracker("url", FETCH_ORDER)

    def _changes(self, stream_df: DataFrame) -> DataFrame:
        return self.versions.track(
            crawl.filter_successful_fetches(
                stream_df, "result", self.scrape.site
            ).select(*_PAGE_SCHEMA)
        )


class PageArchive(_LatestPagesJob):
    """Stores the latest successful fetch of each result page."""

    def __init__(self, scrape: Scrape, output: str):
        super().__init__(
            scrape,
            output,
            UpsertTable(scrape.spark, f"{output}/page_archive", _PAGE_SCHEMA, ["url"]),
        )

    def _store(self, changes: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch_id, self.versions.accepted(changes))


class PageVotes(_LatestPagesJob):
    """Keeps each precinct's votes per organization in sync with the latest successful fetch of its page."""

    def __init__(self, scrape: Scrape, output: str):
        schema = {
            "precinct_pid": "string",
            "org_nid": "string",
            "votes": "bigint",
            "fetch_id": "bigint",
        }
        super().__init__(
            scrape,
            output,
            UpsertTable(scrape.spark, f"{output}/page_votes", schema, ["precinct_pid"]),
        )
        self.quarantine = UpsertTable(
            self.spark,
            f"{output}/page_rejected_cells",
            cells.REJECTED_COLUMNS,
            ["meta_id"],
        )

    def _store(self, changes: DataFrame, batch_id: int) -> None:
        with (
            temporary(
                self.versions.accepted(changes).withColumn("precinct_pid", col("url"))
            ) as latest_pages,
            temporary(crawl.page_cells(latest_pages)) as page_cells,
            temporary(
                cells.label_cells(
                    cells.repair_headers(page_cells, self.profile), self.profile
                )
            ) as labelled,
        ):
            vote_totals = cells.sum_votes_by_precinct(
                cells.votes(labelled, self.scrape.rulebook), "org_nid"
            )
            fetch_ids = latest_pages.select("precinct_pid", "fetch_id")
            self.quarantine.upsert(
                batch_id,
                cells.get_rejected_cells(labelled),
                latest_pages.withColumnRenamed("url", "meta_id"),
            )
            self.table.upsert(
                batch_id,
                vote_totals.join(fetch_ids, "precinct_pid"),
                replaced=latest_pages,
            )


class CrawlProgress(TableJob):
    """Tracks how many of each listing's result pages have been fetched, including those fetched before the listing."""

    source = "fetched_pages"
    output_mode = "append"

    def __init__(self, scrape: Scrape, output: str):
        schema = {
            "listing_url": "string",
            "n_expected": "bigint",
            "n_fetched": "bigint",
            "completed_at": "timestamp",
        }
        progress = UpsertTable(
            scrape.spark, f"{output}/crawl_progress", schema, ["listing_url"]
        )
        super().__init__(scrape, output, progress)

    def _changes(self, stream_df: DataFrame) -> DataFrame:
        site = self.scrape.site
        links = crawl.build_result_urls(
            crawl.parse_station_rows(
                crawl.filter_successful_fetches(stream_df, "listing", site)
            ),
            site,
        )
        results = crawl.filter_successful_fetches(stream_df, "result", site)
        return track_group_completion(
            links.select("listing_url", "url"), results.select("url", "fetched_at")
        )

    def _store(self, changes: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch_id, changes.toDF(*self.table.columns))
