"""Parse a stored crawl into tables. Nothing is fetched, and malformed pages never fail a job."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from canvass.jobs.load import load_files, replace_one
from canvass.operators.reshape import union_all
from canvass.plans import crawl, page_metadata
from canvass.plans.model import QUARANTINE_TABLE
from canvass.plans.scrape import Scrape
from canvass.session import run_concurrently
from canvass.sources.inputs import input_path
from canvass.sources.tables import materialize, replace_table


class Harvest:
    """Writes the crawl tables to ``output``. Each method overwrites its tables and returns the main one as stored."""

    def __init__(self, scrape: Scrape, output: str):
        self.scrape = scrape
        self.output = output
        self.fetches = scrape.fetches
        self.site = scrape.site

    def run(self) -> dict[str, DataFrame]:
        """Route each page by type and write the link, listing, archive and frontier tables."""
        steps = {
            "letter_index_urls": self.letter_index_urls,
            "settlement_links": self.settlement_links,
            "station_listing_rows": self.station_listing_rows,
            "archive_result_pages": self.archive_result_pages,
        }
        tables = dict(zip(steps, run_concurrently(self.scrape.spark, steps.values())))
        tables["result_page_urls"] = self.result_page_urls(
            tables["station_listing_rows"]
        )
        tables["crawl_frontier"] = self.crawl_frontier(
            tables["letter_index_urls"],
            tables["settlement_links"],
            tables["result_page_urls"],
        )
        return tables

    def letter_index_urls(self) -> DataFrame:
        """Write the letter index URLs for every polling day on the start page."""
        days = crawl.polling_days(self.fetches, self.site).distinct()
        return self._replace(
            "letter_index_urls", crawl.build_letter_urls(days, self.site)
        )

    def settlement_links(self) -> DataFrame:
        """Write the station listing links found on the letter index pages."""
        return self._replace(
            "settlement_links", crawl.settlement_links(self.fetches, self.site)
        )

    def station_listing_rows(self) -> DataFrame:
        """Write the stations from the latest fetch of each listing, flagging malformed rows."""
        stations = crawl.parse_station_rows(
            crawl.get_latest_pages(self.fetches, "listing", self.site)
        )
        return self._replace("station_listing_rows", stations)

    def result_page_urls(self, stations: DataFrame) -> DataFrame:
        """Write the stations' result page URLs. Rows without a valid link go to ``rejected_stations``."""
        self._replace(
            "rejected_stations", crawl.find_invalid_stations(stations, self.site)
        )
        return self._replace(
            "result_page_urls", crawl.build_result_urls(stations, self.site)
        )

    def archive_result_pages(self) -> DataFrame:
        """Archive the latest successful fetch of every result page, unmodified."""
        return self._replace(
            "archive_result_pages",
            crawl.get_latest_pages(self.fetches, "result", self.site),
        )

    def crawl_frontier(
        self, letters: DataFrame, listings: DataFrame, results: DataFrame
    ) -> DataFrame:
        """Write the crawl state of every known URL. Unfinished URLs also go to ``work_list`` so a crawler can resume."""
        frontier = self._replace(
            "crawl_frontier",
            crawl.build_frontier(self.fetches, letters, listings, results, self.site),
        )
        self._replace("work_list", frontier.filter(col("state") != "done"))
        return frontier

    def page_version_history(self) -> DataFrame:
        """Write each page's versions with their validity periods."""
        return self._replace(
            "page_version_history", crawl.build_version_history(self.fetches)
        )

    def result_cells(self) -> DataFrame:
        """Write the result page cells with the table name and schema that the load job expects."""
        cells = crawl.page_cells(
            crawl.get_latest_pages(self.fetches, "result", self.site)
        )
        return replace_table(
            cells.withColumnRenamed("meta_id", "inst_url"),
            input_path(self.output, "result_cells"),
        )

    def precinct_meta(self) -> DataFrame:
        """Write and return the metadata of every result page, with its ``problem``, if any.

        The cells and the valid rows are stored as inputs for the load job; invalid rows go to ``rejected_pages``.
        """
        lookups = [self.scrape.read(name) for name in ("polling_days", "region_codes")]
        cells = self.result_cells().withColumnRenamed("inst_url", "meta_id")
        pages = materialize(
            page_metadata.build_precinct_metadata(
                self.fetches, cells, *lookups, self.site
            )
        )
        valid_pages = replace_table(
            pages.filter("problem IS NULL").drop("problem"),
            input_path(self.output, "precinct_meta"),
        )
        return union_all(
            [
                valid_pages,
                self._replace("rejected_pages", pages.filter("problem IS NOT NULL")),
            ]
        )

    def model(self) -> dict[str, DataFrame]:
        """Extract cells and metadata from the crawl and load them into a new release of the ten model tables."""
        self.precinct_meta()
        paths = (
            input_path(self.output, name) for name in ("result_cells", "precinct_meta")
        )
        return load_files(self.scrape, *paths, self.output)

    def vote_record(self) -> DataFrame:
        """Write the vote records from the result pages. Invalid cells go to ``rejected_cells``."""
        staged = self.scrape.using(
            cells=self.result_cells().withColumnRenamed("inst_url", "meta_id")
        ).staged()
        writes = (
            partial(replace_one, staged, self.output, name)
            for name in ("vote_record", QUARANTINE_TABLE)
        )
        return run_concurrently(self.scrape.spark, writes)[0]

    def _replace(self, name: str, rows: DataFrame) -> DataFrame:
        return replace_table(rows, f"{self.output}/{name}")
