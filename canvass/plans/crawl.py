"""Derive links, station listings, cells and the crawl frontier from the fetch log.

The site is four levels deep. The start page links to the polling days, each day has 26 letter pages of
settlements, each settlement has a listing of stations, and each station has a result page per ballot.
"""

from string import ascii_lowercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    explode,
    get,
    inline,
    lit,
    md5,
    nullif,
    posexplode,
    posexplode_outer,
    regexp_replace,
    split,
    struct,
    substring_index,
    transform,
    when,
    xxhash64,
)

from canvass.functions import html, urls
from canvass.functions.text import first_match
from canvass.operators.graphs import compute_hop_counts
from canvass.operators.ordering import collapse_runs, latest
from canvass.operators.reshape import union_all
from canvass.profiles import Site
from canvass.sources.tables import materialize, single_row_df

# The fetch id breaks timestamp ties: the greater id counts as the later fetch.
FETCH_ORDER = {"fetched_at": "timestamp", "fetch_id": "bigint"}

# Stations are in a listing's third table, whose columns are link, address and tags.
STATION_TABLE_NO = 2
STATION_TABLE_WIDTH = 3


def is_good() -> Column:
    """Check whether a fetch succeeded, meaning HTTP status 200 and non-null HTML."""
    return col("http_status").eqNullSafe(200) & col("html").isNotNull()


def filter_successful_fetches(fetches: DataFrame, kind: str, site: Site) -> DataFrame:
    """Return the successful fetches of the given page kind."""
    return fetches.filter(is_good() & urls.is_page_kind(col("url"), kind, site))


def get_latest_pages(fetches: DataFrame, kind: str, site: Site) -> DataFrame:
    """Return the latest successful fetch of each page of the given kind, ignoring any later failures."""
    successful_fetches = filter_successful_fetches(fetches, kind, site).select(
        "url", "fetch_id", "fetched_at", "html"
    )
    return latest(successful_fetches, ["url"], list(FETCH_ORDER))


def anchors(fetches: DataFrame) -> DataFrame:
    """Return one row per anchor that has an ``href``, with its ``text`` and all fetch columns except ``html``."""
    return fetches.select("*", inline(html.extract_anchors(col("html")))).drop("html")


def extract_matching_links(fetches: DataFrame, pattern: str) -> DataFrame:
    """Extract the hrefs that match the pattern, numbered in document order within each successful fetch.

    Duplicate log rows are dropped after extraction, so only links are shuffled rather than whole pages.
    """
    hrefs = F.filter(
        html.extract_anchors(col("html"))["href"], lambda href: href.rlike(pattern)
    )
    pages = (
        fetches.filter(is_good())
        .select("fetch_id", "url", hrefs.alias("hrefs"))
        .distinct()
    )
    links = pages.select(
        "fetch_id", "url", posexplode("hrefs").alias("link_no", "href")
    )
    return links.select("fetch_id", "link_no", "url", "href")


def extract_polling_day_links(fetches: DataFrame) -> DataFrame:
    """Extract links to polling days, with the day numbers of the source page (``page_ea``) and target (``ea``)."""
    page_day = first_match(col("url"), urls.LISTING_DAY_PATTERN).try_cast("bigint")
    links = extract_matching_links(fetches, urls.POLLING_DAY_PATTERN)
    return links.select(
        "fetch_id",
        "link_no",
        page_day.alias("page_ea"),
        urls.polling_day(col("href")).alias("ea"),
    )


def polling_days(fetches: DataFrame, site: Site) -> DataFrame:
    """Return the number ``ea`` of each polling day linked from a start page, deduplicated per fetch."""
    pages = filter_successful_fetches(fetches, "start", site).select(
        html.extract_anchors(col("html"))["href"].alias("hrefs")
    )
    return pages.select(
        explode(array_distinct(transform("hrefs", urls.polling_day))).alias("ea")
    ).dropna()


def build_letter_urls(days: DataFrame, site: Site) -> DataFrame:
    """Build the URLs of the 26 letter pages for each polling day."""
    letters = days.withColumn("letter", explode(split(lit(ascii_lowercase), "")))
    return letters.withColumn("url", urls.letter_url(col("ea"), col("letter"), site))


def _build_listing_url(site: Site) -> Column:
    return concat(lit(site.base_url), "href")


def settlement_links(fetches: DataFrame, site: Site) -> DataFrame:
    """Count the links from each letter page to each listing, across all successful fetches of the page."""
    links = extract_matching_links(
        filter_successful_fetches(fetches, "letter", site), urls.SETTLEMENT_MARKER
    )
    pairs = links.select(
        col("url").alias("page_url"), _build_listing_url(site).alias("url")
    )
    return pairs.groupBy("page_url", "url").agg(count("*").alias("n_links"))


def parse_station_rows(listings: DataFrame) -> DataFrame:
    """Parse listing pages into one row per station. Malformed rows and pages get an ``error`` and null fields."""
    table = html.extract_table_rows(col("html"), STATION_TABLE_NO, STATION_TABLE_WIDTH)
    pages = listings.select("url", table.alias("rows")).withColumn(
        "no_table", col("rows").isNull()
    )
    rows = pages.select(
        "url", "no_table", posexplode_outer("rows").alias("row_no", "cells")
    )
    cells = col("cells")
    error = (
        when(col("no_table"), "no_table")
        .when(cells.isNull(), "cell_count")
        .when(cells[0]["href"].isNull(), "no_link")
    )
    fields = {
        "link": cells[0]["href"],
        "loc": cells[1]["text"],
        "info": cells[2]["text"],
    }
    return rows.filter(col("no_table") | (col("row_no") > 0)).select(
        "url",
        coalesce("row_no", lit(0)).cast("bigint").alias("row_no"),
        *(when(error.isNull(), value).alias(name) for name, value in fields.items()),
        error.alias("error"),
    )


def _build_result_url(ballot: Column, site: Site) -> Column:
    return urls.result_url(col("url"), col("link"), ballot, site)


def build_result_urls(
    stations: DataFrame, site: Site, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Build the candidate and list result URLs for each valid station row, passing through the ``keep`` columns."""
    ballots = stations.withColumn(
        "ballot", explode(lit([urls.CANDIDATE_BALLOT, urls.LIST_BALLOT]))
    )
    url = _build_result_url(col("ballot"), site)
    pages = ballots.select(
        col("url").alias("listing_url"), "row_no", "ballot", url.alias("url"), *keep
    )
    return pages.dropna(subset="url")


def find_invalid_stations(stations: DataFrame, site: Site) -> DataFrame:
    """Return the station rows for which no result URL can be built, with the ``reason``."""
    reason = coalesce(
        "error",
        when(
            col("url").rlike(urls.LISTING_DAY_PATTERN), "no_station_in_link"
        ).otherwise("no_day_in_url"),
    )
    invalid_stations = stations.filter(
        _build_result_url(lit(urls.CANDIDATE_BALLOT), site).isNull()
    )
    return invalid_stations.select("url", "row_no", "link", reason.alias("reason"))


def _union_urls_by_kind(**links_by_kind: DataFrame) -> DataFrame:
    return union_all(
        links.select("url", lit(kind).alias("kind"))
        for kind, links in links_by_kind.items()
    )


def discover_urls(fetches: DataFrame, site: Site) -> DataFrame:
    """Return each ``url`` and ``kind`` discovered in successful fetches, including duplicates. Supports streaming."""
    settlements = anchors(filter_successful_fetches(fetches, "letter", site)).filter(
        col("href").contains(urls.SETTLEMENT_MARKER)
    )
    return _union_urls_by_kind(
        letter=build_letter_urls(polling_days(fetches, site), site),
        listing=settlements.select(_build_listing_url(site).alias("url")),
        result=build_result_urls(
            parse_station_rows(filter_successful_fetches(fetches, "listing", site)),
            site,
        ),
    )


def build_frontier(
    fetches: DataFrame,
    letters: DataFrame,
    listings: DataFrame,
    results: DataFrame,
    site: Site,
) -> DataFrame:
    """Return the start URL and every discovered URL, with its kind and state (done, failed or pending)."""
    seed = single_row_df(fetches.sparkSession, lit(site.start_url).alias("url"))
    known_urls = _union_urls_by_kind(
        start=seed, letter=letters, listing=listings, result=results
    ).distinct()
    fetch_stats = (
        fetches.select("url", "fetch_id", is_good().alias("is_good"))
        .distinct()
        .groupBy("url")
        .agg(
            count("*").alias("n_fetches"),
            when(bool_or("is_good"), "done").otherwise("failed").alias("state"),
        )
    )
    return known_urls.join(fetch_stats, "url", "left").fillna(
        {"n_fetches": 0, "state": "pending"}
    )


def page_cells(pages: DataFrame) -> DataFrame:
    """Extract the cells of every data table on each page, in the long format that the load expects.

    Columns without an explicit header are named by position and resolved later by header repair.
    """
    col_no = col("col_no")
    return (
        pages.select(
            col("url").alias("meta_id"), inline(html.extract_data_tables(col("html")))
        )
        .select(
            "meta_id", "table_no", "names", posexplode("rows").alias("row_no", "texts")
        )
        .select(
            "meta_id",
            "table_no",
            "names",
            "row_no",
            posexplode("texts").alias("col_no", "text"),
        )
        .select(
            "meta_id",
            "table_no",
            col("row_no").cast("bigint"),
            col_no.cast("bigint"),
            coalesce(
                nullif(get("names", col_no), lit("")), col_no.cast("string")
            ).alias("variable"),
            nullif(col("text"), lit("")).alias("value"),
        )
    )


def build_version_history(fetches: DataFrame) -> DataFrame:
    """Collapse consecutive successful fetches with the same content into page versions with validity periods."""
    # MD5 collisions can be crafted, so content is also compared by a second hash.
    digest = struct(md5("html").alias("md5"), xxhash64("html").alias("xxhash")).alias(
        "digest"
    )
    fetch_digests = (
        fetches.filter(is_good()).select("url", *FETCH_ORDER, digest).distinct()
    )
    return collapse_runs(fetch_digests, "url", list(FETCH_ORDER), "digest").select(
        "url",
        col("run_no").cast("int").alias("version_no"),
        col("digest.md5").alias("html_md5"),
        col("n_rows").alias("n_fetches"),
        col("starts").alias("valid_from"),
        col("ends").alias("valid_to"),
    )


def compute_link_depths(fetches: DataFrame, site: Site) -> DataFrame:
    """Compute each stored page's shortest link distance from the start page, or null if it is unreachable."""
    successful_fetches = fetches.filter(is_good())
    pages = materialize(
        successful_fetches.select(
            "url", html.extract_anchors(col("html"))["href"].alias("hrefs")
        )
    )
    href = substring_index("href", "#", 1)
    resolved_url = concat(lit(site.base_url), regexp_replace(href, r"\A\./", ""))
    links = pages.select("url", explode("hrefs").alias("href"))
    edges = links.select(
        "url", when(href.rlike(r"\Ahttps?://"), href).otherwise(resolved_url)
    )
    depths = compute_hop_counts(edges, site.start_url).withColumnRenamed("node", "url")
    return pages.select("url").distinct().join(depths, "url", "left")
