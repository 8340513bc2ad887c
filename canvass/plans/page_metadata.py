"""Build precinct metadata from the crawled pages, in the schema that the load expects.

A result page's URL provides its polling day, region, station and ballot type. Letter pages provide the
settlement name, and listings provide the address and tags. Pages contain neither dates nor region names, so these
come from the calendar and region lookup tables. Missing values stay null.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, format_string, isnull, when

from canvass.functions import urls
from canvass.operators.joins import join_group_stats, lookup_join
from canvass.operators.reshape import union_all
from canvass.plans import crawl
from canvass.profiles import Site
from canvass.sources.inputs import SCHEMAS

URL_PARAMETERS = ("EA", "MAZ", "TAZ", "SORSZ", "W")
SETTLEMENT_KEY = ("ea", "maz", "taz")

# Maps each reason for excluding a page to the column that triggers it when null. The first match is reported.
REQUIRED_COLUMN_BY_PROBLEM = {
    "no_date": "held_date",
    "no_ballot": "is_individual",
    "no_region": "region_name",
    "no_place": "main_name",
    "no_cells": "has_cells",
}


def _extract_url_parameters(url: Column) -> dict[str, Column]:
    return {
        name.lower(): urls.numeric_query_param(url, name) for name in URL_PARAMETERS
    }


def _find_result_pages(fetches: DataFrame, cells: DataFrame, site: Site) -> DataFrame:
    """Return every result page that is listed or has cells, with its first ``station`` row, if any."""
    stations = crawl.parse_station_rows(
        crawl.get_latest_pages(fetches, "listing", site)
    )
    listed_pages = crawl.build_result_urls(stations, site, keep=("loc", "info"))
    page_sources = [
        listed_pages.selectExpr(
            "url AS meta_id", "struct(listing_url, row_no, loc, info) AS station"
        ),
        cells.selectExpr("meta_id", "true AS has_cells").distinct(),
    ]
    return (
        union_all(page_sources)
        .groupBy("meta_id")
        .agg(*(F.min(column).alias(column) for column in ("station", "has_cells")))
    )


def _extract_settlement_names(fetches: DataFrame, site: Site) -> DataFrame:
    """Return the lexicographically smallest letter page link text for each settlement and polling day."""
    links = crawl.anchors(
        crawl.filter_successful_fetches(fetches, "letter", site)
    ).filter(col("text") != "")
    settlement_links = links.withColumns(_extract_url_parameters(col("href"))).dropna(
        subset=SETTLEMENT_KEY
    )
    return settlement_links.groupBy(*SETTLEMENT_KEY).agg(
        F.min("text").alias("main_name")
    )


def build_precinct_metadata(
    fetches: DataFrame,
    cells: DataFrame,
    calendar: DataFrame,
    regions: DataFrame,
    site: Site,
) -> DataFrame:
    """Return one row per result page that is listed or has ``cells``, with any ``problem`` that prevents loading it."""
    ballot, station_no = col("w"), col("sorsz")
    pages = _find_result_pages(fetches, cells, site).withColumns(
        _extract_url_parameters(col("meta_id"))
    )
    for lookup, join_key in ((calendar, "ea"), (regions, "maz")):
        pages = lookup_join(pages, lookup, join_key, ["meta_id"], "left")
    enriched_pages = join_group_stats(
        pages, _extract_settlement_names(fetches, site), SETTLEMENT_KEY, "left"
    ).withColumns(
        {
            "is_individual": when(ballot == urls.CANDIDATE_BALLOT, True).when(
                ballot == urls.LIST_BALLOT, False
            ),
            "loc_id": when(station_no.isNotNull(), format_string("%03d", station_no)),
            "loc": col("station.loc"),
            "info": col("station.info"),
        }
    )
    problem = coalesce(
        *(
            when(isnull(column), name)
            for name, column in REQUIRED_COLUMN_BY_PROBLEM.items()
        )
    )
    return enriched_pages.select(*SCHEMAS["precinct_meta"], problem.alias("problem"))
