"""Test each query against an independent reference implementation on sample, edge-case and empty input."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from canvass.plans.model import TABLE_SPECS
from canvass.queries import get_query_catalogue
from canvass.queries.definitions import has_sql_definition
from tests.support import awkward
from tests.support.plain_crawl import PlainCrawl
from tests.support.tables import (
    assert_same_rows,
    read_input_rows,
    collect_rows,
    write_inputs,
)

QUERIES = get_query_catalogue()


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def folder(request, samples, tmp_path_factory):
    if request.param == "sample":
        return str(samples / "sf0.001")
    return write_inputs(
        tmp_path_factory.mktemp("input"),
        **(awkward.TABLES if request.param == "awkward" else {}),
    )


@pytest.fixture(scope="module")
def outcomes(spark, folder):
    """Return a future for each query's columns and rows. Running concurrently is much faster on such small input."""

    def run_query(query):
        result_df = query(spark, folder)
        return result_df.columns, collect_rows(result_df)

    with ThreadPoolExecutor(10) as pool:
        return {name: pool.submit(run_query, query) for name, query in QUERIES.items()}


@pytest.fixture
def result(outcomes):
    return lambda name: outcomes[name].result()[1]


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if hasattr(PlainCrawl, name)]
)
def test_crawl_query_matches_python_reference(name, folder, result):
    assert_same_rows(
        result(name),
        getattr(PlainCrawl(read_input_rows(folder, "fetched_pages")), name)(),
    )


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if not has_sql_definition(name)]
)
def test_query_returns_no_nan(name, result):
    assert all(value == value for row in result(name) for value in row)


@pytest.fixture(scope="module")
def page_metadata(folder):
    lookups = (
        read_input_rows(folder, name) for name in ("polling_days", "region_codes")
    )
    return list(PlainCrawl(read_input_rows(folder, "fetched_pages")).metadata(*lookups))


@pytest.fixture(scope="module")
def converted(folder, page_metadata, tmp_path_factory):
    """Build the load job's inputs from the crawl using the Python reference implementation."""
    page_cells = PlainCrawl(
        read_input_rows(folder, "fetched_pages")
    ).html_tables_to_cells()
    return write_inputs(
        tmp_path_factory.mktemp("converted"),
        result_cells=[
            (url, table_no, row_no, *texts)
            for url, table_no, row_no, _, *texts in page_cells
        ],
        precinct_meta=[row[:-1] for row in page_metadata if row[-1] is None],
        **{
            name: read_input_rows(folder, name)
            for name in ("rewrite_rules", "vocabulary")
        },
    )


def test_metadata_from_pages_matches_python_reference(page_metadata, result):
    assert_same_rows(result("precinct_meta_from_pages"), page_metadata)


def test_every_cell_is_either_excluded_or_labelled(folder, result):
    cells = set(read_input_rows(folder, "result_cells"))
    excluded = [row[:5] for row in result("filter_cells")]
    assert len(set(excluded) & cells) == len(excluded)
    remaining = [(*position, value) for *position, _, value in cells - set(excluded)]
    assert_same_rows(
        [(*row[:3], row[4]) for row in result("labelled_cells")], remaining
    )
