"""A micro-batch costs what it changes, however much the stream holds. All pages are made up for the tests."""

from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

import pytest
from pyspark.sql import DataFrameReader

from canvass.plans.scrape import Scrape
from canvass.streaming.fetches import CrawlProgress, PageArchive, PageVotes
from canvass.streaming.job import (
    INPUT_BYTES_PER_STATE_PARTITION,
    ROCKSDB_STATE_SETTINGS,
)
from canvass.streaming.revisions import LeadChanges, LiveTally
from tests.support.awkward import BASE_URL, LIST_HEADER
from tests.support.tables import (
    append_input_rows,
    timestamp_at,
    make_revision,
    collect_rows,
    settings,
    table,
    write_inputs,
)

BATCH_KEYS = 2000
SMALL, LARGE = BATCH_KEYS, 10 * BATCH_KEYS

# Per job, a SQL expression that counts the output pages changed by the second batch.
CHANGED_PAGES_SQL = {
    PageArchive: "count_if(html LIKE '%Blue%')",
    PageVotes: "count_if(org_nid = 'BLUE')",
    CrawlProgress: "count(completed_at)",
    LiveTally: "sum(n_precincts) FILTER (WHERE org_nid = 'BLUE')",
    LeadChanges: "count(*)",
}


class BatchCost(NamedTuple):
    state_rows: int
    rows_read: int
    stored_tables_opened: set[str]
    changed_pages: int


def station_query_string(n: int) -> str:
    return f"EA=9&MAZ=1&TAZ={n}&SORSZ=1"


def make_result_fetch(fetch_id: int, n: int, org: str, ballot: int = 1) -> tuple:
    html = f"<table><tr><th>List name<th>Votes<tr><td>{org}<td>5</table>"
    return (
        fetch_id,
        f"{BASE_URL}minutes.jsp?{station_query_string(n)}&W={ballot}",
        timestamp_at(1),
        200,
        html,
    )


def listing_fetch(n: int) -> tuple:
    html = f'<table></table><table></table><table><tr><tr><td><a href="m?{station_query_string(n)}">1</a><td>Hall<td></table>'
    return (
        -1 - n,
        f"{BASE_URL}stations.jsp?EA=9&MAZ=1&TAZ={n}",
        timestamp_at(0),
        200,
        html,
    )


def make_initial_inputs(job_cls: type, n_pages: int) -> dict[str, list[tuple]]:
    if job_cls.source == "page_revisions":
        return {
            "result_cells": [
                cell
                for n in range(n_pages)
                for cell in table(str(n), 0, LIST_HEADER, ("Red", "5"))
            ]
        }
    listings = (
        list(map(listing_fetch, range(n_pages))) if job_cls is CrawlProgress else []
    )
    return {
        "fetched_pages": listings
        + [make_result_fetch(n, n, "Red") for n in range(n_pages)]
    }


def make_second_batch(job_cls: type, pages: range) -> list[tuple]:
    if job_cls.source == "page_revisions":
        return [
            make_revision(n, str(n), 1, 1, table(str(n), 0, LIST_HEADER, ("Blue", "5")))
            for n in pages
        ]
    return [
        make_result_fetch(
            LARGE + n, n, "Blue", ballot=2 if job_cls is CrawlProgress else 1
        )
        for n in pages
    ]


@pytest.fixture(scope="module")
def costs(spark, tmp_path_factory):
    """Measure the cost of a batch whose keys span the stored key range, for each job and stored page count."""
    read_paths = set()
    original_read = DataFrameReader.parquet

    def measure_batch_cost(job_cls, n_pages, base_dir):
        input_dir = write_inputs(
            base_dir / "input", **make_initial_inputs(job_cls, n_pages)
        )
        stream_job = job_cls(Scrape(spark, input_dir), str(base_dir / "output"))
        query = stream_job.start(every="1 second")
        try:
            query.processAllAvailable()
            initial_paths = set(read_paths)
            append_input_rows(
                input_dir,
                job_cls.source,
                make_second_batch(job_cls, range(0, n_pages, n_pages // BATCH_KEYS)),
            )
            while not (
                batches := [
                    progress
                    for progress in query.recentProgress
                    if progress.numInputRows
                ]
            )[1:]:
                query.processAllAvailable()
        finally:
            query.stop()
        table_paths = {
            path
            for path in set(read_paths) - initial_paths
            if path.startswith(str(base_dir))
        }
        operators = batches[-1].stateOperators
        rows_read = batches[-1].numInputRows + sum(
            state.customMetrics["rocksdbGetCount"] for state in operators
        )
        changed_pages = (
            stream_job.read().selectExpr(CHANGED_PAGES_SQL[job_cls]).first()[0]
        )
        return BatchCost(
            sum(state.numRowsTotal for state in operators),
            rows_read,
            table_paths,
            changed_pages,
        )

    with pytest.MonkeyPatch.context() as patch, settings(
        spark, ROCKSDB_STATE_SETTINGS
    ), ThreadPoolExecutor(10) as pool:
        patch.setattr(
            DataFrameReader,
            "parquet",
            lambda reader, *paths: read_paths.update(paths)
            or original_read(reader, *paths),
        )
        cases = [
            (job_cls, n_pages)
            for job_cls in CHANGED_PAGES_SQL
            for n_pages in (SMALL, LARGE)
        ]
        return {
            case: pool.submit(
                measure_batch_cost, *case, tmp_path_factory.mktemp("stream")
            )
            for case in cases
        }


@pytest.mark.parametrize("job", [PageArchive, LiveTally])
def test_hot_key_is_preaggregated_and_state_is_partitioned_for_expected_bytes(
    spark, tmp_path, job
):
    orgs = ["Red"] * 4999 + ["Blue"]
    input_dir = write_inputs(
        tmp_path / "input",
        fetched_pages=[make_result_fetch(n, 0, org) for n, org in enumerate(orgs)],
        page_revisions=[
            make_revision(n, "page", 1, 1, table("page", 0, LIST_HEADER, (org, "5")))
            for n, org in enumerate(orgs)
        ],
    )
    stream_job = job(Scrape(spark, input_dir), str(tmp_path / "output"))
    query = stream_job.start(expected_bytes=11 * INPUT_BYTES_PER_STATE_PARTITION)
    query.awaitTermination()
    operators = query.lastProgress.stateOperators
    assert {
        (state.numShufflePartitions, state.numRowsTotal) for state in operators
    } == {(11, 1)}
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    assert collect_rows(
        stream_job.read().selectExpr("count(*)", CHANGED_PAGES_SQL[job])
    ) == [(1, 1)]


def test_live_tally_keeps_python_state_only_for_revised_pages(spark, tmp_path):
    revisions = make_second_batch(LiveTally, range(3))
    input_dir = write_inputs(
        tmp_path / "input",
        **make_initial_inputs(LiveTally, 100),
        page_revisions=revisions,
    )
    tally = LiveTally(Scrape(spark, input_dir), str(tmp_path / "output"))
    query = tally.start()
    query.awaitTermination()
    state_row_counts = {
        state.operatorName: state.numRowsTotal
        for state in query.lastProgress.stateOperators
    }
    assert state_row_counts == {"stateStoreSave": 100, "applyInPandasWithState": 3}
    assert sorted(collect_rows(tally.read())) == [
        ("unknown", "BLUE", 15, 3),
        ("unknown", "RED", 485, 97),
    ]
