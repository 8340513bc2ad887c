"""Tests for revision batches and streams: batching, arrival order, duplicates and restarts must not change the result."""

import random
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from canvass.jobs import revise
from canvass.plans.scrape import Scrape
from canvass.profiles import RulesChangedError
from canvass.sources.upserts import COMMITS_FOLDER
from canvass.streaming.fetches import (
    CrawlProgress,
    FetchHealth,
    LinkDiscovery,
    PageArchive,
    PageVotes,
)
from canvass.streaming.revisions import LeadChanges, LiveTally
from tests.support import awkward
from tests.support.tables import (
    append_input_rows,
    assert_same_rows,
    reference_sql_rows,
    make_revision,
    collect_rows,
    table,
    write_inputs,
)

# Maps each job to the last table it writes in a batch.
STREAMS = {
    CrawlProgress: "crawl_progress",
    FetchHealth: None,
    LinkDiscovery: None,
    PageArchive: "page_archive",
    PageVotes: "page_votes",
    LeadChanges: None,
    LiveTally: "live_tally",
}

ARRIVAL_ORDERS = ("oldest first", "shuffled")


def split_into_batches(rows: list[tuple], order: str) -> list[list[tuple]]:
    """Split rows into three batches. The last batch also replays the first."""
    rows = sorted(rows, key=lambda row: row[0], reverse=order == "newest first")
    if order == "shuffled":
        random.Random(3).shuffle(rows)
    return [rows[0::3], rows[1::3], rows[2::3] + rows[0::3]]


def simulate_interrupted_batch(output_dir: Path, last_table: str | None) -> None:
    """Delete the latest commit markers to simulate a failure just before the last batch completes."""
    commit_file = max(output_dir.glob("_checkpoints/*/commits/[0-9]*"))
    commit_file.unlink()
    commit_file.with_name(f".{commit_file.name}.crc").unlink(missing_ok=True)
    if last_table:
        max(output_dir.glob(f"{last_table}/{COMMITS_FOLDER}/[0-9]*")).unlink()


@pytest.fixture(scope="module")
def streamed(spark, tmp_path_factory):
    """Map (job, order) to a future of its rows after three batches and a restart, or one batch if order is None."""

    def run_stream(job, order, work_dir):
        scrape = Scrape(
            spark,
            write_inputs(work_dir / "input", **{**awkward.TABLES, job.source: []}),
        )
        rows = awkward.TABLES[job.source]
        for batch_index, batch in enumerate(
            split_into_batches(rows, order) if order else [rows]
        ):
            append_input_rows(scrape.folder, job.source, batch)
            result_df = job(scrape, str(work_dir / "output")).catch_up()
            if batch_index == 1:
                simulate_interrupted_batch(work_dir / "output", STREAMS[job])
        return collect_rows(result_df)

    with ThreadPoolExecutor(12) as pool:
        cases = [(job, order) for order in (*ARRIVAL_ORDERS, None) for job in STREAMS]
        return {
            case: pool.submit(run_stream, *case, tmp_path_factory.mktemp("stream"))
            for case in cases
        }


@pytest.mark.parametrize("order", ARRIVAL_ORDERS)
@pytest.mark.parametrize("job", list(STREAMS))
def test_restarted_stream_matches_single_batch(streamed, job, order):
    single_batch_rows = streamed[job, None].result()
    assert single_batch_rows
    assert_same_rows(streamed[job, order].result(), single_batch_rows)


def test_stream_rejects_existing_tables_without_checkpoint(spark, tmp_path):
    scrape = Scrape(
        spark, write_inputs(tmp_path / "input", fetched_pages=awkward.FETCHED_PAGES)
    )
    PageArchive(scrape, str(tmp_path / "output")).table.upsert(0, scrape.fetches)
    with pytest.raises(ValueError, match="lost its checkpoint"):
        PageArchive(scrape, str(tmp_path / "output"))


def test_live_tally_rejects_rule_changes_that_break_vote_retraction(spark, tmp_path):
    inputs = write_inputs(
        tmp_path / "input",
        result_cells=table("page", 0, awkward.LIST_HEADER, ("Blue", "9")),
    )
    assert_same_rows(
        LiveTally(Scrape(spark, inputs), str(tmp_path)).catch_up(),
        [("unknown", "BLUE", 9, 1)],
    )
    append_input_rows(inputs, "rewrite_rules", [(1, "organization", "BLUE", "TEAL")])
    with pytest.raises(RulesChangedError):
        LiveTally(Scrape(spark, inputs), str(tmp_path)).catch_up()


def test_quarantine_keeps_only_rejects_from_latest_fetch(spark, tmp_path):
    job = PageVotes(
        Scrape(spark, write_inputs(tmp_path / "input")), str(tmp_path / "output")
    )
    invalid_count_fetch, empty_fetch = (
        fetch for fetch in awkward.FETCHED_PAGES if fetch[0] in (17, 18)
    )
    for fetch, expected_rejects in (
        (invalid_count_fetch, [("n/a", "not_a_count")]),
        (empty_fetch, []),
    ):
        append_input_rows(job.scrape.folder, "fetched_pages", [fetch])
        job.catch_up()
        assert_same_rows(
            job.quarantine.read().select("value", "reason"), expected_rejects
        )


@pytest.mark.parametrize("order", ["oldest first", "newest first"])
def test_merged_cells_are_independent_of_revision_batching(spark, tmp_path, order):
    for batch_index, batch in enumerate(
        split_into_batches(awkward.PAGE_REVISIONS, order)
    ):
        inputs = write_inputs(
            tmp_path / str(batch_index),
            result_cells=awkward.RESULT_CELLS,
            page_revisions=batch,
        )
        merged_df = revise.merge_cells(Scrape(spark, inputs), str(tmp_path / "store"))
    assert_same_rows(
        merged_df,
        reference_sql_rows(
            write_inputs(tmp_path / "all", **awkward.TABLES), "merge_page_revisions"
        ),
    )


def test_deleted_record_ids_are_never_reused(spark, tmp_path):
    def make_page(name, votes):
        return table(name, 0, awkward.LIST_HEADER, ("Blue", votes))

    def apply_revisions(*revisions):
        append_input_rows(inputs, "page_revisions", revisions)
        votes_df = revise.refresh_votes(Scrape(spark, inputs), str(tmp_path / "store"))
        return sorted(collect_rows(votes_df.select("vid", "vote_count")))

    inputs = write_inputs(
        tmp_path / "input", result_cells=make_page("a", "10") + make_page("b", "20")
    )
    assert apply_revisions(make_revision(1, "b", 1, 1, make_page("b", "21"))) == [
        ("vi-0000000000", 10),
        ("vi-0000000002", 21),
    ]
    assert apply_revisions(make_revision(2, "b", 2, 2, None)) == [("vi-0000000000", 10)]
    assert apply_revisions(make_revision(3, "b", 3, 3, make_page("b", "23"))) == [
        ("vi-0000000000", 10),
        ("vi-0000000003", 23),
    ]
