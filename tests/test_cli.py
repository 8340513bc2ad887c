"""End-to-end CLI tests, from a stored crawl to a validated model."""

from datetime import datetime

import pytest

from canvass import cli
from canvass.jobs.releases import read_model
from canvass.queries import get_query_catalogue
from tests.support import awkward
from tests.support.tables import append_input_rows, assert_same_rows, read_stored_rows


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    return lambda *args: cli.main([str(arg) for arg in args])


@pytest.fixture
def crawled(tmp_path):
    for name in ("fetched_pages", "rewrite_rules", "vocabulary", "region_codes"):
        append_input_rows(tmp_path / "crawl", name, awkward.TABLES[name])
    return tmp_path / "crawl"


def test_list_prints_all_query_names(capsys):
    assert cli.main(["list"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        get_query_catalogue()
    )


def test_convert_load_and_check_crawl_with_polling_days(
    spark, run, crawled, tmp_path, capsys
):
    model_dir = tmp_path / "model"
    assert run("convert", "--input", crawled, "--output", crawled) == 2
    assert "polling_days.parquet is missing" in capsys.readouterr().err

    append_input_rows(crawled, "polling_days", awkward.TABLES["polling_days"])
    assert run("convert", "--input", crawled, "--output", crawled) == 0
    assert {row[-1] for row in read_stored_rows(crawled / "rejected_pages")} == {
        "no_date",
        "no_cells",
    }
    assert run("load", "--input", crawled, "--output", model_dir, "--strict") == 1
    assert not model_dir.exists()
    assert run("check", "--input", model_dir) == 2

    for command in ("load", "append"):
        assert run(command, "--input", crawled, "--output", model_dir) == 0
        tables = read_model(spark, str(model_dir))
        votes_df = tables["vote_record"].select("vote_count", "org_nid")
        assert_same_rows(votes_df, [(1, "RP"), (4, "BLUE"), (5, "RP"), (4, "RP")])
        assert_same_rows(
            tables["election"], [("hun-2003-party-1", False, datetime(2003, 6, 1))]
        )
    # One page has no date, so its votes have no precinct.
    assert run("check", "--input", model_dir) == 1
    assert [run("restore", release, "--input", model_dir) for release in (1, 2)] == [
        0,
        2,
    ]


@pytest.mark.parametrize(
    "arguments, unset",
    [
        (["harvest"], "base_url, listing_script,"),
        (
            ["stream", "page-archive", "--base-url", "https://a.example/"],
            "site's listing_script,",
        ),
        (
            ["query", "crawl_depth", "--listing-script", "list.jsp"],
            "site's base_url, which",
        ),
        (
            ["query", "ballot_reconciliation", "--in-box", "Box"],
            "headers of invalid_ballots, valid_ballots,",
        ),
    ],
)
def test_jobs_reject_profile_missing_required_settings(
    run, crawled, tmp_path, capsys, arguments, unset
):
    assert (
        run(
            *arguments,
            "--profile",
            "hungarian",
            "--input",
            crawled,
            "--output",
            tmp_path / "output"
        )
        == 2
    )
    assert unset in capsys.readouterr().err and not (tmp_path / "output").exists()


def test_harvest_work_list_and_rejects_are_idempotent(run, crawled, tmp_path):
    for _ in range(2):
        assert run("harvest", "--input", crawled, "--output", tmp_path) == 0
    frontier = read_stored_rows(tmp_path / "crawl_frontier")
    assert len(frontier) == len(set(frontier))
    assert_same_rows(
        read_stored_rows(tmp_path / "work_list"),
        [row for row in frontier if row[3] != "done"],
    )

    rejected_rows = read_stored_rows(tmp_path / "rejected_stations")
    accepted_keys = {row[:2] for row in read_stored_rows(tmp_path / "result_page_urls")}
    listing_keys = [
        row[:2] for row in read_stored_rows(tmp_path / "station_listing_rows")
    ]
    assert_same_rows(
        [*accepted_keys, *(row[:2] for row in rejected_rows)], listing_keys
    )
    assert {row[3] for row in rejected_rows} == {
        "no_table",
        "cell_count",
        "no_link",
        "no_station_in_link",
        "no_day_in_url",
    }


def test_query_writes_requested_output_format(run, crawled, tmp_path):
    options = (
        "--input",
        crawled,
        "--output",
        tmp_path / "urls",
        "--format",
        "csv",
        "--base-url",
        "https://a.example/",
    )
    assert run("query", "letter_index_urls", *options) == 0
    text = "".join(path.read_text() for path in (tmp_path / "urls").glob("*.csv"))
    assert (
        text.startswith("ea,letter,url")
        and "9,z,https://a.example/letter.jsp?EA=9&" in text
    )
