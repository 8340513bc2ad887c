"""Check that batch jobs sort few cells per task and filter tables without a shuffle. All cells are synthetic."""

from functools import partial

import pytest
from canvass.jobs.load import Load, load_files
from canvass.jobs.releases import Edition, diff_table
from canvass.operators import cells, joins, key_sets
from canvass.plans import candidates, summaries
from canvass.plans.scrape import Scrape
from canvass.profiles import DEFAULT, Profile, Rulebook
from canvass.session import run_concurrently
from canvass.sources import tables
from canvass.sources.upserts import UpsertTable
from tests.support.awkward import CANDIDATE_HEADER, LIST_HEADER
from tests.support.tables import (
    append_input_rows,
    assert_same_rows,
    final_plan,
    make_precinct,
    settings,
    table,
    write_inputs,
)


class SortTaskProbe(Exception):
    """Raised to abort a job just before it groups its cells. Carries the number of sort tasks."""


@pytest.fixture
def n_files(spark):
    return 3 * spark.sparkContext.defaultParallelism


@pytest.fixture
def many_files(tmp_path, monkeypatch, n_files):
    """Write inputs for two polling days and lower the split size so each cell file fills a sort task."""
    monkeypatch.setattr(tables, "SORTED_SPLIT_BYTES", 1)
    precincts = [
        make_precinct(str(n), day="2003-06-01" if n else "2007-06-03")
        for n in range(n_files)
    ]
    for n in range(n_files):
        append_input_rows(
            tmp_path / "input",
            "result_cells",
            table(str(n), 0, LIST_HEADER, ("Red", "5")),
        )
    return write_inputs(tmp_path / "input", precinct_meta=precincts)


@pytest.fixture
def sorting_tasks(monkeypatch):
    """Return a function that runs a job until it first groups cells and returns the number of sort tasks."""

    def raise_partition_count(df, *fields):
        raise SortTaskProbe(df.rdd.getNumPartitions())

    def count_sort_tasks(job, *args):
        monkeypatch.setattr(cells, "_gather", raise_partition_count)
        with pytest.raises(SortTaskProbe) as exc_info:
            job(*args)
        return exc_info.value.args[0]

    return count_sort_tasks


def test_small_splits_do_not_affect_session_config_or_other_scans(
    spark, many_files, n_files
):
    with settings(spark, {"spark.sql.files.minPartitionNum": "2"}):
        cells_df = Scrape(spark, many_files).cells
        baseline_df = spark.read.parquet(f"{many_files}/result_cells.parquet")
        assert (
            cells_df.sparkSession is spark
            and spark.conf.get("spark.sql.files.minPartitionNum") == "2"
        )
        assert (
            baseline_df.rdd.getNumPartitions()
            < n_files
            <= cells_df.rdd.getNumPartitions()
        )
    assert_same_rows(
        cells_df,
        [
            cell
            for n in range(n_files)
            for cell in table(str(n), 0, LIST_HEADER, ("Red", "5"))
        ],
    )


@pytest.mark.parametrize("keep", [True, False])
def test_page_filter_avoids_shuffle_above_broadcast_limit(spark, monkeypatch, keep):
    # A Bloom filter this small produces false positives.
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 8192)
    df = spark.range(12_000).selectExpr("string(nullif(id DIV 2, 1)) AS meta_id", "id")
    filtered_df = cells.cells_of_pages(
        df, spark.range(0, 6000, 2).selectExpr("string(nullif(id, 0))"), keep
    )
    assert "hashpartitioning" not in final_plan(filtered_df)
    expected_ids = (n for n in range(12_000) if (n >= 4 and n // 2 % 2 == 0) == keep)
    assert_same_rows(
        filtered_df, [(None if n // 2 == 1 else str(n // 2), n) for n in expected_ids]
    )


def test_read_after_large_upsert_does_not_shuffle_initial_rows(
    spark, tmp_path, monkeypatch
):
    upsert_table = UpsertTable(
        spark, str(tmp_path), {"page": "string", "id": "bigint"}, ["page"]
    )
    upsert_table.initialize(spark.range(600).selectExpr("string(id) AS page", "id"))
    upsert_table.upsert(
        0, spark.range(0, 600, 2).selectExpr("string(id) AS page", "-id AS id")
    )
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 8192)
    joined_files, salted_join = [], joins.salted_join

    def salted_join_spy(df, *args, **kwargs):
        joined_files.extend(df.inputFiles())
        return salted_join(df, *args, **kwargs)

    monkeypatch.setattr(joins, "salted_join", salted_join_spy)
    assert_same_rows(
        upsert_table.read(), [(str(n), n if n % 2 else -n) for n in range(600)]
    )
    assert not any("/initial/" in path for path in joined_files)


def test_candidate_run_diff_between_releases_avoids_join(spark, tmp_path):
    ballot = table(
        "page", 0, CANDIDATE_HEADER, ("1", "Ann", "Red", "5"), ("2", "Bob", "Blue", "7")
    )
    editions = []
    for n, rules in enumerate([[], [(1, "organization", "RED", "ROSE")]]):
        inputs = write_inputs(
            tmp_path / str(n), result_cells=ballot, rewrite_rules=rules
        )
        Load(Scrape(spark, inputs), str(tmp_path / "model")).run()
        editions.append(Edition.current(spark, str(tmp_path / "model")))
    diff_df = diff_table(*editions, "candidate_run")
    assert "Join" not in final_plan(diff_df)
    assert_same_rows(
        diff_df, [(5, "RED", "page", "Ann", 0, 1), (5, "ROSE", "page", "Ann", 1, 0)]
    )


def test_load_from_custom_paths_sorts_cells_in_small_tasks(
    spark, many_files, n_files, sorting_tasks, tmp_path
):
    paths = (
        f"{many_files}/result_cells.parquet/*.parquet",
        f"{many_files}/precinct_meta.parquet",
    )
    assert (
        sorting_tasks(
            load_files, Scrape(spark, many_files), *paths, str(tmp_path / "model")
        )
        >= n_files
    )


def test_shuffle_size_is_under_32_bytes_per_short_cell(spark):
    columns = (
        "'page' AS meta_id",
        "0L AS table_no",
        "id AS row_no",
        "'Votes' AS variable",
        "string(id) AS value",
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        blocks_df = cells.group_into_blocks(spark.range(1000).selectExpr(*columns))
        blocks_df.collect()
        plan_node = blocks_df._jdf.queryExecution().executedPlan()
    while plan_node.nodeName() != "Exchange":
        plan_node = plan_node.children().head()
    assert 0 < plan_node.metrics().apply("dataSize").value() < 32 * 1000


def test_arbitrary_text_round_trips_through_shuffle(spark):
    # The last two are deliberately invalid UTF-8.
    texts = [
        None,
        b"",
        b"|",
        b"^",
        b"^n",
        b"^b",
        b"^c",
        b"^cb|^",
        b"a||b",
        "ő😀".encode(),
        b"\xff|",
        b"a\xe2",
    ]
    rows = [
        (row_no, header, text)
        for row_no in (None, -(2**63), 0)
        for header in texts
        for text in texts
    ]
    input_df = spark.createDataFrame(
        2 * rows, "row_no bigint, header binary, text binary"
    ).selectExpr(
        "'page' AS meta_id",
        "0L AS table_no",
        "row_no",
        "string(header) AS variable",
        "string(text) AS value",
    )
    result_df = cells.flatten_blocks(
        cells.group_into_blocks(tables.materialize(input_df))
    )
    assert_same_rows(
        result_df.selectExpr("row_no", "binary(variable)", "binary(value)"), rows
    )


def test_large_composite_key_set_matches_exactly_without_shuffle(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 8192)
    df = spark.range(6000).selectExpr(
        "string(id DIV 60) AS a", "string(nullif(id % 60, 0)) AS b", "id"
    )
    keys = key_sets.KeySet.of(df.filter("id % 2 = 0").select("a", "b"))
    matched_df = keys.pick(df, "a", "b")
    unmatched_df = keys.omit(df, "a", "b")
    assert "hashpartitioning" not in final_plan(matched_df) + final_plan(unmatched_df)
    assert_same_rows(
        matched_df.select("id"), [(n,) for n in range(0, 6000, 2) if n % 60]
    )
    assert_same_rows(
        unmatched_df.select("id"), [(n,) for n in range(6000) if n % 2 or n % 60 == 0]
    )


def test_typo_matching_only_compares_names_on_same_ticket(spark, monkeypatch):
    org_by_name = {"Annabel Lee": "RED", "Annabel Lea": "RED", "Annabel Leo": "BLUE"}
    votes_df = spark.createDataFrame(
        [
            (name, name, org, 2003, "NORTH", "ASHBY", 1, 5)
            for name, org in org_by_name.items()
        ],
        "precinct_pid string, candidate_cid string, org_nid string, election_year int, "
        "region_name string, main_name string, n_records bigint, votes bigint",
    )
    signature_inputs = []
    typo_signatures = candidates.typo_signatures
    monkeypatch.setattr(
        candidates,
        "typo_signatures",
        lambda df, *args: signature_inputs.append(df) or typo_signatures(df, *args),
    )
    people_df = candidates.resolve_identities(votes_df).select(
        "candidate_cid", "person_name"
    )
    assert_same_rows(
        people_df, zip(org_by_name, ["Annabel Lea", "Annabel Lea", "Annabel Leo"])
    )
    assert_same_rows(
        signature_inputs[0].select("name"), [("annabellee",), ("annabellea",)]
    )


def test_concurrent_omit_calls_share_one_bloom_filter(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 8192)
    pages_df = spark.range(2000).selectExpr("string(id) AS page")
    materialized_dfs = []
    page_keys = key_sets.KeySet.of(pages_df.filter("page % 4 = 0"))
    monkeypatch.setattr(
        key_sets,
        "materialize",
        lambda df: materialized_dfs.append(df) or tables.materialize(df),
    )
    filtered_dfs = run_concurrently(
        spark, [partial(page_keys.omit, pages_df, "page")] * 3
    )
    assert [df.count() for df in filtered_dfs] == [1500] * 3
    assert sum(df.columns != ["page"] for df in materialized_dfs) == 1


def test_split_by_turnout_outputs_do_not_recompute_join(spark):
    rows = [
        ("a", DEFAULT.measures.appeared, 1.0),
        ("a", "Roll", 2.0),
        ("b", "Roll", 3.0),
    ]
    measures_df = spark.createDataFrame(
        rows, "meta_id string, measure string, amount double"
    )
    splits = summaries.split_by_turnout(measures_df, DEFAULT)
    assert not any("Join" in final_plan(df) for df in splits.values())
    assert_same_rows(splits[True], [("a", 2.0, 1.0)])
    assert_same_rows(splits[False], [("b", 3.0)])


def test_load_with_custom_rules_sorts_cells_in_small_tasks(
    spark, many_files, n_files, sorting_tasks, tmp_path
):
    scrape = Scrape(
        spark,
        many_files,
        Profile(rulebook=Rulebook.of_rows([(1, "organization", "RED", "ROSE")])),
    )
    assert sorting_tasks(Load(scrape, str(tmp_path / "model")).run) >= n_files
