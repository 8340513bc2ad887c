"""Jobs on the model shuffle and store no more than they need. All rows and pages are made up for the tests."""

from pyspark.sql import DataFrame, DataFrameWriter

from canvass.jobs import consolidate
from canvass.jobs.export import export_results, read_export
from canvass.jobs.load import Load
from canvass.operators import constraints, graphs, joins
from canvass.plans import candidates, cells
from canvass.plans.scrape import Scrape
from canvass.queries import revisions
from canvass.sources.tables import materialize
from tests.support.awkward import LIST_HEADER
from tests.support.tables import (
    assert_same_rows,
    timestamp_at,
    make_precinct,
    collect_rows,
    settings,
    table,
    write_inputs,
)


def shuffle_row_counts(df: DataFrame, column: str) -> list[int]:
    """Return the row count of each shuffle that includes ``column``, with AQE and automatic broadcasts disabled."""
    static_plan_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(df.sparkSession, static_plan_conf):
        executed_df = df.select("*")
        executed_df.collect()
    nodes = [executed_df._jdf.queryExecution().executedPlan()]
    row_counts = []
    while nodes:
        node = nodes.pop()
        nodes += map(node.children().apply, range(node.children().size()))
        if (
            node.nodeName() == "Exchange"
            and f"{column}:" in node.schema().catalogString()
        ):
            row_counts.append(node.metrics().apply("shuffleRecordsWritten").value())
    return row_counts


def test_delete_too_large_to_broadcast_shuffles_few_stored_keys(spark, monkeypatch):
    specs = {
        "page": constraints.TableSpec({"pid": "string"}, "pid"),
        "vote": constraints.TableSpec({"pid": "string"}, foreign_keys={"pid": "page"}),
    }
    stored = dict.fromkeys(
        specs, materialize(spark.range(20_000).selectExpr("string(id) AS pid"))
    )
    known_violations_df = materialize(constraints.find_violations(stored, specs))
    removed = {"page": stored["page"].filter("pid % 100 = 0")}
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 8192)
    actual_df = constraints.find_violations_incremental(
        stored, known_violations_df, specs, {}, removed
    )
    assert sum(shuffle_row_counts(actual_df, "value")) < 2000
    assert_same_rows(
        actual_df, [("vote", "pid", "orphan", str(n), 1) for n in range(0, 20_000, 100)]
    )


def test_members_and_items_are_joined_without_string_columns(spark, monkeypatch):
    items = {
        "north": "abx",
        "south": "aby",
        "east": "acd",
        "west": "cd",
        "apart": "bz",
        "small": "a",
    }
    memberships_df = spark.createDataFrame(
        [(member, item) for member in items for item in items[member]]
    )
    join_inputs = []

    def spy_salted_join(left_df, right_df, *args):
        join_inputs.extend([left_df, right_df])
        return joins.salted_join(left_df, right_df, *args)

    monkeypatch.setattr(graphs, "salted_join", spy_salted_join)
    edges = collect_rows(graphs.link_members_sharing_two_items(memberships_df))
    assert {tuple(sorted(edge)) for edge in edges} == {
        ("north", "south"),
        ("east", "west"),
    }
    assert join_inputs and not any(
        "string" in df.schema.simpleString() for df in join_inputs
    )


def test_constituencies_use_numeric_node_ids_and_are_named_after_first_precinct(
    spark, monkeypatch
):
    ballots = {
        "south": "ab",
        "north": "abcd",
        "west": "cd",
        "apart": "bz",
        "small": "a",
    }
    rows = [
        (page, name, "RED", 2003, timestamp_at(0), True)
        for page in ballots
        for name in ballots[page]
    ]
    columns = [
        "precinct_pid",
        *candidates.CONTESTANT_KEY,
        "election_year",
        "held_date",
        "is_individual",
    ]
    edge_dfs, original = [], graphs.component_roots
    monkeypatch.setattr(
        graphs,
        "component_roots",
        lambda df, *args: edge_dfs.append(df) or original(df, *args),
    )
    actual_df = candidates.infer_constituencies(
        spark.createDataFrame(rows, columns)
    ).select("precinct_pid", "first_pid")
    assert_same_rows(
        actual_df, zip(ballots, ["north", "north", "north", "apart", "small"])
    )
    assert [dtype for _, dtype in edge_dfs[0].dtypes] == ["bigint", "bigint"]


def test_labelled_cells_are_stored_in_page_order(spark):
    positions = [(f"page {n * 7 % 10}", n % 3, -n, "Votes") for n in range(60)]
    rows = [
        (*position, kind, False)
        for position in positions
        for kind in ("vote", "summary")
    ]
    stored_df = cells.materialize_by_cell_type(
        spark.createDataFrame(
            rows, [*cells.POSITION_KEY, "kind", "is_rejected"]
        ).coalesce(1)
    )
    for kind in ("vote", "summary"):
        assert collect_rows(
            stored_df.filter(f"kind = '{kind}'").select(*cells.POSITION_KEY)
        ) == sorted(positions)


def test_html_is_shuffled_only_for_duplicate_fetches(spark, monkeypatch):
    rows = [(f"page {n}", timestamp_at(n), n, f"<p>{n}</p>") for n in range(100)]
    fetches_df = spark.createDataFrame(
        rows + rows[:1],
        "url string, fetched_at timestamp, fetch_id bigint, html string",
    )
    versions_df = spark.range(100).selectExpr(
        "IF(id < 90, 'crawl', 'revision') AS source", "id AS version_id"
    )
    parser_inputs = []
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 4096)
    monkeypatch.setattr(
        consolidate.crawl,
        "page_cells",
        lambda pages_df: parser_inputs.append(pages_df) or pages_df,
    )
    actual_df = consolidate._parse_crawled_cells(fetches_df, versions_df)
    assert sum(shuffle_row_counts(*parser_inputs, "html")) <= 2
    assert_same_rows(
        actual_df.select("url", "html"), [(url, html) for url, *_, html in rows[:90]]
    )


def test_export_shuffles_numbered_records_once(spark, tmp_path, monkeypatch):
    ballots = table("known", 0, LIST_HEADER, ("Red", "5"), ("Blue", "7")) + table(
        "stray", 0, LIST_HEADER, ("Red", "1")
    )
    input_dir = write_inputs(
        tmp_path / "input", result_cells=ballots, precinct_meta=[make_precinct("known")]
    )
    written_dfs = []
    original_write = DataFrameWriter.parquet

    def spy_write(writer, *args, **kwargs):
        written_dfs.append(writer._df)
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    export_results(Scrape(spark, input_dir), str(tmp_path))
    assert shuffle_row_counts(written_dfs[-1], "vote_count") == [3]
    actual_df = read_export(spark, str(tmp_path)).select("eid", "vote_count")
    assert_same_rows(
        actual_df, [("hun-2003-party-1", 5), ("hun-2003-party-1", 7), ("unknown", 1)]
    )


def test_load_stores_raw_text_only_for_rejected_cells(spark, tmp_path):
    input_dir = write_inputs(
        tmp_path / "input",
        result_cells=table("page", 0, LIST_HEADER, ("Red", " 5"), ("Blue", "n/a")),
    )
    staged_df = Load(Scrape(spark, input_dir), str(tmp_path / "model"))._staged.labelled
    assert_same_rows(staged_df.select("value", "amount"), [(None, 5), ("n/a", None)])
