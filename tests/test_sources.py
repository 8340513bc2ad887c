"""Test session defaults, input schema validation, shared storage and the upsert table."""

from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from canvass.operators import joins
from canvass.sources import files
from canvass.sources.inputs import SCHEMAS, SchemaError, read_input
from canvass.sources.tables import (
    collect_bounded,
    materialize,
    overwrite_in_batches,
    temporary,
)
from canvass.sources.upserts import COMMITS_FOLDER, RunningTotals, UpsertTable
from tests.support.tables import assert_same_rows, settings


def test_session_defaults_do_not_override_explicit_config(spark):
    assert spark.conf.get("spark.sql.adaptive.forceOptimizeSkewedJoin") == "true"
    assert spark.conf.get("spark.sql.session.timeZone") != "UTC"


def test_schema_error_lists_missing_and_mistyped_columns(spark, tmp_path):
    pq.write_table(
        pa.table({"term": [1], "extra": ["x"]}), tmp_path / "vocabulary.parquet"
    )
    with pytest.raises(
        SchemaError, match="term should be string but is bigint; term_set .* is missing"
    ):
        read_input(spark, str(tmp_path), "vocabulary")


def test_read_input_upcasts_numeric_types_and_drops_extra_columns(spark, tmp_path):
    string_cols = dict.fromkeys(("new_text", "old_text", "rule_set", "comment"), ["x"])
    pq.write_table(
        pa.table({**string_cols, "rule_no": pa.array([1], pa.int32())}),
        tmp_path / "rewrite_rules.parquet",
    )
    assert read_input(spark, str(tmp_path), "rewrite_rules").dtypes == list(
        SCHEMAS["rewrite_rules"].items()
    )


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), 3, "numbers")) == 3
    with pytest.raises(ValueError, match="at most 3 numbers"):
        collect_bounded(spark.range(4), 3, "numbers")


def test_overwrite_in_batches_is_idempotent(spark, tmp_path):
    for _ in range(2):
        stored_df = overwrite_in_batches(
            [spark.range(1), spark.range(1, 3)], str(tmp_path / "numbers")
        )
    assert_same_rows(stored_df, [(0,), (1,), (2,)])


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    paths = materialize(spark.range(3)).inputFiles()
    assert paths and all(checkpoint_dir in path for path in paths)


def test_temporary_table_is_deleted_on_context_exit(spark):
    with temporary(spark.range(3)) as temp_df:
        path = temp_df.inputFiles()[0]
        assert temp_df.count() == 3 and files.is_file(spark, path)
    assert not files.is_file(spark, path)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    stub_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        files.shared_folder(stub_session)


@pytest.mark.parametrize("compact_after", [2, 100])
def test_upsert_applies_updates_and_deletes_and_ignores_stale_versions(
    spark, tmp_path, compact_after
):
    columns = {"page": "string", "n": "int"}
    table = UpsertTable(
        spark,
        str(tmp_path),
        columns,
        ["page"],
        {"version": "int"},
        compact_after=compact_after,
    )

    def upsert_batch(batch_no, updates):
        newer_df = table.newer(
            spark.createDataFrame(updates, "page string, version int, ns array<int>"),
            batch_no,
        )
        table.upsert(
            batch_no, newer_df.selectExpr("page", "explode(ns) AS n"), replaced=newer_df
        )

    table.initialize(
        spark.createDataFrame(
            [("kept", 0), ("changed", 0), ("gone", 0)], "page string, n int"
        )
    )
    upsert_batch(0, [("changed", 1, [1, 1]), ("gone", 5, [])])
    upsert_batch(1, [("changed", 2, [2]), ("new", 1, [3])])
    upsert_batch(2, [("gone", 4, [9]), ("changed", 2, [9])])

    assert_same_rows(table.read(), [("kept", 0), ("changed", 2), ("new", 3)])
    assert_same_rows(
        table.read(before=1), [("kept", 0), ("changed", 1), ("changed", 1)]
    )
    assert table.next_batch_no() == 3
    assert any(tmp_path.glob("folded-*")) == (compact_after == 2)


def test_uncommitted_batch_is_invisible_and_committed_batch_is_immutable(
    spark, tmp_path
):
    table = UpsertTable(spark, str(tmp_path), {"id": "bigint"}, ["id"])
    table.upsert(0, spark.range(5))
    next(tmp_path.glob(f"{COMMITS_FOLDER}/[0-9]*")).unlink()
    assert table.read().isEmpty()

    table.upsert(0, spark.range(1))
    table.upsert(0, spark.range(9))
    assert_same_rows(table.read(), [(0,)])


def test_small_batches_are_compacted_without_rewriting_large_table(spark, tmp_path):
    def make_pages(*bounds, n):
        return spark.range(*bounds, numPartitions=1).selectExpr(
            "md5(string(id)) AS page", f"{n} AS n"
        )

    table = UpsertTable(
        spark, str(tmp_path), {"page": "string", "n": "int"}, ["page"], compact_after=3
    )
    table.initialize(make_pages(0, 20_000, n=0))
    for batch_no in range(8):
        table.upsert(
            batch_no, make_pages(10 * batch_no, 10 * batch_no + 20, n=batch_no + 1)
        )

    counts_df = table.read().groupBy("n").count()
    assert_same_rows(counts_df, [(0, 19_910), *((n, 10) for n in range(1, 8)), (8, 20)])
    assert len(parts := list(table.note(7)["parts"])) <= 4 and parts[0] == "initial"
    assert (
        0
        < sum(pq.read_table(folder).num_rows for folder in tmp_path.glob("folded-*"))
        < 1000
    )


def test_running_totals_add_each_batch_once(spark, tmp_path):
    totals = RunningTotals(
        spark,
        str(tmp_path),
        {"org": "string", "votes": "bigint"},
        ["org"],
        compact_after=2,
    )
    batches = [
        (0, [("a", 5), ("a", 1), (None, 2)]),
        (1, [("a", -6), ("b", 3)]),
        (1, [("b", 99)]),
        (2, [(None, 1)]),
    ]
    for batch_no, deltas in batches:
        totals.add(batch_no, spark.createDataFrame(deltas, "org string, votes int"))
    assert_same_rows(totals.read(), [("a", 0), ("b", 3), (None, 3)])
    assert len(totals.note(2)["parts"]) == 1


def test_merge_on_read_distributes_hot_key_without_aqe(spark, tmp_path, monkeypatch):
    table = UpsertTable(
        spark, str(tmp_path), {"page": "string", "id": "bigint"}, ["page"]
    )
    table.initialize(
        spark.range(600_000).selectExpr("string(if(id % 6 > 0, 0, id)) AS page", "id")
    )
    table.upsert(0, spark.range(1).selectExpr("'6' AS page", "id"))
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    with settings(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        sizes = [
            n for _, n in table.read().groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(sizes) == 600_000 and max(sizes) < 200_000
