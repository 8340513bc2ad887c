"""Tests for incremental constraint validation and recovery of rejected counts."""

import random
from collections import Counter

import pytest

from canvass.operators import joins
from canvass.operators.constraints import (
    TableSpec,
    find_violations,
    find_violations_incremental,
)
from canvass.queries.quality import recover_rejected_counts
from canvass.sources.tables import to_ddl, materialize
from tests.support.awkward import LIST_HEADER
from tests.support.tables import (
    assert_same_rows,
    final_plan,
    settings,
    table,
    write_inputs,
)

ENTITIES = {
    "team": TableSpec(
        {"tid": "string", "parent": "string"}, "tid", ("parent",), {"parent": "team"}
    ),
    "player": TableSpec(
        {"pid": "string", "team_tid": "string"},
        "pid",
        foreign_keys={"team_tid": "team"},
    ),
}


def reference_violations(tables: dict[str, list[tuple]]) -> list[tuple]:
    violations = []
    for name, spec in ENTITIES.items():
        for column_index, column in enumerate(spec.columns):
            for value, n_rows in Counter(
                row[column_index] for row in tables[name]
            ).items():
                if value is None:
                    rule = column not in spec.optional and "null_value"
                elif column == spec.key:
                    rule = n_rows > 1 and "duplicate_key"
                else:
                    rule = (
                        value not in dict(tables[spec.foreign_keys[column]])
                        and "orphan"
                    )
                violations += [(name, column, rule, value, n_rows)] if rule else []
    return violations


def materialize_tables(spark, tables: dict[str, list[tuple]]) -> dict:
    return {
        name: materialize(
            spark.createDataFrame(tables[name], to_ddl(ENTITIES[name].columns))
        )
        for name in ENTITIES
    }


@pytest.mark.parametrize("broadcast_bytes", [joins.MAX_BROADCAST_BYTES, 0])
def test_incremental_violations_match_full_check_after_inserts(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    rng, tables = random.Random(4), dict.fromkeys(ENTITIES, [])
    violations_df = find_violations(materialize_tables(spark, tables), ENTITIES)
    for letters, n_rows in (
        ("abcdefghijkl", 9),
        ("", 0),
        ("efgh", 3),
        ("abcdefghijklmnop", 12),
    ):
        added = {
            name: [tuple(rng.choices([*letters, None], k=2)) for _ in range(n_rows)]
            for name in ENTITIES
        }
        violations_df = materialize(
            find_violations_incremental(
                materialize_tables(spark, tables),
                violations_df,
                ENTITIES,
                materialize_tables(spark, added),
                {},
            )
        )
        tables = {name: tables[name] + added[name] for name in ENTITIES}
        assert_same_rows(violations_df, reference_violations(tables))
    assert_same_rows(
        find_violations(materialize_tables(spark, tables), ENTITIES),
        reference_violations(tables),
    )


def test_incremental_check_scans_only_keys_in_range_of_new_values(spark):
    existing_tables = materialize_tables(
        spark,
        {"team": [("red", None)], "player": [(f"p{n:03}", "red") for n in range(500)]},
    )
    new_rows = {"team": [], "player": [("p700", "red"), ("p701", "blue")]}
    added = {
        name: spark.createDataFrame(new_rows[name], existing_tables[name].schema)
        for name in ENTITIES
    }
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        result_df = find_violations_incremental(
            existing_tables,
            materialize(find_violations(existing_tables, ENTITIES)),
            ENTITIES,
            added,
            {},
        )
        (scan,) = (
            line
            for line in final_plan(result_df).splitlines()
            if "FileScan parquet [pid" in line
        )
    assert (
        "GreaterThanOrEqual(pid,p700), LessThanOrEqual(pid,p701)" in scan
        and scan.endswith("struct<pid:string>")
    )
    assert_same_rows(result_df, [("player", "team_tid", "orphan", "blue", 1)])


@pytest.mark.parametrize("broadcast_bytes", [joins.MAX_BROADCAST_BYTES, 0])
def test_incremental_violations_match_full_check_after_deletes_and_updates(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(5)

    def make_random_tables(n_rows: int) -> dict[str, list[tuple]]:
        return {
            name: [
                tuple(rng.choices([*"abcdefghijkl", None], k=2)) for _ in range(n_rows)
            ]
            for name in ENTITIES
        }

    tables = make_random_tables(20)
    violations_df = materialize(
        find_violations(materialize_tables(spark, tables), ENTITIES)
    )
    for n_added, n_removed in ((0, 8), (6, 7), (0, 11)):
        added, removed = make_random_tables(n_added), {
            name: rng.sample(tables[name], n_removed) for name in ENTITIES
        }
        existing_tables, *changes = (
            materialize_tables(spark, rows) for rows in (tables, added, removed)
        )
        violations_df = materialize(
            find_violations_incremental(
                existing_tables, violations_df, ENTITIES, *changes
            )
        )
        for name in ENTITIES:
            tables[name] = [
                *(Counter(tables[name]) - Counter(removed[name])).elements(),
                *added[name],
            ]
        assert_same_rows(violations_df, reference_violations(tables))
    assert violations_df.isEmpty()


@pytest.mark.parametrize("is_update", [False, True])
def test_foreign_keys_are_scanned_only_when_referenced_key_is_deleted(spark, is_update):
    existing_tables = materialize_tables(
        spark,
        {
            "team": [("blue", None), ("red", None)],
            "player": [("p1", "red"), ("p2", "red")],
        },
    )
    violations_df = materialize(find_violations(existing_tables, ENTITIES))
    red_team = {"team": materialize(existing_tables["team"].filter("tid = 'red'"))}
    with settings(
        spark,
        {
            "spark.sql.maxMetadataStringLength": "1000",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        result_df = find_violations_incremental(
            existing_tables,
            violations_df,
            ENTITIES,
            red_team if is_update else {},
            red_team,
        )
        scans = [
            line
            for line in final_plan(result_df).splitlines()
            if "FileScan parquet [team_tid" in line
        ]
    assert ["LessThanOrEqual(team_tid,red)" in scan for scan in scans] == (
        [] if is_update else [True]
    )
    assert_same_rows(
        result_df, [] if is_update else [("player", "team_tid", "orphan", "red", 2)]
    )


def test_recover_rejected_counts_handles_all_outcomes(spark, tmp_path):
    # Synthetic pages with deliberately unparseable counts: (totals, other counts, expected outcome, expected count).
    max_count = 10**18 - 1
    pages = {
        "plain": (["30"], ["10"], "recovered", 20),
        "zero": (["10"], ["4", "6"], "recovered", 0),
        "alone": (["7"], [], "recovered", 7),
        "whole mean": (["30", "32"], ["1"], "recovered", 30),
        "beyond doubles": ([str(max_count)], ["1"], "recovered", max_count - 1),
        "too long": ([str(max_count)], ["-1"], "inconsistent", None),
        "beyond longs": (["5"], [str(max_count)] * 10, "inconsistent", None),
        "fractional mean": (["30", "31"], ["1"], "inconsistent", None),
        "negative": (["9"], ["10"], "inconsistent", None),
        "unreadable total": (["n/a"], ["10"], "no_total", None),
        "two gaps": (["30"], [None], "several_rejected", None),
        "three labels": (["30"], [], "several_rejected", None),
    }
    cells = table(
        "three labels",
        2,
        ("Nominated by", "Party list", *LIST_HEADER),
        ("a", "b", "c", "?"),
    )
    for page, (totals, counts, *_) in pages.items():
        cells += table(page, 0, ["Valid ballots"], *zip(totals))
        cells += 2 * table(
            page, 1, LIST_HEADER, ("Blue", "?"), *(("Red", count) for count in counts)
        )
    result_df = recover_rejected_counts(
        spark, write_inputs(tmp_path, result_cells=cells)
    )
    expected = [(page, "BLUE", *outcome) for page, (_, _, *outcome) in pages.items()]
    expected.append(("two gaps", "RED", "several_rejected", None))
    assert_same_rows(
        result_df.select("meta_id", "org_nid", "outcome", "vote_count"), expected
    )
