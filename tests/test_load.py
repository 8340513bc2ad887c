"""Tests for loading, resuming, appending to and exporting the model."""

from datetime import datetime
from pathlib import Path

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from canvass.jobs.load import Load, build_table
from canvass.jobs.releases import EDITIONS_DIR
from canvass.plans.candidates import summarize_careers
from canvass.plans.model import TABLE_SPECS
from canvass.plans.scrape import Scrape
from canvass.profiles import Profile
from canvass.profiles.hungarian import ELECTORATE_MEASURES, HUNGARIAN
from canvass.queries.quality import place_namesakes
from canvass.queries.steps import votes_lost_by_value
from canvass.sources import files
from canvass.sources.inputs import SchemaError
from canvass.sources.layouts import Source
from tests.support import awkward
from tests.support.awkward import LIST_HEADER, NBSP
from tests.support.tables import (
    assert_same_rows,
    make_precinct,
    read_stored_rows,
    table,
    write_inputs,
)

FIRST_RELEASE = "releases/000001"


def write_hungarian_inputs(input_dir: Path) -> str:
    """Write inputs for four synthetic precincts covering every electorate header variant and external-vote tag."""
    e1, e2, e3, _, e5, e6 = ELECTORATE_MEASURES
    cells = [
        *table(
            "p1",
            0,
            ("A névjegyzékben lévő választópolgárok száma", e1),
            (f"1{NBSP}210", f"1{NBSP}204"),
        ),
        *table(
            "p1",
            1,
            "0123",
            (
                "Sorszám",
                "Jelölt neve",
                "Jelölő szervezet(ek)",
                "Kapott érvényes szavazat",
            ),
            ("1", "Kiss Anna", "Magyar Szocialista Párt", "410"),
            (
                "2",
                "Nagy Béla",
                "Fiatal Demokraták Szövetsége Magyar Demokrata Fórum",
                "520",
            ),
            ("3", "Tóth Csaba", "Független jelölt", "3"),
        ),
        *table(
            "p2",
            0,
            ("Sorszám", e5, e2),
            ("Pártlista", "900", "880"),
            ("Nemzetiségi", "950", "12"),
        ),
        *table("p2", 1, (e5,), ("903",)),
        *table(
            "p2",
            2,
            ("Lista neve", "Szavazat"),
            ("MSZP-Párbeszéd", "300"),
            ("Új-Bal", "25"),
        ),
        *table("p4", 0, (e3, e6), ("700", "690")),
        *table(
            "p4", 1, ("A pártlista neve, azonosítója", "Szavazat"), ("MDF-Fidesz", "0")
        ),
    ]
    tags = "Speciális + átjelentkezettek szavazására kijelölt + külképviseleten szavazók szavazat számlálásra kijelölt"
    metadata = [
        make_precinct(
            "p1",
            "2010-04-11",
            "candidate",
            "BARANYA",
            "PÉCS",
            "001",
            "Fő u. 1.",
            "Átjelentkezettek - Küvi",
        ),
        make_precinct(
            "p2",
            "2010-04-11",
            "list",
            "BUDAPEST",
            "BUDAPEST I. KER.",
            "002",
            "Vár u. 2.",
            "Településszintű",
        ),
        make_precinct(
            "p3", "2010-04-25", "runoff", "BARANYA", "PÉCS", "001", "Fő u. 1."
        ),
        make_precinct(
            "p4", "2014-04-06", "list", "BARANYA", "PÉCS", "003", "Kert u. 3.", tags
        ),
    ]
    return write_inputs(input_dir, result_cells=cells, precinct_meta=metadata)


def list_data_files(root_dir: Path) -> set[Path]:
    return set(root_dir.rglob("part-*"))


@pytest.fixture
def inputs(tmp_path):
    return write_inputs(tmp_path / "input", **awkward.TABLES)


@pytest.fixture
def output(tmp_path):
    return tmp_path / "model"


def test_strict_load_of_valid_input_writes_expected_tables(spark, tmp_path, output):
    scrape = Scrape(spark, write_hungarian_inputs(tmp_path / "input"), HUNGARIAN)
    assert [
        row.passed for row in Load(scrape, str(output)).run_if_guards_pass().collect()
    ] == [True] * 4

    baranya = "hun-region93e2b0688c"
    budapest = "hun-region313509025f"
    pecs = "hun-main9556648e84"
    first_district = "hun-main00a2d583f0"
    organizations = ["MSZP", "FIDESZ-MDF", "FÜGGETLEN", "MSZP-PM", "ÚJ BAL"]
    candidates = ["Kiss Anna", "Nagy Béla", "Tóth Csaba"]
    expected = {
        "vote_record": [
            ("vi-0000000000", 410, "MSZP", "p1"),
            ("vi-0000000001", 520, "FIDESZ-MDF", "p1"),
            ("vi-0000000002", 3, "FÜGGETLEN", "p1"),
            ("vi-0000000003", 300, "MSZP-PM", "p2"),
            ("vi-0000000004", 25, "ÚJ BAL", "p2"),
            ("vi-0000000005", 0, "FIDESZ-MDF", "p4"),
        ],
        "election_precinct": [
            ("p1", "PÉCS-001", "Fő u. 1.", 1210.0, True, pecs, "hun-2010-indiv-1"),
            (
                "p2",
                "BUDAPEST I. KER.-002",
                "Vár u. 2.",
                901.5,
                False,
                first_district,
                "hun-2010-party-1",
            ),
            ("p3", "PÉCS-001", "Fő u. 1.", None, False, pecs, "hun-2010-indiv-2"),
            ("p4", "PÉCS-003", "Kert u. 3.", 700.0, True, pecs, "hun-2014-party-1"),
        ],
        "election": [
            ("hun-2010-indiv-1", True, datetime(2010, 4, 11)),
            ("hun-2010-party-1", False, datetime(2010, 4, 11)),
            ("hun-2010-indiv-2", True, datetime(2010, 4, 25)),
            ("hun-2014-party-1", False, datetime(2014, 4, 6)),
        ],
        "geographical_unit": [
            (baranya, "BARANYA", "county"),
            (budapest, "BUDAPEST", "settlement"),
            (pecs, "PÉCS", "settlement"),
            (first_district, "BUDAPEST I. KER.", "district"),
        ],
        "district_hierarchy": [(baranya, pecs), (budapest, first_district)],
        "nominating_organization": [(name,) for name in organizations],
        "affiliation": [
            (member, name) for name in organizations for member in name.split("-")
        ],
        "party": [
            (name,) for name in ("MSZP", "FIDESZ", "MDF", "FÜGGETLEN", "PM", "ÚJ BAL")
        ],
        "candidate_run": [
            (f"vi-000000000{n}", name) for n, name in enumerate(candidates)
        ],
        "candidate": [(name,) for name in candidates],
    }
    for name, spec in TABLE_SPECS.items():
        assert pq.read_table(output / FIRST_RELEASE / name).column_names == list(
            spec.columns
        )
        assert_same_rows(
            read_stored_rows(output / FIRST_RELEASE / name), expected[name]
        )


def test_compat_load_drops_a_count_and_fills_nulls_with_zero(spark, tmp_path, output):
    Load(
        Scrape(spark, write_hungarian_inputs(tmp_path / "input"), HUNGARIAN),
        str(output),
        compat=True,
    ).run()
    assert [
        row[:2]
        for row in sorted(read_stored_rows(output / FIRST_RELEASE / "vote_record"))
    ] == [(f"vi-000000000{n}", votes) for n, votes in enumerate((410, 520, 300, 25, 0))]
    precincts = sorted(read_stored_rows(output / FIRST_RELEASE / "election_precinct"))
    assert [row[3] for row in precincts] == [1210.0, 901.5, 0.0, 700.0]
    expected_row_counts = {
        "nominating_organization": 4,
        "party": 5,
        "affiliation": 6,
        "candidate_run": 2,
        "candidate": 2,
    }
    assert {
        name: len(read_stored_rows(output / FIRST_RELEASE / name))
        for name in expected_row_counts
    } == expected_row_counts


def test_cells_without_extra_column_default_to_one_table_per_page(spark, tmp_path):
    pd.DataFrame(
        {"value": ["5", None], "variable": "Votes", "inst_url": "p"}, [3, 3]
    ).to_parquet(tmp_path / "cells")
    cells_df = Source(str(tmp_path / "cells")).read(spark, "result_cells")
    assert_same_rows(cells_df, [("p", 0, 3, "Votes", "5"), ("p", 0, 3, "Votes", None)])


def test_votes_lost_by_value_compares_strings_not_numbers(spark, tmp_path):
    cells = table(
        "p",
        0,
        "0123",
        ("Serial", "List name", "Votes", "Votes"),
        ("3", "Blue", "3", "03"),
    )
    lost_votes_df = votes_lost_by_value(
        spark, write_inputs(tmp_path, result_cells=cells)
    )
    assert_same_rows(lost_votes_df, [("p", 0, 1, "Votes", 3, "BLUE")])


def test_invalid_input_leaves_previous_release_unchanged(spark, inputs, output):
    Load(Scrape(spark, inputs), str(output)).run(stop_after=2)
    release_files = list_data_files(output)

    report_df = Load(Scrape(spark, inputs), str(output)).run_if_guards_pass()
    assert not any(row.passed for row in report_df.collect())

    cell_file = next(Path(inputs, "result_cells.parquet").iterdir())
    pq.write_table(pa.table({"inst_url": ["no other column"]}), cell_file)
    with pytest.raises(SchemaError):
        Load(Scrape(spark, inputs), str(output)).run()
    assert list_data_files(output) == release_files


def test_resume_fully_rebuilds_incomplete_model_with_appended_rows(
    spark, inputs, output
):
    load = Load(Scrape(spark, inputs), str(output))
    first_table, _ = load.run(stop_after=2)
    files.write_json(
        spark,
        str(output / FIRST_RELEASE / EDITIONS_DIR / "000001"),
        {"change": "append"},
    )
    assert load.run(resume=True, stop_after=1) == [first_table]


def test_resumed_reload_does_not_reuse_tables_from_previous_release(
    spark, inputs, output
):
    load = Load(Scrape(spark, inputs), str(output))
    first_table, second_table, third_table = load.run(stop_after=3)
    assert load.run(stop_after=1) == [first_table]
    assert load.run(resume=True, stop_after=2) == [second_table, third_table]


def test_place_key_collisions_are_reported_without_dropping_rows(spark, tmp_path):
    # One hash digit allows only 16 keys, so 20 names are guaranteed to collide.
    inputs = write_inputs(
        tmp_path,
        precinct_meta=[make_precinct(str(n), main=f"TOWN {n}") for n in range(20)],
    )
    short_hash_profile = Profile(hash_digits=1)
    assert (
        build_table(
            Scrape(spark, inputs, short_hash_profile), "district_hierarchy"
        ).count()
        == 20
    )
    assert {
        row.cause
        for row in place_namesakes(spark, inputs, short_hash_profile).collect()
    } == {"hash_collision"}
