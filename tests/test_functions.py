"""Tests for column expressions against hand-computed expected values."""

from dataclasses import replace
from datetime import datetime

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from canvass.functions import keys, names, sql, tallies, text, urls
from canvass.profiles import DEFAULT
from canvass.profiles.hungarian import HUNGARIAN

NBSP = text.NO_BREAK_SPACE


@pytest.fixture
def check(spark):
    """Assert that an expression maps each key of a dict to its value."""

    def assert_cases(expression, cases):
        input_df = spark.createDataFrame(pa.table({"x": list(cases)}))
        assert (
            dict(
                zip(
                    cases,
                    (row[0] for row in input_df.select(expression(col("x"))).collect()),
                )
            )
            == cases
        )

    return assert_cases


def test_parse_count(check):
    valid_cases = {
        f"1{NBSP}234": 1234,
        "+5": 5,
        "-2": -2,
        "\t007\N{EM SPACE}\n": 7,
        "9" * 18: 10**18 - 1,
    }
    invalid_inputs = [
        "1 234",
        "5.0",
        "1e3",
        "1_000",
        "",
        "-",
        "١٢",
        "9" * 19,
        "5\nx",
        None,
    ]
    check(text.parse_count, valid_cases | dict.fromkeys(invalid_inputs))


@pytest.mark.parametrize("idle_rules", [0, text.MAX_NESTED_REPLACEMENTS])
def test_replacements_are_literal_ordered_and_single_pass(check, idle_rules):
    rules = [
        ("  ", " "),
        ("", "never"),
        ("a.", "b$1"),
        ("b$", "c"),
        *[("absent", "")] * idle_rules,
    ]
    check(
        lambda x: text.replace_ordered(x, rules),
        {"x   y": "x  y", "a.": "c1", "ax": "ax", "": "", None: None},
    )


def test_sql_literal_round_trips_arbitrary_text(spark):
    texts = [
        "",
        "Jelölő szervezet(ek)",
        "it's",
        "back\\slash\n",
        "${spark.app.name}",
        "😀 -- /*",
    ]
    assert list(spark.range(1).selectExpr(*map(sql.literal, texts)).first()) == texts


def test_split_tags(check):
    cases = {
        "KÜVI": ["küvi"],
        "x  - küvi\t+": ["x", "küvi", ""],
        "x-küvi": ["x-küvi"],
        f"x{NBSP}-{NBSP}küvi": ["x-küvi"],
        "": [""],
        None: None,
    }
    check(text.split_tags, cases)


def test_differs_or_null_is_false_only_for_equal_non_null_values(check):
    check(
        lambda x: text.differs_or_null(x[0], x[1]),
        {(1, 1): False, (1, 2): True, (1, None): True, (None, None): True},
    )


def test_trigrams_count_code_points(check):
    check(text.trigrams, {"ab": [], "A😀\nb": ["a😀\n", "😀\nb"], "aaaa": ["aaa"]})


def test_members_preserves_whitespace_and_empty_tokens(check):
    check(
        names.members,
        {
            "A-A": ["A", "A"],
            "A - B": ["A ", " B"],
            "A-": ["A", ""],
            "": [""],
            "A–B": ["A–B"],
        },
    )


def test_person_key_ignores_titles_accents_and_spacing(check):
    spellings = [
        "Dr. Éva Kőrösi",
        "EVA  KOROSI.",
        f"Éva{NBSP}Kőrösi",
        "Prof. Dr. ÉvaKőrösi",
    ]
    check(
        names.person_key, dict.fromkeys(spellings, "evakorosi") | {"Drá Éva": "draeva"}
    )


def test_hungarian_rewrite_rules_are_chained(check):
    cases = {
        "Fiatal Demokraták Szövetsége Magyar  Demokrata Fórum": "FIDESZ-MDF",
        "Mo.-i Szövetkezeti Agrárpárt": "MO. SZÖVETKEZETI AGRÁRPÁRT ",
        "Új-Baloldal": "ÚJ BAL",
    }
    check(lambda x: names.canonical_org_name(x, HUNGARIAN.rulebook), cases)


def test_election_key(check):
    cases = {datetime(2007, 12, 31, 23, 59): "hun-2007-indiv-2", None: None}
    check(lambda x: keys.election_key(x, lit(True), lit(True), DEFAULT), cases)


def test_vote_ids_widen_instead_of_colliding(check):
    cases = {0: "vi-0000000000", 12_345_678_901: "vi-12345678901"}
    check(keys.vote_id, cases)


def test_ratio_bin_is_exact_at_boundaries(check):
    scale = 10**17
    cases = {
        (3, 20): 3,
        (3 * scale - 1, 20 * scale): 2,
        (0, 5): 0,
        (5, 5): 19,
        (6, 5): None,
        (-1, 5): None,
        (0, 0): None,
    }
    check(lambda x: tallies.ratio_bin(x[0], x[1], 20), cases)


def test_result_url_depends_on_listing_polling_day(check):
    station_query = "EA=32&MAZ=01&TAZ=2&SORSZ=3"
    base_url = "https://a.example/"
    site = replace(HUNGARIAN.site, base_url=base_url)
    cases = {
        "?EA=32&x=1": f"{base_url}szavjkv.jsp?{station_query}&W=2",
        "?EA=33&x=1": f"{base_url}szavjkv2014.jsp?{station_query}&W=2",
        f"?EA={'9' * 30}&x=1": f"{base_url}szavjkv2014.jsp?{station_query}&W=2",
        "?x=1&EA=32": None,
    }
    check(
        lambda x: urls.result_url(x, lit(f"s?{station_query}&W=1"), lit(2), site), cases
    )
