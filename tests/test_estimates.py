"""Tests for the ML queries, using held-out data and synthetic data with known ground truth."""

from collections import defaultdict

import numpy as np
import pandas as pd
import pytest

from canvass.queries import candidates, crawl, rules
from tests.support.awkward import CANDIDATE_HEADER, LIST_HEADER
from tests.support.tables import (
    reference_sql_records,
    make_precinct,
    collect_rows,
    table,
    write_inputs,
)

ELECTORATE_VOCABULARY = [("On the roll", "electorate")]


@pytest.fixture(scope="module")
def sample(samples):
    return str(samples / "sf0.01")


def make_result_page(page: str, electorate: int | None, voters: int) -> list[tuple]:
    summary = table(
        page,
        0,
        ("On the roll", "Voters who appeared"),
        (electorate and str(electorate), str(voters)),
    )
    return summary + table(page, 1, LIST_HEADER, ("Blue", str(voters)))


def load_list_votes(input_dir: str) -> pd.DataFrame:
    votes_pdf = pd.DataFrame(reference_sql_records(input_dir, "located_votes"))
    return votes_pdf[~votes_pdf.is_individual & ~votes_pdf.is_second_round]


def test_identity_resolution_merges_spelling_variants_but_not_namesakes(
    spark, tmp_path
):
    # Synthetic people, each a list of candidacies: (printed name, year, place, organization).
    people = [
        [
            ("Éva Kőrösi", 1999, "ASHBY", "RED"),
            ("Dr. EVA KOROSI", 1999, "BIRCH", "RED"),
            ("Éva Kőörsi", 1999, "BIRCH", "RED"),
            ("Éva Kőrösi", 2003, "ASHBY", "BLUE"),
        ],
        [("Éva Kőrösi", 1999, "FARAWAY", "GREEN")],
        [("Éva Kőrösy", 1999, "ASHBY", "AMBER")],
        [("John Miller", 1999, "COLBY", "RED"), ("John Miller", 2003, "COLBY", "RED")],
        [("John Miller", 1999, "COLBY", "BLUE")],
    ]
    candidacies = [candidacy for person in people for candidacy in person]
    cells = [
        cell
        for table_no, (name, year, place, org) in enumerate(candidacies)
        for cell in table(
            f"{year}{place}", table_no, CANDIDATE_HEADER, ("1", name, org, "5")
        )
    ]
    contests = {(year, place) for _, year, place, _ in candidacies}
    metadata = [
        make_precinct(f"{year}{place}", f"{year}-06-01", "candidate", main=place)
        for year, place in contests
    ]
    inputs = write_inputs(tmp_path, result_cells=cells, precinct_meta=metadata)
    resolved_df = candidates.resolve_candidate_identities(spark, inputs)

    candidacies_by_person = defaultdict(list)
    for name, year, _, place, org, person_id, canonical_name, *_ in collect_rows(
        resolved_df
    ):
        candidacies_by_person[person_id, canonical_name].append(
            (name, year, place, org)
        )
    assert sorted(
        (name, sorted(candidacies_by_person[key, name]))
        for key, name in candidacies_by_person
    ) == sorted((person[0][0], sorted(person)) for person in people)
