"""Test the physical plan properties that determine query cost at scale."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from canvass.queries import get_query_catalogue
from tests.support.tables import disable_coalescing_and_broadcast, final_plan

# Reports that execute as a single plan. Most reuse the cells in several branches.
CELL_REPORTS = (
    "approx_distinct_names",
    "ballot_reconciliation",
    "candidate_careers",
    "coalition_partners",
    "duplicate_result_pages",
    "external_vote_effect",
    "labelled_cells",
    "list_seat_allocation",
    "precinct_results_wide",
    "precinct_winners",
    "results_rollup",
    "rewrite_rule_usage",
    "top_candidates_by_place",
    "turnout_share_histogram",
    "votes_lost_by_value",
)


@pytest.fixture(scope="module")
def plans(spark, samples):
    def get_plan(name):
        return final_plan(get_query_catalogue()[name](spark, str(samples / "sf0.001")))

    names = (*CELL_REPORTS, "extract_links", "tag_indicators")
    with disable_coalescing_and_broadcast(spark), ThreadPoolExecutor(8) as pool:
        return dict(zip(names, pool.map(get_plan, names)))


@pytest.mark.parametrize("name", CELL_REPORTS)
def test_cells_are_scanned_once(plans, name):
    assert len(re.findall(r"FileScan parquet \[inst_url", plans[name])) == 1


@pytest.mark.parametrize("name", CELL_REPORTS)
def test_no_cross_join_single_partition_or_python_udf(plans, name):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|SinglePartition|EvalPython", plans[name]
    )


def test_labelling_uses_one_shuffle_and_no_window(plans):
    assert plans["labelled_cells"].count("Exchange") == 1
    assert not re.search(r"\b(Window|Sort|\w+Join) ", plans["labelled_cells"])


@pytest.mark.parametrize(
    "name", ["list_seat_allocation", "precinct_winners", "top_candidates_by_place"]
)
def test_rankings_apply_window_group_limit_before_shuffle(plans, name):
    assert re.search("WindowGroupLimit .* Partial", plans[name])


def test_pages_are_scanned_once_and_not_shuffled(plans):
    assert plans["extract_links"].count("ArrowEvalPython") == 1
    assert "html" not in plans["extract_links"].split("ArrowEvalPython")[0]


def test_tag_indicators_read_two_columns_without_shuffle(plans):
    assert "ReadSchema: struct<meta_id:string,info:string>" in plans["tag_indicators"]
    assert "Exchange" not in plans["tag_indicators"]
