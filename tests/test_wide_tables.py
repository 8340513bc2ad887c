"""Test that very wide tables are split into smaller blocks without changing any result. All cells are synthetic."""

import random
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import size, spark_partition_id

from canvass.operators import cells
from canvass.queries import get_query_catalogue
from tests.support import awkward
from tests.support.tables import (
    disable_coalescing_and_broadcast,
    collect_rows,
    table,
    write_inputs,
)

N_COLUMNS = 100_000

# SQL for the header of column ``n``: unique, shared by all columns, or a shared placeholder resolved from row 0.
HEADERS = {"distinct": "concat('Votes ', n)", "equal": "'Votes'", "placeholder": "'1'"}

QUERIES = (
    "promote_headers",
    "labelled_cells",
    "filter_cells",
    "vote_record",
    "vote_record_compat",
    "duplicate_result_pages",
    "table_layout_census",
    "daily_totals_as_of",
)


@pytest.mark.parametrize("header", HEADERS)
def test_wide_table_is_labelled_in_small_blocks_across_tasks(spark, header):
    grid_df = spark.range(3 * N_COLUMNS).selectExpr(
        f"id DIV {N_COLUMNS} AS row_no", f"id % {N_COLUMNS} AS n"
    )
    cells_df = grid_df.selectExpr(
        "'page' AS meta_id",
        "0L AS table_no",
        "row_no",
        f"if(n = 0, '0', {HEADERS[header]}) AS variable",
        "if(row_no = 0, if(n = 0, 'Name', 'Votes'), if(n = 0, concat('list ', row_no), string(n))) AS value",
    )
    with disable_coalescing_and_broadcast(spark):
        blocks_df = cells.promote_headers(cells_df)
        assert blocks_df.agg(F.max(size("cells"))).first()[0] < 1.2 * cells.BLOCK_CELLS
        labelled_df = cells.lift_labels(blocks_df, {"name": "Name"}).filter(
            "row_no > 0"
        )
        rows = collect_rows(
            labelled_df.select(spark_partition_id(), "name", "variable", "value")
        )

    column_names = [
        f"Votes {n}" if header == "distinct" else "Votes" for n in range(N_COLUMNS)
    ]
    expected = [
        (f"list {row_no}", column_names[n], str(n))
        for row_no in (1, 2)
        for n in range(1, N_COLUMNS)
    ]
    assert sorted(row[1:] for row in rows) == sorted(expected)
    partition_ids = [row[0] for row in rows]
    assert max(map(partition_ids.count, set(partition_ids))) < 0.3 * len(rows)


def make_ambiguous_table(page: str) -> list[tuple]:
    """Build a table with many rows and columns, duplicate label columns, and counts that equal label values."""
    rng = random.Random(5)
    headers = [*awkward.CANDIDATE_HEADER, "Candidate", "Party list", None] * 6
    rows = [
        rng.choices([*"0123456789", "Votes", "Blue", None], k=len(headers))
        for _ in range(140)
    ]
    return table(
        page, 0, [*map(str, range(len(headers) - 1)), "Serial"], headers, *rows
    )


@pytest.fixture(scope="module")
def in_strips(spark, tmp_path_factory):
    """Return the input directory and each query's rows, using limits low enough to split nearly every block."""
    extra_cells = make_ambiguous_table("tangled") + 2 * make_ambiguous_table(
        "tangled, sent twice"
    )
    tmp_dir = tmp_path_factory.mktemp("input")
    input_dir = write_inputs(
        tmp_dir,
        **{**awkward.TABLES, "result_cells": awkward.RESULT_CELLS + extra_cells},
    )
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(8) as pool:
        patch.setattr(cells, "BLOCK_CELLS", 3)
        patch.setattr(cells, "MAX_LABEL_COPIES", 5)
        return input_dir, dict(
            zip(
                QUERIES,
                pool.map(
                    lambda name: collect_rows(
                        get_query_catalogue()[name](spark, input_dir)
                    ),
                    QUERIES,
                ),
            )
        )
