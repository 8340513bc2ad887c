"""Helpers for writing small input tables and comparing query results."""

import math
import uuid
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from canvass.queries.definitions import build_sql_definition
from canvass.session import overriding as settings
from canvass.sources.inputs import SCHEMAS

_CELL_TYPE = pa.struct(
    {
        "table_no": pa.int64(),
        "row_no": pa.int64(),
        "variable": pa.string(),
        "value": pa.string(),
    }
)
_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
    "timestamp_ntz": pa.timestamp("us"),
    SCHEMAS["page_revisions"]["cells"]: pa.list_(_CELL_TYPE),
}


def append_input_rows(folder: Path, table_name: str, rows: Iterable[Sequence]) -> None:
    """Atomically append a Parquet file to an input table, so a running stream never reads a partial file."""
    schema = pa.schema(
        {column: _ARROW_TYPES[dtype] for column, dtype in SCHEMAS[table_name].items()}
    )
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )
    path = Path(folder, f"{table_name}.parquet")
    path.mkdir(parents=True, exist_ok=True)
    file_name = f"{uuid.uuid4().hex}.parquet"
    pq.write_table(table, path / f".{file_name}")
    (path / f".{file_name}").rename(path / file_name)


def write_inputs(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write all input tables, using an empty table for any that are not provided."""
    for table_name in SCHEMAS:
        append_input_rows(folder, table_name, tables.get(table_name, []))
    return str(folder)


def read_stored_rows(path: Path | str) -> list[tuple]:
    return _to_tuples(pq.read_table(path))


def read_input_rows(folder: Path | str, table_name: str) -> list[tuple]:
    return read_stored_rows(f"{folder}/{table_name}.parquet")


def table(
    page: str, table_no: int, headers: Sequence[str], *rows: Sequence[str | None]
) -> list[tuple]:
    """Unpivot a scraped table into one row per cell."""
    return [
        (page, table_no, row_no, header, value)
        for row_no, row in enumerate(rows)
        for header, value in zip(headers, row)
    ]


def make_precinct(
    page,
    day="2003-06-01",
    ballot="list",
    region="NORTH",
    main="ASHBY",
    number="001",
    loc="Hall",
    info=None,
):
    """Build a ``precinct_meta`` row. ``ballot`` is ``list``, ``candidate`` or ``runoff``."""
    return (
        page,
        datetime.fromisoformat(day),
        ballot != "list",
        ballot == "runoff",
        region,
        main,
        number,
        loc,
        info,
    )


def timestamp_at(hours: float) -> datetime:
    return datetime(2024, 3, 1) + timedelta(hours=hours)


def make_revision(
    revision_id: int,
    page: str,
    scraped_hours: float,
    received_hours: float,
    cells: list[tuple] | None,
) -> tuple:
    """Build a ``page_revisions`` row from cell rows. Times are offsets in hours from the base timestamp."""
    entries = cells and [cell and cell[1:] for cell in cells]
    return (
        revision_id,
        page,
        timestamp_at(scraped_hours),
        timestamp_at(received_hours),
        entries,
    )


def _to_tuples(arrow_table: pa.Table) -> list[tuple]:
    def to_naive_utc(value):
        is_tz_aware = isinstance(value, datetime) and value.tzinfo
        return value.astimezone(UTC).replace(tzinfo=None) if is_tz_aware else value

    return [
        tuple(map(to_naive_utc, row))
        for row in zip(*(column.to_pylist() for column in arrow_table.columns))
    ]


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples, converting timezone-aware timestamps to naive UTC."""
    return _to_tuples(df.toArrow())


def run_sql(folder: Path | str, statement: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB statement against the input tables and return its column names and rows."""
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            connection.register(
                table_name, pq.read_table(f"{folder}/{table_name}.parquet")
            )
        result = connection.sql(statement)
        return result.columns, result.fetchall()


def reference_sql_rows(folder: Path | str, query_name: str) -> list[tuple]:
    """Run the named SQL definition and return its rows."""
    return run_sql(folder, build_sql_definition(query_name))[1]


def reference_sql_records(folder: Path | str, query_name: str) -> list[dict]:
    columns, rows = run_sql(folder, build_sql_definition(query_name))
    return [dict(zip(columns, row)) for row in rows]


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that the rows match in any order, including duplicates, comparing floats with a tolerance."""

    def sort_key(row: tuple) -> tuple:
        return repr(
            [None if isinstance(value, float) else value for value in row]
        ), repr(row)

    def is_close(left, right) -> bool:
        return (
            isinstance(left, float)
            and isinstance(right, float)
            and math.isclose(left, right, abs_tol=1e-9)
        )

    actual_rows = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual, key=sort_key
    )
    expected_rows = sorted(expected, key=sort_key)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert (
            tuple(
                b if is_close(a, b) else a
                for a, b in zip(row, expected_row, strict=True)
            )
            == expected_row
        )
    assert len(actual_rows) == len(expected_rows)


def final_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def disable_coalescing_and_broadcast(spark: SparkSession):
    """Disable partition coalescing and automatic broadcast joins to simulate execution on large inputs."""
    return settings(
        spark,
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    )
