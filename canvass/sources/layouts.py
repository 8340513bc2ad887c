"""Support for inputs with custom paths, different column names or a stored pandas index."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct
from pyspark.sql.types import IntegralType

from canvass.functions import sql
from canvass.operators.joins import lookup_join
from canvass.operators.ordering import with_row_number
from canvass.sources.inputs import SCHEMAS, select_declared_columns, read_files

# The column where pandas stores an unnamed index, and the declared column it maps to for each input.
INDEX_COLUMN = "__index_level_0__"
INDEX_COLUMN_BY_INPUT = {"result_cells": "row_no", "precinct_meta": "meta_id"}

_MIN_TABLE_NO = -(2**63)


def _with_table_numbers(cells: DataFrame) -> DataFrame:
    """Derive ``table_no`` from the sort order of the undeclared columns. Without any, each page is one table."""
    extra_columns = sorted(
        column for column in cells.columns if column not in SCHEMAS["result_cells"]
    )
    table_keys = [col(sql.quote_identifier(column)) for column in extra_columns]
    if not extra_columns:
        return cells.withColumn("table_no", lit(0))
    if len(extra_columns) == 1 and isinstance(
        cells.schema[extra_columns[0]].dataType, IntegralType
    ):
        return cells.withColumn("table_no", coalesce(*table_keys, lit(_MIN_TABLE_NO)))
    declared_columns = [
        column for column in cells.columns if column not in extra_columns
    ]
    keyed_cells = cells.select(*declared_columns, struct(*table_keys).alias("marker"))
    table_numbers = with_row_number(keyed_cells.select("marker").distinct(), ["marker"])
    return lookup_join(
        keyed_cells,
        table_numbers.withColumnRenamed("number", "table_no"),
        "marker",
        declared_columns,
    )


@dataclass(frozen=True)
class Source:
    """An input at a custom ``path``. ``columns`` maps source column names to declared column names.

    A stored pandas index can supply ``row_no`` for cells and ``meta_id`` for precincts. For cells, ``table_no`` is
    derived if missing.
    """

    path: str
    columns: Mapping[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        """Read the source and conform it to the declared schema of the named input."""
        df = read_files(spark, self.path, name)
        df = df.toDF(*(self.columns.get(column, column) for column in df.columns))
        if (
            name in INDEX_COLUMN_BY_INPUT
            and INDEX_COLUMN_BY_INPUT[name] not in df.columns
        ):
            df = df.withColumnRenamed(INDEX_COLUMN, INDEX_COLUMN_BY_INPUT[name])
        if name == "result_cells" and "table_no" not in df.columns:
            df = _with_table_numbers(df.drop(INDEX_COLUMN))
        return select_declared_columns(df, name, self.path)
