"""Input schemas and readers. Each table is a file or folder named ``<name>.parquet`` in the input folder."""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_if, isnull

from canvass.profiles import Rulebook, Vocabulary
from canvass.sources import files
from canvass.sources.tables import (
    collect_bounded,
    conform_to_schema,
    to_ddl,
    read_in_small_splits,
)

SCHEMAS = {
    "result_cells": {
        "inst_url": "string",
        "table_no": "bigint",
        "row_no": "bigint",
        "variable": "string",
        "value": "string",
    },
    "precinct_meta": {
        "meta_id": "string",
        "held_date": "timestamp_ntz",
        "is_individual": "boolean",
        "is_second_round": "boolean",
        "region_name": "string",
        "main_name": "string",
        "loc_id": "string",
        "loc": "string",
        "info": "string",
    },
    "fetched_pages": {
        "fetch_id": "bigint",
        "url": "string",
        "fetched_at": "timestamp",
        "http_status": "int",
        "html": "string",
    },
    "page_revisions": {
        "revision_id": "bigint",
        "inst_url": "string",
        "scraped_at": "timestamp",
        "received_at": "timestamp",
        "cells": "array<struct<table_no:bigint,row_no:bigint,variable:string,value:string>>",
    },
    "name_pairs": {
        "pair_id": "bigint",
        "name_a": "string",
        "name_b": "string",
        "same_org": "boolean",
    },
    "rewrite_rules": {
        "rule_no": "bigint",
        "rule_set": "string",
        "old_text": "string",
        "new_text": "string",
    },
    "vocabulary": {"term": "string", "term_set": "string"},
    "polling_days": {
        "ea": "bigint",
        "held_date": "timestamp_ntz",
        "is_second_round": "boolean",
    },
    "region_codes": {"maz": "bigint", "region_name": "string"},
}

# The model's keys are derived from these columns.
NON_NULL_COLUMNS = {
    "precinct_meta": (
        "meta_id",
        "held_date",
        "is_individual",
        "is_second_round",
        "region_name",
        "main_name",
    )
}

# Types accepted in place of the declared type because they can be upcast losslessly.
NARROWER_TYPES = {"bigint": "int", "timestamp_ntz": "date"}

# Rules and terms are maintained manually and embedded in every query plan.
MAX_REFERENCE_ROWS = 10_000

# Limits micro-batch size, and so the volume of any hot key, when a stream starts with a large backlog.
MAX_BYTES_PER_BATCH = 32 * 1024**3


class SchemaError(ValueError):
    """Raised for a missing input, a missing or mistyped column, or nulls in a non-nullable column."""


def input_path(folder: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{folder}/{name}.parquet"


def _read_parquet(spark: SparkSession, path: str) -> DataFrame:
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        raise SchemaError(f"{path} is missing") from error


def read_files(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read an input with its stored schema. Cells use small splits because each task sorts its own partition."""
    return (
        read_in_small_splits(spark, path, _read_parquet)
        if name == "result_cells"
        else _read_parquet(spark, path)
    )


def select_declared_columns(df: DataFrame, name: str, path: str) -> DataFrame:
    """Validate the schema of an input read from ``path`` and select its declared columns."""
    actual_types = dict(df.dtypes)
    errors = [
        f"{column} should be {dtype} but is {actual_types.get(column, 'missing')}"
        for column, dtype in SCHEMAS[name].items()
        if actual_types.get(column) not in (dtype, NARROWER_TYPES.get(dtype, dtype))
    ]
    if errors:
        raise SchemaError(f"{path}: {'; '.join(errors)}")
    return conform_to_schema(df, SCHEMAS[name])


def read_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the declared columns of an input.

    The stored schema is validated first, because reading with an explicit schema would fill missing columns with nulls.
    """
    path = input_path(folder, name)
    return select_declared_columns(read_files(spark, path, name), name, path)


def require_non_null(df: DataFrame, name: str) -> None:
    """Raise if a non-nullable column contains nulls. For valid files, this only needs the Parquet statistics."""
    invalid_df = df.filter(
        " OR ".join(f"{column} IS NULL" for column in NON_NULL_COLUMNS[name])
    )
    if not invalid_df.isEmpty():
        null_counts = invalid_df.agg(
            *(count_if(isnull(column)) for column in NON_NULL_COLUMNS[name])
        ).first()
        errors = (
            f"{column} is null in {n} rows"
            for column, n in zip(NON_NULL_COLUMNS[name], null_counts)
            if n
        )
        raise SchemaError(f"{name}: {'; '.join(errors)}")


def stream_input(
    spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input as a stream that picks up new files as they are added."""
    reader = spark.readStream.schema(to_ddl(SCHEMAS[name]))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option("maxBytesPerTrigger", MAX_BYTES_PER_BATCH)
    path = input_path(folder, name)
    # The file source requires a folder or a glob, so pass a single file as a glob that matches only that file.
    return reader.parquet(
        input_path(folder, f"{{{name}}}") if files.is_file(spark, path) else path
    )


def read_rulebook(spark: SparkSession, folder: str) -> Rulebook:
    """Read the manually maintained rewrite rules."""
    rows = collect_bounded(
        read_input(spark, folder, "rewrite_rules"), MAX_REFERENCE_ROWS, "rewrite rules"
    )
    return Rulebook.of_rows(rows)


def read_vocabulary(spark: SparkSession, folder: str) -> Vocabulary:
    """Read the manually maintained vocabulary terms."""
    rows = sorted(
        collect_bounded(
            read_input(spark, folder, "vocabulary"), MAX_REFERENCE_ROWS, "terms"
        )
    )
    return Vocabulary(
        electorate=tuple(row.term for row in rows if row.term_set == "electorate"),
        external=tuple(row.term for row in rows if row.term_set == "external"),
    )
