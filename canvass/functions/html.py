"""Extract anchors and tables from an HTML column as arrays for Spark to explode and filter.

Spark's ``xpath`` functions reject the unclosed tags found in real pages, so these are Python UDFs
over Arrow batches. Each page is parsed once, without a shuffle.
"""

from collections.abc import Callable
from functools import partial

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from canvass.functions import markup

# Serialize the parser with the task so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(markup)

_STRING_LIST_TYPE = pa.list_(pa.string())


def _scan(
    html: Column, parser: Callable[[str], list | None], element_type: pa.DataType
) -> Column:
    return_type = pa.list_(element_type)

    def scan_pages(pages: pa.Array) -> pa.Array:
        return pa.array(
            (parser(page or "") for page in pages.to_pylist()),
            return_type,
            size=len(pages),
        )

    # The optimizer would inline a deterministic UDF into downstream filters and parse each page again.
    return arrow_udf(scan_pages, from_arrow_type(return_type)).asNondeterministic()(
        html
    )


def extract_anchors(html: Column) -> Column:
    """Extract the anchors that have an href as ``array<struct<href, text>>``, in document order."""
    return _scan(
        html, markup.anchors, pa.struct({"href": pa.string(), "text": pa.string()})
    )


def extract_data_tables(html: Column) -> Column:
    """Extract the tables that contain no nested table as ``array<struct<table_no, names, rows>>``."""
    table_type = pa.struct(
        {
            "table_no": pa.int64(),
            "names": _STRING_LIST_TYPE,
            "rows": pa.list_(_STRING_LIST_TYPE),
        }
    )
    return _scan(html, markup.data_tables, table_type)


def extract_table_rows(html: Column, table_no: int, width: int) -> Column:
    """Extract one table's rows and cells as ``array<array<struct<text, href>>>``.

    Rows without exactly ``width`` cells are null. The whole array is null if the table is missing.
    """
    row_type = pa.list_(pa.struct({"text": pa.string(), "href": pa.string()}))
    return _scan(
        html, partial(markup.table_rows, table_no=table_no, width=width), row_type
    )
