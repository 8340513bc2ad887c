"""Helpers for running Python on executors over Arrow batches of bounded byte size."""

import io
import threading
from collections.abc import Callable, Iterator
from itertools import pairwise
from pathlib import Path
from weakref import WeakSet
from zipfile import ZipFile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit

from canvass.llm.arrays import is_run_start
from canvass.sources.files import create_scratch_folder, write_file_atomically

Batches = Iterator[pa.RecordBatch]

# Bytes of text processed at a time, small enough for the derived arrays to fit in the CPU cache.
SLICE_BYTES = 512 * 1024
# Per-row overhead, so that empty texts also count towards the byte limit.
_ROW_BYTES = 16

_shipped_contexts: WeakSet = WeakSet()
_ship_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors once per application, so it does not have to be installed on them."""
    with _ship_lock:
        if spark.sparkContext in _shipped_contexts:
            return
        package_dir = Path(__file__).parents[1]
        buffer = io.BytesIO()
        with ZipFile(buffer, "w") as archive:
            for module in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        path = f"{create_scratch_folder(spark)}/{package_dir.name}-tasks.zip"
        write_file_atomically(spark, path, buffer.getvalue())
        spark.sparkContext.addPyFile(path)
        _shipped_contexts.add(spark.sparkContext)


def utf8_bytes(text: Column | str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return coalesce(text, lit("")).cast("binary")


def slice_texts(texts: pa.Array | pa.ChunkedArray) -> list[slice]:
    """Return consecutive row slices of about ``SLICE_BYTES`` each. Individual texts are never split."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy().astype(np.int64) + _ROW_BYTES)
    slice_starts = np.flatnonzero(is_run_start(ends // SLICE_BYTES)).tolist()
    return [slice(start, end) for start, end in pairwise([*slice_starts, len(texts)])]


def iter_text_blocks(
    batches: Batches, block_bytes: int
) -> Iterator[list[pa.RecordBatch]]:
    """Yield a partition's rows as blocks of slices, each block holding about ``block_bytes`` of ``text``."""
    block, size = [], 0
    for batch in batches:
        for row_slice in slice_texts(batch["text"]):
            block.append(batch[row_slice])
            size += block[-1].nbytes
            if size >= block_bytes:
                yield block
                block, size = [], 0
    if block:
        yield block


def rebatch_by_group(
    batches: Batches, group_starts: Callable[[pa.RecordBatch], np.ndarray], n_rows: int
) -> Batches:
    """Rebatch a partition into batches of about ``n_rows`` rows, splitting only at group boundaries."""
    buffered, size = [], 0
    for batch in batches:
        size += len(batch)
        split_index = (
            int(np.flatnonzero(group_starts(batch)).max(initial=0))
            if size >= n_rows
            else 0
        )
        if split_index:
            yield pa.concat_batches([*buffered, batch[:split_index]])
            buffered, size = [], len(batch) - split_index
        buffered.append(batch[split_index:])
    if size:
        yield pa.concat_batches(buffered)


def map_batches(
    df: DataFrame, function: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``function`` with ``mapInArrow``, shipping this package to the executors first."""

    def run(batches: Batches) -> Batches:
        yield from function(batches)
        # Python workers are reused across tasks, and the allocators would otherwise hold on to their peak memory.
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()

    ship_package(df.sparkSession)
    return df.mapInArrow(run, schema)


def make_arrow_udf(
    function: Callable[..., pa.Array], result_type: str
) -> Callable[..., Column]:
    """Wrap ``function`` as an Arrow UDF, shipping this package to the executors first."""
    ship_package(SparkSession.active())
    # The optimizer would inline a deterministic UDF into downstream filters and evaluate it twice.
    return arrow_udf(function, result_type).asNondeterministic()


def map_texts(
    function: Callable[[list[bytes]], pa.Array], result_type: str, text: Column | str
) -> Column:
    """Compute one value per text by calling ``function`` on slices of texts, passed as UTF-8 bytes."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [function(texts[row_slice].to_pylist()) for row_slice in slice_texts(texts)]
        )

    return make_arrow_udf(apply, result_type)(utf8_bytes(text))
