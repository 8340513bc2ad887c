"""Read and write WARC archives of web pages, with support for segmented and revisit records."""

import math
import uuid
import zlib
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    avg,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    conv,
    count,
    least,
    length,
    lit,
    lpad,
    md5,
    regexp_extract_all,
    replace,
    sequence,
    sha1,
    sha2,
    size,
    sort_array,
    struct,
    translate,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from canvass.llm.frames import stage, staged
from canvass.llm.tasks import (
    Batches,
    make_arrow_udf,
    map_batches,
    slice_texts,
    utf8_bytes,
)
from canvass.llm.warc_format import (
    encode_chunked,
    extract_http_payload,
    serialize_record,
    scan_records,
    whole_number,
)
from canvass.operators.joins import lookup_join, salted_join
from canvass.sources import files

SEGMENT_BYTES = 1024**2
CHUNK_BYTES = 4096
# Each read task loads an entire archive into memory.
ARCHIVE_BYTES = 64 * 1024**2

_BATCH_BYTES = 4 * 1024**2
_CONCURRENT_RENAMES = 64
# Spark's writer supports a custom file name prefix, but not a custom extension.
_PART_NAME = "warc-gz-part"
_HTTP_RESPONSE_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
# Standard WARC profile URI for revisit records with an identical payload.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_TEXT_FIELDS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
    "date": "warc-date",
    "content_type": "content-type",
    "declared_digest": "warc-payload-digest",
    "refers_to": "warc-refers-to",
    "origin_id": "warc-segment-origin-id",
}
_NUMERIC_FIELDS = {
    "page_id": "page-id",
    "number": "warc-segment-number",
    "total_length": "warc-segment-total-length",
}
_RECORD_SCHEMA = pa.schema(
    dict.fromkeys(_TEXT_FIELDS, pa.string())
    | dict.fromkeys(_NUMERIC_FIELDS, pa.int64())
    | {"content": pa.binary(), "problem": pa.string()}
)
_HEADER_COLUMNS = (
    "record_id",
    "record_type",
    "page_id",
    "url",
    "date",
    "content_type",
    "declared_digest",
    "refers_to",
)


def base32_sha1(content: Column | str) -> Column:
    """Compute the SHA-1 digest in uppercase Base32, the format used in WARC headers."""
    digits = aggregate(
        regexp_extract_all(sha1(content), lit(".{10}"), 0),
        lit(""),
        lambda acc, hex_chunk: concat(acc, lpad(conv(hex_chunk, 16, 32), 8, "0")),
    )
    return translate(
        digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    )


def _make_record_id(capture_id: str | None, segment_number: int = 1) -> str | None:
    return (
        capture_id
        and f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{capture_id}/{segment_number}')}>"
    )


@dataclass(frozen=True)
class _WarcWriter:
    date: str
    segment_bytes: int
    chunk_bytes: int
    compression_level: int

    def _records(self, page: dict) -> Iterator[bytes]:
        is_revisit = page["original"] is not None
        block = (
            _HTTP_RESPONSE_HEADER
            if is_revisit
            else _HTTP_RESPONSE_HEADER
            + encode_chunked(page["payload"], self.chunk_bytes)
        )
        common_fields = {"WARC-Date": self.date, "WARC-Target-URI": page["url"]}
        fields = {
            "WARC-Type": "revisit" if is_revisit else "response",
            "WARC-Record-ID": (origin_id := _make_record_id(page["capture"])),
            "WARC-Payload-Digest": f"sha1:{page['digest']}",
            "WARC-Refers-To": _make_record_id(page["original"]),
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE if is_revisit else None,
            "Content-Type": "application/http; msgtype=response",
            "Page-ID": page["page_id"],
        }
        offsets = range(0, len(block), self.segment_bytes)
        for segment_number, offset in enumerate(offsets, 1):
            if segment_number > 1:
                segment_id = _make_record_id(page["capture"], segment_number)
                fields = {
                    "WARC-Type": "continuation",
                    "WARC-Record-ID": segment_id,
                    "WARC-Segment-Origin-ID": origin_id,
                }
            if len(offsets) > 1:
                total_length = len(block) if segment_number == len(offsets) else None
                fields |= {
                    "WARC-Segment-Number": segment_number,
                    "WARC-Segment-Total-Length": total_length,
                }
            yield serialize_record(
                fields | common_fields, block[offset : offset + self.segment_bytes]
            )

    def _member(self, record: bytes) -> bytes:
        """Gzip a record, omitting the final zero byte that Spark's text writer adds back as the line separator."""
        member = zlib.compress(record, self.compression_level, wbits=31)
        return (member + zlib.compress(b"", wbits=31) if member[-1] else member)[:-1]

    def write(self, batches: Batches) -> Batches:
        for pages in (
            batch[row_slice]
            for batch in batches
            for row_slice in slice_texts(batch["payload"])
        ):
            members = [
                self._member(record)
                for page in pages.to_pylist()
                for record in self._records(page)
            ]
            yield pa.record_batch({"member": pa.array(members, pa.binary())})


def _find_revisits(captures: DataFrame, min_bytes: int) -> DataFrame:
    """Map each ``capture`` with a duplicate payload to the ``original`` capture that stores it."""
    eligible = captures.filter(col("n_bytes") >= min_bytes)
    original = F.max(struct("page_id", "capture")).getField("capture").alias("original")
    originals = (
        eligible.groupBy("content")
        .agg(original, count("*").alias("n"))
        .filter("n > 1")
        .drop("n")
    )
    joined = lookup_join(eligible, stage(originals), "content", ["capture"])
    return joined.filter("capture != original").select("capture", "original").distinct()


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    segment_bytes: int = SEGMENT_BYTES,
    chunk_bytes: int = CHUNK_BYTES,
    archive_bytes: int = ARCHIVE_BYTES,
    compression_level: int = 1,
    date: datetime | None = None,
    rename: bool = True,
) -> None:
    """Write each (``page_id``, ``url``, ``html``) row as a WARC record to ``*.warc.gz`` files in a new folder.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the largest ``page_id``
    becomes the response record and the rest become revisits of it. A response is a chunked HTTP message. If it
    exceeds ``segment_bytes``, it is split into continuation records, which may span files. Each record is a separate
    gzip member. Output goes through Spark's file committer, so task retries do not produce duplicates.

    The standard extension that other tools expect costs one rename per file. With ``rename=False``, files keep the
    names they were committed under, which :func:`read_archives` also accepts.

    A null ``html`` is written as an empty payload, a null ``url`` or ``page_id`` is omitted from the header, and line
    breaks in URLs are percent-encoded. Duplicate rows produce identical records, including their ids. Other columns
    are ignored, and empty input produces no records.
    """
    spark = pages.sparkSession
    url = replace(replace("url", lit("\r"), lit("%0D")), lit("\n"), lit("%0A"))
    captures = (
        pages.select(
            col("page_id").cast("long"),
            url.alias("url"),
            utf8_bytes("html").alias("payload"),
        )
        .withColumn("content", sha2("payload", 256))
        .withColumn(
            "capture", md5(concat_ws("\n", "content", "page_id", lit(""), "url"))
        )
    )
    with staged(
        captures.select(
            "page_id", "content", "capture", length("payload").alias("n_bytes")
        )
    ) as metadata:
        mean_bytes = (
            metadata.agg(avg(least("n_bytes", lit(segment_bytes)))).first()[0] or 0
        )
        revisits = stage(_find_revisits(metadata, min_revisit_bytes))
    stored_payload = (
        when(col("original").isNull(), col("payload"))
        .otherwise(lit(b""))
        .alias("payload")
    )
    records = lookup_join(captures, revisits, "capture", ["page_id"], "left").select(
        "page_id",
        "url",
        "capture",
        "original",
        base32_sha1("payload").alias("digest"),
        stored_payload,
    )
    timestamp = f"{(date or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    writer = _WarcWriter(timestamp, segment_bytes, chunk_bytes, compression_level)
    members = map_batches(records, writer.write, "member binary").select(
        col("member").cast("string")
    )
    records_per_file = math.ceil(
        archive_bytes / (mean_bytes + len(_HTTP_RESPONSE_HEADER))
    )
    options = {
        "maxRecordsPerFile": records_per_file,
        "mapreduce.output.basename": _PART_NAME,
    }
    members.write.options(**options).text(folder, compression="none", lineSep="\0")
    if rename:
        part_files = files.find(spark, f"{folder}/{_PART_NAME}-*.txt")
        with ThreadPoolExecutor(_CONCURRENT_RENAMES) as pool:
            list(
                pool.map(
                    lambda path: files.move_file(
                        spark, path, path.removesuffix(".txt") + ".warc.gz"
                    ),
                    part_files,
                )
            )


def _extract_payload(
    record_type: str | None, content_type: str | None, block: bytes | None
) -> bytes | None:
    is_http = record_type != "revisit" and (content_type or "").lower().startswith(
        "application/http"
    )
    return extract_http_payload(block) if is_http and block is not None else block


def _extract_payloads(
    record_types: pa.Array, content_types: pa.Array, blocks: pa.Array
) -> pa.Array:
    payloads = map(
        _extract_payload,
        record_types.to_pylist(),
        content_types.to_pylist(),
        (block.as_py() for block in blocks),
    )
    return pa.array(payloads, pa.binary(), size=len(blocks))


def _scan(batches: Batches, segments: bool) -> Batches:
    """Yield segments with raw blocks as ``content`` if ``segments`` is set, else unsegmented records with payloads."""
    rows, buffered_bytes = [], 0
    for archive in (
        content.as_py() for batch in batches for content in batch["content"]
    ):
        for fields, block in scan_records(archive):
            if (
                "warc-segment-number" in fields or "warc-segment-origin-id" in fields
            ) != segments:
                continue
            content = (
                block
                if segments
                else _extract_payload(
                    fields.get("warc-type"), fields.get("content-type"), block
                )
            )
            error = (
                "truncated"
                if block is None
                else "bad_framing" if content is None else None
            )
            numeric_values = map(
                whole_number, map(fields.get, _NUMERIC_FIELDS.values())
            )
            rows.append(
                (
                    *map(fields.get, _TEXT_FIELDS.values()),
                    *numeric_values,
                    content,
                    error,
                )
            )
            buffered_bytes += len(content or b"") + len(_HTTP_RESPONSE_HEADER)
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.record_batch(list(zip(*rows)), schema=_RECORD_SCHEMA)
                rows, buffered_bytes = [], 0
    if rows:
        yield pa.record_batch(list(zip(*rows)), schema=_RECORD_SCHEMA)


def _reassemble_segments(segments: DataFrame) -> DataFrame:
    """Reassemble one record per origin id. Each group holds one record's segments, deduplicated before the shuffle."""
    parts = sort_array(
        collect_set(struct("number", col("content").cast("string").alias("block")))
    )
    grouped = segments.groupBy(coalesce("origin_id", "record_id").alias("origin")).agg(
        F.max(when(col("number") == 1, struct(*_HEADER_COLUMNS[1:]))).alias("first"),
        F.max("total_length").alias("total_length"),
        F.max("problem").alias("problem"),
        parts.alias("parts"),
    )
    is_contiguous = col("parts.number") == sequence(lit(1).cast("long"), size("parts"))
    error = coalesce(
        "problem",
        when(~is_contiguous | col("total_length").isNull(), "missing_segment"),
        when(length("block") != col("total_length"), "wrong_length"),
    )
    assembled = grouped.withColumn(
        "block", array_join("parts.block", "").cast("binary")
    )
    validated = assembled.select(
        col("origin").alias("record_id"), "first.*", "block", error.alias("problem")
    )
    valid_block = when(col("problem").isNull(), col("block"))
    content = make_arrow_udf(_extract_payloads, "binary")(
        "record_type", "content_type", valid_block
    )
    decoded = validated.select(*_HEADER_COLUMNS, content.alias("content"), "problem")
    return decoded.withColumn(
        "problem", coalesce("problem", when(col("content").isNull(), "bad_framing"))
    )


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read records from ``*.warc``, ``*.warc.gz`` and :func:`write_archives` files (up to 2 GB each) under a path.

    Segments may appear in any file and in any order. They are grouped by origin id, deduplicated, sorted by
    segment number and validated against the declared total length. Only segments are shuffled, at the cost of a
    second scan. Corrupt input does not fail the job.

    Returns:
        The header columns ``record_id``, ``record_type``, ``page_id``, ``url``, ``date``, ``content_type``,
        ``declared_digest`` and ``refers_to`` (null if absent); the ``payload`` without HTTP headers or chunk
        framing (null for revisits); and a ``problem`` code if the payload is missing for any other reason:
        ``truncated``, ``missing_segment``, ``wrong_length`` or ``bad_framing``.
    """
    file_glob = f"{{*.warc,*.warc.gz,{_PART_NAME}-*.txt}}"
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter=file_glob, recursiveFileLookup=True
    )
    archives = reader.load(path).select("content")
    schema = from_arrow_schema(_RECORD_SCHEMA).toDDL()
    unsegmented, segments = (
        map_batches(archives, partial(_scan, segments=segmented), schema)
        for segmented in (False, True)
    )
    records = unsegmented.select(*_HEADER_COLUMNS, "content", "problem").unionByName(
        _reassemble_segments(segments)
    )
    payload = when(~col("record_type").eqNullSafe("revisit"), col("content"))
    return records.select(*_HEADER_COLUMNS, payload.alias("payload"), "problem")


def build_payload_index(records: DataFrame) -> DataFrame:
    """Return one row per distinct response or revisit, with the size and digest computed from the actual payload.

    A revisit inherits both from the referenced record, and its ``refers_to`` is set to that record's ``page_id``.
    All three are null if the referenced record is missing.
    """
    payload_stats = [
        length("payload").cast("long").alias("payload_bytes"),
        base32_sha1("payload").alias("payload_digest"),
    ]
    captures = records.filter(col("record_type").isin("response", "revisit"))
    metadata = stage(
        captures.select(
            "record_id", "page_id", "url", *payload_stats, "record_type", "refers_to"
        ).distinct()
    )
    responses, revisits = (
        metadata.filter(col("record_type") == record_type)
        for record_type in ("response", "revisit")
    )
    targets = responses.selectExpr(
        "record_id AS target", "page_id AS refers_to", "payload_bytes", "payload_digest"
    )
    references = revisits.selectExpr(
        "record_id",
        "page_id",
        "url",
        "record_type",
        "coalesce(refers_to, '') AS target",
    )
    resolved = salted_join(
        references, targets, "target", ["record_id"], how="left"
    ).drop("target")
    return responses.withColumn("refers_to", lit(None).cast("long")).unionByName(
        resolved
    )
