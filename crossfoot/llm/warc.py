"""Write pages to WARC archives and read them back, reassembling segmented records.

File I/O uses Spark's built-in writer and reader, so any file system works and task retries leave
no duplicates. A record's segments may appear in any order and in different archives.
"""

import string
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    isnull,
    length,
    lit,
    nullif,
    regexp_extract,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    when,
)

from crossfoot.llm import warc_format
from crossfoot.llm.frames import lookup
from crossfoot.llm.tasks import register_pickle_by_value

RESPONSE, REVISIT = "response", "revisit"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_DIGEST_PREFIX = "sha256:"
_PLACEHOLDER_URL = "about:blank"
_BATCH_BYTES = 4 << 20
# WARC header fields required by the reader, keyed by column name.
_COLUMN_TO_WARC_FIELD = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "page_id": "page-id",
    "url": "warc-target-uri",
    "declared_digest": "warc-payload-digest",
    "origin_id": "warc-segment-origin-id",
    "segment": "warc-segment-number",
    "total_length": "warc-segment-total-length",
}
_HEADER_COLUMNS = ("record_type", "page_id", "url", "declared_digest")


def write_archives(
    pages: DataFrame,
    path: str,
    segment_bytes: int = 16 << 10,
    archive_bytes: int = 256 << 20,
    min_revisit_bytes: int = 100,
    fetched_at: datetime | None = None,
) -> None:
    """Write each row as a WARC record to gzipped archives in a new directory.

    Identical payloads are deduplicated: rows with the smallest ``page_id`` (nulls last) become
    responses and the rest become revisits. A null ``html`` is written as an empty payload. A null
    or empty ``url`` is written as ``about:blank``, and invalid URI characters are percent-encoded.

    Args:
        pages: DataFrame with ``page_id``, ``url`` and ``html``.
        path: Output directory, which must not already exist.
        segment_bytes: HTTP responses longer than this are split into continuation records.
        archive_bytes: Maximum total size of the blocks in one archive, before compression.
        min_revisit_bytes: Shorter payloads are always stored, since a revisit would save no space.
        fetched_at: Record timestamp. Defaults to the current time.
    """
    register_pickle_by_value()
    payload = coalesce("html", lit("")).cast("binary")
    digest = _digest(payload).alias("digest")
    payloads_df = pages.select("page_id", "url", payload.alias("payload"), digest)
    first_page = F.min(struct(isnull("page_id"), "page_id", "url")).alias("first")
    eligible_df = payloads_df.filter(length("payload") >= min_revisit_bytes)
    duplicates_df = (
        eligible_df.groupBy("digest")
        .agg(first_page, count("*").alias("n"))
        .filter("n > 1")
    )
    is_revisit = col("n").isNotNull() & ~col("page_id").eqNullSafe(col("first.page_id"))
    flagged_df = lookup(payloads_df, duplicates_df, "digest", "left").select(
        *payloads_df.columns,
        is_revisit.alias("revisits"),
        col("first.url").alias("first_url"),
    )
    date = (
        (fetched_at or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    records_df = flagged_df.mapInArrow(
        partial(_encode_batches, date, segment_bytes), "record binary"
    )
    options = {
        "maxRecordsPerFile": max(1, archive_bytes // segment_bytes),
        "zlib.compress.level": "BEST_SPEED",
    }
    # The text writer writes a string's bytes unchanged, even if they are not valid UTF-8.
    writer = records_df.select(col("record").cast("string")).write.options(**options)
    writer.text(path, compression="gzip", lineSep=warc_format.RECORD_END)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read responses and revisits from a directory of plain or gzipped archives of up to 2 GB each.

    Only segmented records are shuffled. Corrupt records are never silently dropped: they have a
    null payload and a ``problem``, one of ``damaged archive``, ``missing segments``, ``wrong total
    length``, ``bad framing`` and ``wrong digest``.

    Returns:
        ``record_id``, ``record_type``, ``page_id``, ``url``, ``payload``, ``payload_bytes``,
        ``payload_digest`` (SHA-256), ``problem``, and ``foreign_digest`` (a declared digest in any
        other format, which is not verified). A revisit has a digest but no payload or size.
    """
    register_pickle_by_value()
    archives_df = spark.read.format("binaryFile").load(path).select("content")
    archive_problem = when(col("block").isNull(), "damaged archive").alias("problem")
    unsegmented_df = _read_records(archives_df, segmented=False).select(
        "record_id", *_HEADER_COLUMNS, "block", archive_problem
    )
    records_df = unsegmented_df.unionByName(
        reassemble_segments(_read_records(archives_df, segmented=True))
    )
    captures_df = records_df.filter(
        col("record_type").isin(RESPONSE, REVISIT) | ~isnull("problem")
    )

    is_response = col("record_type") == RESPONSE
    decode_udf = arrow_udf(_decode_responses, "binary")
    decoded_df = captures_df.withColumn(
        "payload", decode_udf(when(is_response, col("block")))
    )
    hashed_df = decoded_df.withColumn("digest", _digest(col("payload")))
    hex_digest = regexp_extract(
        "declared_digest", f"^{_DIGEST_PREFIX}([0-9a-f]{{64}})$", 1
    )
    declared_sha256 = nullif(hex_digest, lit(""))
    problem = coalesce(
        "problem",
        when(is_response & col("payload").isNull(), "bad framing"),
        when(col("digest") != declared_sha256, "wrong digest"),
    )
    payload = when(problem.isNull(), col("payload"))
    return hashed_df.select(
        "record_id",
        "record_type",
        col("page_id").try_cast("long"),
        "url",
        payload.alias("payload"),
        length(payload).cast("long").alias("payload_bytes"),
        coalesce(declared_sha256, "digest").alias("payload_digest"),
        problem.alias("problem"),
        when(declared_sha256.isNull(), col("declared_digest")).alias("foreign_digest"),
    )


def reassemble_segments(segments: DataFrame) -> DataFrame:
    """Concatenate each record's segments in order, validating completeness and total length.

    Duplicate segments are counted once. Each aggregation group holds at most one record.
    """
    segment_number = col("segment").try_cast("int")
    part = when(
        col("block").isNotNull(), struct(segment_number.alias("number"), "block")
    )
    grouped_df = segments.groupBy(
        coalesce("origin_id", "record_id").alias("record_id")
    ).agg(
        F.max(when(segment_number == 1, struct(*_HEADER_COLUMNS))).alias("head"),
        F.max(col("total_length").try_cast("long")).alias("total_length"),
        sort_array(array_distinct(collect_list(part))).alias("parts"),
    )
    is_contiguous = col("parts.number") == sequence(lit(1), size("parts"))
    block = array_join(col("parts.block").cast("array<string>"), "").cast("binary")
    problem = when(
        ~is_contiguous | col("total_length").isNull(), "missing segments"
    ).when(length("block") != col("total_length"), "wrong total length")
    validated_df = grouped_df.withColumn("block", block).withColumn("problem", problem)
    valid_block = when(col("problem").isNull(), col("block")).alias("block")
    return validated_df.select("record_id", "head.*", valid_block, "problem")


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Fill in each revisit's payload size and add the original response's page id as ``refers_to``.

    The original is the valid response with the same digest and the smallest id. Any digest format
    works, including the SHA-1 that most crawlers write. An unmatched revisit gets the problem
    ``missing response``. ``captures`` is scanned twice and does not need a ``payload`` column.
    """
    digest_columns = ("payload_digest", "foreign_digest")
    valid_responses_df = captures.filter(
        (col("record_type") == RESPONSE) & col("problem").isNull()
    )
    exploded_df = valid_responses_df.withColumn(
        "_digest", explode(array_compact(array(*digest_columns)))
    )
    originals_df = exploded_df.groupBy("_digest").agg(
        F.min("page_id").alias("refers_to"),
        F.min("payload_bytes").alias("original_bytes"),
        F.min("payload_digest").alias("original_digest"),
    )
    lookup_df = originals_df.withColumn("record_type", lit(REVISIT))
    keyed_df = captures.withColumn("_digest", coalesce(*digest_columns))
    is_orphaned = (col("record_type") == REVISIT) & col("original_bytes").isNull()
    resolved_df = lookup(
        keyed_df, lookup_df, ["_digest", "record_type"], "left"
    ).withColumns(
        {
            "payload_digest": coalesce("payload_digest", "original_digest"),
            "payload_bytes": coalesce("payload_bytes", "original_bytes"),
            "problem": coalesce("problem", when(is_orphaned, "missing response")),
        }
    )
    return resolved_df.select(*captures.columns, "refers_to")


def _digest(payload: Column) -> Column:
    return sha2(payload, 256)


def _read_records(archives_df: DataFrame, segmented: bool) -> DataFrame:
    """Parse the archives and return either the segmented or the unsegmented records."""
    schema = pa.schema(
        {**dict.fromkeys(_COLUMN_TO_WARC_FIELD, pa.string()), "block": pa.binary()}
    )

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            (*map(fields.get, _COLUMN_TO_WARC_FIELD.values()), block)
            for batch in batches
            for archive in batch["content"]
            for fields, block in warc_format.decode_records(archive.as_py())
            if (_COLUMN_TO_WARC_FIELD["segment"] in fields) == segmented
        )
        return _to_record_batches(records, schema)

    header_ddl = ", ".join(f"{name} string" for name in _COLUMN_TO_WARC_FIELD)
    return archives_df.mapInArrow(decode_batches, f"{header_ddl}, block binary")


def _encode_batches(
    date: str, segment_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    records = (
        (record,)
        for batch in batches
        for page in batch.to_pylist()
        for record in warc_format.encode_records(*_describe(page, date), segment_bytes)
    )
    return _to_record_batches(records, pa.schema({"record": pa.binary()}))


def _describe(page: dict, date: str) -> tuple[warc_format.HeaderFields, bytes]:
    fields = {
        "WARC-Type": REVISIT if page["revisits"] else RESPONSE,
        "WARC-Date": date,
        "WARC-Target-URI": _as_uri(page["url"]),
        "WARC-Payload-Digest": _DIGEST_PREFIX + page["digest"],
        "Page-ID": page["page_id"],
        "Content-Type": "application/http;msgtype=response",
    }
    if not page["revisits"]:
        return fields, warc_format.encode_response(page["payload"])
    revisit_fields = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To-Target-URI": _as_uri(page["first_url"]),
        "WARC-Refers-To-Date": date,
    }
    return fields | revisit_fields, warc_format.HTTP_RESPONSE_HEADER


def _as_uri(url: str | None) -> str:
    return quote(url or _PLACEHOLDER_URL, safe=string.punctuation)


def _to_record_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Buffer rows into size-bounded record batches. Each row's last field must be binary."""
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += len(row[-1] or b"") + 256
        if buffered_bytes >= _BATCH_BYTES:
            yield pa.record_batch(list(zip(*buffer)), schema=schema)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.record_batch(list(zip(*buffer)), schema=schema)


def _decode_responses(blocks: pa.Array) -> pa.Array:
    payloads = (warc_format.decode_response(block.as_py() or b"") for block in blocks)
    return pa.array(payloads, pa.binary(), size=len(blocks))
