"""Write web pages to dictionary-compressed WARC archives (``.warc.zst``) and read them back.

Archives are built in tasks, and all I/O goes through Spark's own file writer and reader. This works on
every file system that Spark supports, and a failed or retried task leaves no orphaned archive.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
from collections.abc import Iterator, Mapping
from datetime import datetime
from typing import Any
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from cupel.llm import warc_format
from cupel.llm.text import empty_if_null
from cupel.operators.skew import skew_join
from cupel.sources.files import Folder
from cupel.sources.scratch import materialize

RESPONSE, REVISIT = "response", "revisit"
SUFFIX = ".warc.zst"

_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Every record requires a target URI, so pages without a URL use this placeholder.
_NO_URL = "about:invalid"
_UNSAFE_IN_HEADER = re.compile(r"[\x00-\x20\x7f]")
_ROWS_PER_BATCH = 256
_BATCH_BYTES = 8 << 20


def write_warc(
    pages: DataFrame,
    path: str,
    captured_at: datetime,
    min_revisit_bytes: int = 1000,
    archive_bytes: int = 32 << 20,
    sample_bytes: int = 4 << 20,
    level: int = 3,
) -> None:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to archives in a new folder.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id
    is written as a response, and the others as revisits that refer to it. Archives roll over at about
    ``archive_bytes``, and each trains its dictionary on its first ``sample_bytes`` of records.
    ``captured_at`` is in UTC.

    Null html is written as an empty payload, and payloads are never truncated. Spaces and control
    characters in a URL are percent-encoded. Null ids sort lowest. Rows that tie for the largest id,
    such as duplicate rows, are all responses. Other columns are ignored, and empty input produces
    a folder with no archives.
    """
    date = captured_at.strftime("%Y-%m-%dT%H:%M:%SZ")

    def serialize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[bytes]:
        for batch in batches:
            for start in range(0, batch.num_rows, _ROWS_PER_BATCH):
                yield from (
                    _serialize_page(page, date)
                    for page in batch.slice(start, _ROWS_PER_BATCH).to_pylist()
                )

    def build_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for archive in warc_format.pack_archives(
            serialize_batches(batches), archive_bytes, sample_bytes, level
        ):
            # The text writer copies bytes unchanged but appends a line feed, so wrap that byte in a skippable frame.
            archive += warc_format.build_skippable_header(1)
            yield pa.record_batch({"archive": pa.array([archive], pa.binary())})

    archives = _mark_duplicate_payloads(pages, min_revisit_bytes).mapInArrow(
        build_archives, "archive binary"
    )
    writer = archives.select(F.col("archive").cast("string")).write.option(
        "maxRecordsPerFile", 1
    )
    writer.text(path, compression="none", lineSep="\n")
    folder = Folder(pages.sparkSession, path)
    for name, size in folder.sizes("part-*.txt").items():
        if size:
            folder.rename(name, name.removesuffix(".txt") + SUFFIX)


def read_warc(spark: SparkSession, path: str, with_payloads: bool = True) -> DataFrame:
    """Read the response and revisit records of all archives in a folder. Each archive is read in full by one task.

    Each row has the ``archive`` and ``offset`` of its frame, ``record_type``, ``page_id``, ``url``,
    ``refers_to`` (the response's id, for a revisit), and the full payload's ``payload_bytes`` and
    ``payload_digest`` (SHA-1 in hex). ``payload`` is null for revisits and when ``with_payloads`` is false.
    A response that does not match its recorded digest fails the job.
    """

    def parse_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for batch in batches:
            for archive_path, content in zip(
                batch["path"].to_pylist(), batch["content"], strict=True
            ):
                for offset, record in warc_format.unpack_archive(
                    memoryview(content.as_buffer())
                ):
                    if row := _record_to_row(record, with_payloads):
                        rows.append(row | {"archive": archive_path, "offset": offset})
                        buffered_bytes += len(record)
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)

    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{SUFFIX}")
        .load(path)
    )
    return files.select("path", "content").mapInArrow(
        parse_archives, from_arrow_schema(_RECORD_SCHEMA)
    )


def _mark_duplicate_payloads(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return each page with its ``payload`` and the ``original`` page that it duplicates, if any.

    Payloads are compared by SHA-256, since SHA-1 is vulnerable to collision attacks. Only payloads that
    occur more than once take part in the join.
    """
    payloads = pages.select(
        "page_id", "url", empty_if_null("html").cast("binary").alias("payload")
    )
    hashed_df = payloads.withColumn("content", F.sha2("payload", 256))
    metadata_df = materialize(
        hashed_df.select(
            "content", "page_id", "url", F.length("payload").alias("bytes")
        )
    )
    originals = materialize(
        metadata_df.where(F.col("bytes") >= min_revisit_bytes)
        .groupBy("content")
        .agg(
            F.max(F.struct("page_id", "url")).alias("original"),
            F.count("*").alias("pages"),
        )
        .where("pages > 1")
        .drop("pages")
    )
    joined_df = skew_join(
        hashed_df,
        originals,
        "content",
        "left",
        left_keys=metadata_df,
        right_may_be_hot=False,
    )
    is_revisit = F.isnotnull("original.page_id") & ~F.col("page_id").eqNullSafe(
        F.col("original.page_id")
    )
    return joined_df.select(
        *payloads.columns, F.when(is_revisit, F.col("original")).alias("original")
    )


def _serialize_page(page: Mapping[str, Any], date: str) -> bytes:
    payload = page["payload"]
    original = page["original"]
    digest = "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
    fields = {
        "WARC-Type": REVISIT if original else RESPONSE,
        "WARC-Record-ID": _record_id(page, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page),
        "WARC-Payload-Digest": digest,
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    http_header = warc_format.format_header("HTTP/1.1 200 OK", http_fields)
    if not original:
        return warc_format.format_record(fields, http_header + payload)
    fields |= {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(original, digest, date),
        "WARC-Refers-To-Target-URI": _target_uri(original),
        "WARC-Refers-To-Date": date,
        "Refers-To-Page-ID": original["page_id"],
    }
    return warc_format.format_record(fields, http_header)


def _target_uri(page: Mapping[str, Any]) -> str:
    return (
        _NO_URL
        if page["url"] is None
        else _UNSAFE_IN_HEADER.sub(lambda match: quote(match[0]), page["url"])
    )


def _record_id(page: Mapping[str, Any], digest: str, date: str) -> str:
    """Build a deterministic record id, so that a revisit can reference a response written by another task."""
    capture_key = f"{page['url']} {page['page_id']} {date} {digest}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, capture_key).urn}>"


def _record_to_row(record: bytes, with_payload: bool) -> dict[str, Any] | None:
    fields, block = warc_format.parse_record(record)
    record_type = fields["warc-type"]
    if record_type not in (RESPONSE, REVISIT):
        return None
    http_fields, payload = warc_format.parse_header(block)
    algorithm, _, encoded_digest = fields.get("warc-payload-digest", "").partition(":")
    digest = base64.b32decode(encoded_digest).hex() if algorithm == "sha1" else None
    if record_type == RESPONSE:
        actual_digest = hashlib.sha1(payload).hexdigest()
        if digest not in (None, actual_digest):
            raise ValueError(
                f"The payload of record {fields['warc-record-id']} does not match its digest"
            )
        digest = actual_digest
    return {
        "record_type": record_type,
        "page_id": _get_int_field(fields, "page-id"),
        "url": (
            None if fields["warc-target-uri"] == _NO_URL else fields["warc-target-uri"]
        ),
        "refers_to": _get_int_field(fields, "refers-to-page-id"),
        "payload_bytes": (
            len(payload)
            if record_type == RESPONSE
            else _get_int_field(http_fields, "content-length")
        ),
        "payload_digest": digest,
        "payload": payload if with_payload and record_type == RESPONSE else None,
    }


def _get_int_field(fields: Mapping[str, str], name: str) -> int | None:
    return int(fields[name]) if name in fields else None
