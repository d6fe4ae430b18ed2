"""Read and write deduplicated WARC archives, which store each payload once and its duplicates as revisit records.

Only headers are shuffled to select the original capture. I/O goes through Spark's text data source, so archives can
be on any file system that Spark supports, and an executor failure leaves no partial archive behind.
"""

from __future__ import annotations

import gzip
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    expr,
    length,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    sha1,
    struct,
    unhex,
    when,
)

from pitboss.llm import warc_format
from pitboss.llm.batches import (
    MEGABYTE,
    iter_rows,
    filled,
    to_column_batches,
    map_batches,
)
from pitboss.operators.skew import left_join_lookup, with_group_totals
from pitboss.session import stage
from pitboss.sources.files import Folder

# Spark appends a line separator to every text row. A gzip member ends with the high byte of its size, which is zero
# below 16 MB, so that byte doubles as the separator. Larger members are followed by an empty one, which adds no data.
_ROW_END = b"\0"
_EMPTY_MEMBER = gzip.compress(b"", mtime=0)

_WARCINFO_BLOCK = b"software: pitboss\r\nformat: WARC File Format 1.1\r\n"

_RECORDS_SCHEMA = (
    "record_id string, record_type string, page_id long, url string, date string, "
    "payload_digest string, refers_to_record string, payload_bytes long"
)


def write_archives(
    pages: DataFrame,
    path: str,
    *,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    content_type: str = "text/html; charset=utf-8",
    compression_level: int = 3,
    id_col: str = "page_id",
    url_col: str = "url",
    payload_col: str = "html",
) -> None:
    """Write one record per row to ``*.warc.gz`` files in a new directory. Fails if the directory already exists.

    Among rows with identical payloads of at least ``min_revisit_bytes``, the one with the largest id is the response
    and the rest are revisits. Null ids sort lowest, and duplicate rows yield only one response. Payloads are binary
    or text (stored as UTF-8); null is treated as empty. Every record gets a new id and the date ``captured_at``
    (default: now), and every file starts with a warcinfo record. Other columns are ignored.
    """
    archive_id = uuid.uuid4()
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def make_record_id(record_key: object) -> str:
        return f"<{uuid.uuid5(archive_id, str(record_key)).urn}>"

    def serialize_record(
        record_type: str, record_key: object, fields: dict, block: bytes
    ) -> bytes:
        fields = {
            "WARC-Type": record_type,
            "WARC-Record-ID": make_record_id(record_key),
            "WARC-Date": date,
            **fields,
        }
        member = warc_format.compress_record(fields, block, compression_level)
        return (
            member if member.endswith(_ROW_END) else member + _EMPTY_MEMBER
        ).removesuffix(_ROW_END)

    def serialize_capture(row: dict) -> bytes:
        fields = {
            "WARC-Target-URI": warc_format.target_uri(row["url"]),
            "WARC-Page-ID": row["page_id"],
            "WARC-Payload-Digest": f"sha1:{warc_format.base32_digest(row['digest'])}",
            "Content-Type": "application/http; msgtype=response",
        }
        http_header = f"HTTP/1.1 200 OK\r\nContent-Type: {content_type}\r\nContent-Length: {row['bytes']}\r\n\r\n".encode()
        if row["original"] is None:
            return serialize_record(
                "response", row["serial"], fields, http_header + row["payload"]
            )
        fields |= {
            "WARC-Profile": warc_format.IDENTICAL_PAYLOAD,
            "WARC-Refers-To": make_record_id(row["original"]["serial"]),
            "WARC-Refers-To-Target-URI": warc_format.target_uri(row["original"]["url"]),
            "WARC-Refers-To-Date": date,
        }
        return serialize_record("revisit", row["serial"], fields, http_header)

    def serialize_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        record_key = f"file {TaskContext.get().partitionId()}"
        yield {
            "value": [
                serialize_record(
                    "warcinfo",
                    record_key,
                    {"Content-Type": "application/warc-fields"},
                    _WARCINFO_BLOCK,
                )
            ]
        }
        yield from (
            {"value": chunk}
            for chunk in filled(
                map(serialize_capture, iter_rows(batches)), len, MEGABYTE
            )
        )

    payload = coalesce(col(payload_col).cast("binary"), lit(b"")).alias("payload")
    url = make_valid_utf8(url_col).alias("url")
    captures_df = pages.select(col(id_col).cast("long").alias("page_id"), url, payload)
    serialized_df = map_batches(
        _deduplicate(captures_df, min_revisit_bytes),
        serialize_partition,
        "value binary",
    )
    writer = serialized_df.select(col("value").cast("string")).write.option(
        "maxRecordsPerFile", 0
    )
    writer.text(path, compression="none", lineSep=_ROW_END.decode())
    folder = Folder(pages.sparkSession, path)
    for filename in folder.matches("part-*.txt"):
        folder.rename(filename, f"{filename.removesuffix('.txt')}.warc.gz")


def _deduplicate(captures_df: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return each capture's header with either its ``payload`` or, for a duplicate, a reference to the ``original``."""
    captures_df = captures_df.withColumns(
        {"digest": unhex(sha1("payload")), "bytes": length("payload")}
    )
    is_small = col("bytes") < min_revisit_bytes
    # Keep small payloads inline with their headers, so the only join on the remaining payloads is one-to-one by digest.
    headers_df = captures_df.withColumn("payload", when(is_small, col("payload")))
    headers_df = stage(headers_df.withColumn("serial", monotonically_increasing_id()))
    original_agg = (F.max, struct("page_id", "url", "serial"))
    resolved_df = stage(
        with_group_totals(
            headers_df.filter(~is_small), ["digest"], ["serial"], original=original_agg
        )
    )
    is_original = col("serial") == col("original.serial")
    payloads_df = (
        captures_df.filter(~is_small)
        .select("digest", "payload")
        .dropDuplicates(["digest"])
    )
    responses_df = (
        resolved_df.filter(is_original)
        .drop("payload", "original")
        .join(payloads_df, "digest")
    )
    return resolved_df.filter(~is_original).unionByName(
        responses_df.unionByName(headers_df.filter(is_small)), True
    )


def read_archives(
    spark: SparkSession, path: str, *, with_payloads: bool = True
) -> DataFrame:
    """Read response and revisit records from a directory's ``*.warc.gz`` files. Each task streams one file at a time.

    The columns are ``record_id``, ``record_type``, ``page_id``, ``url``, ``date``, ``payload_digest`` (base32 SHA-1),
    ``refers_to_record``, ``payload_bytes`` and, optionally, ``payload``. Response digests are recomputed from the data.
    Revisits have no payload. A corrupt archive raises an error; a directory with no archives gives an empty result.
    """

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        chunks = (
            chunk.as_py() + warc_format.BLANK_LINE
            for batch in batches
            for chunk in batch["value"]
        )
        records = warc_format.parse_records(chunks)
        rows = (
            _record_to_row(fields, block)
            for fields, block in records
            if fields.get("warc-type") in ("response", "revisit")
        )
        return to_column_batches(rows, lambda row: row["payload_bytes"] or 0)

    chunks_df = spark.read.text(
        path, lineSep=warc_format.BLANK_LINE.decode(), pathGlobFilter="*.warc.gz"
    )
    schema = _RECORDS_SCHEMA + ", payload binary" * with_payloads
    return map_batches(
        chunks_df.select(col("value").cast("binary")), parse_partition, schema
    )


def _record_to_row(fields: dict[str, str], block: bytes) -> dict:
    page_id = fields.get("warc-page-id", "")
    row = {
        "record_id": fields.get("warc-record-id"),
        "record_type": fields["warc-type"],
        "page_id": int(page_id) if page_id.removeprefix("-").isdecimal() else None,
        "url": fields.get("warc-target-uri"),
        "date": fields.get("warc-date"),
        "refers_to_record": fields.get("warc-refers-to"),
    }
    if fields["warc-type"] == "revisit":
        digest = fields.get("warc-payload-digest", "").rpartition(":")[2]
        return row | {"payload_digest": digest, "payload_bytes": None, "payload": None}
    is_http = fields.get("content-type", "").startswith("application/http")
    payload = block.partition(warc_format.BLANK_LINE)[2] if is_http else block
    digest = warc_format.payload_digest(payload)
    return row | {
        "payload_digest": digest,
        "payload_bytes": len(payload),
        "payload": payload,
    }


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return the headers from ``read_archives``, joining each revisit to a response with the same payload digest.

    Uses the referenced record if present, and falls back to the response with the largest ``page_id``. The revisit
    gets the response's ``payload_bytes``, and its ``page_id`` as ``refers_to``. Both are null if no response matches.
    """
    headers_df = stage(records.drop("payload"))
    is_response = col("record_type") == "response"
    responses_df = headers_df.filter(is_response).withColumn(
        "found", struct("page_id", "payload_bytes")
    )

    def build_lookup(key_expr: str, output_col: str) -> DataFrame:
        return responses_df.groupBy(expr(key_expr).alias(f"{output_col}_key")).agg(
            F.max("found").alias(output_col)
        )

    revisits_df = headers_df.filter(~is_response).withColumns(
        {
            "named_key": concat_ws(" ", "payload_digest", "refers_to_record"),
            "equal_key": col("payload_digest"),
        }
    )
    revisits_df = left_join_lookup(
        revisits_df,
        build_lookup("concat(payload_digest, ' ', record_id)", "named"),
        "named_key",
        ["record_id"],
    )
    revisits_df = left_join_lookup(
        revisits_df, build_lookup("payload_digest", "equal"), "equal_key", ["record_id"]
    )
    original = coalesce("named", "equal")
    resolved_df = revisits_df.withColumn("payload_bytes", original["payload_bytes"])
    resolved_df = resolved_df.select(
        *headers_df.columns, original["page_id"].alias("refers_to")
    )
    return resolved_df.unionByName(
        headers_df.filter(is_response), allowMissingColumns=True
    )
