"""Tests for WARC record structure, payload deduplication and round trips, using synthetic pages."""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections import Counter
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pytest
from pyspark.errors import AnalysisException

from pitboss.llm import jobs, jobs_sql
from pitboss.llm.warc import read_archives, resolve_revisits, write_archives
from pitboss.llm.warc_format import WarcError, compress_record, parse_records
from tests.llm.samples import EDGE_CASE_TEXTS, to_multiset, table
from tests.support.compare import assert_tables_equal

PAGES_SCHEMA = "page_id long, url string, html string"
RESULT_COLUMNS = (
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
)
NESTED_RECORD = (
    "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 0\r\n\r\n\r\n\r\n"
)


def payload_size_and_digest(html: str | None) -> tuple[int, str]:
    payload = (html or "").encode()
    return len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()


def gzip_members(archive: Path) -> list[bytes]:
    members, remaining = [], archive.read_bytes()
    while remaining:
        decompressor = zlib.decompressobj(zlib.MAX_WBITS + 16)
        members.append(decompressor.decompress(remaining))
        assert decompressor.eof
        remaining = decompressor.unused_data
    return members


def test_writes_each_record_as_gzip_member_with_generated_headers(spark, tmp_path):
    pages = [
        (1, "http://a.example/x y\r\nWARC-Type: forged", "same"),
        (2, "http://b.example/", "same"),
    ]
    write_archives(
        table(spark, pages, PAGES_SCHEMA),
        str(tmp_path / "out"),
        captured_at=datetime(2024, 2, 9, tzinfo=UTC),
    )
    files = [gzip_members(archive) for archive in (tmp_path / "out").glob("*.warc.gz")]
    assert all(
        members[0].startswith(b"WARC/1.1\r\nWARC-Type: warcinfo\r\n")
        for members in files
    )
    records = [
        record
        for members in files
        for (record,) in (parse_records([member]) for member in members)
    ]
    by_type = {headers["warc-type"]: (headers, block) for headers, block in records}
    (response, response_block), (revisit, revisit_block) = (
        by_type["response"],
        by_type["revisit"],
    )
    assert (
        len({headers["warc-record-id"] for headers, _ in records})
        == len(records)
        == len(files) + 2
    )
    assert (
        revisit_block.startswith(b"HTTP/1.1 200 OK\r\n")
        and response_block == revisit_block + b"same"
    )
    assert revisit["warc-refers-to"] == response["warc-record-id"]
    assert (
        revisit["warc-refers-to-target-uri"]
        == response["warc-target-uri"]
        == "http://b.example/"
    )
    assert (
        revisit["warc-refers-to-date"]
        == response["warc-date"]
        == "2024-02-09T00:00:00Z"
    )
    assert (
        revisit["warc-payload-digest"]
        == response["warc-payload-digest"]
        == f"sha1:{payload_size_and_digest('same')[1]}"
    )
    assert (
        revisit["warc-target-uri"] == "http://a.example/x%20y%0D%0AWARC-Type:%20forged"
    )


def test_edge_case_payloads_round_trip_exactly(spark, tmp_path):
    payloads = [
        *EDGE_CASE_TEXTS[1:],
        NESTED_RECORD,
        "x\r",
        "x\r\n",
        "x\r\n\r",
        "\r\n" * 99_999,
        "long " * 3_500_000,
    ]
    write_archives(
        table(
            spark, [(n, None, html) for n, html in enumerate(payloads)], PAGES_SCHEMA
        ),
        str(tmp_path / "out"),
    )
    records_df = read_archives(spark, str(tmp_path / "out"))
    assert dict(records_df.select("page_id", "payload").collect()) == dict(
        enumerate(map(str.encode, payloads))
    )


@pytest.mark.parametrize("min_revisit_bytes", [0, 4])
def test_deduplicates_to_highest_page_id_unless_below_min_revisit_bytes(
    spark, tmp_path, min_revisit_bytes
):
    hot_key_pages = [(page_id, "u", "four") for page_id in range(100, 400)]
    pages = [
        (1, "u", None),
        (2, None, ""),
        (3, "u", "twice"),
        (3, "u", "twice"),
        (None, "u", "twice"),
        *hot_key_pages,
    ]
    write_archives(
        table(spark, pages, PAGES_SCHEMA),
        str(tmp_path / "out"),
        min_revisit_bytes=min_revisit_bytes,
    )
    expected = [
        (
            1,
            *payload_size_and_digest(""),
            *(("response", None) if min_revisit_bytes else ("revisit", 2)),
        ),
        (2, *payload_size_and_digest(""), "response", None),
        (3, *payload_size_and_digest("twice"), "response", None),
        (3, *payload_size_and_digest("twice"), "revisit", 3),
        (None, *payload_size_and_digest("twice"), "revisit", 3),
        (399, *payload_size_and_digest("four"), "response", None),
        *(
            (page_id, *payload_size_and_digest("four"), "revisit", 399)
            for page_id in range(100, 399)
        ),
    ]
    assert to_multiset(
        resolve_revisits(read_archives(spark, str(tmp_path / "out"))), *RESULT_COLUMNS
    ) == Counter(expected)


def test_third_party_revisits_resolve_by_digest_or_stay_unresolved(spark, tmp_path):
    def make_record(
        record_type: str, page_id: int, html: str, refers_to: str | None = None
    ) -> bytes:
        headers = {
            "WARC-Type": record_type,
            "WARC-Record-ID": f"<{page_id}>",
            "WARC-Page-ID": page_id,
        }
        headers |= {
            "WARC-Payload-Digest": f"sha1:{payload_size_and_digest(html)[1]}",
            "WARC-Refers-To": refers_to,
        }
        return compress_record(
            headers, html.encode() if record_type == "response" else b"", 1
        )

    records = [
        make_record("response", 1, "a"),
        make_record("response", 2, "a"),
        make_record("request", 3, ""),
    ]
    records += [
        make_record("revisit", 4, "a", "<1>"),
        make_record("revisit", 5, "a"),
        make_record("revisit", 6, "gone", "<1>"),
    ]
    (tmp_path / "other.warc.gz").write_bytes(b"".join(records))
    resolved_df = resolve_revisits(read_archives(spark, str(tmp_path)))
    expected = [(1, 1, None), (2, 1, None), (4, 1, 1), (5, 1, 2), (6, None, None)]
    assert to_multiset(resolved_df, "page_id", "payload_bytes", "refers_to") == Counter(
        expected
    )


# Deliberately malformed records.
@pytest.mark.parametrize(
    "archive",
    [
        b"<html>\r\n\r\n",
        b"WARC/1.1\r\nContent-Length: 9\r\n\r\ncut",
        b"WARC/1.1\r\nContent-Length: 1\r\n\r\ntoo long",
    ],
)
def test_malformed_record_raises_warc_error(archive):
    with pytest.raises(WarcError):
        list(parse_records([archive]))


def test_empty_input_round_trips_and_existing_output_is_not_overwritten(
    spark, tmp_path
):
    write_archives(table(spark, [], PAGES_SCHEMA), str(tmp_path / "out"))
    assert resolve_revisits(read_archives(spark, str(tmp_path / "out"))).collect() == []
    with pytest.raises(AnalysisException, match="already exists"):
        write_archives(table(spark, [], PAGES_SCHEMA), str(tmp_path / "out"))


def test_archived_pages_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/pages.parquet").create_view("pages")
        expected = connection.sql(jobs_sql.ARCHIVED_PAGES).to_arrow_table()
    assert_tables_equal(jobs.archived_pages(spark, sample_dir).toArrow(), expected)
