"""Test that the WARC archive round-trips losslessly. All pages and records, including corrupt ones, are synthetic."""

import base64
import gzip
import hashlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from tallyworks.llm import queries, statements
from tallyworks.llm.warc.archive import archive_pages, archive_records, restore_records
from tallyworks.llm.warc.records import (
    describe_records,
    parse_header_fields,
    read_warc_files,
    split_record,
    write_warc_files,
)
from tests.llm.corpus import run_duckdb_query, sort_rows, with_conflicting_columns
from tests.support import assert_same_rows, frame, to_sorted_rows

PAGES_SCHEMA = "page_id bigint, url string, html string"
HTML_WITH_WARC_HEADER = "<p>é 𠀀\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n"


def round_trip_archive(spark, tmp_path, rows, **options):
    archive_pages(
        with_conflicting_columns(frame(spark, rows, PAGES_SCHEMA)),
        f"{tmp_path}/archive",
        **options,
    )
    return restore_records(spark, f"{tmp_path}/archive")


def expected_record_metadata(
    page_id, html: str, record_type: str, refers_to=None
) -> tuple:
    payload = html.encode()
    return (
        page_id,
        len(payload),
        base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        record_type,
        refers_to,
    )


def record(header_fields: str, block: bytes) -> bytes:
    return (
        f"WARC/1.0\r\n{header_fields}\r\ncontent-length:  {len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )


def test_duplicate_payloads_use_highest_page_id_as_response(either_session, tmp_path):
    large_html = "x" * 3_000_000
    rows = [
        (page_id, f"http://a.example/{page_id}", HTML_WITH_WARC_HEADER)
        for page_id in range(60)
    ]
    rows += [
        (70, None, None),
        (71, "http://a.example/\r\nPage-ID: 1", ""),
        (None, "u", HTML_WITH_WARC_HEADER),
        *[(80, "u", large_html)] * 2,
    ]
    expected = [
        expected_record_metadata(page_id, HTML_WITH_WARC_HEADER, "revisit", 59)
        for page_id in [None, *range(59)]
    ]
    expected += [
        expected_record_metadata(59, HTML_WITH_WARC_HEADER, "response"),
        expected_record_metadata(70, "", "revisit", 71),
        expected_record_metadata(71, "", "response"),
    ]
    expected += [
        expected_record_metadata(80, large_html, "response"),
        expected_record_metadata(80, large_html, "revisit", 80),
    ]
    result_df = describe_records(round_trip_archive(either_session, tmp_path, rows))
    assert to_sorted_rows(result_df.drop("url", "record_id")) == sort_rows(expected)
    assert result_df.select("record_id").distinct().count() == len(rows)
    assert pq.read_table(tmp_path / "archive" / "payloads").num_rows == 3


def test_small_payloads_remain_responses_but_are_deduplicated_in_storage(
    strained, tmp_path
):
    rows = [(page_id, "u", "tiny") for page_id in range(50)] + [
        (50, "u", "large"),
        (51, "v", "large"),
    ]
    records = [
        split_record(row.record)
        for row in round_trip_archive(
            strained, tmp_path, rows, min_revisit_bytes=5
        ).collect()
    ]
    assert sorted(payload for *_, payload in records) == [
        b"",
        b"large",
        *[b"tiny"] * 50,
    ]
    headers_by_payload = {
        payload: parse_header_fields(header) for header, _, payload in records
    }
    assert (
        headers_by_payload[b""]["warc-refers-to"]
        == headers_by_payload[b"large"]["warc-record-id"]
    )
    assert pq.read_table(tmp_path / "archive" / "payloads").num_rows == 2


def test_external_warc_files_round_trip_byte_for_byte(spark, tmp_path):
    response_headers = "WARC-Type: response\r\nContent-Type: application/http"
    original_records = [
        record("warc-type:warcinfo", b"software: none"),
        record(response_headers, b"HTTP/1.0 200 OK\nServer: a\n\n\xff\x00body\r\n\r\n"),
        record(
            response_headers,
            b"HTTP/1.1 200 OK\r\nServer: b\r\n\r\n\xff\x00body\r\n\r\n",
        ),
        record("WARC-Type: metadata", b""),
    ]
    (tmp_path / "in put").mkdir()
    (tmp_path / "in put" / "a.warc").write_bytes(b"".join(original_records))
    (tmp_path / "in put" / "b.warc.gz").write_bytes(
        b"".join(map(gzip.compress, original_records))
    )
    archive_records(read_warc_files(spark, f"{tmp_path}/in put"), f"{tmp_path}/archive")
    write_warc_files(
        restore_records(spark, f"{tmp_path}/archive").orderBy("source", "position"),
        f"{tmp_path}/out",
    )
    output_bytes = b"".join(
        gzip.decompress(part_file.read_bytes())
        for part_file in sorted((tmp_path / "out").glob("part-*"))
    )
    assert output_bytes == b"".join(original_records * 2)
    assert pq.read_table(tmp_path / "archive" / "payloads").num_rows == 3


def test_corrupt_payload_is_detected(spark, tmp_path):
    round_trip_archive(spark, tmp_path, [(1, "u", "true")])
    (part_file,) = (tmp_path / "archive" / "payloads").glob("part-*")
    corrupt_table = pq.read_table(part_file).set_column(
        1, "payload", pa.array([b"fake"])
    )
    pq.write_table(corrupt_table, part_file.with_name(f"forged-{part_file.name}"))
    with pytest.raises(PySparkException, match="damaged payload"):
        restore_records(spark, f"{tmp_path}/archive").collect()


@pytest.mark.parametrize(
    "damaged",
    [b"", b"junk\r\n\r\n\r\n\r\n", record("WARC-Type: resource", b"abc")[:-1]],
)
def test_malformed_record_is_rejected(damaged):
    with pytest.raises(ValueError, match="malformed"):
        split_record(damaged)


def test_archive_accepts_empty_input_and_rejects_existing_path(spark, tmp_path):
    assert describe_records(round_trip_archive(spark, tmp_path, [])).count() == 0
    with pytest.raises(FileExistsError):
        round_trip_archive(spark, tmp_path, [])


def test_archived_records_query_matches_reference_sql(spark, medium_tables):
    result = queries.archived_records(spark, medium_tables).toArrow()
    assert_same_rows(
        result, run_duckdb_query(medium_tables, statements.ARCHIVED_RECORDS)
    )
