"""Parse raw WARC 1.1 records, and read and write WARC files."""

import base64
import gzip
import hashlib
import io
import re
from collections.abc import Iterator
from itertools import chain
from typing import BinaryIO

from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from tallyworks.llm.support import files
from tallyworks.llm.support.tasks import map_rows

BLANK_LINE = b"\r\n\r\n"
# Extension fields that carry the ids of the `pages` table.
PAGE_ID = "Page-ID"
REFERS_TO_PAGE_ID = "Refers-To-Page-ID"

_HEADER_FIELD_PATTERN = re.compile(r"^([^\s:]+):[ \t]*([^\r\n]*)", re.MULTILINE)
_END_OF_HTTP_HEADER = re.compile(rb"\r?\n\r?\n")
_DESCRIPTION_SCHEMA = (
    "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint, "
    "url string, record_id string"
)


def parse_header_fields(header: bytes) -> dict[str, str]:
    """Parse a WARC or HTTP header into a dict keyed by lowercase field name."""
    return {
        name.lower(): value
        for name, value in _HEADER_FIELD_PATTERN.findall(
            header.decode(errors="replace")
        )
    }


def split_record(record: bytes) -> tuple[bytes, bytes, bytes]:
    """Split a record into its WARC header, HTTP header (if any) and payload, dropping only the trailing `BLANK_LINE`.

    Raises ValueError if the record's framing is invalid or its length does not match Content-Length.
    """
    block_start = record.find(BLANK_LINE) + len(BLANK_LINE)
    header = record[:block_start]
    block = record[block_start : -len(BLANK_LINE)]
    fields = parse_header_fields(header)
    has_valid_framing = record.startswith(b"WARC/") and record.endswith(BLANK_LINE)
    if not has_valid_framing or int(fields.get("content-length", -1)) != len(
        record
    ) - block_start - len(BLANK_LINE):
        raise ValueError(f"malformed WARC record: {record[:200]!r}")
    is_http = fields.get("content-type", "").startswith("application/http")
    payload_start = (
        separator.end()
        if is_http and (separator := _END_OF_HTTP_HEADER.search(block))
        else 0
    )
    return header, block[:payload_start], block[payload_start:]


def describe_records(records: DataFrame) -> DataFrame:
    """Extract metadata from each non-null `record`: its ids, type, target URI, and payload size and base32 SHA-1.

    A revisit has no payload, so the referenced payload's size and digest are read from the revisit's headers. For other
    records they are computed, and a mismatch with the declared SHA-1 fails the job.
    """
    non_null_records = records.select("record").dropna()
    return map_rows(
        non_null_records,
        lambda rows: (_describe_record(record) for (record,) in rows),
        _DESCRIPTION_SCHEMA,
    )


def _describe_record(record: bytes) -> tuple:
    header, http_header, payload = split_record(record)
    fields = parse_header_fields(header)
    record_type = fields.get("warc-type")
    record_id = fields.get("warc-record-id")
    algorithm, _, declared_digest = fields.get("warc-payload-digest", "").partition(":")
    declared_digest = declared_digest if algorithm == "sha1" else None
    if record_type == "revisit":
        size = _get_int_field(parse_header_fields(http_header), "Content-Length")
        digest = declared_digest
    else:
        size = len(payload)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        if declared_digest not in (None, digest):
            raise ValueError(f"the payload of {record_id} does not match its digest")
    page_id = _get_int_field(fields, PAGE_ID)
    refers_to = _get_int_field(fields, REFERS_TO_PAGE_ID)
    return (
        page_id,
        size,
        digest,
        record_type,
        refers_to,
        fields.get("warc-target-uri"),
        record_id,
    )


def _get_int_field(fields: dict[str, str], name: str) -> int | None:
    return int(fields[name.lower()]) if name.lower() in fields else None


def read_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """Read `.warc` and `.warc.gz` files into rows of `source` file, `position` in that file and `record` bytes.

    Files are streamed, so a task holds one record at a time. A truncated file fails the job.
    """

    def read_partition(paths: Iterator[tuple]) -> Iterator[tuple]:
        for (source,) in paths:
            with files.open_file(source) as raw:
                stream = (
                    gzip.GzipFile(fileobj=raw, mode="rb")
                    if source.endswith(".gz")
                    else io.BufferedReader(raw)
                )
                yield from (
                    (source, position, record)
                    for position, record in enumerate(_iter_records(stream))
                )

    file_paths = spark.read.load(
        path, format="binaryFile", pathGlobFilter="*.{warc,warc.gz}"
    ).select("path")
    return map_rows(
        file_paths, read_partition, "source string, position bigint, record binary"
    )


def _iter_records(stream: BinaryIO) -> Iterator[bytes]:
    while header := stream.readline():
        while not header.endswith(BLANK_LINE) and (line := stream.readline()):
            header += line
        record = header + stream.read(
            int(parse_header_fields(header).get("content-length", 0)) + len(BLANK_LINE)
        )
        split_record(record)
        yield record


def write_warc_files(records: DataFrame, path: str) -> None:
    """Write each partition's records, in order, to a `.warc.gz` file with one gzip member per record.

    `path` must be new. Null records are skipped. A `_manifest` table in it lists the files once all are complete.
    """
    folder = files.create_folder(records.sparkSession, path)

    def write_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        if first_row := next(rows, None):
            file_name = f"part-{TaskContext.get().partitionId():06d}.warc.gz"
            with files.publish_file(folder, file_name) as stream:
                size = sum(
                    stream.write(gzip.compress(record, 6, mtime=0))
                    for (record,) in chain([first_row], rows)
                )
            yield file_name, size

    map_rows(
        records.select("record").dropna(), write_partition, "file string, bytes bigint"
    ).write.parquet(f"{folder}/_manifest")
