"""A content-addressed WARC archive that deduplicates payloads and preserves each record's exact header bytes.

An archive is a folder with two Parquet tables. `payloads` maps a SHA-256 `address` to its bytes and is bucketed by
address. `headers` has one row per record with all bytes before the payload, and the payload's address. Records are
rebuilt by a join that shuffles only the headers. SHA-1, which WARC headers carry, has known collisions and is never
used as the deduplication key.
"""

from collections.abc import Iterator
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.llm.support import files
from tallyworks.llm.support.rows import text_or_empty
from tallyworks.llm.support.tasks import map_rows
from tallyworks.llm.warc.records import (
    BLANK_LINE,
    PAGE_ID,
    REFERS_TO_PAGE_ID,
    split_record,
)
from tallyworks.operators.skew import join_lookup, with_group_totals
from tallyworks.session import get_shuffle_partitions
from tallyworks.sinks.bucketed import read_bucketed, write_bucketed
from tallyworks.workspace import materialize

# The WARC 1.1 profile for a revisit whose payload is identical to that of an earlier record.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
UNKNOWN_URL = "about:blank"
# The base32 alphabets used by Spark's `conv` and by RFC 4648.
CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def archive_pages(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    fetched_at: datetime | None = None,
) -> None:
    """Write a new archive with one record per row of `page_id`, `url` and `html`.

    The payload is the UTF-8 encoded HTML, or empty if null. Among duplicate payloads of at least `min_revisit_bytes`,
    the row with the largest id becomes the response and the rest become revisits, even if they share that id. Null ids
    sort lowest. A null URL is recorded as `UNKNOWN_URL`. Records are dated `fetched_at`, which defaults to now.
    """
    date = (
        (fetched_at or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    content = pages.select(
        "page_id", "url", text_or_empty("html").cast("binary").alias("payload")
    )
    captures = content.select(
        "page_id",
        _target_uri(F.col("url")).alias("url"),
        _payload_hash().alias("address"),
        F.sha1("payload").alias("sha1"),
        F.octet_length("payload").alias("size"),
        F.monotonically_increasing_id().alias("position"),
    )
    captures = materialize(captures, "captures").withColumn(
        "capture", F.struct("page_id", "url", "position")
    )
    captures = with_group_totals(
        captures, ["address"], "position", original=(F.max, "capture")
    )
    is_revisit = (F.col("size") >= min_revisit_bytes) & (
        F.col("position") != F.col("original.position")
    )
    headers = captures.select(
        F.lit("pages").alias("source"),
        "position",
        _build_page_header(is_revisit, date).cast("binary").alias("header"),
        F.when(~is_revisit & (F.col("size") > 0), F.col("address")).alias("address"),
    )
    _store(headers, content, path)


def archive_records(records: DataFrame, path: str) -> None:
    """Write records of any type, as returned by `read_warc_files`, to a new archive. Null records are skipped."""

    def split_records(rows: Iterator[tuple]) -> Iterator[tuple]:
        for source, position, record in rows:
            header, http_header, payload = split_record(record)
            yield source, position, header + http_header, payload

    non_null_records = records.select("source", "position", "record").dropna(
        subset="record"
    )
    parts = map_rows(
        non_null_records,
        split_records,
        "source string, position bigint, header binary, payload binary",
    )
    address = F.when(F.octet_length("payload") > 0, _payload_hash())
    _store(
        parts.select("source", "position", "header", address.alias("address")),
        parts,
        path,
    )


def restore_records(spark: SparkSession, path: str) -> DataFrame:
    """Return the `source`, `position` and original bytes of every `record` in an archive.

    Each payload's hash is verified on read. A missing payload or a hash mismatch fails the job.
    """
    settings = files.read_settings(spark, path)
    if settings is None:
        raise FileNotFoundError(f"no complete archive at {path}")
    headers = spark.read.parquet(f"{path}/headers")
    schema = "address binary, payload binary"
    payloads = read_bucketed(
        spark, f"{path}/payloads", schema, "address", settings["buckets"]
    )
    joined = join_lookup(
        headers.dropna(subset="address"),
        payloads,
        ["address"],
        spread="header",
        how="left",
    )
    error = F.raise_error(
        F.concat(F.lit("missing or damaged payload "), F.hex("address"))
    )
    verified = joined.withColumn(
        "payload",
        F.when(_payload_hash() == F.col("address"), F.col("payload")).otherwise(error),
    )
    header_only = headers.where(F.col("address").isNull()).withColumn(
        "payload", F.lit(b"")
    )
    record = F.concat("header", "payload", F.lit(BLANK_LINE))
    return verified.unionByName(header_only).select(
        "source", "position", record.alias("record")
    )


def _store(headers: DataFrame, content: DataFrame, path: str) -> None:
    spark = headers.sparkSession
    folder = files.create_folder(spark, path)
    num_buckets = get_shuffle_partitions(spark)
    # Duplicates are dropped map-side before the single shuffle, which also partitions the payloads into buckets.
    payloads = content.select(
        _payload_hash().alias("address"), "payload"
    ).dropDuplicates(["address"])
    write_bucketed(payloads, f"{folder}/payloads", "address", num_buckets)
    headers.write.parquet(f"{folder}/headers", compression="zstd")
    files.write_settings(spark, folder, {"buckets": num_buckets})


def _payload_hash() -> Column:
    return F.unhex(F.sha2("payload", 256))


def _target_uri(url: Column) -> Column:
    """Percent-encode whitespace that would break a header line. A null URL becomes `UNKNOWN_URL`."""
    for character in " \t\r\n":
        url = F.replace(url, F.lit(character), F.lit(f"%{ord(character):02X}"))
    return F.coalesce(url, F.lit(UNKNOWN_URL))


def _hex_to_base32(sha1: Column) -> Column:
    """Convert a 40-digit hex digest to base32, 40 bits at a time."""
    groups = [
        F.lpad(F.conv(F.substring(sha1, start, 10), 16, 32), 8, "0")
        for start in (1, 11, 21, 31)
    ]
    return F.translate(F.concat(*groups), CONV_DIGITS, BASE32_DIGITS)


def _record_id(capture: Column, date: str) -> Column:
    """Build a name-based UUID, so that a revisit can reference its response without a lookup."""
    digest = F.md5(F.concat(F.to_json(capture), F.col("sha1"), F.lit(date)))
    return F.regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _build_header(first_line: str, fields: dict[str, Column]) -> Column:
    """Build a header, omitting null fields."""
    lines = [
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    ]
    return F.concat(
        F.concat_ws("\r\n", F.lit(first_line), *lines), F.lit(BLANK_LINE.decode())
    )


def _build_page_header(is_revisit: Column, date: str) -> Column:
    http_fields = {
        "Content-Type": F.lit("text/html; charset=utf-8"),
        "Content-Length": F.col("size"),
    }
    http_header = _build_header("HTTP/1.1 200 OK", http_fields)
    warc_fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id(F.col("capture"), date),
        "WARC-Date": F.lit(date),
        "WARC-Target-URI": F.col("url"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), _hex_to_base32(F.col("sha1"))),
        "WARC-Profile": F.when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, _record_id(F.col("original"), date)),
        "WARC-Refers-To-Target-URI": F.when(is_revisit, F.col("original.url")),
        "WARC-Refers-To-Date": F.when(is_revisit, date),
        PAGE_ID: F.col("page_id"),
        REFERS_TO_PAGE_ID: F.when(is_revisit, F.col("original.page_id")),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.octet_length(http_header)
        + F.when(is_revisit, 0).otherwise(F.col("size")),
    }
    return F.concat(_build_header("WARC/1.1", warc_fields), http_header)
