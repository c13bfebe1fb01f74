"""Record layouts and parsers for all delimited inputs.

Each parser takes a batch or streaming DataFrame with a `line_text` column and adds typed columns and a rejection
`reason` (see `operators.validation`). Header lines are parsed like any other line.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.numbers import integer
from tallyworks.functions.text import split_fields
from tallyworks.functions.times import HYPHEN, SLASH, SLOT, floor_time, parse_time
from tallyworks.operators.validation import with_columns_no_pushdown, mark_invalid

EMPLOYEE_COLUMNS = ("eno", "ename", "esex", "dno")
DEPARTMENT_COLUMNS = ("dno", "dname", "daddr")

# Schemas of the three traffic record types.
REQUEST_SCHEMA = "log_date date, requested_at timestamp_ntz, client string, url string, latency_ms int, size_bytes int"
VISIT_SCHEMA = (
    "open_id string, user_id string, visited_at timestamp_ntz, slot_start timestamp_ntz, province string, "
    "city string, ip string, content_no int"
)
ACTION_SCHEMA = (
    "user_id string, action string, acted_at timestamp_ntz, slot_start timestamp_ntz"
)

# Sentinel grouping key and latency for reports that count malformed records.
MALFORMED_KEY = "NAN"
MALFORMED_LATENCY_MS = 1

_FIELDS_COLUMN = "_fields"


def _split_fields(lines: DataFrame, delimiter: str) -> DataFrame:
    return with_columns_no_pushdown(
        lines, **{_FIELDS_COLUMN: split_fields(F.col("line_text"), delimiter)}
    )


def _get_field(position: int) -> Column:
    """Return the field at the 1-based `position`, or null if the line has too few fields."""
    return F.get(_FIELDS_COLUMN, position - 1)


def _latency_text() -> Column:
    return F.substring_index(_get_field(6), "m", 1)


def parse_delimited(
    lines: DataFrame, delimiter: str, columns: tuple[str, ...]
) -> DataFrame:
    """Parse the leading fields into string columns with the given names. Extra fields are ignored."""
    df = _split_fields(lines, delimiter).withColumns(
        {name: _get_field(n) for n, name in enumerate(columns, start=1)}
    )
    return mark_invalid(df, field_count=F.size(_FIELDS_COLUMN) < len(columns)).drop(
        _FIELDS_COLUMN
    )


def parse_employees(lines: DataFrame) -> DataFrame:
    """`eno,ename,esex,dno`"""
    return parse_delimited(lines, ",", EMPLOYEE_COLUMNS)


def parse_departments(lines: DataFrame) -> DataFrame:
    """Parse department records: `dno,dname,daddr`."""
    return parse_delimited(lines, ",", DEPARTMENT_COLUMNS)


def parse_people(lines: DataFrame) -> DataFrame:
    """Parse `first_name|last_name|age` records and add `name`, the last name followed by the first name."""
    df = parse_delimited(lines, "|", ("first_name", "last_name", "age"))
    df = with_columns_no_pushdown(df, age=integer(F.col("age")))
    df = df.withColumn("name", F.concat("last_name", F.lit(" "), "first_name"))
    return mark_invalid(df, bad_number=F.col("age").isNull())


def parse_requests(lines: DataFrame) -> DataFrame:
    """A whole web log line: `2025-10-01 09:07 - client /url 240ms - size`. The size may be missing."""
    df = with_columns_no_pushdown(
        _split_fields(lines, " "),
        requested_at=parse_time(F.col("line_text"), HYPHEN),
        latency_ms=integer(_latency_text()),
    ).withColumns(
        {
            "log_date": F.col("requested_at").cast("date"),
            "client": _get_field(4),
            "url": _get_field(5),
            "size_bytes": integer(_get_field(8)),
        }
    )
    return mark_invalid(
        df,
        field_count=F.size(_FIELDS_COLUMN) < 6,
        bad_time=F.col("requested_at").isNull(),
        bad_url=~F.col("url").startswith("/"),
        bad_number=F.col("latency_ms").isNull(),
    ).drop(_FIELDS_COLUMN)


def parse_urls(lines: DataFrame) -> DataFrame:
    """Extract only `url` from web log lines, without validating its value."""
    df = _split_fields(lines, " ").withColumn("url", _get_field(5))
    return mark_invalid(df, field_count=F.size(_FIELDS_COLUMN) < 5).drop(_FIELDS_COLUMN)


def parse_latencies(lines: DataFrame) -> DataFrame:
    """Extract only `url` and `latency_ms` from web log lines. The timestamp and URL are not validated."""
    df = with_columns_no_pushdown(
        _split_fields(lines, " "), latency_ms=integer(_latency_text())
    ).withColumn("url", _get_field(5))
    return mark_invalid(
        df,
        field_count=F.size(_FIELDS_COLUMN) < 6,
        bad_number=F.col("latency_ms").isNull(),
    ).drop(_FIELDS_COLUMN)


def parse_guarded_latencies(lines: DataFrame) -> DataFrame:
    """Parse like `parse_latencies`, but assign `MALFORMED_KEY` to lines missing a URL path or a latency."""
    is_malformed = (
        (F.size(_FIELDS_COLUMN) < 6)
        | ~_get_field(5).startswith("/")
        | (_latency_text() == "")
    )
    df = with_columns_no_pushdown(
        _split_fields(lines, " "),
        url=F.when(is_malformed, MALFORMED_KEY).otherwise(_get_field(5)),
        latency_ms=F.when(is_malformed, MALFORMED_LATENCY_MS).otherwise(
            integer(_latency_text())
        ),
    )
    return mark_invalid(df, bad_number=F.col("latency_ms").isNull()).drop(
        _FIELDS_COLUMN
    )


def _split_with_timestamp(
    lines: DataFrame, time_column: str, date_separator: str
) -> DataFrame:
    """Split lines on commas, parse the third field as a timestamp and add the start of its five-minute slot."""
    df = with_columns_no_pushdown(
        _split_fields(lines, ","),
        **{time_column: parse_time(_get_field(3), date_separator)}
    )
    return df.withColumn("slot_start", floor_time(F.col(time_column), SLOT))


def parse_visits(lines: DataFrame) -> DataFrame:
    """A whole access record: `open_id,user,2025/10/1 9:07,province,city,ip,number`."""
    df = _split_with_timestamp(lines, "visited_at", SLASH).withColumns(
        {
            "open_id": _get_field(1),
            "user_id": _get_field(2),
            "province": _get_field(4),
            "city": _get_field(5),
            "ip": _get_field(6),
            "content_no": integer(_get_field(7)),
        }
    )
    return mark_invalid(
        df,
        field_count=F.size(_FIELDS_COLUMN) != 7,
        bad_time=F.col("visited_at").isNull(),
    ).drop(_FIELDS_COLUMN)


def parse_visit_times(lines: DataFrame) -> DataFrame:
    """Extract only the timestamp and time slot from access records, allowing any number of trailing fields."""
    df = _split_with_timestamp(lines, "visited_at", SLASH)
    return mark_invalid(
        df,
        field_count=F.size(_FIELDS_COLUMN) < 3,
        bad_time=F.col("visited_at").isNull(),
    ).drop(_FIELDS_COLUMN)


def parse_actions(lines: DataFrame) -> DataFrame:
    """Parse user action records: `user,action,2025-10-1 9:07`."""
    df = _split_with_timestamp(lines, "acted_at", HYPHEN).withColumns(
        {"user_id": _get_field(1), "action": _get_field(2)}
    )
    return mark_invalid(
        df, field_count=F.size(_FIELDS_COLUMN) != 3, bad_time=F.col("acted_at").isNull()
    ).drop(_FIELDS_COLUMN)
