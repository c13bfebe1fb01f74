"""Timestamp parsing, arithmetic, formatting and bucketing into five-minute slots.

All timestamps are `timestamp_ntz` and no time zone conversion is applied. Results are therefore
independent of the session time zone, even across daylight saving time transitions.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
SLOT = 5 * MINUTE
HOUR = 60 * MINUTE
DAY = 24 * HOUR
SLOTS_PER_HOUR = HOUR // SLOT
SLOTS_PER_DAY = DAY // SLOT

# Date separators used by the input feeds.
SLASH = "/"
HYPHEN = "-"


def _time_pattern(separator: str) -> str:
    """Build a regex that captures a year (1900 or later), then a one- or two-digit month, day, hour and minute."""
    return rf"\A((?:19|[2-9]\d)\d\d){separator}(\d\d?){separator}(\d\d?) (\d\d?):(\d\d?)(?!\d)"


def parse_time(text: Column, separator: str) -> Column:
    """The time that `text` begins with, such as `2025/10/1 9:07`. Null if there is no such time.

    Whatever follows the minute, seconds included, is ignored.
    """
    timestamp_str = F.regexp_substr(text, F.lit(_time_pattern(separator)))
    if separator != HYPHEN:
        timestamp_str = F.replace(timestamp_str, F.lit(separator), F.lit(HYPHEN))
    return timestamp_str.try_cast("timestamp_ntz")


def parse_time_leniently(text: Column, separator: str) -> Column:
    """Like `parse_time`, but values out of range roll over: `2025/9/31 24:00` is October 2 at 0:00."""
    pattern = _time_pattern(separator)
    year, month, day, hour, minute = (
        F.regexp_extract(text, pattern, group).try_cast("int") for group in range(1, 6)
    )
    month_start = F.add_months(F.make_date(year, F.lit(1), F.lit(1)), month - 1)
    timestamp = add_seconds(
        start_of_day(month_start), (day - 1) * DAY + hour * HOUR + minute * MINUTE
    )
    return F.when(text.rlike(pattern) & (F.year(timestamp) <= date.max.year), timestamp)


def start_of_day(column: Column) -> Column:
    """Truncate a date or timestamp to midnight."""
    return column.cast("date").cast("timestamp_ntz")


def add_seconds(timestamp: Column, seconds: Column | int) -> Column:
    """Add `seconds`, which may be negative, to `timestamp`."""
    return F.timestamp_add("SECOND", F.lit(seconds), timestamp)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of whole seconds from `start` to `end`, negative if `end` is earlier."""
    # Avoid `timestamp_diff`, which interprets its arguments in the session time zone.
    return (end - start).cast("bigint")


def epoch_seconds(timestamp: Column) -> Column:
    """Convert a timestamp to seconds since the Unix epoch, for use in range-based window frames."""
    return seconds_between(_epoch(), timestamp)


def floor_time(timestamp: Column, seconds: int) -> Column:
    """Round `timestamp` down to a multiple of `seconds` since midnight.

    This uses a tumbling window, and Spark allows only one per `select` or `groupBy`.
    """
    if DAY % seconds:
        raise ValueError(f"intervals of {seconds} seconds do not divide a day")
    # `F.window` silently drops rows with a null timestamp, so use the epoch as a placeholder for them.
    return F.when(
        timestamp.isNotNull(),
        F.window(F.coalesce(timestamp, _epoch()), f"{seconds} seconds")["start"],
    )


def _epoch() -> Column:
    return F.expr("timestamp_ntz '1970-01-01 00:00:00'")


def slot_of_day(timestamp: Column) -> Column:
    """Return the zero-based index of the timestamp's five-minute slot within its day."""
    return (seconds_between(start_of_day(timestamp), timestamp) / SLOT).cast("int")


def format_time(timestamp: Column, separator: str) -> Column:
    """Format a timestamp with a zero-padded month, day and minute but an unpadded hour: `2025/10/01 9:05`."""
    date_str = F.replace(
        timestamp.cast("date").cast("string"), F.lit(HYPHEN), F.lit(separator)
    )
    minute_str = F.lpad(F.minute(timestamp).cast("string"), 2, "0")
    return F.concat(
        date_str, F.lit(" "), F.hour(timestamp).cast("string"), F.lit(":"), minute_str
    )
