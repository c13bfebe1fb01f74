"""Column expressions for parsing, encoding and averaging integers."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def integer(text: Column) -> Column:
    """Parse ASCII digits with an optional sign as a 32-bit integer. Return null for other input or on overflow."""
    return F.when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast("int"))


def integer_mean(total: Column | str, count: Column | str) -> Column:
    """Return `total / count` truncated toward zero, using integer division to avoid floating point."""
    return F.call_function("div", total, count).cast("int")


def four_bytes(number: Column) -> Column:
    """Encode a 32-bit integer as four big-endian bytes."""
    hex_digits = F.lpad(F.hex(number.cast("int")), 16, "0")
    return F.unhex(F.substring(hex_digits, 9, 8))
