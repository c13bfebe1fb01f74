"""Column expressions for parsing and formatting delimited text."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_fields(text: Column, delimiter: str) -> Column:
    """Split `text` on `delimiter` and drop trailing empty fields, with no quote handling or whitespace trimming.

    `a,,b,,` has three fields, `,,` has none and the empty string has one.
    """
    if len(delimiter) != 1:
        raise ValueError(f"a delimiter is one character, not {delimiter!r}")
    pattern = re.escape(delimiter)
    trimmed = F.rtrim(text, F.lit(delimiter))
    return (
        F.when(~text.endswith(delimiter), F.split(text, pattern))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, pattern))
    )


def format_pair(key: Column | str, value: Column | str) -> Column:
    """Format a pair as `(key,value)` without escaping, as used in report lines and published counts."""
    return F.concat(F.lit("("), key, F.lit(","), value, F.lit(")"))


def url_section(url: Column) -> Column:
    """Extract the first path segment of a URL, from the leading slash to the next `/`, `?` or end of string."""
    return F.regexp_extract(url, r"\A/([^/?]*)", 1)
