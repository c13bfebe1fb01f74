"""Test column expressions against hand-computed values and Python's standard library parsers."""

import json
from datetime import datetime
from itertools import product
from random import Random

import pytest
from pyspark.sql import functions as F

from tallyworks.functions import times
from tallyworks.functions.numbers import four_bytes, integer, integer_mean
from tallyworks.functions.text import split_fields, url_section
from tallyworks.sources.messages import extract_payload
from tests.support import encode_envelope, frame, to_sorted_rows


def apply(spark, column_fn, inputs, input_type="string") -> dict:
    df = frame(spark, [(value,) for value in inputs], f"value {input_type}")
    return dict(to_sorted_rows(df.select("value", column_fn(F.col("value")))))


@pytest.mark.parametrize("delimiter", [",", "|", " ", ".", "\\"])
def test_split_fields_drops_only_trailing_empty_fields(spark, delimiter):
    comma_cases = {
        "": [""],
        ",": [],
        ",,": [],
        "a": ["a"],
        "a,,b,,": ["a", "", "b"],
        ",a": ["", "a"],
    }
    comma_cases['"a,b"'] = ['"a', 'b"']
    expected = {
        text.replace(",", delimiter): fields for text, fields in comma_cases.items()
    }
    assert (
        apply(spark, lambda text: split_fields(text, delimiter), expected) == expected
    )


def test_split_fields_rejects_multi_character_delimiter(spark):
    with pytest.raises(ValueError, match="one character"):
        split_fields(F.col("text"), ", ")


def test_integer_accepts_only_signed_32_bit_ascii_digits(spark):
    valid = {
        "7": 7,
        "+7": 7,
        "-0": 0,
        "0000000000007": 7,
        "2147483647": 2**31 - 1,
        "-2147483648": -(2**31),
    }
    expected = valid | dict.fromkeys(
        ["", "+", " 7", "7 ", "7\n", "7.0", "1e3", "７", "2147483648", None]
    )
    assert apply(spark, integer, expected) == expected


def test_integer_mean_truncates_toward_zero_without_rounding(spark):
    totals_df = frame(
        spark,
        [(7, 2), (-7, 2), ((2**31 - 1) * 2**31 - 1, 2**31)],
        "total bigint, n bigint",
    )
    assert to_sorted_rows(totals_df.select(integer_mean("total", "n"))) == [
        (-3,),
        (3,),
        (2**31 - 2,),
    ]


def test_four_bytes_encodes_big_endian(spark):
    expected = {
        number: number.to_bytes(4, signed=True)
        for number in (0, 26, 258, -1, 2**31 - 1, -(2**31))
    }
    assert apply(spark, four_bytes, expected, "int") == expected


def test_url_section_ends_at_slash_or_query_string(spark):
    expected = {
        "/": "",
        "//a": "",
        "/Shop/a": "Shop",
        "/a?next=/b": "a",
        "/index.html": "index.html",
    }
    assert apply(spark, url_section, expected) == expected


@pytest.mark.parametrize("separator", [times.SLASH, times.HYPHEN])
def test_parse_time_rejects_invalid_timestamps_and_ignores_text_after_minutes(
    strained, separator
):
    valid = {
        "2018/5/4 9:4": datetime(2018, 5, 4, 9, 4),
        "2018/05/04 19:04:59 +08": datetime(2018, 5, 4, 19, 4),
        "2024/2/29 0:0": datetime(2024, 2, 29),
        "2025/3/9 2:30": datetime(2025, 3, 9, 2, 30),
    }
    invalid = [
        "2025/2/29 0:0",
        "2025/1/1 24:00",
        "2025/1/1 1:60",
        "2025/1/1 1:075",
        "1899/1/1 0:0",
        " 2025/1/1 1:07",
    ]
    expected = {
        text.replace("/", separator): ts
        for text, ts in (valid | dict.fromkeys(invalid)).items()
    }
    assert (
        apply(strained, lambda text: times.parse_time(text, separator), expected)
        == expected
    )


def test_lenient_parsing_rolls_over_out_of_range_fields(strained):
    expected = {
        "2025/9/31 24:00": datetime(2025, 10, 2),
        "2025/3/0 0:99": datetime(2025, 2, 28, 1, 39),
        "2025/0/1 0:0": datetime(2024, 12, 1),
        "2025/3/8 26:30": datetime(2025, 3, 9, 2, 30),
        "9999/13/1 0:0": None,
        "2025-1-1 0:0": None,
    }
    assert (
        apply(
            strained,
            lambda text: times.parse_time_leniently(text, times.SLASH),
            expected,
        )
        == expected
    )


def test_slot_labels_zero_pad_all_fields_except_hour_and_preserve_nulls(strained):
    expected = {
        datetime(2018, 5, 4, 9, 59, 59, 999_999): "2018/05/04 9:55",
        datetime(2018, 5, 4, 0, 5): "2018/05/04 0:05",
        datetime(1969, 12, 31, 23, 58): "1969/12/31 23:55",
        datetime(2025, 3, 9, 2, 31): "2025/03/09 2:30",
        None: None,
    }

    def format_slot_label(ts):
        return times.format_time(times.floor_time(ts, times.SLOT), times.SLASH)

    assert apply(strained, format_slot_label, expected, "timestamp_ntz") == expected


def test_floor_time_rejects_interval_that_does_not_divide_a_day(spark):
    with pytest.raises(ValueError, match="divide a day"):
        times.floor_time(F.col("time"), 7)


def _decode(value: str | None) -> tuple[str | None, str | None]:
    if value is None:
        return None, "no_value"
    if len(value) < 10:
        return None, "short"
    try:
        parsed = json.loads(value, parse_constant=int)
    except ValueError:
        return None, "bad_json"
    if not isinstance(parsed, dict):
        return None, "bad_json"
    payload = parsed.get("payload")
    if payload is None:
        return None, "no_payload"
    return (
        payload
        if isinstance(payload, str)
        else json.dumps(payload, separators=(",", ":"))
    ), None


def test_extract_payload_matches_strict_json_parser(spark):
    # The envelopes and their mutations are synthetic.
    valid = [
        encode_envelope(text)
        for text in ("a,b", "", 'say "hi"', "上海 𠀀", "back\\slash\t", 'a"}')
    ]
    valid.append(' { "x" : [1, {"payload": 2}] , "payload" : "\\u00e9" }\n')
    edge_cases = [
        None,
        "1234567890",
        '{"payload":[1,{"a":null}]}',
        '{"p\\u0061yload":"a"}',
    ]
    edge_cases += [
        '{"payload":NaN}',
        '{"payload":"a"},{"payload":"b"}',
        '{"payload":"a"}]{}',
        "null      ",
    ]
    edge_cases += [
        encode_envelope('"' * 50_000),
        '{"payload":"\\ud840\\udc00"}',
        '{"payload":"a","payload":"a"}',
    ]
    edge_cases += [
        '{"payload": "null"}',
        '{"payload": ""}',
        '{"payload": "it\'s"}',
        "{'payload':'a'}",
        '{"a":1,}  ',
    ]
    rng = Random(3)
    mutated = [
        text[:position] + insert + text[position + skip :]
        for text, insert, skip in product(
            valid, ["", '"', "\\", "}", ",", "\t", "'", "]"], [0, 1]
        )
        for position in [
            *rng.sample(range(len(text)), 6),
            *range(len(text) - 4, len(text) + 1),
        ]
    ]
    values = {*valid, *edge_cases, *mutated}
    decoded_df = extract_payload(
        frame(spark, [(value,) for value in values], "msg_value string")
    )
    actual = {
        value: result
        for value, *result in to_sorted_rows(
            decoded_df.select("msg_value", "line_text", "reason")
        )
    }
    assert actual == {value: list(_decode(value)) for value in values}
