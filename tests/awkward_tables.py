"""Small, skewed tables with frequent data quality issues of every kind. One hot key holds about a third of the rows.

All data, including the malformed records, is synthetic.
"""

import json
from datetime import datetime, timedelta
from random import Random

from tests.support import encode_envelope

# Timestamps span midnight and the hour skipped by New York's daylight saving time transition.
_START_TIMES = (
    datetime(2025, 10, 2, 23, 20),
    datetime(2025, 10, 2, 23, 20),
    datetime(2025, 3, 9, 1, 40),
)
_EDGE_CASE_TIMES = (
    "1899/12/31 23:59",
    "1900/1/1 0:0",
    "1969/12/31 23:58",
    "9999/12/31 23:59",
    "2024/2/29 7:5",
    "2025/2/29 7:05",
    "2025/9/31 24:00",
    "2025/10/1 9:60",
    "2025/10/1 9:075",
    "2025/10/1 9:07:59",
    "2025/10/1 9:07+08",
    "2025/0/0 0:0",
    "9999/99/99 99:99",
    " 2025/10/1 9:07",
    "２０２５/10/1 9:07",
    "2025/10/1",
    "",
)
_EDGE_CASE_NUMBERS = (
    "+7",
    "-7",
    "-0",
    "007",
    "2147483647",
    "-2147483648",
    "2147483648",
    "1.0",
    "1e3",
    "５",
    "+",
    "",
    "3\r",
)
_USERS = ("guest",) * 4 + ("u1", "u2", "u3", "007", "7", " u1", "", "𠀀", "ｚ")
_CITIES = ("Oslo",) * 3 + ("oslo", "Oslo ", "", "null", "上海")
_URLS = ("/index.html",) * 4 + (
    "/a",
    "/A",
    "/a?x=/1",
    "/a/b",
    "/",
    "/?q",
    "/é",
    "/(a,b)",
    "NAN",
    "a",
    "",
)
_URLS += ("/search", "/cart/", "/a\rb")
_EDGE_CASE_ENVELOPES = (
    None,
    "",
    "ping",
    "{}",
    '{"a":"上海"',
    '{"up":170}',
    '{"payload":null}',
    '{"payload":""}',
    '{"payload":40412}',
    '{"payload":123456789012345678901234}',
    '{"payload":true}',
    '{"payload":{"a":[1,"b"]}}',
    '{"Payload":"u1,r,2025-10-1 9:07"}',
    '{"meta":{"payload":"u1,r,2025-10-1 9:07"}}',
    '[{"payload":"u1,r,2025-10-1 9:07"}]',
    '{"payload":"u1,r,2025-10-1 9:07"} {}',
    "{'payload':'u1,r,2025-10-1 9:07'}",
    '"a bare string"',
)


class _RecordGenerator(Random):
    """Generates random records, most of them well formed."""

    def mostly(self, default, edge_cases):
        return self.choice(edge_cases) if self.random() < 0.12 else default

    def moment(self) -> datetime:
        return self.choice(_START_TIMES) + timedelta(
            minutes=self.choice((0, 0, 0, 30, 31, 62)) + self.randrange(12)
        )

    def arrival(self) -> datetime:
        return self.moment() + timedelta(seconds=self.choice((0, 0, 0, 4.999, 5, 10)))

    def time(self, separator: str) -> str:
        ts = self.moment()
        formatted = self.mostly(
            f"{ts.year}/{ts.month}/{ts.day} {ts.hour}:{ts.minute:02d}", _EDGE_CASE_TIMES
        )
        return formatted.replace("/", separator)

    def line(self, delimiter: str, *fields: str) -> str:
        text = delimiter.join(fields)
        truncated = delimiter.join(fields[: self.randrange(len(fields))])
        return self.mostly(
            text,
            (
                truncated,
                text + delimiter * 2,
                f"{text}{delimiter}x",
                delimiter + text,
                delimiter * 3,
            ),
        )

    def number(self, upper_bound: int) -> str:
        return self.mostly(str(self.randrange(upper_bound)), _EDGE_CASE_NUMBERS)

    def request(self) -> str:
        time = self.time("-")
        latency = self.number(2000 if "10-3" in time else 600) + self.mostly(
            "ms", ("", "m", "min", "s")
        )
        return self.line(
            " ",
            time,
            "-",
            self.choice(_USERS),
            self.choice(_URLS),
            latency,
            "-",
            self.number(9000),
        )

    def visit(self) -> str:
        device = self.mostly(f"d{self.randrange(300)}", ("", "u1"))
        province = self.choice(("North", "North", "", "南"))
        user = self.choice(_USERS)
        city = self.choice(_CITIES)
        return self.line(
            ",",
            device,
            user,
            self.time("/"),
            province,
            city,
            "192.0.2.1",
            self.number(50),
        )

    def action(self) -> str:
        return self.line(
            ",",
            self.choice(_USERS),
            self.choice(("r", "r", "w", "W", "d", "other", "")),
            self.time("-"),
        )

    def wrapped(self, payload: str) -> str | None:
        envelope = encode_envelope(payload)
        return self.mostly(
            self.mostly(envelope, (json.dumps({"payload": payload}), envelope[:-3])),
            _EDGE_CASE_ENVELOPES,
        )

    def numbered(self, rows: list[tuple]) -> list[tuple]:
        """Duplicate some rows, then prefix each row with a unique ID. Gaps between IDs vary widely in size."""
        rows = rows + self.choices(rows, k=len(rows) // 10)
        id_pool = [
            *range(-100, len(rows)),
            *(sign * 2**bit for bit in range(12, 62) for sign in (1, -1)),
        ]
        return [
            (row_id, *row) for row_id, row in zip(self.sample(id_pool, len(rows)), rows)
        ]

    def redelivered(self, rows: list[tuple]) -> list[tuple]:
        rows = rows + self.choices(rows, k=len(rows) // 10) + rows[:1] * 40
        return self.sample(rows, len(rows))


def _build_staff_tables(generator: _RecordGenerator) -> dict[str, list]:
    choice = generator.choice
    dept_ids = ("10",) * 4 + ("20", "30", "010", "10 ", "", "M9", "10\r")
    names = (
        "Ann",
        "Ann",
        "Max",
        "ann",
        "",
        '"Lee, Bo"',
        "𠀀",
        "ｚ",
        "Bo\rb",
        "\N{BYTE ORDER MARK}Al",
    )
    sexes = ("M", "M", "F", "F", "m", " M", "Male", "")
    employees = [
        generator.line(
            ",",
            str(generator.randrange(90)),
            choice(names),
            choice(sexes),
            choice(dept_ids),
        )
        for _ in range(120)
    ]
    departments = [
        "10,Dev,A St",
        "10,Dev,Main St",
        "20,Dev,B St,x",
        "30,Mkt,C St",
        ",,D St",
        "40,Idle,E St",
        "50,Cut",
    ]
    people = [
        generator.line("|", choice(names), choice(names), generator.number(90))
        for _ in range(120)
    ]
    lines_by_table = {
        "emp_lines": ["eno,ename,esex,dno", *employees],
        "dept_lines": departments,
        "people_lines": people,
    }
    return {
        name: generator.numbered([(line,) for line in lines])
        for name, lines in lines_by_table.items()
    }


def _build_feed_tables(
    generator: _RecordGenerator, visits: list[str]
) -> dict[str, list]:
    def make_word_row() -> tuple:
        text = generator.line(
            generator.choice(", "),
            *generator.choices((*_CITIES, *_USERS, "a,b", "a\tb", "é", "é"), k=6),
        )
        return generator.arrival(), generator.choice((None, None, "a.txt", "")), text

    return {
        "weblog_lines": generator.numbered(
            [(generator.request(),) for _ in range(600)]
        ),
        "access_lines": generator.numbered(
            [(generator.arrival(), visit) for visit in visits]
        ),
        "word_lines": generator.numbered([make_word_row() for _ in range(150)]),
    }


def _build_topic_tables(
    generator: _RecordGenerator, visits: list[str]
) -> dict[str, list]:
    payload_factories = {
        "actions": generator.action,
        "access": lambda: generator.choice(visits),
        "weblog": generator.request,
        "Actions": generator.action,
    }
    base_offsets = {0: 0, 1: 2**32 - 70, 5: 2**61}
    messages = [
        (
            topic,
            partition,
            base_offset + offset,
            generator.choice((*_USERS, None)),
            generator.wrapped(make_payload()),
            generator.arrival(),
        )
        for topic, make_payload in payload_factories.items()
        for partition, base_offset in base_offsets.items()
        for offset in generator.sample(range(200), 110)
    ]
    messages.append(
        (
            "actions",
            9,
            3,
            None,
            encode_envelope("u1,r,2025-10-1 9:07"),
            generator.arrival(),
        )
    )
    slow_request = encode_envelope("2025-10-02 23:59 - u1 /slow 900ms")
    messages += [
        ("weblog", 9, offset, None, slow_request, generator.arrival())
        for offset in range(30)
    ]

    def make_commit() -> tuple:
        group = generator.choice(("archiver", "archiver", "other"))
        topic = generator.choice(("actions", "actions", "silent"))
        partition = generator.choice((0, 0, 1, 7))
        start = base_offsets.get(partition, 0) + generator.randrange(-20, 220, 20)
        return (
            group,
            topic,
            partition,
            None,
            start,
            start + generator.choice((0, 20, 20, 300, -20)),
            generator.arrival(),
        )

    commits_with_gap = [
        ("skipper", "actions", 0, None, start, start + 20, generator.arrival())
        for start in (0, 100)
    ]
    commits = generator.numbered(
        [*(make_commit() for _ in range(150)), *commits_with_gap]
    )
    return {
        "broker_messages": generator.redelivered(messages),
        "offset_commits": commits,
    }


def _build_keyed_tables(generator: _RecordGenerator) -> dict[str, list]:
    choice = generator.choice
    user_columns = (("info", "city"),) * 4 + (
        ("info", "tier"),
        ("billing", "city"),
        ("a.b/c d", ""),
        ("", "city"),
    )
    versions = {
        (choice(_USERS[:-2]), *choice(user_columns), generator.arrival()): choice(
            _CITIES
        )
        for _ in range(150)
    }
    versions["idle", "info", "tier", generator.arrival()] = "gold"
    versions["payer", "billing", "city", generator.arrival()] = "Oslo"

    def make_cell_key() -> tuple:
        if generator.random() < 1 / 3:
            return "42", "artitle", "engish"
        family = generator.mostly(choice(("artitle", "author")), ("Artitle", "other"))
        return (
            choice(("1", "2", "3", "01", "42")),
            family,
            choice(("engish", "chinese", "body", "state", "name", "")),
        )

    def make_mutation() -> tuple:
        op = generator.mostly(choice(("put", "put", "delete")), ("PUT", None))
        row_key, family, qualifier = make_cell_key()
        cell_key = generator.mostly(
            (row_key, family, qualifier), (("", family, qualifier), (None, None, None))
        )
        return (
            op,
            *cell_key,
            choice(("a", "b", "c", "", None)),
            generator.mostly(generator.arrival(), (None,)),
        )

    cells = {make_cell_key(): choice(("a", "", "tab\there")) for _ in range(40)}
    return {
        "user_city_cells": [
            (*key[:3], value, key[3]) for key, value in versions.items()
        ],
        "blog_cells": [
            (*key, value, generator.arrival()) for key, value in cells.items()
        ],
        "blog_mutations": generator.redelivered(
            generator.numbered([make_mutation() for _ in range(250)])
        ),
    }


def build_tables(seed: int = 1) -> dict[str, list]:
    """Generate the rows of every table, keyed by table name."""
    generator = _RecordGenerator(seed)
    visits = [generator.visit() for _ in range(500)]
    return (
        _build_staff_tables(generator)
        | _build_feed_tables(generator, visits)
        | _build_topic_tables(generator, visits)
        | _build_keyed_tables(generator)
    )
