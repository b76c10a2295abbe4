"""Generate a small archive of edge cases: nulls, duplicates, ties, a hot key and text that needs escaping.

All data is synthetic, including the personal details and the deliberately malformed lines.
"""

import json
import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tillstream.reports.archive import SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}

HOT_KEY_ID = 2**62
FILE_NAMES = [
    "plain.dat",
    "with space.dat",
    "50% a+b [x] {y}.dat",
    "año#1",
    "part-00001-named.dat",
]
ESCAPED_TEXTS = ["b,c", 'say "hi"', "back\\slash\\", "two\nlines", "cr\r\nlf", "#"]
TEXTS = [None, "", " ", "a", "A", "a ", *ESCAPED_TEXTS, "ñ", "😀", "￮"]
REGIONS = [None, "", "North", "North", "NORTH", "North ", "Río", "Río", "a/b=c"]
STATUSES = ["placed", "preparing", "on the way", "delivered", "canceled"] * 3 + [
    None,
    "",
    "cancelled",
    "Delivered",
]
EMAILS = [
    None,
    "",
    "a+b@mail.test",
    "a@mail.invalid",
    "a@mail.test\n",
    " a@mail.test",
    "A@mail.test",
    "a@mail.test",
]
EDGE_CASE_TIMESTAMPS = [
    None,
    "",
    "now",
    "31/01/2026 10:00",
    "2026-02-30",
    "2026-01-01",
    "1969-12-31T23:59:59",
]
PRICES = [None, 0.0, -1.5, 2.25, 2.25, 1e21, 0.1 + 0.2, float("nan"), float("inf")]
JSON_VALUES = [
    None,
    7,
    -7,
    "7",
    "x",
    1.5,
    1e30,
    2**63,
    True,
    "",
    "ñ\n",
    [1],
    {"a": None},
]
MALFORMED_JSON_LINES = [
    "",
    "  ",
    "null",
    "7",
    '"{}"',
    "[{}]",
    '{"a": 1',
    '{"a": 1} x',
    '{"a": 1}{"a": 2}',
    "{'a': 1}",
]
CSV_FIELDS = [
    "",
    "7",
    "-7",
    "+7",
    " 7",
    "1.5",
    "3000000000",
    "2026-02-30",
    "2026-02-03",
    '"a,""b"""',
    '""',
    "true",
]


def write_edge_case_archive(output_dir: Path, size: int = 240, seed: int = 0) -> str:
    """Write each archive table with about `size` rows and return the output directory."""
    generator = _EdgeCaseGenerator(random.Random(seed), size)
    tables = {
        "order_feed": generator.feed(generator.order),
        "status_feed": generator.feed(generator.event),
        "customer_feed": generator.feed(generator.customer),
        "employee_feed": generator.feed(generator.employee),
        "product_feed": generator.feed(generator.product),
        "catalog_base": [
            (n, generator.pick(TEXTS), generator.pick(PRICES), "current")
            for n in range(size // 8)
        ],
        "catalog_changes": generator.catalog_changes(),
        "raw_json_lines": [(n, *generator.json_line()) for n in range(size)],
        "raw_csv_lines": [(n, *line) for n, line in enumerate(generator.csv_lines())],
        "franchise_customer_feed": generator.feed(generator.customer),
        "franchise_employee_feed": generator.feed(generator.employee),
    }
    for name, rows in tables.items():
        fields = [column.split() for column in SCHEMAS[name].split(",")]
        schema = pa.schema(
            [(field, ARROW_TYPES[data_type]) for field, data_type in fields]
        )
        records = [dict(zip(schema.names, row, strict=True)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


class _EdgeCaseGenerator:
    def __init__(self, rng: random.Random, size: int):
        self.chance = rng
        self.pick = rng.choice
        self.size = size

    def sometimes(self, edge_cases: list, default, share: float = 0.12):
        return self.pick(edge_cases) if self.chance.random() < share else default

    def key(self) -> int:
        return self.sometimes([HOT_KEY_ID], self.chance.randrange(-3, 45), share=1 / 3)

    def moment(self) -> datetime:
        day = self.pick([0, 1, 2, 3, 4, 7, 30, 31, 90, 150, 151, 152, 154])
        return datetime(2026, 1, 1) + timedelta(
            days=day, seconds=self.pick([0, 0, 1, 59, 3600, 86399])
        )

    def time_text(self) -> str | None:
        iso_timestamp = self.moment().isoformat(self.pick("T ")) + self.pick(
            ["", "", "Z", ".000001", "-03:00"]
        )
        return self.sometimes(EDGE_CASE_TIMESTAMPS, iso_timestamp)

    def feed(self, make_record) -> list[tuple]:
        records = [make_record() for _ in range(self.size)]
        rows = []
        for fields in records + records[: self.size // 10]:
            wave = self.pick([1, 2, 3])
            landed_at = datetime(2026, 2 * wave, self.pick([1, 2]), tzinfo=UTC)
            rows.append((*fields, wave, self.pick(FILE_NAMES), landed_at))
        return rows

    def order(self) -> tuple:
        flag = self.sometimes([None, "", "y", "Y "], self.pick("YN"))
        return (
            self.sometimes([None], self.key()),
            self.time_text(),
            self.key(),
            self.pick(REGIONS),
            flag,
        )

    def event(self) -> tuple:
        order_id = self.sometimes([None], self.key())
        return (
            order_id,
            self.sometimes(STATUSES, self.pick(STATUSES[:5]), 0.6),
            self.time_text(),
        )

    def customer(self) -> tuple:
        email = self.sometimes(
            EMAILS, f"user{self.chance.randrange(500)}@mail.test", share=0.2
        )
        epoch = int(self.moment().replace(tzinfo=UTC).timestamp())
        operation = self.sometimes(
            [None, "", "delete"], self.pick(["NEW", "UPDATE", "UPDATE", "DELETE"])
        )
        details = (self.sometimes(TEXTS, self.pick(TEXTS[1:]), 0.5) for _ in range(5))
        return self.key(), *details, email, epoch, operation

    def employee(self) -> tuple:
        text_fields = (
            self.pick(TEXTS),
            self.pick([None, "", "xa", "XA", "ñi "]),
            self.pick(TEXTS[:8]),
        )
        salary = self.pick([None, 0, -5, 2**31 - 1])
        hire_date = self.pick([None, date(1999, 12, 31)])
        operation = self.pick(["insert", "update", "delete", "DELETE", "", None])
        return (
            self.sometimes([None], self.key()),
            *text_fields,
            salary,
            hire_date,
            operation,
            self.moment().date(),
        )

    def product(self) -> tuple:
        attrs = (
            self.pick(PRICES),
            self.pick([None, 0, -1, 5]),
            self.pick([None, False, True, True]),
        )
        return (
            self.sometimes([None], self.key()),
            self.pick(TEXTS),
            self.pick(TEXTS[:5]),
            *attrs,
            self.pick(TEXTS),
        )

    def catalog_changes(self) -> list[tuple]:
        operations = ["update", "delete", "new"] * 2 + [None, "", "NEW"]
        changes = [
            (key, self.pick(TEXTS), self.pick(PRICES), self.pick(operations), batch)
            for batch in (1, 2, 3, 4)
            for key in self.chance.sample(range(self.size // 4), self.size // 8)
        ]
        duplicates = [
            (None, "no id", 1.0, "new", 1),
            (900, "twice", 1.0, "new", 1),
            (901, "twice", 1.0, "new", 2),
        ]
        later_changes = [(900, None, 2.0, "update", 2), (901, None, None, "delete", 4)]
        conflicting_changes = [
            (900, None, 3.0, "update", 3),
            (900, None, None, None, 3),
        ]
        return (
            changes + 2 * duplicates + later_changes + conflicting_changes
            if changes
            else []
        )

    def json_line(self) -> tuple:
        feed = self.pick(["orders", "status", "customers"])
        wave = self.pick([1, 2, 3])
        table, make_record = {
            "orders": ("order_feed", self.order),
            "status": ("status_feed", self.event),
            "customers": ("customer_feed", self.customer),
        }[feed]
        fields = dict(
            zip(
                (column.split()[0] for column in SCHEMAS[table].split(",")),
                make_record(),
            )
        )
        extra_field = self.pick(
            ["wave", "line_id", "a.b", "`", "Note", "note", "Ñ", "rescued_data"][
                : 3 * wave
            ]
        )
        fields |= self.sometimes([{extra_field: self.pick(JSON_VALUES)}], {}, share=0.4)
        if wave > 1:
            corrupt_field = self.pick(
                ["order_id", "customer_id", "change_epoch", "zip_code"]
            )
            fields |= self.sometimes(
                [{corrupt_field: self.pick(JSON_VALUES)}], {}, share=0.5
            )
        line = json.dumps(fields, ensure_ascii=self.pick([True, False]))
        return (
            feed,
            wave,
            self.pick(FILE_NAMES),
            self.sometimes(MALFORMED_JSON_LINES, line, 0.25) if wave > 1 else line,
        )

    def csv_lines(self) -> list[tuple]:
        columns = [column.split()[0] for column in SCHEMAS["employee_feed"].split(",")][
            :8
        ] + ["remote", "Salary"]
        lines = []
        for wave in (1, 2, 3) if self.size else ():
            defaults = {column: self.pick(CSV_FIELDS) for column in columns}
            for file in FILE_NAMES[:2]:
                header = self.chance.sample(columns, 8)
                lines.append((wave, file, ",".join(header)))
                for _ in range(
                    self.size // 6 if wave < 3 or file == FILE_NAMES[0] else 0
                ):
                    line = ",".join(
                        self.sometimes(CSV_FIELDS, defaults[name], 0.3 * (wave == 2))
                        for name in header
                    )
                    lines.append(
                        (wave, file, self.sometimes(["", " ", "1,2", f"{line},"], line))
                    )
        return lines
