"""Tests for the permissive parsers, with line-by-line reference parsing in plain Python."""

import csv
import json
import re
from datetime import date
from itertools import product

from pyspark.sql.functions import ltrim
from pyspark.sql.types import StructType

from tests.helpers import collect_tuples
from tillstream.plans.feeds import CUSTOMERS, EMPLOYEES, get_field_types
from tillstream.session import create_small_df
from tillstream.sources.declared import parse_json_records
from tillstream.sources.json_lines import parse_json_lines

BITS = {"int": 31, "bigint": 63}


def reference_cast(text, data_type):
    if data_type in BITS:
        is_valid = (
            re.fullmatch("-?[0-9]+", text)
            and -(2 ** BITS[data_type]) <= int(text) < 2 ** BITS[data_type]
        )
        return int(text) if is_valid else None
    if data_type == "date":
        try:
            return (
                date.fromisoformat(text)
                if re.fullmatch(r"\d{4}-\d\d-\d\d", text)
                else None
            )
        except ValueError:
            return None
    return text


def reference_parse_line(line, fields, types):
    if not isinstance(fields, dict):
        return *[None] * len(types), "_corrupt_record", {"_corrupt_record": line}
    raw_values = {
        name: value if isinstance(value, str) else json.dumps(value)
        for name, value in fields.items()
    }
    values = {
        name: reference_cast(raw_values[name], types[name])
        for name in types
        if isinstance(fields.get(name), (str, int))
    }
    rescued = {
        name: value
        for name, value in fields.items()
        if value is not None and values.get(name) is None
    }
    return *map(values.get, types), ",".join(sorted(rescued)) or None, rescued or None


def collect_by_line(df):
    return {
        row[0]: (*row[1:-1], row[-1] and json.loads(row[-1]))
        for row in collect_tuples(df)
    }


def test_string_field_accepts_integers_of_any_length_and_trailing_text_marks_record_corrupt(
    spark,
):
    # The malformed line is synthetic test data.
    malformed_line = '{"customer_id":1},null] junk'
    numbers = ["12345678901234567890", "-" + "9" * 60, "12345678901234567890.5", "1e25"]
    lines = [*(f'{{"zip_code":{number}}}' for number in numbers), malformed_line]
    lines_df = create_small_df(spark, enumerate(lines), "id int, text string")
    parsed_df = parse_json_lines(lines_df, "text", {"zip_code": "string"}).select(
        "id", "zip_code", "rescued_fields"
    )
    expected_rescued = [
        (2, None, "zip_code"),
        (3, None, "zip_code"),
        (4, None, "_corrupt_record"),
    ]
    assert sorted(collect_tuples(parsed_df)) == [
        (0, numbers[0], None),
        (1, numbers[1], None),
        *expected_rescued,
    ]


def test_fast_path_matches_full_json_parse(spark):
    # The malformed lines are synthetic test data.
    ids = [
        '"id":7',
        '"id": -7',
        '"id":0',
        '"id":07',
        '"id":null',
        '"id":"7"',
        '"id":1.5',
        f'"id":{2**63}',
        "",
    ]
    names = [
        '"a.b":""',
        '"a.b": "é: {x}, "',
        '"a.b":"\\n"',
        '"a.b":"\t"',
        '"a.b":7',
        '"axb":"x"',
        '"price":2.5',
        "",
    ]
    templates = ["{{{},{}}}", "{{{}, {}}}", "{{{}{}}}", "{{{},{}}} x"]
    lines = [
        template.format(*fields)
        for template in templates
        for fields in product(ids, names)
    ]
    schema = StructType.fromDDL("id bigint, `a.b` string, price double")

    def parse_lines(json_lines):
        records_df = parse_json_records(
            create_small_df(spark, zip(json_lines), "value string"), schema, {}
        )
        return collect_tuples(
            records_df.withColumn("_corrupt_record", ltrim("_corrupt_record"))
        )

    assert parse_lines(lines) == parse_lines(f" {line}" for line in lines)
    assert parse_lines(['{"id":7,"a.b":""}', " "]) == [(7, "", None, None, None)]
