import csv

import pytest
from pyspark.sql.functions import col, lit, map_keys, parse_json

from tests.helpers import parse_timestamp, collect_tuples
from tillstream.functions.csv_text import csv_fields, cast_csv_field
from tillstream.functions.json_text import (
    parse_json_fields,
    infer_json_type,
    cast_json_value,
    extract_unknown_fields,
)
from tillstream.functions.paths import get_source_file_name, percent_decode, wave_number
from tillstream.functions.text import ascii_lower, is_blank, unicode_upper
from tillstream.functions.times import (
    epoch_to_timestamp,
    parse_time,
    week_start,
    whole_days_between,
)
from tillstream.session import create_small_df


@pytest.fixture
def check(spark):
    """Return a helper that asserts a column expression maps each input string to its expected value."""

    def check_cases(expression, cases: dict):
        input_df = create_small_df(spark, [(text,) for text in cases], "text string")
        assert (
            dict(
                collect_tuples(
                    input_df.select("text", expression(col("text")).alias("value"))
                )
            )
            == cases
        )

    return check_cases


def test_parse_time_defaults_to_utc_without_offset(check):
    cases = {
        "2026-03-01": parse_timestamp("2026-03-01T00:00"),
        "2026-03-01 10:00:00": parse_timestamp("2026-03-01T10:00"),
        "2026-03-01T10:00:00.250Z": parse_timestamp("2026-03-01T10:00:00.25"),
        "2026-01-01T01:30:00+02:00": parse_timestamp("2025-12-31T23:30"),
    }
    check(parse_time, cases)


def test_parse_time_returns_null_for_invalid_input(check):
    time_only = ["10:00:00", "1:00-03:00", "1:00:00-03:00"]
    check(
        parse_time,
        dict.fromkeys(
            [None, "", "now", *time_only, "2026", "01/03/2026 10:00", "2026-02-30"]
        ),
    )


def test_epoch_to_timestamp_returns_null_when_out_of_range(check):
    cases = {
        "-60": parse_timestamp("1969-12-31T23:59"),
        "1780000000000000000": None,
        str(-(2**63)): None,
        None: None,
    }
    check(lambda text: epoch_to_timestamp(text.cast("bigint")), cases)


def test_whole_days_between_truncates_partial_days(check):
    start = parse_time(lit("2026-03-02T23:00:00"))
    cases = {
        "2026-03-03T22:59:59": 0,
        "2026-03-03T23:00:00": 1,
        "2026-03-02T21:00:00": 0,
        "2026-03-01T17:00:00": -1,
        None: None,
    }
    check(lambda text: whole_days_between(start, parse_time(text)), cases)


def test_weeks_start_on_monday(check):
    check(
        lambda text: week_start(text).cast("string"),
        {"2026-01-04": "2025-12-29", "2026-01-05": "2026-01-05"},
    )


def test_text_helpers(check):
    check(ascii_lower, {"AbÑ": "abÑ"})
    check(unicode_upper, {"ñiß ": "ÑISS ", None: None})
    check(is_blank, {"": True, " \t\r": True, " x ": False})


def test_source_file_name_uses_directory_name_for_multipart_files(check):
    cases = {
        "file:/in/orders/a.json": "a.json",
        "file:/in/products/part-00000.parquet": "part-00000.parquet",
        "file:/in/products/part-00000-ab.parquet": "part-00000-ab.parquet",
        "file:/in/products/large.parquet/part-00000-ab.parquet": "large.parquet",
        "file:/in/orders/wave=2/large/part-00000-ab.json": "large",
        "file:/in/orders/wave=2/part-00000-ab.json": "part-00000-ab.json",
        "file:/in/orders/wave=2/a%20b+c%25.json/part-00003-ab.json": "a b+c%.json",
    }
    check(lambda path: percent_decode(get_source_file_name(path)), cases)


def test_wave_number_uses_innermost_wave_directory(check):
    check(
        wave_number,
        {"/wave=1/orders/wave=12/a.json": 12, "/orders/a.json": 0, "/wave=x/a.json": 0},
    )


def test_parse_json_fields_requires_single_valid_object(check):
    # The malformed lines are synthetic test data.
    invalid = [
        "",
        "null",
        "7",
        '"{}"',
        "[{}]",
        '{"a": 1',
        '{"a": 1} x',
        '{"a": 1}]',
        "{},{}",
        "{'a': 1}",
    ]
    invalid += ['{"customer_id":1},null] junk', '{"a": 1},{"0":0}] junk']
    check(
        lambda line: map_keys(parse_json_fields(line)),
        {**dict.fromkeys(invalid), "{}": [], ' {"a": null} ': ["a"]},
    )


def test_extracts_unknown_fields(check):
    # The truncated line is synthetic test data.
    no_extras = [
        '{"id": 1}',
        '{"id": "a\\": b"}',
        '{"id": {"x": 1}}',
        '{"x": null}',
        '{"\\u0069d": 1}',
        '{"x": 1',
        "",
    ]
    extras = {
        '{"id": 1, "ID" : [2]}': '{"ID":[2]}',
        '{"paid": true}': '{"paid":true}',
        '{"\\"id": 1}': '{"\\"id":1}',
    }
    check(
        lambda line: extract_unknown_fields(line, ["id", "a.b"]),
        {**dict.fromkeys(no_extras), **extras},
    )


def test_infers_json_types(check):
    cases = {
        "1": "bigint",
        "1.0": "double",
        "1e3": "double",
        "9223372036854775808": "double",
        '"1"': "string",
        "true": "boolean",
        "{}": "struct",
        "[]": "array",
        "null": None,
    }
    check(lambda text: infer_json_type(parse_json(text)), cases)


@pytest.mark.parametrize(
    ("kind", "cases"),
    [
        (
            "bigint",
            {
                "-7": -7,
                '"7"': 7,
                '" 7"': None,
                "7.0": None,
                '"9223372036854775808"': None,
                "true": None,
            },
        ),
        (
            "string",
            {
                '"a\\u00f1"': "añ",
                "7": "7",
                "false": "false",
                "1.5": None,
                "[]": None,
                "null": None,
            },
        ),
        ("double", {"1.5": 1.5, "2": 2.0, '"2"': None}),
        ("boolean", {"true": True, '"true"': None}),
        ("array", {"[1, 2]": "[1,2]", "{}": None}),
    ],
)
def test_cast_json_value_requires_compatible_type(check, kind, cases):
    check(lambda text: cast_json_value(parse_json(text), kind), cases)


def test_csv_fields_matches_stdlib_csv_reader(check):
    lines = [
        "a,b",
        ",",
        " a , b ,",
        '"a,b","""",""',
        '"x""y",z',
        'a,"' + 'long ""quoted"", ' * 5_000 + '"',
    ]
    check(
        csv_fields,
        {line: [field or None for field in next(csv.reader([line]))] for line in lines},
    )


def test_cast_csv_field_requires_strict_format(check):
    check(
        lambda field: cast_csv_field(field, "int"),
        {"-07": -7, "+7": None, " 7": None, "2147483648": None},
    )
    check(
        lambda field: cast_csv_field(field, "date"),
        {"2026-02-03": parse_timestamp("2026-02-03").date(), "2026-2-3": None},
    )
