"""Unit tests for column expressions. The malformed JSON and the log text are synthetic."""

import json
from datetime import UTC, date, datetime
from decimal import Decimal
from urllib.parse import parse_qsl

import pytest
from pyspark.sql import functions as F

from inkshelf.functions import documents, log_lines, numbers, times, urls
from tests.builders import make_df, log_line


@pytest.fixture
def results(spark):
    """Return a helper that evaluates a column expression and maps each input to its output."""

    def evaluate(expression, inputs, data_type="string") -> dict:
        df = make_df(spark, f"value {data_type}", [(value,) for value in inputs])
        return dict(
            zip(inputs, df.select(expression(F.col("value"))).toArrow()[0].to_pylist())
        )

    return evaluate


@pytest.mark.parametrize(
    "parse", [documents.parse_document, documents.parse_tolerantly]
)
def test_parser_accepts_only_a_single_valid_json_object(results, parse):
    invalid = [
        "",
        "null",
        "[]",
        '[{"a":1}]',
        '"x"',
        '{"a":1',
        '{"a":1} x',
        '{"a":1}}',
        '{"a":1}{}',
    ]
    invalid += [
        "{'a':1}",
        '{"a":NaN}',
        '{"a":1,}',
        '{"a":01}',
        '{"a":01.5}',
        '{"a":1.2.3}',
        '{"a":1.5,2.5:1}',
        None,
    ]
    invalid += [
        '{"a":1},"limit":100',
        '{"a":1},"whole":true}',
        '{"a":1},"value":{}',
        '{"a":1},{}',
        '{"a":1}]',
    ]
    expected = {' {"a":1}\n': {"a": "1"}, "{}": {"a": None}, '{"A":1}': {"a": None}}
    expected |= dict.fromkeys(invalid)
    assert results(lambda text: parse(text, "struct<a:string>"), expected) == expected


@pytest.mark.parametrize(
    "parse", [documents.parse_document, documents.parse_tolerantly]
)
def test_type_mismatch_nulls_only_the_affected_value(results, parse):
    text = json.dumps(
        {"list": [1, {"k": "a"}, '{"k":"b"}', [], {"k": 2}], "map": [], "last": True}
    )
    schema = "struct<list:array<struct<k:string>>, map:map<string,string>, last:string>"
    assert results(lambda value: parse(value, schema), [text])[text] == {
        "list": [None, {"k": "a"}, None, None, {"k": "2"}],
        "map": None,
        "last": "true",
    }


@pytest.mark.parametrize(
    "parse", [documents.parse_document, documents.parse_tolerantly]
)
def test_numeric_literals_are_preserved_verbatim(results, parse):
    literals = [
        "7",
        "-7",
        "10.10",
        "1e2",
        "-0.5E+07",
        "0.12345678901234567890123",
        "1e400",
        "9" * 50,
    ]
    expected = {
        f'{{"s":"\\\\\\":1.0,", "n" : {number} }}': {"s": '\\":1.0,', "n": number}
        for number in literals
    }
    large_json = json.dumps({"list": [1, "\\", 2.5] * 50_000 + [3] * 100_000})
    expected[large_json[:-1] + ', "n": 1.50}'] = {"s": None, "n": "1.50"}
    assert (
        results(lambda text: parse(text, "struct<s:string, n:string>"), expected)
        == expected
    )


def test_timestamps_require_a_valid_datetime_and_utc_offset(results):
    ten_am_utc = datetime(2024, 2, 29, 10, tzinfo=UTC)
    expected = {
        "2024-02-29T10:00:00+00:00": ten_am_utc,
        "2024-02-29T10:00:00Z": ten_am_utc,
        "2024-02-29T15:30:00+05:30": ten_am_utc,
        "2024-02-29T02:00:00-0800": ten_am_utc,
        "2024-02-29T10:00Z": ten_am_utc,
        "2024-02-29T10:00:00.25Z": ten_am_utc.replace(microsecond=250_000),
        "2023-02-29T10:00:00+00:00": None,
        "2024-02-29T25:00:00+00:00": None,
        "2024-02-29T10:00:00": None,
        "2024": None,
        "now": None,
        "": None,
    }
    assert results(documents.as_timestamp, expected) == expected


def test_ratings_are_rounded_from_exact_decimal_values(results):
    expected = {
        '{"r":8.255}': Decimal("8.26"),
        '{"r":8.2549999999999999999}': Decimal("8.25"),
        '{"r":"-1.005"}': Decimal("-1.01"),
        '{"r":999.994}': Decimal("999.99"),
        '{"r":999.995}': None,
        '{"r":"NaN"}': None,
    }

    def parse_rating(text):
        return documents.as_rating(
            documents.parse_document(text, "struct<r:string>")["r"]
        )

    assert results(parse_rating, expected) == expected


def test_ints_and_booleans_convert_strictly(results):
    ints = {
        "-2147483648": -(2**31),
        "2147483648": None,
        "1.5": None,
        "": None,
        "true": None,
    }
    assert results(documents.as_int, ints) == ints
    booleans = {"true": True, "false": False, "1": None, "maybe": None, "": None}
    assert results(documents.as_boolean, booleans) == booleans


def test_percentages_round_half_up_without_precision_loss(results):
    max_long = 2**63 - 1
    expected = {
        (1, 16): Decimal("6.3"),
        (-1, 16): Decimal("-6.3"),
        (10**15 - 1, 2 * 10**18): Decimal("0.0"),
        (10**15, 2 * 10**18): Decimal("0.1"),
        (max_long, max_long): Decimal("100.0"),
        (0, 0): None,
    }
    actual = results(
        lambda v: numbers.percent(v["a"], v["b"]), expected, "struct<a:long,b:long>"
    )
    assert actual == expected


def test_hours_and_dates_are_utc_before_and_after_the_epoch(results):
    timestamps = [
        datetime(year, 12, 31, 23, 59, 59, 999_999, tzinfo=UTC) for year in (1969, 2024)
    ]
    hours = results(times.utc_hour, timestamps, "timestamp")
    assert hours == {
        ts: ts.replace(minute=0, second=0, microsecond=0) for ts in timestamps
    }
    dates = results(times.utc_date, timestamps, "timestamp")
    assert list(dates.values()) == [date(1969, 12, 31), date(2024, 12, 31)]


def test_query_string_decoding_matches_urllib(results):
    queries = [
        "a=1&a=2",
        "a",
        "A=1",
        "%61=x+y",
        "a=b=c",
        "a=%26%3D",
        "a=Caf%C3%A9",
        "a=5%",
        "a=%zz%4",
    ]
    expected = {
        query: dict(parse_qsl(query, keep_blank_values=True)).get("a")
        for query in queries
    }
    assert (
        results(
            lambda query: urls.get_query_parameter(urls.parse_query_string(query), "a"),
            queries,
        )
        == expected
    )


def test_routes_match_full_paths(results):
    expected = {
        "/manga": "/manga",
        "/manga/x": "/manga/{id}",
        "/manga/chapters": "/manga/{id}",
    }
    expected |= {"/manga/x/chapters": "/manga/{id}/chapters"}
    expected |= dict.fromkeys(
        ["/manga/", "/manga/x/", "/manga//chapters", "/Health", None], "other"
    )
    assert results(urls.route_of, expected) == expected


def test_fingerprint_replaces_literals_with_sequential_placeholders(results):
    expected = {
        "SELECT t1.a, -2.50 WHERE b = 'it''s 5' AND c = $1": "SELECT t1.a, -$1 WHERE b = $2 AND c = $1",
        "1 IN (2,3)": "$1 IN ($2,$3)",
        " select\n\t'two\nlines'  ": "select $1",
        "x_1 1.2.3 7.": "x_1 $1.$2 $3.",
        "'open 12": "'open $1",
        "'" + "long''" * 50_000 + "'": "$1",
        "": "",
    }
    assert results(log_lines.fingerprint, expected) == expected


def test_application_name_is_matched_non_greedily(results):
    apps = ["", "rest api", "  padded ", "a client=b"]
    lines = [log_line("SELECT ' client=x LOG:  y'", app=app) for app in apps]

    def extract_app(line):
        return log_lines.parse_prefix_fields(
            F.split(log_lines.extract_entry_prefix(line), " ")
        )["app"]

    assert list(results(extract_app, lines).values()) == apps
