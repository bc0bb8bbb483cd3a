"""Helpers for comparing Spark results with DuckDB results over the same Parquet files."""

import json
import math
import re
from contextlib import redirect_stdout
from fractions import Fraction
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

# Columns compared as JSON, ignoring whitespace, escaping and key order.
JSON_COLUMNS = {
    "payload",
    "alt_titles",
    "rating_distribution",
    "plain_json",
    "embed_json",
}


def connect(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(path.stem)
    return connection


def _type_name(dtype: pa.DataType) -> str:
    if pa.types.is_list(dtype):
        return f"list<{_type_name(dtype.value_type)}>"
    if pa.types.is_struct(dtype):
        return str([(field.name, _type_name(field.type)) for field in dtype])
    return "instant" if pa.types.is_timestamp(dtype) and dtype.tz else str(dtype)


def _canonical_json(text: str | None) -> str | None:
    """Normalize JSON so that equal values serialize identically, preserving full numeric precision."""
    try:
        value = json.loads(text, parse_int=Fraction, parse_float=Fraction)
        return json.dumps(
            value, sort_keys=True, default=lambda number: {"exact number": str(number)}
        )
    except (TypeError, ValueError):
        return text


def _values(table: pa.Table, name: str) -> list:
    column = table[name]
    if pa.types.is_timestamp(column.type):
        column = column.cast(pa.int64())
    values = column.to_pylist()
    return (
        [_canonical_json(text) for text in values] if name in JSON_COLUMNS else values
    )


def _sorted_rows(table: pa.Table) -> list[tuple]:
    rows = zip(*[_values(table, name) for name in table.column_names])
    return sorted(
        rows, key=lambda row: repr([v for v in row if not isinstance(v, float)])
    )


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_same_tables(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, order and types match, and that the rows match in any order."""
    actual_schema, expected_schema = (
        [(f.name, _type_name(f.type)) for f in t.schema] for t in (actual, expected)
    )
    assert (
        actual_schema == expected_schema
    ), f"columns {actual_schema} != {expected_schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for left, right in zip(_sorted_rows(actual), _sorted_rows(expected)):
        mismatches = {
            n: (a, b)
            for n, a, b in zip(actual.column_names, left, right)
            if not _values_equal(a, b)
        }
        assert not mismatches, f"row {left[:2]} differs in {mismatches}"


def assert_same_rows(actual: DataFrame, expected: DataFrame) -> None:
    assert_same_tables(actual.toArrow(), expected.toArrow())


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str | Path) -> None:
    with connect(data_dir) as connection:
        assert_same_tables(actual.toArrow(), connection.sql(sql).to_arrow_table())


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def shuffled_columns(*dfs: DataFrame) -> set[str]:
    """Return the names of all columns shuffled in the physical plans of ``dfs``."""
    with redirect_stdout(StringIO()) as plans:
        for df in dfs:
            df.explain("formatted")
    exchange_inputs = re.findall(r"\) Exchange\s+Input.*", plans.getvalue())
    return set(re.findall(r"(\w+)#", " ".join(exchange_inputs)))
