"""Tests for the SQL file and database connectors. The database is Spark's bundled Derby, run in memory."""

import os
from dataclasses import replace
from decimal import Decimal

import pytest

from inkshelf.errors import MissingParameter
from inkshelf.queries.analyst import chapters_since_checkpoint_sql_file
from inkshelf.sources.schemas import TableSpec
from inkshelf.sources.sql_files import run_sql_file
from tests.builders import chapter, day, collect_rows

BOOKS = TableSpec(
    "raw",
    "books",
    "Some books.",
    "id string NOT NULL, number int, title string, tags array<string>, score decimal(5,2), at timestamp",
    key=("id",),
)
BOOK_ROWS = [
    ("", 1, "it's", ["a", None], Decimal("8.26"), day(1, 1)),
    ("7f", 50, None, [], None, None),
    ("zz", 99, "題" * 40_000, None, Decimal("-1.00"), day(2, 2)),
]


def test_error_names_missing_sql_file_or_parameter(spark, warehouse, tmp_path):
    path = tmp_path / "report.sql"
    with pytest.raises(FileNotFoundError, match="report.sql"):
        run_sql_file(spark, path, warehouse.read)
    path.write_text("SELECT :wanted AS user_follows")
    with pytest.raises(MissingParameter, match="wanted"):
        run_sql_file(spark, path, warehouse.read)
    assert collect_rows(run_sql_file(spark, path, warehouse.read, {"wanted": 5})) == [
        (5,)
    ]
