"""Tests for replacing stored rows when the key set is too large to broadcast."""

import pytest

from inkshelf.operators import merging
from inkshelf.sources.schemas import TableSpec
from inkshelf.sources.scratch import materialize
from tests.builders import make_df, collect_rows
from tests.comparison import shuffled_columns

pytestmark = pytest.mark.usefixtures("as_if_large")

NOTES = TableSpec(
    "raw", "notes", "Some notes.", "id int NOT NULL, text string", key=("id",)
)


def test_large_upsert_shuffles_only_keys(spark, warehouse, writes):
    notes = warehouse.table(NOTES)
    notes.replace(make_df(spark, NOTES, [(1, "one"), (2, "two")]))
    notes.upsert(make_df(spark, NOTES, [(2, "again"), (3, "three")]))
    assert collect_rows(notes.read()) == [(1, "one"), (2, "again"), (3, "three")]
    assert shuffled_columns(*writes) & {"id", "text"} == {"id"}


@pytest.mark.parametrize("broadcast", [True, False])
def test_anti_join_matches_duplicate_and_null_keys_across_blocks_and_files(
    spark, monkeypatch, broadcast
):
    if not broadcast:
        monkeypatch.setattr("inkshelf.operators.places.MAX_BROADCAST_BITMAPS", 0)
    stored_df = materialize(
        spark.range(0, 70_000, 1, 2).selectExpr(
            "nullif(id % 1001, 0) AS key", "id AS content"
        )
    )
    excluded_keys_df = spark.range(0, 1001, 3).selectExpr("nullif(id, 0) AS key")
    result_df = merging.anti_join_on_keys(
        stored_df.filter("content >= 5"), excluded_keys_df, ["key"]
    )
    assert collect_rows(result_df) == sorted(
        (row_id % 1001, row_id) for row_id in range(5, 70_000) if row_id % 1001 % 3
    )
    assert ("content" not in shuffled_columns(result_df)) == broadcast


def test_anti_join_falls_back_to_keys_without_unique_row_positions(spark):
    stored_df = materialize(spark.range(2))
    exploded_df = stored_df.selectExpr("explode(array(id, id + 2)) AS id")
    for df, expected in [
        (exploded_df, [1, 2, 3]),
        (stored_df.union(stored_df), [1, 1]),
        (spark.range(2), [1]),
    ]:
        assert collect_rows(merging.anti_join_on_keys(df, spark.range(1), ["id"])) == [
            (row_id,) for row_id in expected
        ]
