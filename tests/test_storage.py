"""Tests for stored tables, warehouses, checkpoints and scratch space."""

import re
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from inkshelf.clock import to_micros
from inkshelf.errors import (
    ConstraintViolation,
    EmptyBackfill,
    InkshelfError,
    SchemaMismatch,
    TableNotFound,
)
from inkshelf.queries.staging import merge_staged_chapters
from inkshelf.sources import schemas, scratch, table
from inkshelf.sources.files import FileSystem
from inkshelf.sources.schemas import TableSpec
from tests.builders import chapter, collect_column, day, make_df, collect_rows
from tests.comparison import get_executed_plan, shuffled_columns

NOTES = TableSpec(
    "raw", "notes", "Some notes.", "id int NOT NULL, text string", key=("id",)
)


@pytest.fixture
def notes(spark, warehouse):
    notes_table = warehouse.table(NOTES)
    notes_table.replace(make_df(spark, NOTES, [(1, "one"), (2, "two")]))
    return notes_table


def test_upsert_replaces_whole_rows_and_preserves_earlier_snapshots(spark, notes):
    snapshot_df = notes.read()
    notes.upsert(make_df(spark, NOTES, [(2, "again"), (3, "three")]))
    write_result = notes.upsert(make_df(spark, NOTES, [(2, None)]))
    assert write_result.count == 1
    assert collect_rows(notes.read()) == [(1, "one"), (2, None), (3, "three")]
    assert collect_rows(snapshot_df) == [(1, "one"), (2, "two")]


def test_upsert_rechecks_new_keys_after_concurrent_commit(spark, notes):
    read_version = notes.version().number
    notes.upsert(make_df(spark, NOTES, [(3, "rival")]), new_to=read_version)
    notes.upsert(make_df(spark, NOTES, [(3, "late")]), new_to=read_version)
    assert collect_rows(notes.read()) == [(1, "one"), (2, "two"), (3, "late")]


def test_filtered_read_excludes_superseded_rows(spark, notes):
    for text in ("middle", "last"):
        notes.upsert(make_df(spark, NOTES, [(2, text)]))
    assert collect_rows(notes.read().filter("text != 'last'")) == [(1, "one")]


@pytest.mark.parametrize(
    "columns, rows, error",
    [
        (NOTES, [(3, "a"), (3, "b")], ConstraintViolation),
        (NOTES, [(None, "a")], ConstraintViolation),
        (NOTES, [], EmptyBackfill),
        ("id int", [(3,)], SchemaMismatch),
        ("id long, text string", [(3, "a")], SchemaMismatch),
    ],
)
def test_rejected_write_leaves_table_unchanged(spark, notes, columns, rows, error):
    with pytest.raises(error):
        notes.write(make_df(spark, columns, rows), "backfill")
    assert collect_rows(notes.read()) == [(1, "one"), (2, "two")]


def test_mid_write_failure_leaves_table_readable(spark, notes):
    failing_df = spark.range(8).selectExpr(
        "int(id) AS id", "if(id < 7, '', raise_error('lost')) AS text"
    )
    with pytest.raises(PySparkException):
        notes.replace(failing_df)
    assert collect_column(notes.read(), "id") == [1, 2]


def test_write_modes(spark, notes):
    notes.write(make_df(spark, NOTES, [(3, "c")]), "manual_run")
    assert collect_column(notes.read(), "id") == [1, 2, 3]
    notes.write(make_df(spark, NOTES, [(4, "d")]), "backfill")
    assert collect_column(notes.read(), "id") == [4]
    with pytest.raises(ValueError, match="write mode"):
        notes.write(make_df(spark, NOTES, [(5, "e")]), "overwrite")


def test_schema_change_blocks_upserts_until_table_is_rebuilt(
    spark, warehouse, notes, tmp_path
):
    extended_spec = replace(NOTES, ddl=f"{NOTES.ddl}, extra int")
    df = make_df(spark, extended_spec, [(1, "one", 1)])
    files_before = set(tmp_path.rglob("*"))
    with pytest.raises(SchemaMismatch, match="extra"):
        warehouse.table(extended_spec).upsert(df)
    assert set(tmp_path.rglob("*")) == files_before
    warehouse.table(extended_spec).replace(df)
    assert collect_rows(warehouse.read(extended_spec)) == [(1, "one", 1)]


@pytest.fixture
def large(spark, warehouse, monkeypatch):
    """Create a table with multiple buckets."""
    monkeypatch.setattr(table, "BUCKET_BYTES", 30_000)
    notes_table = warehouse.table(NOTES)
    notes_table.replace(
        scratch.materialize(
            spark.range(5000).selectExpr("int(id) AS id", "md5(string(id)) AS text")
        )
    )
    return notes_table


def test_upsert_rewrites_only_buckets_with_updated_rows(spark, large, as_if_large):
    buckets = set(large.folders())
    large.upsert(make_df(spark, NOTES, [(-1, "new")]))
    assert len(buckets) > 4 and buckets < set(large.folders())
    large.upsert(make_df(spark, NOTES, [(7, "edited"), (-1, "edited")]))
    assert len(buckets - set(large.folders())) == 1

    assert not re.search("Exchange|Join", get_executed_plan(large.read()))
    assert large.read().count() == 5001 and collect_column(
        large.read().filter("text = 'edited'"), "id"
    ) == [-1, 7]


@pytest.mark.parametrize("most, shuffled", [(100, False), (2, True)])
def test_rows_are_shuffled_only_above_max_buckets_per_task(
    spark, large, writes, monkeypatch, most, shuffled
):
    monkeypatch.setattr(table, "MAX_BUCKETS_PER_TASK", most, raising=False)
    large.upsert(make_df(spark, NOTES, [(row_id, "edited") for row_id in range(100)]))
    assert "text" not in shuffled_columns(*writes)

    expected = collect_rows(large.read())
    large.rewrite()
    assert ("text" in shuffled_columns(*writes)) == shuffled
    assert (
        len(large.folders()) > 4
        and len(expected) == 5000
        and collect_rows(large.read()) == expected
    )
    assert collect_rows(large.lookup(7)) == [(7, "edited")]


def test_lookup_prunes_to_one_bucket_per_write(spark, large):
    large.upsert(
        make_df(spark, NOTES, [(row_id, "edited") for row_id in range(0, 60, 2)])
    )
    for key, expected_lengths in [(7, [32]), (8, [6]), (9, [32]), (-1, [])]:
        result_df = large.lookup(key)
        assert [
            len(text) for text in collect_column(result_df, "text")
        ] == expected_lengths
        assert len({Path(file).parent for file in result_df.inputFiles()}) == 2


def test_small_writes_are_compacted_without_rewriting_base_buckets(
    spark, large, monkeypatch
):
    monkeypatch.setattr(table, "MAX_SMALL_WRITES", 3)
    buckets = set(large.folders())
    for i in range(5):
        large.upsert(make_df(spark, NOTES, [(-1 - i, "new")]))
    assert buckets < set(large.folders()) and len(large.folders()) <= len(buckets) + 3
    expected = collect_rows(large.read())
    large.rewrite()
    assert len(expected) == 5005 and collect_rows(large.read()) == expected
    assert len({Path(file).parent for file in large.lookup(-1).inputFiles()}) == 1


def test_latest_version_is_found_with_few_existence_checks(
    warehouse, notes, monkeypatch
):
    for version in range(2, 70):
        notes.note({"number": version})
        assert (
            notes.version().number == warehouse.table(NOTES).version().number == version
        )
    checked_paths = []
    original_exists = FileSystem.exists
    reopened_table = warehouse.table(NOTES)
    monkeypatch.delattr(FileSystem, "children")
    monkeypatch.setattr(
        FileSystem,
        "exists",
        lambda fs, path: checked_paths.append(path) or original_exists(fs, path),
    )
    assert reopened_table.version().notes == {"number": 69} and len(checked_paths) <= 14


def test_max_tracked_timestamp_does_not_require_a_scan(spark, warehouse, monkeypatch):
    tracked_table = warehouse.table(
        replace(NOTES, ddl="id int, at timestamp", tracked=("at",))
    )
    monkeypatch.delattr(table.StoredTable, "read")
    for rows, expected_max in [
        ([(1, None)], None),
        ([(2, day(3, 1))], day(3, 1)),
        ([(3, day(2, 1))], day(3, 1)),
    ]:
        tracked_table.upsert(make_df(spark, tracked_table.spec, rows))
        assert tracked_table.greatest("at") == (
            expected_max and to_micros(expected_max)
        )


def test_only_first_writer_creates_version_file(spark, tmp_path):
    fs = FileSystem(spark, str(tmp_path))
    path = str(tmp_path / "1" / "version.json")
    assert [fs.create_text(path, text) for text in ("first", "second")] == [True, False]
    assert fs.read_text(path) == "first"


def test_reading_missing_table_raises(warehouse):
    with pytest.raises(TableNotFound):
        warehouse.read(schemas.RAW_MANGA)
    warehouse.table(schemas.RAW_MANGA).create()
    assert warehouse.read(schemas.RAW_MANGA).columns == schemas.RAW_MANGA.columns


def test_concurrent_checkpoint_saves_are_all_persisted(warehouse):
    job_names = [f"job {i}" for i in range(16)]
    with ThreadPoolExecutor(8) as pool:
        list(
            pool.map(
                lambda name: warehouse.checkpoints.save(name, day(1, 1)), job_names
            )
        )
    assert collect_column(warehouse.read(schemas.CHECKPOINTS), "job_name") == sorted(
        job_names
    )


def test_materialization_is_skipped_only_for_simple_scans(notes):
    scan_df = notes.read().filter("id > 1").select("text")
    assert scratch.materialize_unless_scan(scan_df) is scan_df
    counts_df = scratch.materialize_unless_scan(
        scan_df.groupBy("text").agg(F.count("*").alias("uses"))
    )
    assert collect_rows(counts_df) == [("two", 1)]
    assert set(counts_df.inputFiles()).isdisjoint(scan_df.inputFiles())


def test_scratch_path_is_under_session_checkpoint_dir(spark):
    path = scratch.scratch_path(spark, "rows")
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert Path(path).parent.parent == Path(checkpoint_dir)


def test_scratch_scope_deletes_only_its_own_files(spark):
    unscoped_df = scratch.materialize(spark.range(3))
    with scratch.scratch_scope(spark):
        scoped_file = Path(
            urlparse(scratch.materialize(spark.range(3)).inputFiles()[0]).path
        )
        assert scoped_file.exists()
    assert not scoped_file.exists() and unscoped_df.count() == 3


def test_scratch_path_requires_checkpoint_dir_on_a_cluster():
    context = SimpleNamespace(
        applicationId="other", master="yarn", getCheckpointDir=lambda: None
    )
    with pytest.raises(InkshelfError, match="spark.checkpoint.dir"):
        scratch.scratch_path(SimpleNamespace(sparkContext=context, conf={}), "rows")
