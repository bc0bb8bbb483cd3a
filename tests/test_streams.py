"""Tests that streams match batch results regardless of batch boundaries, input order, duplicates or restarts."""

import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from inkshelf.queries.crosscheck import load_duckdb_sql
from inkshelf.sources import schemas
from inkshelf.streaming.audit import count_requests
from inkshelf.streaming.runner import Stream
from tests.builders import collect_column, request, collect_rows, write_table


def test_restart_reads_only_new_files_and_replayed_batch_keeps_its_token(
    warehouse, tmp_path
):
    batches = []

    def record_batch(_, batch):
        batches.append((batch.token, collect_column(batch.rows, "id")))
        if len(batches) == 2:
            raise RuntimeError("stopped for the test")

    stream = Stream("recording", schemas.REQUESTS, record_batch)
    input_dir = tmp_path / "inbox"
    write_table(input_dir / "1.parquet", schemas.REQUESTS, [request(1)])
    stream.catch_up(warehouse, str(input_dir))
    write_table(input_dir / "2.parquet", schemas.REQUESTS, [request(2)])
    with pytest.raises(StreamingQueryException):
        stream.catch_up(warehouse, str(input_dir))
    stream.catch_up(warehouse, str(input_dir))

    first, failed, replayed = batches
    assert (first[1], failed[1]) == ([1], [2])
    assert failed == replayed and first[0] != failed[0] and "None" not in first[0]


def test_running_stream_appends_events_as_they_arrive(warehouse, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    query = count_requests().start(warehouse, str(input_dir), every="100 milliseconds")
    try:
        for row_id in (1, 2):
            write_table(
                tmp_path / "next.parquet",
                schemas.REQUESTS,
                [request(row_id, query_string="")],
            )
            (tmp_path / "next.parquet").rename(input_dir / f"{row_id}.parquet")
            query.processAllAvailable()
            assert collect_column(
                warehouse.read(schemas.HOURLY_REQUESTS), "requests"
            ) == [row_id]
    finally:
        query.stop()
    assert collect_rows(warehouse.read(schemas.REQUESTS), "id", "query_string") == [
        (1, None),
        (2, None),
    ]
