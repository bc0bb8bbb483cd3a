"""Tests for batch job guarantees across runs: no data loss, duplicate rows or duplicate notifications."""

import json
from itertools import count

import pytest
from inkshelf.clock import parse_start
from inkshelf.errors import ConstraintViolation
from inkshelf.jobs import audit
from inkshelf.plans import landing
from inkshelf.plans.feeds import assemble_messages
from inkshelf.sources import schemas
from tests.builders import (
    chapter,
    collect_column,
    day,
    make_df,
    manga,
    request,
    collect_rows,
)
from tests.conditions import setting

NOW = day(7, 1)
CHAPTER_URL_PREFIX = "https://catalog.example/chapter/"


@pytest.fixture
def parsed_pages(monkeypatch) -> list[int]:
    """Record the IDs of all pages whose bodies are passed to the parser."""
    page_ids, original_unpack = [], landing.unpack

    def unpack_spy(pages, resource):
        page_ids.extend(collect_column(pages, "page_id"))
        return original_unpack(pages, resource)

    monkeypatch.setattr(landing, "unpack", unpack_spy)
    return page_ids


def test_append_requests_deduplicates_and_rejects_batches_with_null_timestamps(
    spark, warehouse
):
    def append_batch(*events):
        return audit.append_requests(
            warehouse, make_df(spark, schemas.REQUESTS, list(events))
        ).count

    assert append_batch(request(1, query_string=""), request(2, query_string=" ")) == 2
    assert append_batch(request(2, query_string="changed"), request(3), request(3)) == 1
    assert append_batch() == 0
    with pytest.raises(ConstraintViolation, match="ts"):
        append_batch(request(4), request(5, ts=None))
    stored_rows = collect_rows(warehouse.read(schemas.REQUESTS), "id", "query_string")
    assert stored_rows == [(1, None), (2, " "), (3, None)]


def test_append_log_files_preserves_line_order_across_splits_and_batches(
    warehouse, tmp_path
):
    lines_by_file = {
        name: [f"{name} line {n}" for n in range(400)] + ["", "\tend"] for name in "bac"
    }
    (tmp_path / "logs").mkdir()
    with setting("spark.sql.files.maxPartitionBytes", "1000"):
        for batch in ("ba", "c"):
            for name in batch:
                (tmp_path / "logs" / name).write_text("\n".join(lines_by_file[name]))
            audit.append_log_files(warehouse, str(tmp_path / "logs"))
    ordered_lines = [(name, line) for name in "abc" for line in lines_by_file[name]]
    expected = [(line_id, *row) for line_id, row in enumerate(ordered_lines, 1)]
    assert collect_rows(warehouse.read(schemas.STATEMENT_LOG)) == expected
