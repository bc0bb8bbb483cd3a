"""End-to-end CLI tests covering arguments, output tables and exit codes."""

import pytest

from inkshelf.cli import main
from inkshelf.sources import schemas
from inkshelf.sources.warehouse import Warehouse
from tests.builders import (
    chapter,
    collect_column,
    day,
    manga,
    page,
    request,
    collect_rows,
    statistics_page,
    write_table,
)


def test_bootstraps_warehouse_from_raw_captures(spark, tmp_path):
    captures = {
        schemas.MANGA_PAGES: [page(1, manga("m1"))],
        schemas.CHAPTER_PAGES: [page(1, chapter("c1", created=day(6, 1)))],
        schemas.STATISTICS_PAGES: [statistics_page(1, day(6, 1), m1={"follows": 4})],
        schemas.FOLLOW_PAGES: [(*page(1, manga("m1")), 1, "follows")],
    }
    for spec, rows in captures.items():
        write_table(tmp_path / "captures" / f"{spec.name}.parquet", spec, rows)
    root = str(tmp_path / "warehouse")
    assert main(["init", root, "--from", str(tmp_path / "captures")]) == 0
    assert main(["run", root, "--run-time", "2025-07-01"]) == 0

    warehouse = Warehouse(spark, root)
    first_run_rows = collect_rows(warehouse.read(schemas.CORE_MANGA))
    assert collect_rows(
        warehouse.read(schemas.CORE_MANGA), "follows", "is_followed"
    ) == [(4, True)]
    outcomes = collect_column(warehouse.read(schemas.CHECK_RESULTS), "outcome")
    assert len(outcomes) == 38 and set(outcomes) == {"pass", "warn"}

    assert main(["run", root, "--run-time", "2025-07-01"]) == 0
    assert collect_rows(warehouse.read(schemas.CORE_MANGA)) == first_run_rows


def test_init_rejects_missing_directory_and_schema_mismatch(spark, tmp_path, capsys):
    arguments = [
        "init",
        str(tmp_path / "warehouse"),
        "--from",
        str(tmp_path / "exports"),
    ]
    assert main(arguments) == 1
    write_table(
        tmp_path / "exports" / "chapter_responses.parquet", schemas.RAW_MANGA, []
    )
    assert main(arguments) == 1
    assert "chapter_responses: chapter_id must be string" in capsys.readouterr().err
    assert not (tmp_path / "warehouse").exists()


@pytest.mark.parametrize(
    "command, arguments, complaint",
    [
        ("run", ["load_everything"], "unknown job"),
        ("run", ["--mode", "backfill"], "which load"),
        ("run", ["check", "--start", "2025-01-01"], "takes no mode"),
        (
            "run",
            ["load_chapters", "--mode", "backfill", "--max-records", "5"],
            "cut short",
        ),
        ("query", ["manga_list_page", "--param", "limit=101"], "limit"),
        ("query", ["error_rates", "--param", "limit=1"], "takes nothing"),
        ("query", ["error_rates"], "no table api_requests"),
        ("sql", ["absent.sql"], "no SQL file"),
    ],
)
def test_invalid_command_prints_error_and_exits_nonzero(
    warehouse, capsys, command, arguments, complaint
):
    assert main([command, warehouse.root, *arguments]) == 1
    assert complaint in capsys.readouterr().err
