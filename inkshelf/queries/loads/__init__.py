"""Queries that run a load job and return the resulting table."""

import logging
from collections.abc import Sequence
from contextlib import suppress
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkshelf import clock
from inkshelf.clock import AS_OF
from inkshelf.errors import EmptyBackfill
from inkshelf.functions.times import instant
from inkshelf.jobs.landing import land_pages
from inkshelf.jobs.loading import (
    LoadOptions,
    load_statistics,
    load_windows,
    sync_follows,
)
from inkshelf.operators.merging import label_upsert_actions
from inkshelf.plans import feeds
from inkshelf.plans.resources import CHAPTERS, MANGA, STATISTICS
from inkshelf.sources.schemas import CORE_MANGA, FOLLOWS
from inkshelf.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def _build_load_options(start: str | None, **options) -> LoadOptions:
    return LoadOptions(start=clock.parse_start(start) if start else None, **options)


def load_statistics_job(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = AS_OF,
    out_dir: str | None = None,
) -> DataFrame:
    """Refresh community statistics for all stored manga and return the staging table."""
    warehouse = Warehouse(spark, data_dir).branch(out_dir)
    load_statistics(warehouse, run_time)
    return warehouse.read(STATISTICS.staged)


def sync_follows_job(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = AS_OF,
    mode: str = "incremental",
    out_dir: str | None = None,
) -> DataFrame:
    """Sync the follows table and return its rows labelled as inserted, updated or kept."""
    warehouse = Warehouse(spark, data_dir).branch(out_dir)
    before_df = warehouse.read(FOLLOWS)
    write_result = sync_follows(warehouse, run_time, LoadOptions(mode))
    after_df = label_upsert_actions(before_df, write_result.rows, FOLLOWS.key)
    return after_df.filter("action != 'kept'") if mode == "backfill" else after_df


def upsert_raw_chapters(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert all captured chapters and return the raw rows labelled as inserted, updated or kept."""
    warehouse = Warehouse(spark, data_dir).branch(out_dir)
    before_df = warehouse.read(CHAPTERS.raw)
    write_result = warehouse.table(CHAPTERS.raw).upsert(land_pages(warehouse, CHAPTERS))
    return label_upsert_actions(before_df, write_result.rows, CHAPTERS.raw.key)


def backfill_raw_manga(
    spark: SparkSession,
    data_dir: str,
    start: str = "2021-04-01",
    run_time: datetime = AS_OF,
    out_dir: str | None = None,
) -> DataFrame:
    """Backfill raw manga from ``start`` and return the table, left unchanged if the backfill is empty."""
    warehouse = Warehouse(spark, data_dir).branch(out_dir)
    try:
        load_windows(
            warehouse, MANGA, run_time, _build_load_options(start, mode="backfill")
        )
    except EmptyBackfill as error:
        log.error("%s", error)
    return warehouse.read(MANGA.raw)


def capped_chapter_load(
    spark: SparkSession,
    data_dir: str,
    max_records: int = 250,
    run_time: datetime = AS_OF,
    out_dir: str | None = None,
) -> DataFrame:
    """Return a capped load's chapters and its checkpoint, which only advances past complete windows."""
    warehouse = Warehouse(spark, data_dir).branch(out_dir)
    load_result = load_windows(
        warehouse, CHAPTERS, run_time, LoadOptions(max_records=max_records)
    )
    checkpoint = instant(warehouse.checkpoints.position(CHAPTERS.load_job))
    return load_result.rows.select(
        "chapter_id",
        "manga_id",
        "created_at",
        "window_start",
        checkpoint.alias("checkpoint_at"),
    )


class _SimulatedFailure(Exception):
    pass


def resume_chapter_load(
    spark: SparkSession,
    data_dir: str,
    stop_after_windows: int = 3,
    end: datetime = AS_OF,
    out_dir: str | None = None,
) -> DataFrame:
    """Simulate a failure between a write and its checkpoint, then restart the load to test recovery.

    Returns the stored chapters, each with the last attempt that wrote it, and the final checkpoint.
    """
    warehouse = Warehouse(spark, data_dir).branch(out_dir)

    def inject_failure(window_number: int) -> None:
        if window_number == stop_after_windows:
            raise _SimulatedFailure

    first_attempt_at = clock.now()
    with suppress(_SimulatedFailure):
        load_windows(
            warehouse, CHAPTERS, first_attempt_at, LoadOptions(end=end), inject_failure
        )

    reopened_warehouse = Warehouse(spark, warehouse.root)
    second_attempt_at = clock.now()
    load_windows(reopened_warehouse, CHAPTERS, second_attempt_at, LoadOptions(end=end))

    pulled_at = F.col("pulled_at")
    last_attempt = (
        F.when(pulled_at == second_attempt_at, 2)
        .when(pulled_at == first_attempt_at, 1)
        .otherwise(0)
    )
    checkpoint = instant(reopened_warehouse.checkpoints.position(CHAPTERS.load_job))
    return reopened_warehouse.read(CHAPTERS.raw).select(
        "chapter_id",
        "manga_id",
        last_attempt.alias("last_attempt"),
        checkpoint.alias("checkpoint_at"),
    )
