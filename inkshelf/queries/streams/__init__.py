"""Streaming queries that run until all available captured files are processed."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from inkshelf.clock import AS_OF
from inkshelf.plans.resources import CHAPTERS, MANGA
from inkshelf.sources import schemas
from inkshelf.sources.warehouse import Warehouse
from inkshelf.streaming import audit, pages
from inkshelf.streaming.runner import Stream


def _catch_up(stream: Stream, warehouse: Warehouse, data_dir: str) -> None:
    stream.catch_up(
        warehouse, Warehouse(warehouse.spark, data_dir).export_of(stream.reads)
    )


def stream_land_chapters(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream the chapter pages and return the raw chapters with their source page IDs."""
    warehouse = Warehouse(spark, data_dir).branch(out_dir)
    _catch_up(pages.land_chapters(), warehouse, data_dir)
    raw_df = warehouse.table(CHAPTERS.raw).read(lineage=True)
    return raw_df.select("chapter_id", "manga_id", "pulled_at", "page_id", "payload")


def stream_stage_manga(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = AS_OF,
    out_dir: str | None = None,
) -> DataFrame:
    """Stream the manga pages, including late arrivals, and return staged manga with source page IDs."""
    warehouse = Warehouse(spark, data_dir).branch(out_dir)
    _catch_up(pages.stage_manga(run_time), warehouse, data_dir)
    return warehouse.table(MANGA.staged).read(lineage=True).drop("record_pos")


def stream_refresh_core(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream the statistics batches and return the core reporting table's community statistics."""
    warehouse = Warehouse(spark, data_dir).branch(out_dir)
    _catch_up(pages.refresh_core(), warehouse, data_dir)
    return warehouse.read(schemas.CORE_MANGA).select(
        "manga_id",
        "title",
        "rating_average",
        "rating_bayesian",
        "follows",
        "comments_count",
        "statistics_pulled_at",
        "is_followed",
    )


def stream_chapter_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Emit one alert per new chapter of a followed manga, deduplicated across redelivered pages."""
    warehouse = Warehouse(spark, data_dir).branch(out_dir)
    _catch_up(pages.alert_chapters(), warehouse, data_dir)
    return warehouse.table(schemas.CHAPTER_ALERTS).read()


def stream_hourly_requests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream request events into an audit table and return request and error counts per hour and path."""
    warehouse = Warehouse.at(spark, out_dir)
    _catch_up(audit.count_requests(), warehouse, data_dir)
    return warehouse.table(schemas.HOURLY_REQUESTS).read()


def stream_statement_durations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream the log and return timed and slow statement counts and duration per hour and application."""
    warehouse = Warehouse.at(spark, out_dir)
    _catch_up(audit.time_statements(), warehouse, data_dir)
    return warehouse.table(schemas.HOURLY_DURATIONS).read()
