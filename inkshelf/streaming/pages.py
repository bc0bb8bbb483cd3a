"""Streaming jobs that ingest captured pages.

Each stored row tracks its source page and is overwritten only by a newer row, so the final tables
are the same regardless of how pages are batched, ordered or replayed.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkshelf import clock
from inkshelf.catalogue import Catalogue
from inkshelf.functions.text import chapter_url
from inkshelf.jobs.landing import land_pages, quarantine_rejects
from inkshelf.jobs.reporting import compile_core
from inkshelf.jobs.staging import build_if_missing
from inkshelf.operators.joins import join_batch
from inkshelf.operators.merging import keep_latest_per_key, filter_newer_rows
from inkshelf.plans import feeds, landing, staging
from inkshelf.plans.resources import CHAPTERS, MANGA, STATISTICS, Resource
from inkshelf.sources import schemas
from inkshelf.sources.scratch import materialize
from inkshelf.sources.table import StoredTable
from inkshelf.sources.warehouse import Warehouse
from inkshelf.streaming.runner import Batch, Stream

_ARRIVAL_ORDER = ["page_id", "record_pos"]


def _upsert_newer(table: StoredTable, df: DataFrame) -> None:
    table.upsert(
        filter_newer_rows(df, table.read(lineage=True), table.spec.key, _ARRIVAL_ORDER)
    )


def _stage_valid_records(
    warehouse: Warehouse,
    resource: Resource,
    pages: DataFrame,
    ingested_at: datetime | None = None,
) -> DataFrame:
    """Quarantine rejects and return all valid versions, so a newer invalid record never masks a valid one."""
    records = quarantine_rejects(warehouse, resource, landing.unpack(pages, resource))
    parsed_df = staging.parse_and_validate(records, resource, ingested_at)
    rejected_payload = F.when(F.isnotnull("reason"), F.col("payload"))
    parsed_df = materialize(parsed_df.withColumn("payload", rejected_payload))
    quarantine = warehouse.table(schemas.REJECTED_DOCUMENTS)
    quarantine.upsert(
        keep_latest_per_key(
            parsed_df.filter("reason IS NOT NULL"), quarantine.spec.key, _ARRIVAL_ORDER
        )
    )
    return parsed_df.filter("reason IS NULL").select(
        *resource.staged.columns, *_ARRIVAL_ORDER
    )


def land_chapters() -> Stream:
    """Build a stream that upserts the latest valid record for each chapter into the raw table."""

    def process_batch(warehouse: Warehouse, batch: Batch) -> None:
        _upsert_newer(
            warehouse.table(CHAPTERS.raw), land_pages(warehouse, CHAPTERS, batch.rows)
        )

    return Stream("land_chapters", CHAPTERS.pages, process_batch)


def stage_manga(ingested_at: datetime | None = None) -> Stream:
    """Build a stream that stages the latest valid record for each manga, with the batch's ingestion time."""

    def process_batch(warehouse: Warehouse, batch: Batch) -> None:
        valid_df = _stage_valid_records(
            warehouse, MANGA, batch.rows, ingested_at or clock.now()
        )
        _upsert_newer(
            warehouse.table(MANGA.staged),
            keep_latest_per_key(valid_df, MANGA.staged.key, _ARRIVAL_ORDER),
        )

    def prepare(warehouse: Warehouse) -> None:
        build_if_missing(warehouse, MANGA, ingested_at)

    return Stream("stage_manga", MANGA.pages, process_batch, prepare)


def refresh_core() -> Stream:
    """Build a stream that updates the reporting table with each manga's most recently fetched statistics."""

    def process_batch(warehouse: Warehouse, batch: Batch) -> None:
        order_columns = ["statistics_pulled_at", "page_id"]
        stats_df = _stage_valid_records(warehouse, STATISTICS, batch.rows).drop(
            "record_pos"
        )
        latest_df = keep_latest_per_key(
            stats_df.withColumnRenamed("pulled_at", order_columns[0]),
            ["manga_id"],
            order_columns,
        )
        table = warehouse.table(schemas.CORE_MANGA)
        existing_df = table.read(lineage=True).withColumn(
            "held", F.struct(*order_columns)
        )
        updates_df = existing_df.drop(*latest_df.columns[1:]).join(
            latest_df, "manga_id"
        )
        table.upsert(updates_df.filter(F.struct(*order_columns) > F.col("held")))

    def prepare(warehouse: Warehouse) -> None:
        if not warehouse.has(schemas.CORE_MANGA):
            compile_core(Catalogue(warehouse))

    return Stream("refresh_core", STATISTICS.pages, process_batch, prepare)


def alert_chapters() -> Stream:
    """Build a stream that emits one alert per chapter of a followed manga if the raw table lacks it.

    The stream must process a page before it is loaded into the raw table; after that, its chapters
    are handled by the chapter feed.
    """

    def process_batch(warehouse: Warehouse, batch: Batch) -> None:
        outbox = warehouse.table(schemas.CHAPTER_ALERTS)
        alerted_df = outbox.read().select("manga_id", "chapter_id")
        existing_df = warehouse.table(CHAPTERS.raw).read().select("chapter_id")
        records = landing.select_valid_records(
            landing.unpack(batch.rows, CHAPTERS), CHAPTERS
        )
        incoming_df = staging.stage(records, CHAPTERS).filter(feeds.READABLE)
        followed_df = feeds.filter_followed_chapters(
            incoming_df.select(*alerted_df.columns).distinct(),
            warehouse.read(schemas.FOLLOWS),
        )
        new_chapters_df = join_batch(
            followed_df, existing_df, existing_df.columns, "left_anti"
        )
        new_alerts_df = join_batch(
            new_chapters_df, alerted_df, alerted_df.columns, "left_anti"
        )
        title = feeds.format_message_title(is_single=F.lit(True))
        outbox.append(
            new_alerts_df.withColumns(
                {"message_title": title, "url": chapter_url("chapter_id")}
            )
        )

    return Stream("alert_chapters", CHAPTERS.pages, process_batch)
