"""Change feed queries. If staging is not persisted, a row's pull time is used as its ingestion time."""

from collections.abc import Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkshelf.catalogue import Catalogue
from inkshelf.clock import AS_OF
from inkshelf.functions.times import instant
from inkshelf.jobs.feeds import (
    CHAPTER_FEED,
    publish_chapter_notifications,
    publish_manga_notifications,
    list_new_chapters,
    render_documents,
)
from inkshelf.plans import feeds
from inkshelf.sources.schemas import ANNOUNCED_CHAPTERS
from inkshelf.sources.warehouse import Warehouse

_RUN_COLUMNS = ("delivery", "run_at", "previous_run_at")
_SPRING_RUNS = (
    datetime(2025, 4, 1, tzinfo=UTC),
    datetime(2025, 5, 10, tzinfo=UTC),
    AS_OF,
)


def notify_new_chapters(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = AS_OF,
    out_dir: str | None = None,
) -> DataFrame:
    """Publish one message per followed manga, listing chapters ingested since the feed's checkpoint."""
    warehouse = Warehouse(spark, data_dir).branch(out_dir)
    return feeds.assemble_messages(
        publish_chapter_notifications(warehouse, run_time).rows
    )


def notify_new_manga(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = AS_OF,
    watched_tags: Sequence[str] = feeds.WATCHED_TAGS,
    out_dir: str | None = None,
) -> DataFrame:
    """Publish one message per manga with a watched tag ingested since the checkpoint, oldest first."""
    warehouse = Warehouse(spark, data_dir).branch(out_dir)
    published_df = publish_manga_notifications(warehouse, run_time, watched_tags).rows
    messages_df = published_df.drop(*_RUN_COLUMNS).withColumnRenamed(
        "ingested_at", "pulled_at"
    )
    return messages_df.orderBy("pulled_at", "manga_id")


def render_message_documents(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = AS_OF,
    out_dir: str | None = None,
) -> DataFrame:
    """Run both feeds and render their messages as plain and rich JSON webhook payloads."""
    warehouse = Warehouse(spark, data_dir).branch(out_dir)
    publish_chapter_notifications(warehouse, run_time)
    publish_manga_notifications(warehouse, run_time)
    return render_documents(warehouse)


def replay_chapter_feed(
    spark: SparkSession, data_dir: str, hours: int = 2, out_dir: str | None = None
) -> DataFrame:
    """Rewind the feed's checkpoint and return the chapters it would deliver, flagging redeliveries."""
    warehouse = Warehouse(spark, data_dir).branch(out_dir)
    catalogue = Catalogue(warehouse)
    checkpoints = warehouse.checkpoints
    original_position = checkpoints.rewind(CHAPTER_FEED, timedelta(hours=hours))
    new_chapters_df = feeds.get_new_chapters(
        catalogue.chapters, catalogue.follows, checkpoints.position(CHAPTER_FEED)
    )
    return feeds.number_chapter_lines(new_chapters_df, catalogue.manga).select(
        "chapter_id",
        "manga_id",
        "line_number",
        "manga_title",
        "chapter_number",
        "chapter_title",
        "published_at",
        "cover_url",
        (F.col("ingested_at") <= instant(original_position)).alias("is_repeat"),
    )


def successive_feed_runs(
    spark: SparkSession,
    data_dir: str,
    run_times: Sequence[datetime] = _SPRING_RUNS,
    out_dir: str | None = None,
) -> DataFrame:
    """Run a new chapter feed repeatedly. The first run emits nothing; later runs emit each chapter once."""
    warehouse = Warehouse(spark, data_dir).branch(out_dir)
    for run_time in run_times:
        list_new_chapters(warehouse, run_time)
    return (
        warehouse.table(ANNOUNCED_CHAPTERS)
        .read()
        .drop("delivery")
        .withColumnRenamed("ingested_at", "pulled_at")
    )
