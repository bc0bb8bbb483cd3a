"""Change feed jobs. Messages are written to outbox tables for a separate sender to post."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkshelf.catalogue import Catalogue
from inkshelf.clock import parse_instant
from inkshelf.plans import feeds
from inkshelf.sources import schemas
from inkshelf.sources.checkpoints import Checkpoint
from inkshelf.sources.schemas import TableSpec
from inkshelf.sources.table import StoredTable
from inkshelf.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

CHAPTER_FEED = "notify_new_chapters"
MANGA_FEED = "notify_new_manga"
CHAPTER_ROW_FEED = "list_new_chapters"


@dataclass(frozen=True)
class Delivery:
    """The rows that one run appended to the outbox, and the checkpoint it started from."""

    rows: DataFrame
    since: datetime | None


def _format_checkpoint_token(checkpoint: Checkpoint) -> str:
    # The save time distinguishes a checkpoint rewound to a position from one that never advanced.
    return f"{checkpoint.position} saved {checkpoint.saved_at}"


def run_feed(
    warehouse: Warehouse,
    feed_name: str,
    outbox_spec: TableSpec,
    run_time: datetime,
    get_changes_since: Callable[[datetime], DataFrame],
) -> Delivery:
    """Append the changes since the feed's checkpoint to its outbox, then advance the checkpoint.

    The first run only initializes the checkpoint. If the previous run stopped between the two steps,
    the checkpoint is recovered from the outbox metadata, so nothing is delivered twice.
    """
    checkpoints = warehouse.checkpoints
    outbox = warehouse.table(outbox_spec)
    checkpoint = checkpoints.get(feed_name)
    if checkpoint is None:
        log.info("%s: first run, only setting the checkpoint", feed_name)
        checkpoints.save(feed_name, run_time)
        return Delivery(outbox.read().limit(0), None)

    last_delivery = outbox.version().notes.get(feed_name)
    if last_delivery and last_delivery["from"] == _format_checkpoint_token(checkpoint):
        checkpoint = checkpoints.save(feed_name, parse_instant(last_delivery["until"]))

    delivery_id = _get_last_delivery_id(outbox, feed_name) + 1
    changes = get_changes_since(checkpoint.position).withColumns(
        {
            "delivery": F.lit(delivery_id).cast("bigint"),
            "run_at": F.lit(run_time),
            "previous_run_at": F.lit(checkpoint.position),
        }
    )
    metadata = {
        "delivery": delivery_id,
        "from": _format_checkpoint_token(checkpoint),
        "until": run_time.isoformat(),
    }
    write_result = outbox.append(changes, notes={feed_name: metadata})
    checkpoints.save(feed_name, run_time)
    return Delivery(write_result.rows, checkpoint.position)


def _get_last_delivery_id(outbox: StoredTable, feed_name: str) -> int:
    return outbox.version().notes.get(feed_name, {}).get("delivery", 0)


def _forward_deliveries(
    warehouse: Warehouse,
    feed_name: str,
    source: TableSpec,
    target: TableSpec,
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Transform a feed's pending deliveries from the source outbox and append them to the target."""
    source_outbox = warehouse.table(source)
    target_outbox = warehouse.table(target)
    last_forwarded_id = _get_last_delivery_id(target_outbox, feed_name)
    latest_id = _get_last_delivery_id(source_outbox, feed_name)
    pending = source_outbox.read().filter(
        F.col("delivery").between(last_forwarded_id + 1, latest_id)
    )
    return target_outbox.append(
        transform(pending), notes={feed_name: {"delivery": latest_id}}
    ).rows


def publish_chapter_notifications(warehouse: Warehouse, run_time: datetime) -> Delivery:
    """Publish one message per followed manga with new chapters, and return the message lines.

    A message is published only after its lines are stored, or on the next run if interrupted in between.
    """
    catalogue = Catalogue(warehouse)
    lines_spec = schemas.CHAPTER_MESSAGE_LINES

    def build_new_lines(since: datetime) -> DataFrame:
        new_chapters = feeds.get_new_chapters(
            catalogue.chapters, catalogue.follows, since
        )
        return feeds.build_message_lines(new_chapters, catalogue.manga)

    delivery = run_feed(warehouse, CHAPTER_FEED, lines_spec, run_time, build_new_lines)
    _forward_deliveries(
        warehouse,
        CHAPTER_FEED,
        lines_spec,
        schemas.CHAPTER_MESSAGES,
        lambda pending: pending.filter("line_number = 1"),
    )
    return delivery


def publish_manga_notifications(
    warehouse: Warehouse, run_time: datetime, tags: Sequence[str] = feeds.WATCHED_TAGS
) -> Delivery:
    """Publish one message per new manga with a watched tag. With no tags, the checkpoint is unchanged."""
    if not tags:
        log.info("%s: no watched tags, keeping the checkpoint", MANGA_FEED)
        return Delivery(warehouse.table(schemas.MANGA_MESSAGES).read().limit(0), None)

    def build_messages(since: datetime) -> DataFrame:
        return feeds.manga_messages(Catalogue(warehouse).manga, since, tags)

    return run_feed(
        warehouse, MANGA_FEED, schemas.MANGA_MESSAGES, run_time, build_messages
    )


def list_new_chapters(warehouse: Warehouse, run_time: datetime) -> Delivery:
    """Run the chapter feed with one row per chapter, up to ``run_time`` even if it is in the past."""
    catalogue = Catalogue(warehouse)

    def get_new_rows(since: datetime) -> DataFrame:
        ingested_chapters = catalogue.chapters.filter(F.col("ingested_at") <= run_time)
        return feeds.get_new_chapters(ingested_chapters, catalogue.follows, since)

    return run_feed(
        warehouse, CHAPTER_ROW_FEED, schemas.ANNOUNCED_CHAPTERS, run_time, get_new_rows
    )


def render_documents(warehouse: Warehouse) -> DataFrame:
    """Render messages delivered since the last render as webhook payloads, in one outbox per feed."""

    def build_chapter_payloads(lines: DataFrame) -> DataFrame:
        return feeds.build_webhook_payloads(feeds.assemble_messages(lines), "chapters")

    def build_manga_payloads(messages: DataFrame) -> DataFrame:
        return feeds.build_webhook_payloads(messages, "manga")

    chapter_args = (
        CHAPTER_FEED,
        schemas.CHAPTER_MESSAGE_LINES,
        schemas.CHAPTER_DOCUMENTS,
        build_chapter_payloads,
    )
    manga_args = (
        MANGA_FEED,
        schemas.MANGA_MESSAGES,
        schemas.MANGA_DOCUMENTS,
        build_manga_payloads,
    )
    return _forward_deliveries(warehouse, *chapter_args).unionByName(
        _forward_deliveries(warehouse, *manga_args)
    )
