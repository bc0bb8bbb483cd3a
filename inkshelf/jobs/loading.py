"""Load captured pages into the raw tables and then into staging.

Each load records the last page it processed as a watermark, so the next load reads only newer pages.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkshelf.clock import parse_instant
from inkshelf.errors import EmptyBackfill
from inkshelf.jobs import staging
from inkshelf.jobs.landing import land_pages
from inkshelf.operators.constraints import enforce_constraints
from inkshelf.operators.joins import join_batch
from inkshelf.operators.merging import preserve_existing_columns, keep_latest_per_key
from inkshelf.operators.ordering import sort_key
from inkshelf.operators.paging import Page, get_page
from inkshelf.operators.shaping import repartition_filtered_rows
from inkshelf.plans import follows
from inkshelf.plans.resources import MANGA, STATISTICS, DatedResource
from inkshelf.sources import schemas
from inkshelf.sources.scratch import materialize, materialize_partitions
from inkshelf.sources.table import StoredTable, WriteResult, replaces_table
from inkshelf.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Table metadata keys: the last page read, the timestamp from which pending records were retained,
# and the runs whose raw rows have not been staged yet.
_LAST_PAGE = "last_page"
_KEPT_FROM = "kept_from"
_UNSTAGED = "unstaged_runs"


@dataclass(frozen=True)
class LoadOptions:
    """Options for a load job.

    All fields except ``mode`` apply only to windowed loads. ``start`` overrides the checkpoint and
    ``end`` overrides the run time as the bounds of the range. ``max_records`` limits the load to the
    earliest records. A backfill, or any load with an explicit ``start``, rereads all captures.
    """

    mode: str = "incremental"
    start: datetime | None = None
    end: datetime | None = None
    max_records: int | None = None

    def __post_init__(self):
        if replaces_table(self.mode) and self.max_records is not None:
            raise ValueError(
                "a backfill replaces the table, so it cannot be cut short by max_records"
            )
        if self.max_records is not None and self.max_records < 0:
            raise ValueError("max_records must not be negative")


def load_windows(
    warehouse: Warehouse,
    resource: DatedResource,
    run_time: datetime,
    options: LoadOptions = LoadOptions(),
    after_window: Callable[[int], object] = lambda window_number: None,
) -> WriteResult:
    """Write the records created since the checkpoint to the raw table, one window at a time.

    The checkpoint advances past a window only after its rows are written and ``after_window`` has
    been called with its number; consecutive empty windows share one checkpoint update. A failure in
    between replays that window, which is safe because upserts are idempotent. Records without a
    creation time are assigned to the first window.

    Records beyond the final checkpoint are held in a separate pending table until they are in range.
    A backfill replaces the table in a single write and neither reads nor updates the checkpoint.

    Returns the loaded records, each with its ``window_start``.
    """
    is_backfill = replaces_table(options.mode)
    should_resume = not is_backfill and options.start is None
    checkpoints = warehouse.checkpoints
    raw_table = warehouse.table(resource.raw)
    start = checkpoints.position(resource.load_job) if should_resume else options.start
    grid = resource.grid(start, options.end or run_time)
    if is_backfill and not grid.count:
        raise EmptyBackfill(
            f"refusing to replace {resource.raw.name}: the range is empty"
        )

    records, last_page = _get_pending_records(
        warehouse, resource, grid.start if should_resume else None
    )
    window_number = grid.number_of(F.col("created_at"))
    load_columns = {
        "window_number": window_number,
        "window_start": grid.start_of(window_number),
        "pulled_at": F.lit(run_time),
    }
    in_range = records.withColumns(load_columns).filter("window_number IS NOT NULL")
    batch, partial_window = _take_earliest_records(
        in_range, resource.key, options.max_records
    )
    unstaged_notes = {
        _UNSTAGED: sorted(
            {*raw_table.version().notes.get(_UNSTAGED, []), run_time.isoformat()}
        )
    }
    if is_backfill:
        exported_count = raw_table.write(batch, options.mode, unstaged_notes).count
        log.info(
            "%s: replaced the table with %d records", resource.load_job, exported_count
        )
        return WriteResult(batch, exported_count)

    by_window = materialize_partitions(batch, "window_number")
    versions = count(raw_table.version().number)
    exported_count = (
        enforce_constraints(
            batch, raw_table.spec.key, raw_table.spec.required, raw_table.spec.name
        ).rows
        if by_window
        else 0
    )
    windows_with_updates = (
        _find_windows_with_existing_keys(batch, raw_table) if exported_count else set()
    )
    last_window, last_complete_window = (
        (partial_window, partial_window - 1)
        if partial_window
        else (grid.count, grid.count)
    )
    for window in range(1, last_window + 1):
        if window in by_window:
            version = next(versions)
            raw_table.upsert(
                by_window[window],
                unstaged_notes,
                new_to=None if window in windows_with_updates else version,
            )
        after_window(window)
        checkpoint_time = grid.boundary(min(window, last_complete_window))
        if window == last_window:
            pending = records.filter(
                F.coalesce(
                    F.col("created_at") >= checkpoint_time,
                    F.lit(not last_complete_window),
                )
            )
            notes = {_LAST_PAGE: last_page, _KEPT_FROM: checkpoint_time.isoformat()}
            warehouse.table(resource.waiting).replace(pending, notes=notes)
        if window == last_window or by_window.keys() & {window, window + 1}:
            checkpoints.save(resource.load_job, checkpoint_time)
    log.info(
        "%s: exported %d records from %d windows",
        resource.load_job,
        exported_count,
        last_window,
    )
    return WriteResult(batch, exported_count)


def _find_windows_with_existing_keys(
    batch: DataFrame, raw_table: StoredTable
) -> set[int]:
    """Find the windows that update existing keys in one scan, so insert-only windows can skip the lookup."""
    key = raw_table.spec.key
    existing = join_batch(
        batch.select(*key, "window_number"),
        raw_table.read().select(*key),
        key,
        "left_semi",
    )
    return {
        window for (window,) in existing.select("window_number").distinct().collect()
    }


def _get_pages_after(
    pages: DataFrame, watermark: int | None
) -> tuple[DataFrame, int | None]:
    """Return the pages after ``watermark``, filtered with predicate pushdown, and the latest page ID."""
    new_pages = (
        pages if watermark is None else pages.filter(F.col("page_id") > watermark)
    )
    (last_page,) = new_pages.agg(F.max("page_id")).first()
    return (pages.limit(0), watermark) if last_page is None else (new_pages, last_page)


def _get_pending_records(
    warehouse: Warehouse, resource: DatedResource, resume_at: datetime | None
) -> tuple[DataFrame, int | None]:
    """Return the latest version of each record that may need loading, and the ID of the last page read."""
    pages = warehouse.read(resource.pages)
    pending_table = warehouse.table(resource.waiting)
    notes = pending_table.version().notes if resume_at else {}
    watermark = notes.get(_LAST_PAGE)
    new_pages, last_page = _get_pages_after(pages, watermark)
    if watermark is None:
        return (
            land_pages(warehouse, resource, new_pages).select(
                *pending_table.spec.columns
            ),
            last_page,
        )
    if resume_at < parse_instant(notes[_KEPT_FROM]):
        # The checkpoint was rewound to records that exist only in previously processed pages.
        landed = land_pages(warehouse, resource, pages).filter(
            F.isnotnull("created_at") | (F.col("page_id") > watermark)
        )
    elif last_page > watermark:
        landed = land_pages(warehouse, resource, new_pages)
    else:
        return pending_table.read(), last_page
    combined = pending_table.read().unionByName(
        landed.select(*pending_table.spec.columns)
    )
    return (
        materialize(
            keep_latest_per_key(combined, [resource.key], ["page_id", "record_pos"])
        ),
        last_page,
    )


def _take_earliest_records(
    records: DataFrame, key: str, limit: int | None
) -> tuple[DataFrame, int | None]:
    """Return the earliest ``limit`` records and the window of the first excluded record, if any."""
    if limit is None:
        return records, None
    order_by = [F.unix_micros("created_at"), key]
    candidates = records.select("created_at", key, "window_number")
    cutoff_page = get_page(candidates, order_by, Page(limit=1, offset=limit))
    first_excluded = cutoff_page.select(*order_by, "window_number").first()
    if first_excluded is None:
        return records, None
    micros, record_id, window = first_excluded
    return (
        records.filter(
            sort_key(order_by)
            < sort_key([F.lit(micros).cast("bigint"), F.lit(record_id)])
        ),
        window,
    )


def load_documents(
    warehouse: Warehouse,
    resource: DatedResource,
    run_time: datetime,
    options: LoadOptions = LoadOptions(),
) -> WriteResult:
    """Load manga or chapters into raw, and then into staging.

    Each write to raw marks its run as unstaged, so rows from an interrupted run are staged by the
    next run and cannot be skipped by a timestamp comparison.
    """
    staging.build_if_missing(warehouse, resource)
    result = load_windows(warehouse, resource, run_time, options)
    raw_table = warehouse.table(resource.raw)
    if unstaged_runs := raw_table.version().notes.get(_UNSTAGED):
        unstaged_rows = raw_table.read(lineage=True).filter(
            F.col("pulled_at").isin([parse_instant(run) for run in unstaged_runs])
        )
        staging.merge_documents(
            warehouse,
            resource,
            repartition_filtered_rows(unstaged_rows, resource.key),
            run_time,
        )
        raw_table.note({_UNSTAGED: []})
    return result


def load_statistics(warehouse: Warehouse, run_time: datetime) -> WriteResult:
    """Refresh community statistics for stored manga, ignoring entries for unknown manga."""
    staging.build_if_missing(warehouse, STATISTICS)
    raw_table = warehouse.table(STATISTICS.raw)
    pages, last_page = _get_pages_after(
        warehouse.read(STATISTICS.pages), raw_table.version().notes.get(_LAST_PAGE)
    )
    matched = land_pages(warehouse, STATISTICS, pages).join(
        warehouse.read(MANGA.raw), "manga_id", "left_semi"
    )
    result = raw_table.upsert(
        matched.withColumn("pulled_at", F.lit(run_time)), {_LAST_PAGE: last_page}
    )
    log.info("load_statistics: exported %d records", result.count)
    staging.stage_incrementally(warehouse, STATISTICS, run_time)
    return result


def sync_follows(
    warehouse: Warehouse, run_time: datetime, options: LoadOptions = LoadOptions()
) -> WriteResult:
    """Write the captured follows and ratings, preserving ``followed_at`` for existing follows.

    An upsert never removes a follow; a backfill drops those that are no longer listed.
    """
    table = warehouse.table(schemas.FOLLOWS)
    pages = warehouse.read(schemas.FOLLOW_PAGES)
    watermark = (
        None if replaces_table(options.mode) else table.version().notes.get(_LAST_PAGE)
    )
    _, last_page = _get_pages_after(pages, watermark)
    incoming = materialize(
        follows.extract_incoming_follows(
            pages if watermark is None else _get_affected_sync_pages(pages, watermark)
        )
    )
    warehouse.table(schemas.REJECTED_FOLLOWS).upsert(
        incoming.filter("problem IS NOT NULL")
    )
    valid_follows = preserve_existing_columns(
        incoming.filter("problem IS NULL"),
        table.read(),
        schemas.FOLLOWS.key,
        defaults={"followed_at": F.lit(run_time)},
    )
    result = table.write(valid_follows, options.mode, {_LAST_PAGE: last_page})
    log.info("sync_follows: exported %d follows", result.count)
    return result


def _get_affected_sync_pages(pages: DataFrame, watermark: int) -> DataFrame:
    """Return the pages needed to recompute the follows that pages after ``watermark`` can affect.

    A late-arriving ratings page causes its sync to be reprocessed. The result therefore includes all
    list pages from the start of the oldest sync with a new page, plus all ratings pages of the syncs
    that those list pages belong to.
    """
    sync_ranges = materialize(
        pages.groupBy("sync_id").agg(
            F.min("page_id").alias("first"), F.max("page_id").alias("last")
        )
    )
    (lists_start,) = (
        sync_ranges.filter(F.col("last") > watermark).agg(F.min("first")).first()
    )
    (ratings_start,) = (
        sync_ranges.filter(F.col("last") >= lists_start).agg(F.min("first")).first()
    )
    page_id = F.col("page_id")
    return pages.filter(
        (page_id >= ratings_start)
        & ((page_id >= lists_start) | (F.col("endpoint") == "ratings"))
    )
