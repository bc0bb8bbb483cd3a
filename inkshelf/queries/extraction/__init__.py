"""Catalogue extraction planning queries: load windows, pagination, request batches and backlogs."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkshelf.catalogue import Catalogue
from inkshelf.clock import AS_OF
from inkshelf.operators.merging import union_all
from inkshelf.plans import extraction, landing
from inkshelf.plans.resources import CHAPTERS, MANGA, DatedResource, get_dated_resource
from inkshelf.sources.warehouse import Warehouse


def statistics_request_batches(
    spark: SparkSession, data_dir: str, size: int = extraction.IDS_PER_REQUEST
) -> DataFrame:
    """Split all stored manga IDs, in ascending order, into numbered batches for a statistics refresh."""
    return extraction.batch_manga_ids(Warehouse(spark, data_dir).read(MANGA.raw), size)


def stale_statistics_batches(
    spark: SparkSession, data_dir: str, max_age_days: int = 30, as_of: datetime = AS_OF
) -> DataFrame:
    """Batch the IDs of manga with missing, invalid or stale statistics for a partial refresh."""
    catalogue = Catalogue.open(spark, data_dir)
    cutoff = as_of - timedelta(days=max_age_days)
    stale_df = extraction.find_manga_without_fresh_statistics(
        catalogue.read(MANGA.raw), catalogue.statistics, cutoff
    )
    return extraction.batch_manga_ids(stale_df)


def manga_window_counts(
    spark: SparkSession, data_dir: str, end: datetime = AS_OF
) -> DataFrame:
    """Count the manga created in each historical load window, including empty windows."""
    return extraction.count_by_window(
        Warehouse(spark, data_dir).read(MANGA.raw), MANGA.grid(None, end)
    )


def assign_window_pages(
    spark: SparkSession,
    data_dir: str,
    cap: int = extraction.RESULT_CAP,
    end: datetime = AS_OF,
) -> DataFrame:
    """Assign each stored chapter a window in the adaptive plan, and an offset and page within it."""
    raw_df = Warehouse(spark, data_dir).read(CHAPTERS.raw)
    return extraction.window_pages(raw_df, CHAPTERS.key, CHAPTERS.grid(None, end), cap)


def chapter_fetch_requests(
    spark: SparkSession,
    data_dir: str,
    cap: int = extraction.RESULT_CAP,
    end: datetime = AS_OF,
    resource: str = CHAPTERS.name,
) -> DataFrame:
    """Build the page requests for a full reload of chapters or manga, with their expected results."""
    dated_resource = get_dated_resource(resource)
    raw_df = Warehouse(spark, data_dir).read(dated_resource.raw)
    return extraction.build_page_requests(
        extraction.build_adaptive_plan(raw_df, dated_resource.grid(None, end), [cap])
    )


def pending_load_windows(
    spark: SparkSession, data_dir: str, end: datetime = AS_OF
) -> DataFrame:
    """Count pending new and existing records per window since each load job's checkpoint."""
    warehouse = Warehouse(spark, data_dir)

    def count_backlog(resource: DatedResource) -> DataFrame:
        grid = resource.grid(warehouse.checkpoints.position(resource.load_job), end)
        landed_df = landing.extract_latest_records(
            warehouse.read(resource.pages), resource, with_text=False
        )
        backlog_df = extraction.count_backlog_by_window(
            landed_df, warehouse.read(resource.raw), resource.key, grid
        )
        return backlog_df.select(F.lit(resource.load_job).alias("job_name"), "*")

    return union_all(map(count_backlog, (CHAPTERS, MANGA)))
