"""Staging table queries: full rebuilds, incremental merges, rejects and late-arriving records."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkshelf.catalogue import Catalogue
from inkshelf.clock import AS_OF
from inkshelf.jobs.landing import land_pages
from inkshelf.jobs.staging import (
    build_if_missing,
    merge_captures,
    rebuild,
    repair_chapters,
)
from inkshelf.operators.merging import label_upsert_actions, union_all
from inkshelf.plans import landing, staging
from inkshelf.plans.resources import CHAPTERS, MANGA, RESOURCES, STATISTICS, Resource
from inkshelf.sources.schemas import REJECTED_DOCUMENTS
from inkshelf.sources.warehouse import Warehouse

# Time of the last staging build, used by queries that examine the following run.
PREVIOUS_BUILD = datetime(2025, 6, 1, tzinfo=UTC)


def stage_manga(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = AS_OF,
    out_dir: str | None = None,
) -> DataFrame:
    """Rebuild staged manga with titles, tags, creators and cover URL; quarantine invalid documents."""
    return rebuild(Warehouse(spark, data_dir).branch(out_dir), MANGA, run_time).rows


def stage_chapters(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = AS_OF,
    out_dir: str | None = None,
) -> DataFrame:
    """Rebuild staged chapters with manga, translation group and timestamps; quarantine invalid documents."""
    return rebuild(Warehouse(spark, data_dir).branch(out_dir), CHAPTERS, run_time).rows


def stage_statistics(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild staged ratings, follower counts and comment counts; quarantine invalid documents."""
    return rebuild(Warehouse(spark, data_dir).branch(out_dir), STATISTICS, None).rows


def staging_rejects(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine and return raw documents that cannot be staged, with the reason and invalid fields."""
    warehouse = Warehouse(spark, data_dir).branch(out_dir)
    rejects_df = union_all(
        staging.get_rejects(warehouse.read(resource.raw), resource)
        for resource in RESOURCES
    )
    return (
        warehouse.table(REJECTED_DOCUMENTS)
        .upsert(rejects_df)
        .rows.drop("pulled_at", "payload")
    )


def _run_incremental_merge(
    warehouse: Warehouse, resource: Resource, built_at: datetime, run_time: datetime
) -> DataFrame:
    """Merge the captured records and label each staged row with its upsert action."""
    before_df, write_result = merge_captures(warehouse, resource, built_at, run_time)
    return label_upsert_actions(before_df, write_result.rows, resource.staged.key)


def merge_staged_chapters(
    spark: SparkSession,
    data_dir: str,
    built_at: datetime = PREVIOUS_BUILD,
    run_time: datetime = AS_OF,
    out_dir: str | None = None,
) -> DataFrame:
    """Merge raw rows pulled since staging's ingestion-time watermark and return the staged chapters."""
    warehouse = Warehouse(spark, data_dir).branch(out_dir)
    return _run_incremental_merge(warehouse, CHAPTERS, built_at, run_time)


def merge_staged_statistics(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge raw rows pulled since staging's pull-time watermark and return the staged statistics."""
    warehouse = Warehouse(spark, data_dir).branch(out_dir)
    return _run_incremental_merge(warehouse, STATISTICS, PREVIOUS_BUILD, AS_OF)


def skipped_late_chapters(
    spark: SparkSession, data_dir: str, built_at: datetime = PREVIOUS_BUILD
) -> DataFrame:
    """Find late-arriving chapters that are missing or stale in staging and that incremental runs skip."""
    catalogue = Catalogue.open(spark, data_dir)
    landed_df = landing.extract_latest_records(catalogue.read(CHAPTERS.pages), CHAPTERS)
    late_df = landed_df.filter(F.col("pulled_at") <= built_at)
    return staging.find_missing_or_stale_chapters(catalogue.chapters, late_df)


def repair_late_chapters(
    spark: SparkSession,
    data_dir: str,
    built_at: datetime = PREVIOUS_BUILD,
    run_time: datetime = AS_OF,
    out_dir: str | None = None,
) -> DataFrame:
    """Merge late-arriving chapters skipped by incremental runs into staging, and return those rows."""
    warehouse = Warehouse(spark, data_dir).branch(out_dir)
    build_if_missing(warehouse, CHAPTERS, built_at)
    late_df = land_pages(warehouse, CHAPTERS).filter(F.col("pulled_at") <= built_at)
    write_result = warehouse.table(CHAPTERS.raw).upsert(late_df)
    return repair_chapters(warehouse, write_result.rows, run_time).rows


def manga_upstream_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged manga that differ from their captured documents, with the changed columns."""
    catalogue = Catalogue.open(spark, data_dir)
    captured_df = staging.stage(
        landing.extract_latest_records(catalogue.read(MANGA.pages), MANGA), MANGA
    )
    return staging.detect_manga_changes(catalogue.manga, captured_df)
