"""Queries that land, validate and summarize captured API pages."""

from pyspark.sql import DataFrame, SparkSession

from inkshelf.jobs.landing import land_pages
from inkshelf.operators.merging import union_all
from inkshelf.plans import follows, landing
from inkshelf.plans.resources import CHAPTERS, MANGA, RESOURCES, STATISTICS
from inkshelf.sources.schemas import FOLLOW_PAGES, REJECTED_CAPTURES
from inkshelf.sources.warehouse import Warehouse


def land_chapter_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the latest captured record per chapter with its manga ID, and quarantine rejects."""
    landed_df = land_pages(Warehouse(spark, data_dir).branch(out_dir), CHAPTERS)
    return landed_df.select(
        "chapter_id",
        "manga_id",
        "page_id",
        "record_pos",
        "pulled_at",
        "created_at",
        "payload",
    )


def land_manga_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the latest captured record per manga with its copy count, and quarantine rejects."""
    warehouse = Warehouse(spark, data_dir).branch(out_dir)
    landed_df = land_pages(warehouse, MANGA, warehouse.read(MANGA.pages).distinct())
    return landed_df.select(
        "manga_id",
        "page_id",
        "record_pos",
        "copies",
        "pulled_at",
        "created_at",
        "payload",
    )


def land_statistics_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the latest captured community statistics per manga, and quarantine rejects."""
    landed_df = land_pages(Warehouse(spark, data_dir).branch(out_dir), STATISTICS)
    return landed_df.select("manga_id", "page_id", "pulled_at", "payload")


def capture_rejects(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid manga and chapter pages and records, and return them with rejection reasons."""
    warehouse = Warehouse(spark, data_dir).branch(out_dir)
    rejects_df = union_all(
        landing.rejected(
            landing.unpack(warehouse.read(resource.pages), resource), resource
        )
        for resource in (MANGA, CHAPTERS)
    )
    return (
        warehouse.table(REJECTED_CAPTURES)
        .upsert(rejects_df.distinct())
        .rows.drop("text")
    )


def load_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pages, exported records and distinct IDs per resource and extraction run."""
    warehouse = Warehouse(spark, data_dir)
    return union_all(
        landing.summarize_runs(warehouse.read(resource.pages), resource)
        for resource in RESOURCES
    )


def extract_personal_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user's latest rating per manga and sync."""
    return follows.ratings(Warehouse(spark, data_dir).read(FOLLOW_PAGES))


def incoming_follows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows a follows sync would write, each with its constraint violation, if any."""
    return follows.extract_incoming_follows(
        Warehouse(spark, data_dir).read(FOLLOW_PAGES)
    )


def follow_sync_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each follows sync's record count against the total reported by the source."""
    return follows.check_sync_completeness(
        Warehouse(spark, data_dir).read(FOLLOW_PAGES)
    )


def follows_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the manga count, rated manga count and first titles of each sync."""
    return follows.summarize_syncs(Warehouse(spark, data_dir).read(FOLLOW_PAGES))
