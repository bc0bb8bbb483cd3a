"""Queries that analysts maintain as Spark SQL files."""

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from inkshelf.catalogue import Catalogue
from inkshelf.jobs.feeds import CHAPTER_FEED
from inkshelf.sources.sql_files import run_sql_file

_HERE = Path(__file__).parent


def manga_preview_sql_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview typed manga rows directly from the raw documents, without writing any table."""
    return run_sql_file(
        spark, _HERE / "manga_preview.sql", Catalogue.open(spark, data_dir).read
    )


def chapters_since_checkpoint_sql_file(
    spark: SparkSession, data_dir: str, job_name: str = CHAPTER_FEED
) -> DataFrame:
    """Summarize the raw chapters pulled since the given job's checkpoint, per manga."""
    return run_sql_file(
        spark,
        _HERE / "chapters_since_checkpoint.sql",
        Catalogue.open(spark, data_dir).read,
        {"job_name": job_name},
    )
