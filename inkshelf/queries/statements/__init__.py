"""Database workload analysis: executed statements, their clients and their execution cost."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkshelf.jobs.audit import log_entries, parse_log
from inkshelf.plans import statements
from inkshelf.sources.schemas import REQUESTS, STATEMENT_STATS
from inkshelf.sources.warehouse import Warehouse


def parse_statement_log(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse the text log into typed entries, joining continuation lines and quarantining unmatched lines."""
    return parse_log(Warehouse(spark, data_dir).branch(out_dir)).rows


def statement_executions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each logged statement to its duration, handling interleaved sessions."""
    return statements.extract_executions(log_entries(Warehouse(spark, data_dir))).drop(
        "error_message"
    )


def slow_statements(
    spark: SparkSession, data_dir: str, at_least_ms: int = statements.SLOW_MS
) -> DataFrame:
    """Return statements that took ``at_least_ms`` or longer (one second by default), and who ran them."""
    return statement_executions(spark, data_dir).filter(
        F.col("duration_ms") >= at_least_ms
    )


def application_statements(
    spark: SparkSession, data_dir: str, app: str = statements.DASHBOARD_APP
) -> DataFrame:
    """Return every statement run by one client application, with the error message if it failed."""
    executions_df = statements.extract_executions(
        log_entries(Warehouse(spark, data_dir)), app
    )
    return executions_df.drop("log_file", "pid", "app")


def statement_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate calls and duration per fingerprint, with literals replaced by numbered placeholders."""
    return statements.aggregate_by_fingerprint(statement_executions(spark, data_dir))


def full_table_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize unfiltered SELECTs and their duration per user, application and table."""
    return statements.find_unfiltered_reads(statement_executions(spark, data_dir))


def hourly_service_and_database_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare hourly service requests and errors with database statement counts and duration."""
    requests_df = Warehouse(spark, data_dir).read(REQUESTS)
    return statements.compute_hourly_load(
        requests_df, statement_executions(spark, data_dir)
    )


def top_statement_shapes(
    spark: SparkSession, data_dir: str, limit: int = 10
) -> DataFrame:
    """Return the fingerprints with the highest total execution time, excluding monitoring queries."""
    return statements.get_top_by_total_time(
        Warehouse(spark, data_dir).read(STATEMENT_STATS), limit
    )


def worst_cache_hit_statements(
    spark: SparkSession, data_dir: str, limit: int = 10
) -> DataFrame:
    """Return the fingerprints with the most blocks read from disk, with their cache hit ratio."""
    return statements.get_top_by_disk_reads(
        Warehouse(spark, data_dir).read(STATEMENT_STATS), limit
    )
