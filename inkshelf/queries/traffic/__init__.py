"""Traffic, latency and error metrics for the read service."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from inkshelf.catalogue import Catalogue
from inkshelf.clock import AS_OF
from inkshelf.plans import traffic


def request_volume_24h(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Count requests per path over the last 24 hours, busiest first."""
    return traffic.volume(
        Catalogue.open(spark, data_dir).requests, as_of - timedelta(hours=24)
    )


def latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact p50, p95 and p99 latency and the request count per path, slowest first."""
    return traffic.compute_latency_percentiles(Catalogue.open(spark, data_dir).requests)


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate latency percentiles per path in a single pass, within a rank error of 0.01%."""
    return traffic.estimate_latency_percentiles(
        Catalogue.open(spark, data_dir).requests
    )


def error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the error count and percentage per path, highest first."""
    return traffic.error_rates(Catalogue.open(spark, data_dir).requests)


def trace_request(
    spark: SparkSession, data_dir: str, request_id: str | None = None
) -> DataFrame:
    """Return all audit rows for a request ID, defaulting to the slowest request."""
    return traffic.get_request_trace(
        Catalogue.open(spark, data_dir).requests, request_id
    )


def hourly_request_counts(
    spark: SparkSession,
    data_dir: str,
    start: datetime = AS_OF - timedelta(days=14),
    end: datetime = AS_OF + timedelta(days=1),
) -> DataFrame:
    """Count requests, errors and distinct callers per hour in a range, including hours with no traffic."""
    return traffic.count_requests_by_hour(
        Catalogue.open(spark, data_dir).requests, start, end
    )


def route_daily_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily request volume, errors, and mean and p95 latency per route."""
    return traffic.compute_route_health(Catalogue.open(spark, data_dir).requests)


def approx_distinct_callers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct caller and path counts per day and over the whole log."""
    return traffic.estimate_distinct_counts(Catalogue.open(spark, data_dir).requests)


def most_requested_manga(
    spark: SparkSession, data_dir: str, limit: int = 100
) -> DataFrame:
    """Return the most requested manga, with follower counts and the user's follow status."""
    catalogue = Catalogue.open(spark, data_dir)
    return traffic.get_most_requested(catalogue.requests, catalogue.core, limit)
