"""Analytics over the read service's request log.

Sorted reports use the path as a tiebreaker. Most paths tie on the metric, and a sort cannot split
equal keys across partitions.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inkshelf.functions import urls
from inkshelf.functions.numbers import finite_or_null, percent, sum_or_zero
from inkshelf.functions.times import utc_date, utc_hour
from inkshelf.operators.ordering import top_rows
from inkshelf.operators.percentiles import aggregate_with_percentiles
from inkshelf.operators.shaping import evaluate_once
from inkshelf.operators.windows import WindowGrid

MIN_ERROR_STATUS = 400
MIN_SERVER_ERROR_STATUS = 500

LATENCY_PERCENTILES = {"p50_ms": 0.50, "p95_ms": 0.95, "p99_ms": 0.99}

# Distinct counts are exact up to 2 ** 14 values and have a standard error of 0.8% beyond.
_SKETCH_BITS = 14


def errors(min_status: int = MIN_ERROR_STATUS) -> Column:
    return F.count_if(F.col("status_code") >= min_status)


def _duration() -> Column:
    return finite_or_null(F.col("duration_ms")).alias("duration_ms")


def volume(requests: DataFrame, since: datetime) -> DataFrame:
    """Count requests per path after ``since``, sorted by descending count."""
    counts = (
        requests.filter(F.col("ts") > since)
        .groupBy("path")
        .agg(F.count("*").alias("requests"))
    )
    return counts.orderBy(F.desc("requests"), "path")


def compute_latency_percentiles(requests: DataFrame) -> DataFrame:
    """Compute exact latency percentiles and call counts per path, sorted by descending p95."""
    percentiles = aggregate_with_percentiles(
        requests.select("id", "path", _duration()),
        ["path"],
        "duration_ms",
        "id",
        LATENCY_PERCENTILES,
        F.count("*").alias("calls"),
    )
    rounded = percentiles.withColumns(
        {name: F.round(name, 1) for name in LATENCY_PERCENTILES}
    )
    return rounded.orderBy(F.desc_nulls_first("p95_ms"), "path")


def estimate_latency_percentiles(
    requests: DataFrame, rank_error: float = 0.0001
) -> DataFrame:
    """Estimate latency percentiles per path from mergeable sketches, in one pass and without a sort."""
    quantiles = list(LATENCY_PERCENTILES.values())
    estimates = F.percentile_approx(_duration(), quantiles, round(1 / rank_error))
    return requests.groupBy("path").agg(
        *[
            estimates[index].alias(name)
            for index, name in enumerate(LATENCY_PERCENTILES)
        ],
        F.count("*").alias("calls"),
    )


def error_rates(requests: DataFrame) -> DataFrame:
    """Compute the error count, request count and error percentage per path, highest percentage first."""
    counts = requests.groupBy("path").agg(
        errors().alias("errors"), F.count("*").alias("total")
    )
    error_pct = percent(F.col("errors"), F.col("total")).cast("decimal(4,1)")
    return counts.withColumn("error_pct", error_pct).orderBy(
        F.desc("error_pct"), "path"
    )


def get_request_trace(requests: DataFrame, request_id: str | None = None) -> DataFrame:
    """Return all rows for ``request_id``, defaulting to the slowest request."""
    if request_id is not None:
        return requests.filter(F.col("request_id") == request_id)
    durations = requests.select("request_id", "id", _duration()).dropna()
    slowest = (
        durations.orderBy(F.desc("duration_ms"), "id").limit(1).select("request_id")
    )
    return requests.filter(F.col("request_id") == slowest.scalar())


def count_requests_by_hour(
    requests: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Count requests, errors and distinct callers per hour in a range, including hours with no traffic."""
    in_range = requests.filter((F.col("ts") >= start) & (F.col("ts") < end))
    hourly = WindowGrid(start, end, timedelta(hours=1)).tally(
        in_range,
        "ts",
        requests=F.count("*"),
        errors=errors(),
        callers=F.count_distinct("client_ip"),
    )
    return hourly.select(
        F.col("window_start").alias("hour_start"), "requests", "errors", "callers"
    )


def hourly_by_path(requests: DataFrame) -> DataFrame:
    return requests.groupBy(utc_hour("ts").alias("hour_start"), "path").agg(
        F.count("*").alias("requests"), errors().alias("errors")
    )


def compute_route_health(requests: DataFrame) -> DataFrame:
    """Compute daily volume, errors and latency per route, normalizing the manga ids in paths."""
    with_routes = evaluate_once(requests, "route", urls.route_of(F.col("path"))).select(
        "id", "status_code", utc_date("ts").alias("request_date"), "route", _duration()
    )
    return aggregate_with_percentiles(
        with_routes,
        ["request_date", "route"],
        "duration_ms",
        "id",
        {"p95_ms": LATENCY_PERCENTILES["p95_ms"]},
        F.count("*").alias("requests"),
        errors().alias("errors"),
        F.avg("duration_ms").alias("mean_ms"),
    ).select("request_date", "route", "requests", "errors", "mean_ms", "p95_ms")


def estimate_distinct_counts(requests: DataFrame) -> DataFrame:
    """Count requests and estimate distinct callers and paths, per day and overall (``all``).

    The log is scanned once to build daily theta sketches, which are merged for the overall estimates.
    """
    sketch_cols = {"callers": "client_ip", "paths": "path"}

    def build_sketch(column: str) -> Column:
        # Hash first: sketches ignore empty strings, which must count as a value here.
        return F.theta_sketch_agg(
            F.when(F.isnotnull(column), F.xxhash64(column)), _SKETCH_BITS
        )

    daily = requests.groupBy(utc_date("ts").cast("string").alias("day")).agg(
        F.count("*").alias("requests"),
        *[build_sketch(column).alias(name) for name, column in sketch_cols.items()],
    )
    periods = daily.withColumn("period", F.explode(F.array("day", F.lit("all"))))
    default_total_row = requests.sparkSession.range(1).select(
        F.lit("all").alias("period")
    )
    return (
        periods.unionByName(default_total_row, allowMissingColumns=True)
        .groupBy("period")
        .agg(
            sum_or_zero("requests").alias("requests"),
            *[
                F.theta_sketch_estimate(F.theta_union_agg(name, _SKETCH_BITS)).alias(
                    name
                )
                for name in sketch_cols
            ],
        )
    )


def count_requests_by_manga(requests: DataFrame) -> DataFrame:
    """Count GET requests and distinct callers per manga id across the detail and chapters routes."""
    routes = (urls.MANGA_DETAIL, urls.MANGA_CHAPTERS)
    manga_id = F.coalesce(
        *[urls.extract_path_id(F.col("path"), route) for route in routes]
    )
    manga_requests = requests.filter("method = 'GET'").select(
        manga_id.alias("manga_id"), "client_ip"
    )
    return (
        manga_requests.dropna(subset="manga_id")
        .groupBy("manga_id")
        .agg(
            F.count("*").alias("requests"),
            F.count_distinct("client_ip").alias("callers"),
        )
    )


def get_most_requested(requests: DataFrame, core: DataFrame, limit: int) -> DataFrame:
    matched = count_requests_by_manga(requests).join(core, "manga_id")
    report = matched.select(
        "manga_id", "title", "requests", "callers", "follows", "is_followed"
    )
    return top_rows(report, [F.desc("requests"), "manga_id"], limit)
