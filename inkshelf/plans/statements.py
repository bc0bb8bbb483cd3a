"""Analytics over the database's text log and its statement counters.

Logs must be processed in order, but can be skewed towards one file or session. Files are therefore
split into slices. A slice never starts on a continuation line, so multiline entries stay intact.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from inkshelf.functions import log_lines
from inkshelf.functions.numbers import percent, sum_or_zero
from inkshelf.functions.times import utc_hour
from inkshelf.operators.ordering import SLICE, slice_groups, top_rows, with_next_value
from inkshelf.operators.shaping import evaluate_once
from inkshelf.plans.traffic import MIN_SERVER_ERROR_STATUS, errors

SLOW_MS = 1000
DASHBOARD_APP = "dashboards"

# Statements that reference this view are monitoring queries.
COUNTERS_VIEW = "pg_stat_statements"

_ORIGIN_COLUMNS = (
    "line_id",
    "log_file",
    "logged_at",
    "pid",
    "user_name",
    "db_name",
    "app",
    "client",
)
_TOTAL_MS_TYPE = "decimal(28,3)"


def _find_prefix(lines: DataFrame) -> DataFrame:
    """Add ``prefix_length`` and ``logged_at``. The latter is null unless ``line`` starts an entry."""
    lines = evaluate_once(
        lines, "prefix", log_lines.extract_entry_prefix(F.col("line"))
    )
    lines = evaluate_once(
        lines, "logged_at", log_lines.parse_prefix_timestamp(F.col("prefix"))
    )
    return lines.withColumn("prefix_length", F.length("prefix")).drop("prefix")


def _parse_prefix(df: DataFrame) -> DataFrame:
    """Add the message and prefix fields. Requires the columns added by ``_find_prefix``."""
    message = F.when(
        F.isnotnull("logged_at"), F.expr("substr(line, prefix_length + 1)")
    )
    df = evaluate_once(df, "message", message)
    df = evaluate_once(df, "words", F.expr("split(left(line, prefix_length), ' ')"))
    return df.withColumns(log_lines.parse_prefix_fields(F.col("words"))).drop(
        "prefix_length", "words"
    )


def parse_log_with_rejects(log: DataFrame) -> DataFrame:
    """Parse a log into one row per entry, plus one per rejected ``line`` with a null ``logged_at``.

    The text is shuffled once, and duplicate rows are dropped within each slice. Only the lines of
    a valid entry are concatenated; continuations of a rejected line remain separate rows.
    """
    is_continuation = F.col("line").startswith("\t")
    sliced = _find_prefix(
        slice_groups(log, ["log_file"], ["line_id"], may_start=~is_continuation)
    )
    window = Window.partitionBy("log_file", SLICE).orderBy("line_id")

    def get_last_line_id(condition: Column) -> Column:
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return F.max(F.when(condition, F.col("line_id"))).over(running_window)

    entry_id = get_last_line_id(F.isnotnull("logged_at"))
    first_id = F.when(
        get_last_line_id(~is_continuation) == entry_id, entry_id
    ).otherwise(F.col("line_id"))
    with_ids = sliced.withColumns(
        {"first_id": first_id, "previous_id": F.lag("line_id").over(window)}
    )
    merged_lines = (
        with_ids.filter("previous_id IS DISTINCT FROM line_id")
        .groupBy("log_file", SLICE, "first_id")
        .agg(
            log_lines.join_entry_lines(
                F.sort_array(F.collect_list(F.struct("line_id", "line")))["line"]
            ).alias("line"),
            F.max("logged_at").alias("logged_at"),
            F.max("prefix_length").alias("prefix_length"),
        )
    )
    return _parse_prefix(merged_lines.withColumnRenamed("first_id", "line_id"))


def parse_entries(log: DataFrame) -> DataFrame:
    """Parse a text log into sliced entries, dropping rejected lines."""
    return parse_log_with_rejects(log).filter("logged_at IS NOT NULL")


def slice_entries(entries: DataFrame) -> DataFrame:
    """Split previously parsed entries into slices."""
    return slice_groups(entries, ["log_file"], ["line_id"], may_start=F.lit(True))


def extract_executions(entries: DataFrame, app: str | None = None) -> DataFrame:
    """Extract statements with their duration and error from sliced ``entries``, optionally for one ``app``.

    Unless the duration is logged inline before the statement, the duration or error can only appear
    in the next entry from the same process.
    """
    message = F.col("message")
    is_log = F.col("level") == "LOG"
    entries = evaluate_once(
        entries, "opening", F.length(log_lines.extract_statement_prefix(message))
    )
    is_statement = is_log & (F.col("opening") > 0)
    if app is not None:
        is_statement &= F.col("app") == app
    outcome = F.struct(
        F.when(is_log, log_lines.extract_standalone_duration(message)).alias(
            "duration_ms"
        ),
        F.when(F.col("level") == "ERROR", message).alias("error_message"),
    )
    classified = entries.select(
        *_ORIGIN_COLUMNS,
        SLICE,
        F.when(is_statement, F.expr("substr(message, opening + 1)")).alias("statement"),
        log_lines.extract_inline_duration(message).alias("inline_ms"),
        outcome.alias("outcome"),
    )
    paired = with_next_value(
        classified,
        ["log_file", "pid"],
        "line_id",
        "outcome",
        wanted=F.isnotnull("statement"),
    )
    return paired.selectExpr(
        *_ORIGIN_COLUMNS,
        "statement",
        "coalesce(inline_ms, next.duration_ms) AS duration_ms",
        "next.error_message",
    )


def aggregate_by_fingerprint(executions: DataFrame) -> DataFrame:
    """Aggregate call counts and durations by statement fingerprint."""
    fingerprint = log_lines.fingerprint(F.col("statement")).alias("fingerprint")
    total_ms = F.sum("duration_ms")
    timed_calls = F.count("duration_ms")
    return executions.groupBy(fingerprint).agg(
        F.count("*").alias("calls"),
        timed_calls.alias("timed_calls"),
        total_ms.alias("total_ms"),
        F.try_divide(total_ms.cast("double"), timed_calls).alias("mean_ms"),
        F.max("duration_ms").alias("max_ms"),
    )


def find_unfiltered_reads(executions: DataFrame) -> DataFrame:
    """Summarize SELECTs that have neither WHERE nor LIMIT by user, application and first table.

    Matching uses the statement fingerprint, so keywords inside string literals are ignored.
    """
    selects = executions.filter(F.col("statement").rlike(r"(?i)\bselect\b"))
    normalized = evaluate_once(
        selects, "shape", F.lower(log_lines.fingerprint(F.col("statement")))
    )
    return (
        evaluate_once(
            normalized, "table_name", log_lines.extract_full_scan_table(F.col("shape"))
        )
        .filter("table_name IS NOT NULL")
        .groupBy("user_name", "app", "table_name")
        .agg(
            F.count("*").alias("statements"),
            F.sum("duration_ms").alias("total_ms"),
            F.max("logged_at").alias("last_run_at"),
        )
    )


def timed_lines(log: DataFrame) -> DataFrame:
    """Return the lines that report a duration. Each is parsed independently, so partial logs work."""
    line, message = F.col("line"), F.col("message")
    candidates = log.filter(line.contains(" LOG:  duration: "))
    entries = _parse_prefix(_find_prefix(candidates)).filter("logged_at IS NOT NULL")
    duration = F.coalesce(
        log_lines.extract_standalone_duration(message),
        log_lines.extract_inline_duration(message),
    )
    timed = evaluate_once(
        entries, "duration_ms", F.when(F.col("level") == "LOG", duration)
    )
    return timed.dropna(subset="duration_ms").select(
        "line_id", "logged_at", "app", "duration_ms"
    )


def _count_slow() -> Column:
    return F.count_if(F.col("duration_ms") >= SLOW_MS)


def hourly_durations(timed: DataFrame) -> DataFrame:
    return timed.groupBy(utc_hour("logged_at").alias("hour_start"), "app").agg(
        F.count("*").alias("durations"),
        _count_slow().alias("slow_durations"),
        F.sum("duration_ms").alias("total_ms"),
        F.max("duration_ms").alias("max_ms"),
    )


def compute_hourly_load(requests: DataFrame, executions: DataFrame) -> DataFrame:
    """Compute service and database load metrics for each hour in which either had activity."""
    service_events = requests.select(
        utc_hour("ts").alias("hour_start"), "id", "status_code"
    )
    db_events = executions.select(
        utc_hour("logged_at").alias("hour_start"), "line_id", "app", "duration_ms"
    )
    dashboard_duration = F.when(F.col("app") == DASHBOARD_APP, F.col("duration_ms"))
    return (
        service_events.unionByName(db_events, allowMissingColumns=True)
        .groupBy("hour_start")
        .agg(
            F.count("id").alias("requests"),
            errors(MIN_SERVER_ERROR_STATUS).alias("server_errors"),
            F.count("line_id").alias("statements"),
            _count_slow().alias("slow_statements"),
            sum_or_zero("duration_ms").cast(_TOTAL_MS_TYPE).alias("database_ms"),
            sum_or_zero(dashboard_duration).cast(_TOTAL_MS_TYPE).alias("dashboard_ms"),
        )
    )


def get_top_by_total_time(counters: DataFrame, limit: int) -> DataFrame:
    """Return the top normalized queries by total time, excluding hidden and monitoring statements."""
    workload = counters.filter(~F.col("query").contains(COUNTERS_VIEW))
    return top_rows(
        workload, [F.desc("total_exec_time"), "entry_id"], limit
    ).selectExpr(
        "list_pos",
        "entry_id",
        "query",
        "calls",
        "round(total_exec_time, 2) AS total_ms",
        "round(mean_exec_time, 2) AS mean_ms",
        "row_count",
    )


def get_top_by_disk_reads(counters: DataFrame, limit: int) -> DataFrame:
    """Return the top normalized queries by blocks read from disk, with their cache hit percentage."""
    hits = F.col("shared_blks_hit")
    reads = F.col("shared_blks_read")
    hit_pct = percent(hits, hits.cast("decimal(19,0)") + reads).cast("decimal(24,1)")
    return top_rows(counters, [reads.desc(), "entry_id"], limit).select(
        "list_pos",
        "entry_id",
        "query",
        "calls",
        hits,
        reads,
        hit_pct.alias("cache_hit_pct"),
    )
