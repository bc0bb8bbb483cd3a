"""Extraction planning: time windows that fit the source API's limits, and id batches."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkshelf.functions.documents import as_timestamp, parse_document
from inkshelf.functions.numbers import integer_divide
from inkshelf.operators.joins import join_batch
from inkshelf.operators.ordering import number_rows
from inkshelf.operators.paging import paginate_groups
from inkshelf.operators.shaping import evaluate_once, repartition_small_input
from inkshelf.operators.windows import BisectionGrid, WindowGrid
from inkshelf.session import get_parallelism

# Source API limits: records per paginated query, records per page, and ids per request.
RESULT_CAP = 10_000
PAGE_SIZE = 100
IDS_PER_REQUEST = 100

MIN_WINDOW = timedelta(hours=1)
_PAGES_PER_STRETCH = 10_000


def extract_creation_times(raw_df: DataFrame, *keep_cols: str) -> DataFrame:
    """Return ``keep_cols`` and each raw document's ``created_at``, which is null if unparseable."""
    document = parse_document(
        F.col("payload"), "struct<attributes:struct<createdAt:string>>"
    )
    extracted_df = evaluate_once(
        repartition_small_input(raw_df), "written", document["attributes"]["createdAt"]
    )
    parsed_df = evaluate_once(
        extracted_df, "created_at", as_timestamp(F.col("written"))
    )
    return parsed_df.select(*keep_cols, "created_at")


def count_by_window(raw_df: DataFrame, grid: WindowGrid) -> DataFrame:
    """Count the documents created in each window. Undated documents count toward the first window."""
    return grid.tally(
        extract_creation_times(raw_df),
        "created_at",
        records=F.count("*"),
        undated=F.count_if(F.isnull("created_at")),
    )


def build_adaptive_plan(
    raw_df: DataFrame, grid: WindowGrid, caps: Sequence[int]
) -> DataFrame:
    """For each cap, bisect windows until their document count is below it or they reach ``MIN_WINDOW``."""
    return BisectionGrid(grid, MIN_WINDOW).plan(
        extract_creation_times(raw_df), "created_at", caps
    )


def build_page_requests(plan_df: DataFrame) -> DataFrame:
    """Build the page requests for a plan. Each window ends with a partial or empty page.

    The API takes a lower bound in whole seconds and rejects offsets at or above the cap. A window
    that cannot be split may have any number of pages, so offsets are generated in parallel chunks.
    """
    chunk_size = _PAGES_PER_STRETCH * PAGE_SIZE
    chunks_df = plan_df.withColumn(
        "first", F.expr(f"explode(sequence(0, records, {chunk_size}))")
    )
    repartitioned_df = chunks_df.repartition(
        get_parallelism(plan_df.sparkSession), "window_start", "first"
    )
    offsets = F.expr(
        f"explode(sequence(first, least(first + {chunk_size - 1}, records), {PAGE_SIZE}))"
    )
    return repartitioned_df.withColumn("page_offset", offsets).selectExpr(
        "window_start",
        "window_end",
        "date_trunc('second', window_start) AS created_since",
        "page_offset",
        f"least(records - page_offset, {PAGE_SIZE}) AS records",
        "page_offset < cap AS is_reachable",
    )


def window_pages(
    raw_df: DataFrame, key: str, grid: WindowGrid, cap: int = RESULT_CAP
) -> DataFrame:
    """Return each document's window, offset and page number under the adaptive plan."""
    windowed_df = BisectionGrid(grid, MIN_WINDOW).assign(
        extract_creation_times(raw_df, key), "created_at", cap
    )
    return number_rows(windowed_df, ["window_start"], ["created_at", key]).select(
        key,
        "created_at",
        "window_start",
        "window_end",
        F.col("position").alias("record_offset"),
        integer_divide(F.col("position"), PAGE_SIZE).alias("page_number"),
    )


def count_backlog_by_window(
    landed_df: DataFrame, raw_df: DataFrame, key: str, grid: WindowGrid
) -> DataFrame:
    """Count the landed records in each window, split into new and already stored."""
    stored_df = raw_df.select(key, F.lit(True).alias("is_stored"))
    backlog_df = landed_df.filter(grid.number_of(F.col("created_at")).isNotNull())
    return grid.tally(
        join_batch(backlog_df.select(key, "created_at"), stored_df, [key], "left"),
        "created_at",
        new_records=F.count_if(F.isnull("is_stored")),
        stored_records=F.count("is_stored"),
    ).drop("window_number")


def batch_manga_ids(manga: DataFrame, batch_size: int = IDS_PER_REQUEST) -> DataFrame:
    """Split all manga ids, in ascending order, into numbered batches of ``batch_size``."""
    batches_df = paginate_groups(
        manga.select("manga_id"), [], ["manga_id"], "manga_id", batch_size
    )
    return batches_df.select(
        (integer_divide(F.col("page_offset"), batch_size) + 1).alias("batch_number"),
        integer_divide(F.col("total") + (batch_size - 1), batch_size).alias(
            "total_batches"
        ),
        F.size("items").alias("id_count"),
        F.col("items").alias("manga_ids"),
    )


def find_manga_without_fresh_statistics(
    manga: DataFrame, statistics: DataFrame, since: datetime
) -> DataFrame:
    """Return the manga that have no staged statistics pulled at or after ``since``."""
    return manga.join(
        statistics.filter(F.col("pulled_at") >= since), "manga_id", "left_anti"
    )
