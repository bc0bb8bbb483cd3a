"""Pagination of ordered lists: a single page, all pages, or a batch of page requests."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inkshelf.operators.joins import join_lookup
from inkshelf.operators.ordering import Order, number_rows, top_rows

# Page sizes used by the read service.
DEFAULT_LIMIT = 20
MAX_LIMIT = 100

# Pages up to this depth use a top-k query, whose final step runs in a single task.
MAX_TOP_K_ROWS = 2_000


@dataclass(frozen=True)
class Page:
    limit: int = DEFAULT_LIMIT
    offset: int = 0

    def __post_init__(self):
        if not 1 <= self.limit <= MAX_LIMIT:
            raise ValueError(f"limit must be 1 to {MAX_LIMIT}, not {self.limit}")
        if self.offset < 0:
            raise ValueError(f"offset must not be negative, not {self.offset}")


def is_valid_page(limit: Column, offset: Column) -> Column:
    return F.coalesce(limit.between(1, MAX_LIMIT) & (offset >= 0), F.lit(False))


def page_offset(position: Column, page_size: int) -> Column:
    """Return the start offset of the page containing ``position``."""
    return position - position % page_size


def collect_page_items(
    item_col: Column | str, position_col: str = "position"
) -> Column:
    """Aggregate a page's items into an array ordered by ``position_col``."""
    entries = F.collect_list(
        F.named_struct(F.lit("at"), position_col, F.lit("item"), item_col)
    )
    return F.sort_array(entries)["item"]


def get_page(df: DataFrame, order_by: Order, page: Page) -> DataFrame:
    """Return one page of rows, with a one-based ``list_pos`` and the full list's ``total`` row count.

    Early pages need no materialization: they use a top-k and a count that reads only the filter columns.
    """
    end = page.offset + page.limit
    if end <= MAX_TOP_K_ROWS:
        total = df.select(F.count("*")).scalar()
        ranked_df = top_rows(df, order_by, end).withColumn("total", total)
    else:
        ranked_df = number_rows(df, [], order_by).withColumn(
            "list_pos", F.col("position") + 1
        )
    return ranked_df.filter(F.col("list_pos").between(page.offset + 1, end)).select(
        F.col("list_pos").cast("bigint"),
        "total",
        F.lit(page.limit).alias("page_limit"),
        F.lit(page.offset).cast("bigint").alias("page_offset"),
        *df.columns,
    )


def paginate_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Order,
    item_col: Column | str,
    page_size: int,
) -> DataFrame:
    """Return one row per group and page, with ``page_offset``, the group's ``total`` and ``items``."""
    return _aggregate_pages(
        _with_page_offset(df, group_cols, order_by, page_size), group_cols, item_col
    )


def _with_page_offset(
    df: DataFrame, group_cols: Sequence[str], order_by: Order, page_size: int
) -> DataFrame:
    page_start = page_offset(F.col("position"), page_size)
    return number_rows(df, group_cols, order_by).withColumn("page_offset", page_start)


def _aggregate_pages(
    paged_df: DataFrame, group_cols: Sequence[str], item_col: Column | str
) -> DataFrame:
    return paged_df.groupBy(*group_cols, "page_offset").agg(
        F.max("total").alias("total"), collect_page_items(item_col).alias("items")
    )


def serve_pages(
    requests: DataFrame, entries: DataFrame, order_by: Order, item_col: str
) -> DataFrame:
    """Resolve a batch of page requests, adding ``total`` and ``items`` to each.

    ``requests`` must be distinct and have ``list``, ``limit`` and ``offset`` columns. ``entries`` maps
    each ``list`` to its items in ``item_col``. A request with a null list gets null results.

    Each list is ranked once and split into blocks of the maximum page size. Regardless of list length
    or page depth, a request joins only the one or two blocks it overlaps, plus the first for the total.
    """
    offset = F.col("offset").cast("bigint")
    start_block_offset = page_offset(offset, MAX_LIMIT)
    end_block_offset = page_offset(offset + F.col("limit") - 1, MAX_LIMIT)
    block_offset = F.explode(
        F.array_distinct(F.array(F.lit(0), start_block_offset, end_block_offset))
    )
    block_requests = requests.withColumn("page_offset", block_offset)
    block_key = ["list", "page_offset"]
    requested_entries = _with_page_offset(entries, ["list"], order_by, MAX_LIMIT).join(
        block_requests.select(*block_key).distinct(), block_key, "left_semi"
    )
    blocks_df = join_lookup(
        block_requests,
        _aggregate_pages(requested_entries, ["list"], item_col),
        block_key,
        "left",
    )
    block_items = F.when(F.col("page_offset") >= start_block_offset, F.col("items"))
    responses = blocks_df.groupBy(*requests.columns).agg(
        F.max("total").alias("total"),
        F.flatten(
            F.array_compact(collect_page_items(block_items, "page_offset"))
        ).alias("items"),
    )
    has_list = F.isnotnull("list")
    items = F.slice(
        "items", (offset - start_block_offset + 1).cast("int"), F.col("limit")
    )
    return responses.withColumns(
        {
            "total": F.when(has_list, F.coalesce("total", F.lit(0))),
            "items": F.when(has_list, items),
        }
    )
