"""Read service queries: single pages, full pagination, and batch responses to logged requests.

Every sort order uses the row id as a final tiebreaker, so pages never overlap or skip rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inkshelf.functions import urls
from inkshelf.functions.documents import as_int
from inkshelf.functions.text import blank_as_null
from inkshelf.operators import paging
from inkshelf.operators.joins import join_batch, join_lookup
from inkshelf.operators.ordering import Order, newest_first, nulls_last, number_rows
from inkshelf.operators.paging import Page
from inkshelf.operators.shaping import evaluate_once
from inkshelf.sources.scratch import materialize

# Response fields for manga list items and for chapters.
MANGA_SUMMARY_FIELDS = (
    "manga_id",
    "source",
    "title",
    "status",
    "year",
    "content_rating",
    "original_language",
    "tags",
    "authors",
    "cover_url",
)
CHAPTER_FIELDS = (
    "chapter_id",
    "manga_id",
    "volume",
    "chapter_number",
    "title",
    "language",
    "is_unavailable",
    "pages",
    "scanlation_group",
    "published_at",
    "readable_at",
    "external_url",
)
REQUIRED_CHAPTER_FIELDS = ("is_unavailable", "language")


def title_order() -> Order:
    return [*nulls_last("title"), "manga_id"]


def publication_order() -> Order:
    return [*nulls_last("published_at"), "chapter_id"]


def get_manga_page(
    manga: DataFrame,
    page: Page,
    status: str | None = None,
    tag: str | None = None,
    content_rating: str | None = None,
) -> DataFrame:
    """Return one page of the manga list, sorted by title. Null or empty filters are ignored."""
    if status:
        manga = manga.filter(F.col("status") == status)
    if tag:
        manga = manga.filter(F.array_contains("tags", tag))
    if content_rating:
        manga = manga.filter(F.col("content_rating") == content_rating)
    return paging.get_page(manga.selectExpr(*MANGA_SUMMARY_FIELDS), title_order(), page)


def get_recent_chapters_page(chapters: DataFrame, page: Page) -> DataFrame:
    """Return one page of the chapters known to be available, by descending publish time, nulls first."""
    available_df = chapters.filter("NOT is_unavailable").selectExpr(*CHAPTER_FIELDS)
    return paging.get_page(
        available_df, [*newest_first("published_at"), "chapter_id"], page
    )


def get_chapter_list_page(
    chapters: DataFrame, manga_id: str | None, page: Page
) -> DataFrame:
    """Return one page of a manga's chapters, oldest first, including unavailable ones."""
    manga_chapters_df = chapters.filter(F.col("manga_id") == manga_id).selectExpr(
        *CHAPTER_FIELDS
    )
    return paging.get_page(manga_chapters_df, publication_order(), page)


def paginate_chapters(
    chapters: DataFrame, page_size: int = paging.MAX_LIMIT
) -> DataFrame:
    """Return every chapter that has a manga id, with its position and page offset in that manga's list."""
    numbered_df = number_rows(
        chapters.filter("manga_id IS NOT NULL"), ["manga_id"], publication_order()
    )
    return numbered_df.select(
        *chapters.columns,
        (F.col("position") + 1).alias("list_pos"),
        paging.page_offset(F.col("position"), page_size).alias("page_offset"),
        "total",
    )


def manga_pages(manga: DataFrame, page_size: int = paging.MAX_LIMIT) -> DataFrame:
    """Split the full manga list into response pages. An empty list yields one empty page."""
    summaries_df = manga.selectExpr(*MANGA_SUMMARY_FIELDS)
    pages_df = materialize(
        paging.paginate_groups(
            summaries_df, [], title_order(), F.struct(*MANGA_SUMMARY_FIELDS), page_size
        )
    )
    if pages_df.isEmpty():
        empty_items = F.array().cast(pages_df.schema["items"].dataType).alias("items")
        zero = F.col("id")
        pages_df = manga.sparkSession.range(1).select(
            zero.alias("page_offset"), zero.alias("total"), empty_items
        )
    return pages_df.select(
        "page_offset",
        F.lit(page_size).alias("page_limit"),
        "total",
        F.col("items").alias("data"),
    )


def find_invalid_pages(
    chapters: DataFrame, page_size: int = paging.DEFAULT_LIMIT
) -> DataFrame:
    """Return the chapter list pages where any chapter is missing a required response field."""
    missing_fields = F.array(
        *[F.when(F.isnull(name), name) for name in REQUIRED_CHAPTER_FIELDS]
    )
    checked_df = chapters.select(
        "chapter_id",
        "manga_id",
        "published_at",
        F.array_compact(missing_fields).alias("missing"),
    )
    invalid_df = paginate_chapters(checked_df, page_size).filter(F.size("missing") > 0)
    return invalid_df.groupBy("manga_id", "page_offset").agg(
        paging.collect_page_items("chapter_id", "list_pos").alias("chapter_ids"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("missing")))).alias(
            "missing_fields"
        ),
    )


def get_requested_ids(requests: DataFrame) -> DataFrame:
    """Return the distinct manga ids in GET requests to the manga detail endpoint."""
    requested_id = urls.extract_path_id(F.col("path"), urls.MANGA_DETAIL).alias(
        "manga_id"
    )
    return requests.filter("method = 'GET'").select(requested_id).dropna().distinct()


def lookup_manga_details(ids: DataFrame, manga: DataFrame) -> DataFrame:
    """Look up the full record for each ``manga_id``. Unmatched ids have ``found`` set to false."""
    details_df = manga.drop("pulled_at")
    return join_batch(ids, details_df, ["manga_id"], "left").select(
        "manga_id",
        F.isnotnull("source").alias("found"),
        *details_df.drop("manga_id").columns,
    )


def _parse_page_requests(requests: DataFrame, list_key: Column) -> DataFrame:
    """Parse each distinct GET request's limit and offset, setting ``list`` to ``list_key`` if valid."""
    distinct_df = (
        requests.filter("method = 'GET'")
        .select("path", F.coalesce("query_string", F.lit("")).alias("query_string"))
        .distinct()
    )
    parsed_df = evaluate_once(
        distinct_df, "parameters", urls.parse_query_string(F.col("query_string"))
    )

    def get_int_param(name: str, default: int) -> Column:
        return as_int(
            F.coalesce(
                urls.get_query_parameter(F.col("parameters"), name), F.lit(str(default))
            )
        )

    page_requests_df = parsed_df.withColumns(
        {
            "limit": get_int_param("limit", paging.DEFAULT_LIMIT),
            "offset": get_int_param("offset", 0),
        }
    )
    valid_list_key = F.when(
        paging.is_valid_page(F.col("limit"), F.col("offset")), list_key
    )
    return materialize(
        page_requests_df.withColumn("list", valid_list_key).drop("parameters")
    )


def _build_responses(
    page_requests_df: DataFrame, entries_df: DataFrame, order: Order, item_col: str
) -> DataFrame:
    requested_lists_df = page_requests_df.select("list").dropna().distinct()
    requested_entries_df = join_lookup(
        entries_df, requested_lists_df, ["list"], "inner"
    )
    return paging.serve_pages(
        page_requests_df, requested_entries_df, order, item_col
    ).select(
        "path",
        "query_string",
        F.isnotnull("list").alias("is_valid"),
        "total",
        F.col("items").alias(f"{item_col}s"),
    )


def build_list_responses(requests: DataFrame, manga: DataFrame) -> DataFrame:
    """Return the page and total count for each distinct manga list request.

    Each manga is exploded into the few filter combinations it matches, so all requests are
    resolved with one equi-join instead of a cross join between requests and manga.
    """
    filters = {
        "status": F.array("status"),
        "tag": F.col("tags"),
        "content_rating": F.array("content_rating"),
    }
    filter_params = [
        blank_as_null(urls.get_query_parameter(F.col("parameters"), name)).alias(name)
        for name in filters
    ]
    page_requests_df = _parse_page_requests(
        requests.filter(F.col("path") == urls.MANGA_LIST), F.struct(*filter_params)
    )
    entries_df = manga
    for name, values in filters.items():
        values_with_wildcard = F.array_union(
            F.array_remove(values, ""), F.array(F.lit(None).cast("string"))
        )
        entries_df = entries_df.withColumn(name, F.explode(values_with_wildcard))
    entries_df = entries_df.select(
        F.struct(*filters).alias("list"), "title", "manga_id"
    )
    return _build_responses(
        page_requests_df, entries_df, title_order(), "manga_id"
    ).drop("path")


def build_chapter_responses(requests: DataFrame, chapters: DataFrame) -> DataFrame:
    """Return the page and total count for each distinct request for per-manga or recent chapters."""
    path = F.col("path")
    is_chapter_request = (path == urls.RECENT_CHAPTERS) | F.isnotnull(
        urls.extract_path_id(path, urls.MANGA_CHAPTERS)
    )
    page_requests_df = _parse_page_requests(requests.filter(is_chapter_request), path)
    manga_chapters_path = F.replace(
        F.lit(urls.MANGA_CHAPTERS), F.lit("{id}"), F.col("manga_id")
    )
    recent_chapters_path = F.when(~F.col("is_unavailable"), urls.RECENT_CHAPTERS)
    entries_df = chapters.select(
        F.explode(F.array(manga_chapters_path, recent_chapters_path)).alias("list"),
        "published_at",
        "chapter_id",
    )
    is_recent = F.col("list") == urls.RECENT_CHAPTERS
    recent_order = [
        F.when(is_recent, column) for column in newest_first("published_at")
    ]
    return _build_responses(
        page_requests_df,
        entries_df.dropna(subset="list"),
        [*recent_order, *publication_order()],
        "chapter_id",
    )
