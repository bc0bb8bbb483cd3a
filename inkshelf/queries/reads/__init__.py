"""Queries that build the read service's responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkshelf.catalogue import Catalogue
from inkshelf.operators.paging import DEFAULT_LIMIT, MAX_LIMIT, Page
from inkshelf.plans import reads, traffic
from inkshelf.sources.scratch import materialize, scratch_path


def manga_list_page(
    spark: SparkSession,
    data_dir: str,
    status: str | None = "ongoing",
    tag: str | None = "Action",
    content_rating: str | None = None,
    limit: int = DEFAULT_LIMIT,
    offset: int = 0,
) -> DataFrame:
    """Return one page of manga, optionally filtered and sorted by title, with the total match count."""
    page = Page(limit, offset)
    return reads.get_manga_page(
        Catalogue.open(spark, data_dir).manga, page, status, tag, content_rating
    )


def manga_detail_lookup(
    spark: SparkSession, data_dir: str, manga_id: str | None = None
) -> DataFrame:
    """Look up full records for one manga ID or all IDs in the request log, including unmatched IDs."""
    catalogue = Catalogue.open(spark, data_dir)
    if manga_id is None:
        return reads.lookup_manga_details(
            reads.get_requested_ids(catalogue.requests), catalogue.manga
        )
    requested_id_df = spark.range(1).select(F.lit(manga_id).alias("manga_id"))
    return reads.lookup_manga_details(
        materialize(requested_id_df), catalogue.one_manga(manga_id)
    )


def manga_chapter_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paginate each manga's chapters, oldest first, adding the position, page and total count."""
    chapters_df = Catalogue.open(spark, data_dir).chapters
    return reads.paginate_chapters(chapters_df.select(*reads.CHAPTER_FIELDS))


def chapter_list_page(
    spark: SparkSession,
    data_dir: str,
    manga_id: str | None = None,
    limit: int = DEFAULT_LIMIT,
    offset: int = 0,
) -> DataFrame:
    """Return one page of a manga's chapters, defaulting to the most requested manga."""
    page = Page(limit, offset)
    catalogue = Catalogue.open(spark, data_dir)
    if manga_id is None:
        request_counts_df = traffic.count_requests_by_manga(catalogue.requests)
        most_requested = (
            request_counts_df.orderBy(F.desc("requests"), "manga_id")
            .select("manga_id")
            .first()
        )
        manga_id = most_requested.manga_id if most_requested else None
    return reads.get_chapter_list_page(catalogue.chapters, manga_id, page)


def recent_chapters_page(
    spark: SparkSession, data_dir: str, limit: int = MAX_LIMIT, offset: int = 0
) -> DataFrame:
    """Return one page of the latest available chapters across all manga, with the total count."""
    page = Page(limit, offset)
    page_df = reads.get_recent_chapters_page(
        Catalogue.open(spark, data_dir).chapters, page
    )
    return page_df.drop("page_limit", "page_offset")


def answer_list_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total count and page of IDs for each distinct logged manga list request."""
    catalogue = Catalogue.open(spark, data_dir)
    return reads.build_list_responses(catalogue.requests, catalogue.manga)


def answer_chapter_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total count and page of IDs for each distinct logged chapter request."""
    catalogue = Catalogue.open(spark, data_dir)
    return reads.build_chapter_responses(catalogue.requests, catalogue.chapters)


def response_shape_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find chapter list pages that violate the response schema because a required field is null."""
    return reads.find_invalid_pages(Catalogue.open(spark, data_dir).chapters)
