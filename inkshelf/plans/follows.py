"""Extract the user's follows and ratings from the API pages captured by each sync."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inkshelf.functions.documents import (
    as_int,
    as_timestamp,
    parse_tolerantly,
    zip_with_raw_json,
)
from inkshelf.functions.text import blank_as_null
from inkshelf.operators.joins import join_lookup
from inkshelf.operators.merging import keep_latest_per_key
from inkshelf.operators.ordering import top_rows_per_group
from inkshelf.operators.paging import collect_page_items
from inkshelf.operators.shaping import evaluate_once, repartition_small_input
from inkshelf.sources.scratch import materialize

MIN_RATING = 1
MAX_RATING = 10
UNKNOWN_TITLE = "Unknown"
PREVIEW_TITLE_COUNT = 5


def _parse_pages(pages: DataFrame, endpoint: str, schema: str) -> DataFrame:
    endpoint_df = repartition_small_input(pages.filter(F.col("endpoint") == endpoint))
    return evaluate_once(endpoint_df, "page", parse_tolerantly(F.col("body"), schema))


def _preferred_title(titles: Column, record_json: Column) -> Column:
    """Return the English title, falling back to romanized Japanese, then the first title, even if blank."""
    # Parsing sorts object keys, so the original key order has to come from the raw JSON.
    languages = F.json_object_keys(F.get_json_object(record_json, "$.attributes.title"))
    title = F.coalesce(
        blank_as_null(titles["en"]),
        blank_as_null(titles["ja-ro"]),
        F.try_element_at(titles, F.get(languages, 0)),
    )
    return F.when(F.size(titles) > 0, title).otherwise(UNKNOWN_TITLE)


def records(pages: DataFrame) -> DataFrame:
    """Return every followed manga that has an id, with its title. Duplicate pages yield duplicate rows."""
    schema = "struct<data:array<struct<id:string, attributes:struct<title:map<string,string>>>>>"
    records_with_json = zip_with_raw_json(F.col("page.data"), F.col("body"), "data")
    exploded_df = _parse_pages(pages, "follows", schema).select(
        "sync_id",
        "page_id",
        F.posexplode(records_with_json).alias("record_pos", "listed"),
    )
    title = _preferred_title(
        F.col("listed.record.attributes.title"), F.col("listed.text")
    )
    return exploded_df.filter("listed.record.id IS NOT NULL").select(
        "sync_id",
        "page_id",
        "record_pos",
        F.col("listed.record.id").alias("manga_id"),
        title.alias("title"),
    )


def ratings(pages: DataFrame) -> DataFrame:
    """Return the latest rating per sync and manga, and whether it parsed. The range is not validated."""
    schema = "struct<ratings:map<string, struct<rating:string, createdAt:string>>>"
    entries_df = _parse_pages(pages, "ratings", schema).select(
        "sync_id", "page_id", F.explode("page.ratings").alias("manga_id", "entry")
    )
    rating = as_int(F.col("entry.rating"))
    raw_rated_at = blank_as_null(F.col("entry.createdAt"))
    rated_at = as_timestamp(raw_rated_at)
    return keep_latest_per_key(entries_df, ["sync_id", "manga_id"], ["page_id"]).select(
        "sync_id",
        "manga_id",
        "page_id",
        rating.alias("rating"),
        rated_at.alias("rated_at"),
        (rating.isNotNull() & (raw_rated_at.isNull() | rated_at.isNotNull())).alias(
            "is_readable"
        ),
    )


def extract_incoming_follows(pages: DataFrame) -> DataFrame:
    """Return the latest follow record per manga, with that sync's rating and any constraint violation."""
    latest_df = keep_latest_per_key(
        records(pages), ["manga_id"], ["page_id", "record_pos"]
    )
    violation = (
        F.when(F.isnull("title"), "null_title")
        .when(~F.col("is_readable"), "unreadable_rating")
        .when(~F.col("rating").between(MIN_RATING, MAX_RATING), "rating_range")
    )
    return latest_df.join(ratings(pages), ["sync_id", "manga_id"], "left").select(
        "manga_id", "sync_id", "title", "rating", "rated_at", violation.alias("problem")
    )


def check_sync_completeness(pages: DataFrame) -> DataFrame:
    """Check whether each sync collected at least the record total declared by its last valid page."""
    parsed_df = _parse_pages(
        pages, "follows", "struct<data:array<struct<id:string>>, total:string>"
    )
    page_counts_df = parsed_df.select(
        "sync_id",
        "page_id",
        F.array_size("page.data").alias("held"),
        F.coalesce(as_int(F.col("page.total")), F.lit(0)).alias("declared"),
    ).distinct()
    valid_page_id = F.when(F.isnotnull("held"), F.col("page_id"))
    syncs_df = page_counts_df.groupBy("sync_id").agg(
        F.count("*").alias("pages"),
        F.count_if(F.isnull("held")).alias("failed_pages"),
        F.coalesce(F.sum("held"), F.lit(0)).alias("collected"),
        F.max_by("declared", valid_page_id).alias("declared_total"),
    )
    return syncs_df.withColumn(
        "is_complete", F.expr("(collected >= declared_total) IS TRUE")
    )


def summarize_syncs(pages: DataFrame) -> DataFrame:
    """Return each sync's followed and rated manga counts, with a preview of its first titles."""
    follows_df = materialize(records(pages).distinct())
    ratings_df = ratings(pages).select("sync_id", "manga_id", "rating")
    counts_df = (
        join_lookup(follows_df, ratings_df, ["sync_id", "manga_id"], "left")
        .groupBy("sync_id")
        .agg(F.count("*").alias("followed"), F.count("rating").alias("rated"))
    )
    top_rows_df = top_rows_per_group(
        follows_df, ["sync_id"], ["page_id", "record_pos"], PREVIEW_TITLE_COUNT
    )
    previews_df = top_rows_df.groupBy("sync_id").agg(
        collect_page_items("title", "list_pos").alias("preview")
    )
    suffix = F.when(F.col("followed") > PREVIEW_TITLE_COUNT, "...").otherwise("")
    return counts_df.join(previews_df, "sync_id").withColumn("suffix", suffix)
