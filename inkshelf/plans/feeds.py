"""Find chapters and manga ingested since a checkpoint and build their notification messages."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inkshelf.functions.text import (
    chapter_url,
    ordered_string_agg,
    concat_non_empty,
    manga_url,
)
from inkshelf.functions.times import instant
from inkshelf.operators.joins import join_lookup
from inkshelf.operators.ordering import number_rows
from inkshelf.plans.reads import publication_order
from inkshelf.sources.scratch import materialize_unless_scan

# Default tag filter for the manga feed.
WATCHED_TAGS = ("Horror", "Girls' Love", "Boys' Love")

# Accent color (orange) for webhook embeds.
EMBED_COLOR = 0xFF6740

# A chapter counts as readable unless it is explicitly marked unavailable or has no manga.
READABLE = "is_unavailable IS NOT TRUE AND manga_id IS NOT NULL"


def _is_recent_and_readable(since: datetime | None) -> Column:
    return (F.col("ingested_at") > instant(since)) & F.expr(READABLE)


def filter_followed_chapters(chapters: DataFrame, follows: DataFrame) -> DataFrame:
    """Return the chapters of followed manga, with ``manga_title`` taken from ``follows``."""
    titles_df = follows.select("manga_id", F.col("title").alias("manga_title"))
    return join_lookup(chapters, titles_df, ["manga_id"], "inner")


def get_new_chapters(
    chapters: DataFrame, follows: DataFrame, since: datetime | None
) -> DataFrame:
    """Return the chapters to announce. Empty if ``since`` is None, so old chapters never flood a feed."""
    recent_df = chapters.filter(_is_recent_and_readable(since)).selectExpr(
        "chapter_id",
        "manga_id",
        "chapter_number",
        "title AS chapter_title",
        "published_at",
        "ingested_at",
    )
    return filter_followed_chapters(recent_df, follows)


def mark_new_chapters(
    chapters: DataFrame, follows: DataFrame, since: datetime | None, flag_col: str
) -> DataFrame:
    """Return all chapters, with ``flag_col`` true for those to announce. Only recent ones are joined."""
    is_candidate = _is_recent_and_readable(since)
    followed_df = follows.select("manga_id", F.lit(True).alias(flag_col))
    recent_df = join_lookup(
        chapters.filter(is_candidate), followed_df, ["manga_id"], "left"
    )
    remaining_df = chapters.filter(~F.coalesce(is_candidate, F.lit(False)))
    combined_df = remaining_df.unionByName(recent_df, allowMissingColumns=True)
    return combined_df.withColumn(flag_col, F.isnotnull(flag_col))


def number_chapter_lines(new_chapters: DataFrame, manga: DataFrame) -> DataFrame:
    """Add ``line_number``, the per-message ``chapter_count`` and ``cover_url`` to new chapters."""
    new_chapters = materialize_unless_scan(new_chapters)
    numbered_df = number_rows(
        new_chapters, ["manga_id"], publication_order()
    ).selectExpr(
        *new_chapters.columns, "position + 1 AS line_number", "total AS chapter_count"
    )
    matched_manga_df = manga.join(
        new_chapters.select("manga_id").distinct(), "manga_id", "left_semi"
    )
    return join_lookup(
        numbered_df,
        matched_manga_df.select("manga_id", "cover_url"),
        ["manga_id"],
        "left",
    )


def format_message_title(is_single: Column) -> Column:
    return F.concat(
        F.when(is_single, "New chapter: ").otherwise("New chapters: "), "manga_title"
    )


def build_message_lines(new_chapters: DataFrame, manga: DataFrame) -> DataFrame:
    """Build one message per manga, as a numbered ``line`` per new chapter plus the header columns.

    Lines stay in separate rows because a bulk import can add more chapters to one manga than a
    single value or task should hold.
    """
    line = F.concat(
        F.lit("[Ch. "),
        F.concat_ws(" — ", F.coalesce("chapter_number", F.lit("?")), "chapter_title"),
        F.lit("]("),
        chapter_url("chapter_id"),
        F.lit(")"),
    )
    is_single = F.col("chapter_count") == 1
    url = F.when(is_single, chapter_url("chapter_id")).otherwise(manga_url("manga_id"))
    return number_chapter_lines(new_chapters, manga).select(
        "manga_id",
        "line_number",
        line.alias("line"),
        "chapter_count",
        format_message_title(is_single).alias("message_title"),
        url.alias("url"),
        F.col("cover_url").alias("thumbnail_url"),
    )


def assemble_messages(delivered_lines: DataFrame) -> DataFrame:
    """Concatenate each chapter message's lines into ``description``, for consumers that need one string."""
    header_cols = ("manga_id", "chapter_count", "message_title", "url")
    grouped = delivered_lines.groupBy("delivery", *header_cols, "thumbnail_url")
    messages_df = grouped.agg(
        ordered_string_agg("\n", "line_number", "line").alias("description")
    )
    return messages_df.select(*header_cols, "description", "thumbnail_url")


def _matching_tags(tags: Sequence[str]) -> Column:
    return F.array_intersect("tags", F.lit(list(tags)).cast("array<string>"))


def is_new_manga(since: datetime | None, tags: Sequence[str]) -> Column:
    """Return whether a staged manga was ingested after ``since`` and has any of ``tags``. Never null."""
    is_new = (F.col("ingested_at") > instant(since)) & (
        F.size(_matching_tags(tags)) > 0
    )
    return F.isnotnull("ingested_at") & F.lit(since is not None) & is_new


def manga_messages(
    manga: DataFrame, since: datetime | None, tags: Sequence[str]
) -> DataFrame:
    """Build one message per new manga with a watched tag, listing its matching tags, status and year."""
    description = concat_non_empty(
        " | ",
        F.array_join(F.sort_array(_matching_tags(tags)), " · "),
        F.col("status"),
        F.col("year").cast("string"),
    )
    return manga.filter(is_new_manga(since, tags)).select(
        "manga_id",
        "ingested_at",
        F.concat(F.lit("New manga: "), F.coalesce("title", F.lit("?"))).alias(
            "message_title"
        ),
        manga_url("manga_id").alias("url"),
        description.alias("description"),
        F.col("cover_url").alias("thumbnail_url"),
    )


def build_webhook_payloads(messages: DataFrame, feed: str) -> DataFrame:
    """Serialize each message into plain-text and rich-embed JSON payloads for a chat webhook."""
    content = F.concat(
        F.lit("**"), "message_title", F.lit("**\n"), "description"
    ).alias("content")
    has_thumbnail = F.isnotnull("thumbnail_url")
    embed = F.struct(
        F.col("message_title").alias("title"),
        "url",
        "description",
        F.lit(EMBED_COLOR).alias("color"),
        F.when(has_thumbnail, F.struct(F.col("thumbnail_url").alias("url"))).alias(
            "thumbnail"
        ),
    )
    embed_payload = F.struct(F.array(embed).alias("embeds"))
    return messages.select(
        F.lit(feed).alias("feed"),
        "manga_id",
        content,
        has_thumbnail.alias("has_thumbnail"),
        F.to_json(F.struct(content)).alias("plain_json"),
        F.to_json(embed_payload, {"ignoreNullFields": "true"}).alias("embed_json"),
    )
