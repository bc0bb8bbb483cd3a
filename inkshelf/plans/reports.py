"""Dashboard reports over the staging and reporting tables.

Chapters can be heavily skewed towards a single manga, so they are aggregated before joining.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from inkshelf.functions.documents import as_int, parse_document
from inkshelf.functions.numbers import sum_or_zero
from inkshelf.functions.times import utc_date, utc_month
from inkshelf.operators.components import connected_components
from inkshelf.operators.joins import join_batch, join_lookup
from inkshelf.operators.ordering import top_rows, top_rows_per_group
from inkshelf.operators.shaping import evaluate_once
from inkshelf.plans.follows import MAX_RATING, MIN_RATING
from inkshelf.sources.scratch import materialize

_SCORES = range(MIN_RATING, MAX_RATING + 1)

# Chapter numbers have up to nine digits: at most 2 ** 15 blocks of 2 ** 15 numbers each.
_CHAPTER_NUMBER_PATTERN = r"\A(\d{1,9})(?:\.\d+)?\z"
_BLOCK_BITS = 15


def _explode_tags(core: DataFrame) -> DataFrame:
    return core.withColumn("tag", F.explode("tags")).dropna(subset="tag")


def _explode_creators(manga: DataFrame) -> DataFrame:
    exploded = manga.withColumn(
        "creator", F.explode(F.array_union("authors", "artists"))
    )
    return exploded.dropna(subset="creator")


def summarize_tags_by_status(core: DataFrame) -> DataFrame:
    """Aggregate manga counts, followers and mean ratings by tag and publication status."""
    mean_bayesian = F.try_divide(
        F.sum("rating_bayesian").cast("double"), F.count("rating_bayesian")
    )
    return (
        _explode_tags(core)
        .groupBy("tag", "status")
        .agg(
            F.count("*").alias("manga_count"),
            F.count_if("is_followed").alias("followed_count"),
            sum_or_zero("follows").alias("total_follows"),
            mean_bayesian.alias("mean_bayesian"),
            F.avg("user_rating").alias("mean_user_rating"),
        )
    )


def get_top_rated_per_tag(core: DataFrame, limit: int) -> DataFrame:
    output_cols = ["manga_id", "title", "rating_bayesian", "follows", "is_followed"]
    rated = _explode_tags(core.dropna(subset="rating_bayesian")).select(
        "tag", *output_cols
    )
    sort_order = [F.desc("rating_bayesian"), F.desc_nulls_last("follows"), "manga_id"]
    return top_rows_per_group(rated, ["tag"], sort_order, limit).select(
        "tag", "list_pos", *output_cols
    )


def explode_alt_titles(manga: DataFrame) -> DataFrame:
    """Explode each manga's alternative titles into distinct rows, dropping empty titles."""
    elements = F.try_variant_get(
        F.try_parse_json("alt_titles"), "$", "array<map<string,string>>"
    )
    exploded = manga.select("manga_id", F.explode(elements).alias("element"))
    titles = exploded.select(
        "manga_id", F.explode("element").alias("language", "title")
    )
    return titles.filter("title != ''").distinct()


def summarize_creators(
    manga: DataFrame, chapters: DataFrame, statistics: DataFrame
) -> DataFrame:
    """Aggregate works, chapters, followers and active years by author or artist."""
    chapter_counts = chapters.groupBy("manga_id").agg(F.count("*").alias("chapters"))
    works = manga.join(chapter_counts, "manga_id", "left").join(
        statistics.select("manga_id", "follows"), "manga_id", "left"
    )
    return (
        _explode_creators(works)
        .groupBy("creator")
        .agg(
            F.count("*").alias("works"),
            F.count_if(F.array_contains("authors", F.col("creator"))).alias("authored"),
            F.count_if(F.array_contains("artists", F.col("creator"))).alias("drawn"),
            sum_or_zero("chapters").alias("chapters"),
            sum_or_zero("follows").alias("total_follows"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
        )
    )


def cluster_by_shared_creators(manga: DataFrame) -> DataFrame:
    """Group manga into connected components by shared creators, labelled with their lowest id.

    Each creator's works are linked to a single hub work, so the edge count grows linearly with the
    number of credits rather than quadratically.
    """
    works = materialize(manga.select("manga_id", "authors", "artists"))
    credits = (
        _explode_creators(works)
        .filter("creator != ''")
        .selectExpr("creator", "manga_id AS a")
    )
    hubs = credits.groupBy("creator").agg(
        F.min("a").alias("b"), F.count("*").alias("works")
    )
    edges = join_lookup(
        credits, hubs.filter("works > 1").drop("works"), ["creator"], "inner"
    )
    labels = connected_components(edges)
    components = labels.groupBy("component").agg(
        F.min("node").alias("circle_id"), F.count("*").alias("circle_size")
    )
    members = join_lookup(labels, components, ["component"], "inner")
    return works.join(members, F.expr("manga_id = node"), "left").selectExpr(
        "manga_id",
        "coalesce(circle_id, manga_id) AS circle_id",
        "coalesce(circle_size, 1) AS circle_size",
    )


def summarize_groups_by_month(chapters: DataFrame) -> DataFrame:
    """Aggregate published chapters by scanlation group and month."""
    month = utc_month("published_at").alias("month_start")
    return (
        chapters.dropna(subset="published_at")
        .groupBy("scanlation_group", month)
        .agg(
            F.count("*").alias("chapters"),
            F.count_distinct("manga_id").alias("manga_count"),
            F.count_if("is_unavailable").alias("unavailable"),
            sum_or_zero("pages").alias("total_pages"),
        )
    )


def summarize_followed_manga(
    follows: DataFrame,
    manga: DataFrame,
    chapters: DataFrame,
    statistics: DataFrame,
    as_of: datetime,
) -> DataFrame:
    """Summarize each followed manga's available chapters and compare its user and average ratings."""
    available = chapters.filter("is_unavailable IS NOT TRUE").filter(
        F.col("published_at") <= as_of
    )
    followed_chapters = join_lookup(
        available.select("manga_id", "chapter_id", "chapter_number", "published_at"),
        follows.select("manga_id", "followed_at"),
        ["manga_id"],
        "inner",
    )
    releases = followed_chapters.groupBy("manga_id").agg(
        F.count("*").alias("chapters"),
        F.count_if(F.col("published_at") > F.col("followed_at")).alias("since_follow"),
        F.max(F.struct("published_at", "chapter_id", "chapter_number")).alias("latest"),
    )
    return (
        follows.join(manga.select("manga_id", "status"), "manga_id", "left")
        .join(statistics.select("manga_id", "rating_average"), "manga_id", "left")
        .join(releases, "manga_id", "left")
        .selectExpr(
            "manga_id",
            "title",
            "status",
            "rating AS user_rating",
            "rating - rating_average AS rating_gap",
            "coalesce(chapters, 0) AS chapters",
            "coalesce(since_follow, 0) AS chapters_since_follow",
            "latest.chapter_id AS latest_chapter_id",
            "latest.chapter_number AS latest_chapter_number",
            "latest.published_at AS latest_published_at",
        )
    )


def compute_release_cadence(chapters: DataFrame, as_of: datetime) -> DataFrame:
    """Compute chapter release frequency metrics for each manga.

    Chapters are first deduplicated by release date, which limits each window partition to one row per day.
    """
    published = chapters.filter(
        F.isnotnull("manga_id") & (F.col("published_at") < as_of)
    )
    release_days = published.select(
        "manga_id", utc_date("published_at").alias("day")
    ).distinct()
    previous_day = F.lag("day").over(Window.partitionBy("manga_id").orderBy("day"))
    return (
        release_days.withColumn("gap", F.datediff("day", previous_day))
        .groupBy("manga_id")
        .agg(
            F.count("*").alias("release_days"),
            F.max("day").alias("last_release"),
            F.datediff(utc_date(F.lit(as_of)), F.max("day")).alias("days_silent"),
            F.median("gap").alias("median_gap_days"),
            F.max("gap").alias("longest_gap_days"),
        )
    )


def find_chapter_gaps(chapters: DataFrame) -> DataFrame:
    """Find ranges of missing integer chapter numbers between each manga's available chapters.

    Chapter numbers are split into blocks, and gaps are detected within and then between blocks, so
    no single task has to sort all of a manga's chapter numbers.
    """
    available = chapters.filter("manga_id IS NOT NULL AND is_unavailable IS NOT TRUE")
    number = as_int(F.regexp_extract("chapter_number", _CHAPTER_NUMBER_PATTERN, 1))
    blocks = (
        evaluate_once(available, "number", number)
        .dropna(subset="number")
        .groupBy("manga_id", F.shiftright("number", _BLOCK_BITS).alias("block"))
        .agg(F.sort_array(F.collect_set("number")).alias("numbers"))
    )
    blocks = materialize(blocks)
    within_blocks = blocks.selectExpr(
        "manga_id",
        "inline(arrays_zip(numbers, slice(numbers, 2, size(numbers)))) AS (low, high)",
    )
    next_start = F.lead(F.array_min("numbers")).over(
        Window.partitionBy("manga_id").orderBy("block")
    )
    between_blocks = blocks.select(
        "manga_id", F.array_max("numbers").alias("low"), next_start.alias("high")
    )
    return (
        within_blocks.unionByName(between_blocks)
        .filter("high - low > 1")
        .selectExpr(
            "manga_id",
            "low + 1 AS first_missing",
            "high - 1 AS last_missing",
            "high - low - 1 AS missing_count",
        )
    )


def get_top_follower_gains(
    old: DataFrame, new: DataFrame, manga: DataFrame, limit: int
) -> DataFrame:
    """Return the manga that gained the most followers between two snapshots of staged statistics."""
    # Force a sort-merge join: Spark estimates the size of parsed rows from their compressed files
    # and would otherwise broadcast far too much data.
    gains = (
        old.alias("old")
        .join(new.alias("new").hint("merge"), "manga_id")
        .filter("new.pulled_at > old.pulled_at")
        .selectExpr(
            "manga_id",
            "old.follows AS old_follows",
            "new.follows AS new_follows",
            "bigint(new.follows) - old.follows AS follows_gain",
            "new.rating_bayesian - old.rating_bayesian AS rating_change",
        )
        .dropna(subset="follows_gain")
    )
    top_gains = top_rows(gains, [F.desc("follows_gain"), "manga_id"], limit)
    with_titles = join_batch(
        top_gains, manga.select("manga_id", "title"), ["manga_id"], "left"
    )
    return with_titles.select("list_pos", "manga_id", "title", *gains.columns[1:])


def _cumulative_votes_sql(max_score: int) -> str:
    return " + ".join(
        f"bigint(histogram[{index}])" for index in range(max_score - MIN_RATING + 1)
    )


def _median_score() -> Column:
    when_clauses = [
        f"WHEN 2 * ({_cumulative_votes_sql(score)}) >= votes THEN {score}"
        for score in _SCORES
    ]
    return F.expr(f"CASE WHEN votes = 0 THEN NULL {' '.join(when_clauses)} END")


def build_vote_histograms(statistics: DataFrame) -> DataFrame:
    """Build each manga's vote histogram, with the total vote count and the mean and median score."""
    schema = f"struct<{', '.join(f'`{score}`:string' for score in _SCORES)}>"
    parsed = evaluate_once(
        statistics, "counts", parse_document(F.col("rating_distribution"), schema)
    )
    counts = [
        F.greatest(as_int(F.col(f"counts.`{score}`")), F.lit(0)) for score in _SCORES
    ]
    binned = evaluate_once(parsed, "histogram", F.array(*counts))
    weighted_sum_sql = " + ".join(
        f"{score}L * histogram[{index}]" for index, score in enumerate(_SCORES)
    )
    return binned.withColumn("votes", F.expr(_cumulative_votes_sql(MAX_RATING))).select(
        "manga_id",
        "histogram",
        "votes",
        F.try_divide(F.expr(weighted_sum_sql), "votes").alias("mean_score"),
        _median_score().alias("median_score"),
        "rating_average",
    )
