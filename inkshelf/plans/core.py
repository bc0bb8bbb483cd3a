"""Build the manga reporting table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkshelf.sources.schemas import CORE_MANGA


def core_manga(
    manga: DataFrame, statistics: DataFrame, follows: DataFrame
) -> DataFrame:
    """Enrich staged manga with community statistics and the user's follow data, where available.

    All three inputs have one row per manga, so the joins cannot skew and share one partitioning.
    """
    stats_df = statistics.withColumnRenamed("pulled_at", "statistics_pulled_at")
    user_follows_df = follows.selectExpr(
        "manga_id",
        "rating AS user_rating",
        "rated_at AS user_rated_at",
        "followed_at AS user_followed_at",
        "true AS is_followed",
    )
    joined_df = manga.join(stats_df, "manga_id", "left").join(
        user_follows_df, "manga_id", "left"
    )
    flagged_df = joined_df.withColumn("is_followed", F.isnotnull("is_followed"))
    return flagged_df.selectExpr(*CORE_MANGA.columns)
