"""Catalogue dashboard reports and user preference models."""

import logging
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from inkshelf.catalogue import Catalogue
from inkshelf.clock import AS_OF
from inkshelf.plans import landing, reports, staging, taste
from inkshelf.plans.resources import STATISTICS

log = logging.getLogger(__name__)

# Follows from this time on are held out of training for model evaluation.
HOLDOUT_FROM = datetime(2025, 3, 1, tzinfo=UTC)


def tag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize titles, followers, and community and personal ratings per tag and publication status."""
    return reports.summarize_tags_by_status(Catalogue.open(spark, data_dir).core)


def top_rated_per_tag(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """Return the top-rated manga per tag, flagging those the user follows."""
    return reports.get_top_rated_per_tag(Catalogue.open(spark, data_dir).core, limit)


def alternative_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per manga, language and alternative title, to support search by any title."""
    return reports.explode_alt_titles(Catalogue.open(spark, data_dir).manga)


def creator_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize works, chapters, followers and active years per author or artist."""
    catalogue = Catalogue.open(spark, data_dir)
    return reports.summarize_creators(
        catalogue.manga, catalogue.chapters, catalogue.statistics
    )


def creator_circles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster manga into connected components linked by shared creators."""
    return reports.cluster_by_shared_creators(Catalogue.open(spark, data_dir).manga)


def group_monthly_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count chapters, pages, manga and takedowns per translation group and month."""
    return reports.summarize_groups_by_month(Catalogue.open(spark, data_dir).chapters)


def followed_manga_overview(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Summarize followed manga: latest chapter, chapters since following, personal vs. community rating."""
    catalogue = Catalogue.open(spark, data_dir)
    return reports.summarize_followed_manga(
        catalogue.follows,
        catalogue.manga,
        catalogue.chapters,
        catalogue.statistics,
        as_of,
    )


def release_cadence(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute each manga's release days, typical and longest gap, and days since the last release."""
    return reports.compute_release_cadence(
        Catalogue.open(spark, data_dir).chapters, as_of
    )


def missing_chapter_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each manga's readable chapter numbers."""
    return reports.find_chapter_gaps(Catalogue.open(spark, data_dir).chapters)


def statistics_movers(
    spark: SparkSession, data_dir: str, limit: int = 100
) -> DataFrame:
    """Return the manga with the largest follower gains between the stored and captured statistics."""
    catalogue = Catalogue.open(spark, data_dir)
    captured_df = staging.stage(
        landing.extract_latest_records(catalogue.read(STATISTICS.pages), STATISTICS),
        STATISTICS,
    )
    return reports.get_top_follower_gains(
        catalogue.statistics, captured_df, catalogue.manga, limit
    )


def rating_distribution_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of votes per score for each manga, with the vote count, mean and median."""
    return reports.build_vote_histograms(Catalogue.open(spark, data_dir).statistics)


def predict_personal_rating(
    spark: SparkSession, data_dir: str, cutoff: datetime = HOLDOUT_FROM
) -> DataFrame:
    """Predict the user's rating for each manga and log the error on held-out ratings."""
    predictions_df = taste.predict_ratings(Catalogue.open(spark, data_dir).core, cutoff)
    metrics = taste.evaluate_predictions(predictions_df)
    log.info(
        "error on %d held-out ratings: %s, against %s for the mean",
        metrics.test_rows,
        metrics.model,
        metrics.always_the_mean,
    )
    return predictions_df


def recommend_follows(
    spark: SparkSession, data_dir: str, cutoff: datetime = HOLDOUT_FROM
) -> DataFrame:
    """Score how likely the user is to follow each candidate manga and log ROC AUC on held-out follows."""
    scored_df = taste.score_candidates(Catalogue.open(spark, data_dir).core, cutoff)
    log.info("share of correctly ordered pairs: %s", taste.compute_roc_auc(scored_df))
    return scored_df
