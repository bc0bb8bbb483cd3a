"""Model the user's preferences from tags and community statistics.

Both models are linear with L2 regularization. Spark ML fits them from per-partition aggregates, so
no rows are shuffled or collected, and the objective is convex, so results are reproducible. The
user's history is split at ``cutoff``: earlier data is used for training, later data only for evaluation.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression, LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inkshelf.plans.follows import MAX_RATING, MIN_RATING
from inkshelf.sources.scratch import materialize

# Tags are hashed into this many buckets, which bounds the size of the normal equations.
NUM_TAG_FEATURES = 2_048

# Regularization strength, expressed as a number of pseudo-observations with zero effect.
_PRIOR_ROWS = 3.0

_MIDDLE_RATING = (MIN_RATING + MAX_RATING) / 2


@dataclass(frozen=True)
class RatingError:
    """Model and mean-baseline RMSE on the test set. Both are None if the test set is empty."""

    test_rows: int
    model: float | None
    always_the_mean: float | None


def _statistics_features() -> dict[str, Column]:
    """Build comparably scaled features from community statistics, each with a missing-value indicator."""

    def center_rating(name: str) -> Column:
        value = F.col(name).cast("double")
        return F.when(value.between(MIN_RATING, MAX_RATING), value - _MIDDLE_RATING)

    features = {
        "average": center_rating("rating_average"),
        "bayesian": center_rating("rating_bayesian"),
        "reach": F.log1p("follows"),
        "talk": F.log1p("comments_count"),
    }
    return {
        **{name: F.coalesce(value, F.lit(0.0)) for name, value in features.items()},
        **{
            f"no_{name}": value.isNull().cast("double")
            for name, value in features.items()
        },
    }


def _with_features(
    core: DataFrame, num_buckets: int, *extra_cols: Column | str
) -> DataFrame:
    stat_features = _statistics_features()
    buckets = F.expr(
        f"transform(array_compact(tags), tag -> string(pmod(xxhash64(tag), {num_buckets}))) AS tags"
    )
    df = materialize(
        core.withColumns(stat_features).select(
            "manga_id", *extra_cols, buckets, *stat_features
        )
    )
    used_buckets = df.select(F.explode("tags")).distinct()
    vocabulary = sorted(bucket for (bucket,) in used_buckets.collect()) or [""]
    vectorized = CountVectorizerModel.from_vocabulary(
        vocabulary, "tags", "tag_flags"
    ).transform(df)
    assembler = VectorAssembler(
        inputCols=["tag_flags", *stat_features], outputCol="features"
    )
    return assembler.transform(vectorized)


def predict_ratings(
    core: DataFrame, cutoff: datetime, num_buckets: int = NUM_TAG_FEATURES
) -> DataFrame:
    """Predict the user's rating for each manga and assign its ``role``: train, test or unrated."""
    role = (
        F.when(F.isnull("user_rating"), "unrated")
        .when(F.col("user_followed_at") < cutoff, "train")
        .otherwise("test")
    )
    df = _with_features(core, num_buckets, role.alias("role"), "user_rating")

    def clamp_rating(value: Column | str) -> Column:
        return F.least(F.greatest(value, F.lit(MIN_RATING)), F.lit(MAX_RATING))

    train = df.filter("role = 'train'").withColumn("label", clamp_rating("user_rating"))
    train_count = train.count()
    if train_count:
        ridge = LinearRegression(solver="normal", standardization=False)
        df = ridge.setRegParam(_PRIOR_ROWS / train_count).fit(train).transform(df)
    else:
        df = df.withColumn("prediction", F.lit(_MIDDLE_RATING))
    predicted_rating = clamp_rating("prediction").alias("predicted_rating")
    return df.select("manga_id", "role", "user_rating", predicted_rating)


def evaluate_predictions(predictions: DataFrame) -> RatingError:
    """Compute the test RMSE of the model and of a baseline that always predicts the training mean."""
    test_rating = F.when(F.col("role") == "test", F.col("user_rating").cast("double"))
    train_mean = F.avg(F.when(F.col("role") == "train", F.col("user_rating")))
    metrics = predictions.agg(
        F.count(test_rating),
        F.sqrt(F.avg((test_rating - F.col("predicted_rating")) ** 2)),
        F.sqrt(F.var_pop(test_rating) + (F.avg(test_rating) - train_mean) ** 2),
    )
    return RatingError(*metrics.first())


def score_candidates(
    core: DataFrame, cutoff: datetime, num_buckets: int = NUM_TAG_FEATURES
) -> DataFrame:
    """Score each manga not followed before ``cutoff``, using a logistic model of earlier follows."""
    label = F.when(F.col("user_followed_at") < cutoff, 1.0).otherwise(0.0)
    df = _with_features(core, num_buckets, label.alias("label"), "is_followed")
    total_count, positive_count = df.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    score = F.lit(0.0)
    if 0 < positive_count < total_count:
        # Newton's method (IRLS) converges in a few passes over the data; gradient methods need dozens.
        logistic = GeneralizedLinearRegression(
            family="binomial", regParam=_PRIOR_ROWS / positive_count
        )
        train = df.select("label", "features").persist()
        try:
            df = logistic.fit(train).transform(df)
        finally:
            train.unpersist()
        score = F.col("prediction")
    return df.filter("label = 0").select(
        "manga_id", score.alias("score"), F.col("is_followed").alias("followed_later")
    )


def compute_roc_auc(scored: DataFrame) -> float | None:
    """Compute the ROC AUC for predicting later follows, or None unless both classes are present.

    This is the probability that a manga followed later outscores one that stayed unfollowed, with
    ties counting as half. It is computed with a sort rather than pairwise comparisons.
    """
    if scored.select("followed_later").distinct().count() < 2:
        return None
    labelled = scored.select(
        "score", F.col("followed_later").cast("double").alias("label")
    )
    return BinaryClassificationEvaluator(rawPredictionCol="score", numBins=0).evaluate(
        labelled
    )
