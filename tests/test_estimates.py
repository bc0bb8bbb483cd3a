"""Tests for queries with no exact SQL reference, using error bounds, holdout accuracy and brute force."""

import math
from itertools import combinations, product
from random import Random

import pytest
from pyspark.sql import functions as F

from inkshelf.catalogue import Catalogue
from inkshelf.plans import reports, taste, traffic
from inkshelf.queries.reports import (
    HOLDOUT_FROM,
    creator_circles,
    predict_personal_rating,
    recommend_follows,
)
from inkshelf.queries.traffic import approx_distinct_callers
from inkshelf.sources.schemas import CORE_MANGA, REQUESTS
from inkshelf.sources.scratch import materialize
from tests.builders import collect_column, day, make_df, request, collect_rows


@pytest.fixture(scope="module")
def core(spark, data_root):
    return materialize(Catalogue.open(spark, str(data_root / "sf0.1")).core)


def test_approximate_percentiles_are_within_rank_error_bound(spark):
    rng = Random(0)
    values = sorted(rng.expovariate(0.01) for _ in range(60_000))
    invalid_rows = [("/hot", None), ("/hot", math.inf), (None, math.nan)]
    requests_df = make_df(
        spark,
        "path string, duration_ms double",
        [("/hot", v) for v in values] + invalid_rows,
    )
    null_path_row, (_, *estimates, calls) = collect_rows(
        traffic.estimate_latency_percentiles(requests_df.repartition(6))
    )
    assert null_path_row == (None, None, None, None, 1) and calls == 60_002
    for estimate, quantile in zip(estimates, (0.5, 0.95, 0.99)):
        assert abs(values.index(estimate) / len(values) - quantile) < 0.001


def test_approximate_distinct_counts_are_accurate_and_ignore_duplicates(spark):
    events_df = spark.range(200_000).selectExpr(
        "timestamp_seconds(id) AS ts",
        "string(id) AS client_ip",
        "string(id div 4) AS path",
    )
    counts, counts_with_duplicates = (
        collect_rows(traffic.estimate_distinct_counts(df), "period", "callers", "paths")
        for df in (events_df.coalesce(1), events_df.union(events_df).repartition(7))
    )
    assert counts == counts_with_duplicates
    assert counts[-1][1:] == pytest.approx((200_000, 50_000), rel=0.05)


def brute_force_components(manga_rows: list[tuple]) -> list[tuple]:
    creators = {
        manga_id: {*authors, *artists} - {None, ""}
        for manga_id, authors, artists in manga_rows
    }
    component_by_id = {manga_id: {manga_id} for manga_id in creators}
    for left_id, right_id in combinations(creators, 2):
        if creators[left_id] & creators[right_id]:
            merged = component_by_id[left_id] | component_by_id[right_id]
            component_by_id |= dict.fromkeys(merged, merged)
    return sorted(
        (manga_id, min(component), len(component))
        for manga_id, component in component_by_id.items()
    )


def test_creator_components_match_brute_force_on_sample_data(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    manga_rows = collect_rows(
        Catalogue.open(spark, data_dir).manga, "manga_id", "authors", "artists"
    )
    assert collect_rows(creator_circles(spark, data_dir)) == brute_force_components(
        manga_rows
    )


def test_creator_components_handle_long_chains_and_hot_keys(spark, as_if_large):
    chain_rows = [
        (f"chain{n * 7 % 40}", [f"p{n}", None], [f"p{n + 1}", ""]) for n in range(40)
    ]
    hot_key_rows = [(f"crowd{n}", ["Busy", "Busy"], []) for n in range(40)]
    manga_rows = [
        *chain_rows,
        *hot_key_rows,
        ("alone", [], []),
        ("blank", [""], [None]),
        ("case", ["busy"], []),
    ]
    manga_df = make_df(
        spark,
        "manga_id string, authors array<string>, artists array<string>",
        manga_rows,
    )
    assert collect_rows(
        reports.cluster_by_shared_creators(manga_df)
    ) == brute_force_components(manga_rows)


def test_rating_model_beats_mean_baseline_without_label_leakage(core):
    predictions_df = taste.predict_ratings(core, HOLDOUT_FROM)
    pdf = predictions_df.toPandas()
    train = pdf[pdf.role == "train"]
    test = pdf[pdf.role == "test"]
    rmse = taste.evaluate_predictions(predictions_df)
    assert rmse.model**2 == pytest.approx(
        ((test.predicted_rating - test.user_rating) ** 2).mean()
    )
    baseline_mse = ((train.user_rating.mean() - test.user_rating) ** 2).mean()
    assert rmse.always_the_mean**2 == pytest.approx(baseline_mse)
    assert rmse.model < 0.75 * rmse.always_the_mean

    is_held_out = (F.col("user_followed_at") >= HOLDOUT_FROM) & F.isnotnull(
        "user_rating"
    )
    relabelled_df = core.withColumn(
        "user_rating", F.when(is_held_out, 1).otherwise(F.col("user_rating"))
    )
    before, after = (
        dict(collect_rows(df, "manga_id", "predicted_rating"))
        for df in (predictions_df, taste.predict_ratings(relabelled_df, HOLDOUT_FROM))
    )
    assert after == pytest.approx(before, abs=1e-9)


def test_holdout_follows_rank_high_without_label_leakage(core):
    scored_df = taste.score_candidates(core, HOLDOUT_FROM)
    scores = collect_rows(scored_df, "followed_later", "score")
    pairs = list(
        product(
            *(
                [score for followed, score in scores if followed is label]
                for label in (True, False)
            )
        )
    )
    expected_auc = sum((pos > neg) + (pos == neg) / 2 for pos, neg in pairs) / len(
        pairs
    )
    assert taste.compute_roc_auc(scored_df) == pytest.approx(expected_auc)
    assert expected_auc > 0.72

    train_followed_at = F.when(
        F.col("user_followed_at") < HOLDOUT_FROM, F.col("user_followed_at")
    )
    masked_df = core.withColumns(
        {
            "user_followed_at": train_followed_at,
            "is_followed": train_followed_at.isNotNull(),
        }
    )
    before, after = (
        dict(collect_rows(df, "manga_id", "score"))
        for df in (
            scored_df,
            taste.score_candidates(masked_df.repartition(3), HOLDOUT_FROM),
        )
    )
    assert after == pytest.approx(before, abs=1e-9)


@pytest.mark.parametrize("history, rating", [([], 5.5), ([(8, day(1, 1))], 8.0)])
def test_models_handle_cold_start(spark, history, rating):
    followed = [
        {
            "manga_id": "known",
            "tags": [],
            "user_rating": user_rating,
            "user_followed_at": followed_at,
        }
        for user_rating, followed_at in history
    ]
    manga_df = make_df(
        spark,
        CORE_MANGA,
        [{"manga_id": "bare", "tags": [], "is_followed": False}, *followed],
    )
    predicted = collect_column(
        taste.predict_ratings(manga_df, HOLDOUT_FROM), "predicted_rating"
    )
    assert predicted == pytest.approx([rating] * (1 + len(history)))
    scored_df = taste.score_candidates(manga_df, HOLDOUT_FROM)
    assert collect_column(scored_df, "score") == pytest.approx(
        [len(history) / 2], abs=1e-6
    )
    assert taste.compute_roc_auc(scored_df) is None


def test_rarest_tag_in_large_vocabulary_affects_prediction(spark):
    common_tags = [f"tag {number}" for number in range(1_000)]
    training_examples = [(["rare"], 10), ([], 2), ([], 2)]
    rows = [
        {"tags": tags, "user_rating": rating, "user_followed_at": day(1, 1)}
        for tags, rating in training_examples
    ]
    rows += [{"tags": common_tags}] * 3 + [
        {"manga_id": "with", "tags": ["rare"]},
        {"manga_id": "without", "tags": []},
    ]
    predictions_df = taste.predict_ratings(
        make_df(spark, CORE_MANGA, rows), HOLDOUT_FROM
    )
    predicted = dict(collect_rows(predictions_df, "manga_id", "predicted_rating"))
    assert predicted["with"] > predicted["without"] + 0.5
