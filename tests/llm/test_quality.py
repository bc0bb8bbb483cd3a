import pytest
from pyspark.sql import functions as F

from inkshelf.llm import quality, queries
from tests.builders import collect_column, make_df, collect_rows
from tests.comparison import get_executed_plan
from tests.llm.corpus import assert_extra_columns_preserved, documents, random_text

LABELS_SCHEMA = "doc_id bigint, quality int"


def made_up_text(number: int) -> str:
    """Return synthetic text: clean for even numbers, deliberately corrupted for odd numbers."""
    return (
        random_text(number, 120).upper().replace(" ", "$$$ !! ")
        if number % 2
        else random_text(number, 120)
    )


@pytest.fixture(scope="module")
def corpus(spark):
    return documents(
        spark,
        [(n, made_up_text(n)) for n in range(200)]
        + [(0, made_up_text(0)), (300, None)],
    )


@pytest.fixture(scope="module")
def labels(spark):
    return make_df(spark, LABELS_SCHEMA, [(n, 1 - n % 2) for n in range(100)])


@pytest.fixture(scope="module")
def model(corpus, labels):
    return quality.fit(corpus, labels)


def test_filters_unseen_documents_and_preserves_columns(corpus, model):
    filtered_df = quality.filter_by_quality(
        corpus.filter("doc_id BETWEEN 100 AND 199"), model, 0.3
    )
    assert collect_column(filtered_df, "doc_id") == list(range(100, 200, 2))
    assert (
        filtered_df.columns == corpus.columns
        and get_executed_plan(filtered_df).count("ArrowEvalPython") == 1
    )
    assert_extra_columns_preserved(filtered_df, corpus)


def test_scores_edge_cases_and_does_not_truncate_long_text(spark, model):
    text_with_corrupt_suffix = random_text(0, 2_000) + " ".join(
        map(made_up_text, range(1, 3_000, 2))
    )
    scored_df = quality.score(
        documents(
            spark, [(1, None), (2, ""), (3, text_with_corrupt_suffix), (None, "é")]
        ),
        model,
    )
    scores = dict(collect_rows(scored_df, "doc_id", "score"))
    assert (
        scores[1] == scores[2]
        and scores[3] < 0.3
        and all(0 <= score <= 1 for score in scores.values())
    )
    assert quality.score(documents(spark, []), model).isEmpty()


def test_fit_is_unaffected_by_invalid_labels_and_partitioning(
    spark, corpus, labels, model
):
    invalid_labels_df = make_df(
        spark,
        LABELS_SCHEMA,
        [(None, 1), (150, None), (151, 7), (152, 0), (152, 1), (999, 1), (4, 1)],
    )
    assert quality.fit(corpus.repartition(5), labels.union(invalid_labels_df)) == model


@pytest.mark.parametrize(
    "known, expected", [([], 0.5), ([(0, 1), (2, 1)], 0.75), ([(300, 0)], 1 / 3)]
)
def test_falls_back_to_prior_when_a_class_is_missing(spark, corpus, known, expected):
    prior_model = quality.fit(corpus, make_df(spark, LABELS_SCHEMA, known))
    assert prior_model.probabilities([b"", b"any text"]) == pytest.approx(
        [expected] * 2
    )


def test_fits_with_one_example_per_class(spark, corpus):
    minimal_model = quality.fit(
        corpus, make_df(spark, LABELS_SCHEMA, [(0, 1), (300, 0)])
    )
    assert all(
        0 <= score <= 1 for score in minimal_model.probabilities([b"", b"any text"])
    )


def test_holdout_predictions_are_accurate_and_calibrated(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scored_df = queries.compute_quality_scores(spark, data_dir).join(
        queries.read_table(spark, data_dir, "labels"), "doc_id"
    )
    by_label = scored_df.filter("held_out").groupBy("quality")
    (_, false_positive_rate, bad_score), (_, true_positive_rate, good_score) = (
        collect_rows(by_label.agg(F.avg("predicted"), F.avg("score")))
    )
    assert true_positive_rate > 0.99 and false_positive_rate < 0.1
    assert good_score > 0.97 and bad_score < 0.1
