from collections import Counter

import pytest

import corpus_pipeline
from inkshelf.llm import queries
from inkshelf.sources.scratch import materialize
from tests.builders import collect_column, collect_rows
from tests.llm.corpus import assert_extra_columns_preserved, with_conflicting_columns
from tests.llm.test_near_duplicates import brute_force_clusters


@pytest.fixture(scope="module")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="module")
def results(spark, data_dir):
    """Return each stage's output for the sample documents, with edge-case rows and extra columns added."""
    sample_df = queries.read_table(spark, data_dir, "documents")
    edge_cases_df = spark.createDataFrame(
        [(900, None, None, None, None), (901, "", "en", None, 0)], sample_df.schema
    )
    outputs = {
        "input": materialize(
            with_conflicting_columns(
                sample_df.union(sample_df.filter("doc_id < 9")).union(edge_cases_df)
            )
        )
    }
    for name, stage in corpus_pipeline.STAGES:
        outputs[name] = materialize(stage(spark, [*outputs.values()][-1], data_dir))
    return outputs


def test_all_stages_preserve_input_columns(results):
    *unsharded_dfs, sharded_df = results.values()
    assert all(df.dtypes == results["input"].dtypes for df in unsharded_dfs)
    assert_extra_columns_preserved(unsharded_dfs[-1], results["input"])
    assert_extra_columns_preserved(sharded_df, results["input"], "shard")


def test_drops_low_quality_documents(spark, data_dir, results):
    accepted_ids = collect_column(
        queries.compute_quality_scores(spark, data_dir).filter("predicted = 1"),
        "doc_id",
    )
    assert set(
        collect_column(results["quality"].filter("doc_id < 900"), "doc_id")
    ) == set(accepted_ids)
    assert 150 < len(accepted_ids) < 200


def test_keeps_first_document_per_near_duplicate_cluster(results):
    ids, texts = zip(*collect_rows(results["quality"], "doc_id", "text"))
    expected_ids = [
        ids[index]
        for index, _, component_id in brute_force_clusters(texts, 5)
        if index == component_id
    ]
    assert collect_column(results["near_duplicates"], "doc_id") == expected_ids and len(
        expected_ids
    ) < len(set(ids))


def test_drops_contaminated_documents(spark, data_dir, results):
    contaminated_ids = set(
        collect_column(
            queries.benchmark_contamination(spark, data_dir).filter("contaminated"),
            "doc_id",
        )
    )
    input_ids = set(collect_column(results["near_duplicates"], "doc_id"))
    assert (
        collect_column(results["decontamination"], "doc_id")
        == sorted(input_ids - contaminated_ids)
        and input_ids & contaminated_ids
    )


def test_mixing_upsamples_documents_and_preserves_total_word_count(results):
    input_texts = dict(
        collect_rows(results["decontamination"].fillna({"text": ""}), "doc_id", "text")
    )
    mixed_rows = collect_rows(results["mixing"], "doc_id", "text", "n_chars")
    assert all(
        input_texts[doc_id].startswith(text) and n_chars == len(text)
        for doc_id, text, n_chars in mixed_rows
    )
    assert max(Counter(doc_id for doc_id, *_ in mixed_rows).values()) == 3
    total_words = sum(len(text.split()) for text in input_texts.values())
    assert sum(len(text.split()) for _, text, _ in mixed_rows) == pytest.approx(
        total_words, abs=10
    )


def test_every_mixed_row_gets_a_unique_shard_position(results):
    assert collect_rows(results["sharding"], "doc_id", "text") == collect_rows(
        results["mixing"], "doc_id", "text"
    )
    positions = collect_rows(results["sharding"], "shard", "slot")
    assert len(set(positions)) == len(positions) and {
        shard for shard, _ in positions
    } == set(range(8))


def test_empty_tables_produce_no_shards(spark, data_dir, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        queries.read_table(spark, data_dir, name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert (
        result_df.columns
        == ["doc_id", "text", "lang", "source", "n_chars", "shard", "slot"]
        and result_df.isEmpty()
    )
