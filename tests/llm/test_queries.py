import zlib

import pytest
from pyspark.sql import functions as F

from inkshelf.llm import queries
from tests.builders import make_df, collect_rows
from tests.comparison import assert_matches_sql


@pytest.mark.parametrize(
    "query",
    [
        queries.nearest_embeddings,
        queries.url_verdicts,
        queries.deduplicated_lines,
        queries.benchmark_contamination,
        queries.near_duplicate_components,
    ],
)
def test_matches_reference_sql_on_sample_data(spark, data_root, query):
    data_dir = str(data_root / "sf0.01")
    assert_matches_sql(
        query(spark, data_dir), queries.duckdb_sql(query.__name__), data_dir
    )


def test_nearest_embeddings_floors_components_and_drops_non_finite_vectors(
    spark, tmp_path
):
    vectors = [(0, [1, 1]), (1, [-0.001, 0.003]), (3, [None, 1]), (4, None)]
    vectors += [(2, [float("nan"), 1]), (50, [float("inf"), 1])]
    make_df(spark, "vec_id bigint, embedding array<float>", vectors).write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    assert collect_rows(queries.nearest_embeddings(spark, str(tmp_path))) == [
        (0, 1, 1, -256)
    ]


def test_source_mix_matches_corpus_size(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    texts = collect_rows(
        queries.read_table(spark, data_dir, "documents"), "doc_id", "text"
    )
    mix_df = queries.build_source_mix(spark, data_dir)
    assert collect_rows(mix_df, "doc_id", "size") == [
        (doc_id, len(text.encode().split())) for doc_id, text in texts
    ]
    sources = (
        mix_df.groupBy("source", "source_size", "target")
        .agg(F.sum("taken").alias("taken"))
        .collect()
    )
    assert all(abs(source.taken - source.target) <= 0.5 for source in sources)
    assert sum(source.target for source in sources) == pytest.approx(
        sum(source.source_size for source in sources)
    )


def test_shards_cover_all_documents_and_are_balanced_by_size(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    texts = collect_rows(
        queries.read_table(spark, data_dir, "documents").selectExpr(
            "doc_id", "binary(text)"
        )
    )
    shards_df = queries.assign_document_shards(spark, data_dir)
    assert collect_rows(shards_df, "doc_id", "size", "text_crc32") == [
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts
    ]
    sizes = dict(collect_rows(shards_df.groupBy("shard").sum("size")))
    assert list(sizes) == list(range(8)) and max(sizes.values()) < 1.06 * min(
        sizes.values()
    )
