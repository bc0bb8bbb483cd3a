from pyspark.sql import functions as F

from inkshelf.llm import bloom
from inkshelf.llm.rows import join_decisions, pack_with_row_id, unpack_rows
from tests.builders import collect_rows


def test_no_false_negatives_and_few_false_positives(spark):
    bloom_filter = bloom.BlockedBloomFilter(spark.range(5_000), "id")
    probe_df = spark.range(105_000)
    positives, true_positives = (
        bloom_filter.possible(probe_df)
        .agg(F.count("*"), F.count_if(F.col("id") < 5_000))
        .first()
    )
    assert true_positives == 5_000 and positives - true_positives < 300
    assert bloom_filter.absent(probe_df).count() == 105_000 - positives


def test_saturated_filter_has_no_false_negatives(spark, monkeypatch):
    monkeypatch.setattr(bloom, "MAX_BLOCKS", 2)
    assert (
        bloom.BlockedBloomFilter(spark.range(5_000), "id")
        .absent(spark.range(5_000))
        .isEmpty()
    )


def test_parquet_rows_get_ids_without_materialization(spark, tmp_path, as_if_large):
    spark.range(0, 90, 1, 3).select(F.lit(7).alias("doc_id")).write.parquet(
        str(tmp_path / "alike")
    )
    input_df = spark.read.parquet(str(tmp_path / "alike"))
    packed_df = pack_with_row_id(input_df.filter("doc_id = 7"))
    assert all("alike" in path for path in packed_df.inputFiles())
    decisions_df = packed_df.filter("row_id.number < 10").select(
        "row_id", F.lit(True).alias("chosen")
    )
    assert (
        collect_rows(unpack_rows(join_decisions(packed_df, decisions_df), "chosen"))
        == [(7, None)] * 60 + [(7, True)] * 30
    )
    assert (
        pack_with_row_id(input_df.union(input_df)).select("row_id").distinct().count()
        == 180
    )
