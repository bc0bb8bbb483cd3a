from collections import Counter, defaultdict
from random import Random

import pytest
from pyspark.sql import functions as F

from inkshelf.llm.sharding import assign_shards, write_shards
from tests.builders import make_df, collect_rows
from tests.llm.corpus import assert_extra_columns_preserved, with_conflicting_columns

DOCUMENTS_SCHEMA = "doc_id bigint, name string, bytes bigint"


def shard_rows(spark, rows, num_shards):
    return assign_shards(
        make_df(spark, DOCUMENTS_SCHEMA, rows),
        num_shards,
        F.col("name"),
        F.col("bytes"),
    )


def make_skewed_rows(count):
    """Generate rows with keys skewed towards low values, where rows are also largest."""
    rng = Random(count)
    keys = [int(rng.random() ** 2 * 10**9) for _ in range(count)]
    return [
        (n, f"{key:09}", rng.randrange(1, 400 if key < 10**8 else 40))
        for n, key in enumerate(keys)
    ]


@pytest.mark.parametrize(
    "hot", [[], [(n, "5", 90) for n in range(2_000)], [(None, None, 90)] * 2_000]
)
def test_shards_are_sorted_contiguous_and_balanced_under_skew(spark, hot):
    rows = make_skewed_rows(4_000) + hot
    result = collect_rows(
        shard_rows(spark, rows, 8), "shard", "slot", "doc_id", "name", "bytes"
    )
    assert Counter(row[2:] for row in result) == Counter(rows)
    sort_keys = [(name or "", doc_id or 0) for _, _, doc_id, name, _ in result]
    assert sort_keys == sorted(sort_keys)
    mean_size = sum(size for *_, size in rows) / 8
    for shard in range(8):
        rows_in_shard = [row for row in result if row[0] == shard]
        assert [row[1] for row in rows_in_shard] == list(range(len(rows_in_shard)))
        assert (
            abs(sum(row[4] for row in rows_in_shard) - mean_size)
            <= mean_size / 32 + 400
        )


def test_sharding_is_deterministic_and_colocates_small_key_groups(spark, tmp_path):
    make_df(
        spark, DOCUMENTS_SCHEMA, [(n, str(n // 3), 10) for n in range(9_001)]
    ).write.parquet(str(tmp_path / "rows"))
    input_df = spark.read.parquet(str(tmp_path / "rows"))
    first_run, second_run = (
        collect_rows(assign_shards(input_df, 7, F.col("name"), F.col("bytes")))
        for _ in range(2)
    )
    shards_by_key = defaultdict(set)
    for _, name, _, shard, _ in first_run:
        shards_by_key[name].add(shard)
    assert first_run == second_run and max(map(len, shards_by_key.values())) == 1


def test_oversized_row_leaves_no_empty_shard_and_invalid_sizes_count_as_one(
    spark, tmp_path
):
    rows = [(1, "a", 60), (2, "b", None), (3, "c", -4), (3, "c", -4), (4, "d", 0)]
    input_df = with_conflicting_columns(make_df(spark, DOCUMENTS_SCHEMA, rows))
    sharded_df = assign_shards(input_df, 3, F.col("name"), F.col("bytes"))
    assert_extra_columns_preserved(sharded_df, input_df, "shard")
    write_shards(sharded_df, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert collect_rows(written_df, "doc_id", "shard", "slot") == [
        (1, 0, 0),
        (2, 1, 0),
        (3, 1, 1),
        (3, 2, 0),
        (4, 2, 1),
    ]


def test_assigns_one_row_per_shard_when_fewer_rows_than_shards(spark):
    assert collect_rows(
        shard_rows(spark, [(1, "a", 5), (2, "b", 9)], 8), "shard", "slot"
    ) == [(0, 0), (1, 0)]


def test_empty_input_returns_no_rows(spark):
    assert shard_rows(spark, [], 8).isEmpty()
