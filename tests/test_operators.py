"""Tests for generic operators against brute-force results, using skewed data where one key has half the rows."""

from collections import Counter, defaultdict
from itertools import pairwise
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from inkshelf.operators import checks, merging, ordering, paging
from inkshelf.operators.components import connected_components
from inkshelf.operators.joins import find_skewed_keys, join_batch, join_lookup
from inkshelf.operators.percentiles import aggregate_with_percentiles
from tests.builders import collect_column, make_df, collect_rows
from tests.comparison import assert_same_rows, get_executed_plan
from tests.conditions import setting

_random = Random(0)
ROWS = [
    (
        row_id,
        _random.choice(["hot"] * 4 + [None, "", "warm", f"rare{row_id}"]),
        _random.choice([None, 1.0, 1.0, _random.random()]),
    )
    for row_id in range(2000)
]


@pytest.fixture
def skewed(spark):
    return make_df(spark, "id long, key string, value double", ROWS).repartition(5)


def group_rows_by_key() -> dict:
    groups = defaultdict(list)
    for row in ROWS:
        groups[row[1]].append(row)
    return groups


def by_value_nulls_last(row: tuple) -> tuple:
    return row[2] is None, row[2] or 0, row[0]


@pytest.mark.parametrize("group", [["key"], []])
def test_number_rows(skewed, as_if_large, group):
    grouped_rows = group_rows_by_key().values() if group else [ROWS]
    expected = [
        (row[0], position, len(rows))
        for rows in grouped_rows
        for position, row in enumerate(sorted(rows, key=by_value_nulls_last))
    ]
    numbered_df = ordering.number_rows(
        skewed, group, [*ordering.nulls_last("value"), "id"]
    )
    assert collect_rows(numbered_df, "id", "position", "total") == sorted(expected)


def test_slice_groups_splits_hot_key_only_at_allowed_boundaries(skewed, as_if_large):
    sliced_df = ordering.slice_groups(
        skewed, ["key"], ["id"], may_start=F.isnull("value")
    )
    hot_rows = collect_rows(
        sliced_df.filter("key = 'hot'"), "id", "value", ordering.SLICE
    )
    assert max(Counter(row[2] for row in hot_rows).values()) < len(hot_rows) / 4
    for previous, current in pairwise(hot_rows):
        assert current[2] == previous[2] or (
            current[2] > previous[2] and current[1] is None
        )


def test_with_next_value_crosses_slice_boundaries(skewed, as_if_large):
    single_file_df = skewed.withColumn("file", F.lit("f"))
    sliced_df = ordering.slice_groups(single_file_df, ["file"], ["id"], F.lit(True))
    result_df = ordering.with_next_value(
        sliced_df.withColumn("copy", F.col("id")),
        ["file", "key"],
        "id",
        "copy",
        F.isnotnull("value"),
    )
    expected = [
        (row[0], next_row[0])
        for rows in group_rows_by_key().values()
        for row, next_row in pairwise([*rows, (None,)])
        if row[2] is not None
    ]
    assert collect_rows(result_df, "id", "next") == sorted(expected)


def test_percentiles_match_numpy(skewed, as_if_large):
    quantiles = {"low": 0.0, "middle": 0.5, "high": 0.95, "top": 1.0}
    result_df = aggregate_with_percentiles(
        skewed, ["key"], "value", "id", quantiles, F.count("*")
    )
    groups = group_rows_by_key()
    actual = collect_rows(result_df)
    assert len(actual) == len(groups)
    for key, *percentiles, count in actual:
        values = [row[2] for row in groups[key] if row[2] is not None]
        expected = (
            list(np.quantile(values, list(quantiles.values())))
            if values
            else [None] * 4
        )
        assert (percentiles, count) == (pytest.approx(expected), len(groups[key]))


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join(spark, skewed, as_if_large, how):
    lookup_df = make_df(
        spark, "key string, label int", [("hot", 1), ("", 2), (None, 3), ("absent", 4)]
    )
    assert_same_rows(
        join_lookup(skewed, lookup_df, ["key"], how), skewed.join(lookup_df, "key", how)
    )


def test_salted_join_distributes_hot_key_across_partitions(spark, skewed, as_if_large):
    with setting("spark.sql.adaptive.enabled", "false"):
        joined_df = join_lookup(
            skewed, make_df(spark, "key string", [("hot",)]), ["key"], "inner"
        )
        partition_sizes = collect_column(
            joined_df.groupBy(F.spark_partition_id()).count(), "count"
        )
    assert max(partition_sizes) < sum(partition_sizes) / 2


@pytest.mark.parametrize("how", ["left", "left_anti"])
def test_batch_join_matches_plain_join_and_prefilters_with_semi_join(spark, how):
    batch_df = make_df(spark, "id long", [(5,), (5,), (-1,), (None,)])
    table_df = spark.range(3_000_000).selectExpr("id", "id * 2 AS doubled")
    joined_df = join_batch(batch_df, table_df, ["id"], how)
    assert "LeftSemi" in get_executed_plan(joined_df)
    assert_same_rows(joined_df, batch_df.join(table_df.limit(10), "id", how))


def test_salt_count_scales_with_key_frequency(skewed):
    salt_counts = {
        row["_key"].key: row["_ways"]
        for row in find_skewed_keys(skewed, ["key"]).collect()
    }
    assert set(salt_counts) == {"hot", None, "", "warm"}
    assert salt_counts["hot"] > 2 * salt_counts["warm"]


@pytest.mark.parametrize("offset", [0, 7, 1990, 5000])
def test_get_page_at_any_offset(skewed, offset):
    page_df = paging.get_page(
        skewed, [*ordering.nulls_last("value"), "id"], paging.Page(20, offset)
    )
    numbered_rows = [
        (n, 2000, row[0])
        for n, row in enumerate(sorted(ROWS, key=by_value_nulls_last), 1)
    ]
    assert (
        collect_rows(page_df, "list_pos", "total", "id")
        == numbered_rows[offset : offset + 20]
    )


@pytest.mark.parametrize("limit, offset", [(0, 0), (101, 0), (20, -1)])
def test_page_rejects_invalid_limit_or_offset(limit, offset):
    with pytest.raises(ValueError):
        paging.Page(limit, offset)


def test_serve_pages_handles_block_boundaries_and_out_of_range_offsets(
    spark, skewed, as_if_large
):
    page_requests = [
        (key, limit, offset)
        for key in ("hot", "warm", "absent")
        for limit in (1, 100)
        for offset in (0, 99, 100, 150, 230, 2**31 - 1)
    ]
    requests_df = make_df(
        spark, "list string, limit int, offset int", [*page_requests, (None, None, -1)]
    )
    pages_df = paging.serve_pages(
        requests_df, skewed.withColumnRenamed("key", "list"), ["id"], "id"
    )
    ids = defaultdict(
        list,
        {key: [row[0] for row in rows] for key, rows in group_rows_by_key().items()},
    )
    expected = [
        (k, limit, offset, len(ids[k]), ids[k][offset : offset + limit])
        for k, limit, offset in page_requests
    ]
    assert collect_rows(pages_df) == [(None, None, -1, None, None), *sorted(expected)]


def test_keep_latest_per_key_returns_whole_rows_including_nulls(skewed):
    latest_df = merging.keep_latest_per_key(skewed, ["key"], ["id"], count_as="copies")
    expected = [(*rows[-1], len(rows)) for rows in group_rows_by_key().values()]
    assert collect_rows(latest_df, "id", "key", "value", "copies") == sorted(expected)


def test_preserve_existing_columns_keeps_stored_values_including_nulls(spark):
    existing_df = make_df(spark, "key int, since int", [(1, 10), (2, None)])
    incoming_df = make_df(spark, "key int", [(1,), (2,), (3,)])
    merged_df = merging.preserve_existing_columns(
        incoming_df, existing_df, ["key"], {"since": F.lit(99)}
    )
    assert collect_rows(merged_df) == [(1, 10), (2, None), (3, 99)]


def test_connected_components_of_chain_star_and_ring_graphs(spark):
    chain = list(range(120))
    star = list(range(200, 300))
    ring = [400, 401, 402]
    Random(1).shuffle(chain)
    edges = [
        *pairwise(chain),
        *[(200, leaf) for leaf in star],
        *pairwise(ring * 2),
        (500, 500),
    ]
    components_df = connected_components(make_df(spark, "a int, b int", edges))
    nodes_by_component = defaultdict(list)
    for node, component in collect_rows(components_df):
        nodes_by_component[component].append(node)
    assert sorted(nodes_by_component.values()) == [sorted(chain), star, ring]


def test_failure_counts_for_each_check_type(spark):
    rows = [
        ("a", "x", 0),
        ("a", "x", 0),
        ("a", "y", 11),
        (None, "ok", 10),
        (None, None, None),
    ]
    tables = {"t": make_df(spark, "id string, kind string, score int", rows)}
    suite = [
        checks.not_null("t", "id"),
        checks.unique("t", "id"),
        checks.accepted_values("t", "kind", ["ok"], checks.WARN),
        checks.accepted_values("t", "id", ["a"]),
        checks.in_range("t", "score", 1, 10),
    ]
    assert collect_rows(
        checks.run_checks(tables, suite), "check_name", "failures", "outcome"
    ) == [
        ("accepted_values", 0, "pass"),
        ("accepted_values", 2, "warn"),
        ("not_null", 2, "error"),
        ("range", 3, "error"),
        ("unique", 1, "error"),
    ]
    failing_df = checks.get_failing_rows(tables, suite, {"t": "id"})
    assert collect_column(failing_df, "bad_value") == [
        None,
        None,
        "0",
        "0",
        "11",
        "x",
        "x",
        "y",
    ]
