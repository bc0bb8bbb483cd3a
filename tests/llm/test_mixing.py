from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from inkshelf.llm import mixing
from inkshelf.llm.mixing import allocate_tokens, assign_cyclic_weights, build_word_mix
from inkshelf.llm.words import word_count
from tests.builders import make_df, collect_rows
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    random_text,
    with_conflicting_columns,
)

SIZED = "doc_id bigint, source string, tokens int"
TEXTS = "doc_id bigint, source string, text string"
WEIGHTS_SCHEMA = "source string, weight double"


def test_weights_cycle_over_sources_in_code_point_order_with_nulls_last(spark):
    sources_df = make_df(
        spark, "source string", [("b",), (None,), ("B",), ("é",), ("b",), ("",)]
    )
    assert dict(collect_rows(assign_cyclic_weights(sources_df, (5, 2, 1)))) == {
        "": 5,
        "B": 2,
        "b": 1,
        "é": 5,
        None: 2,
    }


def test_allocates_exact_token_budget_per_source(spark, either_plan, monkeypatch):
    monkeypatch.setattr(mixing, "FAN_IN", 9)
    rng = Random(1)
    sources = ["hot"] * 600 + ["mid"] * 150 + [None] * 40 + ["small"] * 3
    rows = [(n, source, rng.randrange(40)) for n, source in enumerate(sources)]
    rows += [(900, "blank", None), (901, "unlisted", 25), (None, "mid", 9)]
    weights_df = make_df(
        spark,
        WEIGHTS_SCHEMA,
        [("hot", 1), ("mid", 2), (None, 1), ("small", 9), ("blank", 5), ("absent", 5)],
    )
    input_df = with_conflicting_columns(make_df(spark, SIZED, rows))
    allocated_df = allocate_tokens(input_df, weights_df, F.col("tokens"))

    sizes = Counter()
    allocated_tokens = Counter()
    truncated_docs = Counter()
    for _, source, tokens in rows:
        sizes[source] += tokens or 0
    # "small" hits the epoch cap immediately; the null source only after the excess is redistributed.
    remaining_budget = sizes.total() - 3 * sizes["small"] - 3 * sizes[None]
    targets = {
        "hot": remaining_budget / 3,
        "mid": 2 * remaining_budget / 3,
        None: 3 * sizes[None],
        "small": 3 * sizes["small"],
    }
    result = collect_rows(
        allocated_df, "doc_id", "source", "size", "source_size", "target", "taken"
    )
    assert len(result) == len(rows)
    for _, source, size, source_size, target, allocation in result:
        assert (source_size, target) == (
            sizes[source],
            pytest.approx(targets.get(source, 0)),
        )
        epochs = round(target) // max(source_size, 1)
        assert epochs * size <= allocation <= min(epochs + 1, 3) * size
        allocated_tokens[source] += allocation
        truncated_docs[source] += bool(size and allocation % size)
    assert +allocated_tokens == {
        source: round(target) for source, target in targets.items()
    }
    assert max(truncated_docs.values()) <= 1
    assert_extra_columns_preserved(allocated_df, input_df, "size", "taken")


def test_sampling_depends_on_seed_but_not_partitioning(spark):
    input_df = make_df(spark, SIZED, [(n, "a", 5) for n in range(200)])
    weights_df = make_df(spark, WEIGHTS_SCHEMA, [("a", 1)])

    def collect_allocations(df, seed):
        return collect_rows(
            allocate_tokens(df, weights_df, F.col("tokens"), total=503, seed=seed),
            "doc_id",
            "taken",
        )

    assert (
        collect_allocations(input_df.repartition(7), seed=0)
        == collect_allocations(input_df, seed=0)
        != collect_allocations(input_df, seed=1)
    )


def test_only_one_duplicate_row_is_truncated(spark):
    input_df = make_df(spark, SIZED, [(1, "a", 10)] * 4)
    allocated_df = allocate_tokens(
        input_df, make_df(spark, WEIGHTS_SCHEMA, [("a", 1)]), F.col("tokens"), total=53
    )
    assert collect_rows(allocated_df, "taken") == [(10,), (10,), (13,), (20,)]


def test_source_with_only_duplicates_meets_exact_budget(spark, either_plan):
    input_df = make_df(
        spark, SIZED, [(None, "a", 1)] * 900 + [(7, None, 4)] * 300 + [(8, "b", 1_000)]
    )
    weights_df = make_df(spark, WEIGHTS_SCHEMA, [("a", 1), (None, 1), ("b", 1)])
    allocation_counts = Counter(
        collect_rows(
            allocate_tokens(input_df, weights_df, F.col("tokens"), total=3 * 601),
            "source",
            "taken",
        )
    )
    assert allocation_counts == {
        ("a", 1): 601,
        ("a", 0): 299,
        (None, 4): 150,
        (None, 1): 1,
        (None, 0): 149,
        ("b", 601): 1,
    }


def test_mix_repeats_epochs_and_truncates_long_text_at_budget(spark):
    text = " é\u00a0a\t\n" + random_text(1, 99_999)
    input_df = make_df(spark, TEXTS, [(1, "a", text), (2, "a", None), (3, "a", " \r")])
    mixed_df = build_word_mix(
        allocate_tokens(
            input_df,
            make_df(spark, WEIGHTS_SCHEMA, [("a", 1)]),
            word_count("text"),
            total=260_001,
        )
    )
    truncated_text = text[:6] + random_text(1, 60_000)
    assert collect_rows(mixed_df, "doc_id", "epoch", "text") == [
        (1, 0, text),
        (1, 1, text),
        (1, 2, truncated_text),
    ]


def test_empty_input_returns_no_rows(spark):
    empty_df = make_df(spark, TEXTS, [])
    assert build_word_mix(
        allocate_tokens(
            empty_df, assign_cyclic_weights(empty_df, (1,)), word_count("text")
        )
    ).isEmpty()
