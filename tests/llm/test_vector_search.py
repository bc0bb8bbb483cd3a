from random import Random

import numpy as np
import pytest

from inkshelf.llm import vector_search
from inkshelf.llm.vector_search import IndexBlock, NearestNeighbours, build_index, top_k
from tests.builders import make_df, collect_rows
from tests.llm.corpus import with_conflicting_columns

WHOLE = "vec_id bigint, embedding array<bigint>"
FRACTIONS = "vec_id bigint, embedding array<float>"


def brute_force_top_k(vectors, queries, k):
    neighbours = []
    for query_id, query in queries:
        candidates = [
            (-sum(a * b for a, b in zip(query, v)), vec_id)
            for vec_id, v in vectors
            if vec_id != query_id
        ]
        neighbours += [
            (query_id, rank, vec_id, -distance)
            for rank, (distance, vec_id) in enumerate(sorted(candidates)[:k], 1)
        ]
    return sorted(neighbours)


@pytest.mark.parametrize("bits", [1, 6])
def test_matches_brute_force_across_tiles_with_ties_and_duplicate_vectors(
    spark, monkeypatch, bits
):
    for name, components in [("BLOCK", 400), ("STRIPE", 1_500), ("QUERY_BLOCK", 200)]:
        monkeypatch.setattr(vector_search, f"{name}_COMPONENTS", components)
    rng = Random(bits)
    vectors = [
        (n, [rng.randint(-9, 9) for _ in range(8)] if n % 3 else [7] * 8)
        for n in range(600)
    ]
    vectors += [(600, []), (610, [0] * 8), (620, [50]), (630, [3] * 12)]
    vectors_df = with_conflicting_columns(make_df(spark, WHOLE, vectors))
    neighbours_df = top_k(
        build_index(vectors_df, bits), vectors_df.filter("vec_id % 10 = 0"), 5
    )
    assert collect_rows(neighbours_df) == brute_force_top_k(
        vectors, [row for row in vectors if row[0] % 10 == 0], 5
    )


def test_ignores_invalid_rows_and_deduplicates_queries(spark):
    invalid_rows = [
        (3, None),
        (4, [1, None]),
        (5, [1, float("nan")]),
        (6, [float("-inf"), 1]),
        (None, [9, 9]),
    ]
    vectors_df = make_df(
        spark,
        FRACTIONS,
        [(1, [0.5, 1]), (2, [2, -0.25]), (2, [2, -0.25]), *invalid_rows],
    )
    index_df = build_index(vectors_df)
    assert collect_rows(top_k(index_df, vectors_df, 5)) == [
        (1, 1, 2, 0.75),
        (1, 2, 2, 0.75),
        (2, 1, 1, 0.75),
    ]
    assert collect_rows(
        top_k(index_df, vectors_df.filter("vec_id = 1"), 1, skip_own_id=False)
    ) == [(1, 1, 1, 1.25)]


def test_large_scores_are_exact_and_saturate_on_overflow(spark):
    vectors_df = make_df(
        spark,
        WHOLE,
        [
            (0, [2**31, 1]),
            (1, [2**31, 1]),
            (2, [2**31, 2]),
            (3, [2**62, 0]),
            (4, [-(2**62), 0]),
        ],
    )
    neighbours_df = top_k(build_index(vectors_df), vectors_df.filter("vec_id = 0"), 5)
    assert collect_rows(neighbours_df, "rank", "score") == [
        (1, 2**63 - 1),
        (2, 2**62 + 2),
        (3, 2**62 + 1),
        (4, 1 - 2**63),
    ]


def test_empty_index_or_queries_return_no_rows(spark):
    vectors_df = make_df(spark, WHOLE, [(1, [1])])
    empty_df = make_df(spark, WHOLE, [])
    assert (
        top_k(build_index(empty_df), vectors_df, 3).isEmpty()
        and top_k(build_index(vectors_df), empty_df, 3).isEmpty()
    )


def test_distance_bounds_prune_most_exact_distance_computations(spark, monkeypatch):
    vectors = np.random.default_rng(0).normal(0, 32, (4_000, 32)).astype(int)
    index_df = build_index(
        make_df(spark, WHOLE, list(enumerate(vectors.tolist()))).coalesce(1)
    )
    block = IndexBlock.of(index_df.toArrow(), 0)
    query = vectors[0]
    (lower,), (upper,) = block.distance_bounds(query[None])
    assert (lower <= -block.exact @ query).all() and (
        -block.exact @ query <= upper
    ).all()

    scanned_rows = []
    original_distances = block.distances
    monkeypatch.setattr(
        block,
        "distances",
        lambda query, rows: scanned_rows.extend(rows)
        or original_distances(query, rows),
    )
    nearest = NearestNeighbours(query, 5)
    nearest.refine(block, lower, upper, np.ones(4_000, bool))
    assert nearest.ids.tolist() == np.argsort(-vectors @ query)[:5].tolist()
    assert len(scanned_rows) < 100 and (np.diff(lower[scanned_rows]) >= 0).all()
