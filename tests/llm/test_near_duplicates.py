from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from inkshelf.llm import near_duplicates
from inkshelf.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    label_near_duplicates,
)
from inkshelf.llm.shingles import MinMaxHasher, find_spanning_edges
from tests.builders import collect_rows
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    documents,
    edited,
    random_text,
)


def brute_force_clusters(texts: list[str | None], width: int) -> list[tuple]:
    def build_shingles(words):
        return {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, bool(words)))
        }

    shingle_sets, labels = [
        build_shingles((text or "").encode().lower().split()) for text in texts
    ], list(range(len(texts)))
    for (a, shingles_a), (b, shingles_b) in combinations(enumerate(shingle_sets), 2):
        overlap = len(shingles_a & shingles_b)
        if overlap and 100 * overlap >= 80 * (
            len(shingles_a) + len(shingles_b) - overlap
        ):
            labels_to_merge = labels[a], labels[b]
            labels = [
                min(labels_to_merge) if label in labels_to_merge else label
                for label in labels
            ]
    return [
        (index, len(shingles), label)
        for index, (shingles, label) in enumerate(zip(shingle_sets, labels))
    ]


def make_edge_case_corpus() -> list[str | None]:
    original = random_text("original", 100)
    passage = random_text("passage", 60)
    chain_words = random_text("chain", 200).split()
    chain = [
        " ".join(chain_words[start : start + 100])
        for start in (30, 90, 0, 60, 10, 80, 20, 70, 40, 50)
    ]
    threshold_cases = [
        random_text("tie", 41),
        random_text("tie", 51),
        random_text("miss", 40),
        random_text("miss", 51),
    ]
    variants = [edited(original, seed, seed % 7) for seed in range(1, 70)] + [
        original
    ] * 30
    boilerplate = [
        f"{passage} {edited(random_text(n // 2, 12 + n // 2), n, 1)}" for n in range(40)
    ]
    edge_cases = [
        None,
        "",
        " \n",
        "one",
        "ONE\t",
        "one one",
        "É a",
        "é a",
        "a\u00a0b",
        random_text(0, 60_000),
        random_text(0, 55_000),
    ]
    return chain + threshold_cases + variants + boilerplate + edge_cases


@pytest.mark.parametrize("width", [2, 5])
def test_connected_components_match_brute_force(spark, width):
    labelled_df = label_near_duplicates(
        documents(spark, list(enumerate(make_edge_case_corpus()))),
        SimilarityConfig(shingle_words=width),
    )
    assert collect_rows(labelled_df) == brute_force_clusters(
        make_edge_case_corpus(), width
    )


@pytest.mark.parametrize(
    "outer_blocks", [0, 1_000], ids=["grouped anew", "block against block"]
)
def test_no_edges_are_lost_when_groups_exceed_block_size(
    spark, monkeypatch, as_if_large, outer_blocks
):
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCUMENTS", 4)
    monkeypatch.setattr(near_duplicates, "MAX_OUTER_BLOCKS", outer_blocks)
    labelled_df = label_near_duplicates(
        documents(spark, list(enumerate(make_edge_case_corpus()))),
        SimilarityConfig(shingle_words=2),
    )
    assert collect_rows(labelled_df) == brute_force_clusters(make_edge_case_corpus(), 2)


def test_shared_template_does_not_trigger_all_pairs_comparison(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCUMENTS", 8)
    monkeypatch.setattr(near_duplicates, "MAX_OUTER_BLOCKS", 1)
    compared_row_counts = []
    original_links = near_duplicates._BlockComparator._links

    def spy_on_links(comparator, blocks):
        compared_row_counts.append(blocks.count())
        return original_links(comparator, blocks)

    monkeypatch.setattr(near_duplicates._BlockComparator, "_links", spy_on_links)
    texts = [
        f"{random_text('template', 100)} {random_text(seed, 16)}"
        for seed in range(1_500)
    ]
    labelled_df = label_near_duplicates(
        documents(spark, list(enumerate([*texts, f"{texts[700]} more"])))
    )
    assert collect_rows(
        labelled_df.filter("doc_id != component_id"), "doc_id", "component_id"
    ) == [(1_500, 700)]
    assert sum(compared_row_counts) < 20 * len(texts)


def test_keeps_exactly_one_row_per_cluster(spark):
    a, b, c, d = (random_text(seed, 200) for seed in "abcd")
    expected_rows = [(None, d), (1, a), (3, b), (3, c), (4, None), (4, None), (5, "")]
    input_df = documents(
        spark,
        [
            *expected_rows,
            (1, a),
            (2, edited(a, 1, 1)),
            (None, b),
            (None, d),
            (9, c.upper()),
        ],
    )
    deduped_df = drop_near_duplicates(input_df)
    assert collect_rows(deduped_df, "doc_id", "text") == collect_rows(
        documents(spark, expected_rows), "doc_id", "text"
    )
    assert_extra_columns_preserved(deduped_df, input_df)


def test_empty_input_returns_no_rows(spark):
    assert label_near_duplicates(documents(spark, [])).isEmpty()


def test_min_max_hash_is_unbiased_with_lower_variance_than_equal_length_minhash():
    hasher = MinMaxHasher(shingle_words=1, bands=20, band_rows=5)
    assert len(hasher.permutations) == 50
    pairs = [(f"a{n} b{n}", f"b{n} c{n}") for n in range(2_000)]
    signatures = (
        [hasher.signature(hasher.shingles(text.encode())) for text in pair]
        for pair in pairs
    )
    estimates = [(left == right).mean() for left, right in signatures]
    assert np.mean(estimates) == pytest.approx(1 / 3, abs=0.005)
    assert np.var(estimates) < 0.7 * (1 / 3) * (2 / 3) / 100


def test_block_of_near_duplicates_yields_spanning_tree():
    shingle_sets = [np.array([*range(20), 100 + node], np.uint64) for node in range(50)]
    assert list(find_spanning_edges(np.arange(50), shingle_sets, Fraction(4, 5))) == [
        (0, node) for node in range(1, 50)
    ]
