from random import Random

import pytest

from inkshelf.llm.decontamination import drop_contaminated, mark_contaminated
from tests.builders import collect_column, make_df, collect_rows
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    documents,
    edited,
    random_text,
    with_conflicting_columns,
)

ITEMS_SCHEMA = "item_id bigint, text string"


def shingles(text: str) -> set[tuple]:
    words = text.split()
    return set(zip(*[words[offset:] for offset in range(5)]))


@pytest.mark.parametrize("percent", [80, 50])
def test_matches_brute_force_across_item_sizes(spark, either_plan, percent):
    rng = Random(percent)
    common_prefix = random_text("stock", 7)
    items = [
        (n, f"{common_prefix} {random_text(n, num_words)}")
        for n, num_words in enumerate([1, 2, 7, 13, 29, 47, 120, 900, 3_000])
    ]
    texts = [f"{random_text(-1, 50)} {common_prefix}"] * 30 + [
        " ".join(text for _, text in items)
    ]
    for _, item in items:
        words = item.split()
        min_words = 4 + -(-(len(words) - 4) * percent // 100)
        variants = [
            " ".join(words[:min_words]),
            " ".join(words[: min_words - 1]),
            " ".join(words[-min_words:]),
        ]
        variants += [
            edited(item, seed, rng.randrange(len(words) // 8 + 2)) for seed in range(8)
        ]
        texts += [
            f"{random_text(variant, 30)} {variant} {random_text(len(variant), 30)}"
            for variant in variants
        ]

    def find_contained_items(text):
        overlaps = [
            (item_id, len(shingles(item) & shingles(text)), len(shingles(item)))
            for item_id, item in items
        ]
        return [
            {"item_id": n, "containment": overlap / size}
            for n, overlap, size in overlaps
            if 100 * overlap >= percent * size
        ]

    marked_df = mark_contaminated(
        documents(spark, list(enumerate(texts))),
        make_df(spark, ITEMS_SCHEMA, items),
        percent / 100,
    )
    expected = [
        (n, bool(matches), matches)
        for n, matches in enumerate(map(find_contained_items, texts))
    ]
    assert collect_rows(marked_df, "doc_id", "contaminated", "items") == expected


def test_edge_case_rows_are_evaluated_independently(spark):
    item = "Où est la gare, 2 fois?"
    benchmark_df = with_conflicting_columns(
        make_df(
            spark,
            ITEMS_SCHEMA,
            [(None, item), (None, item), (2, None), (3, ""), (4, "a b")],
        )
    )
    contaminated_rows = [
        (1, "OÙ est\nla (gare) 2 fois"),
        (None, item),
        (2, item),
        (2, item),
        (3, f"{random_text(1, 300_000)} {item}"),
    ]
    clean_rows = [(None, "a b"), (1, "a b c d e f"), (4, None), (5, ""), (5, "")]
    input_df = documents(spark, contaminated_rows + clean_rows)
    result_df = drop_contaminated(input_df, benchmark_df)
    assert (
        collect_rows(result_df, "doc_id", "text") == clean_rows
        and result_df.columns == input_df.columns
    )
    assert_extra_columns_preserved(result_df, input_df)


def test_handles_empty_benchmark_or_corpus(spark):
    rows = [(1, random_text(1, 9))]
    assert collect_column(
        mark_contaminated(documents(spark, rows), make_df(spark, ITEMS_SCHEMA, [])),
        "contaminated",
    ) == [False]
    assert mark_contaminated(
        documents(spark, []), make_df(spark, ITEMS_SCHEMA, rows)
    ).isEmpty()
