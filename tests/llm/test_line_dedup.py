from collections import defaultdict
from random import Random

import pyarrow as pa
import pytest

from inkshelf.llm import line_dedup
from inkshelf.llm.line_dedup import drop_repeated_lines
from inkshelf.sources.scratch import materialize
from tests.builders import collect_rows
from tests.conditions import setting
from tests.llm.corpus import assert_extra_columns_preserved, documents, random_text


def brute_force_line_dedup(rows, min_length, min_documents, select_owner):
    def normalize(line):
        return line.encode().strip().lower().decode()

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)
    owner_by_line = {
        k: select_owner(ids)
        for k, ids in doc_ids_by_line.items()
        if len(k) >= min_length and len(ids) >= min_documents
    }
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if owner_by_line.get(normalize(line), doc_id) == doc_id
        ]
        yield doc_id, "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


@pytest.mark.parametrize("keeper, filter_bytes", [(max, 1 << 20), (min, 8)])
def test_matches_brute_force_regardless_of_filter_size(
    spark, either_plan, keeper, filter_bytes
):
    rng = Random(5)
    lines = (
        [random_text(n, 3) for n in range(250)]
        + ["a hot line"] * 120
        + ["", "é" * 9, "😀" * 10, "É" * 10, "é" * 10]
    )

    def make_variant(line):
        return rng.choice([line, line.upper(), f"\t\x0b{line} \r", f"{line}\u00a0"])

    rows = [
        (n, "\n".join(map(make_variant, rng.choices(lines, k=8)))) for n in range(200)
    ]
    rows += [
        rows[7],
        (8, "a hot line"),
        (300, None),
        (301, ""),
        (-5, "a hot line\n" * 50_000),
    ]
    with setting("spark.sql.execution.arrow.maxRecordsPerBatch", "37"):
        deduped_df = drop_repeated_lines(
            documents(spark, rows), 10, 4, keeper is max, filter_bytes
        )
    assert collect_rows(deduped_df, "doc_id", "text", "n_lines", "n_dropped") == sorted(
        brute_force_line_dedup(rows, 10, 4, keeper)
    )


def test_null_ids_count_as_one_document_and_never_retain_shared_lines(spark):
    input_df = documents(
        spark, [(None, "shared\nown"), (None, "own"), (1, "shared\nshared")]
    )
    deduped_df = drop_repeated_lines(input_df, min_length=3)
    assert collect_rows(deduped_df, "doc_id", "text") == [
        (None, "own"),
        (None, "own"),
        (1, "shared\nshared"),
    ]
    assert_extra_columns_preserved(deduped_df, input_df, "n_lines")


def test_filter_flags_all_duplicates_with_few_false_positives(spark):
    texts = [
        f"{random_text(n, 30)}\n{random_text(f'repeat {n % 100}', 30) if n < 200 else ''}"
        for n in range(5_000)
    ]
    input_df = materialize(documents(spark, list(enumerate(texts))).repartition(4))
    duplicate_filter = line_dedup._build_duplicate_filter(
        input_df, min_length=40, max_bytes=1 << 20
    )
    batch = pa.record_batch(
        {"row_id": range(5_000), "doc_id": range(5_000), "text": texts}
    )
    (candidates,) = line_dedup._find_candidate_lines(40, duplicate_filter, [batch])
    line_numbers = candidates["number"].to_pylist()
    assert line_numbers.count(1) == 200 and line_numbers.count(0) < 50


def test_empty_input_returns_no_rows(spark):
    assert drop_repeated_lines(documents(spark, [])).isEmpty()
