"""Tests for license detection. All license notices are synthetic."""

import re

from inkshelf.llm import queries
from inkshelf.llm.license_signatures import SIGNATURES, Signature
from inkshelf.llm.licenses import scan_licenses
from tests.builders import collect_rows
from tests.comparison import get_executed_plan
from tests.llm.corpus import assert_extra_columns_preserved, documents

NOTICES = {
    "Released under the MIT License.": ["mit"],
    "Licensed under the Apache License, Version 2.0.": ["apache-2"],
    "This work is licensed under the GNU General Public License, version 3.": ["gpl-3"],
    "See the GNU Lesser General Public License v2.1": ["lgpl-2.1"],
    "the GNU Affero General Public\n * License as published by the Free Software Foundation, version 3": [
        "agpl-3"
    ],
    "under the GNU General Public License": ["gpl"],
    "CC BY-NC-SA 4.0": ["cc-by-nc-sa"],
    "https://creativecommons.org/licenses/by-nc-nd/4.0/": ["cc-by-nc-nd"],
    "Creative Commons Attribution-NonCommercial-ShareAlike": ["cc-by-nc-sa"],
    "Creative Commons Attribution - Pas d’Utilisation Commerciale": ["cc-by-nc"],
    "// SPDX-License-Identifier: MIT-0": ["mit-0"],
    "Text: CC BY-SA. Code: 3-clause BSD license. Logo: tous droits réservés.": [
        "all-rights-reserved",
        "bsd-3-clause",
        "cc-by-sa",
    ],
    "Neither the name of Acme nor the names of its contributors may be used to endorse or promote products": [
        "bsd-3-clause"
    ],
    "It is not licensed under the MIT license, but under the MPL 2.0.": ["mpl-2"],
    "This is not covered by the GNU General Public License, and not in the public domain.": [],
    "Sie kam mit Lizenz zum Apache, to submit license forms.": [],
}


def test_overlapping_detections_resolve_to_the_most_specific(spark):
    input_df = documents(spark, list(enumerate(NOTICES)))
    scanned_df = scan_licenses(input_df)
    actual = collect_rows(scanned_df, "text", "licenses", "score")
    assert {text: licenses for text, licenses, _ in actual} == NOTICES
    assert all(
        0 < score <= 1 if licenses else score == 0 for _, licenses, score in actual
    )
    assert not re.search("Exchange|Python|from_json", get_executed_plan(scanned_df))
    assert_extra_columns_preserved(scanned_df, input_df, "score")


def test_overlaps_resolve_by_priority_then_containment_then_order(spark):
    rules = [
        Signature("first", ("a",), "a b", 1, 0.1),
        Signature("twin", ("a",), "a _", 1, 0.9),
        Signature("inner", ("b",), "b", 1, 0.9),
        Signature("crossing", ("c",), "b c", 1, 0.2),
        Signature("long", ("e",), "d e f", 1, 0.9),
        Signature("urgent", ("e",), "e", 2, 0.3),
        Signature("gated", ("c", "absent"), "c", 9, 0.9),
    ]
    scanned_df = scan_licenses(documents(spark, [(1, "A, b-c d e f")]), rules)
    assert collect_rows(scanned_df, "licenses", "score") == [
        (["crossing", "first", "urgent"], 0.3)
    ]


def generate_minimal_matches(pattern: str) -> list[str]:
    """Return one match per top-level alternative, omitting optional parts and taking the first nested choice."""
    while "(" in pattern:
        pattern = re.sub(r"\(\?:[^()]*\)(\?|\*|\{0,\d+\})", "", pattern)
        pattern = re.sub(
            r"\(\?:([^()|]*)[^()]*\)(?![?*]|\{0)(\{1,\d+\})?", r"\1", pattern, count=1
        )
    return (
        re.sub(r"\w\?", "", re.sub(r"\[(.)[^]]*\]", r"\1", pattern))
        .replace("_", "any")
        .split("|")
    )


def test_every_signature_passes_its_prefilter_and_matches(spark):
    examples = [
        (rule_id, text)
        for rule_id, rule in enumerate(SIGNATURES)
        for text in generate_minimal_matches(rule.pattern)
    ]
    # Negation rules are only evaluated alongside a rule that identifies a license.
    scanned_df = scan_licenses(
        documents(spark, [(rule_id, f"GPL: {text}") for rule_id, text in examples])
    )
    assert len(SIGNATURES) > 300
    assert (
        collect_rows(
            scanned_df.filter("NOT array_contains(detections.rule, doc_id)"), "text"
        )
        == []
    )


def test_counts_base_phrases_across_full_text_including_suppressed_matches(
    spark, tmp_path
):
    texts = [
        None,
        "",
        "é_x UNDER\nthe\tMIT--license; cc-by-nc-sa; Apache license version 20",
        "écc by nc, cc by ncé, cc\u00a0by nc, public domain mar\N{KELVIN SIGN} 😀",
        "x cc by nc " * 30_000,
    ]
    documents(spark, [*enumerate(texts), (0, None)]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert collect_rows(queries.find_document_licenses(spark, str(tmp_path))) == [
        *[(0, 0, 0, None, None, "", "", 0)] * 2,
        (1, 0, 0, None, None, "", "", 0),
        (2, 14, 2, 2, 6, "cc-by-nc,mit", "apache,cc-by-nc,cc-by-nc-sa,mit", 0.9),
        (3, 12, 0, None, None, "", "cc-by", 0.9),
        (4, 120_000, 30_000, 1, 119_997, "cc-by-nc", "cc-by-nc", 0.9),
    ]


def test_matches_brute_force_search_on_sample_documents(spark, data_root):
    phrases = {
        "under the mit license": "mit",
        "apache license version 2": "apache-2",
        "cc by nc": "cc-by-nc",
    }
    expected = []
    for doc_id, text in collect_rows(
        queries.read_table(spark, str(data_root / "sf0.01"), "documents"),
        "doc_id",
        "text",
    ):
        words = re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.encode().lower().decode()
        )
        ngrams = (
            (start, " ".join(words[start : start + width]))
            for width in (3, 4)
            for start in range(len(words) - width + 1)
        )
        matches = {start: phrases[ngram] for start, ngram in ngrams if ngram in phrases}
        position_bounds = min(matches, default=None), max(matches, default=None)
        expected.append(
            (
                doc_id,
                len(words),
                len(matches),
                *position_bounds,
                ",".join(sorted(set(matches.values()))),
            )
        )
    assert (
        collect_rows(
            queries.find_document_licenses(spark, str(data_root / "sf0.01")).drop(
                "labels", "score"
            )
        )
        == expected
    )


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(documents(spark, [])).isEmpty()
