"""Scan texts for license statements using ordered signature rules.

A text's words are first intersected with the rules' keywords, which rules out most documents. A
rule's regular expression runs only if all its keywords are present. Each match is a span of words,
and overlapping spans are resolved by priority and containment.

The whole scan is a single column expression, so it requires no shuffle.
"""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inkshelf.llm.license_signatures import ANY_WORD, SIGNATURES, Signature
from inkshelf.llm.rows import pack_rows, unpack_rows
from inkshelf.llm.words import null_to_empty
from inkshelf.operators.shaping import evaluate_once

# Matches digits, letters and all non-ASCII characters. Assumes the text is already lowercased.
_WORD_PATTERN = r"[a-z0-9\x{80}-\x{10FFFF}]+"
# The only non-ASCII letter that lowercases to ASCII, and a placeholder to replace it with.
_KELVIN_SIGN = "\N{KELVIN SIGN}"
_STAND_IN = "\N{LATIN SMALL LETTER KRA}"

_RULES_SCHEMA = "array<struct<rule int, label string, priority int, confidence double, keywords array<string>, regex string>>"


def scan_licenses(
    documents: DataFrame, signatures: Sequence[Signature] = SIGNATURES
) -> DataFrame:
    """Scan ``text`` for licenses and add ``n_words``, ``detections``, ``licenses`` and ``score``.

    Each detection has a zero-based ``first_word`` and ``last_word``, its ``rule`` (an index into
    ``signatures``), that rule's ``label``, ``priority`` and ``confidence``, and a ``suppressed`` flag.
    A detection is suppressed if it overlaps one of higher priority or is contained in one of equal
    priority; ties on identical spans go to the earlier rule. ``licenses`` holds the sorted, distinct
    labels of the unsuppressed detections, and ``score`` is their highest confidence.

    Null text is treated as empty. Without detections, both arrays are empty and the score is 0.
    """
    scanned = evaluate_once(
        pack_rows(documents), "scan", _scan(null_to_empty("row.text"), signatures)
    )
    unsuppressed = F.expr(
        "filter(scan.detections, found -> NOT found.suppressed AND found.label IS NOT NULL)"
    )
    output_columns = {
        "n_words": F.col("scan.n_words"),
        "detections": F.col("scan.detections"),
        "licenses": F.sort_array(F.array_distinct(unsuppressed["label"])),
        "score": F.coalesce(F.array_max(unsuppressed["confidence"]), F.lit(0.0)),
    }
    return unpack_rows(scanned.withColumns(output_columns), *output_columns)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluating ``value`` once even if it is used repeatedly or in a loop."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def _scan(text: Column, signatures: Sequence[Signature]) -> Column:
    rules = [
        {
            **signature._asdict(),
            "rule": index,
            "regex": _to_positional_pattern(signature.pattern),
        }
        for index, signature in enumerate(signatures)
    ]
    all_rules = F.from_json(F.lit(json.dumps(rules)), _RULES_SCHEMA)
    keywords = sorted(
        {keyword for signature in signatures for keyword in signature.keywords}
    )
    all_keywords = F.from_json(F.lit(json.dumps(keywords)), "array<string>")

    def select_candidate_rules(present_keywords: Column) -> Column:
        def has_all_keywords(rule: Column) -> Column:
            return F.forall(
                rule["keywords"],
                lambda keyword: F.array_contains(present_keywords, keyword),
            )

        return F.when(
            F.size(present_keywords) > 0, F.filter(all_rules, has_all_keywords)
        )

    def detect_licenses(words: Column, candidate_rules: Column) -> Column:
        has_labeled_rule = F.exists(
            candidate_rules, lambda rule: rule["label"].isNotNull()
        )
        detections = F.when(
            has_labeled_rule,
            _let(_find_matches(words, candidate_rules), _mark_suppressed),
        )
        return F.coalesce(detections, F.array())

    def scan_words(words: Column) -> Column:
        candidate_rules = _let(
            F.array_intersect(words, all_keywords), select_candidate_rules
        )
        detections = _let(candidate_rules, lambda rules: detect_licenses(words, rules))
        return F.struct(
            F.size(words).cast("bigint").alias("n_words"),
            detections.alias("detections"),
        )

    lowercased = F.lower(F.replace(text, F.lit(_KELVIN_SIGN), F.lit(_STAND_IN)))
    return _let(F.regexp_extract_all(lowercased, F.lit(_WORD_PATTERN), 0), scan_words)


def _to_positional_pattern(pattern: str) -> str:
    """Rewrite a pattern for indexed text like `` under#7 the#8``, so matches include word positions."""
    regex = pattern.replace(" ", r"#\d+ ").replace(ANY_WORD, "[^ #]+")
    return rf" (?:{regex})#\d+"


def _find_matches(words: Column, rules: Column) -> Column:
    """Return all matches of all rules, sorted by start position."""

    def to_detection(match: Column, rule: Column) -> Column:
        return F.struct(
            F.regexp_extract(match, r"#(\d+)", 1).cast("bigint").alias("first_word"),
            F.substring_index(match, "#", -1).cast("bigint").alias("last_word"),
            *[
                rule[name].alias(name)
                for name in ("rule", "label", "priority", "confidence")
            ],
        )

    def apply_rules(indexed_text: Column) -> Column:
        def apply_rule(rule: Column) -> Column:
            matches = F.regexp_extract_all(indexed_text, rule["regex"], 0)
            return F.transform(matches, lambda match: to_detection(match, rule))

        return F.sort_array(F.flatten(F.transform(rules, apply_rule)))

    indexed_words = F.transform(
        words,
        lambda word, index: F.concat(
            F.lit(" "), word, F.lit("#"), index.cast("string")
        ),
    )
    return _let(F.array_join(indexed_words, ""), apply_rules)


def _mark_suppressed(found: Column) -> Column:
    """Add a ``suppressed`` flag to each detection in linear rather than quadratic time.

    A rule starts at most one match per word, so the distance between overlapping detections in the
    array is bounded by the longest match length times the number of rules.
    """
    max_match_length = F.array_max(
        F.transform(
            found,
            lambda detection: detection["last_word"] - detection["first_word"] + 1,
        )
    )

    def mark_all(radius: Column) -> Column:
        def mark_detection(detection: Column, index: Column) -> Column:
            neighbors = F.slice(
                found, F.greatest(index - radius, F.lit(0)) + 1, 2 * radius + 1
            )
            return detection.withField(
                "suppressed",
                F.exists(neighbors, lambda other: _suppresses(other, detection)),
            )

        return F.transform(found, mark_detection)

    return _let(
        (max_match_length * F.size(F.array_distinct(found["rule"]))).cast("int"),
        mark_all,
    )


def _suppresses(other: Column, detection: Column) -> Column:
    overlaps = (other["first_word"] <= detection["last_word"]) & (
        detection["first_word"] <= other["last_word"]
    )
    contains = (other["first_word"] <= detection["first_word"]) & (
        detection["last_word"] <= other["last_word"]
    )
    is_longer = (
        other["last_word"] - other["first_word"]
        > detection["last_word"] - detection["first_word"]
    )
    wins_tiebreak = (
        (other["priority"] == detection["priority"])
        & contains
        & (is_longer | (other["rule"] < detection["rule"]))
    )
    return overlaps & ((other["priority"] > detection["priority"]) | wins_tiebreak)
