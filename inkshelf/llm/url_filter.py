"""Classify URLs against an allowlist and blocklist of any size.

Each URL is expanded into the few canonical rules that could match it. A blocked Bloom filter of the
rules discards nearly all of these candidates map-side. The remaining ones are hash-joined with the
rules to remove false positives.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inkshelf.llm.bloom import BlockedBloomFilter
from inkshelf.llm.rows import join_decisions, pack_with_row_id, unpack_rows
from inkshelf.llm.words import lower_ascii, null_to_empty
from inkshelf.operators.joins import join_lookup
from inkshelf.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"

_HOST_PATH_QUERY_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"
_TRACKING_PARAMETER_PATTERN = "^(utm_[^=]*|fbclid|gclid|msclkid)(=|$)"


def build_site_rules(rules: DataFrame) -> DataFrame:
    """Build site-level rules from rows of ``host``, ``path`` and ``verdict``.

    A rule matches URLs on its host or any subdomain whose path starts with the rule's path. A null
    path matches every path. Rows without a host are ignored, and paths must start with a slash.
    """
    host = lower_ascii(F.col("host"))
    path = null_to_empty("path")
    return rules.filter("host != ''").select(
        F.concat(host, path).alias("rule"),
        "verdict",
        _label_count(host).alias("labels"),
        F.length(path).alias("path_length"),
    )


def build_page_rules(rules: DataFrame) -> DataFrame:
    """Build rules that each match a single page, from rows of ``url`` and ``verdict``.

    Matching ignores the scheme, fragment, tracking parameters, query parameter order and host case.
    """
    null_int = F.lit(None).cast("int")
    return rules.filter(_extract_url_part("url", 1) != "").select(
        _canonicalize_url("url").alias("rule"),
        "verdict",
        null_int.alias("labels"),
        null_int.alias("path_length"),
    )


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Add the ``host`` and ``path`` of each page's ``url``, the matching ``rule``, and the ``verdict``.

    ``rules`` is the output of ``build_site_rules``, ``build_page_rules`` or their union. The longest
    match wins, and block takes precedence among equal-length or duplicate rules. If none matches,
    ``rule`` is null and the verdict is ``default``. A URL that is null or has no ``://`` gets an
    empty host and path, and matches nothing.
    """
    rules = rules.filter(F.col("verdict").isin(ALLOW, BLOCK))
    unique_rules = materialize(
        rules.groupBy("rule").agg(
            *[F.max(name).alias(name) for name in rules.columns[1:]]
        )
    )
    packed_pages = pack_with_row_id(
        pages,
        host=lower_ascii(_extract_url_part("url", 1)),
        path=_extract_url_part("url", 2),
    )

    candidates = BlockedBloomFilter(unique_rules, "rule").possible(
        _generate_candidate_rules(packed_pages, unique_rules)
    )
    matches = join_lookup(
        candidates,
        unique_rules.select("rule", "verdict"),
        ["rule"],
        "inner",
        hashed=True,
    )
    best_match = F.max(
        F.struct(F.length("rule"), F.col("verdict") == BLOCK, "rule", "verdict")
    ).alias("winner")
    decisions = (
        matches.groupBy("row_id")
        .agg(best_match)
        .select("row_id", "winner.rule", "winner.verdict")
    )
    classified = join_decisions(packed_pages, decisions).fillna({"verdict": default})
    return unpack_rows(classified, "host", "path", "rule", "verdict")


def _generate_candidate_rules(packed_pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Generate each candidate ``rule`` that would match a page's URL.

    Only host label counts and path lengths that occur in ``rules`` are used, so the longest rule
    bounds the number of candidates.
    """
    label_counts, path_lengths, num_page_rules = rules.agg(
        F.collect_set("labels"),
        F.collect_set("path_length"),
        F.count_if(F.isnull("labels")),
    ).first()

    def explode_up_to(values: list[int], max_value: Column) -> Column:
        return F.explode(
            F.filter(
                F.lit(sorted(values)).cast("array<int>"),
                lambda value: value <= max_value,
            )
        )

    expanded = packed_pages.select(
        "row_id",
        "host",
        "path",
        explode_up_to(label_counts, _label_count("host")).alias("labels"),
    )
    expanded = expanded.withColumn(
        "path_length", explode_up_to(path_lengths, F.length("path"))
    )
    site_candidates = expanded.selectExpr(
        "row_id",
        "substring_index(host, '.', -labels) || left(path, path_length) AS rule",
    )
    if not num_page_rules:
        return site_candidates
    return site_candidates.unionByName(
        packed_pages.select("row_id", _canonicalize_url("row.url").alias("rule"))
    )


def _extract_url_part(url_col: str, group_index: int) -> Column:
    return F.regexp_extract(
        null_to_empty(url_col), _HOST_PATH_QUERY_PATTERN, group_index
    )


def _label_count(host: Column | str) -> Column:
    return F.regexp_count(host, F.lit(r"\.")) + 1


def _canonicalize_url(url_col: str) -> Column:
    """Return the canonical URL. It always contains ``?``, so it cannot collide with a site rule."""
    query_params = F.filter(
        F.split(_extract_url_part(url_col, 3), "&"),
        lambda param: (param != "") & ~param.rlike(_TRACKING_PARAMETER_PATTERN),
    )
    path = F.coalesce(F.nullif(_extract_url_part(url_col, 2), F.lit("")), F.lit("/"))
    return F.concat(
        lower_ascii(_extract_url_part(url_col, 1)),
        path,
        F.lit("?"),
        F.array_join(F.sort_array(query_params), "&"),
    )
