"""Declarative data quality checks, and diagnostic queries for issues they cannot detect."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkshelf.functions.documents import extract_variant_field
from inkshelf.functions.times import hours_between, utc_month
from inkshelf.operators.checks import WARN, accepted_values, in_range, not_null, unique
from inkshelf.operators.merging import union_all
from inkshelf.operators.percentiles import aggregate_with_percentiles
from inkshelf.operators.shaping import evaluate_once, repartition_small_input
from inkshelf.plans.follows import MAX_RATING, MIN_RATING
from inkshelf.plans.resources import Resource
from inkshelf.plans.staging import SOURCE

# Accepted values for publication status and content rating.
STATUSES = ("ongoing", "completed", "hiatus", "cancelled")
CONTENT_RATINGS = ("safe", "suggestive", "erotica", "pornographic")

# Primary key column of each checked table.
SUBJECT_KEYS = {
    "manga_responses": "manga_id",
    "chapter_responses": "chapter_id",
    "manga_statistics": "manga_id",
    "user_follows": "manga_id",
    "stage_manga": "manga_id",
    "stage_chapters": "chapter_id",
    "stage_statistics": "manga_id",
    "core_manga": "manga_id",
}

SUITE = (
    *[
        check(table, key)
        for table, key in SUBJECT_KEYS.items()
        for check in (not_null, unique)
    ],
    *[
        not_null(table, column)
        for table in ("manga_responses", "chapter_responses", "manga_statistics")
        for column in ("payload", "pulled_at")
    ],
    not_null("chapter_responses", "manga_id", WARN),
    not_null("stage_manga", "source"),
    not_null("stage_manga", "title", WARN),
    not_null("stage_manga", "original_language", WARN),
    not_null("stage_manga", "cover_url", WARN),
    accepted_values("stage_manga", "source", [SOURCE]),
    accepted_values("stage_manga", "status", STATUSES, WARN),
    accepted_values("stage_manga", "content_rating", CONTENT_RATINGS, WARN),
    not_null("stage_chapters", "manga_id", WARN),
    not_null("stage_chapters", "language"),
    not_null("stage_chapters", "published_at", WARN),
    not_null("stage_chapters", "is_unavailable"),
    not_null("stage_chapters", "ingested_at"),
    not_null("stage_statistics", "pulled_at"),
    not_null("core_manga", "title", WARN),
    not_null("core_manga", "is_followed"),
)

# The follows sync enforces this constraint, but rows loaded any other way may still violate it.
RATING_RANGE = in_range("user_follows", "rating", MIN_RATING, MAX_RATING)

# Maps Spark type names to JSON types. All other Spark types inferred from JSON are numeric.
_JSON_TYPES = {
    "OBJECT": "object",
    "ARRAY": "array",
    "STRING": "string",
    "BOOLEAN": "boolean",
    "VOID": "null",
}


def find_orphan_references(
    raw_manga: DataFrame,
    manga: DataFrame,
    chapters: DataFrame,
    statistics: DataFrame,
    follows: DataFrame,
) -> DataFrame:
    """Return the manga ids referenced by other tables but missing from staging, with the reason.

    All references are counted in one aggregation, which avoids join skew from a hot manga id.
    """
    tables = {
        "raw": raw_manga,
        "staged": manga,
        "chapters": chapters,
        "statistics": statistics,
        "follows": follows,
    }
    references_df = union_all(
        df.select("manga_id", F.lit(name).alias("found_in"))
        for name, df in tables.items()
    )
    counts_df = (
        references_df.dropna()
        .groupBy("manga_id")
        .agg(*[F.count_if(F.col("found_in") == name).alias(name) for name in tables])
    )
    return counts_df.filter(
        "staged = 0 AND chapters + statistics + follows > 0"
    ).selectExpr(
        "manga_id",
        "chapters",
        "statistics > 0 AS has_statistics",
        "follows > 0 AS is_followed",
        "if(raw > 0, 'rejected', 'not_loaded') AS reason",
    )


def profile_payload_keys(raw_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count documents by table, attribute key and JSON type, with their first and last pull times."""
    attributes = extract_variant_field(F.col("payload"), "attributes")
    documents_df = union_all(
        evaluate_once(repartition_small_input(raw_df), "attributes", attributes).select(
            F.lit(name).alias("table_name"), "pulled_at", "attributes"
        )
        for name, raw_df in raw_tables.items()
    )
    exploded_df = documents_df.sparkSession.tvf.variant_explode(
        F.col("attributes").outer()
    )
    fields_df = documents_df.lateralJoin(exploded_df).selectExpr(
        "table_name",
        "pulled_at",
        "key AS attribute_key",
        "schema_of_variant(value) AS spark_type",
    )
    type_map = F.create_map(
        *[F.lit(name) for pair in _JSON_TYPES.items() for name in pair]
    )
    json_type = F.coalesce(
        F.try_element_at(type_map, F.substring_index("spark_type", "<", 1)),
        F.lit("number"),
    )
    keyed_df = fields_df.dropna(subset="attribute_key")
    return keyed_df.groupBy(
        "table_name", "attribute_key", json_type.alias("json_type")
    ).agg(
        F.count("*").alias("documents"),
        F.min("pulled_at").alias("first_pulled_at"),
        F.max("pulled_at").alias("last_pulled_at"),
    )


def reconcile(raw_df: DataFrame, staged_df: DataFrame, resource: Resource) -> DataFrame:
    """Compare a raw table with its staging table and count the keys in each ``state``.

    A key is ``behind`` or ``unstaged`` if its latest document was rejected or has yet to be merged,
    and ``ahead`` or ``staged_only`` after a stream that bypasses raw or a backfill that drops rows.
    """
    raw_keys_df = raw_df.select(resource.key, F.struct("pulled_at").alias("in_raw"))
    staged_keys_df = staged_df.select(
        resource.key, F.struct("pulled_at").alias("in_staging")
    )
    state = (
        F.when(F.isnull("in_staging"), "unstaged")
        .when(F.isnull("in_raw"), "staged_only")
        .when(F.col("in_staging") < F.col("in_raw"), "behind")
        .when(F.col("in_staging") > F.col("in_raw"), "ahead")
        .otherwise("current")
    )
    joined_df = raw_keys_df.join(staged_keys_df, resource.key, "full")
    return joined_df.groupBy(
        F.lit(resource.raw.name).alias("table_name"), state.alias("state")
    ).agg(F.count("*").alias("keys"))


def compute_pull_lag(chapters: DataFrame) -> DataFrame:
    """Compute the median, p95 and maximum lag in hours from creation to pull, by creation month."""
    lags_df = chapters.dropna(subset="created_at_source").select(
        "chapter_id",
        utc_month("created_at_source").alias("month_start"),
        hours_between("created_at_source", "pulled_at").alias("hours"),
    )
    return aggregate_with_percentiles(
        lags_df,
        ["month_start"],
        "hours",
        "chapter_id",
        {"median_hours": 0.5, "p95_hours": 0.95},
        F.max("hours").alias("max_hours"),
        F.count("*").alias("chapters"),
    )
