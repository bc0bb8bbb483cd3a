"""Parse captured API pages into one row per record."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inkshelf.functions.documents import (
    as_timestamp,
    get_first_relationship,
    extract_raw_json_map,
    parse_document,
    zip_with_raw_json,
)
from inkshelf.operators.merging import keep_latest_per_key
from inkshelf.operators.shaping import evaluate_once, repartition_small_input
from inkshelf.plans.resources import CHAPTERS, STATISTICS, Resource

# Sentinel ``record_pos`` for the placeholder row of a failed or empty page.
WHOLE_PAGE_POS = -1

_LIST_PAGE_SCHEMA = """struct<data:array<struct<id:string, attributes:struct<createdAt:string>,
    relationships:array<struct<id:string, type:string>>>>>"""


def _parse_pages(
    pages: DataFrame, parsed_page: Column, data_field: str, records: Column
) -> DataFrame:
    """Return each page with its ``records``, or a ``failure`` reason if ``data_field`` is missing.

    The body is dropped here to avoid copying it into every exploded record.
    """
    failure = (
        F.when(F.isnull("body"), "no_body")
        .when(F.isnull("page"), "bad_json")
        .when(F.isnull(data_field), "no_data")
    )
    return evaluate_once(repartition_small_input(pages), "page", parsed_page).select(
        "page_id",
        F.col("fetched_at").alias("pulled_at"),
        failure.alias("failure"),
        F.when(F.isnull(data_field), F.col("body")).alias("failed_body"),
        records.alias("records"),
    )


def _explode_list_records(pages: DataFrame, with_text: bool) -> DataFrame:
    body = F.col("body")
    record = F.col("element.record")
    records_with_json = zip_with_raw_json(
        F.col("page.data"), body if with_text else F.lit("{}"), "data"
    )
    parsed_df = _parse_pages(
        pages, parse_document(body, _LIST_PAGE_SCHEMA), "page.data", records_with_json
    )
    return parsed_df.selectExpr(
        "*", "posexplode_outer(records) AS (pos, element)"
    ).withColumns(
        {
            "is_object": record.isNotNull(),
            "record_id": record["id"],
            "parent_id": get_first_relationship(record["relationships"], "manga")["id"],
            "created_at": as_timestamp(record["attributes"]["createdAt"]),
            "text": F.col("element.text"),
        }
    )


def _explode_keyed_records(pages: DataFrame) -> DataFrame:
    data_field = "page.statistics"
    parsed_df = _parse_pages(
        pages,
        extract_raw_json_map(F.col("body"), "statistics"),
        data_field,
        F.col(data_field),
    )
    entries_df = parsed_df.selectExpr(
        "*", "posexplode_outer(records) AS (pos, record_id, text)"
    )
    return entries_df.selectExpr(
        "*",
        "startswith(text, '{') AS is_object",
        "CAST(NULL AS timestamp) AS created_at",
    )


def unpack(pages: DataFrame, resource: Resource, with_text: bool = True) -> DataFrame:
    """Explode each page into one row per record, or one placeholder row if it has none, without a shuffle.

    ``reason`` says why a record or page was rejected. It is null for valid records and for empty
    pages. Duplicate pages yield duplicate rows. Extracting each record's raw ``text`` is half the
    cost, so callers that only count records can skip it with ``with_text=False``.
    """
    records_df = (
        _explode_keyed_records(pages)
        if resource is STATISTICS
        else _explode_list_records(pages, with_text)
    )
    reason = (
        F.when(F.isnull("pos"), F.col("failure"))
        .when(~F.col("is_object"), "not_object")
        .when(F.isnull("record_id"), "no_id")
    )
    if resource is CHAPTERS:
        reason = reason.when(F.isnull("parent_id"), "no_parent")
    return records_df.withColumn("reason", reason).selectExpr(
        "record_id",
        *(["parent_id AS manga_id"] if resource is CHAPTERS else []),
        "page_id",
        f"coalesce(pos, {WHOLE_PAGE_POS}) AS record_pos",
        "pulled_at",
        "created_at",
        "coalesce(text, failed_body) AS text",
        "reason",
    )


def deduplicate_with_rejects(unpacked_df: DataFrame) -> DataFrame:
    """Keep the latest valid row per record id and all rejected rows, in a single aggregation.

    The latest row is chosen by arrival order only: page, then position in the page. Duplicate pages
    affect only the ``copies`` count, so only callers that report it need to remove them first.
    """
    filtered_df = unpacked_df.filter(
        f"reason IS NOT NULL OR record_pos != {WHOLE_PAGE_POS}"
    )
    reject_key = F.when(F.isnotnull("reason"), F.struct("page_id", "record_pos"))
    return keep_latest_per_key(
        filtered_df.withColumn("_apart", reject_key),
        ["record_id", "_apart"],
        ["page_id", "record_pos"],
        count_as="copies",
    ).drop("_apart")


def select_valid_records(rows: DataFrame, resource: Resource) -> DataFrame:
    """Return the valid records in unpacked or deduplicated ``rows``, using the raw table's column names."""
    renamed_df = rows.withColumnsRenamed({"record_id": resource.key, "text": "payload"})
    return renamed_df.filter(f"reason IS NULL AND record_pos != {WHOLE_PAGE_POS}").drop(
        "reason"
    )


def rejected(rows: DataFrame, resource: Resource) -> DataFrame:
    """Return the failed pages and invalid records in unpacked or deduplicated ``rows``."""
    return rows.filter("reason IS NOT NULL").select(
        F.lit(resource.name).alias("resource"),
        "page_id",
        "record_pos",
        "record_id",
        "reason",
        "text",
    )


def extract_latest_records(
    pages: DataFrame, resource: Resource, with_text: bool = True
) -> DataFrame:
    """Return the latest valid record for each record id."""
    return select_valid_records(
        deduplicate_with_rejects(unpack(pages, resource, with_text)), resource
    )


def summarize_runs(pages: DataFrame, resource: Resource) -> DataFrame:
    """Count the pages, valid records (including duplicates) and distinct valid ids in each fetch run."""
    valid_id = F.when(F.isnull("reason"), F.col("record_id")).alias("usable_id")
    unpacked_df = unpack(pages, resource, with_text=False)
    distinct_df = unpacked_df.select(
        "pulled_at", "page_id", "record_pos", valid_id
    ).distinct()
    return distinct_df.groupBy(F.lit(resource.name).alias("resource"), "pulled_at").agg(
        F.count_if(F.col("record_pos").isin(WHOLE_PAGE_POS, 0)).alias("pages"),
        F.count("usable_id").alias("total_exported"),
        F.count_distinct("usable_id").alias("distinct_ids"),
    )
