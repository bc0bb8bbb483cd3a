"""Build the staging tables and merge changes into them."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkshelf.clock import from_micros
from inkshelf.jobs.landing import land_pages
from inkshelf.operators.constraints import enforce_constraints
from inkshelf.operators.merging import semi_join_on_keys
from inkshelf.operators.shaping import repartition_filtered_rows
from inkshelf.plans import staging
from inkshelf.plans.resources import CHAPTERS, Resource
from inkshelf.sources.schemas import REJECTED_DOCUMENTS
from inkshelf.sources.table import WriteResult
from inkshelf.sources.warehouse import Warehouse


def merge_documents(
    warehouse: Warehouse,
    resource: Resource,
    raw_df: DataFrame,
    ingested_at: datetime | None,
    replace: bool = False,
) -> WriteResult:
    """Merge raw rows into staging. Invalid rows are quarantined and do not overwrite staged rows."""
    return warehouse.table(resource.staged).write_diverting(
        staging.parse_and_validate(raw_df, resource, ingested_at),
        rejected=F.isnotnull("reason"),
        quarantine=warehouse.table(REJECTED_DOCUMENTS),
        replace=replace,
    )


def rebuild(
    warehouse: Warehouse, resource: Resource, ingested_at: datetime | None
) -> WriteResult:
    """Fully refresh a staging table from its raw table."""
    raw_df = warehouse.read(resource.raw)
    return merge_documents(warehouse, resource, raw_df, ingested_at, replace=True)


def build_if_missing(
    warehouse: Warehouse, resource: Resource, ingested_at: datetime | None = None
) -> None:
    """Build the staging table from raw if it is missing. ``ingested_at`` defaults to each row's pull time.

    Fails before any write if an existing staging table's columns do not match the declared schema.
    """
    staging_table = warehouse.table(resource.staged)
    staging_table.version(checked=True)
    warehouse.table(resource.raw).create()
    if not staging_table.exists():
        rebuild(warehouse, resource, ingested_at)


def stage_incrementally(
    warehouse: Warehouse,
    resource: Resource,
    run_time: datetime,
    bound: str = "pulled_at",
) -> WriteResult:
    """Merge the raw rows pulled after the staging watermark, or all rows if there is no watermark.

    The watermark is the maximum of the ``bound`` column. It is pushed down as a literal, so files
    with only older rows are skipped. Late-arriving rows with a pull time at or before the watermark
    are never picked up; use ``repair_chapters`` for those. After the merge, the affected keys are
    checked for uniqueness in the table.
    """
    raw_df = warehouse.read(resource.raw)
    staging_table = warehouse.table(resource.staged)
    if (watermark := staging_table.greatest(bound)) is not None:
        raw_df = repartition_filtered_rows(
            raw_df.filter(F.col("pulled_at") > from_micros(watermark)), resource.key
        )
    result = merge_documents(warehouse, resource, raw_df, run_time)
    key = resource.staged.key
    enforce_constraints(
        semi_join_on_keys(staging_table.read(), result.rows, key),
        key,
        required=(),
        subject=resource.staged.name,
    )
    return result


def merge_captures(
    warehouse: Warehouse, resource: Resource, built_at: datetime, run_time: datetime
) -> tuple[DataFrame, WriteResult]:
    """Upsert all captures into raw and merge them into staging incrementally.

    A missing staging table is built first, with ``built_at`` as its ingestion time. The watermark
    column is ``ingested_at`` if the table has it, and ``pulled_at`` otherwise.

    Returns the pre-merge staging snapshot and the merged rows.
    """
    build_if_missing(warehouse, resource, built_at)
    snapshot = warehouse.read(resource.staged)
    warehouse.table(resource.raw).upsert(land_pages(warehouse, resource))
    watermark_column = (
        "ingested_at" if "ingested_at" in snapshot.columns else "pulled_at"
    )
    return snapshot, stage_incrementally(
        warehouse, resource, run_time, watermark_column
    )


def repair_chapters(
    warehouse: Warehouse, candidates: DataFrame, run_time: datetime
) -> WriteResult:
    """Stage only the raw ``candidates`` that are missing or stale in staging.

    Rows that are already correct keep their ingestion time, so the feed does not emit them again.
    """
    missing_or_stale = staging.find_missing_or_stale_chapters(
        warehouse.table(CHAPTERS.staged).read(), candidates
    )
    return merge_documents(
        warehouse,
        CHAPTERS,
        candidates.join(missing_or_stale, CHAPTERS.key, "left_semi"),
        run_time,
    )
