"""Data quality checks across all layers."""

from pyspark.sql import DataFrame, SparkSession

from inkshelf.catalogue import Catalogue
from inkshelf.clock import AS_OF
from inkshelf.jobs.staging import merge_captures
from inkshelf.operators import checks
from inkshelf.operators.merging import union_all
from inkshelf.plans import quality
from inkshelf.plans.resources import RESOURCES
from inkshelf.queries.staging import PREVIOUS_BUILD
from inkshelf.sources.schemas import RAW_CHAPTERS, RAW_MANGA
from inkshelf.sources.warehouse import Warehouse


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find manga that are referenced by chapters, statistics or follows but missing from staging."""
    catalogue = Catalogue.open(spark, data_dir)
    return quality.find_orphan_references(
        catalogue.read(RAW_MANGA),
        catalogue.manga,
        catalogue.chapters,
        catalogue.statistics,
        catalogue.follows,
    )


def payload_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the attribute keys and JSON types in raw payloads to detect schema drift before staging."""
    warehouse = Warehouse(spark, data_dir)
    return quality.profile_payload_keys(
        {spec.name: warehouse.read(spec) for spec in (RAW_MANGA, RAW_CHAPTERS)}
    )


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each raw table with staging, counting matching, stale, missing and staging-only keys.

    If a staging table is not persisted yet, the counts reflect an incremental merge of the captures.
    """
    warehouse = Warehouse(spark, data_dir).branch()
    for resource in RESOURCES:
        if not warehouse.has(resource.staged):
            merge_captures(warehouse, resource, PREVIOUS_BUILD, AS_OF)
    return union_all(
        quality.reconcile(
            warehouse.read(resource.raw), warehouse.read(resource.staged), resource
        )
        for resource in RESOURCES
    )


def ingestion_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lag in hours from chapter creation to latest pull, per creation month."""
    return quality.compute_pull_lag(Catalogue.open(spark, data_dir).chapters)
