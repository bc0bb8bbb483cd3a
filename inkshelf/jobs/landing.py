"""Parse captured pages into records and quarantine the invalid ones."""

from pyspark.sql import DataFrame

from inkshelf.plans import landing
from inkshelf.plans.resources import Resource
from inkshelf.sources.schemas import REJECTED_CAPTURES
from inkshelf.sources.scratch import materialize
from inkshelf.sources.warehouse import Warehouse


def quarantine_rejects(
    warehouse: Warehouse, resource: Resource, df: DataFrame
) -> DataFrame:
    """Quarantine the rejected rows of an unpacked or deduplicated ``df`` and return the valid records."""
    df = materialize(df)
    rejects = landing.rejected(df, resource).dropDuplicates(list(REJECTED_CAPTURES.key))
    warehouse.table(REJECTED_CAPTURES).upsert(rejects)
    return landing.select_valid_records(df, resource)


def land_pages(
    warehouse: Warehouse, resource: Resource, pages: DataFrame | None = None
) -> DataFrame:
    """Return the latest valid version of each record in ``pages`` (default: all captured pages)."""
    pages = warehouse.read(resource.pages) if pages is None else pages
    return quarantine_rejects(
        warehouse,
        resource,
        landing.deduplicate_with_rejects(landing.unpack(pages, resource)),
    )
