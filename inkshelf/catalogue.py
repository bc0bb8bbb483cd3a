"""Read access to the catalogue, whether or not its typed tables are materialized."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from inkshelf.clock import AS_OF
from inkshelf.plans.core import core_manga
from inkshelf.plans.resources import MANGA, RESOURCES
from inkshelf.plans.staging import SOURCE, stage
from inkshelf.sources import schemas
from inkshelf.sources.schemas import TableSpec
from inkshelf.sources.warehouse import Warehouse

_RESOURCE_BY_STAGING_TABLE = {resource.staged: resource for resource in RESOURCES}


class Catalogue:
    """Table reader for a warehouse or a plain directory of raw exports.

    Staging and reporting tables are read from storage if materialized, and are otherwise derived
    from the raw documents on the fly. Derived rows use ``ingested_at`` as their ingestion time,
    falling back to the time they were pulled.
    """

    def __init__(self, warehouse: Warehouse, ingested_at: datetime | None = None):
        self.warehouse = warehouse
        self._ingested_at = ingested_at

    @classmethod
    def open(
        cls, spark: SparkSession, data_dir: str, as_of: datetime | None = AS_OF
    ) -> "Catalogue":
        return cls(Warehouse(spark, data_dir), as_of)

    def read(self, spec: TableSpec) -> DataFrame:
        is_derivable = spec in _RESOURCE_BY_STAGING_TABLE or spec is schemas.CORE_MANGA
        if not is_derivable or self.warehouse.has(spec):
            return self.warehouse.read(spec)
        if spec is schemas.CORE_MANGA:
            return core_manga(self.manga, self.statistics, self.follows)
        resource = _RESOURCE_BY_STAGING_TABLE[spec]
        return stage(self.warehouse.read(resource.raw), resource, self._ingested_at)

    def one_manga(self, manga_id: str) -> DataFrame:
        """Look up a manga's staged row, if any, scanning only the directories that can contain it."""
        if self.warehouse.has(MANGA.staged):
            return self.warehouse.table(MANGA.staged).lookup(SOURCE, manga_id)
        return stage(
            self.warehouse.existing(MANGA.raw).lookup(manga_id),
            MANGA,
            self._ingested_at,
        )

    @property
    def manga(self) -> DataFrame:
        return self.read(schemas.STAGED_MANGA)

    @property
    def chapters(self) -> DataFrame:
        return self.read(schemas.STAGED_CHAPTERS)

    @property
    def statistics(self) -> DataFrame:
        return self.read(schemas.STAGED_STATISTICS)

    @property
    def follows(self) -> DataFrame:
        return self.read(schemas.FOLLOWS)

    @property
    def core(self) -> DataFrame:
        return self.read(schemas.CORE_MANGA)

    @property
    def requests(self) -> DataFrame:
        return self.read(schemas.REQUESTS)
