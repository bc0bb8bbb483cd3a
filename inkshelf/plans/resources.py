"""The three resource types that are loaded from captured pages into the raw and staging tables."""

from dataclasses import dataclass
from datetime import datetime, timedelta

from inkshelf.clock import CATALOGUE_EPOCH
from inkshelf.operators.windows import WindowGrid
from inkshelf.sources import schemas
from inkshelf.sources.schemas import TableSpec


@dataclass(frozen=True)
class Resource:
    name: str
    pages: TableSpec
    raw: TableSpec
    staged: TableSpec

    @property
    def key(self) -> str:
        return self.raw.key[0]


@dataclass(frozen=True)
class DatedResource(Resource):
    """A resource that is loaded incrementally in creation-time windows, tracked by a checkpoint."""

    load_job: str
    window: timedelta
    waiting: TableSpec
    window_plan: TableSpec
    window_errors: TableSpec

    def grid(self, start: datetime | None, end: datetime) -> WindowGrid:
        return WindowGrid(start or CATALOGUE_EPOCH, end, self.window)


MANGA = DatedResource(
    "manga",
    schemas.MANGA_PAGES,
    schemas.RAW_MANGA,
    schemas.STAGED_MANGA,
    load_job="load_manga",
    window=timedelta(days=60),
    waiting=schemas.PENDING_MANGA,
    window_plan=schemas.MANGA_WINDOW_PLAN,
    window_errors=schemas.MANGA_WINDOW_ERRORS,
)
CHAPTERS = DatedResource(
    "chapter",
    schemas.CHAPTER_PAGES,
    schemas.RAW_CHAPTERS,
    schemas.STAGED_CHAPTERS,
    load_job="load_chapters",
    window=timedelta(days=7),
    waiting=schemas.PENDING_CHAPTERS,
    window_plan=schemas.WINDOW_PLAN,
    window_errors=schemas.WINDOW_ERRORS,
)
STATISTICS = Resource(
    "statistics",
    schemas.STATISTICS_PAGES,
    schemas.RAW_STATISTICS,
    schemas.STAGED_STATISTICS,
)

RESOURCES = (MANGA, CHAPTERS, STATISTICS)


def get_dated_resource(name: str) -> DatedResource:
    for resource in (MANGA, CHAPTERS):
        if resource.name == name:
            return resource
    raise ValueError(
        f"only {MANGA.name} and {CHAPTERS.name} are fetched by windows, not {name}"
    )
