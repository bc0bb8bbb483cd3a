"""Test data builders. All IDs, names, addresses and log lines are synthetic."""

import json
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from inkshelf.sources.schemas import REQUESTS, TableSpec


def day(month: int, day_of_month: int, hour: int = 0) -> datetime:
    return datetime(2025, month, day_of_month, hour, tzinfo=UTC)


def make_arrow_table(schema: StructType, rows: list) -> pa.Table:
    """Build an Arrow table from tuples in column order or dicts that may omit columns."""
    nullable_schema = pa.schema(
        [field.with_nullable(True) for field in to_arrow_schema(schema)]
    )
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, nullable_schema)


def make_df(spark: SparkSession, ddl_or_spec: str | TableSpec, rows: list) -> DataFrame:
    schema = (
        StructType.fromDDL(ddl_or_spec)
        if isinstance(ddl_or_spec, str)
        else ddl_or_spec.schema
    )
    return spark.createDataFrame(make_arrow_table(schema, rows))


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples with timezone-aware timestamps."""
    table = (df.select(*columns) if columns else df).toArrow()
    return sorted((tuple(row.values()) for row in table.to_pylist()), key=_nulls_first)


def _nulls_first(row: tuple) -> list:
    return [
        (value is not None, repr(value) if isinstance(value, list) else value)
        for value in row
    ]


def collect_column(df: DataFrame, column: str) -> list:
    return [value for (value,) in collect_rows(df, column)]


def write_table(path: Path, spec: TableSpec, rows: list) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(spec.schema, rows), path)


def relationship(related_type: str, related_id: str = "r", **attributes) -> dict:
    return {
        "id": related_id,
        "type": related_type,
        **({"attributes": attributes} if attributes else {}),
    }


def manga(manga_id: str, tags=(), relationships=(), **attributes) -> dict:
    tag_records = [{"id": "t", "attributes": {"name": {"en": tag}}} for tag in tags]
    return {
        "id": manga_id,
        "attributes": {
            "title": {"en": f"Title {manga_id}"},
            "tags": tag_records,
            **attributes,
        },
        "relationships": list(relationships),
    }


def chapter(
    chapter_id: str, manga_id: str = "m1", created=None, groups=(), **attributes
) -> dict:
    if created:
        attributes["createdAt"] = created.isoformat()
    return {
        "id": chapter_id,
        "attributes": {
            "translatedLanguage": "en",
            "isUnavailable": False,
            **attributes,
        },
        "relationships": [*groups, relationship("manga", manga_id)],
    }


def raw_manga_row(document: dict, pulled_at: datetime | None = day(1, 1)) -> tuple:
    return document["id"], pulled_at, json.dumps(document)


def stored_chapter(document: dict, pulled_at: datetime | None = day(1, 1)) -> tuple:
    return (
        document["id"],
        document["relationships"][-1]["id"],
        pulled_at,
        json.dumps(document),
    )


def published_chapter(
    chapter_id: str, published_at: datetime, manga_id: str | None = "m1", **attributes
) -> dict:
    return chapter(
        chapter_id, manga_id, publishAt=published_at.isoformat(), **attributes
    )


def raw_manga_rows(*documents: dict) -> list[tuple]:
    return [raw_manga_row(document) for document in documents]


def chapters(*documents: dict) -> list[tuple]:
    return [stored_chapter(document) for document in documents]


def raw_statistics_row(
    manga_id: str, follows: object, pulled_at: datetime = day(1, 1), **rating
) -> tuple:
    return manga_id, json.dumps({"follows": follows, "rating": rating}), pulled_at


def page(page_id: int, *records, fetched_at: datetime = day(6, 30)) -> tuple:
    return page_id, fetched_at, json.dumps({"data": records})


def statistics_page(page_id: int, fetched_at: datetime, **entries) -> tuple:
    return page_id, fetched_at, json.dumps({"statistics": entries})


def follow_row(
    manga_id: str, rating: int | None = None, followed_at: datetime = day(1, 1)
) -> tuple:
    return manga_id, f"Followed {manga_id}", followed_at, rating, None


def request(row_id: int, ts: datetime = day(6, 30), **columns) -> dict:
    return {
        "id": row_id,
        "request_id": f"r{row_id}",
        "ts": ts,
        "method": "GET",
        **columns,
    }


def log_line(
    message: str,
    pid: int = 1,
    level: str = "LOG",
    app: str = "shell",
    time="2025-06-29 10:00:00",
) -> str:
    return f"{time} UTC [{pid}] user=ann db=library app={app} client=192.0.2.1 {level}:  {message}"
