"""Convert raw JSON documents to typed rows, with one parse per document and no shuffle.

If a value fails type conversion, the whole document is rejected. It is never silently set to null.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import datetime
from functools import cached_property, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inkshelf.functions.documents import (
    as_boolean,
    as_int,
    variant_to_json,
    as_rating,
    as_timestamp,
    get_first_relationship,
    parse_document,
    get_relationship_names,
    get_values_for_key,
)
from inkshelf.functions.text import blank_as_null, cover_url
from inkshelf.operators.joins import join_batch
from inkshelf.operators.shaping import evaluate_once, repartition_small_input
from inkshelf.plans.resources import CHAPTERS, MANGA, STATISTICS, Resource

SOURCE = "catalog"


@dataclass(frozen=True)
class TypedField:
    """A document field that requires type conversion. Failures are reported under its JSON key."""

    path: str
    convert: Callable[[Column], Column]
    may_be_blank: bool = False

    @property
    def json_key(self) -> str:
        return self.path.rpartition(".")[2]

    @property
    def text(self) -> Column:
        text = F.col(f"doc.{self.path}")
        return blank_as_null(text) if self.may_be_blank else text


@dataclass(frozen=True)
class StagingModel:
    """Parsing and validation rules for one document type.

    ``shape`` is the partial schema used to parse the payload into the ``doc`` column. ``typed``
    defines the columns whose conversion can reject the document, and ``plain`` builds the rest.
    """

    shape: str
    typed: Mapping[str, TypedField]
    plain: Callable[[], dict[str, Column]]
    id_column: str | None = None

    @cached_property
    def document(self) -> Column:
        return parse_document(F.col("payload"), self.shape)

    @cached_property
    def conversions(self) -> Column:
        return F.struct(
            *[
                field.convert(field.text).alias(name)
                for name, field in self.typed.items()
            ]
        )

    @cached_property
    def columns(self) -> dict[str, Column]:
        failures = {
            field.json_key: field.text.isNotNull() & F.isnull(f"typed.{name}")
            for name, field in self.typed.items()
        }
        reason = F.when(F.isnull("doc"), "bad_json")
        if self.id_column:
            reason = reason.when(~F.equal_null("doc.id", self.id_column), "bad_id")
        reason = reason.when(reduce(or_, failures.values()), "bad_value")
        bad_fields = F.array_compact(
            F.array(*[F.when(failures[key], key) for key in sorted(failures)])
        )
        return {
            **self.plain(),
            **{name: F.col(f"typed.{name}") for name in self.typed},
            "reason": reason,
            "bad_fields": F.when(reason == "bad_value", bad_fields).otherwise(
                F.array()
            ),
        }


def _attribute(path: str) -> Column:
    return F.col(f"doc.attributes.{path}")


def _json_at(path: str) -> Column:
    return variant_to_json(F.col(f"doc.{path}"), F.col("payload"), path)


def _manga_columns() -> dict[str, Column]:
    relationships = F.col("doc.relationships")
    cover = get_first_relationship(relationships, "cover_art")
    return {
        "source": F.lit(SOURCE),
        "title": F.coalesce(_attribute("title.en"), _attribute("title.`ja-ro`")),
        "title_japanese": _attribute("title.`ja-ro`"),
        "alt_titles": _json_at("attributes.altTitles"),
        "description": F.coalesce(
            _attribute("description.en"), _attribute("description.ja")
        ),
        "original_language": _attribute("originalLanguage"),
        "status": _attribute("status"),
        "content_rating": _attribute("contentRating"),
        "tags": F.array_sort(
            F.array_distinct(
                get_values_for_key(_attribute("tags.attributes.name"), "en")
            )
        ),
        "authors": get_relationship_names(relationships, "author"),
        "artists": get_relationship_names(relationships, "artist"),
        "cover_url": cover_url(F.col("manga_id"), cover["attributes"]["fileName"]),
    }


def _chapter_columns() -> dict[str, Column]:
    relationships = F.col("doc.relationships")
    return {
        "manga_id": get_first_relationship(relationships, "manga")["id"],
        "volume": _attribute("volume"),
        "chapter_number": blank_as_null(_attribute("chapter")),
        "title": blank_as_null(_attribute("title")),
        "language": _attribute("translatedLanguage"),
        "scanlation_group": F.get(
            get_relationship_names(relationships, "scanlation_group"), 0
        ),
        "external_url": blank_as_null(_attribute("externalUrl")),
    }


def _statistics_columns() -> dict[str, Column]:
    return {"rating_distribution": _json_at("rating.distribution")}


_RELATIONSHIPS = "array<struct<id:string, type:string, attributes:map<string,string>>>"

_MODELS = {
    MANGA: StagingModel(
        shape=f"""struct<id:string, relationships:{_RELATIONSHIPS}, attributes:struct<
            title:struct<en:string, `ja-ro`:string>, altTitles:variant,
            description:struct<en:string, ja:string>, originalLanguage:string, status:string,
            year:string, contentRating:string, createdAt:string, updatedAt:string,
            tags:array<struct<attributes:struct<name:map<string,string>>>>>>""",
        typed={
            "year": TypedField("attributes.year", as_int, may_be_blank=True),
            "created_at_source": TypedField("attributes.createdAt", as_timestamp),
            "updated_at_source": TypedField("attributes.updatedAt", as_timestamp),
        },
        plain=_manga_columns,
        id_column="manga_id",
    ),
    CHAPTERS: StagingModel(
        shape=f"""struct<id:string, relationships:{_RELATIONSHIPS}, attributes:struct<
            volume:string, chapter:string, title:string, translatedLanguage:string,
            externalUrl:string, isUnavailable:string, pages:string, publishAt:string,
            readableAt:string, createdAt:string, updatedAt:string>>""",
        typed={
            "is_unavailable": TypedField("attributes.isUnavailable", as_boolean),
            "pages": TypedField("attributes.pages", as_int),
            "published_at": TypedField("attributes.publishAt", as_timestamp),
            "readable_at": TypedField("attributes.readableAt", as_timestamp),
            "created_at_source": TypedField("attributes.createdAt", as_timestamp),
            "updated_at_source": TypedField("attributes.updatedAt", as_timestamp),
        },
        plain=_chapter_columns,
        id_column="chapter_id",
    ),
    STATISTICS: StagingModel(
        shape="""struct<rating:struct<average:string, bayesian:string, distribution:variant>,
            follows:string, comments:struct<repliesCount:string>>""",
        typed={
            "rating_average": TypedField(
                "rating.average", as_rating, may_be_blank=True
            ),
            "rating_bayesian": TypedField(
                "rating.bayesian", as_rating, may_be_blank=True
            ),
            "follows": TypedField("follows", as_int, may_be_blank=True),
            "comments_count": TypedField(
                "comments.repliesCount", as_int, may_be_blank=True
            ),
        },
        plain=_statistics_columns,
    ),
}


def parse_and_validate(
    raw: DataFrame, resource: Resource, ingested_at: datetime | None = None
) -> DataFrame:
    """Parse and validate every raw row, adding both the staging and the quarantine columns.

    ``reason`` is null for a valid document. ``ingested_at`` defaults to each row's ``pulled_at``,
    so historical data can be backfilled without flooding the feeds.
    """
    model = _MODELS[resource]
    parsed = evaluate_once(repartition_small_input(raw), "doc", model.document)
    converted = evaluate_once(parsed, "typed", model.conversions)
    return converted.withColumns(
        {
            **model.columns,
            "ingested_at": F.lit(ingested_at) if ingested_at else F.col("pulled_at"),
            "table_name": F.lit(resource.raw.name),
            "row_key": F.col(resource.key),
        }
    ).drop("doc", "typed")


def stage(
    raw: DataFrame, resource: Resource, ingested_at: datetime | None = None
) -> DataFrame:
    """Return the valid documents as typed staging rows."""
    valid = parse_and_validate(raw, resource, ingested_at).filter("reason IS NULL")
    return valid.selectExpr(*resource.staged.columns)


def get_rejects(raw: DataFrame, resource: Resource) -> DataFrame:
    """Return the invalid documents with their original payload, rejection reason and failed fields."""
    invalid = parse_and_validate(raw, resource).filter("reason IS NOT NULL")
    return invalid.select(
        "table_name", "row_key", "reason", "bad_fields", "pulled_at", "payload"
    )


def find_missing_or_stale_chapters(staged: DataFrame, late_raw: DataFrame) -> DataFrame:
    """Find valid chapters in ``late_raw`` that are absent from staging (missing) or differ (stale)."""
    content = F.struct(
        *[c for c in CHAPTERS.staged.columns if c not in ("pulled_at", "ingested_at")]
    )
    existing = staged.select("chapter_id", content.alias("held"))
    joined = join_batch(stage(late_raw, CHAPTERS), existing, ["chapter_id"], "left")
    problem = F.when(F.isnull("held"), "missing").when(
        F.col("held") != content, "stale"
    )
    return joined.select(
        "chapter_id", "manga_id", "pulled_at", problem.alias("problem")
    ).dropna(subset="problem")


_MANGA_CONTENT_COLUMNS = (
    "title",
    "title_japanese",
    "description",
    "original_language",
    "status",
    "year",
    "content_rating",
    "tags",
    "authors",
    "artists",
    "cover_url",
)


def _differs(name: str) -> Column:
    return ~F.equal_null(f"old.{name}", f"new.{name}")


def detect_manga_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the manga whose content changed between two staged snapshots, with the changed columns.

    Uses a sort-merge join to prevent a broadcast: Spark estimates the size of parsed rows from their
    compressed files, which is far too low.
    """
    changed_cols = F.array(
        *[F.when(_differs(name), name) for name in sorted(_MANGA_CONTENT_COLUMNS)]
    )
    return (
        old.alias("old")
        .join(new.alias("new").hint("merge"), "manga_id")
        .filter(reduce(or_, map(_differs, _MANGA_CONTENT_COLUMNS)))
        .select(
            "manga_id",
            F.array_compact(changed_cols).alias("changed_columns"),
            F.col("old.status").alias("old_status"),
            F.col("new.status").alias("new_status"),
            F.col("old.updated_at_source").alias("old_updated_at"),
            F.col("new.updated_at_source").alias("new_updated_at"),
        )
    )
