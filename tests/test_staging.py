"""Tests for landing and staging using hand-written documents. The malformed ones are synthetic."""

import json

from inkshelf.jobs import staging
from inkshelf.plans import follows
from inkshelf.plans.quality import reconcile
from inkshelf.plans.resources import CHAPTERS, MANGA
from inkshelf.plans.staging import stage
from inkshelf.sources import schemas
from tests.builders import (
    chapter,
    day,
    make_df,
    manga,
    page,
    relationship,
    collect_rows,
    stored_chapter,
    raw_manga_row,
)


def test_manga_document_is_staged_as_one_typed_row(spark):
    authors = [relationship("author", name=name) for name in ("Bo", "Ann", None, "Bo")]
    covers = [
        relationship("cover_art", fileName=name) for name in ("first.jpg", "second.jpg")
    ]
    document = manga(
        "m1",
        tags=["b", None, "a", "b"],
        relationships=[relationship("artist"), "stray", *authors, *covers],
        title={"en": None, "ja-ro": "Romaji"},
        description={"en": "", "ja": "説明"},
        altTitles=[{"ja": "題"}],
        year="1999",
        createdAt="2025-01-01T09:00:00+09:00",
    )
    staged_df = stage(
        make_df(spark, MANGA.raw, [raw_manga_row(document, None)]), MANGA, day(7, 1)
    )
    assert staged_df.toArrow().to_pylist() == [
        {
            "manga_id": "m1",
            "source": "catalog",
            "title": "Romaji",
            "title_japanese": "Romaji",
            "alt_titles": '[{"ja":"題"}]',
            "description": "",
            "original_language": None,
            "status": None,
            "year": 1999,
            "content_rating": None,
            "tags": ["a", "b", None],
            "authors": ["Bo", "Ann", None, "Bo"],
            "artists": [],
            "cover_url": "https://uploads.catalog.example/covers/m1/first.jpg",
            "created_at_source": day(1, 1),
            "updated_at_source": None,
            "ingested_at": day(7, 1),
            "pulled_at": None,
        }
    ]


def test_uses_first_scanlation_group_with_name_key_even_if_null(spark):
    unnamed = relationship("scanlation_group")
    named = relationship("scanlation_group", name="Ink")
    documents = [
        chapter("a", groups=[unnamed, named]),
        chapter("b", groups=[relationship("scanlation_group", name=None), named]),
    ]
    staged_df = stage(
        make_df(spark, CHAPTERS.raw, list(map(stored_chapter, documents))), CHAPTERS
    )
    assert collect_rows(staged_df, "chapter_id", "scanlation_group") == [
        ("a", "Ink"),
        ("b", None),
    ]


def test_follow_titles_fall_back_in_document_order(spark):
    cases = [
        ({"ja": "J", "ja-ro": "R", "en": "E"}, "E"),
        ({"en": "", "ja": "J", "ja-ro": "R"}, "R"),
        ({"zh": "Z", "de": "D"}, "Z"),
        ({"en": "", "de": "D"}, ""),
        ({"ko": None, "de": "D"}, None),
        ({}, "Unknown"),
        ([], "Unknown"),
    ]
    records = [{"id": "m", "attributes": {"title": titles}} for titles, _ in cases]
    pages_df = make_df(
        spark, schemas.FOLLOW_PAGES, [(*page(1, *records), 1, "follows")]
    )
    actual = collect_rows(follows.records(pages_df), "record_pos", "title")
    assert [title for _, title in actual] == [title for _, title in cases]


def test_reconcile_classifies_all_differences_between_raw_and_staging(spark):
    schema = "manga_id string, pulled_at timestamp"
    raw_rows = [
        ("same", day(1, 1)),
        ("undated", None),
        ("newer", day(2, 1)),
        ("older", None),
        ("raw", None),
    ]
    staged_rows = [
        *raw_rows[:2],
        ("newer", day(1, 1)),
        ("older", day(1, 1)),
        ("dropped", None),
    ]
    states_df = reconcile(
        make_df(spark, schema, raw_rows), make_df(spark, schema, staged_rows), MANGA
    )
    expected = {"current": 2, "behind": 1, "ahead": 1, "unstaged": 1, "staged_only": 1}
    assert dict(collect_rows(states_df, "state", "keys")) == expected
