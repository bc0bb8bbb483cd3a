"""String helpers and catalogue URL builders."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Base URLs for the catalogue's manga, chapters and covers.
MANGA_URL = "https://catalog.example/title/"
CHAPTER_URL = "https://catalog.example/chapter/"
COVER_URL = "https://uploads.catalog.example/covers/"


def blank_as_null(text: Column) -> Column:
    """Replace empty strings with null, leaving whitespace-only strings unchanged."""
    return F.when(text != "", text)


def concat_non_empty(separator: str, *parts: Column) -> Column:
    """Join the parts that are neither null nor empty."""
    return F.concat_ws(separator, *map(blank_as_null, parts))


def ordered_string_agg(
    separator: str, sort_key: Column | str, text: Column | str
) -> Column:
    """Concatenate a group's strings in ascending ``sort_key`` order."""
    entries = F.collect_list(
        F.named_struct(F.lit("order"), sort_key, F.lit("text"), text)
    )
    return F.array_join(F.sort_array(entries)["text"], separator)


def manga_url(manga_id: Column | str) -> Column:
    return F.concat(F.lit(MANGA_URL), manga_id)


def chapter_url(chapter_id: Column | str) -> Column:
    return F.concat(F.lit(CHAPTER_URL), chapter_id)


def cover_url(manga_id: Column, file_name: Column) -> Column:
    """Build a cover URL, or return null if the file name is null."""
    return F.concat(F.lit(COVER_URL), manga_id, F.lit("/"), file_name)
