"""URL path and query string parsing for the read service."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from inkshelf.functions.text import blank_as_null

# Route templates for the read service.
MANGA_LIST = "/manga"
MANGA_DETAIL = "/manga/{id}"
MANGA_CHAPTERS = "/manga/{id}/chapters"
RECENT_CHAPTERS = "/chapters/recent"
HEALTH = "/health"


def extract_path_id(path: Column, route: str) -> Column:
    """Extract the ``{id}`` path parameter, or return null if the path does not match ``route``."""
    pattern = r"\A" + route.replace("{id}", "([^/]+)") + r"\z"
    return blank_as_null(F.regexp_extract(path, pattern, 1))


def route_of(path: Column) -> Column:
    """Return the route template that matches a path, or ``other``."""
    return (
        F.when(path.isin(MANGA_LIST, RECENT_CHAPTERS, HEALTH), path)
        .when(extract_path_id(path, MANGA_DETAIL).isNotNull(), MANGA_DETAIL)
        .when(extract_path_id(path, MANGA_CHAPTERS).isNotNull(), MANGA_CHAPTERS)
        .otherwise("other")
    )


def _url_decode(text: Column) -> Column:
    # Treat a percent sign as a literal unless it starts a valid escape sequence.
    return F.url_decode(F.regexp_replace(text, "%(?![0-9A-Fa-f]{2})", "%25"))


def parse_query_string(query_string: Column) -> Column:
    """Parse a query string into decoded ``(name, value)`` pairs; a bare name gets an empty value."""

    def parse_pair(text: Column) -> Column:
        parts = F.split(text, "=", 2)
        value = F.coalesce(F.get(parts, 1), F.lit(""))
        return F.struct(
            _url_decode(parts[0]).alias("name"), _url_decode(value).alias("value")
        )

    return F.transform(F.split(query_string, "&"), parse_pair)


def get_query_parameter(parameters: Column, name: str) -> Column:
    """Return the last value for ``name``, or null if the parameter is absent."""
    matching = F.filter(parameters, lambda pair: pair["name"] == name)
    return F.try_element_at(matching, F.lit(-1))["value"]
