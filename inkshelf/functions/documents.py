"""JSON parsing and type conversion.

Missing keys, JSON nulls and type mismatches along a path all yield null without affecting the
rest of the document. Schemas declare scalars as strings and casting is a separate step, so that
invalid values can be distinguished from missing ones.

Spark's parsers read fractional numbers as doubles. To preserve the original digits, such numbers
are quoted before the document is parsed.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "mismatch",
}
_NUMBER_PATTERN = r"\A[+-]?\d*\.?\d+(?:[eE][+-]?\d{1,3})?\z"
_TIMESTAMP_PREFIX_PATTERN = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d"
_UTC_OFFSET_PATTERN = r"(?:Z|[+-]\d\d(?::?\d\d)?)\z"

# Match a JSON number that a parser might round or reformat, and the text between two such numbers.
_INEXACT_NUMBER_PATTERN = r"-?\d++(?:[.eE][\d.eE+-]*+|(?<=\d{19}))"
_NEXT_INEXACT_NUMBER_PATTERN = rf'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+"|(?!{_INEXACT_NUMBER_PATTERN})-?\d++)*+)({_INEXACT_NUMBER_PATTERN})'
# Distinguishes numbers temporarily quoted for parsing from actual strings.
_QUOTED_NUMBER_MARKER = "number-5f1c9a7e:"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, however often ``body`` references it."""
    return F.transform(F.array(value), body)[0]


def _quote_inexact_numbers(text: Column, marker: str = "") -> Column:
    quoted = F.regexp_replace(text, _NEXT_INEXACT_NUMBER_PATTERN, f'$1"{marker}$2"')
    return F.when(
        text.rlike(rf"[:,\[]\s*+{_INEXACT_NUMBER_PATTERN}\s*+[,}}\]]"), quoted
    ).otherwise(text)


def _unquote_numbers(text: Column) -> Column:
    unquoted = F.regexp_replace(text, f'"?{_QUOTED_NUMBER_MARKER}([^"]*)"?', "$1")
    return F.when(text.contains(_QUOTED_NUMBER_MARKER), unquoted).otherwise(text)


def _parse_single_json_value(
    text: Column, parse_wrapper: Callable[[Column], Column], marker: str = ""
) -> Column:
    """Parse ``text`` as the ``value`` field of a wrapper object, if it is exactly one JSON value.

    Spark stops parsing after the first value, so a sentinel field is added to detect trailing text.
    Text that closes or extends the wrapper is rejected by the single-element array check.
    """
    wrapped = F.concat(
        F.lit('{"value":'),
        _quote_inexact_numbers(text, marker),
        F.lit(',"whole":true}'),
    )
    is_single_value = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    return F.when(is_single_value, let(wrapped, parse_wrapper))


def _unwrap_value(frame: Column) -> Column:
    return F.when(frame["whole"], frame["value"])


def _parse_wrapped_variant(wrapped: Column, shape: str) -> Column:
    wrapper_schema = f"struct<value:{shape},whole:boolean>"
    return let(
        F.try_variant_get(F.try_parse_json(wrapped), "$", wrapper_schema), _unwrap_value
    )


def parse_tolerantly(text: Column, shape: str) -> Column:
    """Parse JSON with the struct schema ``shape``, preserving each scalar's original text.

    Returns null unless the text is exactly one complete JSON object.
    """
    return _parse_single_json_value(
        text, lambda wrapped: _parse_wrapped_variant(wrapped, shape)
    )


def parse_document(text: Column, shape: str) -> Column:
    """Parse like ``parse_tolerantly``, but nearly twice as fast when most documents match the schema.

    The streaming parser drops an entire array if one element has the wrong type, so documents it
    flags as corrupt fall back to the tolerant parser.
    """

    def parse_wrapper(wrapped: Column) -> Column:
        return let(
            F.from_json(
                wrapped, f"value {shape}, whole boolean, mismatch string", _STRICT_JSON
            ),
            lambda frame: F.when(
                frame["mismatch"].isNull(), _unwrap_value(frame)
            ).otherwise(_parse_wrapped_variant(wrapped, shape)),
        )

    return _parse_single_json_value(text, parse_wrapper)


def extract_variant_field(text: Column, key: str) -> Column:
    """Extract ``key`` from a complete JSON object as a variant, preserving numeric types."""
    sentinel = F.xxhash64(text)
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(","), sentinel.cast("string"), F.lit("]"))
    )

    def extract_field(pair: Column) -> Column:
        # Text cannot feasibly contain its own hash, so the sentinel is second only for a single value.
        is_single_value = F.try_variant_get(pair, "$[1]", "bigint") == sentinel
        return F.when(
            is_single_value, F.try_variant_get(pair, f"$[0].{key}", "variant")
        )

    return let(wrapped, extract_field)


def zip_with_raw_json(elements: Column, text: Column, key: str) -> Column:
    """Zip the parsed elements of the array at ``key`` with their raw JSON as ``(record, text)`` structs."""
    raw_elements = F.from_json(
        _quote_inexact_numbers(text, _QUOTED_NUMBER_MARKER), f"`{key}` array<string>"
    )[key]
    unquoted = F.transform(F.coalesce(raw_elements, F.array()), _unquote_numbers)
    return F.arrays_zip(elements.alias("record"), unquoted.alias("text"))


def extract_raw_json_map(text: Column, key: str) -> Column:
    """Return a struct whose ``key`` field holds the object at that key as a map of raw JSON values.

    Returns null unless the text is exactly one complete JSON object.
    """

    def serialize_values(document: Column) -> Column:
        raw_values = F.transform_values(
            document[key], lambda _, value: _unquote_numbers(F.to_json(value))
        )
        return F.when(document.isNotNull(), F.struct(raw_values.alias(key)))

    schema = f"struct<`{key}`:map<string,variant>>"
    return let(
        _parse_single_json_value(
            text,
            lambda wrapped: _parse_wrapped_variant(wrapped, schema),
            _QUOTED_NUMBER_MARKER,
        ),
        serialize_values,
    )


def variant_to_json(value: Column, text: Column, path: str) -> Column:
    """Serialize the variant parsed from ``path`` in ``text`` to JSON, mapping JSON null to SQL null.

    If it contains a number that was quoted for parsing, it is re-extracted from the source text.
    """

    def restore_numbers(serialized: Column) -> Column:
        extracted = F.get_json_object(
            _quote_inexact_numbers(text, _QUOTED_NUMBER_MARKER), f"$.{path}"
        )
        unquoted = let(
            extracted,
            lambda marked: F.when(
                marked.contains(_QUOTED_NUMBER_MARKER), _unquote_numbers(marked)
            ),
        )
        return F.coalesce(
            F.when(serialized.rlike(f'"{_INEXACT_NUMBER_PATTERN}"'), unquoted),
            serialized,
        )

    return let(F.when(~F.is_variant_null(value), F.to_json(value)), restore_numbers)


def as_int(text: Column) -> Column:
    return text.try_cast("int")


def as_rating(text: Column) -> Column:
    """Cast to two decimal places, rounding half away from zero; magnitudes of 1000 or more yield null."""
    return F.when(text.rlike(_NUMBER_PATTERN), text).try_cast("decimal(5,2)")


def as_boolean(text: Column) -> Column:
    return F.when(text == "true", True).when(text == "false", False)


def as_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, returning null if it is invalid or has no explicit offset."""
    # Fast path: nearly all timestamps use one format, which the cast can validate without a regex.
    is_common_format = (
        text.endswith("+00:00")
        & (F.octet_length(text) == 25)
        & (F.instr(text, "T") == 11)
    )
    has_seconds = text.rlike(
        _TIMESTAMP_PREFIX_PATTERN + r":\d\d(?:\.\d+)?" + _UTC_OFFSET_PATTERN
    )
    normalized = F.when(is_common_format | has_seconds, text).when(
        text.rlike(_TIMESTAMP_PREFIX_PATTERN + _UTC_OFFSET_PATTERN),
        F.regexp_replace(text, _TIMESTAMP_PREFIX_PATTERN, "$0:00"),
    )
    return normalized.try_cast("timestamp")


def get_first_relationship(relationships: Column, relationship_type: str) -> Column:
    """Return the first relationship of the given type, or null if there is none."""
    return F.get(
        F.filter(relationships, lambda rel: rel["type"] == relationship_type), 0
    )


def get_relationship_names(relationships: Column, relationship_type: str) -> Column:
    """Return the names of relationships of the given type, in order, keeping duplicates and nulls."""
    matching = F.filter(relationships, lambda rel: rel["type"] == relationship_type)
    return get_values_for_key(matching["attributes"], "name")


def get_values_for_key(objects: Column, key: str) -> Column:
    """Return the value from each map that contains ``key``, including nulls. The array is never null."""
    matching = F.filter(objects, lambda obj: F.map_contains_key(obj, key))
    values = F.transform(matching, lambda obj: obj[key])
    return F.coalesce(values, F.array().cast("array<string>"))
