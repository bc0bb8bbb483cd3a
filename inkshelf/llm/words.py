"""Shared column expressions for whitespace tokenization and ASCII case folding."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

_WHITESPACE_CHARS = r"\x20\x09-\x0D"


def null_to_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def lower_ascii(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def word_count(text: Column | str) -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return F.regexp_count(null_to_empty(text), F.lit(f"[^{_WHITESPACE_CHARS}]+")).cast(
        "bigint"
    )


def first_words(text: Column, num_words: Column) -> Column:
    """Truncate ``text`` after ``num_words`` words. The text must contain more than ``num_words`` words."""
    parts = F.split(
        text,
        F.lit(f"(?<=[^{_WHITESPACE_CHARS}])(?=[{_WHITESPACE_CHARS}])"),
        (num_words + 1).cast("int"),
    )
    return F.left(text, F.length(text) - F.length(F.element_at(parts, -1)))
