"""Signature rules that ``licenses`` uses to detect licenses.

A pattern is a regular expression over a text's words, lowercased and joined by single spaces, so
punctuation and line breaks are ignored: "CC BY-NC 4.0" becomes ``cc by nc 4 0``. Patterns match whole
words. A space separates two words and cannot take a quantifier, and ``_`` matches any single word.
A rule runs only on texts that contain all its keywords, so every match must include them.
"""

from pathlib import Path
from typing import NamedTuple

ANY_WORD = "_"

# Maps each kind of evidence to its priority and the confidence of a single match.
_KINDS = {
    "denial": (5, 0.0),
    "identifier": (4, 1.0),
    "link": (3, 0.95),
    "wording": (2, 0.95),
    "name": (2, 0.9),
    "mention": (1, 0.5),
}


class Signature(NamedTuple):
    """A license detection rule. A rule without a ``label`` only suppresses overlapping matches."""

    label: str | None
    keywords: tuple[str, ...]
    pattern: str
    priority: int
    confidence: float


def read_signatures(path: str | Path) -> tuple[Signature, ...]:
    """Parse ``label ; keywords ; pattern`` lines grouped under ``[kind]`` section headers."""
    signatures, kind = [], None
    for line in Path(path).read_text(encoding="utf-8").splitlines():
        if line.startswith("["):
            kind = line.strip("[]")
        elif line and not line.startswith("#"):
            raw_label, keywords, pattern = (field.strip() for field in line.split(";"))
            label = None if raw_label == "-" else raw_label
            signatures.append(
                Signature(label, tuple(keywords.split()), pattern, *_KINDS[kind])
            )
    return tuple(signatures)


SIGNATURES = read_signatures(Path(__file__).with_name("license_signatures.txt"))
