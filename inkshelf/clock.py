"""Python datetime helpers. All datetimes are timezone-aware and in UTC."""

from datetime import UTC, datetime, timedelta

MICROSECOND = timedelta(microseconds=1)
UNIX_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

# Default start time for a load with no explicit start or checkpoint.
CATALOGUE_EPOCH = datetime(2018, 1, 1, tzinfo=UTC)

# Default as-of time for named queries, fixed so that their results are reproducible.
AS_OF = datetime(2025, 7, 1, tzinfo=UTC)


def now() -> datetime:
    return datetime.now(UTC)


def parse_instant(text: str) -> datetime:
    """Parse an ISO date or timestamp, assuming UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return parsed.astimezone(UTC) if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def parse_start(text: str) -> datetime:
    """Parse a load's start time as UTC, ignoring any offset in the input."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def to_micros(timestamp: datetime) -> int:
    return (timestamp - UNIX_EPOCH) // MICROSECOND


def from_micros(micros: int) -> datetime:
    return UNIX_EPOCH + micros * MICROSECOND
