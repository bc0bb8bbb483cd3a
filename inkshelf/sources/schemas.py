"""Table definitions. All reads use an explicit schema rather than schema inference."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql.types import StructType


@dataclass(frozen=True)
class TableSpec:
    """A table's name, schema and constraints.

    Writes enforce ``key`` uniqueness and NOT NULL constraints unless ``checked`` is false, which is
    meant for tables whose only writer cannot violate them. ``lineage`` declares optional columns
    in which streams record each row's source page. Large writes are sorted by the ``sorted_by``
    columns (the key by default), so filters on those columns can skip most of each file. For
    checked tables, the maximum of each ``tracked`` timestamp column is stored in the version file.
    """

    layer: str
    name: str
    description: str
    ddl: str
    key: tuple[str, ...] = ()
    lineage: str = ""
    append_only: bool = False
    checked: bool = True
    sorted_by: tuple[str, ...] = ()
    tracked: tuple[str, ...] = ()

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.ddl)

    @cached_property
    def stored_schema(self) -> StructType:
        return (
            StructType.fromDDL(f"{self.ddl}, {self.lineage}")
            if self.lineage
            else self.schema
        )

    @property
    def columns(self) -> list[str]:
        return self.schema.names

    @property
    def required(self) -> list[str]:
        return [field.name for field in self.schema if not field.nullable]


_RECORD_LINEAGE = "page_id bigint, record_pos int"
_STAGING_TIMESTAMP_COLUMNS = ("pulled_at", "ingested_at")

# Captures: landing tables written by the catalogue fetchers and log shippers.

_PAGE_DDL = "page_id bigint NOT NULL, fetched_at timestamp NOT NULL, body string"

MANGA_PAGES = TableSpec(
    "captures", "manga_pages", "Responses that list manga.", _PAGE_DDL
)
CHAPTER_PAGES = TableSpec(
    "captures", "chapter_pages", "Responses that list chapters.", _PAGE_DDL
)
STATISTICS_PAGES = TableSpec(
    "captures",
    "statistics_pages",
    "Responses with community figures by manga id.",
    _PAGE_DDL,
)
FOLLOW_PAGES = TableSpec(
    "captures",
    "follow_pages",
    "Responses that list the reader's follows or ratings, by sync.",
    f"{_PAGE_DDL}, sync_id bigint NOT NULL, endpoint string NOT NULL",
)
STATEMENT_LOG = TableSpec(
    "captures",
    "statement_log",
    "The database servers' text logs, one row per line.",
    "line_id bigint NOT NULL, log_file string NOT NULL, line string NOT NULL",
    append_only=True,
)
STATEMENT_STATS = TableSpec(
    "captures",
    "statement_stats",
    "The database servers' counters per statement shape.",
    """entry_id bigint NOT NULL, server_name string NOT NULL, query string, calls bigint NOT NULL,
    total_exec_time double NOT NULL, mean_exec_time double NOT NULL, row_count bigint NOT NULL,
    shared_blks_hit bigint NOT NULL, shared_blks_read bigint NOT NULL""",
    key=("entry_id",),
)

# Raw: the latest unmodified payload for each entity.

RAW_MANGA = TableSpec(
    "raw",
    "manga_responses",
    "The last stored document of each manga.",
    "manga_id string NOT NULL, pulled_at timestamp, payload string NOT NULL",
    key=("manga_id",),
    lineage=_RECORD_LINEAGE,
)
RAW_CHAPTERS = TableSpec(
    "raw",
    "chapter_responses",
    "The last stored document of each chapter, with its parent beside it.",
    """chapter_id string NOT NULL, manga_id string NOT NULL, pulled_at timestamp,
    payload string NOT NULL""",
    key=("chapter_id",),
    lineage=_RECORD_LINEAGE,
    sorted_by=("manga_id",),
)
RAW_STATISTICS = TableSpec(
    "raw",
    "manga_statistics",
    "The last stored community figures of each manga.",
    "manga_id string NOT NULL, payload string NOT NULL, pulled_at timestamp NOT NULL",
    key=("manga_id",),
)
FOLLOWS = TableSpec(
    "raw",
    "user_follows",
    "The manga that the reader follows, with their own rating.",
    """manga_id string NOT NULL, title string NOT NULL, followed_at timestamp NOT NULL,
    rating int, rated_at timestamp""",
    key=("manga_id",),
)

# Staging: typed columns, merged incrementally.

STAGED_MANGA = TableSpec(
    "staging",
    "stage_manga",
    "One typed row per manga whose document is valid.",
    """manga_id string NOT NULL COMMENT 'Id of the manga in its source.',
    source string NOT NULL COMMENT 'The catalogue that the manga was loaded from.',
    title string COMMENT 'English title, else the romanized Japanese one.',
    title_japanese string COMMENT 'Romanized Japanese title.',
    alt_titles string COMMENT 'Further titles as a JSON list of {language: text}.',
    description string COMMENT 'English synopsis, else the Japanese one.',
    original_language string COMMENT 'Code of the language of first publication.',
    status string COMMENT 'Whether the series is still running.',
    year int COMMENT 'Year of first publication.',
    content_rating string COMMENT 'Audience class given by the catalogue.',
    tags array<string> COMMENT 'Distinct English tag names, ascending.',
    authors array<string> COMMENT 'Writers, in document order.',
    artists array<string> COMMENT 'Illustrators, in document order.',
    cover_url string COMMENT 'Link to the first cover, null if that has no file.',
    created_at_source timestamp COMMENT 'When the catalogue created the record.',
    updated_at_source timestamp COMMENT 'When the catalogue last edited the record.',
    ingested_at timestamp COMMENT 'When this row was last written; the feeds go by it.',
    pulled_at timestamp COMMENT 'Start of the run that fetched the document.'""",
    key=("source", "manga_id"),
    lineage=_RECORD_LINEAGE,
    tracked=_STAGING_TIMESTAMP_COLUMNS,
)
STAGED_CHAPTERS = TableSpec(
    "staging",
    "stage_chapters",
    "One typed row per chapter whose document is valid.",
    """chapter_id string NOT NULL COMMENT 'Id of the chapter in the catalogue.',
    manga_id string COMMENT 'The first manga that the document names.',
    volume string COMMENT 'Volume label, as written.',
    chapter_number string COMMENT 'Chapter label, as written: 7, 7.5 or a word.',
    title string COMMENT 'Chapter title, null if empty.',
    language string COMMENT 'Code of the language of the translation.',
    is_unavailable boolean COMMENT 'True if the chapter was taken down.',
    pages int COMMENT 'Number of pages.',
    scanlation_group string COMMENT 'Name of the first translating group.',
    published_at timestamp COMMENT 'When the chapter was, or will be, published.',
    readable_at timestamp COMMENT 'When the chapter can first be read.',
    created_at_source timestamp COMMENT 'When the catalogue created the record.',
    updated_at_source timestamp COMMENT 'When the catalogue last edited the record.',
    external_url string COMMENT 'Link to the chapter if it is hosted elsewhere.',
    ingested_at timestamp COMMENT 'When this row was last written; the feeds go by it.',
    pulled_at timestamp COMMENT 'Start of the run that fetched the document.'""",
    key=("chapter_id",),
    sorted_by=("manga_id",),
    tracked=_STAGING_TIMESTAMP_COLUMNS,
)
STAGED_STATISTICS = TableSpec(
    "staging",
    "stage_statistics",
    "One typed row of community figures per manga.",
    """manga_id string NOT NULL COMMENT 'Id of the manga in the catalogue.',
    rating_average decimal(5,2) COMMENT 'Plain mean of the community votes.',
    rating_bayesian decimal(5,2) COMMENT 'Mean that discounts manga with few votes.',
    rating_distribution string COMMENT 'Votes per score as a JSON object.',
    follows int COMMENT 'Number of followers.',
    comments_count int COMMENT 'Number of replies in the comment thread.',
    pulled_at timestamp COMMENT 'Start of the refresh that fetched the figures.'""",
    key=("manga_id",),
    tracked=("pulled_at",),
)

# Core: curated tables that serve dashboards.

CORE_MANGA = TableSpec(
    "core",
    "core_manga",
    "Each manga with its community figures and the reader's follow and rating.",
    """manga_id string NOT NULL, source string, title string, title_japanese string,
    description string, original_language string, status string, year int, content_rating string,
    tags array<string>, authors array<string>, artists array<string>, cover_url string,
    created_at_source timestamp, updated_at_source timestamp, ingested_at timestamp,
    rating_average decimal(5,2), rating_bayesian decimal(5,2), rating_distribution string,
    follows int, comments_count int, statistics_pulled_at timestamp, user_rating int,
    user_rated_at timestamp, user_followed_at timestamp, is_followed boolean NOT NULL""",
    key=("manga_id",),
    lineage="page_id bigint",
)

# Audit: read service requests, and running aggregates over the request and database logs.

REQUESTS = TableSpec(
    "audit",
    "api_requests",
    "One row per logged request to the read service.",
    """id bigint NOT NULL, request_id string NOT NULL, ts timestamp NOT NULL, method string,
    path string, query_string string, status_code int, duration_ms double, client_ip string,
    user_agent string""",
    key=("id",),
    append_only=True,
)
HOURLY_REQUESTS = TableSpec(
    "audit",
    "hourly_requests",
    "Running request and error counts per hour and path.",
    "hour_start timestamp, path string, requests bigint, errors bigint",
    key=("hour_start", "path"),
    checked=False,
)
TIMED_LINES = TableSpec(
    "audit",
    "timed_lines",
    "The database log lines that state a duration.",
    "line_id bigint, logged_at timestamp, app string, duration_ms decimal(18,3)",
    key=("line_id",),
    append_only=True,
    checked=False,
)
HOURLY_DURATIONS = TableSpec(
    "audit",
    "hourly_durations",
    "Running database time per hour and application.",
    """hour_start timestamp, app string, durations bigint, slow_durations bigint,
    total_ms decimal(28,3), max_ms decimal(18,3)""",
    key=("hour_start", "app"),
    checked=False,
)

# Operations: job state and data quality results.

CHECKPOINTS = TableSpec(
    "operations",
    "job_checkpoints",
    "The time up to which each load and feed is done.",
    "job_name string NOT NULL, last_pulled_at timestamp NOT NULL, updated_at timestamp",
    key=("job_name",),
    checked=False,
)
CHECK_RESULTS = TableSpec(
    "operations",
    "check_results",
    "The outcome of each data check in the last run.",
    """subject string, column_name string, check_name string, severity string, failures bigint,
    outcome string""",
    key=("subject", "column_name", "check_name"),
    checked=False,
)


def _pending_spec(name: str, ids: str) -> TableSpec:
    description = "Captured records that the load's checkpoint has yet to pass."
    ddl = f"{ids}, {_RECORD_LINEAGE}, created_at timestamp, payload string"
    return TableSpec(
        "operations", name, description, ddl, key=(ids.split()[0],), checked=False
    )


def _window_spec(name: str, description: str, verdict: str) -> TableSpec:
    ddl = f"cap int, window_start timestamp, window_end timestamp, depth int, records bigint, {verdict}"
    return TableSpec(
        "operations", name, description, ddl, key=("cap", "window_start"), checked=False
    )


PENDING_MANGA = _pending_spec("waiting_manga", "manga_id string")
PENDING_CHAPTERS = _pending_spec(
    "waiting_chapters", "chapter_id string, manga_id string"
)

_WINDOW_ERRORS_DESCRIPTION = (
    "The planned windows that are over the cap and too short to split."
)

WINDOW_PLAN = _window_spec(
    "window_plan", "The time windows in which to fetch chapters.", "too_large boolean"
)
WINDOW_ERRORS = _window_spec(
    "window_errors", _WINDOW_ERRORS_DESCRIPTION, "error string"
)
MANGA_WINDOW_PLAN = _window_spec(
    "manga_window_plan",
    "The time windows in which to fetch manga.",
    "too_large boolean",
)
MANGA_WINDOW_ERRORS = _window_spec(
    "manga_window_errors", _WINDOW_ERRORS_DESCRIPTION, "error string"
)

# Quarantine: rejected records, with the rejection reason and the offending input.

REJECTED_CAPTURES = TableSpec(
    "quarantine",
    "rejected_captures",
    "Failed pages (record_pos -1) and unusable records.",
    "resource string, page_id bigint, record_pos int, record_id string, reason string, text string",
    key=("resource", "page_id", "record_pos"),
    checked=False,
)
REJECTED_DOCUMENTS = TableSpec(
    "quarantine",
    "rejected_documents",
    "The last document of each key that could not be staged.",
    """table_name string, row_key string, reason string, bad_fields array<string>,
    pulled_at timestamp, payload string""",
    key=("table_name", "row_key"),
    checked=False,
)
REJECTED_FOLLOWS = TableSpec(
    "quarantine",
    "rejected_follows",
    "Incoming follows that break a constraint of the follows table.",
    "manga_id string, sync_id bigint, title string, rating int, rated_at timestamp, problem string",
    key=("manga_id", "sync_id"),
    checked=False,
)
REJECTED_LINES = TableSpec(
    "quarantine",
    "rejected_lines",
    "Database log lines that belong to no entry.",
    "line_id bigint, log_file string, line string",
    key=("line_id",),
    checked=False,
)

LOG_ENTRIES = TableSpec(
    "audit",
    "log_entries",
    "The database log as typed entries, continuation lines joined.",
    """line_id bigint, log_file string, logged_at timestamp, pid bigint, user_name string,
    db_name string, app string, client string, level string, message string""",
    key=("line_id",),
    checked=False,
)

# Outbox: messages queued for delivery by a downstream sender.


def _outbox_spec(name: str, description: str, ddl: str) -> TableSpec:
    return TableSpec("outbox", name, description, ddl, append_only=True, checked=False)


_FEED_RUN_DDL = "delivery bigint, run_at timestamp, previous_run_at timestamp"
_MESSAGE_DDL = (
    "message_title string, url string, description string, thumbnail_url string"
)
_DOCUMENT_DDL = """feed string, manga_id string, content string, has_thumbnail boolean,
    plain_json string, embed_json string"""
_CHAPTER_HEADING_DDL = (
    "chapter_count bigint, message_title string, url string, thumbnail_url string"
)

CHAPTER_MESSAGES = _outbox_spec(
    "chapter_messages",
    "One message per followed manga and delivery. Its text is in chapter_message_lines.",
    f"manga_id string, {_CHAPTER_HEADING_DDL}, {_FEED_RUN_DDL}",
)
CHAPTER_MESSAGE_LINES = _outbox_spec(
    "chapter_message_lines",
    "The numbered lines of the chapter messages, one per chapter, each beside its message's heading.",
    f"manga_id string, line_number bigint, line string, {_CHAPTER_HEADING_DDL}, {_FEED_RUN_DDL}",
)
MANGA_MESSAGES = _outbox_spec(
    "manga_messages",
    "One message per newly ingested manga with a watched tag.",
    f"manga_id string, ingested_at timestamp, {_MESSAGE_DDL}, {_FEED_RUN_DDL}",
)
ANNOUNCED_CHAPTERS = _outbox_spec(
    "announced_chapters",
    "The chapter feed as plain rows, for consumers that word their own messages.",
    f"chapter_id string, manga_id string, ingested_at timestamp, {_FEED_RUN_DDL}",
)
CHAPTER_ALERTS = _outbox_spec(
    "chapter_alerts",
    "One alert per new chapter of a followed manga, raised as its page arrives.",
    "manga_id string, chapter_id string, message_title string, url string",
)
CHAPTER_DOCUMENTS = _outbox_spec(
    "chapter_documents", "Webhook bodies of the chapter feed.", _DOCUMENT_DDL
)
MANGA_DOCUMENTS = _outbox_spec(
    "manga_documents", "Webhook bodies of the manga feed.", _DOCUMENT_DDL
)

TABLES = {
    spec.name: spec for spec in list(globals().values()) if isinstance(spec, TableSpec)
}
