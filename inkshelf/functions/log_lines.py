"""Database log parsing: entry prefixes, durations and statement fingerprints."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The server's line prefix, then the log level and two spaces. Only the app name may contain spaces.
_PREFIX_PATTERN = (
    r"(?s)\A\d{4}-\d\d-\d\d \d\d:\d\d:\d\d UTC \[\d{1,18}\] "
    r"user=[^ ]* db=[^ ]* app=.*? client=[^ ]* [A-Z]+:  "
)
_DURATION_PATTERN = r"duration: (\d{1,12}\.\d{3}) ms"

# A terminated string literal (an escaped quote matches as two adjacent strings) or a standalone number.
_SQL_LITERAL_PATTERN = r"(?:'[^']*+')++|(?<![A-Za-z0-9_$])\d++(?:\.\d++)?"

# A plain or quoted identifier, a FROM clause's table (excluding function calls), and a filter keyword.
_SQL_IDENTIFIER_PATTERN = r'(?:"[^"]++"|[a-z_][a-z0-9_]*+)'
_SQL_TABLE_PATTERN = rf"(?<!distinct )\bfrom ({_SQL_IDENTIFIER_PATTERN}(?:\.{_SQL_IDENTIFIER_PATTERN})*+)(?!\()"
_SQL_FILTER_PATTERN = r'(?<!")\b(?:where|limit)\b(?!")'


def extract_entry_prefix(line: Column) -> Column:
    """Extract the prefix from an entry's first line; other lines yield an empty string."""
    return F.regexp_extract(line, _PREFIX_PATTERN, 0)


def parse_prefix_timestamp(prefix: Column) -> Column:
    """Parse an entry's timestamp, returning null for an empty prefix or an invalid time."""
    return F.concat(F.substring(prefix, 1, 19), F.lit("Z")).try_cast("timestamp")


def parse_prefix_fields(tokens: Column) -> dict[str, Column]:
    """Extract the session fields from a matched prefix that has been split on spaces.

    Indexing tokens from either end avoids a separate regex pass for each field.
    """

    def strip_label(label: str, text: Column) -> Column:
        return F.substr(text, F.lit(len(label) + 1))

    app_tokens = F.slice(tokens, 7, F.greatest(F.size(tokens) - 10, F.lit(0)))
    return {
        "pid": F.btrim(F.get(tokens, 3), F.lit("[]")).try_cast("bigint"),
        "user_name": strip_label("user=", F.get(tokens, 4)),
        "db_name": strip_label("db=", F.get(tokens, 5)),
        "app": strip_label("app=", F.array_join(app_tokens, " ")),
        "client": strip_label("client=", F.get(tokens, F.size(tokens) - 4)),
        "level": F.btrim(F.get(tokens, F.size(tokens) - 3), F.lit(":")),
    }


def join_entry_lines(lines: Column) -> Column:
    """Join an entry's lines with newlines, stripping the leading tab from continuation lines."""
    return F.array_join(
        F.transform(
            lines, lambda line, index: F.substr(line, F.least(index + 1, F.lit(2)))
        ),
        "\n",
    )


def extract_statement_prefix(message: Column) -> Column:
    """Extract the text before the SQL in a statement message; other messages yield an empty string."""
    return F.regexp_extract(message, rf"\A(?:{_DURATION_PATTERN}  )?statement: ", 0)


def _extract_duration_ms(message: Column, suffix_pattern: str) -> Column:
    digits = F.regexp_extract(message, rf"\A{_DURATION_PATTERN}{suffix_pattern}", 1)
    duration_ms = F.when(digits != "", digits).cast("decimal(18,3)")
    return F.when(message.startswith("duration: "), duration_ms)


def extract_inline_duration(message: Column) -> Column:
    """Extract the duration in milliseconds that precedes the statement in a message."""
    return _extract_duration_ms(message, "  statement: ")


def extract_standalone_duration(message: Column) -> Column:
    """Extract the duration in milliseconds from a duration-only message."""
    return _extract_duration_ms(message, r"\z")


def fingerprint(statement: Column) -> Column:
    """Normalize a statement by replacing literals with $1, $2, etc. and collapsing whitespace."""

    def prepend_placeholder(fragment: Column, index: Column) -> Column:
        placeholder = F.concat(F.lit("$"), index.cast("string"))
        return F.when(index > 0, F.concat(placeholder, fragment)).otherwise(fragment)

    parameterized = F.array_join(
        F.transform(F.split(statement, _SQL_LITERAL_PATTERN), prepend_placeholder), ""
    )
    return F.trim(F.regexp_replace(parameterized, r"[ \t\r\n]{2,}|[\t\r\n]", " "))


def extract_full_scan_table(normalized_sql: Column) -> Column:
    """Return the first table of a SELECT without WHERE or LIMIT, or null for any other statement.

    Expects a lowercase fingerprint. Only the statement and its subqueries are inspected, not other
    parenthesized text such as ``extract(hour from ts)`` or ``filter (where failed)``. A stack tracks
    the scope of each open parenthesis: q for a query, o for other, and ? until its first tokens are read.
    """

    def update_state(state: Column, fragment: Column) -> Column:
        stack_top = F.left(state["open"], F.lit(1))
        stack_rest = F.substr(state["open"], F.lit(2))
        scope = (
            F.when(stack_top != "?", stack_top)
            .when(fragment.rlike(r"\A ?(?:select|with)\b"), "q")
            .otherwise("o")
        )
        query_text = F.when(scope == "o", "").otherwise(fragment)
        new_scope = F.when(fragment.endswith("("), "?").otherwise("")
        return F.struct(
            F.when(fragment.endswith(")"), stack_rest)
            .otherwise(F.concat(new_scope, scope, stack_rest))
            .alias("open"),
            F.when(
                state["table"] == "",
                F.regexp_extract(query_text, _SQL_TABLE_PATTERN, 1),
            )
            .otherwise(state["table"])
            .alias("table"),
            (state["filters"] | query_text.rlike(_SQL_FILTER_PATTERN)).alias("filters"),
        )

    def finalize(state: Column) -> Column:
        is_full_scan = (
            normalized_sql.rlike(r"\bselect\b")
            & (state["table"] != "")
            & ~state["filters"]
        )
        return F.when(is_full_scan, F.replace(state["table"], F.lit('"')))

    initial_state = F.struct(
        F.lit("q").alias("open"),
        F.lit("").alias("table"),
        F.lit(False).alias("filters"),
    )
    return F.aggregate(
        F.split(normalized_sql, "(?<=[()])"), initial_state, update_state, finalize
    )
