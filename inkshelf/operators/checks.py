"""Declarative data quality checks. Each table is scanned once, regardless of the number of checks."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inkshelf.operators.merging import union_all

ERROR = "error"
WARN = "warn"

_CHECK_KEY_COLUMNS = ("subject", "column_name", "check_name", "severity")


@dataclass(frozen=True)
class Check:
    """A data quality rule for one column. ``suspects`` is the predicate that selects candidate failures."""

    subject: str
    column_name: str
    check_name: str
    severity: str
    suspects: Callable[[Column], Column]

    def __post_init__(self):
        if self.severity not in (ERROR, WARN):
            raise ValueError(f"severity is {ERROR} or {WARN}, not {self.severity}")


def not_null(subject: str, column: str, severity: str = ERROR) -> Check:
    """Build a check that counts one failure per row with a null value."""
    return Check(subject, column, "not_null", severity, F.isnull)


def unique(subject: str, column: str, severity: str = ERROR) -> Check:
    """Build a check that counts one failure per non-null value that occurs more than once."""
    return Check(subject, column, "unique", severity, F.isnotnull)


def accepted_values(
    subject: str, column: str, values: Sequence[str], severity: str = ERROR
) -> Check:
    """Build a check that counts one failure per distinct non-null value not in ``values``."""
    return Check(
        subject, column, "accepted_values", severity, lambda value: ~value.isin(*values)
    )


def in_range(
    subject: str, column: str, min_value: int, max_value: int, severity: str = ERROR
) -> Check:
    """Build a check that counts one failure per row with a non-null value outside the inclusive bounds."""
    return Check(
        subject,
        column,
        "range",
        severity,
        lambda value: ~value.between(min_value, max_value),
    )


def _find_candidate_failures(
    tables: Mapping[str, DataFrame],
    checks: Sequence[Check],
    key_cols: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return one row per check and candidate failure: the check's ``number``, ``value`` and optional ``row_key``."""
    exprs_by_subject: dict[str, list[Column]] = {}
    for check_id, check in enumerate(checks):
        value = F.col(check.column_name)
        candidate = F.expr(
            f"struct({check_id} AS number, string(`{check.column_name}`) AS value)"
        )
        exprs_by_subject.setdefault(check.subject, []).append(
            F.when(check.suspects(value), candidate)
        )
    return union_all(
        tables[subject].select(
            F.inline(F.array(*exprs)),
            *([F.col(key_cols[subject]).alias("row_key")] if key_cols else []),
        )
        for subject, exprs in exprs_by_subject.items()
    ).filter("number IS NOT NULL")


def _build_check_metadata(
    tables: Mapping[str, DataFrame], checks: Sequence[Check]
) -> DataFrame:
    columns = {
        name: [getattr(check, name) for check in checks] for name in _CHECK_KEY_COLUMNS
    }
    check_ids = pa.array(range(len(checks)), pa.int32())
    spark = tables[checks[0].subject].sparkSession
    return spark.createDataFrame(pa.table({"number": check_ids, **columns}))


def run_checks(tables: Mapping[str, DataFrame], checks: Sequence[Check]) -> DataFrame:
    """Return one row per check with its ``failures`` count and ``outcome`` ("pass" or the check's severity)."""
    value_counts = (
        _find_candidate_failures(tables, checks).groupBy("number", "value").count()
    )
    check_counts = value_counts.groupBy("number").agg(
        F.sum("count").alias("rows"),
        F.count("*").alias("values"),
        F.count_if(F.col("count") > 1).alias("repeated"),
    )
    check_name = F.col("check_name")
    failure_count = (
        F.when(check_name == "unique", F.col("repeated"))
        .when(check_name == "accepted_values", F.col("values"))
        .otherwise(F.col("rows"))
    )
    failures = F.coalesce(failure_count, F.lit(0))
    outcome = F.when(failures == 0, "pass").otherwise(F.col("severity"))
    results = _build_check_metadata(tables, checks).join(check_counts, "number", "left")
    return results.select(
        *_CHECK_KEY_COLUMNS, failures.alias("failures"), outcome.alias("outcome")
    )


def get_failing_rows(
    tables: Mapping[str, DataFrame],
    checks: Sequence[Check],
    key_cols: Mapping[str, str],
) -> DataFrame:
    """Return one row per input row and failed check. Skips ``unique``, which is not a row-level check."""
    checks = [check for check in checks if check.check_name != "unique"]
    metadata_df = F.broadcast(_build_check_metadata(tables, checks))
    failures_df = _find_candidate_failures(tables, checks, key_cols).join(
        metadata_df, "number"
    )
    return failures_df.withColumnRenamed("value", "bad_value").select(
        "subject", "column_name", "check_name", "row_key", "severity", "bad_value"
    )
