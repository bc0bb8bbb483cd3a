"""Schema and constraint validation for rows about to be written to a table."""

from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from inkshelf.errors import ConstraintViolation, SchemaMismatch


def conform_to_schema(
    df: DataFrame, fields: Collection[StructField], optional: Collection[str] = ()
) -> DataFrame:
    """Select the declared ``fields`` and attach their column comments.

    Types are never coerced. Only ``optional`` columns may be missing, and they are filled with nulls.
    """
    actual_types = dict(df.dtypes)
    expected_types = {field.name: field.dataType.simpleString() for field in fields}
    missing_optional = set(optional) - actual_types.keys()
    mismatches = [
        f"{name} must be {expected_type} but is {actual_types.get(name, 'missing')}"
        for name, expected_type in expected_types.items()
        if name not in missing_optional and actual_types.get(name) != expected_type
    ]
    if mismatches:
        raise SchemaMismatch("; ".join(mismatches))

    def build_column(field: StructField) -> Column | str:
        if field.name in missing_optional:
            return (
                F.lit(None)
                .cast(expected_types[field.name])
                .alias(field.name, metadata=field.metadata)
            )
        return (
            F.col(field.name).alias(field.name, metadata=field.metadata)
            if field.metadata
            else field.name
        )

    return df.select(*map(build_column, fields))


class RowStats(NamedTuple):
    """A row count and the maximum of each tracked timestamp column, in epoch microseconds."""

    rows: int | None
    greatest: dict[str, int | None]


def enforce_constraints(
    df: DataFrame,
    key_cols: Sequence[str],
    required: Sequence[str],
    subject: str,
    timestamp_cols: Sequence[str] = (),
) -> RowStats:
    """Raise on duplicate keys or nulls in required columns; otherwise return the row count and max timestamps."""
    null_count_exprs = [
        F.count_if(F.isnull(name)).alias(f"_null_{name}") for name in required
    ]
    max_timestamp_exprs = [
        F.unix_micros(F.max(name)).alias(f"_max_{name}") for name in timestamp_cols
    ]
    key_stats = df.groupBy(*key_cols).agg(
        F.count("*").alias("_rows"), *null_count_exprs, *max_timestamp_exprs
    )
    row_count, duplicate_key_count, *metrics = key_stats.agg(
        F.sum("_rows"),
        F.count_if(F.col("_rows") > 1),
        *[F.sum(f"_null_{name}") for name in required],
        *[F.max(f"_max_{name}") for name in timestamp_cols],
    ).first()
    null_counts = metrics[: len(required)]
    max_timestamps = metrics[len(required) :]
    violations = [
        f"{name} is null in {count} rows"
        for name, count in zip(required, null_counts)
        if count
    ]
    if key_cols and duplicate_key_count:
        violations.append(
            f"{duplicate_key_count} values of ({', '.join(key_cols)}) occur more than once"
        )
    if violations:
        raise ConstraintViolation(f"{subject}: {'; '.join(violations)}")
    return RowStats(row_count or 0, dict(zip(timestamp_cols, max_timestamps)))
