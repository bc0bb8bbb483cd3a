"""Exact percentiles for groups that are too large for a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inkshelf.operators.ordering import number_rows
from inkshelf.sources.scratch import materialize_unless_scan


def _interpolate_percentile(value_col: str, fraction: float) -> Column:
    rank = (F.col("total") - 1) * fraction
    lower = F.max(F.when(F.col("position") == F.floor(rank), F.col(value_col)))
    upper = F.max(F.when(F.col("position") == F.ceil(rank), F.col(value_col)))
    weight = F.max(rank - F.floor(rank))
    return F.when(lower == upper, lower).otherwise(
        lower * (1 - weight) + upper * weight
    )


def aggregate_with_percentiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    id_col: str,
    fractions: Mapping[str, float],
    *aggregates: Column,
) -> DataFrame:
    """Compute named percentiles of non-null ``value_col`` values and any extra ``aggregates`` per group.

    Spark's built-in ``percentile`` holds all of a group's values in one task's memory. This ranks
    them across the cluster instead, breaking ties on the unique ``id_col``, and interpolates each
    percentile between the two rows around rank ``fraction * (n - 1)``.
    """
    df = materialize_unless_scan(df)
    ranked_df = number_rows(
        df.filter(F.isnotnull(value_col)), group_cols, [value_col, id_col]
    )
    combined_df = ranked_df.unionByName(
        df.filter(F.isnull(value_col)), allowMissingColumns=True
    )
    percentiles = [
        _interpolate_percentile(value_col, fraction).alias(name)
        for name, fraction in fractions.items()
    ]
    return combined_df.groupBy(*group_cols).agg(*percentiles, *aggregates)
