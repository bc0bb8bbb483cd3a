"""Query plan tuning helpers that affect execution without changing results."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Spark's minimum file split size, which applies regardless of how many cores are idle.
_SPLIT_BYTES = 4 << 20
_MIN_BYTES_PER_TASK = 256 << 10

# The size Spark reports for a source without size statistics.
UNKNOWN_BYTES = 2**63 - 1


def estimated_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate for ``df``, based on its source files. Does not trigger a job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def input_bytes(df: DataFrame) -> int:
    """Return the total size of the sources that ``df`` reads. Does not trigger a job."""
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(sources.apply(index).stats().sizeInBytes())
        for index in range(sources.size())
    )


def evaluate_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column and prevent downstream filters from recomputing it.

    Catalyst pushes a filter below a projection by inlining the projected expression, which would
    parse a document once per reference. Filters on a generator's output are not pushed down.
    """
    return df.withColumn(name, F.explode(F.array(expr)))


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition an input that is too small to be read in parallel, before expensive per-row work.

    Inputs that already provide a split for every core are returned unchanged.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimated_bytes(df)
    partition_count = min(cores, size_bytes // _MIN_BYTES_PER_TASK)
    return (
        df.repartition(partition_count)
        if partition_count > 1 and size_bytes < cores * _SPLIT_BYTES // 2
        else df
    )


def repartition_filtered_rows(df: DataFrame, key_col: str) -> DataFrame:
    """Rebalance rows filtered from a large table on their unique ``key_col``.

    Spark sizes splits from the whole table, so rows written together end up in a few tasks while
    the other cores sit idle. Tables small enough for ``repartition_small_input`` are returned unchanged.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if estimated_bytes(df) < cores * _SPLIT_BYTES // 2
        else df.hint("rebalance", key_col)
    )
