"""Helpers for passing input rows through an operator.

Operators compute decisions on narrow tables and join them back to the wide input rows. Rows are
identified by file and row index, which is unique even when ids are null or duplicated. Input
columns are packed into one struct to avoid name collisions with intermediate columns.
"""

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inkshelf.llm.bloom import BlockedBloomFilter
from inkshelf.operators.shaping import estimated_bytes
from inkshelf.session import get_broadcast_threshold
from inkshelf.sources.scratch import is_plain_scan, materialize, materialize_unless_scan


def pack_rows(rows: DataFrame, **extra_cols: Column) -> DataFrame:
    """Pack all columns of ``rows`` into a ``row`` struct and add ``extra_cols`` alongside it."""
    return rows.select(
        F.struct("*").alias("row"),
        *[column.alias(name) for name, column in extra_cols.items()]
    )


def pack_with_row_id(rows: DataFrame, **extra_cols: Column) -> DataFrame:
    """Like ``pack_rows``, but add a unique ``row_id`` that is stable across scans and task retries.

    The input is materialized first unless it is a direct scan of a single Parquet table.
    """
    if not _is_parquet_scan(rows):
        rows = materialize(rows)
    metadata = rows.metadataColumn("_metadata")
    row_id = F.struct(
        F.xxhash64(metadata["file_path"]).alias("file"),
        metadata["row_index"].alias("number"),
    )
    return pack_rows(rows, row_id=row_id, **extra_cols)


def _is_parquet_scan(rows: DataFrame) -> bool:
    if not is_plain_scan(rows):
        return False
    try:
        metadata = rows.select(rows.metadataColumn("_metadata"))
    except AnalysisException:
        # Non-file sources and unions of tables have no file metadata column.
        return False
    return "row_index" in metadata.schema[0].dataType.names


def unpack_rows(rows: DataFrame, *result_cols: str) -> DataFrame:
    """Unpack the ``row`` struct and append ``result_cols``, which replace any columns of the same name."""
    input_cols = [
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in result_cols
    ]
    return rows.select(
        *[F.col("row")[name].alias(name) for name in input_cols], *result_cols
    )


def join_decisions(
    rows: DataFrame, decisions: DataFrame, how: str = "left"
) -> DataFrame:
    """Left- or inner-join rows from ``pack_with_row_id`` to the ``decisions`` for a subset of them.

    Decisions within the broadcast threshold are broadcast; larger ones use ``join_large_decisions``.
    """
    decisions = materialize_unless_scan(decisions)
    if estimated_bytes(decisions) <= get_broadcast_threshold(rows.sparkSession):
        return rows.join(F.broadcast(decisions), "row_id", how)
    return join_large_decisions(rows, decisions, how)


def join_large_decisions(
    rows: DataFrame, decisions: DataFrame, how: str = "left"
) -> DataFrame:
    """Like ``join_decisions``, but for materialized decisions whose size grows with the input.

    A Bloom filter selects the rows that may match, and only those are shuffled. The shuffle hash join
    uses the narrow decisions as its build side, so the wide rows are never sorted.
    """
    bloom_filter = BlockedBloomFilter(decisions, "row_id")
    joined = bloom_filter.possible(rows).join(
        decisions.hint("shuffle_hash"), "row_id", how
    )
    return (
        joined
        if how == "inner"
        else joined.unionByName(bloom_filter.absent(rows), allowMissingColumns=True)
    )
