"""Key-based deduplication, filtering and upserts."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inkshelf.operators.joins import join_batch
from inkshelf.operators.places import (
    build_position_bitmaps,
    has_row_positions,
    with_row_positions,
    drop_rows_by_position,
)
from inkshelf.operators.shaping import input_bytes
from inkshelf.session import get_broadcast_threshold


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def keep_latest_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_by: Sequence[str],
    count_as: str | None = None,
) -> DataFrame:
    """Return the latest row per key according to ``order_by``, optionally with the key's row count.

    Partial aggregation shuffles at most one row per key per task, regardless of the number of duplicates.
    """
    value_cols = [name for name in df.columns if name not in key_cols]
    latest = F.max_by(F.struct(*value_cols), F.struct(*order_by)).alias("_last")
    count_exprs = {count_as: F.count("*").alias(count_as)} if count_as else {}
    return (
        df.groupBy(*key_cols)
        .agg(latest, *count_exprs.values())
        .select(*key_cols, "_last.*", *count_exprs)
    )


def _filter_by_keys(
    df: DataFrame, other_df: DataFrame, key_cols: Sequence[str], how: str
) -> DataFrame:
    keys_df = other_df.selectExpr(*[f"{name} AS _other_{name}" for name in key_cols])
    return df.join(
        keys_df,
        F.expr(" AND ".join(f"{name} <=> _other_{name}" for name in key_cols)),
        how,
    )


def semi_join_on_keys(
    df: DataFrame, other_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is in ``other_df``, using null-safe equality."""
    return _filter_by_keys(df, other_df, key_cols, "left_semi")


def locate_keys(
    df: DataFrame, other_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame | None:
    """Build position bitmaps for the rows whose key is in ``other_df``, reading only the key columns.

    Return None if ``other_df`` is small enough to broadcast or ``df`` is not a Parquet scan.
    """
    if input_bytes(other_df) <= get_broadcast_threshold(
        df.sparkSession
    ) or not has_row_positions(df):
        return None
    return build_position_bitmaps(
        semi_join_on_keys(with_row_positions(df), other_df, key_cols)
    )


def anti_join_on_keys(
    df: DataFrame,
    other_df: DataFrame,
    key_cols: Sequence[str],
    bitmaps: DataFrame | None = None,
) -> DataFrame:
    """Return the rows whose key is not in ``other_df``, using null-safe equality.

    Stored rows are dropped by file position so that only their keys are shuffled. Pass ``bitmaps``
    to reuse an earlier ``locate_keys`` result for the same files.
    """
    bitmaps = locate_keys(df, other_df, key_cols) if bitmaps is None else bitmaps
    return (
        _filter_by_keys(df, other_df, key_cols, "left_anti")
        if bitmaps is None
        else drop_rows_by_position(df, bitmaps)
    )


def upsert(
    existing_df: DataFrame,
    incoming_df: DataFrame,
    key_cols: Sequence[str],
    incoming_keys: DataFrame | None = None,
) -> DataFrame:
    """Merge ``incoming_df`` into ``existing_df``, replacing matched rows and inserting new ones.

    ``incoming_keys`` can supply the same keys from a cheaper source.
    """
    keys_df = incoming_df if incoming_keys is None else incoming_keys
    return anti_join_on_keys(existing_df, keys_df, key_cols).unionByName(incoming_df)


def filter_newer_rows(
    incoming_df: DataFrame,
    existing_df: DataFrame,
    key_cols: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Return incoming rows that have a new key or are newer than the existing row by ``order_by``.

    Upserting only these rows is idempotent and independent of arrival order.
    """
    existing_versions = existing_df.dropna(subset=order_by[0]).select(
        *key_cols, F.struct(*order_by).alias("_held")
    )
    is_newer = F.isnull("_held") | (F.struct(*order_by) > F.col("_held"))
    return (
        join_batch(incoming_df, existing_versions, key_cols, "left")
        .filter(is_newer)
        .drop("_held")
    )


def preserve_existing_columns(
    incoming_df: DataFrame,
    existing_df: DataFrame,
    key_cols: Sequence[str],
    defaults: Mapping[str, Column],
) -> DataFrame:
    """Add the columns in ``defaults`` to incoming rows so that an upsert does not overwrite them.

    Existing keys keep their stored values, including nulls. New keys get the defaults.
    """
    existing_values = existing_df.select(
        *key_cols, *defaults, F.lit(True).alias("_known")
    )
    preserved_cols = {
        name: F.when(F.col("_known"), F.col(name)).otherwise(default)
        for name, default in defaults.items()
    }
    return (
        join_batch(incoming_df, existing_values, key_cols, "left")
        .withColumns(preserved_cols)
        .drop("_known")
    )


def label_upsert_actions(
    existing_df: DataFrame, written_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the upserted table with an ``action`` column: inserted, updated or kept."""
    existing_keys = existing_df.select(*key_cols, F.lit("updated").alias("action"))
    changed_df = join_batch(
        written_df.select(*existing_df.columns), existing_keys, key_cols, "left"
    )
    return upsert(
        existing_df.withColumn("action", F.lit("kept")),
        changed_df.fillna({"action": "inserted"}),
        key_cols,
        incoming_keys=written_df,
    )
