"""Order-dependent operations that scale to large or skewed groups.

A window function sorts each group in a single task, which stalls when one manga, path or log file
holds a third of the data. This module first range-partitions large groups into slices of consecutive
rows. Windows then run per slice, and values that cross slice boundaries are resolved separately.

``order_by`` is a list of columns, sorted ascending with nulls first, that together must be unique
within a group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from inkshelf.session import get_parallelism
from inkshelf.sources.scratch import materialize, materialize_unless_scan

SLICE = "_slice"

MIN_SLICE_ROWS = 5_000
MAX_SLICE_ROWS = 2_000_000
MAX_SLICES = 1 << 15
_SLICES_PER_TASK = 16
PROBES_PER_SLICE = 16

Order = Sequence[Column | str]


def nulls_last(name: str) -> list[Column]:
    """Return sort expressions for ascending order with nulls last."""
    return [F.isnull(name), F.col(name)]


def newest_first(name: str) -> list[Column]:
    """Return sort expressions for descending timestamp order with nulls first."""
    return [-F.unix_micros(name)]


def sort_key(order_by: Order) -> Column:
    """Combine the ``order_by`` columns into a single struct with the same sort order."""
    columns = [
        F.col(column) if isinstance(column, str) else column for column in order_by
    ]
    return F.struct(
        *[column.alias(f"key{index}") for index, column in enumerate(columns)]
    )


def _compute_slice_count(rows: DataFrame, row_count: int) -> int:
    slices_for_parallelism = _SLICES_PER_TASK * get_parallelism(rows.sparkSession)
    target_slices = max(slices_for_parallelism, row_count // MAX_SLICE_ROWS)
    return max(1, min(target_slices, row_count // MIN_SLICE_ROWS, MAX_SLICES))


def _with_group_and_sort_keys(
    rows: DataFrame, group_cols: Sequence[str], order_by: Order
) -> DataFrame:
    return rows.withColumns(
        {"_group": F.struct(*group_cols), "_key": sort_key(order_by)}
    )


def _assign_slices(
    keyed_df: DataFrame, sample_df: DataFrame, slice_count: int
) -> DataFrame:
    """Add ``SLICE`` and an ``_is_cut`` flag marking groups that span multiple slices.

    Slice boundaries come from the ``sample_df`` rows where ``fits`` is true. There are about
    ``slice_count`` boundaries in total, which bounds the broadcast size.
    """
    group_samples = (
        sample_df.groupBy("_group")
        .agg(F.sort_array(F.collect_set(F.struct("_key", "fits"))).alias("probes"))
        .filter(F.size("probes") >= PROBES_PER_SLICE)
    )
    candidates_sql = f"slice(probes, number * {PROBES_PER_SLICE}, {PROBES_PER_SLICE})"
    boundaries = group_samples.selectExpr(
        "_group",
        f"""array_compact(transform(
            sequence(1, size(probes) div {PROBES_PER_SLICE}),
            number -> get(filter({candidates_sql}, probe -> probe.fits), 0)._key
        )) AS _cuts""",
    )
    sliced_df = keyed_df.join(F.broadcast(boundaries), "_group", "left").withColumn(
        SLICE, F.lit(0)
    )
    # Unroll the binary search so that it stays in generated code and never copies the boundary array.
    for bit in reversed(range(slice_count.bit_length() + 1)):
        boundary_reached = f"get(_cuts, {SLICE} + {(1 << bit) - 1}) <= _key"
        sliced_df = sliced_df.withColumn(
            SLICE, F.expr(f"{SLICE} + if({boundary_reached}, {1 << bit}, 0)")
        )
    return sliced_df.withColumn("_is_cut", F.isnotnull("_cuts")).drop("_cuts", "_key")


def slice_groups(
    rows: DataFrame, group_cols: Sequence[str], order_by: Order, may_start: Column
) -> DataFrame:
    """Split large groups into task-sized ranges, adding a ``SLICE`` that is non-decreasing along ``order_by``.

    A new slice starts only at a row where ``may_start`` is true. Duplicates cannot be split across
    slices, so if the duplicates of any one row would fill a slice, the whole input is deduplicated.
    """
    rows = materialize_unless_scan(rows)
    row_count = rows.count()
    slice_count = _compute_slice_count(rows, row_count)
    if slice_count == 1:
        return rows.withColumn(SLICE, F.lit(0))
    keyed_df = _with_group_and_sort_keys(rows, group_cols, order_by)
    sample_df = keyed_df.sample(
        min(1.0, slice_count * PROBES_PER_SLICE / row_count), seed=0
    )
    sample_counts = materialize(
        sample_df.groupBy("_group", "_key", may_start.alias("fits")).count()
    )
    sliced_df = _assign_slices(keyed_df, sample_counts, slice_count).drop(
        "_group", "_is_cut"
    )
    return (
        sliced_df.distinct()
        if sample_counts.filter(F.col("count") > PROBES_PER_SLICE).count()
        else sliced_df
    )


def number_rows(
    rows: DataFrame, group_cols: Sequence[str], order_by: Order
) -> DataFrame:
    """Add each row's zero-based ``position`` in its group and the group's ``total`` row count.

    If ``group_cols`` is empty, all rows form a single group.
    """
    columns = rows.columns
    if group_cols:
        rows = materialize_unless_scan(rows)
    else:
        # Materialize the constant so that it acts as a regular join key; a literal would be optimized away.
        rows = materialize(rows.withColumn("_list", F.lit(0)))
        group_cols = ["_list"]
    row_count = rows.count()
    slice_count = _compute_slice_count(rows, row_count)
    if slice_count == 1:
        sliced_df = rows.withColumns(
            {SLICE: F.lit(0), "_before": F.lit(0), "_total": F.lit(None)}
        )
    else:
        # Sample by sort key hash so that the sample is deterministic across task retries.
        keyed_df = _with_group_and_sort_keys(rows, group_cols, order_by)
        fraction = slice_count * PROBES_PER_SLICE / row_count
        sample_df = keyed_df.filter(
            F.xxhash64(*group_cols, *order_by)
            <= min(int(fraction * 2**64), 2**64 - 1) - 2**63
        )
        sliced_df = _assign_slices(
            keyed_df, sample_df.withColumn("fits", F.lit(True)), slice_count
        )
        sliced_df = sliced_df.join(
            F.broadcast(_compute_slice_offsets(sliced_df)), ["_group", SLICE], "left"
        )
    slice_window = Window.partitionBy(*group_cols, SLICE).orderBy(*order_by)
    full_slice_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    slice_offset = F.coalesce("_before", F.lit(0)).cast("bigint")
    return sliced_df.select(
        *columns,
        (slice_offset + F.row_number().over(slice_window) - 1).alias("position"),
        F.coalesce("_total", F.count("*").over(full_slice_window)).alias("total"),
    )


def _compute_slice_offsets(sliced_df: DataFrame) -> DataFrame:
    """Return the row offset and group total for each slice of a split group (at most two rows per boundary)."""
    slice_sizes = sliced_df.filter("_is_cut").groupBy("_group", SLICE).count()
    group_window = Window.partitionBy("_group")
    return slice_sizes.select(
        "_group",
        SLICE,
        (F.sum("count").over(group_window.orderBy(SLICE)) - F.col("count")).alias(
            "_before"
        ),
        F.sum("count").over(group_window).alias("_total"),
    )


def with_next_value(
    sliced_df: DataFrame,
    partition_cols: Sequence[str],
    order_col: str,
    value_col: str,
    wanted: Column,
) -> DataFrame:
    """Return the rows matching ``wanted``, with ``next`` set to the lead of ``value_col``.

    ``sliced_df`` must come from ``slice_groups``, and each window partition (``partition_cols``) must
    lie within one of its groups. Only a partition's first and last rows in each slice are shuffled
    across slices.
    """
    slice_window = Window.partitionBy(*partition_cols, SLICE).orderBy(order_col)
    flagged_df = sliced_df.withColumn("_wanted", wanted).withColumns(
        {
            "next": F.lead(value_col).over(slice_window),
            "_opens": F.lag(order_col).over(slice_window).isNull(),
            "_closes": F.lead(order_col).over(slice_window).isNull(),
        }
    )
    flagged_df = materialize(flagged_df.filter("_wanted OR _opens"))
    cross_slice_lead = F.lead(value_col).over(
        Window.partitionBy(*partition_cols).orderBy(order_col)
    )
    boundary_df = (
        flagged_df.filter("_opens OR _closes")
        .withColumn("next", cross_slice_lead)
        .filter("_closes")
    )
    resolved_df = (
        flagged_df.filter("NOT _closes").unionByName(boundary_df).filter("_wanted")
    )
    return resolved_df.drop(value_col, "_wanted", "_opens", "_closes", SLICE)


def top_rows(rows: DataFrame, sort_cols: Order, limit: int) -> DataFrame:
    """Return the top ``limit`` rows for any sort order, with a one-based ``list_pos``.

    Each task keeps only its local top-k, so the ranking window sees at most ``limit`` rows.
    """
    top_df = rows.orderBy(*sort_cols).limit(limit)
    return top_df.select(
        F.row_number().over(Window.orderBy(*sort_cols)).alias("list_pos"), "*"
    )


def top_rows_per_group(
    rows: DataFrame, group_cols: Sequence[str], sort_cols: Order, limit: int
) -> DataFrame:
    """Return the top ``limit`` rows of each group, with a one-based ``list_pos``.

    Spark applies small limits in each task before the shuffle, which shrinks skewed groups.
    For larger limits, rows are explicitly ranked and trimmed within each input partition first.
    """

    def keep_top_k(df: DataFrame, *partition_cols: str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*sort_cols)
        )
        return df.withColumn("list_pos", row_number).filter(F.col("list_pos") <= limit)

    if limit > int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        rows = keep_top_k(
            materialize_unless_scan(rows).withColumn("_task", F.spark_partition_id()),
            *group_cols,
            "_task",
        ).drop("_task")
    return keep_top_k(rows, *group_cols)
