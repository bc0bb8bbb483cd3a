"""Half-open time windows: a fixed-width grid and an adaptive plan that bisects oversized windows.

Rows are assigned to windows with timestamp arithmetic, which avoids a range join.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inkshelf.clock import MICROSECOND, to_micros
from inkshelf.functions.numbers import integer_divide
from inkshelf.operators.joins import join_lookup
from inkshelf.sources.scratch import materialize


@dataclass(frozen=True)
class WindowGrid:
    """Fixed-width windows from ``start``, numbered from 1, with the last one clipped to ``end``."""

    start: datetime
    end: datetime
    width: timedelta

    def __post_init__(self):
        if self.width <= timedelta(0):
            raise ValueError("windows need a positive width")

    @property
    def count(self) -> int:
        return max(0, -((self.start - self.end) // self.width))

    def boundary(self, num_windows: int) -> datetime:
        """Return the end time of the first ``num_windows`` windows."""
        return min(self.start + num_windows * self.width, self.end)

    def number_of(self, timestamp: Column) -> Column:
        """Return a timestamp's window number: 1 for a null timestamp, null outside the grid."""
        elapsed = F.coalesce(F.unix_micros(timestamp) - to_micros(self.start), F.lit(0))
        in_range = (elapsed >= 0) & (elapsed < (self.end - self.start) // MICROSECOND)
        return F.when(
            in_range, integer_divide(elapsed, self.width // MICROSECOND) + 1
        ).cast("int")

    def start_of(self, window_number: Column) -> Column:
        elapsed = (window_number.cast("bigint") - 1) * (self.width // MICROSECOND)
        return F.timestamp_micros(elapsed + to_micros(self.start))

    def end_of(self, window_number: Column) -> Column:
        return F.least(self.start_of(window_number + 1), F.lit(self.end))

    def windows(self, spark: SparkSession) -> DataFrame:
        window_number = F.col("id").cast("int")
        return spark.range(1, self.count + 1).select(
            window_number.alias("window_number"),
            self.start_of(window_number).alias("window_start"),
            self.end_of(window_number).alias("window_end"),
        )

    def tally(self, df: DataFrame, time_col: str, **count_exprs: Column) -> DataFrame:
        """Aggregate the given counts per window, filling empty windows with 0."""
        counts_df = df.groupBy(
            self.number_of(F.col(time_col)).alias("window_number")
        ).agg(*[expr.alias(name) for name, expr in count_exprs.items()])
        all_windows_df = self.windows(df.sparkSession).join(
            counts_df, "window_number", "left"
        )
        return all_windows_df.fillna(0, list(count_exprs))


@dataclass(frozen=True)
class BisectionGrid:
    """Windows produced by bisecting those of ``grid`` while they are wider than ``min_width``."""

    grid: WindowGrid
    min_width: timedelta

    def __post_init__(self):
        if self.min_width <= timedelta(0):
            raise ValueError("halving needs a positive minimum width")

    def plan(self, df: DataFrame, time_col: str, caps: Sequence[int]) -> DataFrame:
        """For each cap, bisect every window with at least ``cap`` rows and return the leaf windows.

        Windows that still reach the cap at the minimum width are flagged ``too_large``. No
        iteration is needed: rows are counted once at the finest level, and the counts are rolled up
        to all coarser levels. A window is a leaf if its parent splits and it does not.
        """
        finest_df = self._descend(self._timed(df, time_col))
        finest_df = finest_df.groupBy(
            F.col(f"_start{self._depth}").alias("_at")
        ).count()
        partial_counts_df = self._descend(finest_df).select(
            F.inline(F.expr(self._shares))
        )
        zero_counts_df = self.grid.windows(df.sparkSession).selectExpr(
            "0", "unix_micros(window_start)", "unix_micros(window_end)", "0L", "NULL"
        )
        windows_df = (
            partial_counts_df.union(zero_counts_df)
            .filter("depth IS NOT NULL")
            .groupBy("depth", "low", "high")
            .agg(
                F.sum("records").alias("records"), F.sum("in_parent").alias("in_parent")
            )
            .withColumn("cap", F.explode(F.lit(sorted(set(caps)))))
        )
        is_too_large = F.col("records") >= F.col("cap")
        is_reachable = (F.col("depth") == 0) | (F.col("in_parent") >= F.col("cap"))
        should_split = is_too_large & (F.col("high") - F.col("low") > self._min_micros)
        return windows_df.filter(is_reachable & ~should_split).select(
            "cap",
            F.timestamp_micros("low").alias("window_start"),
            F.timestamp_micros("high").alias("window_end"),
            "depth",
            "records",
            is_too_large.alias("too_large"),
        )

    def assign(self, df: DataFrame, time_col: str, cap: int) -> DataFrame:
        """Return the rows within the grid, with their window bounds from the plan for ``cap``."""
        df = materialize(df)
        candidates_sql = ", ".join(
            f"struct({depth} AS depth, timestamp_micros(_start{depth}) AS window_start)"
            for depth in range(self._depth + 1)
        )
        candidates_df = self._descend(self._timed(df, time_col)).select(
            *df.columns, F.inline(F.expr(f"array({candidates_sql})"))
        )
        leaves_df = self.plan(df, time_col, [cap]).select(
            "depth", "window_start", "window_end"
        )
        return join_lookup(
            candidates_df, leaves_df, ["depth", "window_start"], "inner"
        ).drop("depth")

    @property
    def _min_micros(self) -> int:
        return self.min_width // MICROSECOND

    @property
    def _depth(self) -> int:
        width_ratio = -(-self.grid.width // self.min_width)
        return (width_ratio - 1).bit_length()

    def _timed(self, df: DataFrame, time_col: str) -> DataFrame:
        start = to_micros(self.grid.start)
        end = to_micros(self.grid.end)
        timestamped_df = df.withColumn(
            "_at", F.coalesce(F.unix_micros(time_col), F.lit(start))
        )
        return timestamped_df.filter(F.col("_at").between(start, end - 1))

    def _level(self, depth: int) -> tuple[str, str, str, str]:
        """Return SQL for the start, midpoint, end and can-split check of the window at ``depth``."""
        start, end = f"_start{depth}", f"_end{depth}"
        midpoint = f"({start} + ({end} - {start}) div 2)"
        return start, midpoint, end, f"{end} - {start} > {self._min_micros}"

    def _descend(self, df: DataFrame) -> DataFrame:
        """Add the bounds, in microseconds, of the window containing ``_at`` at every depth."""
        window_number = self.grid.number_of(F.timestamp_micros("_at"))
        df = df.withColumn("_number", window_number).withColumns(
            {
                "_start0": F.unix_micros(self.grid.start_of(F.col("_number"))),
                "_end0": F.unix_micros(self.grid.end_of(F.col("_number"))),
            }
        )
        for depth in range(self._depth):
            start, midpoint, end, can_split = self._level(depth)
            df = df.selectExpr(
                "*",
                f"if({can_split} AND _at >= {midpoint}, {midpoint}, {start}) AS _start{depth + 1}",
                f"if({can_split} AND _at < {midpoint}, {midpoint}, {end}) AS _end{depth + 1}",
            )
        return df

    @property
    def _shares(self) -> str:
        """SQL for a finest-level window's partial counts for its root and both halves of each ancestor."""
        partial_counts = [
            "struct(0 AS depth, _start0 AS low, _end0 AS high, count AS records,"
            " CAST(NULL AS bigint) AS in_parent)"
        ]
        for depth in range(self._depth):
            start, midpoint, end, can_split = self._level(depth)
            partial_counts += [
                f"if({can_split}, struct({depth + 1} AS depth, {low} AS low, {high} AS high,"
                f" if(_at >= {low} AND _at < {high}, count, 0L) AS records, count AS in_parent),"
                " NULL)"
                for low, high in ((start, midpoint), (midpoint, end))
            ]
        return f"array({', '.join(partial_counts)})"
