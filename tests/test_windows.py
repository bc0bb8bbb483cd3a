"""Tests for the time window grid, and for the single-pass plan against a recursive bisection reference."""

from datetime import timedelta
from random import Random

import pytest
from pyspark.sql import functions as F

from inkshelf.clock import MICROSECOND
from inkshelf.operators.windows import BisectionGrid, WindowGrid
from tests.builders import day, make_df, collect_rows

WEEK, HOUR = timedelta(days=7), timedelta(hours=1)

# Window widths are not divisible by any power of two, which forces midpoint rounding.
UNEVEN_GRID = WindowGrid(
    day(1, 1) + MICROSECOND, day(1, 9, 5), timedelta(days=3, microseconds=7)
)


def uneven_times() -> list:
    rng = Random(0)
    random_times = [
        day(1, 1) + timedelta(seconds=rng.randrange(-9_000, 800_000))
        for _ in range(300)
    ]
    mid = UNEVEN_GRID.start + UNEVEN_GRID.width // 2
    return [
        *random_times,
        *[mid] * 30,
        mid - MICROSECOND,
        UNEVEN_GRID.start,
        UNEVEN_GRID.end,
        None,
        None,
    ]


def bisect_window(start, end, timestamps, cap, depth=0) -> list[tuple]:
    count = sum(start <= (ts or UNEVEN_GRID.start) < end for ts in timestamps)
    if count < cap or end - start <= HOUR:
        return [(cap, start, end, depth, count, count >= cap)]
    mid = start + (end - start) // 2
    return bisect_window(start, mid, timestamps, cap, depth + 1) + bisect_window(
        mid, end, timestamps, cap, depth + 1
    )


def recursive_plan(timestamps, cap) -> list[tuple]:
    root_windows = [
        (UNEVEN_GRID.boundary(n), UNEVEN_GRID.boundary(n + 1))
        for n in range(UNEVEN_GRID.count)
    ]
    return [
        window
        for start, end in root_windows
        for window in bisect_window(start, end, timestamps, cap)
    ]


@pytest.mark.parametrize(
    "end, bounds",
    [
        (day(1, 15), [(day(1, 1), day(1, 8)), (day(1, 8), day(1, 15))]),
        (day(1, 10), [(day(1, 1), day(1, 8)), (day(1, 8), day(1, 10))]),
        (day(1, 3), [(day(1, 1), day(1, 3))]),
        (day(1, 1), []),
        (day(1, 1) - 2 * WEEK, []),
    ],
)
def test_windows_cover_range_and_last_window_is_clipped(spark, end, bounds):
    windows_df = WindowGrid(day(1, 1), end, WEEK).windows(spark)
    assert collect_rows(windows_df, "window_start", "window_end") == bounds


def test_windows_are_half_open_and_null_timestamps_go_to_first_window(spark):
    timestamps = [
        None,
        day(1, 1) - MICROSECOND,
        day(1, 8) - MICROSECOND,
        day(1, 15),
        day(1, 22),
    ]
    df = make_df(spark, "time timestamp", [(ts,) for ts in timestamps])
    counts_df = WindowGrid(day(1, 1), day(1, 22), WEEK).tally(
        df, "time", rows_in=F.count("*")
    )
    assert collect_rows(counts_df, "window_number", "rows_in") == [
        (1, 2),
        (2, 0),
        (3, 1),
    ]


def test_plan_matches_recursive_bisection(spark):
    timestamps = uneven_times()
    df = make_df(spark, "time timestamp", [(ts,) for ts in timestamps])
    expected = [
        window for cap in (2, 30, 1000) for window in recursive_plan(timestamps, cap)
    ]
    assert (
        collect_rows(BisectionGrid(UNEVEN_GRID, HOUR).plan(df, "time", [2, 30, 1000]))
        == expected
    )


def test_each_row_is_assigned_to_its_planned_window(spark):
    timestamps = uneven_times()
    df = make_df(spark, "id int, time timestamp", list(enumerate(timestamps)))
    expected = [
        (row_id, start, end)
        for _, start, end, *_ in recursive_plan(timestamps, 20)
        for row_id, ts in enumerate(timestamps)
        if start <= (ts or UNEVEN_GRID.start) < end
    ]
    assigned_df = BisectionGrid(UNEVEN_GRID, HOUR).assign(df, "time", 20)
    assert collect_rows(assigned_df, "id", "window_start", "window_end") == sorted(
        expected
    )
