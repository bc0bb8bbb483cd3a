"""Helpers for simulating cluster conditions in tests: large inputs and job crashes."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

import pytest
from pyspark.sql import SparkSession

from inkshelf.operators import ordering
from inkshelf.sources.files import FileSystem


class SimulatedCrash(Exception):
    pass


@contextmanager
def setting(name: str, value: str) -> Iterator[None]:
    conf = SparkSession.active().conf
    original_value = conf.get(name)
    conf.set(name, value)
    try:
        yield
    finally:
        conf.set(name, original_value)


@contextmanager
def large_data_paths() -> Iterator[None]:
    """Force small inputs through the large-data code paths: sliced groups and salted joins."""
    with pytest.MonkeyPatch.context() as patch, setting(
        "spark.sql.autoBroadcastJoinThreshold", "-1"
    ):
        patch.setattr(ordering, "MIN_SLICE_ROWS", 1)
        patch.setattr(ordering, "PROBES_PER_SLICE", 3)
        yield


@contextmanager
def killed_at(is_fatal: Callable[[str], bool]) -> Iterator[None]:
    """Raise ``SimulatedCrash`` just before the first commit whose version file path satisfies ``is_fatal``."""
    original_create_text = FileSystem.create_text

    def create_text_or_crash(fs: FileSystem, path: str, text: str) -> bool:
        if is_fatal(path):
            raise SimulatedCrash(path)
        return original_create_text(fs, path, text)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(FileSystem, "create_text", create_text_or_crash)
        yield


def run_with_commit_crashes(job: Callable[[], object]) -> int:
    """Retry a job until it completes, crashing it once before each table's commit. Return the crash count."""
    seen_steps = set()

    def is_first_attempt(path: str) -> bool:
        table = path.rpartition("/versions/")[0]
        commit_attempts.append(table)
        step = (table, commit_attempts[-2] if len(commit_attempts) > 1 else None)
        is_first = step not in seen_steps
        seen_steps.add(step)
        return is_first

    for crash_count in count():
        commit_attempts = []
        try:
            with killed_at(is_first_attempt):
                job()
        except SimulatedCrash:
            continue
        return crash_count
