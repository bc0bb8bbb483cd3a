"""Intermediate results, materialized on shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from inkshelf.errors import InkshelfError
from inkshelf.sources.files import FileSystem

_SCAN_PLAN_NODES = {
    "LogicalRelation",
    "LocalRelation",
    "Range",
    "Project",
    "Filter",
    "SubqueryAlias",
    "Union",
}

_scratch_dirs_by_app: dict[str, str] = {}
_scope_dir: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not sc.master.startswith("local"):
        raise InkshelfError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="inkshelf-"))
    return sc.getCheckpointDir()


def _get_application_dir(spark: SparkSession) -> str:
    app_id = spark.sparkContext.applicationId
    if app_id not in _scratch_dirs_by_app:
        checkpoint_dir = _get_checkpoint_dir(spark)
        _scratch_dirs_by_app[app_id] = FileSystem(
            spark, checkpoint_dir
        ).folder_until_exit(checkpoint_dir)
    return _scratch_dirs_by_app[app_id]


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """An unused path in this application's own folder under ``spark.checkpoint.dir``."""
    return f"{_scope_dir.get() or _get_application_dir(spark)}/{prefix}-{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch data on exit, so that it does not accumulate in streaming jobs."""
    app_dir = _get_application_dir(spark)
    with FileSystem(spark, app_dir).temporary_folder(app_dir) as temp_dir:
        token = _scope_dir.set(temp_dir)
        try:
            yield
        finally:
            _scope_dir.reset(token)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to scratch storage and read it back, to avoid recomputing a reused result.

    Parquet works better here than caching or a row-based checkpoint: most downstream reads benefit
    from column pruning, and Spark gets accurate size statistics for choosing a join strategy.
    """
    return _read_materialized(df, scratch_path(df.sparkSession, "rows"))


def materialize_and_clean_up(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and delete its intermediate scratch data."""
    path = scratch_path(spark, "rows")
    with scratch_scope(spark):
        return _read_materialized(compute(), path)


def materialize_partitions(df: DataFrame, column: str) -> dict[int, DataFrame]:
    """Materialize ``df`` partitioned by a low-cardinality integer ``column``, returning a DataFrame per value."""
    spark = df.sparkSession
    path = scratch_path(spark, "parts")
    df.hint("rebalance", column).write.partitionBy(column).parquet(path)
    reader = spark.read.schema(df.drop(column).schema)
    partition_dirs = FileSystem(spark, path).children(path, f"{column}=")
    return {
        int(directory.rpartition("=")[2]): reader.parquet(directory)
        for directory in partition_dirs
    }


def _read_materialized(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def is_plain_scan(df: DataFrame) -> bool:
    """Return whether the plan of ``df`` has only deterministic scans, projections, filters and unions."""

    def has_only_scan_nodes(node) -> bool:
        children = node.children()
        return node.nodeName() in _SCAN_PLAN_NODES and all(
            has_only_scan_nodes(children.apply(i)) for i in range(children.size())
        )

    plan = df._jdf.queryExecution().analyzed()
    return has_only_scan_nodes(plan) and plan.deterministic()


def materialize_unless_scan(df: DataFrame) -> DataFrame:
    """Materialize ``df`` unless it is a plain scan, which is already cheap to re-evaluate."""
    return df if is_plain_scan(df) else materialize(df)
