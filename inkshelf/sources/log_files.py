"""Readers for database server log files."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from inkshelf.clock import from_micros
from inkshelf.operators.joins import join_lookup
from inkshelf.sources.scratch import materialize


def list_log_files(spark: SparkSession, pattern: str) -> DataFrame:
    """Return the ``log_file`` name and ``modified_at`` time of matching files without opening them."""
    files = spark.read.format("binaryFile").load(pattern)
    file_metadata = files.selectExpr(
        "_metadata.file_name AS log_file", "modificationTime"
    )
    return file_metadata.groupBy("log_file").agg(
        F.min("modificationTime").alias("modified_at")
    )


def read_log_files(
    spark: SparkSession, pattern: str, selected_files: DataFrame, after_id: int = 0
) -> DataFrame:
    """Read the lines of ``selected_files``, assigning ids above ``after_id`` that increase within each file.

    Large files are read as parallel splits. Lines are numbered within each split, so only the
    per-split line counts need a globally ordered running sum.
    """
    (min_modified_micros,) = selected_files.agg(
        F.unix_micros(F.min("modified_at"))
    ).first()
    recent_lines = spark.read.text(pattern).filter(
        F.col("_metadata.file_modification_time") >= from_micros(min_modified_micros)
    )
    numbered_lines = recent_lines.selectExpr(
        "_metadata.file_name AS log_file",
        "_metadata.file_path AS file_path",
        "_metadata.file_block_start AS split_start",
        "monotonically_increasing_id() AS read_as",
        "value AS line",
    )
    lines = materialize(
        join_lookup(
            numbered_lines, selected_files.select("log_file"), ["log_file"], "inner"
        )
    )
    split_key = ["file_path", "split_start"]
    split_stats = lines.groupBy(*split_key).agg(
        F.count("*").alias("lines"), F.max("read_as").alias("last")
    )
    last_id = F.sum("lines").over(Window.orderBy(*split_key)) + after_id
    id_offsets = split_stats.select(
        *split_key, (last_id - F.col("last")).alias("shift")
    )
    return join_lookup(lines, id_offsets, split_key, "inner").selectExpr(
        "read_as + shift AS line_id", "log_file", "line"
    )
