"""Spark session setup and tuning for the jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_TUNING_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The default INT96 timestamps have no min/max statistics, which prevents data skipping on time filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Write accepted and rejected rows concurrently to avoid sorting by output partition first.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    # Jobs repeat the same steps for each batch of windows, so keep the generated code cached.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. Master, memory and partition counts are left to ``spark-submit``."""
    config = {**_TUNING_CONFIG, **(overrides or {})}
    spark = SparkSession.builder.appName("inkshelf").config(map=config).getOrCreate()
    allow_duplicate_json_keys(spark)
    return spark


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Keep the last value of a duplicate JSON key; by default the whole page would fail to parse."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def get_parallelism(spark: SparkSession) -> int:
    """Return the greater of the shuffle partition count and the default parallelism."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def get_broadcast_threshold(spark: SparkSession) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes: the size up to which a table may be broadcast."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
