"""Checkpoints that track the progress of load jobs and feeds."""

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from inkshelf import clock
from inkshelf.sources.table import StoredTable


@dataclass(frozen=True)
class Checkpoint:
    """A job's high-water mark and the time it was saved."""

    position: datetime
    saved_at: datetime | None


class CheckpointStore:
    """Table-backed checkpoint store. Read failures raise instead of being treated as a first run."""

    def __init__(self, spark: SparkSession, table: StoredTable):
        self._spark = spark
        self._table = table

    def get(self, job_name: str) -> Checkpoint | None:
        job_df = self._table.read().filter(F.col("job_name") == job_name)
        micros_df = job_df.selectExpr(
            "unix_micros(last_pulled_at) AS position",
            "unix_micros(updated_at) AS saved_at",
        )
        if (row := micros_df.coalesce(1).first()) is None:
            return None
        saved_at = None if row.saved_at is None else clock.from_micros(row.saved_at)
        return Checkpoint(clock.from_micros(row.position), saved_at)

    def position(self, job_name: str) -> datetime | None:
        checkpoint = self.get(job_name)
        return checkpoint.position if checkpoint else None

    def save(self, job_name: str, position: datetime) -> Checkpoint:
        """Upsert one job's checkpoint, leaving the others unchanged."""
        checkpoint = Checkpoint(position, clock.now())
        checkpoint_df = self._spark.range(0, 1, 1, numPartitions=1).select(
            F.lit(job_name).alias("job_name"),
            F.lit(position).alias("last_pulled_at"),
            F.lit(checkpoint.saved_at).alias("updated_at"),
        )
        self._table.rewrite(
            lambda df: df.filter(F.col("job_name") != job_name)
            .union(checkpoint_df)
            .coalesce(1)
        )
        return checkpoint

    def rewind(self, job_name: str, interval: timedelta) -> datetime | None:
        """Move a checkpoint back so the job reprocesses ``interval``, and return the previous position."""
        position = self.position(job_name)
        if position is not None:
            self.save(job_name, position - interval)
        return position
