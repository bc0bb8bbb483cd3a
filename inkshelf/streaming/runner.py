"""Run file-source streaming queries with a ``foreachBatch`` handler."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from inkshelf.sources.files import FileSystem
from inkshelf.sources.schemas import TableSpec
from inkshelf.sources.scratch import scratch_scope
from inkshelf.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Batch:
    """The rows of one micro-batch. A batch replayed after a restart has the same ``token``."""

    rows: DataFrame
    token: str


@dataclass(frozen=True)
class Stream:
    """A named stream with a source table spec (``reads``) and a micro-batch handler (``apply``).

    ``prepare`` creates any tables that must exist before the first batch.
    """

    name: str
    reads: TableSpec
    apply: Callable[[Warehouse, Batch], None]
    prepare: Callable[[Warehouse], None] | None = None

    def start(
        self,
        warehouse: Warehouse,
        input_path: str,
        every: str | None = None,
        files_per_batch: int = 1_000,
    ) -> StreamingQuery:
        """Start streaming files from ``input_path``, resuming from the checkpoint in the warehouse.

        If ``every`` is a trigger interval such as ``1 minute``, the query keeps polling for new
        files. Otherwise it stops after processing all available files.
        """
        spark = warehouse.spark
        if self.prepare:
            self.prepare(warehouse)
        if FileSystem(spark, input_path).is_file(input_path):
            # The file source requires a directory or a glob, so express a single file as a glob.
            directory, _, file_name = input_path.rpartition("/")
            input_path = f"{directory or '.'}/{{{file_name}}}"

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
            with scratch_scope(spark):
                self.apply(warehouse, Batch(batch_df, f"{query_id}/{batch_id}"))

        reader = spark.readStream.schema(self.reads.schema)
        return (
            reader.option("maxFilesPerTrigger", files_per_batch)
            .parquet(input_path)
            .writeStream.foreachBatch(process_batch)
            .option("checkpointLocation", warehouse.path("streams", self.name))
            .trigger(**({"processingTime": every} if every else {"availableNow": True}))
            .start()
        )

    def catch_up(
        self, warehouse: Warehouse, input_path: str, files_per_batch: int = 1_000
    ) -> None:
        self.start(
            warehouse, input_path, files_per_batch=files_per_batch
        ).awaitTermination()
