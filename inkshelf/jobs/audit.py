"""Ingestion jobs for the request and statement audit logs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkshelf.functions.text import blank_as_null
from inkshelf.operators.constraints import conform_to_schema
from inkshelf.operators.shaping import input_bytes
from inkshelf.plans import statements
from inkshelf.sources import schemas
from inkshelf.sources.log_files import list_log_files, read_log_files
from inkshelf.sources.scratch import materialize
from inkshelf.sources.table import StoredTable, WriteResult
from inkshelf.sources.warehouse import Warehouse

_PARSED_BYTES = "parsed_log_bytes"


def filter_new_rows(table: StoredTable, batch: DataFrame) -> DataFrame:
    """Deduplicate a batch and drop rows already in an append-only table keyed by a sequential id.

    Only the batch's id range is read from the table, regardless of how much history it holds.
    """
    (key,) = table.spec.key
    deduplicated = batch.dropDuplicates([key])
    if not table.folders():
        return deduplicated
    min_id, max_id = batch.agg(F.min(key), F.max(key)).first()
    return deduplicated.join(
        table.read().filter(F.col(key).between(min_id, max_id)), key, "left_anti"
    )


def to_audit_rows(events: DataFrame) -> DataFrame:
    conformed = conform_to_schema(events, schemas.REQUESTS.schema)
    return conformed.withColumn("query_string", blank_as_null(F.col("query_string")))


def append_requests(warehouse: Warehouse, events: DataFrame) -> WriteResult:
    """Append request events, skipping duplicates. A missing id or timestamp fails the whole batch."""
    table = warehouse.table(schemas.REQUESTS)
    return table.append(filter_new_rows(table, to_audit_rows(events)))


def append_log_files(warehouse: Warehouse, pattern: str) -> int:
    """Append the lines of completed log files not yet ingested, and return the number of new files.

    Files are identified by name. Those older than every new file are not opened.
    """
    spark = warehouse.spark
    table = warehouse.table(schemas.STATEMENT_LOG)
    ingested_files = materialize(
        table.read().groupBy("log_file").agg(F.max("line_id").alias("last_id"))
    )
    new_files = materialize(
        list_log_files(spark, pattern).join(ingested_files, "log_file", "left_anti")
    )
    if file_count := new_files.count():
        (last_id,) = ingested_files.agg(F.max("last_id")).first()
        table.append(read_log_files(spark, pattern, new_files, after_id=last_id or 0))
    return file_count


def parse_log(warehouse: Warehouse) -> WriteResult:
    """Materialize the database log as typed entries and quarantine lines that belong to no entry."""
    raw_log = warehouse.read(schemas.STATEMENT_LOG)
    return warehouse.table(schemas.LOG_ENTRIES).write_diverting(
        statements.parse_log_with_rejects(raw_log),
        rejected=F.isnull("logged_at"),
        quarantine=warehouse.table(schemas.REJECTED_LINES),
        replace=True,
        notes={_PARSED_BYTES: input_bytes(raw_log)},
    )


def log_entries(warehouse: Warehouse) -> DataFrame:
    """Return log entries in slices, reusing the stored ones unless the log has grown since parsing."""
    raw_log = warehouse.read(schemas.STATEMENT_LOG)
    entries_table = warehouse.table(schemas.LOG_ENTRIES)
    if entries_table.version().notes.get(_PARSED_BYTES) == input_bytes(raw_log):
        return statements.slice_entries(entries_table.read())
    return statements.parse_entries(raw_log)
