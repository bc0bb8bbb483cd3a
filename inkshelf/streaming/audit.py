"""Streaming jobs for the request and database logs, with exactly-once hourly aggregates."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inkshelf.jobs.audit import to_audit_rows, filter_new_rows
from inkshelf.operators.merging import semi_join_on_keys
from inkshelf.plans import statements, traffic
from inkshelf.sources import schemas
from inkshelf.sources.scratch import materialize
from inkshelf.sources.table import StoredTable
from inkshelf.sources.warehouse import Warehouse
from inkshelf.streaming.runner import Batch, Stream

Combiners = Mapping[str, Callable[[str], Column]]


def _accumulate(
    batch: Batch,
    ledger: StoredTable,
    totals: StoredTable,
    summarize: Callable[[DataFrame], DataFrame],
    combine: Combiners,
) -> None:
    """Aggregate rows not yet in ``ledger`` into ``totals``, then append them to ``ledger``.

    Replays are idempotent because the batch token is committed atomically with the totals. A replay
    after a failure between the two writes skips the totals, and one after both finds no new rows.
    """
    new_rows = materialize(filter_new_rows(ledger, batch.rows))
    if totals.version().notes.get("batch") != batch.token:
        totals.upsert(
            _merge_totals(totals, summarize(new_rows), combine),
            notes={"batch": batch.token},
        )
    ledger.append(new_rows)


def _merge_totals(
    totals: StoredTable, increments: DataFrame, combine: Combiners
) -> DataFrame:
    """Return updated totals for only the keys in ``increments``, pruning earlier hours from the scan."""
    if not totals.folders():
        return increments
    increments = materialize(increments)
    recent_totals = totals.read().filter(
        F.col("hour_start") >= increments.select(F.min("hour_start")).scalar()
    )
    partial_totals = increments.unionByName(
        semi_join_on_keys(recent_totals, increments, totals.spec.key)
    )
    schema = totals.spec.schema
    return partial_totals.groupBy(*totals.spec.key).agg(
        *[
            agg_func(name).cast(schema[name].dataType).alias(name)
            for name, agg_func in combine.items()
        ]
    )


def count_requests() -> Stream:
    """Build a stream that appends request events to the audit table and maintains counts per hour and path."""

    def process_batch(warehouse: Warehouse, batch: Batch) -> None:
        _accumulate(
            Batch(to_audit_rows(batch.rows), batch.token),
            ledger=warehouse.table(schemas.REQUESTS),
            totals=warehouse.table(schemas.HOURLY_REQUESTS),
            summarize=traffic.hourly_by_path,
            combine={"requests": F.sum, "errors": F.sum},
        )

    return Stream("count_requests", schemas.REQUESTS, process_batch)


def time_statements() -> Stream:
    """Build a stream that aggregates durations and counts of timed and slow statements per hour and application."""

    def process_batch(warehouse: Warehouse, batch: Batch) -> None:
        _accumulate(
            Batch(statements.timed_lines(batch.rows), batch.token),
            ledger=warehouse.table(schemas.TIMED_LINES),
            totals=warehouse.table(schemas.HOURLY_DURATIONS),
            summarize=statements.hourly_durations,
            combine={
                "durations": F.sum,
                "slow_durations": F.sum,
                "total_ms": F.sum,
                "max_ms": F.max,
            },
        )

    return Stream("time_statements", schemas.STATEMENT_LOG, process_batch)
