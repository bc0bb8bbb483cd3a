"""Weighted source mixing with exact token budgets.

Each source gets a token budget based on its weight. It is repeated for as many full epochs as fit,
and the remainder is filled with documents in hash order, truncating the last one. The hash keys are
range-partitioned so that the prefix sums of even the largest source are distributed across all tasks.

Only keys and sizes are shuffled. Documents are joined to one row per source that holds the cutoff.
"""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from inkshelf.llm.rows import pack_with_row_id, unpack_rows
from inkshelf.llm.words import first_words
from inkshelf.operators.joins import join_lookup
from inkshelf.operators.ordering import nulls_last, number_rows
from inkshelf.session import get_parallelism
from inkshelf.sources.scratch import materialize

MAX_RANGE_ROWS = 1_000_000
FAN_IN = 128
_RANGES_PER_TASK = 8
_KEY_BITS = 62


def assign_cyclic_weights(
    documents: DataFrame, weight_cycle: Sequence[float]
) -> DataFrame:
    """Assign each ``source`` a ``weight`` by cycling through ``weight_cycle`` in code point order, nulls last."""
    sources = number_rows(
        documents.select("source").distinct(), [], nulls_last("source")
    )
    weight = F.get(
        F.lit([float(weight) for weight in weight_cycle]),
        (F.col("position") % len(weight_cycle)).cast("int"),
    )
    return sources.select("source", weight.alias("weight"))


def allocate_tokens(
    documents: DataFrame,
    weights: DataFrame,
    size: Column,
    total: float | None = None,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and the allocated token count ``taken`` to each document.

    ``total`` tokens (default: the corpus size) are split by each ``source``'s ``weight`` in
    ``weights``. A target is capped at ``max_epochs`` times the source's size, and the excess is
    redistributed. Within a source, ``taken`` sums to the rounded target.

    Ordering depends on ``doc_id``, size and ``seed``. Ties on source, id and size are broken by a
    hash of the input row position, so at most one row per source is truncated. A null source is
    treated like any other, a source without a weight gets no tokens, and a null size counts as 0.
    """
    size = F.coalesce(size, F.lit(0)).cast("bigint")
    rows = pack_with_row_id(
        documents, origin=F.struct("source"), size=size
    ).withColumns(
        {
            "place": F.struct(_key(seed, "row.doc_id", "size"), "size"),
            "turn": F.struct(_key(seed, "row_id.number"), "row_id"),
        }
    )
    by_sort_key = rows.groupBy("origin", "place")
    keys = materialize(
        by_sort_key.agg(F.sum("size").alias("tokens"), F.count("*").alias("copies"))
    )

    budgets = _compute_source_budgets(keys, weights, total, max_epochs)
    cutoffs = _resolve_cutoff_ties(materialize(_cuts(keys, budgets)), rows.drop("row"))
    with_cutoffs = join_lookup(
        rows, budgets.join(cutoffs, "origin", "left"), ["origin"], "inner"
    )

    is_before_cutoff = F.expr("place < cut OR place = cut AND turn < last_turn")
    is_at_cutoff = F.expr("place = cut AND (last_turn IS NULL OR turn = last_turn)")
    partial_epoch_tokens = (
        F.when(is_before_cutoff, F.col("size"))
        .when(is_at_cutoff, F.col("taken_at_cut"))
        .otherwise(0)
    )
    allocated_tokens = F.col("epochs") * F.col("size") + partial_epoch_tokens
    return unpack_rows(
        with_cutoffs.withColumn("taken", allocated_tokens),
        "size",
        "source_size",
        "target",
        "taken",
    )


def build_word_mix(allocations: DataFrame) -> DataFrame:
    """Expand word-count allocations into one row per document and zero-based ``epoch``.

    The ``text`` of the document at a source's cutoff is truncated. Documents with no allocation are dropped.
    """
    epochs = F.expr("sequence(0, int((taken - 1) div size))")
    exploded = allocations.filter("taken > 0").withColumn("epoch", F.explode(epochs))
    remaining_words = F.expr("taken - epoch * size")
    truncated_text = F.when(
        remaining_words < F.col("size"), first_words(F.col("text"), remaining_words)
    )
    return exploded.withColumn("text", truncated_text.otherwise(F.col("text")))


def _key(seed: int, *columns: str) -> Column:
    return F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), *columns), 64 - _KEY_BITS
    ).alias("key")


def _compute_source_budgets(
    keys: DataFrame, weights: DataFrame, total: float | None, max_epochs: int
) -> DataFrame:
    """Compute each source's token ``target``, split into full ``epochs`` and a remainder, ``rest``."""
    weights_by_source = weights.filter("weight > 0").groupBy(
        F.struct("source").alias("origin")
    )
    sizes = keys.groupBy("origin").agg(
        F.sum("tokens").alias("source_size"), F.count("*").alias("keys")
    )
    sources = sizes.join(
        weights_by_source.agg(F.max("weight").cast("double").alias("weight")),
        "origin",
        "left",
    )
    sources = materialize(
        sources.withColumn("ceiling", F.col("source_size") * max_epochs)
    )
    if total is None:
        total = sources.agg(F.sum("source_size")).first()[0] or 0

    uncapped_target = F.coalesce("weight", F.lit(0.0)) * _solve_tokens_per_weight(
        sources.filter("weight > 0"), total
    )
    budget_sql = "bigint(round(target))"
    epoch_size_sql = "greatest(source_size, 1)"
    return sources.withColumn("target", F.least(uncapped_target, "ceiling")).selectExpr(
        "origin",
        "keys",
        "source_size",
        "target",
        f"{budget_sql} div {epoch_size_sql} AS epochs",
        f"{budget_sql} % {epoch_size_sql} AS rest",
    )


def _solve_tokens_per_weight(sources: DataFrame, total: float) -> float:
    """Solve for tokens per unit weight by water-filling: uncapped sources absorb the excess of capped ones."""
    rate = 0.0
    while True:
        is_capped = F.col("weight") * rate >= F.col("ceiling")
        capped_tokens, uncapped_weight = sources.agg(
            F.sum(F.when(is_capped, F.col("ceiling"))),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        next_rate = (
            (total - (capped_tokens or 0)) / uncapped_weight
            if uncapped_weight
            else rate
        )
        if next_rate <= rate:
            return rate
        rate = next_rate


def _cuts(keys: DataFrame, budgets: DataFrame) -> DataFrame:
    """Find each source's cutoff key (``cut``), its row count (``copies``) and the remaining budget (``rest``)."""
    prefix_sums = _add_prefix_sums(*_assign_ranges(keys, budgets), "place")
    cutoffs = prefix_sums.filter("before <= rest AND rest < before + tokens")
    return cutoffs.selectExpr(
        "origin", "place AS cut", "copies", "rest - before AS rest"
    )


def _resolve_cutoff_ties(cutoffs: DataFrame, rows: DataFrame) -> DataFrame:
    """Find the cutoff row (``last_turn``) among rows tied on the cutoff key, which may be most of a source."""
    tied_cutoffs = cutoffs.filter("copies > 1").withColumnRenamed("copies", "keys")
    tied_rows = join_lookup(rows, tied_cutoffs, ["origin"], "inner").filter(
        "place = cut"
    )
    tiebreak_keys = tied_rows.selectExpr(
        "origin", "turn AS place", "size AS tokens", "1 AS copies"
    )
    # Usually there are no ties, so this scan of the documents can be skipped.
    tiebreak_keys = (
        tiebreak_keys.limit(0) if tied_cutoffs.isEmpty() else materialize(tiebreak_keys)
    )
    tiebreak_cutoffs = _cuts(tiebreak_keys, tied_cutoffs).selectExpr(
        "origin", "cut AS last_turn", "rest AS last_rest"
    )
    joined = cutoffs.join(tiebreak_cutoffs, "origin", "left")
    return joined.selectExpr(
        "origin", "cut", "last_turn", "coalesce(last_rest, rest) AS taken_at_cut"
    )


def _assign_ranges(keys: DataFrame, budgets: DataFrame) -> tuple[DataFrame, int]:
    """Add each key's per-source ``range`` and its source's ``rest``. Also return an upper bound on the range count."""
    key_count = keys.count()
    rows_per_range = max(
        1,
        min(
            key_count // (_RANGES_PER_TASK * get_parallelism(keys.sparkSession)),
            MAX_RANGE_ROWS,
        ),
    )
    spans = budgets.selectExpr(
        "origin",
        "rest",
        f"{1 << _KEY_BITS} div ceil(keys / {rows_per_range}) + 1 AS span",
    )
    with_ranges = join_lookup(keys, spans, ["origin"], "inner").withColumn(
        "range", F.expr("place.key div span")
    )
    return with_ranges, ceil(key_count / rows_per_range)


def _add_prefix_sums(rows: DataFrame, num_ranges: int, order_col: str) -> DataFrame:
    """Add ``before``, the exclusive prefix sum of tokens per source, ordered by ``range`` and ``order_col``.

    Range offsets are computed recursively from the range totals, so each window covers at most
    one range of rows or a fixed number of totals.
    """
    local_offset = F.sum("tokens").over(
        Window.partitionBy("origin", "range").orderBy(order_col)
    ) - F.col("tokens")
    if num_ranges <= 1:
        return rows.withColumn("before", local_offset)
    totals = rows.groupBy("origin", F.col("range").alias("part")).agg(
        F.sum("tokens").alias("tokens")
    )
    prefix_sums = _add_prefix_sums(
        totals.withColumn("range", F.expr(f"part div {FAN_IN}")),
        ceil(num_ranges / FAN_IN),
        "part",
    )
    range_offsets = prefix_sums.selectExpr("origin", "part AS range", "before AS start")
    return rows.join(range_offsets, ["origin", "range"]).withColumn(
        "before", F.col("start") + local_offset
    )
