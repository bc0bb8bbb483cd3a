"""Detect benchmark contamination in documents using MinHash containment.

An item's sketch consists of its shingles with the lowest hashes. These are a uniform sample of the
item, so the fraction found in a document estimates containment regardless of document length
(Broder, 1997). As in LSH Ensemble (Zhu, Nargesian, Pu and Miller, VLDB 2016), the indexed sets are
partitioned by size, and each partition's sketch length is tuned for its upper bound. Documents with
enough hits are then verified by exact string comparison with the items' shingles.

The corpus is prefiltered with a Bloom filter of the sketches, so only the hits are shuffled.
"""

from fractions import Fraction
from math import ceil, log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inkshelf.llm.bloom import BlockedBloomFilter
from inkshelf.llm.rows import join_decisions, pack_with_row_id, unpack_rows
from inkshelf.operators.joins import join_lookup
from inkshelf.operators.shaping import evaluate_once
from inkshelf.sources.scratch import materialize, materialize_and_clean_up

_WORD_PATTERN = r"[a-z0-9\p{L}\p{M}\p{N}]+"
# Sketch hashes beyond the number a match may be missing, so one common phrase does not make a candidate.
_EXTRA_HASHES = 3
# Probability of missing an item whose sketch length is capped and whose containment is at the threshold.
_FALSE_NEGATIVE_RATE = 1e-12


def mark_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    threshold: float = 0.8,
    shingle_size: int = 5,
) -> DataFrame:
    """Add a ``contaminated`` flag and the matching ``benchmark`` ``items`` to each document.

    A document contains an item if its ``text`` includes at least ``threshold`` of the distinct
    shingles of the item's ``text``. Words are case-insensitive runs of letters and digits. ``items``
    lists each matching ``item_id`` with its exact ``containment``, sorted by ID.

    A document or item whose text is null or has fewer than ``shingle_size`` words never matches;
    such an item is too short to distinguish from ordinary prose. Each document row is evaluated
    independently, regardless of its ID. Items are deduplicated by text, keeping the smallest ID.
    """
    rows = pack_with_row_id(documents)
    marked = join_decisions(
        rows, _find_contained_items(rows, benchmark, threshold, shingle_size)
    )
    output_columns = {
        "contaminated": F.isnotnull("items"),
        "items": F.coalesce("items", F.array()),
    }
    return unpack_rows(marked.withColumns(output_columns), *output_columns)


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    threshold: float = 0.8,
    shingle_size: int = 5,
) -> DataFrame:
    """Drop the documents that ``mark_contaminated`` would flag, preserving the input schema."""
    rows = pack_with_row_id(documents)
    marked = join_decisions(
        rows, _find_contained_items(rows, benchmark, threshold, shingle_size)
    )
    return unpack_rows(marked.filter("items IS NULL"))


def _find_contained_items(
    rows: DataFrame, benchmark: DataFrame, threshold: float, shingle_size: int
) -> DataFrame:
    if not 0 < threshold <= 1 or shingle_size < 1:
        raise ValueError(
            "the threshold must be above 0 and at most 1, and a shingle at least one word"
        )
    min_containment = Fraction(threshold).limit_denominator(10_000)

    def find_matches() -> DataFrame:
        items = _build_item_sketches(benchmark, min_containment, shingle_size)
        return _verify_candidates(
            rows, items, _find_candidates(rows, items, shingle_size), shingle_size
        )

    return materialize_and_clean_up(rows.sparkSession, find_matches)


def _explode_shingles(
    rows: DataFrame, shingle_size: int, *extra_columns: str
) -> tuple[DataFrame, list[str]]:
    """Return one row per shingle position in each text, and the names of the shingle's word columns."""
    tokenized = evaluate_once(
        rows,
        "words",
        F.regexp_extract_all(F.lower("row.text"), F.lit(_WORD_PATTERN), 0),
    )
    word_columns = [f"word{offset}" for offset in range(shingle_size)]
    shingle_count = F.size("words") - shingle_size + 1
    shifted = [
        F.slice("words", start, shingle_count).alias(name)
        for start, name in enumerate(word_columns, 1)
    ]
    return (
        tokenized.filter(shingle_count > 0).select(
            "row_id", *extra_columns, F.inline(F.arrays_zip(*shifted))
        ),
        word_columns,
    )


def _build_item_sketches(
    benchmark: DataFrame, min_containment: Fraction, shingle_size: int
) -> DataFrame:
    """Return each item's ``shingles`` and ``sketch``, with their thresholds ``needed`` and ``hits_needed``."""

    def required_matches(shingle_count: Column) -> Column:
        return F.ceil(
            shingle_count.cast("bigint")
            * min_containment.numerator
            / min_containment.denominator
        )

    deduplicated = benchmark.groupBy("text").agg(F.min("item_id").alias("item_id"))
    shingles, word_columns = _explode_shingles(
        pack_with_row_id(deduplicated), shingle_size, "row.item_id"
    )
    items = shingles.groupBy(F.col("row_id").alias("item"), "item_id").agg(
        F.collect_set(F.concat_ws(" ", *word_columns)).alias("shingles"),
        F.sort_array(F.collect_set(F.xxhash64(*word_columns))).alias("hashes"),
    )
    shingle_count = F.size("shingles")
    partition_bound = F.pow(2, F.ceil(F.log2(shingle_count))).cast("bigint")
    # By Hoeffding's bound, a sketch this long gets at least half its expected hits with high probability.
    max_sketch_length = ceil(-2 * log(_FALSE_NEGATIVE_RATE) / min_containment**2)
    sketch_length = F.least(
        partition_bound - required_matches(partition_bound) + _EXTRA_HASHES,
        F.lit(max_sketch_length),
        F.size("hashes"),
    )
    guaranteed_hits = sketch_length - (shingle_count - required_matches(shingle_count))
    likely_hits = F.when(
        sketch_length == max_sketch_length,
        ceil(max_sketch_length * min_containment / 2),
    )
    return materialize(
        items.select(
            "item",
            "item_id",
            "shingles",
            required_matches(shingle_count).alias("needed"),
            F.slice("hashes", 1, sketch_length.cast("int")).alias("sketch"),
            F.greatest(guaranteed_hits, likely_hits).alias("hits_needed"),
        )
    )


def _find_candidates(rows: DataFrame, items: DataFrame, shingle_size: int) -> DataFrame:
    """Return each ``row_id`` that has enough sketch hits, with its candidate ``items``.

    Identical hit sets, such as those of documents sharing a passage, are deduplicated before the
    join with the items.
    """
    inverted_index = items.select(
        "item", "hits_needed", F.explode("sketch").alias("hash")
    )
    shingles, word_columns = _explode_shingles(rows, shingle_size)
    prefiltered = BlockedBloomFilter(inverted_index, "hash").possible(
        shingles.select("row_id", F.xxhash64(*word_columns).alias("hash"))
    )
    hits = join_lookup(
        prefiltered, inverted_index.select("hash").distinct(), ["hash"], "inner"
    )
    hits_by_row = materialize(
        hits.groupBy("row_id").agg(F.sort_array(F.collect_set("hash")).alias("hits"))
    )
    hits_by_row = hits_by_row.withColumn(
        "pattern", F.unhex(F.sha2(F.col("hits").cast("string"), 256))
    )

    patterns = (
        hits_by_row.select("pattern", "hits")
        .distinct()
        .select("pattern", F.explode("hits").alias("hash"))
    )
    hit_counts = (
        patterns.join(inverted_index, "hash")
        .groupBy("pattern", "item", "hits_needed")
        .count()
    )
    candidates = (
        hit_counts.filter("count >= hits_needed")
        .groupBy("pattern")
        .agg(F.collect_list("item").alias("items"))
    )
    return materialize(
        join_lookup(hits_by_row.drop("hits"), candidates, ["pattern"], "inner").drop(
            "pattern"
        )
    )


def _verify_candidates(
    rows: DataFrame, items: DataFrame, candidates: DataFrame, shingle_size: int
) -> DataFrame:
    """Return, per ``row_id``, the candidate ``items`` whose exact containment meets the threshold."""
    item_lookup = items.select(
        "item", "item_id", "needed", F.size("shingles").alias("size"), "shingles"
    )
    shingles, word_columns = _explode_shingles(
        join_decisions(rows, candidates.select("row_id"), "inner"), shingle_size
    )
    shingle_filter = BlockedBloomFilter(
        items.select(F.explode("shingles").alias("shingle")), "shingle"
    )
    document_shingles = shingle_filter.possible(
        shingles.select("row_id", F.concat_ws(" ", *word_columns).alias("shingle"))
    )

    pairs = join_lookup(
        candidates.select("row_id", F.explode("items").alias("item")),
        item_lookup,
        ["item"],
        "inner",
    )
    item_shingles = pairs.withColumn("shingle", F.explode("shingles")).drop("shingles")
    matches = item_shingles.join(document_shingles.distinct(), ["row_id", "shingle"])
    verified = (
        matches.groupBy("row_id", "item", "item_id", "needed", "size")
        .count()
        .filter("count >= needed")
    )
    item_struct = F.struct(
        "item_id", (F.col("count") / F.col("size")).alias("containment")
    )
    return verified.groupBy("row_id").agg(
        F.sort_array(F.collect_list(item_struct)).alias("items")
    )
