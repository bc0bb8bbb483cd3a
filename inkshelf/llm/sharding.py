"""Split a DataFrame into size-balanced shards using sample-based range partitioning.

Keys are sampled with probability proportional to row size, and the sample's quantiles split the
key space into many more ranges than shards. Exact range sizes are then computed, and oversized
ranges are resampled and split again. Each shard consists of consecutive ranges, so its rows are
numbered and written by many tasks in parallel.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from inkshelf.llm.rows import pack_with_row_id, unpack_rows
from inkshelf.session import get_parallelism
from inkshelf.sources.scratch import materialize

RANGES_PER_SHARD = 64
SAMPLES_PER_RANGE = 16
# Cap on ranges added only to keep tasks small. With the shard count, it limits the sample size and boundary count.
MAX_TASK_RANGES = 1 << 16
_RANGES_PER_TASK = 4
_MAX_ROUNDS = 8


def assign_shards(
    df: DataFrame, num_shards: int, key: Column, size: Column, seed: int = 0
) -> DataFrame:
    """Add a zero-based ``shard`` and a contiguous, zero-based position within it, ``slot``.

    Rows are ordered by ``key`` (nulls first), then by ``doc_id``. A shard's total ``size`` deviates
    from the mean by at most 1/32 of the mean plus the size of the largest row. Rows with equal keys
    share a shard unless their range is oversized, in which case even duplicate rows can be split.
    Sizes that are null or below 1 are treated as 1. With fewer rows than shards, some shards are
    empty. The result is deterministic for the same input files and ``seed``.
    """
    if num_shards < 1:
        raise ValueError("shards must be at least 1")
    keyed = pack_with_row_id(
        df, key=key, size=F.greatest(size.cast("bigint"), F.lit(1))
    )
    keyed = keyed.select(
        "row", "size", F.struct("key", "row.doc_id", "row_id.number").alias("place")
    )
    sort_keys = materialize(keyed.select("place", "size"))
    total_size = sort_keys.agg(F.sum("size")).first()[0] or 1
    num_task_ranges = min(
        _RANGES_PER_TASK * get_parallelism(df.sparkSession), MAX_TASK_RANGES
    )
    boundaries, range_stats = _compute_range_boundaries(
        sort_keys,
        total_size / max(num_shards * RANGES_PER_SHARD, num_task_ranges),
        seed,
    )

    # Safe to broadcast: there is one row per range, and the number of ranges is bounded.
    range_assignments = F.broadcast(
        _assign_ranges_to_shards(range_stats, total_size, num_shards)
    )
    sharded = _with_range(keyed, boundaries).join(range_assignments, "range")
    range_row_number = F.row_number().over(Window.partitionBy("range").orderBy("place"))
    return unpack_rows(
        sharded.withColumn("slot", F.col("first_slot") + range_row_number - 1),
        "shard",
        "slot",
    )


def write_shards(sharded: DataFrame, output_dir: str) -> None:
    """Write ``assign_shards`` output to a new directory, partitioned by shard, with each file sorted by slot."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_dir
    )


def _compute_range_boundaries(
    sort_keys: DataFrame, target_size: float, seed: int
) -> tuple[DataFrame, DataFrame]:
    """Return the range boundaries, and the exact ``size`` and row count (``rows``) of each range."""
    quantiles = _sample_quantiles(
        sort_keys.withColumn("range", F.lit(0)), target_size, seed
    )
    # Null the tie-breakers so that initial boundaries sort just before a key and never split its rows.
    key_lower_bound = F.col("place")
    for tie_breaker in sort_keys.schema["place"].dataType.fields[1:]:
        key_lower_bound = key_lower_bound.withField(
            tie_breaker.name, F.lit(None).cast(tie_breaker.dataType)
        )
    candidate_boundaries = quantiles.select(key_lower_bound.alias("place"))

    for attempt in range(1, _MAX_ROUNDS + 1):
        boundaries = materialize(candidate_boundaries.distinct())
        keys_with_range = _with_range(sort_keys, boundaries)
        aggregations = (
            F.sum("size").alias("size"),
            F.max("size").alias("largest"),
            F.count("*").alias("rows"),
        )
        range_stats = materialize(keys_with_range.groupBy("range").agg(*aggregations))
        oversized_ranges = range_stats.filter(
            F.col("size") - F.col("largest") > 2 * target_size
        ).select("range")
        if oversized_ranges.isEmpty():
            break
        keys_to_resample = keys_with_range.join(F.broadcast(oversized_ranges), "range")
        candidate_boundaries = boundaries.unionByName(
            _sample_quantiles(keys_to_resample, target_size, seed + attempt)
        )
    return boundaries, range_stats


def _sample_quantiles(
    keys_with_range: DataFrame, target_size: float, seed: int
) -> DataFrame:
    """Sample sort keys that split each ``range`` into subranges of about ``target_size``."""
    size_per_sample = target_size / SAMPLES_PER_RANGE
    uniform_draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "place"), 11) / 2**53
    sample = keys_with_range.filter(uniform_draw * size_per_sample < F.col("size"))
    weight = F.greatest("size", F.lit(size_per_sample)) / target_size
    window = Window.partitionBy("range").orderBy("place")
    cumulative_weight = F.sum(weight).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    # Bucket by midpoint so that a very large row gets its own range.
    subranges = sample.withColumn("part", F.floor(cumulative_weight - weight / 2))
    return (
        subranges.withColumn("previous", F.lag("part", 1, 0).over(window))
        .filter("part > previous")
        .select("place")
    )


def _with_range(df: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Add ``range``, the number of boundaries at or before ``place``, using an unrolled binary search."""
    sorted_boundaries = boundaries.agg(F.sort_array(F.collect_list("place"))).scalar()
    result = df.withColumns({"splitters": sorted_boundaries, "range": F.lit(0)})
    for bit in reversed(range(boundaries.count().bit_length())):
        at_or_after_boundary = F.get(
            "splitters", F.col("range") + ((1 << bit) - 1)
        ) <= F.col("place")
        result = result.withColumn(
            "range",
            F.col("range") + F.when(at_or_after_boundary, 1 << bit).otherwise(0),
        )
    return result.drop("splitters")


def _assign_ranges_to_shards(
    range_stats: DataFrame, total_size: int, num_shards: int
) -> DataFrame:
    """Assign each range to the ``shard`` containing its midpoint, starting at offset ``first_slot``.

    A range's weight is capped at one shard, so an oversized row does not leave other shards empty.
    """
    shard_size = total_size / num_shards
    for num_oversized, (size,) in enumerate(
        range_stats.select("size").orderBy(F.desc("size")).take(num_shards)
    ):
        shard_size = total_size / (num_shards - num_oversized)
        if size <= shard_size:
            break
        total_size -= size
    weight = F.least("size", F.lit(shard_size))
    midpoint = F.sum(weight).over(Window.orderBy("range")) - weight / 2
    sharded = range_stats.withColumn(
        "shard", F.floor(midpoint / shard_size).cast("int")
    )
    first_slot = F.sum("rows").over(
        Window.partitionBy("shard").orderBy("range")
    ) - F.col("rows")
    return sharded.select("range", "shard", first_slot.alias("first_slot"))
