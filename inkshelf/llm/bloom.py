"""A blocked Bloom filter implemented with DataFrame operations (Putze, Sanders and Singler, 2007).

A key sets one bit in each of the eight 64-bit lanes of one block, so a probe costs one hash and one
lookup. The filter is a table of blocks, built with an aggregation and probed with a broadcast join.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inkshelf.sources.scratch import materialize

_LANES = 8
# 16 bits per key gives a false positive rate of about 0.1%.
KEYS_PER_BLOCK = 32
# Caps the broadcast bit array at 64 MiB. More keys add false positives but never false negatives.
MAX_BLOCKS = 1 << 20


class BlockedBloomFilter:
    """A Bloom filter over the ``key`` column of ``df``. Building it scans ``df`` twice."""

    def __init__(self, df: DataFrame, key: str):
        self._key = key
        # Use an odd block count so the block index depends on all bits of the hash.
        self._block_count = min(df.count() // KEYS_PER_BLOCK, MAX_BLOCKS) | 1
        lanes = [F.bit_or(_bit(lane)).alias(f"_lane{lane}") for lane in range(_LANES)]
        self._blocks = materialize(self._hashed(df).groupBy("_block").agg(*lanes))

    def possible(self, rows: DataFrame) -> DataFrame:
        """Return the ``rows`` whose key may be in the filter, including false positives."""
        return self._probed(rows).filter("_may_be_listed").select(*rows.columns)

    def absent(self, rows: DataFrame) -> DataFrame:
        """Return the ``rows`` whose key is definitely not in the filter."""
        return self._probed(rows).filter("NOT _may_be_listed").select(*rows.columns)

    def _hashed(self, rows: DataFrame) -> DataFrame:
        hashed = rows.withColumn("_hash", F.xxhash64(self._key))
        return hashed.withColumn("_block", F.pmod("_hash", F.lit(self._block_count)))

    def _probed(self, rows: DataFrame) -> DataFrame:
        bits_set = [
            F.col(f"_lane{lane}").bitwiseAND(_bit(lane)) != 0 for lane in range(_LANES)
        ]
        with_block = self._hashed(rows).join(
            F.broadcast(self._blocks), "_block", "left"
        )
        return with_block.withColumn(
            "_may_be_listed", F.coalesce(reduce(and_, bits_set), F.lit(False))
        )


def _bit(lane: int) -> Column:
    return F.expr(
        f"shiftleft(1L, int(shiftrightunsigned(_hash, {16 + 6 * lane}) & 63))"
    )
