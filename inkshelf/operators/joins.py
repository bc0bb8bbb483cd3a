"""Join strategies for two cases Spark handles poorly: skewed keys and small batches against large tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inkshelf.operators.shaping import estimated_bytes, input_bytes
from inkshelf.session import get_broadcast_threshold, get_parallelism
from inkshelf.sources.scratch import materialize, materialize_unless_scan

_PROBES_PER_TASK = 100


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    key_cols: Sequence[str],
    how: str,
    hashed: bool = False,
) -> DataFrame:
    """Inner or left join ``df`` to ``lookup_df``, which must have one row per join key.

    The lookup is materialized if derived, sized from its files, and broadcast if small enough.
    Otherwise it is shuffled and skewed keys are salted: their rows are distributed across as many
    tasks as needed, with the lookup row replicated for each salt. Set ``hashed`` to use a shuffle
    hash join, with the lookup as the build side, instead of a sort-merge join.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"a lookup is joined inner or left, not {how}")
    key_cols, lookup_df = list(key_cols), materialize_unless_scan(lookup_df)
    if estimated_bytes(lookup_df) <= get_broadcast_threshold(df.sparkSession):
        return df.join(F.broadcast(lookup_df), key_cols, how)

    df = materialize_unless_scan(df)
    # Materialize so that both sides of the join use the same skewed keys and salt counts.
    skewed_keys = F.broadcast(materialize(find_skewed_keys(df, key_cols)))

    def add_salt(side_df: DataFrame, salt: Column) -> DataFrame:
        joined_df = side_df.withColumn("_key", F.struct(*key_cols)).join(
            skewed_keys, "_key", "left"
        )
        return joined_df.fillna({"_ways": 1}).select(
            *side_df.columns, salt.alias("_salt")
        )

    # Salt by row ID, which is stable across scan retries and distributes even identical rows.
    salted_df = add_salt(
        df, F.pmod(F.xxhash64(F.monotonically_increasing_id()), "_ways")
    )
    replicated_lookup = add_salt(
        lookup_df, F.explode(F.sequence(F.lit(0), F.col("_ways") - 1))
    )
    if hashed:
        replicated_lookup = replicated_lookup.hint("shuffle_hash")
    return salted_df.join(replicated_lookup, [*key_cols, "_salt"], how).drop("_salt")


def find_skewed_keys(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return each ``_key`` with over half a task's share of the rows, and its salt count, ``_ways``.

    There are at most two such keys per task. They are estimated from a sample, which affects only
    partitioning and never the join result.
    """
    sample_size = _PROBES_PER_TASK * get_parallelism(df.sparkSession)
    fraction = min(1.0, sample_size / max(1, df.count()))
    key_counts = (
        df.select(F.struct(*key_cols).alias("_key"))
        .sample(fraction, seed=0)
        .groupBy("_key")
        .count()
    )
    salt_count = F.ceil(F.col("count") / (_PROBES_PER_TASK / 2)).alias("_ways")
    return key_counts.select("_key", salt_count).filter("_ways > 1")


def join_batch(
    batch_df: DataFrame, table_df: DataFrame, key_cols: Sequence[str], how: str
) -> DataFrame:
    """Left, semi or anti join a batch to a potentially much larger table.

    Spark cannot broadcast the preserved side of these joins and would shuffle the whole table.
    If the batch's keys fit the broadcast threshold, a broadcast semi join pre-filters the table.
    """
    key_cols = list(key_cols)
    broadcast_threshold = get_broadcast_threshold(batch_df.sparkSession)
    if input_bytes(table_df) > broadcast_threshold > 0:
        batch_df = materialize_unless_scan(batch_df)
        batch_keys = batch_df.select(*key_cols)
        if estimated_bytes(batch_keys) <= broadcast_threshold:
            table_df = table_df.join(F.broadcast(batch_keys), key_cols, "left_semi")
    return batch_df.join(table_df, key_cols, how)
