"""Drop rows from a Parquet scan by file position to avoid shuffling the remaining rows."""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkshelf.sources.scratch import is_plain_scan, materialize

# Each bitmap takes 4 KiB and covers a block of 32,768 rows in one file, so this caps the broadcast at 32 MiB.
MAX_BROADCAST_BITMAPS = 8192


def with_row_positions(scan_df: DataFrame) -> DataFrame:
    """Add each row's ``_file``, its ``_block`` in that file and its ``_bit`` in that block."""
    metadata = scan_df.metadataColumn("_metadata")
    row_number = metadata["row_index"] + 1
    block = F.bitmap_bucket_number(row_number)
    bit = F.bitmap_bit_position(row_number)
    return scan_df.withColumns(
        {"_file": metadata["file_path"], "_block": block, "_bit": bit}
    )


def has_row_positions(df: DataFrame) -> bool:
    """Return whether each row of ``df`` maps to the same Parquet file row on every evaluation."""
    if not is_plain_scan(df):
        return False
    try:
        with_row_positions(df)
    except AnalysisException:
        return False
    return True


def build_position_bitmaps(positions_df: DataFrame) -> DataFrame:
    """Materialize row positions as one ``_bitmap`` per ``_file`` and ``_block``."""
    return materialize(
        positions_df.groupBy("_file", "_block").agg(
            F.bitmap_construct_agg("_bit").alias("_bitmap")
        )
    )


def drop_rows_by_position(scan_df: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Drop the rows marked in ``bitmaps``. Shuffles the scan once if there are too many bitmaps to broadcast."""
    join_hint = (
        "broadcast" if bitmaps.count() <= MAX_BROADCAST_BITMAPS else "shuffle_hash"
    )
    byte = F.expr("int(conv(hex(substring(_bitmap, int(_bit div 8) + 1, 1)), 16, 10))")
    is_marked = F.bit_get(byte, F.expr("int(_bit % 8)")).eqNullSafe(1)
    joined_df = with_row_positions(scan_df).join(
        bitmaps.hint(join_hint), ["_file", "_block"], "left"
    )
    return joined_df.filter(~is_marked).select(*scan_df.columns)
