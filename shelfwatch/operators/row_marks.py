"""Row-position bitmaps for filtering immutable Parquet files, using one bit per row.

A semi or anti join against many keys shuffles full rows. Instead, join only the key columns and
record the positions of matching rows in bitmaps. Later scans can then include or exclude those rows
without a shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Number of bits in a bitmap built by Spark's ``bitmap_construct_agg``.
ROWS_PER_BITMAP = 32_768
# Maximum number of bitmaps to broadcast (32 MB in total).
MAX_BITMAPS = 8192

_BLOCK_KEY = ("_file", "_block")


def with_row_positions(scan: DataFrame) -> DataFrame:
    """Add each row's position (file path hash, block and bit offset) to a Parquet scan."""
    row_index = F.col("_metadata.row_index")
    return scan.select(
        "*",
        F.md5("_metadata.file_path").alias("_file"),
        F.call_function("div", row_index, F.lit(ROWS_PER_BITMAP)).alias("_block"),
        (row_index % ROWS_PER_BITMAP).alias("_bit"),
    )


def build_row_bitmaps(row_positions: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate ``row_positions`` into one bitmap per file block, along with any ``extra_aggs``."""
    bitmap = F.bitmap_construct_agg("_bit").alias("_bitmap")
    return row_positions.groupBy(*_BLOCK_KEY).agg(bitmap, *extra_aggs)


def filter_by_bitmaps(
    scan: DataFrame, row_bitmaps: DataFrame, is_set: bool
) -> DataFrame:
    """Keep the rows of a Parquet scan whose bitmap bit equals ``is_set``, without shuffling them."""
    bit_index = F.col("_bit").cast("int")
    byte = F.conv(
        F.hex(F.substring("_bitmap", F.shiftright(bit_index, 3) + 1, 1)), 16, 10
    ).cast("int")
    broadcast_bitmaps = F.broadcast(row_bitmaps.select(*_BLOCK_KEY, "_bitmap"))
    joined = with_row_positions(scan).join(broadcast_bitmaps, list(_BLOCK_KEY), "left")
    return joined.filter(F.getbit(byte, bit_index % 8).eqNullSafe(1) == is_set).select(
        scan.columns
    )
