"""Bloom filter join of documents to a large table that matches few of them, without shuffling the unmatched texts.

Even when a table is too large to broadcast, a Bloom filter of its keys may fit, as it takes at most two bytes
per key. Rows that the filter rejects are not shuffled, and only the remaining rows go through the exact join.
This is a blocked Bloom filter built on Spark's native bitmaps: all bits of a key are in the same bitmap.
"""

import math
import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.functions.names import unique_column_name
from halfstar.operators.lookup import LookupTable, get_broadcast_threshold, lookup

BITMAP_BYTES = 4096
BITMAP_BITS = 8 * BITMAP_BYTES
PROBES = 3
# Target and minimum bits per key, with false positive rates of about 0.5% and 50% respectively.
AMPLE_BITS, FEWEST_BITS = 16, 2


def bloom_filtered_lookup(
    rows: DataFrame, table: LookupTable, how: str = "left"
) -> DataFrame:
    """Return the same result as :func:`halfstar.operators.lookup.lookup`, optimized for wide rows and a staged table.

    The filter never exceeds the broadcast threshold. If that makes it too small to be selective, all rows are
    shuffled. ``left`` and ``left_anti`` joins scan ``rows`` twice, so it should be materialized.
    """
    broadcast_threshold = get_broadcast_threshold(rows.sparkSession)
    num_keys = table.stats["rows"]
    num_bitmaps = min(
        math.ceil(num_keys * AMPLE_BITS / BITMAP_BITS),
        broadcast_threshold // BITMAP_BYTES,
    )
    if (
        table.size() <= broadcast_threshold
        or num_bitmaps * BITMAP_BITS < num_keys * FEWEST_BITS
    ):
        return lookup(rows, table, how=how)

    candidate_df, unmatched_df = _split_by_bloom_filter(rows, table, num_bitmaps)
    joined_df = lookup(candidate_df, table, how=how)
    if how in ("inner", "left_semi"):
        return joined_df
    null_cols = (
        F.lit(None).cast(field.dataType)
        for field in joined_df.schema[len(rows.columns) :]
    )
    return joined_df.union(unmatched_df.select("*", *null_cols))


def _split_by_bloom_filter(
    rows: DataFrame, table: LookupTable, num_bitmaps: int
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those whose join key may be in the table and those whose key is definitely not."""
    # Cast to the table's key types, because equal numbers of different widths hash differently.
    join_keys = [
        F.col(key).cast(table.frame.schema[key].dataType) for key in table.keys
    ]
    bucket = F.pmod(F.xxhash64(*join_keys), num_bitmaps)
    bits = [
        F.pmod(F.xxhash64(F.lit(seed), *join_keys), BITMAP_BITS).cast("int")
        for seed in range(PROBES)
    ]

    bucket_col = unique_column_name(rows, "bitmap_no")
    bitmap_col = unique_column_name(rows, "bitmap")
    key_bits_df = table.frame.select(
        bucket.alias(bucket_col), F.explode(F.array(*bits)).alias("bit")
    )
    bitmaps_df = key_bits_df.groupBy(bucket_col).agg(
        F.bitmap_construct_agg("bit").alias(bitmap_col)
    )
    probed_df = rows.join(F.broadcast(bitmaps_df), bucket == F.col(bucket_col), "left")
    might_match = reduce(operator.and_, (_is_bit_set(bitmap_col, bit) for bit in bits))
    return probed_df.filter(might_match).drop(bucket_col, bitmap_col), probed_df.filter(
        ~might_match
    ).drop(bucket_col, bitmap_col)


def _is_bit_set(bitmap_col: str, bit: Column) -> Column:
    byte = F.conv(
        F.hex(F.substring(bitmap_col, F.shiftright(bit, 3) + 1, 1)), 16, 10
    ).cast("int")
    return F.bit_get(byte, bit % 8).eqNullSafe(1)
