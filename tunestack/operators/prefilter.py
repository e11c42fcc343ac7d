"""Telling apart the rows of a wide table that a join may touch, before it is shuffled.

The keys of the small side are hashed into a bitmap of fixed size, which every
task gets. Rows whose bit is not set surely have no partner and need not move;
the others, all true partners among them, go on to an ordinary join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: 16 MB. With a hundredth as many keys, one row in a hundred moves for nothing.
BITS = 1 << 27
#: 512 KB, for a batch of up to some 100,000 keys.
BATCH_BITS = 1 << 22


def _bit(cols: list[str], bits: int) -> Column:
    return F.pmod(F.xxhash64(*cols), F.lit(bits))


def split_by_keys(rows: DataFrame, keys: DataFrame, on: list[str], bits: int = BITS) -> tuple[DataFrame, DataFrame]:
    """The rows that may have a partner in `keys`, and those that surely have none.

    The columns `on` must have the same types on both sides. A null counts as a
    value. However many keys there are, the bitmap has at most `bits` bits; when
    it is full, every row is among the first.
    """
    own = keys.select(_bit(on, bits).alias("bit"))
    maps = own.groupBy(F.bitmap_bucket_number("bit").alias("_bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("_map"))
    bit = _bit(on, bits)
    place = F.bitmap_bit_position(bit)
    byte = F.conv(F.hex(F.substring("_map", (F.floor(place / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    # The bit number within the byte selects one of eight masks.
    mask = F.element_at(F.array(*[F.lit(1 << i) for i in range(8)]), (place % 8 + 1).cast("int"))
    held = F.coalesce(byte.bitwiseAND(mask) != 0, F.lit(False))
    marked = rows.withColumn("_bucket", F.bitmap_bucket_number(bit)).join(F.broadcast(maps), "_bucket", "left") \
        .withColumn("_held", held)
    return tuple(marked.filter(F.col("_held") == side).select(*[F.col(f"`{c}`") for c in rows.columns]) for side in (True, False))
