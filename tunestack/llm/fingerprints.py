"""One-permutation MinHash fingerprints built from Spark's own functions.

Each word shingle is hashed once. The top bits of the hash choose a bin, and
a bin keeps its smallest hash. Empty bins are filled by optimal
densification: every bin has a fixed random order of all bins and copies the
first one in that order that is not empty. Of each bin the lowest eight bits
are stored, eight bins to a 64-bit word. Two bins of different content agree
by chance in one case of 256, which `likeness` corrects for.
"""

from __future__ import annotations

import random

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BIN_BITS = 8
BINS = 1 << BIN_BITS
LOW = 63 - BIN_BITS
#: The largest hash of each bin. It stands for "no shingle" and sorts last in its bin.
EMPTY = [((b + 1) << LOW) - 1 for b in range(BINS)]
#: How many places of a bin's fixed order are tried before all filled bins are ranked.
PROBES = 16
_random = random.Random(7)
PROBE = [[_random.randrange(BINS) for _ in range(BINS)] for _ in range(PROBES)]

WHITE = "\x20\x09\x0a\x0b\x0c\x0d"


def _hashes(words: Column, shingle: int) -> Column:
    """63-bit hashes of all shingles; shorter texts are one shingle."""
    n = F.size(words)
    rolling = F.transform(F.sequence(F.lit(0), n - shingle),
                          lambda i: F.shiftrightunsigned(F.xxhash64(*[words[i + k] for k in range(shingle)]), 1))
    none = F.array().cast("array<bigint>")
    return F.when(n >= shingle, rolling).when(n > 0, F.array(F.shiftrightunsigned(F.xxhash64(words), 1))).otherwise(none)


def _filled(b: Column) -> Column:
    """The content of bin b, or of the first filled bin in the order of b."""
    ranked = F.array_min(F.transform("_full", lambda j: F.xxhash64(b, j).bitwiseAND(~(BINS - 1)).bitwiseOR(j)))
    rest = F.col("_bins")[ranked.bitwiseAND(BINS - 1).cast("int")]
    return F.coalesce(F.col("_bins")[b], *[F.col("_bins")[F.lit(p)[b]] for p in PROBE], rest, F.lit(0))


def _packed(bits: Column) -> Column:
    def word(k):
        out = bits[k * 8]
        for i in range(1, 8):
            out = out.bitwiseOR(F.shiftleft(bits[k * 8 + i], 8 * i))
        return out
    return F.transform(F.sequence(F.lit(0), F.lit(BINS // 8 - 1)), word)


def with_fingerprint(df: DataFrame, text: str, name: str, shingle: int = 5) -> DataFrame:
    """Add `name`, the fingerprint of column `text`, as an array of longs.

    Shingles are `shingle` consecutive words. A shorter text is one shingle.
    Null texts and texts without words get a fingerprint of zeros.
    """
    cols = df.columns
    df = df.withColumn("_words", F.split(F.btrim(F.coalesce(text, F.lit("")), F.lit(WHITE)), r"[\x20\x09-\x0D]+"))
    df = df.withColumn("_words", F.transform(F.filter("_words", lambda w: w != ""), lambda w: F.xxhash64(w)))
    df = df.withColumn("_sorted", F.sort_array(F.concat(_hashes(F.col("_words"), shingle), F.lit(EMPTY))))
    first = F.filter("_sorted", lambda x, i: (i == 0) | (
        F.shiftright(F.col("_sorted")[i - 1], LOW) != F.shiftright(x, LOW)))
    df = df.select(*cols, first.alias("_first"))
    df = df.select(*cols, F.transform("_first", lambda x: F.when(
        x.bitwiseAND((1 << LOW) - 1) != (1 << LOW) - 1, x.bitwiseAND(255))).alias("_bins"))
    every = F.sequence(F.lit(0), F.lit(BINS - 1))
    df = df.withColumn("_full", F.filter(every, lambda b: F.col("_bins")[b].isNotNull()))
    df = df.select(*cols, F.transform(every, _filled).alias("_bits"))
    return df.select(*cols, _packed(F.col("_bits")).alias(name))


def as_hex(fingerprint: str) -> Column:
    """A fingerprint as a string of lowercase hex digits."""
    return F.lower(F.array_join(F.transform(fingerprint, lambda x: F.lpad(F.hex(x), 16, "0")), ""))


def likeness(a: str, b: str) -> Column:
    """Estimated Jaccard similarity of the shingle sets behind two fingerprints."""
    def unequal(x, y):
        z = x.bitwiseXOR(y)
        for shift in (4, 2, 1):
            z = z.bitwiseOR(F.shiftrightunsigned(z, shift))
        return F.bit_count(z.bitwiseAND(0x0101010101010101))
    equal = 1 - F.aggregate(F.zip_with(a, b, unequal), F.lit(0), lambda s, x: s + x) / BINS
    chance = 1 / 256
    return F.greatest(F.lit(0.0), (equal - chance) / (1 - chance))


def _reached(cuts: list[int], value: str) -> Column:
    """How many of the sorted `cuts` are at most `value`, by binary search."""
    steps = [1 << k for k in reversed(range(len(cuts).bit_length()))]
    return F.aggregate(F.lit(steps), F.lit(0), lambda at, step: F.when(
        F.get(F.lit(cuts), at + step - 1) <= F.col(value), at + step).otherwise(at))


def _ordered_blocks(docs: DataFrame, blocks: int) -> tuple[Column, DataFrame]:
    """Cut the ids into `blocks` ranges of about equal size.

    Returns the block of a row and a table of guests: the smallest id of each
    block, with the preceding block, which needs it as the successor of its
    last row. Both are bounded by the number of blocks.
    """
    shares = [i / blocks for i in range(1, blocks)] or [0.5]
    cuts = sorted(set(docs.agg(F.percentile_approx("doc_id", shares, 10_000)).first()[0] or []))
    block = _reached(cuts, "doc_id") if cuts else F.lit(0)
    firsts = docs.filter("doc_id is not null").groupBy(block.alias("b")).agg(F.min("doc_id").alias("id")).collect()
    firsts = sorted((r.id, r.b) for r in firsts)
    guests = [(i, firsts[k - 1][1], k == 0) for k, (i, _) in enumerate(firsts)]
    return block, docs.sparkSession.createDataFrame(guests, "_id long, _block int, _wrap boolean")


def with_next(docs: DataFrame, columns: list[str], blocks: int | None = None) -> DataFrame:
    """Add next_<column>: the value in the row with the next larger doc_id.

    The row after the last one is the first. Rows move once, into ranges of
    doc_id that are ordered by themselves. doc_id must not be null.
    """
    blocks = blocks or 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    block, guests = _ordered_blocks(docs.select("doc_id"), blocks)
    places = F.array(F.struct(block.alias("_in"), F.lit(False).alias("_after"), F.lit(False).alias("_guest")))
    guest = F.array(F.struct(F.col("_block").alias("_in"), F.col("_wrap").alias("_after"), F.lit(True).alias("_guest")))
    placed = docs.join(F.broadcast(guests), docs["doc_id"] == guests["_id"], "left").select(
        *docs.columns, F.inline(F.when(F.col("_id").isNull(), places).otherwise(F.concat(places, guest))))
    order = Window.partitionBy("_in").orderBy("_after", "doc_id", "_guest")
    return placed.withColumns({f"next_{c}": F.lead(c).over(order) for c in columns}) \
        .filter("not _guest").drop("_in", "_after", "_guest")
