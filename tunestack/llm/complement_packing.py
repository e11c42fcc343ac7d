"""Packing whole documents into as few token sequences as possible.

Only the number of pieces of each length matters for a packing, so the plan is
made from a table of `window` counts, whatever the size of the corpus. It
starts a sequence with the longest piece left and looks up one, two or three
lengths that fill the gap exactly. Where there are none, the longest piece that
fits goes in and the look-up starts again. A filled sequence is repeated as
often as the counts allow. The pieces then take their places by their numbers
among the pieces of the same length.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import shared_dir
from .vocabulary import encoder, id_type

PIECES = "part int, place long, doc_id long, piece int, start long, length int, ids binary, ids_crc32 long"


class Lengths:
    """How many pieces of each length are left, and which sums two of them can make."""

    def __init__(self, counts: np.ndarray):
        self.left = counts.copy()
        have = (counts > 0).astype("i8")
        self.pairs = np.convolve(have, have)[:len(counts)]

    def take(self, length: int, n: int) -> None:
        """Use up n pieces of a length, or give them back if n is negative."""
        before = self.left[length] > 0
        self.left[length] -= n
        change = int(self.left[length] > 0) - int(before)
        if change:
            have = self.left > 0
            have[length] = False
            self.pairs[length:] += 2 * change * have[:len(have) - length]
            if 2 * length < len(have):
                self.pairs[2 * length] += change

    def two(self, total: int) -> list[int] | None:
        """Two lengths with this sum, the longer one as long as possible."""
        have = self.left[:total + 1] > 0
        for a in np.flatnonzero(have & have[::-1])[::-1].tolist():
            if 2 * a < total:
                return None
            if 2 * a > total or self.left[a] > 1:
                return [a, total - a]
        return None

    def filling(self, gap: int) -> list[int] | None:
        """One, two or three lengths that fill the gap exactly, or None."""
        if self.left[gap]:
            return [gap]
        if self.pairs[gap] and (found := self.two(gap)):
            return found
        for a in np.flatnonzero((self.left[:gap] > 0) & (self.pairs[gap:0:-1] > 0))[::-1].tolist():
            self.take(a, 1)
            found = self.two(gap - a)
            self.take(a, -1)
            if found:
                return [a, *found]
        return None


def plan(counts: np.ndarray) -> pd.DataFrame:
    """Places for all pieces, given how many there are of each length.

    `counts[n]` is the number of pieces of n tokens; the last length fills a
    sequence. A row (length, rank, n, sequence_id, offset) gives the pieces number
    rank, rank + 1, ..., rank + n - 1 of that length the same offset in n
    sequences from sequence_id on.
    """
    window, lengths, sequence, rows = len(counts) - 1, Lengths(counts), 0, []
    for longest in range(window, 0, -1):
        while lengths.left[longest]:
            chosen, gap = [longest], window - longest
            lengths.take(longest, 1)
            while gap:
                more = lengths.filling(gap)
                if not more:
                    fit = np.flatnonzero(lengths.left[:gap])
                    if not len(fit):
                        break
                    more = [int(fit[-1])]
                for n in more:
                    lengths.take(n, 1)
                chosen += more
                gap -= sum(more)
            uses = Counter(chosen)
            times = 1 + min(int(lengths.left[n]) // k for n, k in uses.items())
            offset = 0
            for n in chosen:
                rows.append((n, times, sequence, offset))
                offset += n
            for n, k in uses.items():
                lengths.take(n, k * (times - 1))
            sequence += times
    out = pd.DataFrame(rows, columns=["length", "n", "sequence_id", "offset"], dtype="i8")
    out = out.sort_values(["length", "sequence_id", "offset"], ignore_index=True)
    return out.assign(rank=out.groupby("length")["n"].cumsum() - out["n"])


def pack_whole(docs: DataFrame, tokenizer: bytes, window: int = 2048, end_id: int = 0) -> DataFrame:
    """Put the documents into as few sequences of at most `window` ids as possible.

    `tokenizer` is the content of a tokenizer file of the tokenizers library.
    Each document is followed by `end_id`. Only documents longer than `window`
    are cut, into pieces of `window` ids after a first one with the rest.

    Returns one row per piece: doc_id, piece (from 0), start (ids of the document
    before the piece), length, sequence_id, offset in the sequence, ids
    (little-endian unsigned 32-bit integers) and ids_crc32, their checksum. The
    pieces of a sequence leave no gap before its end. A null text is empty and
    gives the single id `end_id`; repeated rows are packed each; an empty table
    gives an empty result; other columns are ignored.
    """
    shared_dir(docs.sparkSession)
    kind = id_type(tokenizer, end_id)
    width = np.dtype(kind).itemsize
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, end = encoder(shared.value, kind), np.array([end_id], kind).tobytes()
        part, seen = TaskContext.get().partitionId(), [0] * (window + 1)
        for whole in batches:
            for k in range(0, len(whole), 1000):
                rows = []
                for doc_id, text in zip(*(whole.slice(k, 1000).column(c).to_pylist() for c in ("doc_id", "text"))):
                    coded = ids(text or "") + end
                    total = len(coded) // width
                    cuts = [0, *range(total % window or window, total + 1, window)] if total > window else [0, total]
                    for piece, (a, b) in enumerate(zip(cuts, cuts[1:])):
                        own = coded[a * width:b * width]
                        rows.append((part, seen[b - a], doc_id, piece, a, b - a, own,
                                     zlib.crc32(np.frombuffer(own, kind).astype("<u4"))))
                        seen[b - a] += 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.int64(),
                                                                 pa.int32(), pa.binary(), pa.int64()))],
                    names=[c.split()[0] for c in PIECES.split(", ")])

    pieces = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, PIECES).checkpoint()
    counted = pieces.groupBy("part", "length").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    counts = np.zeros(window + 1, "i8")
    for length, n in counted.groupBy("length").agg(F.sum("n")).collect():
        counts[length] = n
    slots = docs.sparkSession.sparkContext.broadcast(plan(counts))

    @F.pandas_udf("sequence_id long, offset long")
    def placed(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        own = slots.value
        # The plan is in the order of (length, rank), and no length has 2**48 pieces.
        at = np.searchsorted((own["length"].to_numpy() << 48) + own["rank"].to_numpy(),
                             (length.to_numpy("i8") << 48) + rank.to_numpy("i8"), "right") - 1
        found = own.iloc[at]
        return pd.DataFrame({"sequence_id": found["sequence_id"].to_numpy() + rank.to_numpy() - found["rank"].to_numpy(),
                             "offset": found["offset"].to_numpy()})

    @F.pandas_udf("binary")
    def widened(ids: pd.Series) -> pd.Series:
        return ids.map(lambda b: np.frombuffer(b, kind).astype("<u4").tobytes())

    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = counted.select("part", "length", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    # There are up to `window` bases for each input partition: they grow with the data, so they are never broadcast.
    ranked = pieces.join(bases.hint("shuffle_hash"), ["part", "length"])
    return ranked.withColumn("slot", placed("length", F.col("base") + F.col("place"))).select(
        "doc_id", "piece", "start", F.col("length").cast("long").alias("length"), "slot.sequence_id", "slot.offset",
        "ids_crc32", widened("ids").alias("ids"))
