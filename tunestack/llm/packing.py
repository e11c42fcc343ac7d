"""Packing documents into token sequences of fixed length.

The token streams of all documents are laid end to end and cut every
`window` tokens. Where a document starts in that stream follows from two
passes of sums: within a partition while its documents are encoded, and over
the totals of the partitions, one row each. A document that crosses a cut
gives one piece on either side. Only the last sequence is left short.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import shared_dir
from .vocabulary import encoder, id_type

STREAM = "part int, start long, doc_id long, doc_tokens long, ids binary"


def pack(docs: DataFrame, tokenizer: bytes, window: int = 2048, end_id: int = 1) -> DataFrame:
    """Cut the token stream of all documents into sequences of `window` ids.

    `tokenizer` is the content of a tokenizer file of the tokenizers library.
    Each document is followed by `end_id`.

    Returns one row per piece: doc_id, start (ids of the document before the
    piece), length, doc_tokens, sequence_id, offset in the sequence and ids
    (little-endian unsigned 32-bit integers). The pieces of a sequence leave
    no gap. A null text is empty and gives the single id `end_id`; repeated
    rows are packed each; an empty table gives an empty result.
    """
    shared_dir(docs.sparkSession)
    kind = id_type(tokenizer, end_id)
    width = np.dtype(kind).itemsize
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, end = encoder(shared.value, kind), np.array([end_id], kind).tobytes()
        part, at = TaskContext.get().partitionId(), 0
        for whole in batches:
            for k in range(0, len(whole), 1000):
                batch = whole.slice(k, 1000)
                coded = [ids(t or "") + end for t in batch.column("text").to_pylist()]
                sizes = np.fromiter(map(len, coded), "i8", len(coded)) // width
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(len(coded), part, "i4")), pa.array(at + np.cumsum(sizes) - sizes),
                    batch.column("doc_id"), pa.array(sizes), pa.array(coded, pa.binary())],
                    names=["part", "start", "doc_id", "doc_tokens", "ids"])
                at += int(sizes.sum())

    stream = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, STREAM).checkpoint()
    totals = stream.groupBy("part").agg(F.sum("doc_tokens").alias("total"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("base"))
    placed = stream.join(F.broadcast(bases), "part").withColumn("first", F.col("base") + F.col("start"))
    last = F.col("first") + F.col("doc_tokens") - 1
    pieces = placed.withColumn("sequence_id", F.explode(F.sequence(
        F.floor(F.col("first") / window), F.floor(last / window))))
    begin = F.greatest("first", F.col("sequence_id") * window)
    pieces = pieces.withColumns({"begin": begin, "length": F.least(last + 1, (F.col("sequence_id") + 1) * window) - begin})

    @F.pandas_udf("binary")
    def widened(ids: pd.Series) -> pd.Series:
        return ids.map(lambda b: np.frombuffer(b, kind).astype("<u4").tobytes())

    start = F.col("begin") - F.col("first")
    cut = F.substring("ids", (start * width + 1).cast("int"), (F.col("length") * width).cast("int"))
    return pieces.select(
        "doc_id", start.alias("start"), "length", "doc_tokens", "sequence_id",
        (F.col("begin") % window).alias("offset"), widened(cut).alias("ids"))
