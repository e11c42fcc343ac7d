"""Shards of equal size from groups that must stay together.

Karmarkar-Karp differencing: a partial partition is a set of shards with
their sizes. The two partial partitions with the largest spread are combined
again and again, the largest shard of one with the smallest of the other,
until one is left. The groups are first combined within blocks, each in one
task, and then the blocks' partial partitions with each other in the same way.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import shared_dir

#: About so many groups are differenced in one task.
GROUPS_AT_ONCE = 100_000


def difference(sizes: np.ndarray) -> np.ndarray:
    """Assign items to shards by differencing.

    `sizes` has a row for each item, with a size for each shard that it
    brings; an indivisible group brings one size and zeros. Returns, for each
    item and each of its shards, the number of the final shard.
    """
    n, k = sizes.shape
    order = np.argsort(-sizes, axis=1, kind="stable")
    sums = np.take_along_axis(sizes, order, 1).tolist()
    # Node i stands for a partial partition; links say which shard of a node went where in its parent.
    heap = [(-(s[0] - s[-1]), i) for i, s in enumerate(sums)]
    heapq.heapify(heap)
    parents: list[tuple[int, list[int]] | None] = [None] * n
    while len(heap) > 1:
        (_, a), (_, b) = heapq.heappop(heap), heapq.heappop(heap)
        total = [x + y for x, y in zip(sums[a], reversed(sums[b]))]
        rank = sorted(range(k), key=total.__getitem__, reverse=True)
        place = [0] * k
        for new, old in enumerate(rank):
            place[old] = new
        parents[a], parents[b] = (len(sums), place), (len(sums), place[::-1])
        sums[a] = sums[b] = None
        total = [total[old] for old in rank]
        heapq.heappush(heap, (-(total[0] - total[-1]), len(sums)))
        sums.append(total)
        parents.append(None)
    final: list[list[int]] = [list(range(k))] * len(parents)
    for i in range(len(parents) - 1, -1, -1):
        if parents[i]:
            up, place = parents[i]
            final[i] = [final[up][p] for p in place]
    out = np.empty((n, k), "i4")
    for i in range(n):
        out[i, order[i]] = final[i]
    return out


def balanced(groups: DataFrame, shards: int, blocks: int | None = None) -> DataFrame:
    """Assign groups to `shards` shards of nearly equal total size.

    `groups` has columns key (unique, not null) and size. Returns key and
    shard. Each of the `blocks` blocks of groups (by default one for each shuffle
    partition) is held by one task, and only `shards` sums of each block meet.
    """
    blocks = blocks or int(groups.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shared_dir(groups.sparkSession)

    def local(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values(["size", "key"], ascending=False, ignore_index=True)
        own = np.zeros((len(block), shards), "i8")
        own[:, 0] = block["size"]
        return block.assign(place=difference(own)[:, 0])

    placed = groups.select("key", F.col("size").cast("long"), F.pmod(F.xxhash64("key"), F.lit(blocks)).cast("int").alias("block")) \
        .groupBy("block").applyInPandas(local, "key binary, size long, block int, place int").checkpoint()
    sums = placed.groupBy("block", "place").agg(F.sum("size").alias("size")).toPandas()
    table = np.zeros((blocks, shards), "i8")
    table[sums["block"], sums["place"]] = sums["size"]
    final = difference(table)
    where = placed.sparkSession.createDataFrame(
        pd.DataFrame({"block": np.repeat(np.arange(blocks), shards), "place": np.tile(np.arange(shards), blocks),
                      "shard": final.ravel()}), "block int, place int, shard int")
    return placed.join(F.broadcast(where), ["block", "place"]).select("key", "shard")


def shard_documents(docs: DataFrame, shards: int = 8) -> DataFrame:
    """Put documents into shards of nearly equal bytes; equal texts stay together.

    The size of a document is the UTF-8 bytes of its text (none for null)
    and one for the separator. Returns doc_id, size, text_crc32, shard and
    slot, the place in the shard, from 0 without gaps. Repeated rows get a
    slot each; null and empty texts are equal; an empty table gives an empty
    result. A single group larger than a fair share fills its shard alone.
    """
    shared_dir(docs.sparkSession)
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.unhex(F.sha2(text, 256)).alias("key"), F.spark_partition_id().alias("part")).checkpoint()
    # More documents make more blocks, not larger ones.
    blocks = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), rows.count() // GROUPS_AT_ONCE)
    groups = balanced(rows.groupBy("key").agg(F.sum("size").alias("size")), shards, blocks)
    # A text that many rows share meets its shard once for each partition.
    near = rows.select("part", "key").distinct().join(groups, "key")
    placed = rows.join(near, ["part", "key"]).select("doc_id", "size", "text_crc32", "shard")

    def number(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        part, seen = TaskContext.get().partitionId(), np.zeros(shards, "i8")
        for batch in batches:
            batch["place"] = batch.groupby("shard").cumcount() + seen[batch["shard"]]
            seen += np.bincount(batch["shard"], minlength=shards)
            yield batch.assign(part=part)

    numbered = placed.mapInPandas(
        number, "doc_id long, size long, text_crc32 long, shard int, place long, part int").checkpoint()
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = numbered.groupBy("shard", "part").agg(F.count(F.lit(1)).alias("n"))
    bases = counts.select("shard", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    return numbered.join(F.broadcast(bases), ["shard", "part"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("base") + F.col("place")).alias("slot"))
