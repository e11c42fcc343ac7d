"""Clustering vectors around centroids, with the dimensions split over tasks.

Lloyd's algorithm in whole numbers. The vectors are stored as column blocks: a
row holds some columns of a chunk of vectors, and the rows of one column block
lie in tasks of their own, the shards. In each round a shard computes the
partial distances of its columns to its slice of the centroids. Adding the
blocks of a chunk gives the whole distances and so the nearest centroids. These
go back to the shards, each of which moves its own slice.

Every number is an exact integer, so the result doesn't depend on how the
vectors are spread.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import shared_dir

#: Vectors in a chunk at most.
CHUNK = 4096


def _packed(values: np.ndarray) -> bytes:
    """Integers in the fewest bytes that hold them all; the first byte is the width."""
    size = next((w for w in (1, 2, 4) if not len(values) or (
        -(1 << 8 * w - 1) <= values.min() and values.max() < 1 << 8 * w - 1)), 8)
    return bytes([size]) + values.astype(f"<i{size}").tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(data, f"<i{data[0]}", offset=1).astype("i8")


def whole_vectors(vectors: DataFrame, dims: int, scale: int, id_col: str = "vec_id", col: str = "embedding") -> DataFrame:
    """The vectors of `dims` finite components, each component x as the integer floor(scale * x)."""
    values = F.col(col).cast("array<double>")
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.filter((F.size(col) == dims) & finite).select(
        F.col(id_col).alias("vec_id"), F.transform(values, lambda x: F.floor(x * scale).cast("long")).alias("v"))


def first_centroids(vectors: DataFrame, k: int, seed: int) -> np.ndarray:
    """The k vectors with the smallest SHA-256 of `seed:vec_id`; ties go by the components."""
    digest = F.sha2(F.concat_ws(":", F.lit(seed), F.col("vec_id").cast("string")), 256)
    top = vectors.select(digest.alias("digest"), "v").orderBy("digest", "v").limit(k).collect()
    return np.array([r.v for r in top], "i8")


def _column_blocks(vectors: DataFrame, dims: int, blocks: int) -> tuple[DataFrame, DataFrame]:
    """The vectors in chunks: their ids, and their column blocks, dealt out by block."""
    edges = np.linspace(0, dims, blocks + 1).astype(int)

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number = TaskContext.get().partitionId(), 0
        for whole in batches:
            for at in range(0, len(whole), CHUNK):
                batch = whole.slice(at, CHUNK)
                values = batch.column("v").flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)
                data = [batch.column("vec_id").to_numpy(zero_copy_only=False).astype("<i8").tobytes(),
                        *(_packed(values[:, a:b]) for a, b in zip(edges, edges[1:]))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([(part << 32) + number] * len(data)), pa.array(range(-1, blocks), pa.int32()), pa.array(data)],
                    names=["chunk", "block", "data"])
                number += 1

    # A null id is kept as the smallest number, and comes back as null.
    kept = vectors.select(F.coalesce(F.col("vec_id").cast("long"), F.lit(-(1 << 63))).alias("vec_id"), "v")
    stored = kept.mapInArrow(chunks, "chunk long, block int, data binary").checkpoint()
    shards = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    columns = stored.filter("block >= 0").repartitionByRange(max(shards, blocks), "block", "chunk").checkpoint()
    return stored.filter("block < 0").select("chunk", F.col("data").alias("ids")), columns


def _nearest(columns: DataFrame, centroids: np.ndarray, dims: int, blocks: int) -> DataFrame:
    """The nearest centroid of each vector of a chunk, and the squared distance.

    Partial distances are added per chunk; of equally near centroids the first
    counts.
    """
    edges = np.linspace(0, dims, blocks + 1).astype(int)
    k = len(centroids)

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for block, data in zip(batch["block"], batch["data"]):
                own = centroids[:, edges[block]:edges[block + 1]]
                x = _unpacked(data).reshape(-1, own.shape[1])
                rows.append(_packed(np.stack([((x - c) ** 2).sum(1) for c in own], 1)))
            yield pd.DataFrame({"chunk": batch["chunk"], "distances": rows})

    def added(parts: pd.DataFrame) -> pd.DataFrame:
        total = sum(_unpacked(d).reshape(-1, k) for d in parts["distances"])
        cluster = total.argmin(1)
        return pd.DataFrame({"chunk": parts["chunk"][:1], "cluster": [_packed(cluster)],
                             "distance": [_packed(total[np.arange(len(total)), cluster])]})

    return columns.mapInPandas(partial, "chunk long, distances binary").groupBy("chunk").applyInPandas(
        added, "chunk long, cluster binary, distance binary")


def _moved(columns: DataFrame, nearest: DataFrame, centroids: np.ndarray, dims: int, blocks: int) -> np.ndarray:
    """The centroids moved to the floor of the mean of their vectors; empty ones stay."""
    edges = np.linspace(0, dims, blocks + 1).astype(int)
    k = len(centroids)

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, data, cluster in zip(batch["block"], batch["data"], batch["cluster"]):
                width = edges[block + 1] - edges[block]
                x, own = _unpacked(data).reshape(-1, width), _unpacked(cluster)
                total = totals.setdefault(block, np.zeros((k, width + 1), "i8"))
                for c in np.unique(own):
                    total[c, 0] += (own == c).sum()
                    total[c, 1:] += x[own == c].sum(0)
        yield pd.DataFrame([(b, c, row) for b, total in totals.items() for c, row in enumerate(total)],
                           columns=["block", "cluster", "sums"])

    shares = columns.join(nearest.select("chunk", "cluster"), "chunk").mapInPandas(
        sums, "block int, cluster int, sums array<long>")
    # One number for each centroid and dimension reaches the driver.
    moved = centroids.copy()
    total = shares.select("block", "cluster", F.posexplode("sums")).groupBy("block", "cluster", "pos").agg(F.sum("col").alias("sum"))
    slices = total.groupBy("block", "cluster").agg(F.array_sort(F.collect_list(F.struct("pos", "sum"))).alias("sums"))
    for block, cluster, found in slices.collect():
        count, *columns_of = (s["sum"] for s in found)
        if count:
            moved[cluster, edges[block]:edges[block + 1]] = [s // count for s in columns_of]
    return moved


def cluster_vectors(vectors: DataFrame, k: int = 16, dims: int = 64, rounds: int = 3, scale: int = 64, seed: int = 1,
                    blocks: int = 4, id_col: str = "vec_id", col: str = "embedding") -> tuple[DataFrame, np.ndarray]:
    """Cluster vectors around k centroids in `rounds` rounds; return the rows and the centroids.

    A component x counts as the integer floor(scale * x). Vectors with another
    number of components, or with components that are null or not finite, are
    left out; scaled components up to 100 million keep squared distances exact
    in 64 bits. The first centroids are chosen by a hash of `seed` and the id.
    In each round the vectors go to the nearest centroid (of equally near ones
    the first), and each centroid that has vectors moves to the floor of their
    mean.

    The rows have vec_id, cluster and distance (squared) to the final centroids,
    one for each row kept, repeated ones included. Fewer than k vectors give as
    many centroids; none give no rows. Other columns are ignored.
    """
    shared_dir(vectors.sparkSession)
    blocks = min(blocks, dims)
    kept = whole_vectors(vectors, dims, scale, id_col, col)
    centroids = first_centroids(kept, k, seed).reshape(-1, dims)
    if not len(centroids):
        return kept.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), centroids
    ids, columns = _column_blocks(kept, dims, blocks)
    for _ in range(rounds):
        centroids = _moved(columns, _nearest(columns, centroids, dims, blocks), centroids, dims, blocks)

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for own, cluster, distance in zip(batch["ids"], batch["cluster"], batch["distance"]):
                yield pd.DataFrame({"vec_id": np.frombuffer(own, "<i8"), "cluster": _unpacked(cluster), "distance": _unpacked(distance)})

    out = ids.join(_nearest(columns, centroids, dims, blocks), "chunk").select("ids", "cluster", "distance") \
        .mapInPandas(rows, "vec_id long, cluster int, distance long").checkpoint()
    return out.withColumn("vec_id", F.when(F.col("vec_id") != -(1 << 63), F.col("vec_id"))), centroids


def with_inertia(rows: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Add to clustered rows the distances summed over the cluster and over all, and a digest of the centroid.

    centroid_sha256 is that of the components as decimal numbers joined by commas.
    """
    spark = rows.sparkSession
    digests = [(i, sha256(",".join(map(str, c.tolist())).encode()).hexdigest()) for i, c in enumerate(centroids)]
    named = spark.createDataFrame(digests, "cluster int, centroid_sha256 string")
    sums = rows.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia")).checkpoint()
    total = sums.agg(F.sum("cluster_inertia")).first()[0]
    # One row for each centroid.
    per_cluster = F.broadcast(sums.join(named, "cluster").withColumn("inertia", F.lit(total).cast("long")))
    return rows.join(per_cluster, "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
