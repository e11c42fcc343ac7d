"""Column-wise clustering against a plain loop over all vectors."""

import math
import random
from hashlib import sha256

from tunestack.llm import centroids


def plain(vectors, k, rounds, scale, seed):
    kept = [(i, [math.floor(scale * x) for x in v]) for i, v in vectors
            if v is not None and len(v) == 6 and all(x is not None and math.isfinite(x) for x in v)]
    order = sorted(kept, key=lambda r: (sha256(f"{seed}:{r[0]}".encode()).hexdigest(), r[1]))
    middle = [v for _, v in order[:k]]

    def near(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), j) for j, c in enumerate(middle))

    for _ in range(rounds):
        own = [[] for _ in middle]
        for _, v in kept:
            own[near(v)[1]].append(v)
        middle = [[sum(c) // len(vs) for c in zip(*vs)] if vs else m for vs, m in zip(own, middle)]
    return sorted((i, near(v)[1], near(v)[0]) for i, v in kept), middle


def vectors():
    rng = random.Random(2)
    rows = [(i, [rng.gauss(i % 5, 0.4) for _ in range(6)]) for i in range(400)]
    rows += [(7, rows[7][1]), (8, [0.5] * 6), (900, [0.0] * 6), (901, [0.0] * 6), (902, [-1e5] * 6)]
    rows += [(903, None), (904, []), (905, [1.0] * 5), (906, [1.0] * 5 + [None]), (907, [math.nan] + [0.0] * 5), (908, [math.inf] * 6)]
    return rows


def test_clusters_are_those_of_the_plain_loop(spark):
    df = spark.createDataFrame([(*r, "x") for r in vectors()], "vec_id long, embedding array<double>, cluster string").repartition(3)
    for blocks in (1, 4):
        rows, found = centroids.cluster_vectors(df, k=7, dims=6, rounds=3, scale=64, seed=1, blocks=blocks)
        want, middle = plain(vectors(), 7, 3, 64, 1)
        assert sorted(map(tuple, rows.collect())) == want
        assert found.tolist() == middle
    told = centroids.with_inertia(rows, found).collect()
    assert len(told) == len(want)
    for r in told:
        assert r.inertia == sum(d for *_, d in want)
        assert r.cluster_inertia == sum(d for _, c, d in want if c == r.cluster)
        assert r.centroid_sha256 == sha256(",".join(map(str, middle[r.cluster])).encode()).hexdigest()


def test_fewer_vectors_than_centroids_and_none(spark):
    few = spark.createDataFrame([(1, [0.0, 1.0]), (2, [3.0, 1.0]), (None, [3.0, 1.0])], "vec_id long, embedding array<float>")
    rows, found = centroids.cluster_vectors(few, k=16, dims=2)
    assert len(found) == 3 and {r.vec_id for r in rows.collect()} == {1, 2, None}
    for none in (few.limit(0), few.filter("vec_id > 5")):
        assert centroids.with_inertia(*centroids.cluster_vectors(none, dims=2)).count() == 0
