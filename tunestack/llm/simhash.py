"""Near duplicates by SimHash, with a self-join of binary tries.

Fingerprints that differ in at most `budget` bits are linked. A trie over the
bits of the fingerprints is joined with itself: pairs of nodes are descended
together, the bits in which they differ add up, and a pair is dropped once
they exceed the budget.

To spread this over a cluster, each fingerprint enters several tries. Its 64
bits are cut into budget + 1 parts, of which two linked fingerprints share at
least one, and the other bits again into budget + 1 parts, of which they share
another. Each choice of two parts gives a trie whose bits begin with those
parts, and only fingerprints that share them meet in a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.graph import connected_components
from ..session import shared_dir

#: Node pairs that are descended at once, and above which known components are skipped.
MOST_PAIRS = 200_000


def simhash(text: str, shingle: int = 3, seed: int = 42) -> int:
    """The SimHash of the word shingles of a text, A to Z in lower case.

    A bit is set if it is set in more than half of the shingles' XXH64
    hashes. A text with fewer words is one shingle; one without words gives 0.
    """
    from xxhash import xxh64_intdigest

    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    grams = [words[i:] for i in range(shingle)] if len(words) >= shingle else [[w] for w in words]
    hashes = np.fromiter((xxh64_intdigest(g, seed) for g in map(b" ".join, zip(*grams))), "<u8")
    ones = np.zeros(64, "i8")
    for k in range(0, len(hashes), 4096):
        ones += np.unpackbits(hashes[k:k + 4096].view("u1").reshape(-1, 8), axis=1, bitorder="little").sum(0, "i8")
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def arrangements(budget: int) -> list[list[tuple[int, int]]]:
    """Orders of the bits of a fingerprint, each a list of (first bit, number of bits).

    The first two entries are the parts that linked fingerprints share.
    """
    def parts(bits: list[int]) -> list[list[int]]:
        return [list(map(int, p)) for p in np.array_split(bits, budget + 1)]

    def runs(bits: list[int]) -> list[tuple[int, int]]:
        cuts = [i for i in range(1, len(bits)) if bits[i] != bits[i - 1] + 1]
        return [(bits[a], b - a) for a, b in zip([0, *cuts], [*cuts, len(bits)])]

    out = []
    for own in parts(list(range(64))):
        rest = [b for b in range(64) if b not in own]
        for second in parts(rest):
            last = [b for b in rest if b not in second]
            out.append((len(own) + len(second), runs(own) + runs(second) + runs(last)))
    return out


def arrange(x: np.ndarray, runs: list[tuple[int, int]], back: bool = False) -> np.ndarray:
    """Put the bits of each fingerprint into another order, or back."""
    out, at = np.zeros_like(x), 64
    for first, n in runs:
        at -= n
        mask = np.uint64((1 << n) - 1)
        source, target = (at, first) if back else (first, at)
        out |= (x >> np.uint64(source) & mask) << np.uint64(target)
    return out


def _unite(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the components of a[i] and b[i]; a component's label is its smallest member."""
    while True:
        x, y = label[a], label[b]
        if (x == y).all():
            return label
        np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
        while (label[label] != label).any():
            label = label[label]


def trie_links(x: np.ndarray, shared: int, budget: int) -> tuple[np.ndarray, np.ndarray]:
    """Link fingerprints that share their first `shared` bits and differ in at most `budget` others.

    `x` is sorted and distinct. A node of the trie is a range of x. Returns a
    forest: each member of a component but the first, and the first.
    """
    label = np.arange(len(x))
    starts = np.flatnonzero(np.r_[True, x[1:] >> np.uint64(64 - shared) != x[:-1] >> np.uint64(64 - shared)])
    ends = np.r_[starts[1:], len(x)]
    many = ends - starts > 1
    none = np.zeros(many.sum(), "i8")
    stack = [(63 - shared, np.stack([starts[many], ends[many], starts[many], ends[many], none]))]
    ones: dict[int, np.ndarray] = {}
    while stack:
        bit, pairs = stack.pop()
        if pairs.shape[1] > MOST_PAIRS:
            half = pairs.shape[1] // 2
            stack += [(bit, pairs[:, half:]), (bit, pairs[:, :half])]
            continue
        if pairs.shape[1] > MOST_PAIRS // 20:
            # Two nodes that lie in one known component have nothing to add.
            change = np.cumsum(np.r_[0, label[1:] != label[:-1]])
            a0, a1, b0, b1, _ = pairs
            known = (change[a0] == change[a1 - 1]) & (change[b0] == change[b1 - 1]) & (label[a0] == label[b0])
            pairs = pairs[:, ~known]
        a0, a1, b0, b1, d = pairs
        single = (a1 - a0 == 1) & (b1 - b0 == 1)
        d = np.where(single, np.bitwise_count(x[a0] ^ x[b0]), d)
        near = (d + np.where(single, 0, bit + 1) <= budget)
        label = _unite(label, a0[near], b0[near])
        # A node whose members all lie within the budget is still joined with itself.
        go = ~single & ~(near & (a0 != b0)) & (d <= budget)
        if bit < 0 or not go.any():
            continue
        a0, a1, b0, b1, d = a0[go], a1[go], b0[go], b1[go], d[go]
        if bit not in ones:
            ones[bit] = np.r_[0, np.cumsum(x >> np.uint64(bit) & np.uint64(1), dtype="i8")]
        am, bm = a1 - (ones[bit][a1] - ones[bit][a0]), b1 - (ones[bit][b1] - ones[bit][b0])
        own = a0 == b0
        children = np.concatenate([
            np.stack([a0, am, bm, b1, d + 1]), np.stack([am, a1, b0, bm, d + 1])[:, ~own],
            np.stack([a0, am, b0, bm, d]), np.stack([am, a1, bm, b1, d])], axis=1)
        a0, a1, b0, b1, d = children
        stack.append((bit - 1, children[:, (a1 > a0) & (b1 > b0) & (d <= budget) & ((a0 != b0) | (a1 - a0 > 1))]))
    member = np.flatnonzero(label != np.arange(len(x)))
    return member, label[member]


def links(prints: DataFrame, budget: int = 3) -> DataFrame:
    """Links (src, dst) that connect all distinct fingerprints within `budget` bits.

    `prints` has a long column `fingerprint`. Within a trie the links form a
    forest, so a dense group gives as many links as it has members.
    """
    orders = arrangements(budget)

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column(0).to_numpy(zero_copy_only=False).view("u8")
            for k, (shared, runs) in enumerate(orders):
                y = arrange(x, runs)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(x), k, "i4")), pa.array((y >> np.uint64(64 - shared)).astype("i8")),
                     pa.array(y.view("i8"))], names=["trie", "head", "word"])

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = {"trie": np.zeros(0, "i4"), "head": np.zeros(0, "i8"), "word": np.zeros(0, "i8")}
        for batch in _with_end(batches):
            if batch is not None:
                rest = {c: np.concatenate([v, batch.column(c).to_numpy(zero_copy_only=False)]) for c, v in rest.items()}
                same = (rest["trie"] == rest["trie"][-1:]) & (rest["head"] == rest["head"][-1:])
                ready = len(same) - int(np.argmin(same[::-1])) if not same.all() else 0
            else:
                ready = len(rest["trie"])
            now, rest = {c: v[:ready] for c, v in rest.items()}, {c: v[ready:] for c, v in rest.items()}
            for k in np.unique(now["trie"]):
                shared, runs = orders[k]
                word = np.sort(now["word"][now["trie"] == k].view("u8"))
                member, first = trie_links(word, shared, budget)
                back = arrange(word, runs, back=True).view("i8")
                yield pa.RecordBatch.from_arrays([pa.array(back[member]), pa.array(back[first])], names=["src", "dst"])

    placed = prints.select("fingerprint").distinct().mapInArrow(spread, "trie int, head long, word long")
    n = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return placed.repartition(n, "trie", "head").sortWithinPartitions("trie", "head") \
        .mapInArrow(join, "src long, dst long").distinct()


def _with_end(batches: Iterator) -> Iterator:
    yield from batches
    yield None


def near_duplicates(docs: DataFrame, shingle: int = 3, budget: int = 3) -> DataFrame:
    """Group documents whose SimHashes are linked, directly or over others.

    Returns one row per input row: doc_id, fingerprint (long) and
    component_id, the smallest doc_id of the group. Null texts count as
    empty, and all texts without words have fingerprint 0 and are linked like
    others. Rows that repeat a doc_id share their group. An empty table gives
    an empty result; other columns are ignored.
    """
    shared_dir(docs.sparkSession)

    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(t, shingle) for t in texts.fillna("")], "u8").view("i8"))

    rows = docs.select("doc_id", fingerprint("text").alias("fingerprint"), F.spark_partition_id().alias("part")).checkpoint()
    prints = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    found = links(prints, budget).checkpoint()
    nodes = found.select(F.col("src").alias("id")).union(found.select("dst")).distinct()
    groups = connected_components(nodes, found).select(F.col("id").alias("fingerprint"), "component")
    named = prints.join(groups, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    names = named.groupBy("component").agg(F.min("first").alias("component_id"))
    # A fingerprint that many rows share meets its group once for each partition.
    near = rows.select("part", "fingerprint").distinct().join(
        named.join(names, "component").select("fingerprint", "component_id"), "fingerprint")
    return rows.join(near, ["part", "fingerprint"]).select("doc_id", "fingerprint", "component_id")
