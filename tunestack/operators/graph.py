"""Connected components and edit-distance candidate pairs on DataFrames.

Components use the alternating large-star / small-star rounds of Kiveris
et al. (2014): every round is one grouped min and one join, a node's
neighbour list is never collected, and the number of rounds grows with the
logarithm of the component size. Each round's edges are checkpointed to
the session's shared folder, which cuts the lineage so that a lost
executor only recomputes the last round.

Candidate pairs within a small edit distance use the segment filter of
PassJoin (Li et al., 2011): a string split into k + 1 segments keeps one
segment intact under k edits, so pairs only meet on an intact segment at a
nearby position. Only pairs that meet on a segment are compared, never all
titles of one artist against each other.

Where only the components of strings one edit apart are wanted, no pairs are
needed: strings are grouped by what is left when one character is masked or
deleted, and each links to the smallest string of its group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import shared_dir


def _canonical(edges: DataFrame) -> DataFrame:
    """Edges as (hi, lo) with hi > lo, duplicates and self-loops dropped."""
    return edges.select(F.greatest("src", "dst").alias("hi"), F.least("src", "dst").alias("lo")) \
        .filter(F.col("hi") != F.col("lo")).distinct()


def _large_star(e: DataFrame) -> DataFrame:
    both = e.select(F.col("hi").alias("u"), F.col("lo").alias("v")).unionByName(
        e.select(F.col("lo").alias("u"), F.col("hi").alias("v")))
    m = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    out = both.filter(F.col("v") > F.col("u")).join(m, "u").select(F.col("v").alias("hi"), F.col("m").alias("lo"))
    return out.filter(F.col("hi") != F.col("lo")).distinct()


def _small_star(e: DataFrame) -> DataFrame:
    m = e.groupBy("hi").agg(F.min("lo").alias("m"))
    to_min = e.join(m, "hi").select(F.col("lo").alias("hi"), F.col("m").alias("lo")).filter(
        F.col("hi") != F.col("lo"))
    own = m.select(F.col("hi"), F.col("m").alias("lo"))
    return to_min.unionByName(own).distinct()


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Component of every vertex: the smallest vertex id in it.

    vertices has column `id`, edges `src` and `dst` (same type as id).
    Returns (id, component).
    """
    shared_dir(vertices.sparkSession)
    e = _canonical(edges).checkpoint()
    n = e.count()
    while n:
        nxt = _small_star(_large_star(e)).checkpoint()
        changed = nxt.join(e, ["hi", "lo"], "left_anti").limit(1).count()
        m = nxt.count()
        e = nxt
        if not changed and m == n:
            break
        n = m
    comp = e.select(F.col("hi").alias("id"), F.col("lo").alias("component"))
    ids = vertices.select("id").distinct()
    return ids.join(comp, "id", "left").withColumn("component", F.coalesce("component", "id"))


def _segments(length, k: int):
    """Start and length of each of the k + 1 segments of a string of `length`.

    The first segments are length // (k + 1) long, the last length % (k + 1)
    segments one character longer.
    """
    base = F.floor(length / (k + 1)).cast("int")
    rem = (length % (k + 1)).cast("int")
    short = k + 1 - rem
    return [(F.lit(i) * base + F.greatest(F.lit(0), F.lit(i) - short),
             base + F.when(F.lit(i) >= short, 1).otherwise(0)) for i in range(k + 1)]


def edit_candidates(left: DataFrame, right: DataFrame, k: int) -> DataFrame:
    """Pairs of strings within edit distance k, compared within a group.

    left and right have columns `grp` and `s`; returns distinct
    (grp, s_left, s_right, distance) with distance <= k, counted over code
    points. Equal strings are included with distance 0.
    """
    ln = F.length("s")
    probes = left.select("grp", "s", ln.alias("n")).distinct()
    probes = probes.select("grp", "s", "n", F.inline(F.array(*[
        F.struct(F.lit(i).alias("seg"), F.substring(F.col("s"), pos + 1, size).alias("piece"))
        for i, (pos, size) in enumerate(_segments(F.col("n"), k))])))
    idx = right.select("grp", F.col("s").alias("t"), ln.alias("tn")).distinct()
    idx = idx.withColumn("n", F.explode(F.sequence(F.greatest(F.col("tn") - k, F.lit(0)), F.col("tn") + k)))
    # Some segment i is intact with at most i edits before it and k - i after it, which bounds its place from both ends.
    longer = F.col("tn") - F.col("n")
    idx = idx.select("grp", "t", "n", F.inline(F.array(*[
        F.struct(F.lit(i).alias("seg"), size.alias("size"),
                 F.greatest(pos - i, pos + longer - (k - i), F.lit(0)).cast("int").alias("first"),
                 F.least(pos + i, pos + longer + (k - i), F.col("tn") - size).cast("int").alias("last"))
        for i, (pos, size) in enumerate(_segments(F.col("n"), k))])))
    idx = idx.filter("first <= last").withColumn("q", F.explode(F.sequence("first", "last")))
    idx = idx.select("grp", "t", "n", "seg", F.substring(F.col("t"), F.col("q") + 1, F.col("size")).alias("piece"))
    # Each title has become many rows, which Spark's size estimates don't see: without the hint it may send them all to every task.
    pairs = probes.hint("merge").join(idx, ["grp", "n", "seg", "piece"]).select("grp", "s", "t").distinct()
    d = F.levenshtein("s", "t", k)
    return pairs.select("grp", F.col("s").alias("s_left"), F.col("t").alias("s_right"), d.alias("distance")) \
        .filter(F.col("distance") >= 0)


#: Patterns of longer strings are replaced by their digest, so that a long string does not multiply by its length.
LONGEST_PATTERN = 64


def one_edit_links(strings: DataFrame) -> DataFrame:
    """Links that connect strings of a group as all pairs at edit distance 1 would.

    strings has distinct non-null columns `grp` and `s`. Returns (grp, s, hub).
    Two strings of equal length are one edit apart when they agree after the
    same position is masked; otherwise the shorter one is the longer one with
    a character deleted. A string yields two patterns for each character, and
    rows never multiply with the size of a group.
    """
    def pattern(c):
        return F.when(F.length(c) > LONGEST_PATTERN, F.sha2(c, 256)).otherwise(c)

    def without(i, by):
        return pattern(F.concat(F.expr("s").substr(F.lit(1), i - 1), F.lit(by), F.expr("s").substr(i + 1, F.length("s"))))

    places = F.when(F.length("s") > 0, F.sequence(F.lit(1), F.length("s"))).otherwise(F.array().cast("array<int>"))

    def patterns(kind, by):
        return F.transform(places, lambda i: F.struct(F.lit(kind).alias("kind"), without(i, by).alias("pattern"),
                                                      F.lit(False).alias("whole")))

    own = F.array(F.struct(F.lit("deleted").alias("kind"), pattern(F.col("s")).alias("pattern"), F.lit(True).alias("whole")))
    rows = strings.select("grp", "s", F.inline(F.concat(own, patterns("masked", "\0"), patterns("deleted", ""))))
    # A pattern has at most one string for each place and letter, so its rows can meet in one task.
    same = Window.partitionBy("grp", "kind", "pattern")
    rows = rows.withColumns({"hub": F.min("s").over(same), "_whole": F.bool_or("whole").over(same)})
    # A deletion links strings only where the shorter string itself exists.
    return rows.filter("s != hub and (kind = 'masked' or _whole)").select("grp", "s", "hub").distinct()
