"""Components of strings one edit apart, against all pairs."""

import itertools
import random

from tests.pyref import UnionFind, levenshtein
from tunestack.operators import graph


def test_links_connect_what_pairs_connect(spark):
    """Short strings of few letters, one group with most of them, and long strings; made up for the test."""
    rng = random.Random(2)
    long = "".join(rng.choices("ab ", k=150))
    strings = {(0, "".join(rng.choices("abcd🙂", k=rng.randrange(0, 9)))) for _ in range(250)}
    strings |= {(1, s) for s in ("", "a", "ab", "cb", "abcd", "bcde", long, long[:70] + "x" + long[71:], long[1:], "x" + long[2:])}
    want, found = UnionFind(), UnionFind()
    for (g, s), (h, t) in itertools.combinations(sorted(strings), 2):
        if g == h and abs(len(s) - len(t)) < 2 and levenshtein(s, t) == 1:
            want.union((g, s), (h, t))
    links = graph.one_edit_links(spark.createDataFrame(sorted(strings), "grp int, s string")).collect()
    for r in links:
        found.union((r.grp, r.s), (r.grp, r.hub))

    def parts(uf):
        out = {}
        for v in strings:
            out.setdefault(uf.find(v), set()).add(v)
        return {frozenset(p) for p in out.values()}

    assert parts(found) == parts(want)
    assert len(parts(want)) > 5
