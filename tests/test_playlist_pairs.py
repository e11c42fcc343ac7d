"""Playlists that only meet on a few rare tracks are never compared in full."""

import random
from collections import Counter
from itertools import combinations

from tunestack.operators import similarity


def _ranked(spark, sets):
    freq = Counter(t for tracks in sets.values() for t in tracks)
    numbers = {t: i for i, t in enumerate(sorted(freq))}
    return spark.createDataFrame(
        [(p, len(tracks), numbers[t], freq[t], pos) for p, tracks in sets.items()
         for pos, t in enumerate(sorted(tracks, key=lambda t: (freq[t], numbers[t])), 1)],
        "playlist long, size long, track long, freq long, pos long")


def test_candidates_share_enough_of_their_prefixes(spark):
    rng = random.Random(7)
    sets = {p: {f"common {k} {rng.randrange(5)}" for k in range(60)} for p in range(30)}
    for a, b in combinations(sets, 2):  # one rare track for each pair
        sets[a].add(f"rare {a} {b}")
        sets[b].add(f"rare {a} {b}")
    sets[30] = set(sorted(sets[4])[:70])
    sets[31] = set(sorted(sets[9])[:46])
    similar = {(a, b) for a, b in combinations(sets, 2) if 2 * len(sets[a] & sets[b]) >= len(sets[a] | sets[b])}
    assert similar == {(4, 30), (9, 31)}
    found = {(r.a, r.b) for r in similarity._candidates(_ranked(spark, sets), 0.5).collect()}
    assert found >= similar
    assert len(found) <= 4
