"""Conversation repair against an exhaustive search, on turns made up for the test."""

import random
import re
from hashlib import sha256

from pyspark.sql import functions as F

from tunestack.llm import conversation_repair as cr

SOUND = re.compile(r"s?(ua)+|")
STARTS = re.compile(r"s?(ua)*u?")


def faults_of(turns):
    seen, out = set(), []
    for role, text in turns:
        bare = text.strip(" \t\n\v\f\r")
        out.append("blank" if not bare else "duplicate" if (role, text) in seen
                   else "truncated" if bare[-1] not in ".!?" else "none")
        seen.add((role, text))
    return out


def cheapest(turns):
    """The least (cost, audit, repaired turns), by trying all edits."""
    faults = faults_of(turns)
    best = {}

    def walk(i, initials, cost, audit, inserts):
        # What follows depends on the last role alone.
        if not STARTS.fullmatch(initials):
            return []
        key = (i, initials[-2:] if len(initials) > 1 else initials, inserts)
        if key in best:
            return [(cost + c, audit + a, t) for c, a, t in best[key]]
        found = []
        if i == len(turns):
            if SOUND.fullmatch(initials):
                found.append((0, "", []))
        else:
            role, text = turns[i]
            found += [(4 + c, "D" + a, t) for c, a, t in walk(i + 1, initials, 0, "", 0)]
            if faults[i] not in ("blank", "duplicate"):
                extra = 3 * (faults[i] == "truncated")
                found += [(extra + c, "K" + a, [(role, text), *t]) for c, a, t in walk(i + 1, initials + (role[:1] or "?"), 0, "", 0)]
                for new in ("user", "assistant"):
                    found += [(3 + extra + c, "R" + a, [(new, text), *t]) for c, a, t in walk(i + 1, initials + new[0], 0, "", 0)]
        if inserts < 3:
            for new in ("user", "assistant"):
                found += [(3 + c, "I" + a, [(new, ""), *t]) for c, a, t in walk(i, initials + new[0], 0, "", inserts + 1)]
        best[key] = [min(found, key=lambda f: f[:2])] if found else []
        return [(cost + c, audit + a, t) for c, a, t in best[key]]

    return walk(0, "", 0, "", 0)[0]


def conversations():
    rng = random.Random(3)
    texts = ["Fine.", "Really?", "cut off", " \n", "", "Yes!", "Two. words", "Fine. "]
    roles = ["user", "assistant", "user", "assistant", "system", "tool", ""]
    out = {i: [(rng.choice(roles), rng.choice(texts)) for _ in range(rng.randrange(1, 9))] for i in range(250)}
    out[1000] = [(rng.choice(roles), f"{rng.choice(texts)}{k % 50}.") for k in range(700)]
    return out


def test_repairs_are_the_cheapest_and_first_in_ascii(spark):
    given = conversations()
    rows = [(i, k, role, text, "x") for i, turns in given.items() for k, (role, text) in enumerate(turns)]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, fault string")
    edits = cr.repair(df.repartition(5, "turn")).checkpoint()
    found = {r.conv_id: r for r in cr.summaries(edits).collect()}
    assert found.keys() == given.keys()
    for i, turns in given.items():
        cost, audit, repaired = cheapest(turns)
        r = found[i]
        assert (r.cost, r.audit) == (cost, audit), (i, turns)
        assert r.repaired_sha256 == sha256("\n".join(f"{a}:{b}" for a, b in repaired).encode()).hexdigest()
        faults = faults_of(turns)
        assert [r.blank, r.duplicate, r.truncated] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        pairs = [a[0][:1] + b[0][:1] for a, b in zip(turns, turns[1:])]
        assert r.illegal == sum(p not in ("su", "ua", "au") for p in pairs)
    kept = edits.filter("conv_id = 1000 and edit != 'delete'").orderBy("step").collect()
    assert [(r.role, r.text) for r in kept] == cheapest(given[1000])[2]


def test_nulls_repeated_rows_and_gaps(spark):
    rows = [(1, None, "user", "First."), (1, 4, "assistant", "Last."), (1, 1, None, None), (1, 4, "assistant", "Last."),
            (2, None, "user", "Alone."), (None, 0, "user", "Lost.")]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").coalesce(1)
    found = {r.conv_id: r for r in cr.summaries(cr.repair(df)).collect()}
    assert found.keys() == {1, 2}
    assert (found[1].gaps, found[1].blank, found[1].duplicate, found[1].audit) == (2, 1, 1, "KDKD")
    assert (found[2].gaps, found[2].cost, found[2].audit) == (0, 3, "KI")


def test_no_conversations(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert cr.summaries(cr.repair(none)).count() == 0


def test_turns_of_one_number_keep_their_order(spark):
    rows = [(1, 0, "user", "b."), (1, 0, "assistant", "a."), (1, 0, "user", "a.")]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").coalesce(1)
    assert [r.text for r in cr.repair(df).filter(F.col("edit") != "insert").orderBy("step").collect()] == ["b.", "a.", "a."]
