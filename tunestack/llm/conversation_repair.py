"""Repairing the structure of conversations at the least cost.

A sound conversation has an optional system turn and then pairs of a user and an
assistant turn, or no turn at all. The edits are to keep a turn, give it another
role, delete it or insert an empty one. What has been read of a sound
conversation is one of four states, so the least cost of repairing the rest is a
vector of four numbers.

The turns are cut into blocks of about the square root of the longest
conversation, one byte for each turn. Going backward over the blocks, only the
vector at the end of each block is stored. Going forward, each block's own
vectors are computed again from it, and the walk takes, of the edits that keep to
the least cost, the one whose initial comes first. A task holds one block at a
time, however long a conversation is; only narrow rows, without text, take part.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import shared_dir

WHITE = " \t\n\v\f\r"
#: States: nothing yet, after the system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The state after the turn that a state asks for, which is what an inserted or rerolled turn becomes.
NEXT = (USER, USER, ASSISTANT, USER)
NEVER = 1 << 40
RECAST, DELETE, INSERT, UNFINISHED = 3, 4, 3, 3
FAULTS = ["none", "blank", "duplicate", "truncated"]
EDITS = {"D": "delete", "I": "insert", "K": "keep", "R": "rerole"}


def _with_inserts(costs: list[int]) -> tuple[int, ...]:
    for _ in range(3):
        costs = [min(c, INSERT + costs[NEXT[s]]) for s, c in enumerate(costs)]
    return tuple(costs)


#: Costs when no turn is left: a conversation may end at the start or after an assistant turn.
END = _with_inserts([0, NEVER, NEVER, 0])


def _edits(state: int, code: int) -> list[tuple[str, int, int]]:
    """The edits of a turn in a state: initial, cost and the state that follows.

    A code is 4 times the role (0 other, 1 system, 2 user, 3 assistant) plus the
    fault (as in FAULTS).
    """
    role, fault = divmod(code, 4)
    found = [("D", DELETE, state)]
    if fault not in (1, 2):
        extra = UNFINISHED if fault == 3 else 0
        if role and (role == NEXT[state] or (role, state) == (SYSTEM, START)):
            found.append(("K", extra, role))
        found.append(("R", RECAST + extra, NEXT[state]))
    return found


@lru_cache(maxsize=1 << 16)
def _before(after: tuple[int, ...], code: int) -> tuple[tuple[int, ...], int]:
    """The costs before a turn, given those after it, less their minimum; and that minimum.

    The differences within a vector are small, so few vectors occur.
    """
    costs = _with_inserts([min(cost + after[to] for _, cost, to in _edits(s, code)) for s in range(4)])
    least = min(costs)
    return tuple(c - least for c in costs), least


@lru_cache(maxsize=1 << 16)
def _step(state: int, code: int, here: tuple[int, ...], least: int, after: tuple[int, ...]) -> tuple[str, int]:
    """The first edits, by their initials, that keep to the least cost: up to and with that of the turn."""
    done = ""
    while True:
        left = here[state] + least
        options = [(e, to) for e, cost, to in _edits(state, code) if cost + after[to] == left]
        if INSERT + here[NEXT[state]] + least == left:
            options.append(("I", NEXT[state]))
        edit, state = min(options)
        done += edit
        if edit != "I":
            return done, state


def walk_back(codes: bytes, after: tuple[int, ...]) -> tuple[int, ...]:
    """The costs before a block of turns, given those after it, less their minimum."""
    for code in reversed(codes):
        after, _ = _before(after, code)
    return after


def walk_on(codes: bytes, after: tuple[int, ...], state: int) -> tuple[list[str], int]:
    """The edits for each turn of a block, inserts before it included, and the state after it."""
    vectors, least = [after], []
    for code in reversed(codes):
        vector, low = _before(vectors[-1], code)
        vectors.append(vector)
        least.append(low)
    edits = []
    for i, code in enumerate(codes):
        k = len(codes) - i
        done, state = _step(state, code, vectors[k], least[k - 1], vectors[k - 1])
        edits.append(done)
    return edits, state


def _trimmed(text: Column) -> Column:
    return F.trim(text, F.lit(WHITE))


def _coded(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The turns with `place`, a unique number in table order; and, without text, `code`, their role and first fault."""
    role, text = (F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text"))
    rows = turns.filter("conv_id is not null").select(
        "conv_id", F.col("turn").cast("long").alias("turn"), role, text).withColumns({
            "place": F.monotonically_increasing_id(),
            "sha": F.unhex(F.sha2(F.concat(F.char_length("role").cast("string"), F.lit(":"), "role", "text"), 256))}).checkpoint()
    order = F.struct("turn", "place")  # null turns come first
    first = rows.groupBy("conv_id", "sha").agg(F.min(order).alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    last = F.right(_trimmed(F.col("text")), F.lit(1))
    found = rows.select("conv_id", "turn", "place", "role", last.alias("last"), "sha").join(
        first.drop("n"), ["conv_id", "sha"], "left")
    fault = F.when(F.col("last") == "", 1).when(order > F.col("first"), 2).when(~F.col("last").isin(".", "!", "?"), 3).otherwise(0)
    role = F.coalesce(F.array_position(F.array(*map(F.lit, "sua")), F.left("role", F.lit(1))), F.lit(0))
    return rows, found.select("conv_id", "turn", "place", (role * 4 + fault).cast("int").alias("code"))


def _blocks(coded: DataFrame) -> DataFrame:
    """The turns in order, cut into blocks: their codes and places, one byte and eight for each turn."""
    longest = coded.groupBy("conv_id").count().agg(F.max("count")).first()[0] or 0
    size = max(int(longest ** 0.5), 16)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, number, rest = TaskContext.get().partitionId(), 0, None
        for batch in filter(len, batches):
            rest = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            starts = np.flatnonzero(np.r_[True, rest["conv_id"].to_numpy()[1:] != rest["conv_id"].to_numpy()[:-1]])
            own = np.arange(len(rest)) - np.repeat(starts, np.diff(np.r_[starts, len(rest)]))
            edges = np.flatnonzero(own % size == 0)
            yield _rows(rest[:edges[-1]], edges, part, number)
            number, rest = number + len(edges) - 1, rest[edges[-1]:]
        if rest is not None:
            yield _rows(rest, np.array([0, len(rest)]), part, number)

    def _rows(turns: pd.DataFrame, edges: np.ndarray, part: int, number: int) -> pd.DataFrame:
        codes, places, ids = turns["code"].to_numpy("u1").tobytes(), turns["place"].to_numpy("i8"), turns["conv_id"].to_numpy()
        return pd.DataFrame([(ids[a], part, number + i, codes[a:b], places[a:b]) for i, (a, b) in enumerate(zip(edges, edges[1:]))],
                            columns=["conv_id", "part", "number", "codes", "places"])

    return coded.repartitionByRange("conv_id", "turn", "place").sortWithinPartitions("conv_id", "turn", "place") \
        .select("conv_id", "place", "code") \
        .mapInPandas(cut, "conv_id long, part int, number int, codes binary, places array<long>").checkpoint()


def _edited(blocks: DataFrame) -> DataFrame:
    """One row for each edit: conv_id, step (from 0), edit, role (that of the turn after the edit) and place."""
    def back(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        conv_id = costs = None
        for batch in batches:
            ends = []
            for own, codes in zip(batch["conv_id"], batch["codes"]):
                if own != conv_id:
                    conv_id, costs = own, END
                ends.append(costs)
                costs = walk_back(codes, costs)
            yield batch[["conv_id", "part", "number"]].assign(costs=ends)

    def on(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        conv_id, state, step = None, START, 0
        for batch in batches:
            rows = []
            for own, codes, places, costs, last in zip(*(batch[c] for c in ("conv_id", "codes", "places", "costs", "last"))):
                if own != conv_id:
                    conv_id, state, step = own, START, 0
                at = state
                edits, state = walk_on(codes, tuple(costs.tolist()), state)
                if last:  # what the end still asks for
                    edits.append("I" * (END[state] // INSERT))
                for i, done in enumerate(edits):
                    for edit in done:
                        place = places[i] if edit != "I" else None
                        if edit == "K":
                            at = codes[i] // 4
                        elif edit != "D":
                            at = NEXT[at]
                        rows.append((own, step, edit, at if edit != "D" else 0, place))
                        step += 1
            yield pd.DataFrame(rows, columns=["conv_id", "step", "edit", "role", "place"]).astype({"place": "Int64"})

    order = ["conv_id", "part", "number"]
    stored = blocks.select(*order, "codes").repartition("conv_id").sortWithinPartitions(
        "conv_id", F.desc("part"), F.desc("number")).mapInPandas(back, "conv_id long, part int, number int, costs array<long>")
    last = blocks.groupBy("conv_id").agg(F.max(F.struct("part", "number")).alias("end"))
    whole = blocks.join(stored, order).join(last, "conv_id").withColumn("last", F.struct("part", "number") == F.col("end"))
    return whole.select(*order, "codes", "places", "costs", "last").repartition("conv_id").sortWithinPartitions(*order) \
        .mapInPandas(on, "conv_id long, step long, edit string, role int, place long")


def repair(turns: DataFrame) -> DataFrame:
    """Edit conversations so that they alternate between user and assistant, at the least cost.

    `turns` has conv_id (whole numbers), turn, role and text. The turns of a
    conversation follow `turn`, nulls first; those with the same number keep
    their order in the table. A null role or text counts as one space. Roles are told apart by their
    first letter: s, u or a.

    The first fault of a turn counts: blank (only white space), duplicate (an
    earlier turn has the same role and text) or truncated (it doesn't end in a
    full stop, exclamation or question mark). Blank and duplicate turns must go.
    Deleting costs 4, another role or an inserted turn 3, and a truncated turn
    that stays 3. Of the cheapest repairs the one counts whose edits, written by
    their initials (D, I, K, R), come first in ASCII.

    Returns one row per edit: conv_id, step (from 0), edit (delete, insert, keep
    or rerole), cost, turn, role (after the edit; null if deleted), text,
    old_role and fault. An inserted turn has a role and an empty text, and nulls
    for what it replaces. Repeated rows are turns of their own; rows without a conv_id are
    left out; other columns are ignored; an empty table gives an empty result.
    """
    shared_dir(turns.sparkSession)
    rows, coded = _coded(turns)
    coded = coded.checkpoint()
    edits = _edited(_blocks(coded)).checkpoint()
    fault = F.element_at(F.array(*map(F.lit, FAULTS)), F.col("code") % 4 + 1)
    texts = rows.select("place", "turn", F.col("role").alias("old_role"), "text").join(
        coded.select("place", fault.alias("fault")), "place")
    roles = F.element_at(F.array(*map(F.lit, ["system", "user", "assistant"])), F.when(F.col("role") > 0, F.col("role")))
    out = edits.join(texts, "place", "left")
    edit = F.create_map(*[F.lit(x) for pair in EDITS.items() for x in pair])[F.col("edit")]
    cost = F.when(F.col("edit") == "D", DELETE).otherwise(
        F.when(F.col("edit") == "K", 0).otherwise(RECAST) + F.when(F.col("fault") == "truncated", UNFINISHED).otherwise(0))
    return out.select(
        "conv_id", "step", edit.alias("edit"), cost.alias("cost"), "turn",
        F.when(F.col("edit") == "K", F.col("old_role")).when(F.col("edit") == "D", None).otherwise(roles).alias("role"),
        F.when(F.col("edit") == "I", "").otherwise(F.col("text")).alias("text"), "old_role", "fault")


def summaries(edits: DataFrame) -> DataFrame:
    """What `repair` did, one row per conversation.

    gaps counts the numbers missing between the first and the last turn; blank,
    duplicate and truncated count faults; illegal counts neighbouring turns
    that may not follow each other, before the repair; cost is that of all edits
    and audit their initials in order. repaired_sha256 is a digest of the repaired
    turns, as lines `role:text`. The turns of a conversation pass through one
    task in order, but are never held together.
    """
    initials = {name: letter for letter, name in EDITS.items()}
    counted = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]

    def told(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        conv_id = now = None
        done: list[tuple] = []

        def finish() -> None:
            if now:
                n = now["counts"]
                n["gaps"] = now["last"] - now["first"] + 1 - now["numbers"] if now["numbers"] else 0
                done.append((conv_id, *(n[c] for c in counted), "".join(now["audit"]), now["digest"].hexdigest()))

        for batch in batches:
            for row in batch.itertuples(index=False):
                if row.conv_id != conv_id:
                    finish()
                    conv_id, now = row.conv_id, {"counts": dict.fromkeys(counted, 0), "audit": [], "digest": sha256(), "numbers": 0,
                                                 "last": None, "role": None, "any": False}
                n = now["counts"]
                n["cost"] += row.cost
                now["audit"].append(initials[row.edit])
                if row.edit != "delete":
                    now["digest"].update(f"{chr(10) * now['any']}{row.role}:{row.text}".encode())
                    now["any"] = True
                if row.edit == "insert":
                    continue
                if row.fault != "none":
                    n[row.fault] += 1
                if now["role"] is not None:
                    n["illegal"] += now["role"] + row.old_role[:1] not in ("su", "ua", "au")
                now["role"] = row.old_role[:1]
                if not pd.isna(row.turn) and row.turn != now["last"]:
                    if not now["numbers"]:
                        now["first"] = int(row.turn)
                    now["numbers"], now["last"] = now["numbers"] + 1, int(row.turn)
            yield pd.DataFrame(done, columns=names)
            done.clear()
        finish()
        yield pd.DataFrame(done, columns=names)

    names = ["conv_id", *counted, "audit", "repaired_sha256"]
    return edits.repartition("conv_id").sortWithinPartitions("conv_id", "step").mapInPandas(
        told, "conv_id long, " + "".join(f"{c} long, " for c in counted) + "audit string, repaired_sha256 string")
