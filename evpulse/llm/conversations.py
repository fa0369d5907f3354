"""Repairs damaged conversations with the cheapest edits, so that user and assistant take turns.

A repaired conversation has an optional system turn, then pairs of a user and an assistant turn, or it is empty. Method:
Hirschberg's divide and conquer. What has been written so far is in one of four states. Costs of reaching each state from
the front meet costs of going on from it to the end in the middle of the conversation; the best crossing splits it in two,
and both halves are solved alike, so no table of all turns and states is kept.

Long conversations are split over tasks in the same way: each block of turns tells the cost from every state to every other,
crossings of the blocks follow from these few numbers, and every block is then solved on its own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evpulse.llm.common import checkpointed, whole_groups

#: Costs of edits: keep, give another role, delete, insert an empty turn. A truncated turn that stays costs TRUNCATED more.
COSTS, TRUNCATED = {"K": 0, "R": 1, "D": 2, "I": 5}, 5
#: States: nothing written yet, after the system turn, after a user, after an assistant. A turn leads from one to the next.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
ROLES = {"u": "user", "a": "assistant"}
#: Turns of a conversation that one task solves at once: two to the power of this number.
BLOCK_BITS = 12
BLANK = r"^[\x20\x09-\x0D]*$"
UNFINISHED = r"[^.!?\x20\x09-\x0D][\x20\x09-\x0D]*\z"
#: From a state to a state: the least cost, and a number or text that orders the edits of equal cost.
Step = dict[tuple[int, int], tuple[int, str | int]]


def missing(state: int) -> str:
    """The role that an inserted or changed turn takes."""
    return "a" if state == USER else "u"


@cache
def turn_step(role: str, must_go: bool, truncated: bool) -> Step:
    """What a turn may become, with up to two turns inserted before it."""
    step: Step = {}
    for state in range(4):
        at, inserted = state, ""
        for _ in range(3):
            ways = [("D", at)]
            if not must_go:
                ways.append(("R", NEXT[at, missing(at)]))
                if (at, role) in NEXT:
                    ways.append(("K", NEXT[at, role]))
            for edit, to in ways:
                cost = COSTS["I"] * len(inserted) + COSTS[edit] + TRUNCATED * (truncated and edit != "D")
                step[state, to] = min(step.get((state, to), (1 << 40, "")), (cost, inserted + edit))
            at, inserted = NEXT[at, missing(at)], inserted + "I"
    return step


#: After the last turn: what must be inserted to end with an assistant turn, or with nothing.
END: Step = {(START, START): (0, ""), (ASSISTANT, START): (0, ""), (USER, START): (COSTS["I"], "I"), (SYSTEM, START): (2 * COSTS["I"], "II")}


def reach(steps: list[Step], enter: int) -> dict[int, tuple[int, int]]:
    """The least cost of reaching each state, and the rank of the least edits with that cost.

    Edits up to a turn end with that turn's own, so none of them begins another and ranks decide all later ties.
    """
    found = {enter: (0, 0)}
    for step in steps:
        best: dict[int, tuple] = {}
        for (a, b), (cost, edits) in step.items():
            if a in found:
                way = (found[a][0] + cost, found[a][1], edits)
                if b not in best or way < best[b]:
                    best[b] = way
        ranked = sorted(best, key=lambda b: best[b][1:])
        found = {b: (best[b][0], rank) for rank, b in enumerate(ranked)}
    return found


def remaining(steps: list[Step], leave: int) -> dict[int, int]:
    """The least cost from each state to ``leave``."""
    found = {leave: 0}
    for step in reversed(steps):
        best: dict[int, int] = {}
        for (a, b), (cost, _) in step.items():
            if b in found:
                best[a] = min(best.get(a, 1 << 60), cost + found[b])
        found = best
    return found


def crossings(steps: list[Step], enter: int, leave: int) -> list[int]:
    """The state before each step and after the last one, on the cheapest way; of several, the one with the least edits."""
    if len(steps) < 2:
        return [enter, leave][: len(steps) + 1]
    middle = len(steps) // 2
    front, back = reach(steps[:middle], enter), remaining(steps[middle:], leave)
    cross = min((cost + back[s], rank, s) for s, (cost, rank) in front.items() if s in back)[2]
    return crossings(steps[:middle], enter, cross)[:-1] + crossings(steps[middle:], cross, leave)


def marked_turns(conversations: DataFrame) -> DataFrame:
    """All turns with their place ``at``, which grows within a conversation, and their first fault, if any."""
    filled = lambda c: F.coalesce(c, F.lit(" ")).alias(c)
    order = ["conv_id", "turn", "role", "text"]
    turns = conversations.select("conv_id", "turn", filled("role"), filled("text")).repartitionByRange(*order).sortWithinPartitions(*order)
    turns = checkpointed(turns.withColumn("at", F.monotonically_increasing_id()))
    first = turns.groupBy("conv_id", "role", "text").agg(F.min("at").alias("kept"), F.count("*").alias("n")).where("n > 1")
    first = first.select(F.struct("conv_id", "role", "text").alias("same"), "kept")
    marked = turns.join(first, F.struct("conv_id", "role", "text").eqNullSafe(F.col("same")), "left")
    fault = F.when(F.col("text").rlike(BLANK), "blank").when(F.col("at") > F.col("kept"), "duplicate").when(F.col("text").rlike(UNFINISHED), "truncated")
    return marked.select("conv_id", "turn", "role", "text", "at", fault.alias("fault"))


def steps_of(turns: list[dict]) -> list[Step]:
    return [turn_step(t["role"], t["fault"] in ("blank", "duplicate"), t["fault"] == "truncated") for t in turns]


def edited_turns(turns: DataFrame) -> DataFrame:
    """``turns`` (from ``marked_turns``) with the cheapest edits.

    edits has a letter for each edit: what is inserted before the turn, the turn's own edit, and, after the last turn, what is
    inserted at the end. roles has the first letter of the role that each one gives, or ``-`` for a deleted turn.
    """
    turn = F.struct("at", F.substring("role", 1, 1).alias("role"), "fault")
    blocks = turns.groupBy("conv_id", F.shiftright("at", BLOCK_BITS).alias("block")).agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    blocks = checkpointed(blocks)
    several = blocks.groupBy("conv_id").agg(F.count("*").alias("n")).where("n > 1").select(F.struct("conv_id").alias("long"))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for conv, block, turns in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "block", "turns"))):
                steps = steps_of(turns)
                rows = [(a, b, *way) for a in range(4) for b, way in reach(steps, a).items()]
                columns = [pa.array([x] * len(rows), batch.schema.field(c).type) for c, x in (("conv_id", conv), ("block", block))]
                yield pa.RecordBatch.from_arrays([*columns, *(pa.array(c, pa.int64()) for c in zip(*rows))], names=["conv_id", "block", "a", "b", "cost", "rank"])

    def cross(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["conv_id"]):
            rows = zip(*(table[c].to_pylist() for c in ("conv_id", "block", "a", "b", "cost", "rank")))
            for conv, mine in groupby(rows, lambda r: r[0]):
                blocks = [(block, {r[2:4]: r[4:] for r in group}) for block, group in groupby(mine, lambda r: r[1])]
                states = crossings([*(step for _, step in blocks), END], START, START)
                leave = [*states[1 : len(blocks)], None]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([conv] * len(blocks), table.schema.field("conv_id").type), pa.array([b for b, _ in blocks]), pa.array(states[: len(blocks)], pa.int32()), pa.array(leave, pa.int32())],
                    names=["conv_id", "block", "enter", "leave"])

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places, edits, roles = [], [], []
            for turns, enter, leave in zip(*(batch.column(c).to_pylist() for c in ("turns", "enter", "leave"))):
                steps = steps_of(turns) + [END] * (leave is None)
                states = crossings(steps, enter or START, leave or START)
                ways = [step[way][1] for step, way in zip(steps, zip(states, states[1:]))]
                if leave is None:
                    ways[-2:] = ["".join(ways[-2:])]
                for turn, state, way in zip(turns, states, ways):
                    new = ""
                    for edit in way:
                        role = "-" if edit == "D" else turn["role"] if edit == "K" else missing(state)
                        state = NEXT.get((state, role), state)
                        new += role
                    places.append(turn["at"])
                    edits.append(way)
                    roles.append(new)
            yield pa.RecordBatch.from_arrays([pa.array(places, pa.int64()), pa.array(edits, pa.string()), pa.array(roles, pa.string())], names=["at", "edits", "roles"])

    kind = dict(turns.dtypes)["conv_id"]
    same = F.struct("conv_id").eqNullSafe(F.col("long"))
    measured = blocks.join(several, same, "left_semi").mapInArrow(measure, f"conv_id {kind}, block long, a long, b long, cost long, rank long")
    crossed = measured.repartition("conv_id").sortWithinPartitions("conv_id", "block").mapInArrow(cross, f"conv_id {kind}, block long, enter int, leave int")
    crossed = crossed.select(F.struct("conv_id", "block").alias("which"), "enter", "leave")
    solved = blocks.join(crossed, F.struct("conv_id", "block").eqNullSafe(F.col("which")), "left").select("turns", "enter", "leave")
    return turns.join(solved.mapInArrow(solve, "at long, edits string, roles string"), "at")


def repaired_turns(conversations: DataFrame) -> DataFrame:
    """(conv_id, at, role, text) of all turns after the repair; ``at`` orders them. Inserted turns have an empty text.

    Takes (conv_id, turn, role, text); other columns are ignored. Turns are ordered by turn, nulls first, then role and text.
    A null role or text counts as one space. Turns without text and repeated ones are deleted. Turns with a null conv_id form
    one conversation. A conversation may end up empty and then has no rows.
    """
    turns = edited_turns(marked_turns(conversations))
    each = turns.select("*", F.posexplode(F.arrays_zip(F.split("edits", "").alias("edit"), F.split("roles", "").alias("new"))).alias("nr", "x")).where("x.new <> '-'")
    role = F.when(F.col("x.edit") == "K", F.col("role")).when(F.col("x.new") == "u", ROLES["u"]).otherwise(ROLES["a"])
    text = F.when(F.col("x.edit") == "I", "").otherwise(F.col("text"))
    return each.select("conv_id", F.struct("at", "nr").alias("at"), role.alias("role"), text.alias("text"))


def repair_reports(conversations: DataFrame) -> DataFrame:
    """One row per conversation with its faults, the edits that repair it, and a hash of the repaired text.

    gaps counts missing turn numbers; blank, duplicate and truncated count turns by their first fault; illegal counts
    neighbours whose roles don't follow each other. audit lists the edits in order: K keep, R change the role, D delete,
    I insert. repaired_sha256 is the hash of ``role:text`` lines. Such a hash takes a conversation's turns one after another,
    so they pass through one task as a stream; none is held longer than needed. Odd rows are treated as in ``repaired_turns``.
    """
    turns = edited_turns(marked_turns(conversations))
    faults = ("blank", "duplicate", "truncated")
    counts = ("gaps", *faults, "illegal", "cost")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current: tuple | None = None
        out: list[tuple] = []

        def finish() -> None:
            gaps = last - low + 1 - distinct if distinct else 0
            out.append((*current, gaps, *(n[f] for f in faults), n["illegal"], n["cost"], "".join(audit), text.hexdigest()))

        def rows() -> pa.RecordBatch:
            columns = list(zip(*out)) or [()] * 9
            kinds = [source, *[pa.int64()] * len(counts), pa.string(), pa.string()]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["conv_id", *counts, "audit", "repaired_sha256"])

        for batch in batches:
            source = batch.schema.field("conv_id").type
            for conv, turn, role, words, fault, edits, roles in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "turn", "role", "text", "fault", "edits", "roles"))):
                if current != (conv,):
                    if current:
                        finish()
                    current, n, audit, text = (conv,), dict.fromkeys((*faults, "illegal", "cost"), 0), [], hashlib.sha256()
                    before, low, last, distinct, line = None, turn, None, 0, ""
                if turn is not None and turn != last:
                    low, last, distinct = turn if last is None else low, turn, distinct + 1
                if fault:
                    n[fault] += 1
                n["illegal"] += before is not None and before + role[:1] not in ("su", "ua", "au")
                before = role[:1]
                audit.append(edits)
                for edit, new in zip(edits, roles):
                    n["cost"] += COSTS[edit] + TRUNCATED * (fault == "truncated" and edit in "KR")
                    if edit != "D":
                        text.update(f"{line}{role if edit == 'K' else ROLES[new]}:{'' if edit == 'I' else words}".encode())
                        line = "\n"
            if out:
                yield rows()
                out.clear()
        if current:
            finish()
            yield rows()

    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "at")
    return ordered.mapInArrow(run, f"conv_id {dict(turns.dtypes)['conv_id']}, " + ", ".join(f"{c} long" for c in counts) + ", audit string, repaired_sha256 string")
