"""Repaired conversations against a search through all edits. All turns here are made up for the test."""

import hashlib
import random
import re
from functools import cache

import pytest
from evpulse.llm import conversations
from evpulse.llm.conversations import repair_reports, repaired_turns


def plain_report(turns: list[tuple]) -> tuple:
    """(gaps, blank, duplicate, truncated, illegal, cost, audit, hash) by trying every edit everywhere."""
    turns = sorted(((t, " " if r is None else r, " " if x is None else x) for t, r, x in turns), key=lambda t: (t[0] is not None, t[0] or 0, t[1:]))
    faults, seen = [], set()
    for _, role, text in turns:
        last = re.sub(r"[\x20\x09-\x0D]", "", text)[-1:]
        faults.append("blank" if not last else "duplicate" if (role, text) in seen else "truncated" if last not in ".!?" else None)
        seen.add((role, text))

    @cache
    def best(i: int, roles: str, inserted: int) -> tuple | None:
        """The rest's (cost, audit, lines); ``roles`` is what of the written roles matters for the next."""
        ways = []
        if i == len(turns) and roles in ("", "a"):
            ways.append((0, "", ()))
        new = "a" if roles == "u" else "u"
        full = {"u": "user", "a": "assistant"}[new]
        if inserted < 3 and (rest := best(i, new, inserted + 1)):
            ways.append((rest[0] + 5, "I" + rest[1], (f"{full}:", *rest[2])))
        if i < len(turns):
            _, role, text = turns[i]
            more = 5 * (faults[i] == "truncated")
            if rest := best(i + 1, roles, 0):
                ways.append((rest[0] + 2, "D" + rest[1], rest[2]))
            if faults[i] not in ("blank", "duplicate"):
                if rest := best(i + 1, new, 0):
                    ways.append((rest[0] + 1 + more, "R" + rest[1], (f"{full}:{text}", *rest[2])))
                if (role[:1] == new or role[:1] == "s" and roles == "") and (rest := best(i + 1, role[:1], 0)):
                    ways.append((rest[0] + more, "K" + rest[1], (f"{role}:{text}", *rest[2])))
        return min(ways, default=None)

    cost, audit, lines = best(0, "", 0)
    numbers = {t for t, _, _ in turns if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    return gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest()


@pytest.fixture(scope="module")
def turns() -> dict[int | None, list[tuple]]:
    pick = random.Random(8)
    texts = ["Yes.", "No!", "And so", "Why?\n ", "", " \t", None, "é.", "End", "A. b"]
    made = {c: [(pick.choice([None, *range(9)]) if c % 3 else i, pick.choice(["user", "assistant", "user", "assistant", "system", None, "tool"]), pick.choice(texts) if c % 2 else f"{i}.") for i in range(pick.randint(1, 14))] for c in range(150)}
    return made | {None: [(0, "user", "Hi."), (0, "user", "Hi."), (2, "assistant", "Hello" * 50_000 + ".")]}


@pytest.mark.parametrize("bits", [1, 12])
def test_repairs_equal_a_search_through_all_edits(spark, turns, monkeypatch, bits):
    monkeypatch.setattr(conversations, "BLOCK_BITS", bits)
    rows = [(c, *t, "x", "y") for c, ts in turns.items() for t in ts]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, at string, edits string").repartition(4)
    got = {r.conv_id: tuple(r)[1:] for r in repair_reports(df).collect()}
    assert got == {c: plain_report(ts) for c, ts in turns.items()}
    lines: dict = {c: [] for c in turns}
    for r in sorted(repaired_turns(df).collect(), key=lambda r: r.at):
        lines[r.conv_id].append(f"{r.role}:{r.text}")
    assert {c: hashlib.sha256("\n".join(x).encode()).hexdigest() for c, x in lines.items()} == {c: r[-1] for c, r in got.items()}


def test_no_conversations(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert repair_reports(empty).count() == 0 and repaired_turns(empty).count() == 0
