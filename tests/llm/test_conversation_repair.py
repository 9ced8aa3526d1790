"""Conversation repair against a plain search over all edits, on made-up turns."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest

from orderlake.llm import conversation_repair as repair

SCHEMA = "conv_id long, turn long, role string, text string, place string"


def all_edits(turns, first, last):
    """(cost, edits) by relaxing every edit of every node until nothing changes."""
    best = {(0, first): (0, "")}
    for at in range(len(turns) + 1):
        for _ in range(5):
            for state in range(4):
                if (at, state) in best:
                    cost, edits = best[at, state]
                    for to, more, edit in repair._onward(turns, (at, state)):
                        best[to] = min(best.get(to, (cost + more, edits + edit)), (cost + more, edits + edit))
    return best.get((len(turns), last))


def made_up_turns(rng, most):
    return "".join(rng.choice("suaxUA-uaua") for _ in range(rng.randrange(most)))


def test_searches_meet_at_the_cheapest_and_least_edits():
    rng = random.Random(1)
    for _ in range(300):
        turns = made_up_turns(rng, 11)
        for first in range(4):
            for last in range(4):
                assert repair.cheapest_edits(turns, first, last) == all_edits(turns, first, last)


def test_joined_segments_equal_the_whole():
    rng = random.Random(2)
    for _ in range(40):
        left, right = made_up_turns(rng, 20), made_up_turns(rng, 20)
        assert repair.join_edits(repair.segment_edits(left), repair.segment_edits(right)) == repair.segment_edits(left + right)


@pytest.fixture(scope="module")
def conversations():
    """Turns made up for this test: cut off, repeated, empty, unnamed and unnumbered ones, and one long conversation."""
    rng = random.Random(3)
    rows = []
    for conv in range(40):
        for turn in range(700 if conv == 7 else rng.randrange(1, 9)):
            role = rng.choice(["user", "assistant", "user", "assistant", "system", "tool", "", None])
            text = rng.choice(["Yes.", "No!", "A question?  ", "cut off", " \n", "", None, f"Number {rng.random()}."])
            rows.append((conv, rng.choice([turn, turn, turn, turn + 2, None]), role, text, "x"))
    return rows


def expected(turns):
    seen, codes, faults = set(), "", defaultdict(int)
    for _, role, text in turns:
        ends = re.findall(r"[^\x20\x09-\x0D]", text)
        fault = "blank" if not ends else "duplicate" if (role, text) in seen else "truncated" if ends[-1] not in ".!?" else None
        seen.add((role, text))
        faults[fault] += 1
        code = role[:1] if role[:1] in tuple("sua") else "x"
        codes += "-" if fault in ("blank", "duplicate") else code.upper() if fault else code
    cost, audit = min(filter(None, (all_edits(codes, 0, end) for end in (0, 3))))
    numbers = {n for n, _, _ in turns if n is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    return gaps, faults["blank"], faults["duplicate"], faults["truncated"], illegal, cost, audit


def test_reports_and_repaired_turns(spark, conversations):
    turns = defaultdict(list)
    for conv, turn, role, text, _ in conversations:
        turns[conv].append((turn, role or "", text or ""))
    order = lambda t: (t[0] is not None, t[0] or 0, t[1], hashlib.md5(t[2].encode()).hexdigest())
    rows = spark.createDataFrame([*conversations, (None, 1, "user", "nobody's", "x")], SCHEMA)
    report = {r.conv_id: tuple(r)[1:] for r in repair.repair_report(rows).collect()}
    assert set(report) == set(turns)

    repaired = defaultdict(list)
    for r in sorted(repair.repair_conversations(rows).collect()):
        assert r.at == len(repaired[r.conv_id])
        repaired[r.conv_id].append(r)
    for conv, own in turns.items():
        assert report[conv][:-1] == expected(sorted(own, key=order)), conv
        left = repaired[conv]
        assert re.fullmatch("(s?(ua)+)?", "".join(r.role[0] for r in left))
        assert "".join(r.edit for r in left) == report[conv][-2].replace("D", "")
        assert report[conv][-1] == hashlib.sha256("\n".join(f"{r.role}:{r.text}" for r in left).encode()).hexdigest()
        texts = [text for _, _, text in own]
        assert all(r.text in texts if r.edit != "I" else not r.text for r in left)


def test_no_conversations(spark):
    assert repair.repair_report(spark.createDataFrame([], SCHEMA)).collect() == []
