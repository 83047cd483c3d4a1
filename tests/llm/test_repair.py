"""Repairs against a search over all edits in plain Python; the conversations are made up for the tests."""

import hashlib
import random

import pytest

from retailstar.llm import repair
from retailstar.llm.repair import conversation_digests, repair_conversations

BLANKS = " \t\n\x0b\x0c\r"
ROLES = {"user": "u", "assistant": "a"}


def _repaired(rows):
    """The cheapest audit, then the first in the alphabet, of all ways to a sound conversation, with its turns."""
    best = {"": (0, "", [])}  # by the roles' initials so far, of which only the last matters
    seen, faults = set(), []
    after = {"": "su", "s": "u", "u": "a", "a": "u"}
    least = lambda options: {end: min(o for o in options if o[0] == end)[1:] for end in {o[0] for o in options}}

    def inserted(state):
        for _ in range(3):
            options = [(end, *x) for end, x in state.items()]
            options += [
                (r[0], cost + 5, audit + "I", turns + [(r, "")])
                for end, (cost, audit, turns) in state.items() for r in ROLES if r[0] in after[end]
            ]
            state = least(options)
        return state

    best = inserted(best)
    for role, text in rows:
        stripped = (text or "").strip(BLANKS)
        fault = "b" if not stripped else "d" if (role, text) in seen else "t" if stripped[-1] not in ".!?" else ""
        seen.add((role, text))
        faults.append(fault)
        options = []
        for end, (cost, audit, turns) in best.items():
            options.append((end, cost + 2, audit + "D", turns))
            if fault in ("b", "d"):
                continue
            extra = 5 if fault == "t" else 0
            if role and role[0] in after[end]:
                options.append((role[0], cost + extra, audit + "K", turns + [(role, text)]))
            options += [(r[0], cost + extra + 1, audit + "R", turns + [(r, text)]) for r in ROLES if r[0] in after[end]]
        best = inserted(least(options))
    cost, audit, turns = min(best[end] for end in ("", "a") if end in best)
    return faults, cost, audit, turns


def _expected(rows):
    by_conversation = {}
    for row in rows:
        by_conversation.setdefault(row[0], []).append(row)
    out = {}
    for conv_id, turns in by_conversation.items():
        turns.sort(key=lambda r: (r[1] is not None, r[1] or 0, r[2] is not None, r[2] or "", r[3] is not None, r[3] or ""))
        faults, cost, audit, left = _repaired([row[2:] for row in turns])
        numbers = [row[1] for row in turns if row[1] is not None]
        gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
        initials = [(row[2] or "?")[:1] for row in turns]
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        digest = hashlib.sha256("\n".join(f"{role}:{text}" for role, text in left).encode()).hexdigest() if left else None
        out[conv_id] = (gaps, faults.count("b"), faults.count("d"), faults.count("t"), illegal, cost, audit, digest)
    return out


def _random_turns(draw, conv_id, n):
    turns = []
    for i in range(n):
        role = draw.choice(["user", "assistant"] * 4 + ["system", "tool", "unknown", "", None])
        text = draw.choice([f"Fine {i}.", f"Why {i}? \n", f"Then {i}", "Yes!", "", " \t", None, f"é漢 {i}."])
        turns.append((conv_id, draw.choice([i, i, i, i + 1, None]), role, text))
    return turns


@pytest.mark.parametrize("block", [512, 3])
def test_equals_a_search_over_all_edits(spark, monkeypatch, block):
    monkeypatch.setattr(repair, "BLOCK", block)
    draw = random.Random(block)
    rows = [row for conv_id in [None, *range(120)] for row in _random_turns(draw, conv_id, draw.randint(1, 9))]
    rows += _random_turns(draw, 500, 150)
    turns = spark.createDataFrame([(*row, "x") for row in rows], "conv_id long, turn int, role string, text string, at string")
    conversations, repaired = repair_conversations(turns.repartition(3))
    digests = {r.conv_id: r.sha256 for r in conversation_digests(repaired).collect()}
    got = {r.conv_id: (*r[1:], digests.get(r.conv_id)) for r in conversations.collect()}
    assert got == _expected(rows)


def test_no_turns(spark):
    none = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    conversations, repaired = repair_conversations(none)
    assert conversations.count() == repaired.count() == conversation_digests(repaired).count() == 0
