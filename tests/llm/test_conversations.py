"""Repair of conversations against a plain recursive search. All turns are made up for the test."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict
from functools import cache

import pytest
from pyspark.sql import functions as F

from hazardlake.llm import conversations
from hazardlake.llm.digests import ordered_digest

SCHEMA = "conv_id long, turn long, role string, text string, segment string, cost string"
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}


def _plain_repair(turns: list[tuple]) -> tuple:
    """Faults, cost, letters and remaining turns of one conversation of (turn, role, text)."""
    seen, faults = set(), []
    for _, role, text in turns:
        words = (text or "").strip(" \t\n\v\f\r")
        faults.append("blank" if not words else "duplicate" if (role, text) in seen
                      else "truncated" if words[-1] not in ".!?" else None)
        seen.add((role, text))

    @cache
    def best(at: int, last: str, inserted: int) -> tuple | None:
        found = [(0, "", ())] if at == len(turns) and last in ("", "a") else []

        def take(letter: str, cost: int, to: int, role: str, left: tuple, inserts: int = 0) -> None:
            rest = best(to, role, inserts)
            if rest:
                found.append((cost + rest[0], letter + rest[1], left + rest[2]))

        if at < len(turns):
            _, role, text = turns[at]
            take("D", 2, at + 1, last, ())
            if faults[at] not in ("blank", "duplicate"):
                more = 5 if faults[at] else 0
                if role and role[0] in NEXT[last]:
                    take("K", more, at + 1, role[0], ((role, text),))
                for new in ("user", "assistant"):
                    if new[0] in NEXT[last]:
                        take("R", 1 + more, at + 1, new[0], ((new, text),))
        if inserted < 3:
            for new in ("user", "assistant"):
                if new[0] in NEXT[last]:
                    take("I", 5, at, new[0], ((new, ""),), inserted + 1)
        return min(found, default=None)

    cost, audit, left = best(0, "", 0)
    roles = [(role or "?")[0] for _, role, _ in turns]
    numbers = {turn for turn, *_ in turns if turn is not None}
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
            *(faults.count(name) for name in ("blank", "duplicate", "truncated")),
            sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:])), cost, audit,
            hashlib.sha256("\n".join(f"{role}:{text}" for role, text in left).encode()).hexdigest())


@pytest.mark.parametrize("segment", [1, 3, 256])
def test_repair_equals_a_plain_search(spark, monkeypatch, segment):
    draw = random.Random(7)
    talks = defaultdict(list)
    texts = ["Yes.", "No!", "Why? ", "and then", "  ", None, "", "é.", "Ask.\n", "so"]
    for conversation in range(120):
        for turn in range(draw.randrange(1, 12)):
            role = draw.choice(["user", "assistant", "user", "assistant", "system", None, "tool"])
            text = draw.choice(texts) if draw.random() < 0.5 else f"turn {turn}."
            talks[conversation].append((draw.choice([turn, turn + 1, turn * 2, None]), role, text))
    talks[None] = [(1, "assistant", "No id.")]
    for turns in talks.values():
        turns.sort(key=lambda t: tuple((v is not None, v or type(v)()) if v is not None else (False,) for v in t))
    rows = [(conversation, *turn, "clash", None) for conversation, turns in talks.items() for turn in turns]
    monkeypatch.setattr(conversations, "SEGMENT_TURNS", segment)
    report, repaired = conversations.repair(spark.createDataFrame(rows, SCHEMA).repartition(3))
    digests = ordered_digest(repaired, "conv_id", ["segment", "number"], F.concat("role", F.lit(":"), "text")).collect()
    digests = {r.conv_id: r.sha256 for r in digests}
    nothing = hashlib.sha256().hexdigest()
    got = {r.conv_id: (*r[1:], digests.get(r.conv_id, nothing)) for r in report.collect()}
    assert got == {conversation: _plain_repair(turns) for conversation, turns in talks.items()}


def test_no_turns(spark):
    report, repaired = conversations.repair(spark.createDataFrame([], SCHEMA))
    assert report.isEmpty() and repaired.isEmpty()
