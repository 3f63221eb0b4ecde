"""Repaired conversations against a search over all edits; every turn is made up for the test."""

from __future__ import annotations

import heapq
import random
import re
from hashlib import sha256

import pytest

from starmart.llm import conversations
from starmart.llm.conversations import Edit, Repair, audit_conversations, comes_first, repair_conversations

ROLES = ["user", "assistant", "system", "user", "assistant", " "]
TEXTS = ["One.", "two", "", "Three!", " \n", "Four?", "Five. ", "six; seven"]


def cheapest(turns):
    """Cost, letters and turns of the best repair, by trying edits in order of their cost."""
    kinds, seen = [], set()
    for turn in turns:
        text = turn[1].strip(" \t\n\v\f\r")
        kinds.append("gone" if not text or turn in seen else "" if text[-1] in ".!?" else "open")
        seen.add(turn)
    heap, found = [(0, "", 0, "", ())], []
    while heap and (not found or heap[0][0] == found[0][0]):
        cost, letters, i, initials, out = heapq.heappop(heap)
        if i == len(turns) and re.fullmatch("(s?(ua)+)?", initials):
            found.append((cost, letters, list(out)))
        if not re.fullmatch("s?(ua)*u?", initials):
            continue
        steps = [(3, "I", i, (role, "")) for role in ("user", "assistant")]
        if i < len(turns):
            heapq.heappush(heap, (cost + 4, letters + "D", i + 1, initials, out))
            if kinds[i] != "gone":
                more = 3 * (kinds[i] == "open")
                steps += [(more, "K", i + 1, turns[i])] + [(more + 3, "R", i + 1, (role, turns[i][1])) for role in ("user", "assistant")]
        for price, letter, after, turn in steps:
            heapq.heappush(heap, (cost + price, letters + letter, after, initials + turn[0][:1], (*out, turn)))
    return min(found, key=lambda f: f[1])


@pytest.mark.parametrize("settle", [1, 64])
def test_repairs_are_the_cheapest_and_first_in_order(settle, monkeypatch):
    monkeypatch.setattr(conversations, "_SETTLE", settle)
    rng = random.Random(settle)
    for _ in range(400):
        turns = [(rng.choice(ROLES), rng.choice(TEXTS)) for _ in range(rng.randint(0, 6))]
        edits = []
        repair = Repair(edits.append)
        for i, turn in enumerate(turns):
            repair.add(i, *turn)
        cost = repair.finish()
        assert (cost, "".join(e.letter for e in edits), [(e.role, e.text) for e in edits if e.role]) == cheapest(turns), turns


def test_order_of_edit_chains_is_that_of_their_letters(monkeypatch):
    rng = random.Random(3)
    for prime in (conversations._PRIME, 5):  # with 5 hash values most comparisons meet a collision
        monkeypatch.setattr(conversations, "_PRIME", prime)
        nodes = [Edit()]
        for _ in range(300):
            nodes.append(Edit(rng.choice(nodes[-40:]), rng.choice("DIKR")))
        words = ["".join(e.letter for e in n.since(n.at(0))) for n in nodes]
        assert all(comes_first(a, b) == (v < w) for a, v in zip(nodes, words) for b, w in zip(nodes[::7], words[::7]))


def test_audit_and_repaired_turns_agree(spark):
    rng = random.Random(5)
    talks = {k: [(t, rng.choice(ROLES), rng.choice(TEXTS)) for t in sorted(rng.sample(range(9), rng.randint(1, 5)))] for k in range(60)}
    talks[None] = [(None, None, "No number."), (4, "user", None)]
    talks[99] = [(t, ("user", "assistant")[t % 2], f"Turn {t}.") for t in range(3000)]
    rows = [(k, t, role, text, 0) for k, talk in talks.items() for t, role, text in talk]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, edit int").repartition(4)
    audits = {r["conv_id"]: r for r in audit_conversations(turns).collect()}
    repaired = {}
    for r in repair_conversations(turns).collect():
        repaired.setdefault(r["conv_id"], []).append((r["turn"], r["role"], r["text"]))
    assert audits.keys() == talks.keys()
    for k, talk in talks.items():
        lines = [f"{role}:{text}" for _, role, text in sorted(repaired.get(k, []))]
        assert audits[k]["repaired_sha256"] == sha256("\n".join(lines).encode()).hexdigest()
        if k is not None and k < 60:
            cost, letters, out = cheapest([(role, text) for _, role, text in talk])
            numbers = [t for t, _, _ in talk]
            assert (audits[k]["cost"], audits[k]["audit"], audits[k]["gaps"]) == (cost, letters, numbers[-1] - numbers[0] + 1 - len(numbers))
            assert lines == [f"{role}:{text}" for role, text in out]
    assert tuple(audits[99])[1:8] == (0, 0, 0, 0, 0, 0, "K" * 3000)
    assert tuple(audits[None])[1:8] == (0, 1, 0, 0, 1, 8, "DD")
    assert audit_conversations(turns.limit(0)).count() == repair_conversations(turns.limit(0)).count() == 0
