"""Repair of conversations whose turns are missing, repeated, empty, cut off or out of order.

A sound conversation is an optional system turn, then pairs of a user's and an
assistant's turn.  Each conversation gets the cheapest edits that make it so:

====== ======================================= ====
letter edit                                    cost
====== ======================================= ====
K      keep a turn                             0
R      give a turn to the user or assistant    3
I      insert an empty turn                    3
D      delete a turn                           4
====== ======================================= ====

Empty and repeated turns must go; a kept turn that breaks off costs 3 more.
Of equally cheap edits, those whose letters come first in ASCII order win.

Turns are read as a sorted stream, once.  For each state of the conversation
the best edits so far are a chain of nodes that share their beginnings.  As
soon as all chains agree on a beginning it is final: it is written out and
forgotten, as a rule after a few turns, so that a very long conversation needs
little memory.  What stays are the digests of its distinct turns, to find
repetitions, and turns whose edits depend on what still follows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import blake2b, sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SPACE = " \t\n\v\f\r"
_PRIME, _BASE = (1 << 61) - 1, 1_000_003
#: Open edits after which settled ones are looked for.
_SETTLE = 64

# What the conversation ends with so far, and what a next turn makes of it.
_NOTHING, _SYSTEM, _USER, _ASSISTANT = range(4)
_NEXT = {_NOTHING: ("user", _USER), _SYSTEM: ("user", _USER), _USER: ("assistant", _ASSISTANT), _ASSISTANT: ("user", _USER)}


class Edit:
    """The last of a chain of edits, with its ancestors at distances 1, 2, 4 ... and a rolling hash of the letters up to it."""

    __slots__ = ("letter", "role", "text", "depth", "hash", "up")

    def __init__(self, before: Edit | None = None, letter: str = "", role: str | None = None, text: str = ""):
        self.letter, self.role, self.text = letter, role, text
        self.up: list[Edit] = []
        self.depth = self.hash = 0
        if before is not None:
            self.depth, self.hash = before.depth + 1, (before.hash * _BASE + ord(letter)) % _PRIME
            self.up.append(before)
            while len(self.up[-1].up) >= len(self.up):
                self.up.append(self.up[-1].up[len(self.up) - 1])

    def at(self, depth: int) -> Edit:
        """Its ancestor at ``depth``."""
        node = self
        while node.depth > depth:
            node = node.up[min((node.depth - depth).bit_length(), len(node.up)) - 1]
        return node

    def since(self, start: Edit) -> list[Edit]:
        """The edits after ``start``, in order."""
        found, node = [], self
        while node is not start:
            found.append(node)
            node = node.up[0]
        return found[::-1]


def _same(a: Edit, b: Edit) -> bool:
    """Whether two chains of one length have the same letters; they are compared back to where they meet."""
    while a is not b:
        if a.letter != b.letter:
            return False
        a, b = a.up[0], b.up[0]
    return True


def comes_first(a: Edit, b: Edit) -> bool:
    """Whether the letters of ``a`` are before those of ``b`` in ASCII order, by a search for their longest common prefix."""
    depth = min(a.depth, b.depth)
    x, y = a.at(depth), b.at(depth)
    if x.hash == y.hash and _same(x, y):
        return a.depth < b.depth
    for k in range(len(x.up) - 1, -1, -1):
        if k < len(x.up) and x.up[k].hash != y.up[k].hash:
            x, y = x.up[k], y.up[k]
    if x.letter == y.letter or not _same(x.up[0], y.up[0]):  # different letters with one hash
        root = x.at(0)
        return [e.letter for e in a.since(root)] < [e.letter for e in b.since(root)]
    return x.letter < y.letter


class Repair:
    """The cheapest edits of one conversation, whose turns are added in order; ``write`` gets each edit once it is final."""

    def __init__(self, write: Callable[[Edit], None]):
        self.write = write
        self.root = Edit()
        self.settle_at = _SETTLE
        self.best: dict[int, tuple[int, Edit]] = {_NOTHING: (0, self.root)}
        self.seen: set[bytes] = set()
        self.blank = self.duplicate = self.truncated = self.illegal = self.gaps = 0
        self.last_role: str | None = None
        self.last_turn: int | None = None
        self._insert()

    @staticmethod
    def _offer(best: dict[int, tuple[int, Edit]], state: int, cost: int, edit: Callable[[], Edit]) -> bool:
        if state in best and best[state][0] < cost:
            return False
        new = edit()
        if state in best and best[state][0] == cost and not comes_first(new, best[state][1]):
            return False
        best[state] = cost, new
        return True

    def _insert(self) -> None:
        """Allow for empty turns here."""
        changed = True
        while changed:
            changed = False
            for state, (cost, chain) in list(self.best.items()):
                role, then = _NEXT[state]
                changed |= self._offer(self.best, then, cost + 3, lambda: Edit(chain, "I", role))
        # What can't win any more, whatever follows: a later turn of the system saves 4 at most.
        paired = self.best[_ASSISTANT][0]
        for state, lead in ((_NOTHING, 4), (_SYSTEM, 0)):
            if state in self.best and self.best[state][0] > paired + lead:
                del self.best[state]

    def add(self, turn: int | None, role: str | None, text: str | None) -> None:
        """The next turn; a NULL role or text counts as one space."""
        role, text = " " if role is None else role, " " if text is None else text
        if turn is not None:
            self.gaps += 0 if self.last_turn is None else max(turn - self.last_turn - 1, 0)
            self.last_turn = turn
        if self.last_role is not None:
            self.illegal += self.last_role[:1] + role[:1] not in ("su", "ua", "au")
        self.last_role = role
        key = blake2b(f"{len(role)}:{role}{text}".encode("utf-8", "surrogatepass"), digest_size=16).digest()
        visible = text.rstrip(_SPACE)
        blank, duplicate = not visible, key in self.seen
        truncated = not blank and not duplicate and visible[-1] not in ".!?"
        self.seen.add(key)
        self.blank, self.duplicate, self.truncated = self.blank + blank, self.duplicate + (duplicate and not blank), self.truncated + truncated
        after: dict[int, tuple[int, Edit]] = {}
        for state, (cost, chain) in self.best.items():
            self._offer(after, state, cost + 4, lambda: Edit(chain, "D"))
            if blank or duplicate:
                continue
            wanted, then = _NEXT[state]
            kept = cost + 3 * truncated
            if role[:1] == wanted[0]:
                self._offer(after, then, kept, lambda: Edit(chain, "K", role, text))
            elif role[:1] == "s" and state == _NOTHING:
                self._offer(after, _SYSTEM, kept, lambda: Edit(chain, "K", role, text))
            self._offer(after, then, kept + 3, lambda: Edit(chain, "R", wanted, text))
        self.best = after
        self._insert()
        if max(chain.depth for _, chain in self.best.values()) >= self.settle_at:
            self._settle()
            self.settle_at = max(_SETTLE, 2 * max(chain.depth for _, chain in self.best.values()))

    def _settle(self) -> None:
        """Write the edits that all chains share, and begin the chains anew after them."""
        chains = [chain for _, chain in self.best.values()]
        shared = [c.at(min(c.depth for c in chains)) for c in chains]
        while any(c is not shared[0] for c in shared):
            step = max((k for k in range(len(shared[0].up)) if any(c.up[k] is not shared[0].up[k] for c in shared)), default=0)
            shared = [c.up[step] for c in shared]
        if shared[0] is self.root:
            return
        for edit in shared[0].since(self.root):
            self.write(edit)
        self.root = Edit()
        copies = {id(shared[0]): self.root}
        for state, (cost, chain) in self.best.items():
            before = self.root
            for edit in chain.since(shared[0]):
                before = copies.setdefault(id(edit), None) or Edit(before, edit.letter, edit.role, edit.text)
                copies[id(edit)] = before
            self.best[state] = cost, before

    def finish(self) -> int:
        """Write the remaining edits and return the cost of all."""
        cost, chain = self.best[_ASSISTANT]
        if _NOTHING in self.best:
            other, empty = self.best[_NOTHING]
            if other < cost or other == cost and comes_first(empty, chain):
                cost, chain = other, empty
        for edit in chain.since(self.root):
            self.write(edit)
        return cost


def _sorted_turns(turns: DataFrame) -> DataFrame:
    columns = [F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), F.col("role").cast("string").alias("role"), "text"]
    return turns.select(*columns).repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text")


def _turns(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, int | None, str | None, str | None]]:
    for batch in batches:
        for at in range(0, len(batch), 500):
            yield from zip(*(batch[c].slice(at, 500).to_pylist() for c in ("conv_id", "turn", "role", "text")))


def _table(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def audit_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, text): its faults and the edits that repair it.

    conv_id; gaps (numbers missing between its first and last turn); blank,
    duplicate and truncated turns, each counted under its first fault;
    illegal (neighbours other than system-user, user-assistant and
    assistant-user, by the roles' initials); cost; audit (the edits' letters);
    repaired_sha256 (of the repaired turns as ``role:text`` lines).

    Turns come by number, NULL first, then by role and text.  A NULL role or
    text counts as one space.  NULL conv_ids are one conversation.  Other
    columns are ignored, and an empty table gives no rows.
    """
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    schema = pa.schema([("conv_id", pa.int64()), *[(c, pa.int64()) for c in counts], ("audit", pa.string()), ("repaired_sha256", pa.string())])

    def audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        repair, rows = None, []

        def finished() -> tuple:
            cost = repair.finish()
            return (current, repair.gaps, repair.blank, repair.duplicate, repair.truncated, repair.illegal, cost, letters.decode(), digest.hexdigest())

        def write(edit: Edit) -> None:
            nonlocal first
            letters.extend(edit.letter.encode())
            if edit.role is not None:
                digest.update(f"{'' if first else '\n'}{edit.role}:{edit.text}".encode("utf-8", "surrogatepass"))
                first = False

        for conv_id, *turn in _turns(batches):
            if repair is None or conv_id != current:
                if repair is not None:
                    rows.append(finished())
                if len(rows) >= 1000:
                    yield _table(rows, schema)
                    rows = []
                current, letters, digest, first, repair = conv_id, bytearray(), sha256(), True, Repair(write)
            repair.add(*turn)
        if repair is not None:
            yield _table([*rows, finished()], schema)

    return _sorted_turns(turns).mapInArrow(audit, ", ".join(["conv_id long", *[f"{c} long" for c in counts], "audit string", "repaired_sha256 string"]))


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The repaired turns: conv_id, turn (numbered from 0), role, text and edit (K, R or I); see ``audit_conversations``."""
    schema = pa.schema([("conv_id", pa.int64()), ("turn", pa.int64()), ("role", pa.string()), ("text", pa.string()), ("edit", pa.string())])

    def repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        repair, rows, number = None, [], 0

        def write(edit: Edit) -> None:
            nonlocal number
            if edit.role is not None:
                rows.append((current, number, edit.role, edit.text, edit.letter))
                number += 1

        for conv_id, *turn in _turns(batches):
            if repair is None or conv_id != current:
                if repair is not None:
                    repair.finish()
                current, number, repair = conv_id, 0, Repair(write)
            repair.add(*turn)
            if len(rows) >= 1000:
                yield _table(rows, schema)
                rows.clear()
        if repair is not None:
            repair.finish()
        if rows:
            yield _table(rows, schema)

    return _sorted_turns(turns).mapInArrow(repaired, "conv_id long, turn long, role string, text string, edit string")
