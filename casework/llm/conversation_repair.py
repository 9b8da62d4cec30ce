"""Repairs the structure of conversations at the least cost and keeps an audit of the edits.

A conversation is sound if it is empty, or an optional system turn followed by pairs of a
user and an assistant turn. Edits keep a turn, give it the role that fits, delete it, or
insert an empty turn. A dynamic program goes through the turns and holds the cheapest
edits that lead to each of four places in that pattern.

The edits of the four places mostly agree, so they share them: an edit is a node that
links to the one before. Nodes also link to ancestors at distances of powers of two and
carry a rolling hash of the whole way, so that two ways of equal cost are compared by
searching for their longest common prefix. What a hash says is equal is then verified.

Edits that all open ways share are final. They are given out and forgotten at once, so a
conversation of any length passes through a task without being held there.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
TRUNCATED_COST = 1

# Places in the pattern: at the start, after the system turn, a user turn, an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
FITTING_ROLE = {START: "user", SYSTEM: "user", USER: "assistant", ASSISTANT: "user"}
NEXT_PLACE = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
SOUND_ENDS = (START, ASSISTANT)

# Inserts and one deletion turn the cheapest way into any other for at most this much, so
# ways that cost more can neither win nor tie.
LARGEST_LEAD = 5
SETTLE_EVERY = 1024

_BASE, _PRIME = 1_000_003, (1 << 61) - 1
_WHITE = " \t\n\x0b\x0c\r"


class Edit:
    """One edit and, through its links, all edits before it."""

    __slots__ = ("letter", "role", "text", "depth", "digest", "above")

    def __init__(self, before: Edit | None, letter: str = "", role: str = "", text: str = ""):
        self.letter, self.role, self.text = letter, role, text
        if before is None:
            self.depth, self.digest, self.above = 0, 0, []
            return
        self.depth = before.depth + 1
        self.digest = (before.digest * _BASE + ord(letter)) % _PRIME
        # above[j] lies 2^j edits earlier.
        above = [before]
        while len(above[-1].above) >= len(above):
            above.append(above[-1].above[len(above) - 1])
        self.above = above

    def at(self, depth: int) -> Edit:
        """The edit at a smaller or equal depth on the same way."""
        node = self
        while node.depth > depth:
            node = node.above[(node.depth - depth).bit_length() - 1]
        return node


def _letters(node: Edit) -> str:
    letters = []
    while node.depth:
        letters.append(node.letter)
        node = node.above[0]
    return "".join(reversed(letters))


def _equal(a: Edit, b: Edit) -> bool:
    """Whether two ways of one length really have the same letters."""
    while a is not b:
        if a.letter != b.letter:
            return False
        a, b = a.above[0], b.above[0]
    return True


def comes_first(a: Edit, b: Edit) -> bool:
    """Whether the audit of ``a`` is smaller than that of ``b`` in ASCII order."""
    depth = min(a.depth, b.depth)
    x, y = a.at(depth), b.at(depth)
    if x.digest == y.digest:
        return a.depth < b.depth if _equal(x, y) else _letters(a) < _letters(b)
    # The lowest ancestors that still differ stand right behind the common prefix.
    for level in reversed(range(len(x.above))):
        if level < len(x.above) and x.above[level].digest != y.above[level].digest:
            x, y = x.above[level], y.above[level]
    if x.letter == y.letter or not _equal(x.above[0], y.above[0]):
        return _letters(a) < _letters(b)
    return x.letter < y.letter


class Repair:
    """The repair of one conversation whose turns come one by one."""

    def __init__(self):
        self._ways: dict[int, tuple[int, Edit]] = {START: (0, Edit(None))}
        self._insert()
        self._waiting = 0

    @staticmethod
    def _offer(ways: dict[int, tuple[int, Edit]], place: int, cost: int, before: Edit,
               letter: str, role: str, text: str) -> None:
        held = ways.get(place)
        if held is None or cost <= held[0]:
            edit = Edit(before, letter, role, text)
            if held is None or cost < held[0] or comes_first(edit, held[1]):
                ways[place] = cost, edit

    def _insert(self) -> None:
        for _ in range(2):
            for place, (cost, edit) in list(self._ways.items()):
                self._offer(self._ways, NEXT_PLACE[place], cost + COSTS[INSERT], edit,
                            INSERT, FITTING_ROLE[place], "")

    def add(self, role: str, text: str, must_go: bool, truncated: bool) -> list[Edit]:
        """Take the next turn; return edits that have become final."""
        ways: dict[int, tuple[int, Edit]] = {}
        for place, (cost, edit) in self._ways.items():
            self._offer(ways, place, cost + COSTS[DELETE], edit, DELETE, role, text)
            if must_go:
                continue
            cost += TRUNCATED_COST if truncated else 0
            fitting = FITTING_ROLE[place]
            if role[:1] == fitting[0]:
                self._offer(ways, NEXT_PLACE[place], cost, edit, KEEP, role, text)
            else:
                self._offer(ways, NEXT_PLACE[place], cost + COSTS[REROLE], edit, REROLE,
                            fitting, text)
            if place == START and role[:1] == "s":
                self._offer(ways, SYSTEM, cost, edit, KEEP, role, text)
        limit = min(cost for cost, _ in ways.values()) + LARGEST_LEAD
        self._ways = {place: way for place, way in ways.items() if way[0] <= limit}
        self._insert()
        self._waiting += 1
        if self._waiting < SETTLE_EVERY:
            return []
        self._waiting = 0
        return self._settle()

    def _settle(self) -> list[Edit]:
        """Give out the edits that all ways share, and link the rest to a new start."""
        nodes = [edit for _, edit in self._ways.values()]
        shared = nodes[0]
        for node in nodes[1:]:
            depth = min(shared.depth, node.depth)
            shared, node = shared.at(depth), node.at(depth)
            while shared is not node:
                shared, node = shared.above[0], node.above[0]
        renewed = {id(shared): Edit(None)}

        def renew(node: Edit) -> Edit:
            chain = []
            while id(node) not in renewed:
                chain.append(node)
                node = node.above[0]
            fresh = renewed[id(node)]
            for old in reversed(chain):
                fresh = renewed[id(old)] = Edit(fresh, old.letter, old.role, old.text)
            return fresh

        self._ways = {place: (cost, renew(edit)) for place, (cost, edit) in self._ways.items()}
        return _way(shared)

    def finish(self) -> tuple[int, list[Edit]]:
        """The total cost, and the edits not given out before."""
        ends = [self._ways[place] for place in SOUND_ENDS if place in self._ways]
        cost, edit = ends[0]
        for other_cost, other in ends[1:]:
            if other_cost < cost or other_cost == cost and comes_first(other, edit):
                cost, edit = other_cost, other
        return cost, _way(edit)


def _way(node: Edit) -> list[Edit]:
    edits = []
    while node.depth:
        edits.append(node)
        node = node.above[0]
    return edits[::-1]


class Conversation:
    """What is found out about one conversation while its turns pass."""

    def __init__(self, conv_id: int | None):
        self.conv_id = conv_id
        self.turns = 0
        self.blank = self.duplicate = self.truncated = self.illegal = 0
        self._first_turn = self._last_turn = self._last_role = None
        self._repair = Repair()

    def add(self, turn: int | None, role: str, text: str, repeated: bool) -> list[Edit]:
        if turn is not None and turn != self._last_turn:
            self._first_turn = turn if self._first_turn is None else self._first_turn
            self._last_turn = turn
            self.turns += 1
        if self._last_role is not None and self._last_role[:1] + role[:1] not in ("su", "ua", "au"):
            self.illegal += 1
        self._last_role = role
        content = text.rstrip(_WHITE)
        blank = not content
        truncated = not blank and not repeated and content[-1] not in ".!?"
        self.blank += blank
        self.duplicate += not blank and repeated
        self.truncated += truncated
        return self._repair.add(role, text, blank or repeated, truncated)

    def finish(self) -> tuple[int, list[Edit]]:
        return self._repair.finish()

    @property
    def gaps(self) -> int:
        return self._last_turn - self._first_turn + 1 - self.turns if self.turns else 0


def _edits(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Conversation, list[Edit], int | None]]:
    """Conversations with their edits as these become final; the last have the cost."""
    current = None
    for batch in batches:
        for conv_id, turn, role, text, repeated in zip(
                *[batch.column(c).to_pylist() for c in
                  ("conv_id", "turn", "role", "text", "repeated")], strict=True):
            if current is None or conv_id != current.conv_id:
                if current is not None:
                    cost, edits = current.finish()
                    yield current, edits, cost
                current = Conversation(conv_id)
            edits = current.add(turn, role, text, repeated)
            if edits:
                yield current, edits, None
    if current is not None:
        cost, edits = current.finish()
        yield current, edits, cost


def _in_order(turns: DataFrame) -> DataFrame:
    """Turns in order, each conversation in one partition; ``repeated`` marks later copies."""
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"),
                        F.coalesce("role", F.lit(" ")).alias("role"),
                        F.coalesce("text", F.lit(" ")).alias("text")).repartition("conv_id")
    copies = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    return rows.withColumn("repeated", F.row_number().over(copies) > 1) \
        .sortWithinPartitions("conv_id", "turn", "role", "text")


def _batches(rows: Iterator[dict[str, Any]], schema: pa.Schema, size: int = 4096
             ) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_pylist(held, schema)
            held = []
    if held:
        yield pa.RecordBatch.from_pylist(held, schema)


def audit_conversations(turns: DataFrame) -> DataFrame:
    """Faults of every conversation in ``turns`` and its cheapest repair.

    ``turns`` has conv_id, turn, role and text. Turns are taken in the order of turn (NULL
    first), role and text. A NULL role or text counts as one space, a NULL conv_id as a
    conversation of its own; other columns are ignored; an empty table gives no rows.

    Returns conv_id, gaps (turn numbers missing between the first and the last), blank,
    duplicate, truncated (turns by their first fault: without visible text, equal to an
    earlier one, not ending with ``.``, ``!`` or ``?``), illegal (neighbours whose roles do
    not follow each other), cost, audit (one letter an edit: K keep, R other role, D
    delete, I insert; of equally cheap repairs the ASCII-smallest) and repaired_sha256, the
    digest of the repaired turns as lines ``role:text``.

    Blank and repeated turns are always deleted. A digest and an audit need a conversation's
    turns one after the other, so one task reads them; it holds only what is not yet final.
    """
    counters = ("gaps", "blank", "duplicate", "truncated", "illegal")
    schema = pa.schema([("conv_id", pa.int64()), *[(c, pa.int64()) for c in (*counters, "cost")],
                        ("audit", pa.string()), ("repaired_sha256", pa.string())])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, Any]]:
        audit, digest, between = bytearray(), hashlib.sha256(), ""
        for conversation, edits, cost in _edits(batches):
            for edit in edits:
                audit += edit.letter.encode()
                if edit.letter != DELETE:
                    digest.update(f"{between}{edit.role}:{edit.text}".encode())
                    between = "\n"
            if cost is not None:
                yield {"conv_id": conversation.conv_id, "cost": cost, "audit": audit.decode(),
                       "repaired_sha256": digest.hexdigest(),
                       **{c: getattr(conversation, c) for c in counters}}
                audit, digest, between = bytearray(), hashlib.sha256(), ""

    return _in_order(turns).mapInArrow(
        lambda batches: _batches(rows(batches), schema),
        "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, "
        "cost long, audit string, repaired_sha256 string")


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The repaired turns: conv_id, turn (from 0), edit, role and text.

    Takes the same turns as ``audit_conversations`` and makes the same edits.
    """
    schema = pa.schema([("conv_id", pa.int64()), ("turn", pa.int64()), ("edit", pa.string()),
                        ("role", pa.string()), ("text", pa.string())])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, Any]]:
        turn = 0
        for conversation, edits, cost in _edits(batches):
            for edit in edits:
                if edit.letter != DELETE:
                    yield {"conv_id": conversation.conv_id, "turn": turn, "edit": edit.letter,
                           "role": edit.role, "text": edit.text}
                    turn += 1
            if cost is not None:
                turn = 0

    return _in_order(turns).mapInArrow(
        lambda batches: _batches(rows(batches), schema),
        "conv_id long, turn long, edit string, role string, text string")
