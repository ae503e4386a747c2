"""Repair conversations to alternating turns at the least cost.

A sound conversation is an optional system turn followed by pairs of a user and an assistant turn,
or nothing at all.  A turn can be kept (cost 0), given another role (2) or deleted (3), and empty
turns can be inserted anywhere (2).  Blank and repeated turns have to go, and a turn that breaks
off costs 1 if it stays.

The edits are found by weighted interval parsing.  The grammar has a nonterminal X(p, q) for every
pair of places p and q in the order of roles: "these turns lead from p to q".  Its rules are in
Chomsky normal form: X(p, q) becomes X(p, r) X(r, q), or one edited turn.  Every span of turns gets
a cell for each nonterminal, with the least cost and, of equal costs, the least string of edits;
the cells of single turns are closed under insertions, and longer spans are combined from shorter
ones.  As the places are all that two neighbouring spans share, every way to split a span gives
the same least cells, so each span is split once, in halves.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopmart.llm.common import store

SPACES = " \t\n\x0b\f\r"
# Places in the order of roles, and where a turn leads by its role's initial: after a user turn
# only an assistant turn may follow.  A conversation may end at the start or after an assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
STEPS = {
    "s": {START: SYSTEM},
    "u": {START: USER, SYSTEM: USER, ASSISTANT: USER},
    "a": {USER: ASSISTANT},
}
ENDS = (START, ASSISTANT)
ROLES = {"u": "user", "a": "assistant"}
RELABEL, DELETE, INSERT, CUT_OFF = 2, 3, 2, 1

PLAN = (
    "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
)

Cells = dict[tuple[int, int], tuple[int, str]]


def _add(cells: Cells, place: tuple[int, int], cost: int, audit: str) -> None:
    if place not in cells or (cost, audit) < cells[place]:
        cells[place] = (cost, audit)


def combine(left: Cells, right: Cells) -> Cells:
    """The cells of two neighbouring spans as one."""
    cells: Cells = {}
    for (p, r), (cost, audit) in left.items():
        for (again, q), (more, rest) in right.items():
            if r == again:
                _add(cells, (p, q), cost + more, audit + rest)
    return cells


@functools.cache
def _insertions() -> Cells:
    """What inserted turns alone can do; longer runs of them lead nowhere new."""
    single: Cells = {(p, p): (0, "") for p in range(4)}
    for initial in ROLES:
        for p, q in STEPS[initial].items():
            _add(single, (p, q), INSERT, "I")
    return combine(combine(single, single), single)


@functools.cache
def turn_cells(kind: str) -> Cells:
    """The cells of one turn.

    ``kind`` is the initial of its role, followed by ``x`` if the turn has to go and by ``t`` if
    it breaks off.
    """
    initial, must_go, stays = kind[0], kind[1:] == "x", CUT_OFF * (kind[1:] == "t")
    cells: Cells = {(p, p): (DELETE, "D") for p in range(4)}
    if not must_go:
        for p, q in STEPS.get(initial, {}).items():
            _add(cells, (p, q), stays, "K")
        for role in ROLES:
            for p, q in STEPS[role].items():
                _add(cells, (p, q), RELABEL + stays, "R")
    return combine(combine(_insertions(), cells), _insertions())


def cheapest_edits(kinds: list[str]) -> tuple[int, str]:
    """The least cost of repairing turns of these kinds, and the initials of the edits."""
    spans = [turn_cells(kind) for kind in kinds] or [_insertions()]
    while len(spans) > 1:
        pairs = [combine(a, b) for a, b in zip(spans[::2], spans[1::2])]
        spans = pairs + spans[len(pairs) * 2 :]
    return min(spans[0][START, end] for end in ENDS if (START, end) in spans[0])


def _ordered(turns: DataFrame, *first: str) -> DataFrame:
    """Each conversation in one task, in order of its turns; null turns come first."""
    order = [F.col(c).asc_nulls_first() for c in ("conv_id", *first, "turn", "role", "text")]
    return turns.repartition("conv_id").sortWithinPartitions(*order)


def _initial_and_end(role: Column, text: Column) -> tuple[Column, Column]:
    return F.substring(role, 1, 1), F.substring(F.rtrim(text, F.lit(SPACES)), -1, 1)


class _Faults:
    """Counts the faults of one conversation while its turns pass by."""

    def __init__(self, conv_id):
        self.conv_id = conv_id
        self.kinds: list[str] = []
        self.seen: set[bytes] = set()
        self.first = self.last = None
        self.distinct = self.blank = self.duplicate = self.truncated = self.illegal = 0

    def add(self, turn, initial: str, end: str, content: bytes) -> None:
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last = turn
            self.distinct += 1
        if self.kinds and self.kinds[-1][0] + initial not in ("su", "ua", "au"):
            self.illegal += 1
        fault = ""
        if not end:
            self.blank, fault = self.blank + 1, "x"
        elif content in self.seen:
            self.duplicate, fault = self.duplicate + 1, "x"
        elif end not in ".!?":
            self.truncated, fault = self.truncated + 1, "t"
        self.seen.add(content)
        self.kinds.append((initial or " ") + fault)

    def row(self) -> tuple:
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.distinct
        counts = (self.blank, self.duplicate, self.truncated, self.illegal)
        return (self.conv_id, gaps, *counts, *cheapest_edits(self.kinds))


def plan_repairs(turns: DataFrame) -> DataFrame:
    """Faults and cheapest repair of every conversation in ``turns``.

    Needs ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.  Returns per
    conversation: ``gaps`` (missing turn numbers), the number of ``blank``, ``duplicate`` and
    ``truncated`` turns (a turn counts for its first fault), ``illegal`` neighbours, ``cost`` and
    ``audit``, the initials of Keep, Rerole, Delete and Insert in order.

    A null text is blank, and a null role is no role, so such a turn can't be kept as it is.  Turns
    of equal number are taken in order of role and text.  Null ids form a conversation of their own.
    Texts of any length are read whole.  A task keeps some bytes per turn of one conversation, not
    its texts.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    ordered = _ordered(turns.select("conv_id", "turn", role.alias("role"), text.alias("text")))
    initial, end = _initial_and_end(F.col("role"), F.col("text"))
    content = F.unhex(F.md5(F.concat("role", F.lit("\x00"), "text")))
    facts = ordered.select("conv_id", F.col("turn").cast("long").alias("turn"), initial.alias("initial"), end.alias("end"), content.alias("content"))
    kind = f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, {PLAN}"
    names = ["conv_id", *(column.split()[0] for column in PLAN.split(", "))]

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, types = None, None
        for batch in batches:
            types, done = [batch.schema.field("conv_id").type, *[pa.int64()] * 6, pa.string()], []
            for conv_id, *fact in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if now is None or now.conv_id != conv_id:
                    done += [now.row()] if now else []
                    now = _Faults(conv_id)
                now.add(*fact)
            yield _batch(done, names, types)
        if now:
            yield _batch([now.row()], names, types)

    return facts.mapInArrow(plan, kind)


def _batch(rows: list[tuple], names: list[str], types: list[pa.DataType]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(names)
    return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)


class _Repair:
    """Applies one conversation's edits to its turns as they pass by."""

    def __init__(self, conv_id, audit: str):
        self.conv_id, self.audit = conv_id, audit
        self.at, self.place, self.position = 0, START, 0

    def _put(self, initial: str, role: str, text: str) -> tuple:
        self.place = STEPS[initial][self.place]
        self.position += 1
        return (self.conv_id, self.position, role, text)

    def _due(self) -> str:
        """The role, by its initial, that has to come next."""
        return "a" if self.place == USER else "u"

    def inserted(self) -> Iterator[tuple]:
        while self.audit[self.at : self.at + 1] == "I":
            self.at += 1
            yield self._put(self._due(), ROLES[self._due()], "")

    def turn(self, role: str, text: str) -> Iterator[tuple]:
        yield from self.inserted()
        edit = self.audit[self.at]
        self.at += 1
        if edit == "K":
            yield self._put(role[0], role, text)
        elif edit == "R":
            yield self._put(self._due(), ROLES[self._due()], text)


def repair_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired conversations: ``conv_id``, ``position`` (from 1), ``role`` and ``text``.

    ``plans`` comes from ``plan_repairs`` over the same turns.  Each conversation's edits travel
    in front of its turns, which pass through the task one by one.  Rows stay in order within
    their partitions.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    number = F.col("turn").cast("long").alias("turn")
    rows = turns.select("conv_id", F.lit(1).alias("kind"), number, role.alias("role"), text.alias("text"))
    edits = plans.select(
        "conv_id", F.lit(0).alias("kind"), F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"), F.col("audit").alias("text")
    )
    kind = turns.schema["conv_id"].dataType.simpleString()
    names = ["conv_id", "position", "role", "text"]

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, types = None, None
        for batch in batches:
            types, done = [batch.schema.field("conv_id").type, pa.int64(), pa.string(), pa.string()], []
            for conv_id, is_turn, _, role, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if is_turn:
                    done.extend(now.turn(role, text))
                else:
                    done.extend(now.inserted() if now else ())
                    now = _Repair(conv_id, text)
            yield _batch(done, names, types)
        if now:
            yield _batch(list(now.inserted()), names, types)

    ordered = _ordered(rows.unionByName(edits), "kind")
    return ordered.mapInArrow(repair, f"conv_id {kind}, position long, role string, text string")


def _digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of every repaired conversation, its turns as ``role:text`` in lines."""
    kind = repaired.schema["conv_id"].dataType.simpleString()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, sha, types = None, None, None
        for batch in batches:
            types, done = [batch.schema.field("conv_id").type, pa.string()], []
            for conv_id, position, role, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if position == 1:
                    done += [(now, sha.hexdigest())] if sha else []
                    now, sha = conv_id, hashlib.sha256()
                sha.update(f"{'' if position == 1 else chr(10)}{role}:{text}".encode())
            yield _batch(done, ["conv_id", "repaired_sha256"], types)
        if sha:
            yield _batch([(now, sha.hexdigest())], ["conv_id", "repaired_sha256"], types)

    return repaired.mapInArrow(digest, f"conv_id {kind}, repaired_sha256 string")


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per ``conv_id`` of ``conversations``: faults, cost, edits and a checksum of the repair.

    Conversations without turns have zeros, no edits and the checksum of an empty text.
    """
    plans = store(plan_repairs(turns), "repair-plans")
    digests = _digests(repair_turns(turns, plans))
    known = conversations.select("conv_id").distinct()
    for part in (plans, digests):
        named = part.withColumnRenamed("conv_id", "__conv_id")
        known = known.join(named, F.col("conv_id").eqNullSafe(F.col("__conv_id")), "left").drop("__conv_id")
    empty = {c: 0 for c in plans.columns if c not in ("conv_id", "audit")}
    return known.fillna(empty | {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()})
