"""Repair of conversation structure with the cheapest edits.

A well-formed conversation is empty, or has pairs of a user's and an assistant's
turn, after at most one system turn.  Turns can be kept, given another role or
deleted, and empty turns can be inserted; every edit has a cost.  A dynamic
program over the turns keeps, for each state that a well-formed conversation can
be in, the cheapest edits that lead there.  Their initials are the audit; of
equally cheap audits the first in ASCII order wins.

Audits share their beginnings: each is a chain of linked edits, and a new edit
only points at the one before it.  Each edit also points at ancestors at distances
of powers of two and has a rolling hash of the audit up to it, so two audits are
compared by a binary search for their longest common prefix.  The edits in that
prefix are then compared one by one, as far as the chains aren't shared anyway,
so equal hashes of different audits do no harm.

Conversations are spread over tasks.  Each streams through one task in order of
its turns; edits that all open audits share are given out and forgotten, so a long
conversation is never held as a whole unless its roles leave the repair open to
the end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starlane.llm.text import BLANKS

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
TRUNCATED = 3  # added for a truncated turn that stays
ENDINGS = ".!?"
LEGAL = ("su", "ua", "au")

# States of a well-formed conversation: nothing yet, after a system, a user's and an assistant's turn.
START, SYSTEM, USER, ASSISTANT = range(4)
KEPT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}
NEXT = {START: USER, SYSTEM: USER, ASSISTANT: USER, USER: ASSISTANT}  # by a turn whose role can be chosen
ROLE = {USER: "user", ASSISTANT: "assistant"}
#: The most that any rest of a conversation can cost more from the first state than from the second.
DETOUR = {(ASSISTANT, START): 4, (SYSTEM, START): 6, (USER, START): 7, (START, SYSTEM): 0, (USER, SYSTEM): 3,
          (ASSISTANT, SYSTEM): 0, (START, USER): 3, (SYSTEM, USER): 3, (ASSISTANT, USER): 3, (START, ASSISTANT): 0,
          (SYSTEM, ASSISTANT): 6, (USER, ASSISTANT): 3}
BASE, PRIME = 257, (1 << 61) - 1

SUMMARY = T.StructType(
    [T.StructField(n, T.LongType()) for n in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    + [T.StructField("audit", T.StringType()), T.StructField("repaired_sha256", T.StringType())])


class Edit:
    """The last edit of an audit, linked to those before it."""

    __slots__ = ("before", "depth", "initial", "role", "text", "hash", "above")

    def __init__(self, before: Edit | None, initial: str = "", role: str | None = None, text: str | None = None):
        self.before, self.initial, self.role, self.text = before, initial, role, text
        self.depth = before.depth + 1 if before else 0
        self.hash = (before.hash * BASE + ord(initial)) % PRIME if before else 0
        self.above = []  # ancestors 1, 2, 4, ... edits back
        at = before
        while at is not None:
            self.above.append(at)
            k = len(self.above) - 1
            at = at.above[k] if len(at.above) > k else None

    def up(self, by: int) -> Edit:
        """The edit ``by`` places before this one."""
        at = self
        while by:
            k = by.bit_length() - 1
            at, by = at.above[k], by - (1 << k)
        return at


def _same(a: Edit, b: Edit) -> bool:
    """Whether two audits of equal length are equal, edit by edit until they are the same chain."""
    while a is not b:
        if a.initial != b.initial:
            return False
        a, b = a.before, b.before
    return True


def comes_first(x: Edit, y: Edit) -> bool:
    """Whether the audit ending in ``x`` comes before that ending in ``y`` in ASCII order."""
    depth = min(x.depth, y.depth)
    a, b = x.up(x.depth - depth), y.up(y.depth - depth)
    if a.hash == b.hash and _same(a, b):
        return x.depth < y.depth
    if a.hash != b.hash:
        for k in reversed(range(len(a.above))):
            if k < min(len(a.above), len(b.above)) and a.above[k].hash != b.above[k].hash:
                a, b = a.above[k], b.above[k]
        if _same(a.before, b.before):
            return a.initial < b.initial
    # Different audits with one hash: look for the first difference edit by edit.
    a, b, less = x.up(x.depth - depth), y.up(y.depth - depth), False
    while a is not b:
        if a.initial != b.initial:
            less = a.initial < b.initial
        a, b = a.before, b.before
    return less


class Turn(NamedTuple):
    number: int | None
    role: str
    text: str
    seen: bool


class Repair:
    """One conversation: takes its turns in order, and gives out edits as soon as they are certain."""

    def __init__(self):
        self.root = Edit(None)
        self.open = {START: (0, self.root)}  # cost and last edit of the cheapest audit to each state
        self.counts = dict.fromkeys(("blank", "duplicate", "truncated", "illegal"), 0)
        self.last: Turn | None = None
        self.numbers = None  # first and last turn number, and how many different ones
        self.audit, self.digest, self.turns = [], hashlib.sha256(), 0

    def add(self, turn: Turn) -> Iterator[Edit]:
        body = turn.text.strip(BLANKS)
        fault = ("blank" if not body else "duplicate" if turn.seen or turn == self.last
                 else "truncated" if body[-1] not in ENDINGS else None)
        if fault:
            self.counts[fault] += 1
        if self.last and self.last.role[:1] + turn.role[:1] not in LEGAL:
            self.counts["illegal"] += 1
        if turn.number is not None:
            first, last, n = self.numbers or (turn.number, None, 0)
            self.numbers = first, turn.number, n + (turn.number != last)
        self.last = turn._replace(seen=False)
        self._advance(turn, fault)
        return self._certain()

    def _advance(self, turn: Turn, fault: str | None) -> None:
        found: dict[int, tuple[int, Edit]] = {}

        def offer(state: int, cost: int, before: Edit, inserted: list[str], *edit) -> None:
            if state in found and found[state][0] < cost:
                return
            for role in inserted:
                before = Edit(before, INSERT, role, "")
            new = Edit(before, *edit)
            if state not in found or cost < found[state][0] or comes_first(new, found[state][1]):
                found[state] = cost, new

        stays = TRUNCATED if fault == "truncated" else 0
        for state, (cost, last) in self.open.items():
            offer(state, cost + COST[DELETE], last, [], DELETE)
            if fault in ("blank", "duplicate"):
                continue
            # Inserting before a deletion would only come later in ASCII order than after it.
            inserted: list[str] = []
            for _ in range(3):
                if kept := KEPT.get((state, turn.role[:1])):
                    offer(kept, cost + stays, last, inserted, KEEP, turn.role, turn.text)
                then = NEXT[state]
                offer(then, cost + COST[REROLE] + stays, last, inserted, REROLE, ROLE[then], turn.text)
                inserted, state, cost = [*inserted, ROLE[then]], then, cost + COST[INSERT]
        self.open = {s: best for s, best in found.items()
                     if not any(best[0] > other[0] + DETOUR[t, s] for t, other in found.items() if t != s)}

    def _certain(self) -> Iterator[Edit]:
        """Edits that all open audits begin with; they are then forgotten."""
        ends = [last for _, last in self.open.values()]
        depth = min(e.depth for e in ends)
        ends = [e.up(e.depth - depth) for e in ends]
        while any(e is not ends[0] for e in ends):
            ends = [e.before for e in ends]
        return self._given_out(ends[0])

    def _given_out(self, upto: Edit) -> Iterator[Edit]:
        edits, at = [], upto
        while at is not self.root:
            edits.append(at)
            at = at.before
        for edit in reversed(edits):
            self.audit.append(edit.initial)
            if edit.initial != DELETE:
                self.digest.update(f"{chr(10) if self.turns else ''}{edit.role}:{edit.text}".encode())
                self.turns += 1
            yield edit
        self.root = upto
        upto.before, upto.above, upto.text = None, [], None

    def close(self) -> Iterator[Edit]:
        """The last edits; afterwards ``summary`` is complete."""
        ways = []
        for state, (cost, last) in self.open.items():
            while state not in (START, ASSISTANT):
                state = NEXT[state]
                cost, last = cost + COST[INSERT], Edit(last, INSERT, ROLE[state], "")
            ways.append((cost, last))
        self.cost = min(cost for cost, _ in ways)
        cheapest = [last for cost, last in ways if cost == self.cost]
        best = cheapest[0]
        for other in cheapest[1:]:
            best = other if comes_first(other, best) else best
        return self._given_out(best)

    def summary(self) -> dict:
        first, last, n = self.numbers or (0, -1, 0)
        return {"gaps": last - first + 1 - n, **self.counts, "cost": self.cost, "audit": "".join(self.audit),
                "repaired_sha256": self.digest.hexdigest()}


def _marked(turns: DataFrame) -> DataFrame:
    """Turns without nulls, and whether an earlier one has the same role and text (``seen``).

    Repeated turns are found by an aggregation and joined back, so a long
    conversation or a very frequent turn is no one task's work.
    """
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"),
                        *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    rows = rows.withColumn("same", F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text")))
    at = F.struct(F.col("turn").isNotNull(), F.col("turn"))
    first = rows.groupBy(F.col("conv_id").alias("of"), F.col("same").alias("as")).agg(
        F.min(at).alias("first"), F.count("*").alias("n")).where(F.col("n") > 1)
    both = rows.join(first, rows["conv_id"].eqNullSafe(first["of"]) & (rows["same"] == first["as"]), "left")
    return both.select("conv_id", "turn", "role", "text", F.coalesce(at > F.col("first"), F.lit(False)).alias("seen"), "same")


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Repair all conversations of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``; others are ignored).

    A conversation's turns are taken by ``turn``, nulls first, then by role and
    text.  A null role or text counts as one blank; rows without ``conv_id``
    are one conversation.  Each turn has at most one fault: it is blank, a
    duplicate of an earlier turn, or truncated, which means that its text
    doesn't end in one of ``.!?``.  Blank and duplicate turns must go.

    Returns one row per edit: ``conv_id``, ``step`` (from 1), ``edit`` (K keep,
    R new role, D delete, I insert), and the repaired ``role`` and ``text``,
    null for deleted turns.  A last row of each conversation, without an edit,
    has its ``summary``: missing turn numbers (``gaps``), faults of each kind,
    adjacent roles out of order (``illegal``), the ``cost`` of the repair, its
    ``audit`` and the SHA-256 of the repaired ``role:text`` lines.
    """
    key = turns.schema["conv_id"].dataType
    schema = T.StructType([T.StructField("conv_id", key), T.StructField("step", T.LongType()),
                           T.StructField("edit", T.StringType()), T.StructField("role", T.StringType()),
                           T.StructField("text", T.StringType()), T.StructField("summary", SUMMARY)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shape, out, size, repair, current, step = None, [], 0, None, None, 0

        def record(edits: Iterator[Edit]) -> int:
            nonlocal step
            room = 0
            for edit in edits:
                step += 1
                room += len(edit.text or "") + 50
                out.append((current, step, edit.initial, edit.role, edit.text, None))
            return room

        def finish() -> None:
            record(repair.close())
            out.append((current, step + 1, None, None, None, repair.summary()))

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            return pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), shape)], schema=shape)

        for batch in batches:
            if shape is None:
                text, number = pa.string(), pa.int64()
                of = pa.struct([(f.name, number if f.dataType == T.LongType() else text) for f in SUMMARY])
                shape = pa.schema([("conv_id", batch.schema.field(0).type), ("step", number), ("edit", text),
                                   ("role", text), ("text", text), ("summary", of)])
            for conv, *turn in zip(*(c.to_pylist() for c in batch.columns)):
                if repair is None or conv != current:
                    if repair:
                        finish()
                    repair, current, step = Repair(), conv, 0
                size += record(repair.add(Turn(*turn)))
                if size > 1 << 20:
                    yield batch_of(out)
                    out, size = [], 0
        if repair:
            finish()
            yield batch_of(out)

    ordered = _marked(turns).repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "same").drop("same")
    return ordered.mapInArrow(run, schema)


def conversation_audits(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The summary of each conversation's repair, one row per distinct ``conv_id`` of ``conversations``.

    One that has no turns left needs no repair: its numbers are 0 and its audit is empty.
    """
    found = repair_conversations(turns).where(F.col("summary").isNotNull()).select(F.col("conv_id").alias("of"), "summary.*")
    every = conversations.select("conv_id").distinct()
    nothing = {f.name: 0 if f.dataType == T.LongType() else "" for f in SUMMARY}
    nothing["repaired_sha256"] = hashlib.sha256().hexdigest()
    return every.join(found, every["conv_id"].eqNullSafe(found["of"]), "left").drop("of").fillna(nothing)
