"""Repair the turn structure of conversations at the least cost.

A sound conversation is empty, or an optional system turn followed by pairs of a user and an
assistant turn.  Turns may be kept (free), given the other role (3), deleted (4) or inserted empty
(3).  A turn without text, or one that repeats an earlier turn's role and text, must be deleted; one
that stops before a sentence ends costs 3 more unless it is deleted.  Of equally cheap repairs
the one whose edit letters (``D``, ``I``, ``K``, ``R``) come first in the alphabet wins.

The search is a Viterbi pass over four states: nothing yet, and the role of the last turn.
Every state keeps one survivor, the best way to reach it, as a leaf of a tree of back pointers that
counts its references.  The stem that all survivors share can't change any more, so its edits are
handed on and its turns forgotten.  Memory thus follows the undecided end of a conversation, not
its length.  Survivors of equal cost are told apart by their whole undecided ends; the order
of those ends is carried along as a rank, so that comparing them takes one step.

Spark groups turns by conversation and sorts them; a task then reads them as a stream.
Texts cross the network once.  One conversation is read by one task, since its digest
takes the turns in order, but it is never held there whole.

Defined cases: turns are ordered by number (none first), then role and text; a missing role
fits no place; a missing text is an empty one; turns without ``conv_id`` form one conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RETYPE, DELETE, INSERT, CUT_SHORT = 3, 4, 3, 3
#: White space between words: space and the controls from tab to carriage return.
BLANKS = " \t\n\x0b\x0c\r"
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
ROLE_OF = {USER: "user", ASSISTANT: "assistant"}
STATE_OF = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
#: The user or assistant turn that may follow each state.
NEXT = {NOTHING: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}

EDITS = ("conv_id long, place long, edit string, fault string, turn long, old_role string, role string, "
         "text string, cost long")
REPORT = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
          "audit string, repaired_sha256 string")


def _moves(state: int, role: int | None, fault: str | None) -> list[tuple[int, int, str]]:
    """What may happen up to and with the next turn: new state, cost and edit letters."""
    out, inserted, letters = [], 0, ""
    for _ in range(3):
        out.append((state, inserted + DELETE, letters + "D"))
        if fault not in ("blank", "duplicate"):
            extra = inserted + (CUT_SHORT if fault == "truncated" else 0)
            if role == NEXT[state] or (role == SYSTEM and state == NOTHING):
                out.append((role, extra, letters + "K"))
            out.append((NEXT[state], extra + RETYPE, letters + "R"))
        state, inserted, letters = NEXT[state], inserted + INSERT, letters + "I"
    return out


MOVES = {(s, r, f): _moves(s, r, f) for s in range(4) for r in (SYSTEM, USER, ASSISTANT, None)
         for f in (None, "blank", "duplicate", "truncated")}


class _Step:
    """A node of the tree: the edits up to and with one turn."""

    __slots__ = ("parent", "edits", "turn", "uses")

    def __init__(self, parent, edits, turn):
        self.parent, self.edits, self.turn, self.uses = parent, edits, turn, 0
        if parent is not None:
            parent.uses += 1


def _release(step: _Step) -> None:
    step.uses -= 1
    while step.uses == 0 and step.parent is not None:
        step = step.parent
        step.uses -= 1


class Repair:
    """The repair of one conversation whose turns arrive in order.

    A turn is a tuple of number, role, text and fault.  ``add`` and ``finish`` return the
    edits decided since the last call, as tuples of letter, turn (none when
    inserted), new role and cost."""

    def __init__(self):
        self.stem = _Step(None, "", None)
        self.stem.uses = 1
        self.survivors = {NOTHING: (0, 0, self.stem)}
        self.state, self.pending, self.look_at = NOTHING, 0, 16

    def add(self, turn: tuple) -> list[tuple]:
        role = STATE_OF.get((turn[1] or "")[:1])
        best: dict[int, tuple] = {}
        for state, (cost, rank, step) in self.survivors.items():
            for new, extra, edits in MOVES[state, role, turn[3]]:
                found = (cost + extra, rank, edits, step)
                if new not in best or found[:3] < best[new][:3]:
                    best[new] = found
        # Whatever follows a system turn, or nothing, may as well follow an assistant turn;
        # only a system turn itself would then have to be deleted.
        if best[ASSISTANT][0] < best.get(SYSTEM, best[ASSISTANT])[0]:
            del best[SYSTEM]
        if NOTHING in best and best[ASSISTANT][0] + DELETE < best[NOTHING][0]:
            del best[NOTHING]
        order = sorted(best, key=lambda s: best[s][1:3])
        old = self.survivors
        self.survivors = {s: (best[s][0], rank, _Step(best[s][3], best[s][2], turn)) for rank, s in enumerate(order)}
        for _, _, step in self.survivors.values():
            step.uses += 1
        for _, _, step in old.values():
            _release(step)
        self.pending += 1
        return self._decided() if self.pending >= self.look_at else []

    def _decided(self, last: _Step | None = None) -> list[tuple]:
        """Edits of the stem that all survivors share, or of the whole way to ``last``."""
        path, step = [], last or next(iter(self.survivors.values()))[2]
        while step is not self.stem:
            path.append(step)
            step = step.parent
        out: list[tuple] = []
        while path and (last is not None or self.stem.uses == 1):
            self.stem = path.pop()
            self.stem.parent = None
            self.pending -= 1
            self._replay(self.stem.edits, self.stem.turn, out)
        # Looking again only after the rest has doubled keeps the total work linear.
        self.look_at = max(16, 2 * self.pending)
        return out

    def _replay(self, edits: str, turn: tuple | None, out: list[tuple]) -> None:
        for letter in edits:
            if letter == "D":
                out.append((letter, turn, None, DELETE))
                continue
            late = CUT_SHORT if letter != "I" and turn[3] == "truncated" else 0
            if letter == "K":
                self.state = STATE_OF[turn[1][0]]
                out.append((letter, turn, turn[1], late))
            else:
                self.state = NEXT[self.state]
                out.append((letter, None if letter == "I" else turn, ROLE_OF[self.state], late + (INSERT if letter == "I" else RETYPE)))

    def finish(self) -> list[tuple]:
        missing = {NOTHING: "", ASSISTANT: "", USER: "I", SYSTEM: "II"}
        _, _, tail, step = min((cost + INSERT * len(missing[s]), rank, missing[s], step)
                               for s, (cost, rank, step) in self.survivors.items())
        out = self._decided(step)
        self._replay(tail, None, out)
        return out


def with_faults(turns: DataFrame) -> DataFrame:
    """The turns of ``conv_id, turn, role, text`` with their first ``fault``: ``blank``, ``duplicate``,
    ``truncated`` or none.  Every conversation lies in one partition, in order."""
    body = F.rtrim("text", F.lit(BLANKS))
    same = Window.partitionBy("conv_id", "role", "_text").orderBy(F.asc_nulls_first("turn"))
    fault = (F.when(F.coalesce(body, F.lit("")) == "", "blank").when(F.col("_copy") > 1, "duplicate")
             .when(~F.right(body, F.lit(1)).isin(".", "!", "?"), "truncated"))
    return (turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role", "text")
            .repartition("conv_id").withColumn("_text", F.md5("text")).withColumn("_copy", F.row_number().over(same))
            .withColumn("fault", fault)
            .sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text", "_copy")
            .select("conv_id", "turn", "role", "text", "fault"))


def _stream(df: DataFrame, start: Callable[[], tuple[Callable, Callable]], schema: str) -> DataFrame:
    """Pass the rows of each partition, in order, through a function that returns result rows; another
    returns what is left at the end."""
    from pyspark.sql.types import _parse_datatype_string
    from pyspark.sql.pandas.types import to_arrow_schema
    target = to_arrow_schema(_parse_datatype_string(schema))

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), target)], schema=target)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        add, end = start()
        rows: list[tuple] = []
        for part in batches:
            for row in zip(*[c.to_pylist() for c in part.columns]):
                rows += add(row)
                if len(rows) >= 1000:
                    yield batch(rows)
                    rows = []
        rows += end()
        if rows:
            yield batch(rows)

    return df.mapInArrow(run, schema)


def repair_turns(turns: DataFrame) -> DataFrame:
    """One row per edit: its ``place`` in the conversation, the ``edit`` letter, the turn it concerns (none
    when inserted) with ``fault`` and ``old_role``, and the ``role`` and ``text`` that
    stand there afterwards (no role once deleted).  A partition holds whole conversations in order."""
    def start():
        open_ = {"conv": None, "repair": None, "place": 0}

        def rows(edits):
            out = []
            for letter, turn, role, cost in edits:
                number, old, text, fault = turn or (None, None, "", None)
                out.append((open_["conv"], open_["place"], letter, fault, number, old, role, text, cost))
                open_["place"] += 1
            return out

        def end():
            return rows(open_["repair"].finish()) if open_["repair"] else []

        def add(row):
            done = []
            if open_["repair"] is None or row[0] != open_["conv"]:
                done = end()
                open_.update(conv=row[0], repair=Repair(), place=0)
            return done + rows(open_["repair"].add(row[1:]))

        return add, end

    return _stream(with_faults(turns), start, EDITS)


class _Report:
    """Figures of one conversation, gathered edit by edit."""

    def __init__(self, conv):
        self.conv, self.audit, self.hash, self.kept = conv, [], hashlib.sha256(), 0
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.cost = self.illegal = self.numbers = 0
        self.first = self.last = self.before = None

    def add(self, edit, fault, turn, old_role, role, text, cost):
        self.audit.append(edit)
        self.cost += cost
        if edit != "I":
            if fault:
                self.faults[fault] += 1
            initial = (old_role or " ")[:1]
            self.illegal += self.before is not None and self.before + initial not in ("su", "ua", "au")
            self.before = initial
            if turn is not None and turn != self.last:
                self.first = turn if self.first is None else self.first
                self.last = turn
                self.numbers += 1
        if edit != "D":
            self.hash.update(("\n" if self.kept else "").encode() + f"{role}:{text}".encode())
            self.kept += 1

    def row(self):
        gaps = 0 if self.last is None else self.last - self.first + 1 - self.numbers
        return (self.conv, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.hash.hexdigest())


def repair_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation: missing turn numbers (``gaps``), turns per fault, neighbours in an
    impossible order (``illegal``), the repair's ``cost``, its edit letters (``audit``) and the
    SHA-256 of the repaired ``role:text`` lines.

    ``conversations`` may name all ``conv_id``; those without any turn get an empty report."""
    def start():
        open_: list[_Report] = []

        def end():
            return [open_.pop().row()] if open_ else []

        def add(row):
            done = end() if open_ and row[1] == 0 else []
            if not open_:
                open_.append(_Report(row[0]))
            open_[0].add(*row[2:])
            return done

        return add, end

    report = _stream(repair_turns(turns), start, REPORT)
    if conversations is None:
        return report
    ids = conversations.select(F.col("conv_id").cast("long").alias("_id")).distinct()
    defaults: dict[str, Column] = {"audit": F.lit(""), "repaired_sha256": F.lit(hashlib.sha256().hexdigest())}
    return ids.join(report, F.col("_id").eqNullSafe(F.col("conv_id")), "left").select(
        F.col("_id").alias("conv_id"),
        *[F.coalesce(c, defaults.get(c, F.lit(0))).alias(c) for c in report.columns if c != "conv_id"])
