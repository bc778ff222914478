"""Conversation repair against trying every sequence of edits.  All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import product

import pytest

from parity.llm.structure import Repair, repair_report, repair_turns

SOUND = re.compile("(s?(ua)+)?")
SCHEMA = "conv_id long, turn long, role string, text string"


def faults(turns):
    seen, out = set(), []
    for _, role, text in turns:
        body = (text or "").rstrip(" \t\n\x0b\x0c\r")
        out.append("blank" if not body else "duplicate" if (role, text) in seen else None if body[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return out


def cheapest(turns):
    """Cost, letters and repaired lines of the best repair, found by trying them all."""
    options = []
    for (_, role, text), fault in zip(turns, faults(turns)):
        keep = 3 if fault == "truncated" else 0
        here = [("D", 4, [])]
        if fault not in ("blank", "duplicate"):
            here += [("K", keep, [(role, text)])] + [("R", 3 + keep, [(r, text)]) for r in ("user", "assistant")]
        options.append(here)
    inserts = [("I" * n, 3 * n, [(r, "") for r in roles]) for n in range(3) for roles in product(("user", "assistant"), repeat=n) if len(set(roles)) == n]
    best = None
    for picked in product(*[x for o in options for x in (inserts, o)], inserts):
        rows = [r for _, _, rows in picked for r in rows]
        if SOUND.fullmatch("".join((r[0] or " ")[:1] or " " for r in rows)):
            found = (sum(c for _, c, _ in picked), "".join(e for e, _, _ in picked), rows)
            best = found if best is None or found[:2] < best[:2] else best
    return best


def random_turns(rng, most):
    return [(i, rng.choice(["user", "assistant", "system", "tool", None]), rng.choice(["Yes.", "No!", "and then", "", "Why?"]))
            for i in range(rng.randrange(most + 1))]


def test_repairs_equal_trying_every_edit(spark):
    rng = random.Random(5)
    conversations = {i: random_turns(rng, 3) for i in range(100)}
    rows = [(i, *t) for i, turns in conversations.items() for t in turns]
    everyone = spark.createDataFrame([(i,) for i in conversations], "conv_id long")
    got = {r.conv_id: r for r in repair_report(spark.createDataFrame(rows, SCHEMA), everyone).collect()}
    assert got.keys() == conversations.keys()
    for i, turns in conversations.items():
        cost, letters, kept = cheapest(turns)
        found = faults(turns)
        initials = [(role or " ")[0] for _, role, _ in turns]
        assert (got[i].cost, got[i].audit) == (cost, letters), turns
        assert got[i].repaired_sha256 == hashlib.sha256("\n".join(f"{r}:{t}" for r, t in kept).encode()).hexdigest()
        assert [got[i].blank, got[i].duplicate, got[i].truncated] == [found.count(f) for f in ("blank", "duplicate", "truncated")]
        assert got[i].illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))


def run(turns):
    """Repair in a stream; also the most steps that were undecided at once."""
    repair, out, most = Repair(), [], 0
    for turn, fault in zip(turns, faults(turns)):
        out += repair.add((*turn, fault))
        most = max(most, repair.pending)
    return out + repair.finish(), most


@pytest.mark.parametrize("roles", [["user", "assistant"], ["user", "user", "assistant"]])
def test_a_long_conversation_is_decided_as_it_is_read(roles):
    turns = [(i, roles[i % len(roles)], f"Turn {i}.") for i in range(20_000)]
    edits, most = run(turns)
    assert most <= 32
    assert [e[1] for e in edits if e[0] != "I"] == [(*t, None) for t in turns]


def test_an_undecided_run_is_kept_until_its_end_decides():
    blank = [(0, "system", "Be brief.")] + [(i, "user", "") for i in range(1, 5000)]
    assert "".join(e[0] for e in run(blank)[0]) == "D" * 5000
    answered = blank + [(5000, "user", "Why?"), (5001, "assistant", "Because.")]
    assert "".join(e[0] for e in run(answered)[0]) == "K" + "D" * 4999 + "KK"


def test_odd_rows(spark):
    rows = [(None, None, None, None), (None, 2, "user", "Hi."), (7, 5, "user", "A."), (7, 9, "assistant", "B."), (7, 9, "assistant", "B."),
            (8, None, "user", "C."), (8, None, "assistant", "D.")]
    df = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA + ", fault string, place int")
    got = {r.conv_id: r for r in repair_report(df).collect()}
    assert got[None].audit == "DKI" and got[None].gaps == 0 and got[None].blank == 1
    assert (got[7].audit, got[7].gaps, got[7].duplicate, got[7].cost) == ("KKD", 3, 1, 4)
    assert got[8].audit == "IKKI" and got[8].gaps == 0
    edits = repair_turns(df).filter("conv_id = 7").orderBy("place").collect()
    assert [(e.edit, e.role, e.text) for e in edits] == [("K", "user", "A."), ("K", "assistant", "B."), ("D", None, "B.")]
    assert repair_report(df.limit(0)).count() == 0
