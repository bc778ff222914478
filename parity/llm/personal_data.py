"""Find personal data: email and IP addresses, payment cards and phone numbers.

Rules find the usual notations exactly.  A character-level bidirectional LSTM with a
conditional random field over its tags adds others, such as phone numbers without a
country code or cards written with dots.  Its character scores are computed in overlapping
windows, merged by distance from the window's edge, and decoded once over the whole
stretch.  Added spans must pass the same arithmetic as the rules' (digit counts, check
digit, byte range) and must not touch a span of the rules.

Each kind has a digit or an at sign, so only stretches around these are given to the network; no text
is cut.

Defined cases: null and empty texts have no spans; repeated rows are each searched.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parity.llm.shared import map_rows
from parity.llm.tagger import CharacterTagger

KINDS = ("email", "ip", "card", "phone")
Span = tuple[str, int, int]
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_HINT = re.compile("[0-9@]")
_NOT_DIGIT = re.compile("[^0-9]+")
_AROUND = 24  # characters given to the network on either side of a digit or at sign


def passes_luhn(digits: str) -> bool:
    """The check digit rule of payment cards."""
    odd, even = digits[::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def valid(kind: str, text: str) -> bool:
    """Whether a span's characters can be of its kind."""
    digits = _NOT_DIGIT.sub("", text)
    if kind == "ip":
        parts = [p.lstrip("0") for p in _NOT_DIGIT.split(text) if p]
        return len(parts) == 4 and all(len(p) <= 3 and int(p or 0) <= 255 for p in parts)
    if kind == "card":
        return 14 <= len(digits) <= 19 and passes_luhn(digits)
    return kind == "email" or 10 <= len(digits) <= 15


def emails(text: str) -> list[Span]:
    """Addresses from left to right.  Starting from each at sign keeps long words linear."""
    found, end, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            end = domain.end()
            found.append(("email", start, end))
        at = text.find("@", max(end, at + 1))
    return found


def rule_spans(text: str | None) -> list[Span]:
    """All spans of the usual notations, by start, then kind."""
    if not text or not _HINT.search(text):
        return []
    found = emails(text)
    for kind, pattern in (("ip", _IP), ("card", _CARD), ("phone", _PHONE)):
        found += [(kind, m.start(), m.end()) for m in pattern.finditer(text) if valid(kind, m[0])]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def stretches(text: str) -> list[tuple[int, int]]:
    """The parts of ``text`` near a digit or an at sign."""
    parts: list[tuple[int, int]] = []
    for m in _HINT.finditer(text):
        low, high = max(0, m.start() - _AROUND), min(len(text), m.end() + _AROUND)
        if parts and low <= parts[-1][1]:
            parts[-1] = (parts[-1][0], high)
        else:
            parts.append((low, high))
    return parts


def labelled_examples(count: int, seed: int = 11) -> list[tuple[str, list[Span]]]:
    """Invented sentences with labelled personal data in many notations, and with numbers that are none."""
    rng = np.random.default_rng(seed)
    pick = lambda options: options[int(rng.integers(len(options)))]
    digits = lambda n: "".join(map(str, rng.integers(0, 10, n)))
    word = lambda: "".join(pick("etaoinshrdlucmfwypvbgkéüñ") for _ in range(int(rng.integers(2, 9))))

    def email() -> str:
        name = pick([word(), f"{word()}.{word()}", f"{word()}{digits(2)}", f"{word()}_{word()}"])
        return name + pick(["@", "@", " @ ", "@ "]) + pick([f"{word()}.com", f"mail{digits(1)}.{word()}.org", f"{word()}.de"])

    def ip() -> str:
        return pick([".", ".", ".", " . ", "-"]).join(str(int(rng.integers(256))) for _ in range(4))

    def card() -> str:
        number = pick("3456") + digits(14)
        number += next(d for d in "0123456789" if passes_luhn(number + d))
        return pick(["", " ", "-", ".", "/"]).join(number[i:i + 4] for i in range(0, 16, 4))

    def phone() -> str:
        a, b, c = digits(3), digits(3), digits(4)
        return pick([f"+{digits(1)} ({a}) {b}-{c}", f"({a}) {b}-{c}", f"{a}-{b}-{c}", f"{a}.{b}.{c}", f"+{digits(2)} {a} {b}{c}",
                     f"00{digits(2)} {a} {b} {c}", f"{a} {b} {c}"])

    def other() -> str:
        return pick([f"{digits(4)}-{digits(2)}-{digits(2)}", f"{digits(2)}:{digits(2)}:{digits(2)}", f"${digits(3)}.{digits(2)}",
                     f"v{digits(1)}.{digits(1)}.{digits(2)}", pick("AKX") + digits(3) + word().upper() + digits(6), digits(int(rng.integers(1, 13))),
                     f"{word()}={digits(4)}{word()}{digits(5)}", f"@{word()}", f"{digits(3)},{digits(3)},{digits(3)}"])
    makers = {"email": email, "ip": ip, "card": card, "phone": phone}
    examples = []
    for i in range(count):
        kind = (*KINDS, "")[i % 5]
        before, after = (" ".join(word() for _ in range(int(rng.integers(0, 5)))) for _ in range(2))
        before, after = before + pick([" ", " ", ": ", "\n"]), pick([" ", " ", ". ", ", ", ""]) + after
        body = makers[kind]() if kind else other()
        examples.append((before + body + after, [(kind, len(before), len(before) + len(body))] if kind else []))
    return examples


@lru_cache(maxsize=1)
def default_tagger() -> CharacterTagger:
    """The network trained on the invented sentences; the same in every run."""
    tagger = CharacterTagger(KINDS)
    tagger.fit(labelled_examples(4000))
    return tagger


def added_spans(text: str, known: list[Span], tagged: list[Span]) -> list[Span]:
    """Spans of the network that are valid, stand apart and touch no known span."""
    taken, added = list(known), []
    for kind, start, end in tagged:
        while start < end and text[start].isspace():
            start += 1
        while end > start and text[end - 1].isspace():
            end -= 1
        body = text[start:end]
        apart = not (text[start - 1:start].isalnum() or text[end:end + 1].isalnum() or text[start - 1:start] in ("=", "$"))
        shape = {"email": r"\S+ ?@ ?[^\s@]+\.[^\s@.]+", "ip": r"\d+( ?[.-] ?\d+){3}", "card": r"[\d ./-]+",
                 "phone": r"(\+|00)?[\d(][\d().\s-]*[().\s-][\d().\s-]*\d"}[kind]
        if apart and re.fullmatch(shape, body) and valid(kind, body) and all(end <= s or start >= e for _, s, e in taken):
            taken.append((kind, start, end))
            added.append((kind, start, end))
    return added


def find_personal_data(documents: DataFrame, tagger: CharacterTagger | None = None) -> DataFrame:
    """``doc_id`` with two arrays of ``kind, start, end`` in code points: ``rule_spans``, and ``spans`` that
    also has what the network adds; each by start, then kind."""
    shared = documents.sparkSession.sparkContext.broadcast(tagger or default_tagger())

    def make():
        def find(ids, texts):
            known = [rule_spans(t) for t in texts]
            parts = [(row, low, high) for row, t in enumerate(texts) if t for low, high in stretches(t)]
            tagged: list[list[Span]] = [[] for _ in texts]
            for (row, low, _), spans in zip(parts, shared.value.tag([texts[r][a:b] for r, a, b in parts])):
                tagged[row] += [(k, low + s, low + e) for k, s, e in spans]
            both = [sorted(k + added_spans(t or "", k, g), key=lambda s: (s[1], KINDS.index(s[0])))
                    for t, k, g in zip(texts, known, tagged)]
            as_rows = lambda spans: [{"kind": k, "start": s, "end": e} for k, s, e in spans]
            return [ids, [as_rows(s) for s in known], [as_rows(s) for s in both]]
        return find
    span = "array<struct<kind: string, start: int, end: int>>"
    return map_rows(documents.select(F.col("doc_id").cast("long"), "text"), make,
                    f"doc_id long, rule_spans {span}, spans {span}")


def span_digests(found: DataFrame) -> DataFrame:
    """Counts and a digest of the rules' spans, and all spans as text."""
    joined = lambda c: F.array_join(F.transform(c, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("rule_spans", lambda s: s["kind"] == kind)).cast("long")
    counts = [count(k).alias(f"n_{k}") for k in KINDS]
    return found.select("doc_id", *counts, F.sha2(joined("rule_spans"), 256).alias("base_sha256"),
                        joined("spans").alias("spans"))
