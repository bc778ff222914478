"""Find documents that hold benchmark passages, also slightly altered ones.

Q-gram lemma filtering: ``k`` edits destroy at most ``k * q`` of the ``q``-grams of a
passage of length ``n``, so a copy within ``k`` edits shares at least ``n - q + 1 - k * q`` of them
with the document, on diagonals at most ``k`` apart.  Shared q-grams are
counted in overlapping bands of diagonals; bands that reach the bound are
verified by a banded alignment.

Both sides are compared in lower case with single spaces, as UTF-8 bytes.  Passages longer than
``WINDOW`` bytes are cut into half-overlapping windows, each of which counts as a passage.  So do
half-overlapping windows of ``QUOTE`` bytes, so that any quote of one and a half times
that length holds a whole one; they tell the edits only where no longer passage is found.
The passages are read in blocks of ``BLOCK_BYTES``; each block is sent to
the executors and compared with all documents, so memory does not grow with the benchmark.

Defined cases: null or empty texts hold nothing; passages under ``SHORTEST`` bytes say too
little to accuse a document and are left out; repeated rows are each judged.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parity.llm.shared import broadcast_if_small, map_rows, written

Q = 8  # bytes: a q-gram is one 64-bit word
EDIT_SHARE = 0.05
WINDOW = 400
QUOTE = 150
SHORTEST = 32
BLOCK_BYTES = 1_000_000
_BAND = 32  # more diagonals than the edits of the longest window
_SPREAD, _SHIFT = np.uint64(0x9E3779B97F4A7C15), np.uint64(43)


def normalized(text: str | None) -> bytes:
    return " ".join((text or "").lower().split()).encode()


def qgrams(text: bytes) -> np.ndarray:
    """The ``Q``-byte word at every position."""
    return np.ndarray(max(0, len(text) - Q + 1), dtype="<u8", buffer=text, strides=(1,)) if len(text) >= Q else \
        np.zeros(0, dtype="<u8")


def aligned(passage: bytes, text: bytes, low: int, high: int, budget: int) -> int | None:
    """Fewest edits that turn ``passage`` into some stretch of ``text``, within the diagonals from
    ``low`` to ``high`` (position in the text less position in the passage); None beyond ``budget``."""
    if passage in text[max(0, low):high + len(passage)]:
        return 0
    p = np.frombuffer(passage, np.uint8)
    width = high - low + 1
    pad = max(0, -low)
    t = np.frombuffer(bytes(pad) + text[max(0, low):high + len(passage)] + bytes(width), np.uint8)
    steps, row = np.arange(width), np.zeros(width, np.int64)
    for i in range(len(p)):
        here = t[i:i + width]
        if len(here) < width:
            here = np.pad(here, (0, width - len(here)))
        change = row + (here != p[i])
        change[:-1] = np.minimum(change[:-1], row[1:] + 1)
        row = np.minimum.accumulate(change - steps) + steps
        if row.min() > budget:
            return None
    return int(row.min())


def windows(text: bytes, size: int) -> list[bytes]:
    """Half-overlapping stretches of ``size`` bytes that cover ``text``; the last ends with it."""
    return [text[at:at + size] for at in [*range(0, len(text) - size, size // 2), max(0, len(text) - size)]]


class PassageIndex:
    """The q-grams of a block of passages, sorted, with where they occur."""

    def __init__(self, items: list[tuple[int, str]]):
        self.passages: list[tuple[int, bytes, int]] = []
        self.quote: list[bool] = []
        for item, text in items:
            whole = normalized(text)
            if len(whole) < SHORTEST:
                continue
            for size in (WINDOW, QUOTE) if len(whole) > QUOTE else (WINDOW,):
                for part in windows(whole, size):
                    self.passages.append((item, part, int(len(part) * EDIT_SHARE)))
                    self.quote.append(size == QUOTE)
        grams = [qgrams(p) for _, p, _ in self.passages] or [np.zeros(0, "<u8")]
        code = np.concatenate(grams)
        order = np.argsort(code, kind="stable")
        self.code = code[order]
        self.passage = np.concatenate([np.full(len(g), i) for i, g in enumerate(grams)])[order]
        self.place = np.concatenate([np.arange(len(g)) for g in grams])[order]
        self.bound = np.array([len(p) - Q + 1 - k * Q for _, p, k in self.passages], dtype=np.int64)
        self.known = np.zeros(1 << (64 - int(_SHIFT)), dtype=bool)
        self.known[(self.code * _SPREAD) >> _SHIFT] = True

    def matches(self, text: str | None) -> dict[int, int]:
        """Benchmark items found in ``text``, with their edits."""
        doc = normalized(text)
        grams = qgrams(doc)
        at = np.flatnonzero(self.known[(grams * _SPREAD) >> _SHIFT])
        if not len(self.bound) or len(at) < self.bound.min():
            return {}
        low = np.searchsorted(self.code, grams[at], "left")
        count = np.searchsorted(self.code, grams[at], "right") - low
        rank = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
        passage = self.passage[rank]
        band = (np.repeat(at, count) - self.place[rank]) // _BAND + len(doc)  # kept positive for the key
        key = np.concatenate([passage, passage]) << 40 | np.concatenate([band, band - 1])
        key, shared = np.unique(key, return_counts=True)
        found: dict[int, tuple[bool, int]] = {}
        for k in key[shared >= self.bound[key >> 40]].tolist():
            item, part, budget = self.passages[k >> 40]
            quote = self.quote[k >> 40]
            if item in found and found[item] <= (quote, 0):
                continue
            first = ((k & (1 << 40) - 1) - len(doc)) * _BAND
            edits = aligned(part, doc, first - budget, first + 2 * _BAND + budget, budget)
            if edits is not None:
                found[item] = min((quote, edits), found.get(item, (quote, edits)))
        return {item: edits for item, (_, edits) in found.items()}


def blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    block, size = [], 0
    for row in benchmark.select("item_id", "text").filter("text is not null").toLocalIterator():
        block.append((row["item_id"], row["text"]))
        size += len(row["text"])
        if size >= BLOCK_BYTES:
            yield block
            block, size = [], 0
    yield block


def contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, edits`` for every benchmark item (``item_id, text``) that a document holds."""
    spark = documents.sparkSession
    found = []
    for block in blocks(benchmark):
        index = spark.sparkContext.broadcast(PassageIndex(block))

        def make(index=index):
            def find(ids, texts):
                rows = [(d, i, k) for d, t in zip(ids, texts) for i, k in index.value.matches(t).items()]
                return [list(c) for c in zip(*rows)] or [[], [], []]
            return find
        found.append(map_rows(documents.select(F.col("doc_id").cast("long"), "text"), make,
                              "doc_id long, item_id long, edits int"))
    return reduce(DataFrame.union, found)


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents`` without those that hold a benchmark passage, each judged by its own text."""
    text_id = F.xxhash64("text", "doc_id")
    ids = written(contaminated(documents.select(text_id.alias("doc_id"), "text"), benchmark)
                  .select(F.col("doc_id").alias("id")).distinct(), "contaminated")
    rows = documents.select(text_id.alias("id"), F.struct("*").alias("row"))
    return rows.join(broadcast_if_small(ids), "id", "left_anti").select("row.*")
