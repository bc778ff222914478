"""Remove repeated lines from a corpus, also those in which a few words differ.

Two lines of at least ``MIN_WORDS`` words are linked when few words need to be inserted, deleted
or replaced to turn one into the other: ``edit_budget`` of the shorter line, about one in eight.
The join is exact.  A line is split into one segment more than edits are allowed, so that one
segment at least stands unchanged, and near its old place, in every linked line:

* A line with room for one edit has two halves.  Lines look up the halves that a line as long as
  they are, or one word shorter, would have.
* All segments of a longer line hold at least ``SEGMENT`` words.  A segment is indexed by the
  ``SHINGLE`` words in it with the smallest hash, and lines look up the smallest of every stretch of
  ``SEGMENT`` words; the stretch that equals the segment has the same smallest.

Lines that meet at a key are compared by length, place and a sketch of their words, and then
verified with a banded bit-parallel edit distance.  Large groups of near copies never become pairs: each line
is first compared with two neighbours at every key, the one most like it and one by chance, which connects
most of a group.  Later it is compared only with lines of about its length that are
not yet in its class.  Links chain into classes; the first line of a class, in order of
``doc_id`` and position, stays, and the others go.

Defined cases: null text is empty text; blank lines separate paragraphs and always stay; words are
separated by spaces, however many; lines of fewer words are repeated only if equal, since one other word makes
another line; rows that share both ``doc_id`` and text count as one document; extra columns are carried along.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parity.llm.shared import broadcast_if_small, map_rows, written
from parity.operators.graph import link_components

MIN_WORDS = 8
SEGMENT = 8
SHINGLE = 4
# Lines from this length on may differ in more than one word.
_LONG = 3 * SEGMENT
_CHUNK_CHARS = 1_000_000
_BASE = 0x9E3779B97F4A7C15
_M1, _M2 = np.uint64(0xFF51AFD7ED558CCD), np.uint64(0xC2B2AE3D27D4EB4F)
# An index entry's length, place, sketch and whether it stands for a segment share one number.
# The highest length and place mean "any".
_SKETCH_BITS, _ANY = 38, 4095
_SEGMENT_BIT, _PLACE_AT, _SIZE_AT = 1 << _SKETCH_BITS, _SKETCH_BITS + 1, _SKETCH_BITS + 13


def edit_budget(words: int) -> int:
    """The words that may differ between a line of ``words`` words and one at least as long."""
    return max(1, words // SEGMENT - 1)


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(33))) * _M1
    h = (h ^ (h >> np.uint64(29))) * _M2
    return h ^ (h >> np.uint64(32))


class RangeHashes:
    """Hashes of any stretches of a sequence, as differences of one running polynomial."""

    _up = _down = np.ones(1, np.uint64)

    def __init__(self, values: np.ndarray):
        if len(values) >= len(self._up):
            for name, base in (("_up", _BASE), ("_down", pow(_BASE, -1, 1 << 64))):
                powers = np.full(max(len(values), _CHUNK_CHARS) + 1, base, dtype=np.uint64)
                powers[0] = 1
                setattr(RangeHashes, name, np.cumprod(powers))
        self._running = np.zeros(len(values) + 1, np.uint64)
        np.cumsum((values + np.uint64(1)) * self._up[:len(values)], out=self._running[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return _mixed((self._running[end] - self._running[start]) * self._down[start])


def _words(lines: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the words of all lines, and per line the number of its first word and of its words."""
    chars = np.frombuffer("".join(f"{line}\n" for line in lines).encode("utf-32-le"), dtype="<u4")
    gap = (chars == 32) | (chars == 10)
    edge = np.flatnonzero(np.diff(gap, prepend=True))
    start, end = edge[::2], edge[1::2]
    word = RangeHashes(chars)(start, end)
    first = np.searchsorted(start, np.append(0, np.flatnonzero(chars == 10)))
    return word, first[:-1], np.diff(first)


def _numbered(word: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Hashes that differ between the first, second and later places of a word in its line.

    A sketch of plain words would lose those that a line has twice."""
    line = np.repeat(np.arange(len(size), dtype=np.uint64), size)
    tag = _mixed(word + line * np.uint64(_BASE))
    order = np.argsort(tag, kind="stable")
    new = np.flatnonzero(np.diff(tag[order], prepend=~tag[order[:1]]))
    nth = np.empty(len(word), np.uint64)
    nth[order] = np.arange(len(word)) - np.repeat(new, np.diff(new, append=len(word)))
    return _mixed(word + nth * np.uint64(_BASE))


def _flipped(bits: np.ndarray, first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The exclusive or of each line's ``bits``."""
    sketch = np.zeros(len(size), np.int64)
    filled = np.flatnonzero(size)
    if len(filled):
        sketch[filled] = np.bitwise_xor.reduceat(bits, first[filled])
    return sketch


def word_sketches(lines: Sequence[str]) -> list[np.ndarray]:
    """256 bits per line in four numbers; each word flips one, so an edit changes two at most."""
    word, first, size = _words(lines)
    h = _numbered(word, size)
    bit = np.int64(1) << (h & np.uint64(63)).astype(np.int64)
    return [_flipped(np.where(h >> np.uint64(62) == part, bit, 0), first, size) for part in range(4)]


def index_entries(lines: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``key, line, info`` of all keys under which the lines are found, once per line and key."""
    word, first, size = _words(lines)
    stretch = RangeHashes(word)
    sketch = _flipped(np.int64(1) << (_numbered(word, size) % np.uint64(_SKETCH_BITS)).astype(np.int64), first, size)
    keys, owners, places, segments = [], [], [], []
    for shorter in (0, 1):
        line = np.flatnonzero((size - shorter >= MIN_WORDS) & (size - shorter < _LONG))
        length = size[line] - shorter
        a, z, half = first[line], first[line] + size[line], length // 2
        for side, (s, e) in enumerate(((a, a + half), (z - length + half, z))):
            keys.append(_mixed(stretch(s, e) + (2 * length + side).astype(np.uint64)))
            owners.append(line)
            places.append(np.full(len(line), _ANY))
            segments.append(np.full(len(line), shorter == 0))
    owner = np.repeat(np.arange(len(size)), size)
    if len(word) >= SEGMENT:
        at = np.arange(len(word) - SHINGLE + 1)
        h = stretch(at, at + SHINGLE)
        stretches = len(word) - SEGMENT + 1
        least, where = h[:stretches].copy(), np.zeros(stretches, np.int64)
        for ahead in range(1, SEGMENT - SHINGLE + 1):
            lower = h[ahead:ahead + stretches] < least
            least[lower], where[lower] = h[ahead:ahead + stretches][lower], ahead
        inside = (owner[:stretches] == owner[SEGMENT - 1:]) & (size[owner[:stretches]] >= _LONG)
        chosen, segment = np.zeros((2, len(h)), dtype=bool)
        chosen[(at[:stretches] + where)[inside]] = True
        segment[(at[:stretches] + where)[inside & ((at[:stretches] - first[owner[:stretches]]) % SEGMENT == 0)]] = True
        at = np.flatnonzero(chosen)
        keys.append(h[at])
        owners.append(owner[at])
        places.append(at - first[owner[at]])
        segments.append(segment[at])
    key, line, place, segment = (np.concatenate(parts) for parts in (keys, owners, places, segments))
    order = np.lexsort((~segment, key, line))
    key, line, place, segment = key[order], line[order], np.minimum(place[order], _ANY), segment[order]
    new = np.append(True, (key[1:] != key[:-1]) | (line[1:] != line[:-1]))[:len(key)]
    place[:-1][~new[1:]] = _ANY  # a key that a line has in several places
    place[1:][~new[1:]] = _ANY
    key, line, place, segment = key[new], line[new], place[new], segment[new]
    info = np.minimum(size[line], _ANY) << _SIZE_AT | place << _PLACE_AT | segment * _SEGMENT_BIT | sketch[line]
    return key.view(np.int64), line, info


def may_link(a: Column, b: Column, changed: Column | None = None) -> Column:
    """Whether two index entries allow their lines to be linked, by length, place and the ``changed`` bits
    of a sketch, by default that of the entries."""
    size_a, size_b = F.shiftrightunsigned(a, _SIZE_AT), F.shiftrightunsigned(b, _SIZE_AT)
    place_a, place_b = (F.shiftrightunsigned(x, _PLACE_AT).bitwiseAND(_ANY) for x in (a, b))
    shorter = F.least(size_a, size_b)
    budget = F.greatest(F.lit(1), F.floor(shorter / SEGMENT) - 1)
    # A replaced word changes at most two bits of a sketch, an added or deleted one changes one.
    if changed is None:
        changed = F.bit_count(a.bitwiseXOR(b).bitwiseAND(_SEGMENT_BIT - 1))
    more = F.abs(size_a - size_b)
    return (shorter == _ANY) | ((more <= budget) & (changed <= 2 * budget - more) & (
        (place_a == _ANY) | (place_b == _ANY) | (F.abs(place_a - place_b) <= budget)))


def edit_distance(a: Sequence, b: Sequence, limit: int) -> int | None:
    """Edit distance of two sequences, or None beyond ``limit``.

    After common ends are cut off, one machine word per error count holds which
    of the ``2 * limit + 1`` diagonals can be reached.
    """
    if a == b:
        return 0
    if abs(len(a) - len(b)) > limit:
        return None
    n = min(len(a), len(b))
    left = next((i for i in range(0, n, 64) if a[i:i + 64] != b[i:i + 64]), n)
    while left < n and a[left] == b[left]:
        left += 1
    right = 0
    while right < n - left and a[-1 - right] == b[-1 - right]:
        right += 1
    a, b = a[left:len(a) - right], b[left:len(b) - right]
    places: dict[str, int] = {}
    for i, c in enumerate(a):
        places[c] = places.get(c, 0) | 1 << (i + limit)
    band = (1 << (2 * limit + 1)) - 1
    reach = [(1 << (limit + d + 1)) - (1 << limit) for d in range(limit + 1)]
    for j, c in enumerate(b):
        match = places.get(c, 0) >> j & band
        before = reach
        reach = [before[0] & match]
        for d in range(1, limit + 1):
            reach.append((before[d] & match | before[d - 1] | before[d - 1] >> 1 | reach[d - 1] << 1) & band)
        if not reach[limit]:
            return None
    end = 1 << (len(a) - len(b) + limit)
    return next((d for d, r in enumerate(reach) if r & end), None)


def linked(a: str, b: str) -> bool:
    """Whether two lines are within the edits that their length allows."""
    s, t = ([word for word in line.split(" ") if word] for line in (a, b))
    shorter = min(len(s), len(t))
    limit = edit_budget(shorter)
    if shorter < MIN_WORDS or abs(len(s) - len(t)) > limit:
        return False
    x, y = Counter(s), Counter(t)
    if max((x - y).total(), (y - x).total()) > limit:
        return False
    # Most linked lines differ little, and a narrow band tells so at once.
    return edit_distance(s, t, min(limit, 4)) is not None or limit > 4 and edit_distance(s, t, limit) is not None


def _in_chunks(lines: DataFrame, entries: Callable[[np.ndarray, list[str]], list[np.ndarray]], schema: str) -> DataFrame:
    """Run ``entries`` over the different lines (``id, line``) of every batch, about ``_CHUNK_CHARS`` characters at a time."""
    names = [field.split()[0] for field in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, first = np.unique(batch.column(0).to_numpy(), return_index=True)
            texts = batch.column(1).take(pa.array(first)).to_pylist()
            ends, at = np.cumsum([len(t) + 1 for t in texts]), 0
            while at < len(ids):
                done = ends[at - 1] if at else 0
                to = max(at + 1, int(np.searchsorted(ends, done + _CHUNK_CHARS, side="right")))
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in entries(ids[at:to], texts[at:to])], names=names)
                at = to

    return lines.select("id", "line").mapInArrow(run, schema)


def _verified(pairs: DataFrame, lines: DataFrame, job: str) -> DataFrame:
    """The pairs ``a, b`` of ids whose lines are linked."""
    pairs = written(pairs, f"{job}-pairs")
    wanted = written(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), f"{job}-ids")
    texts = written(lines.join(broadcast_if_small(wanted), "id", "left_semi")
                    .groupBy("id").agg(F.min("line").alias("line")), f"{job}-texts")

    def make():
        return lambda a, b, s, t: [a, b, [linked(x, y) for x, y in zip(s, t)]]
    both = (pairs.join(texts.toDF("a", "s"), "a").join(texts.toDF("b", "t"), "b").select("a", "b", "s", "t"))
    return written(map_rows(both, make, "a long, b long, linked boolean").filter("linked").select("a", "b"), f"{job}-links")


def near_line_links(lines: DataFrame) -> DataFrame:
    """Links ``a, b`` between ids of different lines (``id, line``) that differ by few words.

    They connect all lines of a class; links within a class that are not needed for that are left out.
    """
    lines = lines.select("id", "line")

    def index(ids: np.ndarray, texts: list[str]) -> list[np.ndarray]:
        key, line, info = index_entries(texts)
        return [key, ids[line], info]

    entries = _in_chunks(lines, index, "key long, id long, info long")
    alike = Window.partitionBy("key").orderBy("info", "id")
    before, after = F.lag("id").over(alike), F.lead("id").over(alike)
    shared = written(entries.select("*", before.alias("before"), after.alias("after"), F.lag("info").over(alike).alias("info_before"))
                     .filter("before != id or after != id")
                     .select("key", "id", "info", F.when(may_link(F.col("info"), F.col("info_before")), F.col("before")).alias("before")), "line-keys")
    by_chance = Window.partitionBy("key").orderBy(F.xxhash64("id"))
    met = shared.select("*", F.lag("id").over(by_chance).alias("other"), F.lag("info").over(by_chance).alias("info_other"))
    beside = (met.select("id", F.explode(F.array("before", F.when(may_link(F.col("info"), F.col("info_other")), F.col("other")))).alias("other"))
              .filter("id != other").select(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")).distinct())
    neighbours = _verified(beside, lines, "line-neighbours")
    classes = written(link_components(neighbours, "a", "b").toDF("id", "class"), "line-neighbour-classes")
    by_key = Window.partitionBy("key")
    open_keys = written(shared.join(broadcast_if_small(classes), "id", "left")
                        .select("key", "id", "info", F.coalesce("class", "id").alias("class"))
                        .select("*", F.min("class").over(by_key).alias("low"), F.max("class").over(by_key).alias("high"))
                        .filter("low < high").select("key", "id", "info", "class").distinct(), "line-open-keys")
    # Long lines allow more edits than the short sketch can tell apart, so the lines left get a longer one.
    # It is taken before the join, which then shuffles no texts.
    ids = written(open_keys.select("id").distinct(), "line-open-ids")
    sketches = written(_in_chunks(lines, lambda ids, texts: [ids, *word_sketches(texts)], "id long, s0 long, s1 long, s2 long, s3 long")
                       .join(broadcast_if_small(ids), "id", "left_semi").dropDuplicates(["id"]), "line-sketches")
    # A linked line is less than an eighth longer, so it has the same band of lengths or the next.
    size = F.shiftrightunsigned("info", _SIZE_AT)
    band = F.floor(F.log(size) / math.log(1 + 1 / SEGMENT))
    sketched = open_keys.join(broadcast_if_small(sketches), "id").select("*", size.alias("size"), band.alias("band"))
    a, b = (sketched.select("key", "band", *[F.col(c).alias(f"{c}_{side}") for c in sketched.columns if c not in ("key", "band")]) for side in "ab")
    # One segment of the shorter line stands in the longer one.
    a = a.filter(F.col("info_a").bitwiseAND(_SEGMENT_BIT) != 0).withColumn("band", F.explode(F.array("band", F.col("band") + 1)))
    changed = sum((F.bit_count(F.col(f"s{i}_a").bitwiseXOR(F.col(f"s{i}_b"))) for i in range(4)), F.lit(0))
    longer = (F.col("size_a") < F.col("size_b")) | ((F.col("size_a") == F.col("size_b")) & (F.col("class_a") < F.col("class_b")))
    others = (a.join(b, ["key", "band"]).filter((F.col("class_a") != F.col("class_b")) & longer & may_link(F.col("info_a"), F.col("info_b"), changed))
              .select(F.least("id_a", "id_b").alias("a"), F.greatest("id_a", "id_b").alias("b")).distinct())
    return neighbours.union(_verified(others, lines, "line-others"))


def _same_document(text_hash: Column) -> Column:
    return F.col("doc_id").eqNullSafe(F.col("_id")) & (text_hash == F.col("_hash"))


def line_decisions(documents: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``text_hash``, ``line_classes`` (a class id for every line, in order)
    and ``kept`` (the numbers of the lines that stay)."""
    lines = (documents.select("doc_id", F.xxhash64("text").alias("text_hash"), F.posexplode(F.split(F.coalesce("text", F.lit("")), "\n")).alias("line_no", "line"))
             .withColumn("id", F.xxhash64("line")))
    links = written(near_line_links(lines), "line-links")
    labels = written(link_components(links, "a", "b").toDF("id", "component"), "line-classes")
    # A second hash tells equal lines from different lines with one id.
    placed = written(lines.select("doc_id", "text_hash", "line_no", "id", (F.trim("line") == "").alias("blank"),
                                  F.xxhash64("line", F.lit(1)).alias("check"))
                     .join(broadcast_if_small(labels), "id", "left")
                     .select("doc_id", "text_hash", "line_no", "blank", F.coalesce("component", "id").alias("class"),
                             F.when(F.col("component").isNull(), F.col("check")).alias("check")), "line-places")
    first = (placed.filter("not blank").groupBy("class", "check")
             .agg(F.min(F.struct("doc_id", "text_hash", "line_no")).alias("f")).select("f.*"))
    stays = first.union(placed.filter("blank").select("doc_id", "text_hash", "line_no"))
    kept = stays.groupBy("doc_id", "text_hash").agg(F.sort_array(F.collect_set("line_no")).alias("kept"))
    whole = placed.groupBy("doc_id", "text_hash").agg(
        F.sort_array(F.collect_set(F.struct("line_no", "class"))).alias("all"))
    return (whole.join(kept.toDF("_id", "_hash", "kept"), _same_document(F.col("text_hash")), "left")
            .select("doc_id", "text_hash", F.col("all.class").alias("line_classes"),
                    F.coalesce("kept", F.array().cast("array<int>")).alias("kept")))


def drop_repeated_lines(documents: DataFrame) -> DataFrame:
    """``documents`` with repeated lines cut out of ``text``; documents left without any text go,
    unless they had none before."""
    kept = line_decisions(documents).select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), "kept")
    lines = F.split("text", "\n")
    left = F.when(F.size("kept") == F.size(lines), F.col("text")).otherwise(
        F.array_join(F.transform("kept", lambda i: F.get(lines, i)), "\n"))
    others = [c for c in documents.columns if c != "text"]
    rows = documents.select("doc_id", "text", F.struct(*[F.col(f"`{c}`") for c in others]).alias("_row"))
    joined = rows.join(kept, _same_document(F.xxhash64("text"))).withColumn("_left", left)
    return (joined.filter(F.col("text").isNull() | (F.trim("text") == "") | (F.trim("_left") != ""))
            .select(*[F.col("_left").alias("text") if c == "text" else F.col("_row").getField(c).alias(c) for c in documents.columns]))
