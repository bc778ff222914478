"""Rank all documents for each of a set of texts by the words they share.

A term is a run of ASCII letters, digits and any characters beyond ASCII, with A-Z lower-cased.  A
document's score for an item sums, over the item's distinct terms, the term's weight times
``(1e9 * tf) // (1000 * tf + 8 * m)``, where ``tf`` counts the term in the document and ``m`` is
``10 + 90 * length // average length``.  Rarer terms weigh more.  All is integer
arithmetic, so equal documents have equal scores; ties go to the smaller ``doc_id``.

Items are taken in blocks of bounded size.  For each block:

1. one pass over the documents writes their length and how often they hold the block's terms;
2. Spark counts from that table the documents, their length and each term's documents;
3. a second pass over the table ranks.  A task takes some thousand documents at a time.  For an
   item, one bit per term says which documents hold it; the bits of a document form its mask,
   and documents with the same mask form a group.  A group can't score more than its terms at their
   highest.  Groups are scored from the highest such limit down, until no limit reaches the
   worst score still in the ranking.  Every task returns its best documents only;
4. a window over those rows makes the final ranking.

Defined cases: a null text has no terms; an item without terms, or whose terms no document
holds, gets no rows; documents without ``doc_id`` count in the statistics but can't be ranked;
repeated items are ranked each for itself.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parity.llm.shared import map_rows
from parity.session import run_dir

BEST = 10
#: Text of the items of one block; what the tasks receive grows with it.
BLOCK_BYTES = 4_000_000
#: Documents of which a task forms groups at once.
GROUPED = 8192

# Bytes that end a term become spaces.  Every byte of a character beyond ASCII is 0x80 or more.
_FOLD = bytes(c if c >= 0x80 or chr(c).isalnum() else 0x20 for c in range(256)).lower()


def terms(text: bytes | None) -> list[bytes]:
    """The terms of a UTF-8 text, repeats included."""
    return (text or b"").translate(_FOLD).split()


def top_documents(documents: DataFrame, items: DataFrame, best: int = BEST, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The ``best`` documents of every item as ``item_id, rank, doc_id, score``, rank 1 first."""
    spark = documents.sparkSession
    text = F.col("text").cast("binary")
    blocks = 1 + (items.agg(F.sum(F.octet_length(text))).first()[0] or 0) // block_bytes
    folder = run_dir(spark, "ranking")
    for block in range(blocks):
        # Items are dealt by hash, so a block holds about its share of the text.
        dealt = items.filter((F.pmod(F.xxhash64("item_id", text), F.lit(blocks)) == block) & (F.octet_length(text) > 0))
        wanted = [(item, sorted(set(terms(t)))) for item, t in dealt.select(F.col("item_id").cast("long"), text).toLocalIterator()]
        _rank_block(documents, wanted, best, f"{folder}/{block}")
    return spark.read.parquet(*[f"{folder}/{block}/ranked" for block in range(blocks)])


def _rank_block(documents: DataFrame, wanted: list[tuple[int, list[bytes]]], best: int, folder: str) -> None:
    spark = documents.sparkSession
    numbers = {t: i for i, t in enumerate(sorted({t for _, ts in wanted for t in ts}))}

    def occurrences():
        def count(ids, texts):
            lengths, found, times = [], [], []
            for text in texts:
                words = terms(text)
                held = {numbers[t]: n for t, n in Counter(words).items() if t in numbers}
                lengths.append(len(words))
                found.append(list(held.keys()))
                times.append(list(held.values()))
            return [ids, lengths, found, times]
        return count

    index = f"{folder}/documents"
    map_rows(documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")), occurrences,
             "doc_id long, length long, terms array<int>, times array<int>").write.parquet(index)
    held = spark.read.parquet(index)
    count, length = held.filter("length > 0").agg(F.count("*"), F.sum("length")).first()
    holders = held.select(F.explode("terms").alias("term")).groupBy("term").count()
    weights = np.zeros(len(numbers), np.int64)
    for term, documents_with in holders.toLocalIterator():  # at most one row per term of the block
        weights[term] = floor(1000 * log((2 * count + 2) / (2 * documents_with + 1)))
    queries = [(i, np.array([n for n in map(numbers.get, ts) if weights[n] > 0], np.int64)) for i, (_, ts) in enumerate(wanted)]
    queries = [(i, ts) for i, ts in queries if len(ts)]

    def rank(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranking = {i: (np.empty(0, np.int64), np.empty(0, np.int64)) for i, _ in queries}
        for batch in batches:
            for at in range(0, batch.num_rows, GROUPED):
                postings = _Postings(batch.slice(at, GROUPED), weights, count, length)
                for i, ts in queries:
                    ranking[i] = postings.improve(ranking[i], ts, best)
        rows = [(i, d, s) for i, found in ranking.items() for s, d in zip(*(x.tolist() for x in found))]
        yield pa.RecordBatch.from_pydict({"item": pa.array([r[0] for r in rows], pa.int32()), "doc_id": pa.array([r[1] for r in rows], pa.int64()),
                                          "score": pa.array([r[2] for r in rows], pa.int64())})

    found = held.filter("doc_id IS NOT NULL AND size(terms) > 0").mapInArrow(rank, "item int, doc_id long, score long")
    names = spark.createDataFrame([(i, item) for i, (item, _) in enumerate(wanted)], "item int, item_id long")
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= best)
     .join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score").write.parquet(f"{folder}/ranked"))


class _Postings:
    """The documents of one batch, listed by term, with what each occurrence adds to a score."""

    def __init__(self, batch: pa.RecordBatch, weights: np.ndarray, count: int, length: int):
        ids, lengths, found, times = (batch.column(i) for i in range(4))
        self.ids = ids.to_numpy(zero_copy_only=False)
        per = found.value_lengths().to_numpy(zero_copy_only=False)
        term, tf = found.flatten().to_numpy().astype(np.int64), times.flatten().to_numpy().astype(np.int64)
        document = np.repeat(np.arange(len(self.ids)), per)
        m = 10 + 90 * lengths.to_numpy(zero_copy_only=False) * count // length
        points = weights[term] * (1_000_000_000 * tf // (1000 * tf + 8 * m[document]))
        order = np.argsort(term, kind="stable")
        self.document, self.points = document[order], points[order]
        self.start = np.searchsorted(term[order], np.arange(len(weights) + 1))

    def improve(self, ranking: tuple[np.ndarray, np.ndarray], query: np.ndarray, best: int) -> tuple[np.ndarray, np.ndarray]:
        """``ranking`` (scores and ids, best first) with the better documents of this batch."""
        query = query[self.start[query] < self.start[query + 1]]
        if not len(query):
            return ranking
        points = np.zeros((len(query), len(self.ids)), np.int64)
        for row, term in zip(points, query):
            span = slice(self.start[term], self.start[term + 1])
            row[self.document[span]] = self.points[span]
        group, example = _groups(np.packbits(points > 0, axis=0))
        limits = points.max(axis=1) @ (points[:, example] > 0)
        members = np.argsort(group, kind="stable")
        edges = np.searchsorted(group[members], np.arange(len(limits) + 1))
        order, at, step = np.argsort(-limits, kind="stable"), 0, 8
        while at < len(order):
            least = ranking[0][-1] if len(ranking[0]) == best else 1
            if limits[order[at]] < least:
                break
            chosen = order[at:at + step]
            chosen = chosen[limits[chosen] >= least]
            docs = np.concatenate([members[edges[g]:edges[g + 1]] for g in chosen])
            scores = points[:, docs].sum(axis=0)
            fit = scores >= least
            scores = np.concatenate([ranking[0], scores[fit]])
            ids = np.concatenate([ranking[1], self.ids[docs[fit]]])
            top = np.lexsort((ids, -scores))[:best]
            ranking = scores[top], ids[top]
            at, step = at + step, step * 2
        return ranking


def _groups(bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number the distinct columns of a bitmap: the number of every column, and one column of each number."""
    words = np.zeros((-(-len(bits) // 8) * 8, bits.shape[1]), np.uint8)
    words[:len(bits)] = bits
    words = np.ascontiguousarray(words.T).view(np.uint64)
    _, example, group = np.unique(words[:, 0], return_index=True, return_inverse=True)
    for word in words.T[1:]:
        _, inner = np.unique(word, return_inverse=True)
        _, example, group = np.unique(group * len(word) + inner, return_index=True, return_inverse=True)
    return group, example
