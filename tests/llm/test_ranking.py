"""Ranked search against scoring every document.  All texts are made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from parity.llm import ranking

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def scored(docs, items):
    held = {i: Counter(TERM.findall((t or "").translate(FOLD))) for i, t in docs}
    sizes = {i: sum(c.values()) for i, c in held.items()}
    n, length = sum(s > 0 for s in sizes.values()), sum(sizes.values())
    df = Counter(t for c in held.values() for t in c)
    out = []
    for item, text in items:
        found = []
        for d, c in held.items():
            m = 10 + 90 * sizes[d] * n // length if length else 0
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                        for t in set(TERM.findall((text or "").translate(FOLD))) if c[t])
            if score > 0:
                found.append((-score, d))
        out += [(item, r, d, -s) for r, (s, d) in enumerate(sorted(found)[:10], 1)]
    return sorted(out)


@pytest.mark.parametrize("words,block_bytes,grouped", [(40, 4_000_000, 8192), (300, 2_000, 7)])
def test_rankings_equal_scoring_every_document(spark, monkeypatch, words, block_bytes, grouped):
    monkeypatch.setattr(ranking, "GROUPED", grouped)
    rng = random.Random(words)
    vocabulary = [rng.choice(["a", "B", "é", "日", "7", "Zz"]) * rng.randrange(1, 4) + str(i) for i in range(words)]

    def text(most):
        return rng.choice([" ", ", ", "\n-", "\x7f"]).join(rng.choice(vocabulary) for _ in range(rng.randrange(most)))

    docs = [(i, text(60)) for i in range(400)] + [(i, "same words again " + vocabulary[0]) for i in range(900, 940)] + [(1000, None), (1001, "")]
    rng.shuffle(docs)
    items = [(i, text(120)) for i in range(30)] + [(40, None), (41, "nowhere"), (42, vocabulary[0] + " again")]
    rows = spark.createDataFrame([(*d, "x", 1) for d in docs], "doc_id long, text string, terms string, length int").repartition(3)
    got = ranking.top_documents(rows, spark.createDataFrame(items, "item_id long, text string"), block_bytes=block_bytes)
    assert sorted(map(tuple, got.select("item_id", "rank", "doc_id", "score").collect())) == scored(docs, items)


def test_empty_tables(spark, documents):
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert ranking.top_documents(documents("a").limit(0), items).count() == 0
    assert ranking.top_documents(documents("a", "b"), items.limit(0)).count() == 0
