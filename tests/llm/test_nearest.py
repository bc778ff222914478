"""Exact search over blocks large enough for elimination, against all products."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from parity.llm import nearest


def products(ids, vectors, asked, k):
    out = []
    for q in asked:
        scores = vectors @ vectors[q]
        out += [(int(ids[q]), int(ids[i]), int(scores[i])) for i in [i for i in np.lexsort((ids, -scores)) if i != q][:k]]
    return out


@pytest.mark.parametrize("spread", [0.05, 5.0])
def test_cells_that_bounds_exclude_hold_nothing(spread):
    """Clustered vectors, where most cells are skipped, and scattered ones."""
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(40, 16)) * 60
    vectors = np.floor(centres[rng.integers(0, 40, 6000)] + rng.normal(size=(6000, 16)) * 60 * spread)
    vectors[100:140] = vectors[7]  # many equal scores
    ids = rng.permutation(6000)
    table = nearest.PivotTable(ids, vectors)
    asked = np.arange(0, 6000, 40)
    place, found, score = table.best(ids[asked], vectors[asked], 20)
    assert list(zip(ids[asked][place], found, score)) == products(ids, vectors, asked, 20)


def test_blocks_are_merged(spark, monkeypatch):
    monkeypatch.setattr(nearest, "BLOCK_VECTORS", 900)
    monkeypatch.setattr(nearest, "BLOCK_QUERIES", 40)
    rng = np.random.default_rng(2)
    vectors = rng.integers(-3, 4, (2500, 6))
    rows = [(i, [float(x) / 64 for x in v]) for i, v in enumerate(vectors.tolist())]
    got = nearest.top_products(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0, 7)
    want = products(np.arange(2500), vectors, range(0, 2500, 20), 7)
    assert sorted((r.query_id, r.vec_id, r.score) for r in got.collect()) == sorted(want)
