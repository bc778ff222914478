"""Choose labelled documents to learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(modulus: int) -> Column:
    """A fixed fold of ``doc_id``: CRC-32 of its decimal text, modulo ``modulus``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % modulus


def training_texts(documents: DataFrame, labels: DataFrame, label: str, allowed: Column,
                   most: tuple[int, int]) -> DataFrame:
    """Up to ``most[0]`` documents labelled 0 and ``most[1]`` labelled 1, as ``doc_id, text, label``.

    Documents are picked by a hash of their id, so the choice is the same in every run.
    Contradicting labels of one document are left out.
    """
    ids = (labels.filter(F.col(label).isin(0, 1) & allowed).groupBy("doc_id")
           .agg(F.min(label).alias("label"), F.max(label).alias("_most")).filter("label = _most").drop("_most"))
    order = F.xxhash64("doc_id", F.lit(7))
    picked = [ids.filter(F.col("label") == v).orderBy(order, "doc_id").limit(most[v]) for v in (0, 1)]
    # At most sum(most) ids: small enough to broadcast by construction.
    return documents.select("doc_id", "text").join(F.broadcast(picked[0].union(picked[1])), "doc_id")
