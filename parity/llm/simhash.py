"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has a bit set where over half of the document's shingle hashes
have it.  Documents whose fingerprints differ in at most two bits are linked, and
links chain into components.

Two fingerprints within two bits differ in at most one bit in one of their two
32-bit halves.  So every half is a table, and every fingerprint looks up its own half and
the halves one bit away; complete distances are then checked.  Only bits that are
zero are flipped: of two halves one bit apart exactly one has the zero, so
each pair is met once.  Equal fingerprints are one table row, whatever the number
of copies.

Defined cases: a null or empty text has fingerprint zero and is linked like any
other; repeated rows and extra columns do no harm; an empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parity.llm.shared import document_key, map_rows, written
from parity.operators.graph import link_components

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.float64)
_OFFSETS = (np.arange(8) * 256).astype(np.int64)


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a UTF-8 text as a signed 64-bit integer.

    Only A-Z are lower-cased; words are separated by ASCII whitespace; shorter
    texts are one shingle; shingles are hashed with XXH64, seed 42.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    shingles = list(zip(*[words[i:] for i in range(shingle_words)])) or [words]
    digest, join = xxhash.xxh64_digest, b" ".join
    hashes = np.frombuffer(b"".join([digest(join(s), 42) for s in shingles]), dtype=np.uint8).reshape(-1, 8)
    if len(hashes) < 400:
        counts = np.unpackbits(hashes, axis=1).sum(axis=0, dtype=np.int32)
    else:
        by_byte = np.bincount((hashes + _OFFSETS).ravel(), minlength=2048).reshape(8, 256)
        counts = (by_byte @ _BITS).ravel()
    return int(np.packbits(counts * 2 > len(hashes)).view(">i8")[0])


def fingerprints(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``bits`` (the fingerprint as a long) of every document."""
    def make():
        return lambda ids, texts: [ids, [fingerprint(t, shingle_words) for t in texts]]
    return map_rows(documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")),
                    make, "doc_id long, bits long")


def fingerprint_links(distinct: DataFrame) -> DataFrame:
    """Pairs of different fingerprints at most two bits apart.

    ``distinct`` has one row ``bits, first`` per fingerprint; returns the ``first``
    values of each linked pair as ``a, b``.
    """
    halves = F.array(F.shiftrightunsigned("bits", 32), F.col("bits").bitwiseAND(F.lit(0xFFFFFFFF)))
    table = distinct.select("bits", "first", F.posexplode(halves).alias("half", "value"))
    zero_bits = F.expr("filter(sequence(0, 31), i -> (shiftrightunsigned(value, i) & 1L) = 0)")
    flipped = F.expr("transform(_zeros, i -> value | shiftleft(1L, i))")
    probes = (table.withColumn("_zeros", zero_bits)
              .select(F.col("bits").alias("p_bits"), F.col("first").alias("a"), "half", F.col("value").alias("own"),
                      F.explode(F.concat(F.array("value"), flipped)).alias("value")))
    near = F.bit_count(F.col("bits").bitwiseXOR(F.col("p_bits"))) <= MAX_DISTANCE
    once = (F.col("own") != F.col("value")) | (F.col("p_bits") < F.col("bits"))
    return (probes.join(table, ["half", "value"]).filter(near & once)
            .select("a", F.col("first").alias("b")))


def near_duplicate_components(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """One row per document: ``doc_id, fingerprint`` (16 hex digits) and ``component_id``,
    the smallest ``doc_id`` reachable over links."""
    prints = written(fingerprints(documents, shingle_words), "simhash")
    distinct = written(prints.groupBy("bits").agg(F.min("doc_id").alias("first")), "simhash-distinct")
    # Fingerprints are the nodes, so a text whose rows have no id still links others.
    labels = link_components(fingerprint_links(distinct.select("bits", F.col("bits").alias("first"))), "a", "b")
    members = distinct.join(labels, F.col("bits") == F.col("node"), "left").select("bits", "first", F.coalesce("component", "bits").alias("group"))
    component = members.join(members.groupBy("group").agg(F.min("first").alias("component_id")), "group").select("bits", "component_id")
    return prints.join(component, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(documents: DataFrame) -> DataFrame:
    """Keep one document of every component, the one with the smallest ``doc_id``.

    Components are built over fingerprints, so rows without an id, or with the id of another
    text, are judged by their own text.  A row without an id stays only if no row of its
    component has one.
    """
    def make():
        return lambda ids, hashes, texts: [ids, hashes, [fingerprint(t) for t in texts]]
    prints = map_rows(documents.select(*document_key(), F.col("text").cast("binary")), make, "id long, hash long, bits long")
    distinct = written(prints.groupBy("bits").agg(F.min(F.struct(
        (F.col("id") == -2**63).alias("unnamed"), "id", "hash")).alias("best")), "simhash-distinct")
    labels = link_components(fingerprint_links(distinct.select("bits", F.col("bits").alias("first"))), "a", "b")
    kept = (distinct.join(labels, F.col("bits") == F.col("node"), "left")
            .groupBy(F.coalesce("component", "bits")).agg(F.min("best").alias("best"))
            .select("best.id", "best.hash"))
    # Both steps need rows of one key together, so the texts are shuffled once.
    rows = documents.select(*document_key(), F.struct("*").alias("row"))
    return rows.join(kept, ["id", "hash"], "left_semi").dropDuplicates(["id", "hash"]).select("row.*")
