"""Pack documents into training sequences of a fixed length.

Conflict-constrained best fit: documents are placed longest first.  The open
sequences are kept in order of the room they have left; the search starts at
the tightest one that is large enough and goes on to the next ones until it finds one without
a conflict, or opens a new one.  Every sequence carries two bitmaps.  One marks the duplicate clusters it
holds: no two members of a cluster share a sequence.  The other marks
source slots: a source has twice as many slots as its share of the corpus gives it
documents in an average sequence, so no sequence holds mostly a small source; one with
over half of the documents has no limit.

Documents are dealt at random into shards of about ``SHARD_DOCUMENTS``, each packed
by itself; only lengths and keys travel, not texts.  A shard leaves a few sequences part
full, so the loss does not depend on the size of the corpus.

Defined cases: a text longer than a sequence is cut into full pieces and a rest; a
null or empty text is placed with length zero; a null source is a source of its own;
repeated rows are each placed and, as equal texts, kept apart.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections import Counter

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parity.llm.shared import document_key

CAPACITY = 8192  # characters, about 2,000 tokens of English
SHARD_DOCUMENTS = 8192


def pack_items(items: list[tuple[int, int, int]], capacity: int) -> list[int]:
    """The sequence number of each ``(length, source, cluster)``; ``items`` are in placing order."""
    room = sum(length for length, _, _ in items)
    per_sequence = len(items) * capacity / max(room, 1)
    share = Counter(source for _, source, _ in items)
    slots = {s: n if 2 * n > len(items) else min(n, math.ceil(2 * n / len(items) * per_sequence))
             for s, n in share.items()}
    mask, bits = {}, 0
    for s, n in slots.items():
        mask[s], bits = (1 << n) - 1 << bits, bits + n
    repeated = {c: i for i, c in enumerate(c for c, n in Counter(c for _, _, c in items).items() if n > 1)}
    free: list[tuple[int, int]] = []  # (room left, sequence)
    sources: list[int] = []
    clusters: list[int] = []
    placed = []
    for length, source, cluster in items:
        own = mask[source]
        member = 1 << repeated[cluster] if cluster in repeated else 0
        at = bisect_left(free, (length, -1))
        while at < len(free) and (sources[free[at][1]] & own == own or clusters[free[at][1]] & member):
            at += 1
        if at < len(free):
            left, sequence = free.pop(at)
        else:
            left, sequence = capacity, len(sources)
            sources.append(0)
            clusters.append(0)
        unused = own & ~sources[sequence]
        sources[sequence] |= unused & -unused
        clusters[sequence] |= member
        if left > length:
            insort(free, (left - length, sequence))
        placed.append(sequence)
    return placed


def pack_documents(documents: DataFrame, cluster: Column | None = None, capacity: int = CAPACITY) -> DataFrame:
    """Place every document of ``doc_id, text, source``.

    ``cluster`` names the duplicate cluster of a document (default: equal texts).
    Returns one row per piece: ``sequence_id``, ``position`` in the sequence, ``doc_id``, ``start`` and
    ``length`` in characters.
    """
    text = F.coalesce("text", F.lit(""))
    sized = documents.select(
        "doc_id", F.xxhash64("source").alias("source"), F.length(text).alias("size"),
        (cluster if cluster is not None else F.xxhash64(text)).alias("cluster"))
    return place(sized, documents.count(), capacity).drop("cluster")


def place(sized: DataFrame, count: int, capacity: int) -> DataFrame:
    """Pack ``count`` documents given as ``doc_id, source, size, cluster``."""
    shards = count // SHARD_DOCUMENTS + 1
    pieces = (sized.withColumn("piece", F.explode(F.sequence(F.lit(0), F.greatest(
                  F.ceil(F.col("size") / capacity) - 1, F.lit(0)).cast("int"))))
              .select("doc_id", "source", "cluster", (F.col("piece") * capacity).alias("start"),
                      F.least(F.col("size") - F.col("piece") * capacity, F.lit(capacity)).alias("length"),
                      F.pmod(F.xxhash64("doc_id", "cluster"), F.lit(shards)).alias("shard")))

    def pack(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values(["length", "doc_id", "cluster", "start"], ascending=[False, True, True, True])
        number = pack_items(list(zip(shard["length"].tolist(), shard["source"].tolist(), shard["cluster"].tolist())),
                            capacity)
        out = shard[["doc_id", "start", "length", "cluster"]].assign(
            sequence_id=[int(s) << 32 | n for s, n in zip(shard["shard"], number)])
        out["position"] = out.groupby("sequence_id").cumcount()
        return out[["sequence_id", "position", "doc_id", "start", "length", "cluster"]]

    return pieces.groupBy("shard").applyInPandas(
        pack, "sequence_id long, position int, doc_id long, start int, length int, cluster long")


def packed_texts(documents: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """The placed pieces of ``pack_documents`` with their ``text``.

    Of rows that share both ``doc_id`` and text one is packed.
    """
    documents = documents.select("doc_id", "source", F.coalesce("text", F.lit("")).alias("text"))
    keyed = documents.select(*document_key(), "*")
    sizes = (keyed.groupBy("id", "hash").agg(F.min(F.struct(F.xxhash64("source").alias("source"), F.length("text").alias("size")))
                                             .alias("d"))
             .select(F.col("id").alias("doc_id"), F.col("hash").alias("cluster"), "d.*"))
    placed = (place(sizes, documents.count(), capacity).groupBy(F.col("doc_id").alias("id"), F.col("cluster").alias("hash"))
              .agg(F.collect_list(F.struct("sequence_id", "position", "start", "length")).alias("pieces")))
    # The join and the choice of one row need rows of one key together, so the texts are shuffled once.
    whole = (keyed.join(placed, ["id", "hash"]).groupBy("id", "hash")
             .agg(F.min(F.struct("doc_id", "text", "pieces")).alias("d")).select("d.*"))
    return (whole.select("doc_id", "text", F.inline("pieces"))
            .select("sequence_id", "position", "doc_id", "start", "length",
                    F.col("text").substr(F.col("start") + 1, F.col("length")).alias("text")))
