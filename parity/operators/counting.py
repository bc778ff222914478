"""Count the outcome of a reconcile without building its rows.

A key on ``m`` origin rows and ``n`` destination rows stands for ``m * n`` reconciled rows.  With a
million untranslated (null) keys on both sides that is 10**12 rows, so the counts are multiplied
instead: both sides are counted by key and fingerprint, and per key

* rows with equal fingerprints match: the sum of origin rows times destination rows per fingerprint;
* all other pairs mismatch: origin rows times destination rows of the key, less the matches;
* rows of a key that only one side has are missing or extra.

There is no join.  Counts are combined before every shuffle, so a hot key adds one row per
task and distinct fingerprint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parity.functions.text import fingerprint
from parity.operators.mapping import Mapping


def outcome_counts(expected: DataFrame, actual: DataFrame, mapping: Mapping, by: str | None = None) -> DataFrame:
    """``matches``, ``mismatches``, ``missing`` and ``extra`` of the reconcile of two mapped sides.

    One row, or with ``by`` (a compared column) one per value of it: the destination's value where it
    has one, else the origin's.  Equals counting the rows of
    :func:`parity.operators.reconcile.reconcile`."""
    if by is not None and by not in mapping.values:
        raise ValueError(f"'{by}' is not a compared column of '{mapping.dataset}'; those are {mapping.values}")
    keys = [f"_k{i}" for i in range(len(mapping.keys))]
    values = [F.col(f"`{v}`") for v in mapping.values]

    def counted(side: DataFrame, e: int, a: int) -> DataFrame:
        group = F.col(f"`{by}`") if by else F.lit("")
        return side.select(*[F.col(f"`{k}`").alias(x) for k, x in zip(mapping.keys, keys)], group.alias("_group"),
                           fingerprint(values).alias("_hash"), F.lit(e).cast("bigint").alias("_e"), F.lit(a).cast("bigint").alias("_a"))

    rows = counted(expected, 1, 0).unionByName(counted(actual, 0, 1))
    alike = rows.groupBy(*keys, "_group", "_hash").agg(F.sum("_e").alias("_e"), F.sum("_a").alias("_a"))
    groups = alike.groupBy(*keys, "_group").agg(
        F.sum("_e").alias("_e"), F.sum("_a").alias("_a"), F.sum(F.col("_e") * F.col("_a")).alias("_same"))
    key = Window.partitionBy(*keys)
    groups = groups.select("*", F.sum("_e").over(key).alias("_key_e"), F.sum("_a").over(key).alias("_key_a"),
                           F.coalesce(F.sum(F.when(F.col("_group").isNull(), F.col("_a"))).over(key), F.lit(0)).alias("_no_group_a"))
    e, a, same = F.col("_e"), F.col("_a"), F.col("_same")
    # A pair counts where its destination row does, or without a value there, where its origin row does.
    pairs = F.when(F.col("_group").isNull(), e * a).otherwise(a * F.col("_key_e") + e * F.col("_no_group_a"))
    both = (F.col("_key_e") > 0) & (F.col("_key_a") > 0)
    counts = [F.when(both, same), F.when(both, pairs - same), F.when(F.col("_key_a") == 0, e), F.when(F.col("_key_e") == 0, a)]
    sums = [F.coalesce(F.sum(c), F.lit(0)).alias(n) for c, n in zip(counts, ("matches", "mismatches", "missing", "extra"))]
    if by is None:
        return groups.agg(*sums)
    # A value only stands in the result if some pair or lone row counts there.
    return (groups.groupBy(F.col("_group").alias(by)).agg(*sums)
            .filter(F.col("matches") + F.col("mismatches") + F.col("missing") + F.col("extra") > 0))
