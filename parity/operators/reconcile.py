"""Reconcile two mapped sides: a null-safe outer comparison labelled by status.

* Rows pair on all key columns; a null key equals a null key.
* A key on ``m`` origin rows and ``n`` destination rows gives ``m * n`` rows.
* Status: origin only -> ``MISSING_IN_DEST``; destination only ->
  ``EXTRA_IN_DEST``; both sides with equal fingerprints -> ``MATCH``; else
  ``MISMATCH``.  A keys-only mapping never mismatches.

Each side carries a SHA-256 fingerprint of its non-key values, computed
before the join.  Digests don't compress, so they are shuffled as bytes, half as long as their text, and
not stored (:func:`store_reconciled`).  The values themselves decide the status, so a job that
drops the fingerprints doesn't shuffle them either.

Skew: a single key (typically the null key of every untranslated id, or a
group of repeated rows) may hold a large share of a side.  Spark's adaptive
execution splits skewed partitions of inner and anti joins but not of full
outer joins, so the full outer join is written as its three parts: the inner
join of both sides (pairs), the origin rows whose key the destination lacks,
and the destination rows whose key the origin lacks.  The anti joins probe the
*distinct* keys of the other side, so a hot key there is one row.  Each side's
shuffle is shared by its inner and anti join, and adaptive execution splits
any oversized partition of either side at run time.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parity.functions.text import fingerprint
from parity.operators.mapping import Mapping

MATCH, MISMATCH, MISSING, EXTRA = "MATCH", "MISMATCH", "MISSING_IN_DEST", "EXTRA_IN_DEST"
STATUS_ORDER = (MATCH, MISMATCH, MISSING, EXTRA)
STATUS = "reconciliation_status"
HASH_E, HASH_A = "_hash_expected", "_hash_actual"


def status_rank(c: Column) -> Column:
    """Display order of statuses: MATCH, MISMATCH, MISSING_IN_DEST, EXTRA_IN_DEST."""
    rank = F.lit(len(STATUS_ORDER))
    for i, s in reversed(list(enumerate(STATUS_ORDER))):
        rank = F.when(c == s, F.lit(i)).otherwise(rank)
    return rank


def _check_names(mapping: Mapping, audit_cols: list[str]) -> None:
    generated = {f"{v}_expected" for v in mapping.values} | {f"{v}_actual" for v in mapping.values}
    generated |= {HASH_E, HASH_A, STATUS}
    plain = set(mapping.keys) | set(mapping.values) | set(audit_cols)
    clash = generated & plain
    if clash:
        raise ValueError(f"mapped names collide with generated report columns: {sorted(clash)}")


def _without(rows: DataFrame, column: Callable[[str], Column], other: DataFrame, other_column: Callable[[str], Column],
             keys: list[str]) -> DataFrame:
    """The rows whose key ``other`` lacks.

    The distinct keys of ``other`` are taken in the form in which Spark joins keys that may be null, so one
    shuffle serves both."""
    def parts(of: Callable[[str], Column]) -> list[Column]:
        return [c for k in keys for c in (F.coalesce(of(k), F.lit("")), of(k).isNull())]

    names = [f"_key{i}" for i in range(2 * len(keys))]
    there = other.select(*[c.alias(n) for c, n in zip(parts(other_column), names)]).distinct()
    return rows.join(there, reduce(and_, (c == F.col(n) for c, n in zip(parts(column), names))), "left_anti")


def with_fingerprints(rows: DataFrame, mapping: Mapping, audit_cols: list[str]) -> DataFrame:
    """Labelled rows with the fingerprints of both sides, null on an absent side."""
    def side(suffix: str, absent: str, name: str) -> list[Column]:
        values = [F.col(f"`{v}_{suffix}`") for v in mapping.values]
        return [*values, F.when(F.col(STATUS) != absent, fingerprint(values)).alias(name)]

    return rows.select(*[F.col(f"`{c}`") for c in mapping.keys + audit_cols],
                       *side("expected", EXTRA, HASH_E), *side("actual", MISSING, HASH_A), STATUS)


def store_reconciled(rec: DataFrame, mapping: Mapping, audit_cols: list[str], path: str) -> DataFrame:
    """Write reconciled rows to the new folder ``path`` and read them back.

    Fingerprints are left out of the files and computed again by whoever reads them.  So are the destination's
    values of matching rows, which equal the origin's."""
    match = F.col(STATUS) == MATCH
    actual = [f"{v}_actual" for v in mapping.values]
    (rec.drop(HASH_E, HASH_A).withColumns({c: F.when(~match, F.col(f"`{c}`")) for c in actual})
     .write.mode("errorifexists").option("compression", "zstd").parquet(path))
    rows = rec.sparkSession.read.parquet(path).withColumns(
        {f"{v}_actual": F.when(match, F.col(f"`{v}_expected`")).otherwise(F.col(f"`{v}_actual`")) for v in mapping.values})
    return with_fingerprints(rows, mapping, audit_cols)


def reconcile(expected: DataFrame, actual: DataFrame, mapping: Mapping,
              audit_cols: list[str] | None = None) -> DataFrame:
    """Reconcile mapped sides; see the module docstring for the semantics.

    ``expected`` and ``actual`` are outputs of
    :func:`parity.operators.transform.apply_mapping` for the origin and the
    destination.  Columns of the result, in order: keys, ``audit_cols``,
    ``<value>_expected``..., ``_hash_expected``, ``<value>_actual``...,
    ``_hash_actual``, ``reconciliation_status``.
    """
    audit_cols = list(audit_cols or [])
    keys, values = mapping.keys, mapping.values
    if not keys:
        raise ValueError("a reconcile needs at least one key column")
    _check_names(mapping, audit_cols)
    digest = F.unhex(fingerprint([F.col(f"`{v}`") for v in values]))
    e = expected.select(*[F.col(f"`{c}`") for c in keys + values + audit_cols], digest.alias(HASH_E)).alias("_e")
    a = actual.select(*[F.col(f"`{c}`") for c in keys + values], digest.alias(HASH_A)).alias("_a")

    # Columns are renamed after the joins only, so that all three parts read the same shuffles.
    def ec(c: str) -> Column:
        return F.col(f"_e.`{c}`")

    def ac(c: str) -> Column:
        return F.col(f"_a.`{c}`")

    def part(key: Callable[[str], Column], origin: bool, destination: bool, status: Column) -> list[Column]:
        def value(c: str, side: Callable[[str], Column], there: bool, source: DataFrame) -> Column:
            return side(c) if there else F.lit(None).cast(source.schema[c].dataType)

        return [*[key(k).alias(k) for k in keys], *[value(c, ec, origin, e).alias(c) for c in audit_cols],
                *[value(v, ec, origin, e).alias(f"{v}_expected") for v in values],
                F.lower(F.hex(value(HASH_E, ec, origin, e))).alias(HASH_E),
                *[value(v, ac, destination, a).alias(f"{v}_actual") for v in values],
                F.lower(F.hex(value(HASH_A, ac, destination, a))).alias(HASH_A), status.alias(STATUS)]

    paired = reduce(and_, (ec(k).eqNullSafe(ac(k)) for k in keys))
    equal = reduce(and_, (ec(v).eqNullSafe(ac(v)) for v in values), F.lit(True))
    pairs = e.join(a, paired, "inner").select(part(ec, True, True, F.when(equal, MATCH).otherwise(MISMATCH)))
    missing = _without(e, ec, a, ac, keys).select(part(ec, True, False, F.lit(MISSING)))
    extra = _without(a, ac, e, ec, keys).select(part(ac, False, True, F.lit(EXTRA)))
    return pairs.unionByName(missing).unionByName(extra)
