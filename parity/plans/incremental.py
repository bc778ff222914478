"""Incremental employees reconcile: re-reconcile only keys that changed.

A store folder holds four tables, filed by key (see
:class:`parity.operators.versioned.BucketedTable`):

* ``expected``: mapped origin rows, by the key that pairs them;
* ``actual``: mapped destination rows, by the same key;
* ``results``: reconciled rows, by the same key;
* ``keys``: the pairing key of every origin employee, by employee id.

``state`` lists the finished runs with the high-water marks of ``updated_at`` and ``modified_at``.

A run reads only users and persons changed since the marks.  ``keys`` tells which keys the changed
users had before; with their new keys and the changed persons these are the touched keys.  Only the
buckets of touched keys are read and reconciled again, so a run costs what changed, not what is
stored.  :func:`compact` merges the versions that many runs leave behind.

Readers follow ``state``, so a run that stopped midway leaves nothing that counts.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial, reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from parity.operators.mapping import Mapping, load_mapping
from parity.operators.reconcile import HASH_A, HASH_E, reconcile, with_fingerprints
from parity.operators.transform import apply_mapping, audit_name, audit_rules
from parity.operators.versioned import BucketedTable, new_version
from parity.plans import extracts as x
from parity.sources.tables import Tables

#: Choose a store's number of buckets so that one holds some hundred MB.
BUCKETS = 16


@dataclass
class Store:
    """The tables of a store folder and its finished runs."""

    mapping: Mapping
    employee: str
    versions: list[str]
    marks: tuple
    buckets: int
    expected: BucketedTable
    actual: BucketedTable
    results: BucketedTable
    keys: BucketedTable


def open_store(t: Tables, store: str, buckets: int = BUCKETS) -> Store:
    """Open the store; a new one gets ``buckets`` buckets, an old one keeps its number."""
    mapping = load_mapping(t.mapping, "employees")
    employee = audit_name(next(r for r in mapping.rules if r.is_key))
    try:
        runs = t.spark.read.parquet(f"{store}/state").orderBy("version").collect()
    except AnalysisException:
        runs = []
    base = max((r["base"] for r in runs), default="")
    versions = [r["version"] for r in runs if r["version"] >= base]
    marks = (runs[-1]["users_mark"], runs[-1]["persons_mark"]) if runs else (None, None)
    n = runs[0]["buckets"] if runs else buckets

    def table(name: str, keys: list[str], row_keys: list[str]) -> BucketedTable:
        return BucketedTable(t.spark, f"{store}/{name}", keys, row_keys, n)

    return Store(mapping, employee, versions, marks, n, table("expected", mapping.keys, [employee]),
                 table("actual", mapping.keys, mapping.keys), table("results", mapping.keys, mapping.keys),
                 table("keys", [employee], [employee]))


def _finish(t: Tables, store: str, s: Store, version: str, users_mark, persons_mark, base: str) -> None:
    state = [(version, base, s.buckets, users_mark, persons_mark)]
    types = [t.app_user.schema["updated_at"].dataType.simpleString(), t.person.schema["modified_at"].dataType.simpleString()]
    (t.spark.createDataFrame(state, f"version string, base string, buckets int, users_mark {types[0]}, persons_mark {types[1]}")
     .coalesce(1).write.mode("append").parquet(f"{store}/state"))


def _window(df: DataFrame, col: str, after, until: str | None) -> DataFrame:
    if after is not None:
        df = df.filter(F.col(col) > F.lit(after).cast(df.schema[col].dataType))
    if until is not None:
        df = df.filter(F.col(col) <= F.lit(until).cast(df.schema[col].dataType))
    return df


def _match(df: DataFrame, keys: list[str], touched: DataFrame, how: str) -> DataFrame:
    """``df`` with (``left_semi``) or without (``left_anti``) the touched keys."""
    return df.join(touched, reduce(and_, [df[k].eqNullSafe(touched[f"_k{i}"]) for i, k in enumerate(keys)]), how)


def _together(*writes: Callable) -> list:
    """Run independent writes at the same time; returns their results in order."""
    with ThreadPoolExecutor(len(writes)) as pool:
        return [f.result() for f in [pool.submit(w) for w in writes]]


def _marked(live: DataFrame, gone: DataFrame) -> DataFrame:
    return live.withColumn("_deleted", F.lit(False)).unionByName(gone.withColumn("_deleted", F.lit(True)), allowMissingColumns=True)


def run(t: Tables, store: str, until: str | None = None, buckets: int = BUCKETS) -> DataFrame:
    """One incremental run; returns the current stored results."""
    spark = t.spark
    s = open_store(t, store, buckets)
    keys, employee, version = s.mapping.keys, s.employee, new_version()
    users = _window(t.app_user, "updated_at", s.marks[0], until)
    persons = _window(t.person, "modified_at", s.marks[1], until)

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.mode("errorifexists").option("compression", "zstd").parquet(f"{store}/{name}/{version}")
        return spark.read.schema(df.schema).parquet(f"{store}/{name}/{version}")

    def key_cols(df: DataFrame) -> DataFrame:
        return df.select(*[F.col(f"`{k}`").alias(f"_k{i}") for i, k in enumerate(keys)])

    new_e, new_a = _together(
        lambda: stored(apply_mapping(x.employees_origin(t, users=users), s.mapping, "origin", t.lookup, audit=True), "changed_origin"),
        lambda: stored(apply_mapping(x.employees_destination(t, persons=persons), s.mapping, "destination", t.lookup), "changed_destination"))
    audit_cols = [audit_name(r) for r in audit_rules(s.mapping)]
    if not s.versions:  # nothing is stored yet that these rows could replace
        rec = reconcile(new_e, new_a, s.mapping, audit_cols).drop(HASH_E, HASH_A)
        tables = ((s.expected, new_e), (s.actual, new_a), (s.keys, new_e.select(*keys, employee)), (s.results, rec))
        _together(*[partial(table.append, rows.withColumn("_deleted", F.lit(False)), version) for table, rows in tables])
    else:
        changed = users.select(F.col("id").cast("string").alias(employee)).distinct()
        changed_persons = persons.select(F.col("person_id").alias("_k0")).distinct()
        # A changed employee leaves the key it had, be it for another key or for good.
        before = stored(s.keys.current(s.versions, s.keys.touched(changed)).join(changed, employee, "left_semi"), "keys_before")
        touched = stored(key_cols(new_e).unionByName(changed_persons).unionByName(key_cols(before)).distinct(), "touched")
        gone = _match(changed_persons, ["_k0"], key_cols(new_a).distinct(), "left_anti").toDF(*keys)
        _together(lambda: s.expected.append(_marked(new_e, before), version), lambda: s.actual.append(_marked(new_a, gone), version),
                  lambda: s.keys.append(_marked(new_e.select(*keys, employee), changed.join(new_e.select(employee), employee, "left_anti")), version))

        versions, near = s.versions + [version], s.results.touched(touched, [f"_k{i}" for i in range(len(keys))])
        sides = [_match(table.current(versions, near), keys, touched, "left_semi") for table in (s.expected, s.actual)]
        rec = stored(reconcile(*sides, s.mapping, audit_cols).drop(HASH_E, HASH_A), "reconciled")
        # A touched key without rows leaves a deletion, or its old rows would stay.
        empty = _match(touched, [f"_k{i}" for i in range(len(keys))], key_cols(rec).distinct(), "left_anti").toDF(*keys)
        s.results.append(_marked(rec, empty), version)

    latest = [df.agg(F.max(c)).first()[0] for df, c in ((users, "updated_at"), (persons, "modified_at"))]
    marks = [max((m for m in pair if m is not None), default=None) for pair in zip(latest, s.marks)]
    _finish(t, store, s, version, *marks, base=s.versions[0] if s.versions else version)
    return current(t, store)


def compact(t: Tables, store: str) -> None:
    """Merge all versions of every table into one, which later runs and readers start from.

    Results stay the same.  The files of older versions are no longer read; whoever owns the store may
    delete them."""
    s = open_store(t, store)
    version = new_version()
    for table in (s.expected, s.actual, s.results, s.keys):
        table.append(table.current(s.versions).withColumn("_deleted", F.lit(False)), version)
    _finish(t, store, s, version, *s.marks, base=version)


def current(t: Tables, store: str) -> DataFrame:
    """The stored reconciled rows: for each key, those of its latest run."""
    s = open_store(t, store)
    return with_fingerprints(s.results.current(s.versions), s.mapping, [audit_name(r) for r in audit_rules(s.mapping)])
