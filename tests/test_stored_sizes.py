"""What jobs write and shuffle: nothing that can be computed again, and no side twice."""

from __future__ import annotations

import gzip
from pathlib import Path

from pyspark.sql import functions as F

from parity.operators.lookup import AMBIGUOUS, KEY, VALUE, store_resolved, translate, value_col
from parity.operators.mapping import ColumnRule, Mapping
from parity.operators.reconcile import HASH_A, HASH_E, reconcile, store_reconciled
from parity.operators.report import combined
from parity.operators.transform import apply_mapping
from parity.operators.versioned import BucketedTable
from parity.plans import audits, jobs
from parity.session import shared_dir
from parity.sources.files import ROWS_PER_FILE, read_csv, write_csv, write_text
from parity.sources.tables import Tables


def _sides(spark):
    schema = "k string, v string"
    return (spark.createDataFrame([("a", "1"), ("b", None), ("b", "2"), (None, "3")], schema),
            spark.createDataFrame([("a", "1"), ("b", None), ("c", "4"), (None, "5")], schema))


def test_fingerprints_are_shuffled_as_bytes_and_not_stored(spark, tmp_path):
    mapping = Mapping("made_up", [ColumnRule("k", "k", "direct", True, "BOTH", {}), ColumnRule("v", "v", "direct", False, "BOTH", {})])
    rec = reconcile(*_sides(spark), mapping)
    lines = rec._jdf.queryExecution().executedPlan().toString().split("\n")
    shuffled = [below for line, below in zip(lines, lines[1:]) if "Exchange hashpartitioning" in line]
    assert shuffled and all("unhex" in line for line in shuffled if "sha2" in line)
    back = store_reconciled(rec, mapping, [], str(tmp_path / "rec"))
    assert spark.read.parquet(str(tmp_path / "rec")).columns == ["k", "v_expected", "v_actual", "reconciliation_status"]
    assert back.columns == rec.columns and sorted(map(str, back.collect())) == sorted(map(str, rec.collect()))


def test_combined_reports_are_packed_and_read_back(spark, tiny, tmp_path):
    rec, _card, p = audits.run_dataset(Tables(spark, tiny), "sites", str(tmp_path / "run"))
    report = combined(rec, p.mapping, p.audit_cols)
    assert {"".join(f.suffixes) for f in (tmp_path / "run/combined").glob("part-*")} == {".csv.gz"}
    back = read_csv(spark, str(tmp_path / "run/combined"), report.columns)
    assert sorted(map(str, back.collect())) == sorted(map(str, report.collect()))


def test_the_combined_report_job_packs_its_csv(spark, tiny):
    report = jobs.combined_report(spark, tiny)
    run = max((Path(shared_dir(spark)) / "parity/combined_report").iterdir(), key=lambda p: p.stat().st_mtime)
    assert {"".join(f.suffixes) for f in (run / "combined").glob("part-*")} == {".csv.gz"}
    assert read_csv(spark, str(run / "combined"), report.columns).exceptAll(report).isEmpty()


def test_stored_lookups_are_packed(spark, tiny, tmp_path):
    t = Tables(spark, tiny)
    for signature, table in audits.stored_lookups(t, ["employees", "sites"], str(tmp_path), 2).items():
        assert all(f.endswith(".zstd.parquet") for f in table.inputFiles())
        assert table.count() == t.lookup.filter(F.col(signature[0]).isNotNull()).select(signature[0]).distinct().count()


def test_text_rows_are_packed(spark, tmp_path):
    write_text(spark.createDataFrame([("<tr></tr>",)], "html string"), "html", str(tmp_path / "html"))
    files = list((tmp_path / "html").glob("part-*"))
    assert b"".join(gzip.decompress(f.read_bytes()) for f in files) == b"<tr></tr>\n"


def test_two_runs_share_one_destination_side(spark, tiny):
    jobs.audit_run_changes(spark, tiny).collect()
    run = max((Path(shared_dir(spark)) / "parity/audit_run_changes").iterdir(), key=lambda p: p.stat().st_mtime)
    assert [p.parent.name for p in run.glob("*/actual")] == ["first"]
    assert sorted(p.name for p in (run / "results").glob("run_id=*")) == ["run_id=first", "run_id=newest"]


def test_a_single_version_is_read_without_a_shuffle(spark, tmp_path):
    table = BucketedTable(spark, str(tmp_path / "t"), ["k"], ["k"], 2)
    rows = _sides(spark)[0].withColumn("_deleted", F.col("v").eqNullSafe("2"))
    table.append(rows, "1")
    now = table.current(["1"])
    assert "Exchange" not in now._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(str, now.collect())) == sorted(map(str, rows.filter("not _deleted").drop("_deleted").collect()))


def _plan_without_small_tables(spark, df):
    """The physical plan of ``df`` when no table is small enough for Spark to broadcast it unasked."""
    conf = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in conf}
    try:
        for k, v in conf.items():
            spark.conf.set(k, v)
        return df()._jdf.queryExecution().executedPlan().toString().split("\n")
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_stored_sides_are_shuffled_once(spark, tmp_path):
    mapping = Mapping("made_up", [ColumnRule("k", "k", "direct", True, "BOTH", {}), ColumnRule("v", "v", "direct", False, "BOTH", {})])
    for name, side in zip("ea", _sides(spark)):
        side.write.parquet(str(tmp_path / name))
    stored = [spark.read.parquet(str(tmp_path / name)) for name in "ea"]
    plan = _plan_without_small_tables(spark, lambda: reconcile(*stored, mapping).drop(HASH_E, HASH_A))
    # Both sides, and the distinct keys of both.
    assert sum("Exchange hashpartitioning" in line and "Reused" not in line for line in plan) == 4
    assert sorted(map(str, reconcile(*stored, mapping).collect())) == sorted(map(str, reconcile(*_sides(spark), mapping).collect()))


def test_few_translated_values_spare_a_side_its_shuffle(spark, tmp_path):
    mapping = Mapping("made_up", [
        ColumnRule("k", "k", "direct", True, "BOTH", {}),
        ColumnRule("v", "v", "idmap", False, "BOTH", {"lookup_column": "a", "return_column": "b", "dedupe": "first"})])
    lookup = spark.createDataFrame([(1, "1", "one"), (2, "2", "two")], "seq bigint, a string, b string")
    side = _sides(spark)[0]
    runs = iter("xy")

    def mapped():
        return apply_mapping(side, mapping, "origin", lookup, folder=str(tmp_path / next(runs)))
    plan = _plan_without_small_tables(spark, mapped)
    assert sum("Join" in line for line in plan) == 2 and all("BroadcastHashJoin" in line for line in plan if "Join" in line)
    assert sorted(map(str, mapped().collect())) == sorted(map(str, apply_mapping(side, mapping, "origin", lookup).collect()))


def test_null_never_meets_a_lookup_key(spark):
    resolved = spark.createDataFrame([("!7", "wrong", False), ("a", "right", False)], f"{KEY} string, {VALUE} string, {AMBIGUOUS} boolean")
    rows = spark.createDataFrame([(None,), ("a",), ("!7",)], "v string")
    got = {r.v: r.out for r in translate(rows, "v", "out", resolved, F.lit(7)).collect()}
    assert got == {None: None, "a": "right", "!7": "wrong"}


def test_equal_values_of_a_lookup_are_stored_once(spark, tmp_path):
    first, last = value_col("first"), value_col("last")
    rows = [("a", "1", "1", False), ("b", "1", "2", False), ("c", None, None, False), ("d", "1", None, False), ("e", None, "2", False)]
    resolved = spark.createDataFrame(rows, f"{KEY} string, {first} string, {last} string, {AMBIGUOUS} boolean")
    back = store_resolved(resolved, "parity_lookup_equal_values", str(tmp_path / "t"), 2)
    assert sorted(map(tuple, back.select(resolved.columns).collect())) == rows
    assert {r[0]: r[1] for r in spark.read.parquet(str(tmp_path / "t")).select(KEY, last).collect()} == dict(a=None, b="2", c=None, d=None, e="2")


def test_csv_files_stay_small_however_much_a_task_writes(spark, tmp_path):
    write_csv(spark.range(0, ROWS_PER_FILE + 1, 1, 1).selectExpr("cast(id as string) id"), str(tmp_path / "c"))
    assert len(list((tmp_path / "c").glob("part-*"))) == 2
    assert read_csv(spark, str(tmp_path / "c")).distinct().count() == ROWS_PER_FILE + 1
