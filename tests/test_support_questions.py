"""Stored reports by key range, causes of differences, digests of older runs and totals.  All rows are made up for the tests."""

from __future__ import annotations

import hashlib
from collections import Counter
from decimal import Decimal

from pyspark.sql import functions as F

from parity.functions.text import delimited_digest, difference_cause
from parity.plans.overview import digest_changes
from parity.plans.rollups import reconcile_totals
from parity.sources.sorted_files import fetch, files_with, write_sorted


def test_a_lookup_opens_only_files_that_can_hold_the_key(spark, tmp_path):
    rows = [(f"p{i:03}", i) for i in range(200)] + [("p050", -i) for i in range(50)] + [(None, i) for i in range(100)] + [("P007", 1)]
    folder = str(tmp_path / "report")
    write_sorted(spark.createDataFrame(rows, "id string, n int").repartition(5), "id", folder, files=8)
    everything = files_with(spark, folder, [f"p{i:03}" for i in range(200)] + ["P007"])
    assert len(everything) == 8 and len(files_with(spark, folder, ["p120"])) == 1
    got = fetch(spark, folder, "id", ["p050", "p120", "p120", "absent", None])
    assert len(got.inputFiles()) < 8
    assert Counter(map(tuple, got.collect())) == Counter(r for r in rows if r[0] in ("p050", "p120"))
    assert fetch(spark, folder, "id", ["zz"]).collect() == [] and fetch(spark, folder, "id", []).columns == ["id", "n"]
    assert fetch(spark, folder, "id", sorted({r[0] for r in rows if r[0]})).count() == 251


def test_causes_are_the_same_from_both_sides(spark):
    cases = [(None, "a", "missing"), ("007", "7.0", "number"), ("-0", "0.00", "number"), ("+1.50", "1.5", "number"), ("-1", "1", "other"),
             ("100", "1", "other"), ("Ann", "ANN", "case"), ("A nn\u200b", "ann ", "spaces"), ("O'Neil", "oneil", "marks"), ("--", "!", "other"),
             ("1a", "1-A", "marks"), ("Ann", "Bob", "other"), ("", " ", "spaces"), ("1e3", "1000", "other")]
    df = spark.createDataFrame(cases, "a string, b string, want string")
    for r in df.select("a", "b", "want", difference_cause(F.col("a"), F.col("b")).alias("ab"), difference_cause(F.col("b"), F.col("a")).alias("ba")).collect():
        assert r.ab == r.ba == r.want, r


def test_digests_of_older_runs(spark):
    row = spark.createDataFrame([("north", None, "")], "a string, b string, c string").select(delimited_digest([F.col(c) for c in "abc"])).first()
    assert row[0] == hashlib.sha256(b"north||nan||").hexdigest()
    schema = "employee_id long, digest string"
    before = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], schema)
    now = spark.createDataFrame([(1, "a"), (2, "x"), (4, "d")], schema)
    assert sorted(map(tuple, digest_changes(before, now).collect())) == [(2, "changed", "b", "x"), (3, "gone", "c", None), (4, "new", None, "d")]
    assert digest_changes(now, now).count() == 0


def test_totals_match_within_a_tolerance_per_row(spark):
    source = spark.createDataFrame([(1, Decimal("1.0050")), (1, Decimal("1.0050")), (2, Decimal("5")), (3, Decimal("1")), (None, Decimal("2"))],
                                   "k int, revenue decimal(10,4)")
    totals = spark.createDataFrame([(1, Decimal("2.03")), (2, Decimal("5.02")), (4, Decimal("1")), (None, Decimal("2"))], "k int, total decimal(10,2)")
    got = {r.k: (r.source_lines, r.reconciliation_status) for r in reconcile_totals(source, totals, ["k"]).collect()}
    assert got == {1: (2, "MATCH"), 2: (1, "MISMATCH"), 3: (1, "MISSING_IN_DEST"), 4: (0, "EXTRA_IN_DEST"), None: (1, "MATCH")}
