"""Reconcile semantics on small rows built here (made up for the tests)."""

from __future__ import annotations

from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from parity.operators.lookup import clean_lookup
from parity.operators.mapping import ColumnRule, Mapping, MappingError
from parity.operators.reconcile import reconcile
from parity.operators.report import scorecard
from parity.operators.transform import SchemaMismatch, apply_mapping, audit_name


DEPOTS = Mapping("depots", (
    ColumnRule("Depot No", "depot", "idmap", True, "SOURCE", {"lookup_column": "old_no", "return_column": "new_code"}),
    ColumnRule("Label", "label", "strip_prefix", False, "TARGET"),
    ColumnRule("Cold Store", "cold_store", "bool_to_int", False, "BOTH"),
    ColumnRule("Capacity", "pallets", "direct", False, "BOTH"),
))


def reconciled_depots(spark):
    # Made-up depots and codes.
    lookup = clean_lookup(spark.createDataFrame(
        [(1, "10", "D-A"), (2, "11", "D-B"), (3, "12", "D-C")], "seq long, old_no string, new_code string"))
    origin = spark.createDataFrame([(10, "Quay", "true", 400), (11, "Ridge", "no", 250), (12, "Marsh", "1", 90)],
                                   "`Depot No` int, Label string, `Cold Store` string, Capacity int")
    dest = spark.createDataFrame([("D-A", "Move7_Quay", 1, 400.0), ("D-B", "Move7_Ridge", 0, 205.0), ("D-X", "Move7_Dune", 0, 10.0)],
                                 "depot string, label string, cold_store int, pallets double")
    e = apply_mapping(origin, DEPOTS, "origin", lookup, audit=True)
    a = apply_mapping(dest, DEPOTS, "destination", lookup)
    return reconcile(e, a, DEPOTS, [audit_name(r) for r in DEPOTS.rules])


def test_all_rules_end_to_end(spark):
    rec = reconciled_depots(spark)
    got = {r["depot"]: r["reconciliation_status"] for r in rec.collect()}
    assert got == {"D-A": "MATCH", "D-B": "MISMATCH", "D-C": "MISSING_IN_DEST", "D-X": "EXTRA_IN_DEST"}
    card = scorecard(rec, "depots").first()
    assert card["outcome"] == "Failed"
    assert card["verdict"] == "Match: 1 (25.0%), Mismatch: 1, Missing: 1, Extra: 1"


def simple(key="k", values=("v",)):
    rules = [ColumnRule(key, key, "direct", True)] + [ColumnRule(v, v, "direct") for v in values]
    return Mapping("t", tuple(rules))


def rec_rows(spark, left, right, mapping, schema="k string, v string"):
    e = apply_mapping(spark.createDataFrame(left, schema), mapping, "origin")
    a = apply_mapping(spark.createDataFrame(right, schema), mapping, "destination")
    return reconcile(e, a, mapping, []).collect()


def test_duplicate_keys_give_m_times_n_rows(spark):
    rows = rec_rows(spark, [("a", "1"), ("a", "2")], [("a", "1"), ("a", "3"), ("a", "4")], simple())
    assert len(rows) == 6
    assert Counter(r["reconciliation_status"] for r in rows) == Counter({"MISMATCH": 5, "MATCH": 1})


def test_null_keys_match_only_null_keys(spark):
    rows = rec_rows(spark, [(None, "x"), ("b", "y")], [(None, "x"), ("c", "y")], simple())
    got = sorted((r["k"] or "", r["reconciliation_status"]) for r in rows)
    assert got == [("", "MATCH"), ("b", "MISSING_IN_DEST"), ("c", "EXTRA_IN_DEST")]


def test_integer_matches_double(spark):
    m = simple()
    e = apply_mapping(spark.createDataFrame([("a", 1)], "k string, v bigint"), m, "origin")
    a = apply_mapping(spark.createDataFrame([("a", 1.0)], "k string, v double"), m, "destination")
    assert reconcile(e, a, m).first()["reconciliation_status"] == "MATCH"


def test_delimiters_do_not_hide_a_mismatch(spark):
    m = simple(values=("v", "w"))
    rows = rec_rows(spark, [("a", "a||b", "c")], [("a", "a", "b||c")], m, "k string, v string, w string")
    assert rows[0]["reconciliation_status"] == "MISMATCH"


def test_null_differs_from_empty_text(spark):
    rows = rec_rows(spark, [("a", None)], [("a", "")], simple())
    assert rows[0]["reconciliation_status"] == "MISMATCH"


def test_keys_only_never_mismatch(spark):
    m = Mapping("t", (ColumnRule("k", "k", "direct", True),))
    rows = rec_rows(spark, [("a", "1")], [("a", "2")], m)
    assert [r["reconciliation_status"] for r in rows] == ["MATCH"]


def test_missing_key_column_is_an_error(spark):
    df = spark.createDataFrame([("x",)], "v string")
    with pytest.raises(SchemaMismatch):
        apply_mapping(df, simple(), "destination")


def test_key_padding_fills_empty_text(spark):
    df = spark.createDataFrame([("x",)], "v string")
    row = apply_mapping(df, simple(), "destination", pad_keys=True).first()
    assert row["k"] == "" and row["v"] == "x"


def test_missing_value_column_reads_as_null(spark):
    m = simple(values=("v", "w"))
    row = apply_mapping(spark.createDataFrame([("a", "x")], "k string, v string"), m, "origin").first()
    assert row["w"] is None


def test_headers_match_after_folding(spark):
    df = spark.createDataFrame([("a", "x")], "` K ` string, V string")
    row = apply_mapping(df, simple(), "origin").first()
    assert (row["k"], row["v"]) == ("a", "x")


def test_side_gating_and_origin_fold(spark):
    m = Mapping("t", (ColumnRule("k", "k", "direct", True),
                      ColumnRule("name", "site", "strip_prefix", False, "TARGET"),
                      ColumnRule("flag", "flag", "bool_to_int", False, "SOURCE")))
    o = spark.createDataFrame([("a", " Batch1_x ", "true")], "k string, name string, flag string")
    d = spark.createDataFrame([("a", " Batch1_x ", "true")], "k string, site string, flag string")
    ro = apply_mapping(o, m, "origin").first()
    rd = apply_mapping(d, m, "destination").first()
    assert (ro["site"], ro["flag"]) == ("BATCH1_X", "1")
    assert (rd["site"], rd["flag"]) == ("X", "true")


def test_invalid_mappings_are_refused():
    with pytest.raises(MappingError):
        Mapping("t", (ColumnRule("a", "a"),))
    with pytest.raises(MappingError):
        Mapping("t", (ColumnRule("a", "a", "lowercase", True),))
    with pytest.raises(MappingError):
        Mapping("t", (ColumnRule("a", "x", is_key=True), ColumnRule("b", "x")))
    with pytest.raises(MappingError):
        Mapping("t", (ColumnRule("a", "x", "idmap", True, params={"lookup_column": "s"}),))


keys = st.sampled_from(["a", "b", "c", None])
vals = st.sampled_from(["1", "2", None])
side = st.lists(st.tuples(keys, vals), max_size=8)


@settings(max_examples=15, deadline=None)
@given(left=side, right=side)
def test_row_count_is_m_times_n(spark, left, right):
    rows = rec_rows(spark, left, right, simple())
    ck = Counter(k for k, _ in left)
    cn = Counter(k for k, _ in right)
    expected = sum(ck[k] * cn[k] if cn[k] else ck[k] for k in ck) + sum(cn[k] for k in cn if not ck[k])
    assert len(rows) == expected
    pairs = Counter((r["k"], r["v_expected"], r["v_actual"]) for r in rows)
    want = Counter()
    for k, v in left:
        partners = [w for k2, w in right if k2 == k]
        for w in partners or [None]:
            want[(k, v, w)] += 1
    for k, w in right:
        if not ck[k]:
            want[(k, None, w)] += 1
    assert pairs == want


@settings(max_examples=10, deadline=None)
@given(rows=side)
def test_swapping_sides_swaps_missing_and_extra(spark, rows):
    m = simple()
    other = rows[: len(rows) // 2]
    ab = Counter(r["reconciliation_status"] for r in rec_rows(spark, rows, other, m))
    ba = Counter(r["reconciliation_status"] for r in rec_rows(spark, other, rows, m))
    assert ab["MISSING_IN_DEST"] == ba["EXTRA_IN_DEST"] and ab["EXTRA_IN_DEST"] == ba["MISSING_IN_DEST"]
    assert ab["MATCH"] == ba["MATCH"] and ab["MISMATCH"] == ba["MISMATCH"]


def test_hot_key_partitions_are_split_at_run_time(spark):
    """A hot key (including identical copies and null keys) lands in a skewed
    partition; adaptive execution splits it and the result is unchanged."""
    m = simple()
    rows = [("a", "1")] * 3000 + [(None, "n")] * 2000 + [(f"k{i}", "x") for i in range(50)]
    o = spark.createDataFrame(rows, "k string, v string")
    d = spark.createDataFrame([("a", "1"), ("a", "9"), (None, "n"), ("c", "3")], "k string, v string")
    e, a = apply_mapping(o, m, "origin"), apply_mapping(d, m, "destination")
    conf = {"spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1"}
    old = {k: spark.conf.get(k, None) for k in conf}
    try:
        for k, v in conf.items():
            spark.conf.set(k, v)
        rec = reconcile(e, a, m, [])
        got = Counter((r["k"], r["reconciliation_status"]) for r in rec.collect())
        plan = rec._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert got[("a", "MATCH")] == 3000 and got[("a", "MISMATCH")] == 3000
    assert got[(None, "MATCH")] == 2000 and got[("c", "EXTRA_IN_DEST")] == 1
    assert sum(got.values()) == 6000 + 2000 + 50 + 1
    assert "skew=true" in plan


def test_one_source_feeding_two_targets(spark):
    m = Mapping("t", (ColumnRule("k", "k", "direct", True), ColumnRule("v", "v1"), ColumnRule("v", "v2", "bool_to_int")))
    e = apply_mapping(spark.createDataFrame([("a", "true")], "k string, v string"), m, "origin", audit=True)
    row = e.first()
    assert e.columns == ["k", "v1", "v2", "_origin_k", "_origin_v"] and (row["v1"], row["v2"]) == ("true", "1")


def test_result_does_not_depend_on_adaptive_execution(spark):
    rows_l = [("a", "1"), ("a", "2"), (None, "x"), ("b", "y"), ("B", "y"), (" b", "y")]
    rows_r = [("a", "1"), (None, "x"), (None, "z"), ("b", "y"), ("c", "q")]
    with_aqe = Counter(map(tuple, rec_rows(spark, rows_l, rows_r, simple())))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        without = Counter(map(tuple, rec_rows(spark, rows_l, rows_r, simple())))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert with_aqe == without
    statuses = Counter((r[0], r[-1]) for r in with_aqe.elements())
    assert statuses[("B", "MISSING_IN_DEST")] == 1 and statuses[(" b", "MISSING_IN_DEST")] == 1
    assert statuses[(None, "MATCH")] == 1 and statuses[(None, "MISMATCH")] == 1


def test_rounding_noise_is_no_difference_at_a_precision(spark):
    left = spark.createDataFrame([("a", 0.1 + 0.2), ("b", 1.005), ("c", 1e20), ("d", float("nan")), ("e", 2.5), ("f", -0.001)], "k string, v double")
    right = spark.createDataFrame([("a", "0.30"), ("b", "1.010"), ("c", "100000000000000000000.00"), ("d", None), ("e", "2.51"), ("f", "0.00")],
                                  "k string, v string").select("k", F.col("v").cast("decimal(30,3)"))

    def outcomes(**kw):
        sides = [apply_mapping(df, simple(), side, **kw) for df, side in ((left, "origin"), (right, "destination"))]
        return {r["k"]: r["reconciliation_status"] == "MATCH" for r in reconcile(*sides, simple(), []).collect()}

    assert outcomes() == {"a": False, "b": False, "c": True, "d": False, "e": False, "f": False}
    assert outcomes(decimals=2) == {"a": True, "b": True, "c": True, "d": False, "e": False, "f": True}
