"""Lookup strategies, reports and file round trips on rows built here
(made up for the tests)."""

from __future__ import annotations

import glob

import pytest
from pyspark.sql import functions as F

from parity.operators import lookup as lk
from parity.operators.mapping import normalize_mapping, validate_mapping
from parity.operators.report import half_even_pct, html_rows, scorecard
from parity.sources.files import read_csv, write_csv, write_snapshot


def lookup_df(spark):
    rows = [(1, "1", "A"), (2, " 1 ", "B"), (3, "1", "B"), (4, "1", "C"), (5, "2", None), (6, "3", "x"), (7, "3", "x")]
    return lk.clean_lookup(spark.createDataFrame(rows, "seq long, source_id string, destination_id string"))


@pytest.mark.parametrize("strategy,expected", [("first", "A"), ("last", "C"), ("most_common", "B")])
def test_dedupe_strategies(spark, strategy, expected):
    got = dict(lk.resolved_table(lookup_df(spark), strategy).collect())
    assert got["1"] == expected and got["2"] is None and got["3"] == "x"


def test_ambiguous_key_without_dedupe_fails_only_when_used(spark):
    resolved = lk.resolve(lookup_df(spark), "source_id", "destination_id", None)
    ok = spark.createDataFrame([("3",), ("9",)], "v string")
    assert [r["out"] for r in lk.translate(ok, "v", "out", resolved).orderBy("v").collect()] == ["x", None]
    bad = spark.createDataFrame([(" 1",)], "v string")
    with pytest.raises(Exception, match="ambiguous"):
        lk.translate(bad, "v", "out", resolved).collect()


def test_ambiguous_keys_listing(spark):
    got = {r["source_id"]: (r["rows"], r["destinations"]) for r in lk.ambiguous_keys(lookup_df(spark)).collect()}
    assert got == {"1": (4, 3)}


def test_unmapped_samples(spark):
    vals = spark.createDataFrame([(v,) for v in ["9", "8", "8", " 3", "7", "6", "5", "4"]], "v string")
    row = lk.unmapped(vals, "v", lookup_df(spark)).first()
    assert row["unmapped_rows"] == 7 and row["samples"] == ["4", "5", "6", "7", "8"]


@pytest.mark.parametrize("part,total,expected", [(3, 2000, "0.2"), (1, 8, "12.5"), (0, 0, "0.0"),
                                                 (9, 10, "90.0"), (1, 3, "33.3"), (2, 3, "66.7"),
                                                 (5, 4000, "0.1"), (15, 4000, "0.4")])
def test_half_even_percentage(spark, part, total, expected):
    df = spark.createDataFrame([(part, total)], "p bigint, t bigint")
    assert str(df.select(half_even_pct(F.col("p"), F.col("t"))).first()[0]) == expected


def test_scorecard_extra_rows_do_not_fail(spark):
    rows = [("MATCH",)] * 9 + [("EXTRA_IN_DEST",)]
    card = scorecard(spark.createDataFrame(rows, "reconciliation_status string"), "d").first()
    assert (card["outcome"], card["match_pct"], card["verdict"]) == ("Passed", 90.0, "Match: 9 (90.0%), Extra: 1")
    empty = scorecard(spark.createDataFrame([], "reconciliation_status string"), "d").first()
    assert (empty["outcome"], empty["match_pct"], empty["total"]) == ("Passed", 0.0, 0)


def test_html_rows_colour_and_escape(spark):
    df = spark.createDataFrame([("<b>", "MATCH"), (None, "ODD")], "x string, reconciliation_status string")
    rows = html_rows(df).collect()
    assert rows[0]["colour"] == "#C6F6D5" and "&lt;b&gt;" in rows[0]["html"]
    assert rows[1]["colour"] == "#FFFFFF" and rows[1]["html"].count("<td") == 2


def test_csv_round_trip_keeps_values(spark, tmp_path):
    # Awkward values made up for the test.
    rows = [("a,b", None, "", ' x "q" \n y', "007"), ("NA", "é ß", "  ", "\t", "-0")]
    df = spark.createDataFrame(rows, "a string, b string, c string, d string, e string")
    path = str(tmp_path / "out")
    write_csv(df, path)
    back = read_csv(spark, path, df.columns)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(rows, key=repr)
    with pytest.raises(Exception):
        read_csv(spark, str(tmp_path / "missing"), df.columns).collect()


def test_snapshot_formats(spark, tmp_path):
    df = spark.createDataFrame([("a", 1)], "k string, n int")
    row = write_snapshot(df, str(tmp_path), "snap", "parquet").first()
    assert row["rows"] == 1 and "snap_" in row["path"]
    row = write_snapshot(df, str(tmp_path), "plain", "csv", include_timestamp=False).first()
    assert row["path"].endswith("/plain") and glob.glob(row["path"] + "/part-*")
    with pytest.raises(ValueError):
        write_snapshot(df, str(tmp_path), "x", "xlsx")


def test_mapping_normalisation_and_validation(spark):
    # A made-up mapping table with the usual mistakes.
    rows = [
        (1, " d ", " Id ", " ID ", " IDMAP ", "yes", "source",
         '{"lookup_column": "s", "return_column": "t", "dedupe": "last"}', None),
        (2, "d", "name", "Name", "", "n", None, None, " 1:1 "),
        (3, "bad", "x", "x", "lowercase", "1", "ANY", "", None),
        (4, "bad", "y", "y", "direct", "0", "BOTH", '{"a": 1', None),
        (5, "bad", "", "z", "direct", "0", "BOTH", None, None),
    ]
    cm = spark.createDataFrame(rows, "rule_id long, dataset_name string, source_column string, target_column string, "
                                     "rule_type string, is_key string, apply_on string, parameters string, cardinality string")
    norm = normalize_mapping(cm)
    got = {r["rule_id"]: r for r in norm.collect()}
    assert set(got) == {1, 2, 3, 4}
    assert (got[1]["dataset_name"], got[1]["target_column"], got[1]["rule_type"], got[1]["is_key"],
            got[1]["apply_on"]) == ("d", "id", "idmap", True, "SOURCE")
    assert (got[2]["rule_type"], got[2]["apply_on"], got[2]["parameters"], got[2]["cardinality"]) == (
        "direct", "BOTH", "{}", "1:1")
    v = {r["dataset_name"]: (r["valid"], r["error"]) for r in validate_mapping(norm).collect()}
    assert v["d"] == (True, None)
    assert v["bad"][0] is False and v["bad"][1]


def test_sql_with_bound_list_parameters(spark):
    from parity.sources.sql_params import run_sql
    users = spark.createDataFrame([(1, 10), (2, 10), (3, 20), (4, 30)], "id bigint, unit bigint")
    sql = ("SELECT id FROM users_v WHERE array_contains(:units, unit) "
           "AND NOT array_contains(:excluded, id) AND id >= :min_id")
    got = run_sql(spark, sql, {"units": [10, 20, None], "excluded": [2], "min_id": 1}, {"users_v": users})
    assert sorted(r["id"] for r in got.collect()) == [1, 3]


def test_clean_headers(spark):
    from parity.operators.transform import SchemaMismatch, clean_headers
    df = spark.createDataFrame([(1, 2)], "` CustomerID ` int, `Name\u200b` int")
    assert clean_headers(df).columns == ["CustomerID", "Name"]
    with pytest.raises(SchemaMismatch):
        clean_headers(spark.createDataFrame([(1, 2)], "`a ` int, `a` int"))


def test_self_reconcile_is_all_match(spark, tiny):
    from parity.plans import audits
    from parity.sources.tables import Tables
    t = Tables(spark, tiny)
    d = audits.sides(t, "sites")[1]
    p = audits.prepare(t, "sites", origin=None)
    from parity.operators.reconcile import reconcile
    a = p.actual.dropDuplicates(p.mapping.keys)
    rec = reconcile(a, a, p.mapping)
    assert {r["reconciliation_status"] for r in rec.collect()} == {"MATCH"} and d is not None


def test_null_probes_spread_over_the_shuffle(spark):
    """Rows whose id cannot be translated (null) do not pile up in one task."""
    from collections import Counter as C
    rows = [(None, i) for i in range(4000)] + [("1", i) for i in range(100)]
    df = spark.createDataFrame(rows, "v string, n int")
    resolved = lk.resolve(lookup_df(spark), "source_id", "destination_id", "last")
    keep = {k: spark.conf.get(k) for k in ("spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold")}
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        out = lk.translate(df, "v", "out", resolved).withColumn("_p", F.spark_partition_id())
        per = C(r["_p"] for r in out.select("_p").collect())
        vals = C(r["out"] for r in out.select("out").collect())
    finally:
        for k, v in keep.items():
            spark.conf.set(k, v)
    assert max(per.values()) < 0.5 * sum(per.values())
    assert vals[None] == 4000 and vals["C"] == 100
