"""Hand-written expectations for odd values and for changes that replace old results.

All rows here are made up for the tests.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parity.functions.text import canonical
from parity.operators.mapping import ColumnRule, Mapping
from parity.operators.transform import apply_mapping
from parity.plans import audits, diagnostics, extracts, incremental
from parity.sources.files import read_csv, write_csv
from parity.sources.jdbc import as_subquery
from parity.sources.sql_params import run_sql
from parity.sources.tables import Tables
from parity.streaming import employees as stream

DOUBLES = {0.0: "0", -0.0: "0", 1.0: "1", 1e-10: "0.0000000001", -2.5: "-2.5", 1.5e20: "150000000000000000000", 0.1: "0.1",
           123456.789: "123456.789", 1.25e-3: "0.00125", 100.0: "100", float("inf"): "Infinity", None: None}


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_numbers_are_plain_text_in_any_session(spark, ansi):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        df = spark.createDataFrame([(v,) for v in DOUBLES], "v double")
        assert [r[0] for r in df.select(canonical(F.col("v"), T.DoubleType())).collect()] == list(DOUBLES.values())
        small = df.limit(1).select(F.expr("cast('0.000000000' as decimal(12,9))").alias("z"), F.expr("cast('-3.50' as decimal(12,9))").alias("d"))
        assert tuple(small.select(*[canonical(F.col(c), T.DecimalType(12, 9)) for c in "zd"]).first()) == ("0", "-3.5")
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def test_codes_that_are_no_integers_are_set_aside(spark, tiny):
    t = Tables(spark, tiny)
    codes = ["5", " -7 ", "5\n", "99999999999", "2.0", None, "+3"]
    t._cache["integration_mapping"] = spark.createDataFrame(
        [(i, 1, 1, 1, 19, "x", c) for i, c in enumerate(codes)],
        "id long, mapping_org_id long, group_id long, org_unit_id long, mapping_type_id int, vendor_code string, internal_code string")
    assert sorted(r.id for r in extracts.flsa_code_quarantine(t).collect()) == [2, 3, 4, 5]
    assert [r.flsa_value for r in extracts.flsa_codes_origin(t).collect()] == [4, -8, None, None, None, None, 2]


def test_run_ids_stay_text(spark, tmp_path):
    card = spark.createDataFrame([("a", "Passed", 1.0, 1, None)], "dataset string, outcome string, match_pct double, total long, error string")
    for run in ("007", "7", "007"):
        history = audits.append_history(card, str(tmp_path / "history"), run)
    assert sorted(r.run_id for r in history.collect()) == ["007", "7"]


def test_an_empty_list_matches_nothing(spark):
    ids = spark.createDataFrame([(1,), (2,)], "id bigint")
    sql = "select id from ids where array_contains(:chosen, id)"
    assert run_sql(spark, sql, {"chosen": []}, {"ids": ids}).count() == 0
    assert run_sql(spark, sql, {"chosen": [2]}, {"ids": ids}).count() == 1


def test_rules_with_and_without_strategy_share_a_lookup(spark):
    lookup = spark.createDataFrame([("1", "a", 1), ("1", "b", 2), ("2", "c", 3)], "source_id string, destination_id string, seq long")
    rule = lambda name, **more: ColumnRule(name, name, rule="idmap", params={"lookup_column": "source_id", "return_column": "destination_id", **more})
    m = Mapping("x", (ColumnRule("k", "k", is_key=True), rule("last", dedupe="last"), rule("only")))
    rows = lambda *r: spark.createDataFrame(list(r), "k string, last string, only string")
    assert tuple(apply_mapping(rows(("k", "1", "2")), m, "origin", lookup).first()) == ("k", "b", "c")
    with pytest.raises(Exception, match="ambiguous"):
        apply_mapping(rows(("k", "1", "1")), m, "origin", lookup).collect()


def test_an_order_that_picks_rows_stays():
    assert as_subquery("select a from t order by a limit 10") == "(select a from t order by a limit 10) q"
    assert as_subquery("select a from t order by a offset 5 rows fetch next 5 rows only;").endswith("rows only) q")
    assert as_subquery("select a from t order by a, b") == "(select a from t) q"


def test_a_shared_email_gives_one_match_per_user(spark):
    row = lambda status, user, person, email, name, site: (status, user, person, *(
        (email, name, site, None, None, None) if user else (None, None, None, email, name, site)))
    rows = [row("MISSING_IN_DEST", str(i), None, "desk@x.org", f"User {i}", "s") for i in range(1, 300)]
    rows += [row("EXTRA_IN_DEST", None, f"p{i:03}", "DESK@x.org ", "Other", "t") for i in range(300)]
    rows += [row("EXTRA_IN_DEST", None, "zz", "desk@x.org", "user 7", "s"), row("EXTRA_IN_DEST", None, "zz", "desk@x.org", "user 7", "t")]
    rec = spark.createDataFrame(rows, "reconciliation_status string, _origin_employee_id string, person_id string, email_expected string, "
                                      "full_name_expected string, dest_site_id_expected string, email_actual string, full_name_actual string, dest_site_id_actual string")
    got = {r.user_id: tuple(r)[1:] for r in diagnostics.best_matches(rec.replace("user 7", "user", ["full_name_actual"])).collect()}
    assert len(got) == 299 and got[8] == ("zz", True, True, True, 1.0, 301)


def as_rows(df):
    return sorted(map(repr, df.select("person_id", "reconciliation_status").collect()))


def test_users_who_leave_the_extract_leave_the_results(spark, tiny, tmp_path):
    before, after = Tables(spark, tiny), Tables(spark, tiny)
    users = before.app_user
    gone = [int(r[0]) for r in audits.prepare(before, "employees").reconciled.filter("reconciliation_status = 'MISSING_IN_DEST'")
            .select("_origin_employee_id").limit(3).collect()]
    leaves = F.col("id").isin(gone)
    after._cache["app_user"] = users.withColumn("employment_type", F.when(leaves, "agency").otherwise(F.col("employment_type"))).withColumn(
        "updated_at", F.when(leaves, F.lit("2027-01-01 00:00:00").cast(users.schema["updated_at"].dataType)).otherwise(F.col("updated_at")))
    want = audits.prepare(after, "employees").reconciled
    first = incremental.run(before, str(tmp_path / "store"))
    assert gone and first.count() == want.count() + len(gone)
    assert as_rows(incremental.run(after, str(tmp_path / "store"))) == as_rows(want)


def test_a_stream_restarts_after_an_unfinished_first_write(spark, tiny, tmp_path):
    static = tmp_path / "static"
    (static / "actual" / "copy-broken" / "_temporary").mkdir(parents=True)
    t = Tables(spark, tiny)
    stream.start_employee_stream(t, str(tmp_path / "out"), str(tmp_path / "checkpoint"), str(static)).awaitTermination()
    assert as_rows(stream.current_results(t, str(tmp_path / "out"), str(static))) == as_rows(audits.prepare(t, "employees").reconciled)


def test_large_csv_files_are_split_when_no_value_has_line_breaks(spark, tmp_path):
    rows = [(f"{i:03d}", None if i % 3 else "", 'a "b", c') for i in range(500)]
    write_csv(spark.createDataFrame(rows, "id string, note string, quoted string").coalesce(1), str(tmp_path / "csv"))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        whole = read_csv(spark, str(tmp_path / "csv"))
        split = read_csv(spark, str(tmp_path / "csv"), line_breaks=False)
        parts = [df.select(F.spark_partition_id()).distinct().count() for df in (whole, split)]
        assert parts[0] == 1 < parts[1]
        assert sorted(map(tuple, split.collect()), key=repr) == sorted(map(tuple, whole.collect()), key=repr) == sorted(rows, key=repr)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
