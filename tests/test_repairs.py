"""Which version of an employee the destination holds.  All rows are made up for the tests."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from parity.plans import jobs
from parity.plans.repairs import held_versions
from parity.sources.tables import Tables


def day(n):
    return datetime(2026, 1, n)


def test_held_versions(spark):
    mismatched = spark.createDataFrame(
        [("1", "p", "s", "old@x", None), ("1", "p", "s", "old@x", None), ("1", "p", "s", "OLD@x", None), ("2", "q", "s", "b", "B")],
        "_origin_employee_id string, person_id string, dest_site_id_actual string, email_actual string, full_name_actual string")
    versions = [("1", "s", "old@x", None, day(1)), ("1", "s", "old@x", None, day(3)), ("1", "s", "x", None, day(2)), ("1", "s", "new@x", None, day(4)),
                ("1", "s", "newer@x", None, day(4)), ("1", "s", "new@x", None, day(5)), ("2", "s", "b", "B", day(6)), ("3", "s", "c", "C", day(9))]
    schema = "_origin_employee_id string, dest_site_id string, email string, full_name string, updated_at timestamp"
    want = sorted([(1, "p", "stale", day(3), day(5), 2)] * 2 + [(1, "p", "wrong", None, day(5), None), (2, "q", "stale", day(6), day(6), 0)], key=repr)
    for delivered in (versions, versions * 2):
        got = held_versions(mismatched, spark.createDataFrame(delivered, schema)).collect()
        assert sorted(map(tuple, got), key=repr) == want


def test_stale_persons_cover_every_mismatch(spark, sf001):
    got = jobs.stale_persons(spark, sf001)
    causes = {r["cause"]: r["count"] for r in got.groupBy("cause").count().collect()}
    assert causes.get("stale", 0) > 0 and causes.get("wrong", 0) > 0
    assert got.filter(F.col("held_version") > F.col("newest_version")).count() == 0
    users = Tables(spark, sf001)
    assert got.join(users.app_user.select("id").union(users.user_update.select("id")).distinct(), F.col("employee_id") == F.col("id"), "left_anti").count() == 0
