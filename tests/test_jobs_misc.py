"""Jobs whose result does not depend on tuning parameters."""

from __future__ import annotations

from parity.plans import jobs


def test_late_rows_do_not_depend_on_block_size(spark, sf001):
    whole = sorted(map(tuple, jobs.late_row_report(spark, sf001).collect()))
    small = sorted(map(tuple, jobs.late_row_report(spark, sf001, block_rows=97).collect()))
    assert whole == small and len(whole) > 0


def test_approx_persons_are_exact_on_small_sites(spark, sf001):
    approx = dict(jobs.approx_distinct_persons_per_site(spark, sf001).collect())
    from pyspark.sql import functions as F
    from parity.sources.tables import Tables
    m = Tables(spark, sf001).person_site_map
    exact = dict(m.filter(F.col("home_site_id").isNotNull()).groupBy("home_site_id")
                 .agg(F.count_distinct("person_id")).collect())
    assert approx == exact


def test_sampled_match_rate_equals_full_reconcile_on_sampled_keys(spark, sf001):
    """The sampled job reconciles exactly the full result's rows of the kept keys."""
    from pyspark.sql import functions as F
    row = jobs.sampled_match_rate(spark, sf001).first()
    rec = jobs.reconcile_rows(spark, sf001)
    kept = F.pmod(F.xxhash64(F.lit(42), F.col("person_id")), F.lit(1_000_000)) < 20_000
    sub = rec.filter(F.col("person_id").isNotNull() & kept)
    n = sub.count()
    m = sub.filter(F.col("reconciliation_status") == "MATCH").count()
    assert row["sampled_rows"] == n > 0
    assert abs(row["match_pct"] - 100.0 * m / n) < 1e-9


def test_top_sites_are_the_largest(spark, sf001):
    from pyspark.sql import functions as F
    from parity.sources.tables import Tables
    top = jobs.top_sites_by_mappings(spark, sf001).collect()
    counts = (Tables(spark, sf001).person_site_map.filter(F.col("home_site_id").isNotNull())
              .groupBy("home_site_id").count().orderBy(F.desc("count")).collect())
    assert len(top) == 10 and [r["rows"] for r in top] == [r["count"] for r in counts[:10]]


def test_snapshot_reads_back_as_the_reconciled_rows(spark, sf001):
    from collections import Counter
    from parity.plans import audits
    from parity.operators.report import detail
    from parity.sources.tables import Tables
    row = jobs.snapshot_write(spark, sf001).first()
    back = spark.read.parquet(row["path"])
    p = audits.prepare(Tables(spark, sf001), "employees")
    want = detail(p.reconciled, p.mapping, p.audit_cols)
    assert row["rows"] == want.count() == back.count()
    assert Counter(map(tuple, back.collect())) == Counter(map(tuple, want.collect()))


def test_time_jobs_do_not_depend_on_the_session_zone(spark, sf001, tiny, tmp_path):
    from parity.sources.tables import Tables
    from parity.streaming import employees as st
    before = sorted(map(tuple, jobs.late_row_report(spark, sf001).collect()))
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        after = sorted(map(tuple, jobs.late_row_report(spark, sf001).collect()))
        t = Tables(spark, tiny)
        out, ck = str(tmp_path / "totals"), str(tmp_path / "ck")
        st.user_changes_daily_stream(t, out, ck).awaitTermination()
        days = {r["day"]: r["changes"] for r in st.daily_changes(spark, out).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    from pyspark.sql import functions as F
    want = {r["d"]: r["n"] for r in Tables(spark, tiny).app_user.groupBy(F.to_date("updated_at").alias("d"))
            .agg(F.count(F.lit(1)).alias("n")).collect()}
    assert before == after and days == want


def test_csv_audit_fails_on_a_missing_file(spark, tiny, tmp_path):
    import pytest
    from parity.plans import audits
    from parity.sources.tables import Tables
    with pytest.raises(Exception):
        audits.audit_csv(Tables(spark, tiny), "employees", str(tmp_path / "absent_origin"),
                         str(tmp_path / "absent_destination"), str(tmp_path / "job"))


def test_reports_sorted_by_key(spark, tiny, tmp_path):
    from parity.plans import audits
    from parity.sources.files import read_csv
    from parity.sources.tables import Tables
    p = audits.prepare(Tables(spark, tiny), "sites")
    audits.write_reports(p.reconciled, p, "sites", str(tmp_path / "r"), sort_by_key=True)
    keys = [r["dest_site_id"] for r in read_csv(spark, str(tmp_path / "r" / "combined")).collect()]
    assert keys == sorted(keys, key=lambda k: (k is not None, k or ""))
