"""Streaming and incremental jobs resume without losing or repeating rows."""

from __future__ import annotations

import re
from collections import Counter

from pyspark.sql import functions as F

from parity.plans import audits
from parity.sources.tables import Tables
from parity.streaming import employees as st


def test_stream_resumes_after_stop(spark, tiny, tmp_path):
    folder = str(tmp_path / "tables")
    t_src = Tables(spark, tiny)
    for name in ("org_unit", "person", "person_site_map", "org_group", "id_lookup", "column_map"):
        t_src.table(name).write.parquet(f"{folder}/{name}.parquet")
    users = t_src.app_user
    ids = sorted(r["id"] for r in users.select("id").collect())
    cut = ids[len(ids) // 2]
    users.filter(F.col("id") <= cut).coalesce(1).write.mode("append").parquet(f"{folder}/app_user.parquet")
    t = Tables(spark, folder)
    out, ck = str(tmp_path / "results"), str(tmp_path / "checkpoint")
    st.start_employee_stream(t, out, ck).awaitTermination()
    first = st.current_results(t, out).count()
    users.filter(F.col("id") > cut).coalesce(1).write.mode("append").parquet(f"{folder}/app_user.parquet")
    st.start_employee_stream(t, out, ck).awaitTermination()
    st.start_employee_stream(t, out, ck).awaitTermination()
    got = Counter((r["person_id"], r["reconciliation_status"])
                  for r in st.current_results(t, out).select("person_id", "reconciliation_status").collect())
    full = audits.prepare(Tables(spark, tiny), "employees").reconciled
    want = Counter((r["person_id"], r["reconciliation_status"])
                   for r in full.select("person_id", "reconciliation_status").collect())
    assert first > 0 and got == want


def test_daily_changes_survive_a_restart(spark, tiny, tmp_path):
    # Split in delivery order (row position in the file): later rows are at
    # most 30 days late, inside the 31-day watermark.
    folder = str(tmp_path / "tables")
    users = Tables(spark, tiny).app_user
    pos = users.withColumn("_pos", F.col("_metadata.row_index"))
    cut = users.count() // 3
    first = pos.filter(F.col("_pos") < cut).drop("_pos")
    rest = pos.filter(F.col("_pos") >= cut).drop("_pos")
    first.coalesce(1).write.mode("append").parquet(f"{folder}/app_user.parquet")
    t = Tables(spark, folder)
    out, ck = str(tmp_path / "totals"), str(tmp_path / "checkpoint")
    st.user_changes_daily_stream(t, out, ck).awaitTermination()
    rest.coalesce(1).write.mode("append").parquet(f"{folder}/app_user.parquet")
    st.user_changes_daily_stream(t, out, ck).awaitTermination()
    st.user_changes_daily_stream(t, out, ck).awaitTermination()
    got = {r["day"]: (r["changes"], r["terminated"], r["users"]) for r in st.daily_changes(spark, out).collect()}
    want = {r["day"]: (r["c"], r["t"], r["u"]) for r in users.groupBy(F.to_date("updated_at").alias("day")).agg(
        F.count(F.lit(1)).alias("c"), F.count_if(F.col("employment_status") == "terminated").alias("t"),
        F.count_distinct("id").alias("u")).collect()}
    assert got == want


def test_incremental_run_drops_a_user_who_left(spark, tiny, tmp_path):
    """Run 1 on the original tables; run 2 after one eligible user became an
    agency worker (an update made up for the test): the stored results then
    equal a full reconcile of the updated tables."""
    from parity.plans import incremental
    src = Tables(spark, tiny)
    names = ("org_unit", "person", "person_site_map", "org_group", "id_lookup", "column_map")
    before, after = str(tmp_path / "before"), str(tmp_path / "after")
    for folder in (before, after):
        for name in names:
            src.table(name).write.parquet(f"{folder}/{name}.parquet")
    users = src.app_user
    users.write.parquet(f"{before}/app_user.parquet")
    leaver = audits.prepare(src, "employees").expected.filter(F.col("person_id").isNotNull()) \
        .select(F.col("_origin_employee_id").cast("bigint").alias("id")).orderBy("id").first()["id"]
    changed = users.withColumn("employment_type", F.when(F.col("id") == leaver, F.lit("agency"))
                               .otherwise(F.col("employment_type"))) \
        .withColumn("updated_at", F.when(F.col("id") == leaver, F.lit("2026-12-31 00:00:00").cast("timestamp_ntz"))
                    .otherwise(F.col("updated_at")))
    changed.write.parquet(f"{after}/app_user.parquet")
    store = str(tmp_path / "store")
    cols = ["person_id", "_origin_employee_id", "reconciliation_status"]

    def rows(df):
        return Counter(map(tuple, df.select(cols).collect()))

    incremental.run(Tables(spark, before), store)
    t = Tables(spark, after)
    got = rows(incremental.run(t, store))
    assert got == rows(audits.prepare(t, "employees").reconciled)
    incremental.compact(t, store)
    assert rows(incremental.current(t, store)) == got
    assert len(incremental.open_store(t, store).versions) == 1
    assert rows(incremental.run(t, store)) == got
    # One person's rows are found without opening other buckets.
    s = incremental.open_store(t, store)
    one = s.results.current(s.versions, [3])
    assert 0 < one.count() < sum(got.values())
    assert re.search(r"PartitionFilters: \[[^]]*_bucket#\d+ = 3", one._jdf.queryExecution().toString())


def test_untranslated_users_of_a_batch_spread_over_tasks(spark):
    """Half of a batch made up for the test has no key; two destination rows have none either."""
    from parity.operators.mapping import ColumnRule, Mapping
    mapping = Mapping("badges", (ColumnRule("id", "id", is_key=True), ColumnRule("door", "door")))
    batch = spark.range(4000).select(F.when(F.col("id") % 2 == 0, F.col("id").cast("string")).alias("id"),
                                     (F.col("id") % 3).cast("string").alias("door"), F.col("id").cast("string").alias("_origin_id"))
    static = spark.createDataFrame([(None, "1"), (None, "2"), ("4", "1"), ("6", "0")], "id string, door string")
    off = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "16"}
    before = {k: spark.conf.get(k) for k in off}
    for k, v in off.items():
        spark.conf.set(k, v)
    try:
        pairs = st._pairs(batch, static, mapping)
        tasks = pairs.filter("id IS NULL").groupBy(F.spark_partition_id()).count().count()
        got = Counter((r["_origin_id"], r["door_actual"], r["reconciliation_status"]) for r in pairs.collect())
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    want = Counter()
    for i in range(4000):
        found = ["1", "2"] if i % 2 else {4: ["1"], 6: ["0"]}.get(i, [None])
        for door in found:
            want[str(i), door, "MISSING_IN_DEST" if door is None else "MATCH" if door == str(i % 3) else "MISMATCH"] += 1
    assert got == want and tasks > 8
