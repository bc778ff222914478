"""Jobs over several datasets or runs, against counts made in plain Python."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from parity.plans import audits, extracts, jobs, overview
from parity.sources.tables import Tables
from parity.streaming import employees as stream
from tests.conftest import data_root


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request):
    return f"{data_root()}/{request.param}"


def test_site_readiness_counts_audit_rows(spark, folder):
    t = Tables(spark, folder)
    failed = {}
    for dataset, owner in (overview.BY_SITE | overview.BY_COMPANY).items():
        rows = audits.prepare(t, dataset).reconciled.select(owner, "reconciliation_status").collect()
        failed[dataset] = Counter(r[0] for r in rows if r[1] in ("MISMATCH", "MISSING_IN_DEST") and r[0] is not None)
    want = []
    for site in extracts.sites_origin(t).collect():
        n = [failed[d][str(site["origin_group_id" if d in overview.BY_COMPANY else "origin_site_id"])]
             for d in overview.FAILURES]
        want.append((site["origin_site_id"], *n, not any(n)))
    got = [tuple(r) for r in jobs.site_readiness(spark, folder).collect()]
    assert want and sorted(got, key=repr) == sorted(want, key=repr)


def test_mapping_candidates_count_shared_values(spark, folder):
    ids = {r["source_id"]: r["destination_id"] for r in jobs.idmap_last(spark, folder).collect()}

    def columns(df):
        found = defaultdict(set)
        for row in df.collect():
            for name, value in row.asDict().items():
                if value is not None:
                    found[name].add(str(value))
        return found
    want = set()
    for dataset in audits.PAIRS:
        source = columns(getattr(jobs, f"extract_{dataset}_origin")(spark, folder))
        target = columns(getattr(jobs, f"extract_{dataset}_destination")(spark, folder))
        for a, values in source.items():
            for b, others in target.items():
                direct, mapped = sum(v in others for v in values), sum(ids.get(v.strip()) in others for v in values)
                want |= {(dataset, a, b, kind, len(values), n) for kind, n in (("direct", direct), ("idmap", mapped)) if n}
    assert want and {tuple(r) for r in jobs.mapping_candidates(spark, folder).collect()} == want


def test_outcome_changes(spark):
    schema = "person_id string, _origin_employee_id string, reconciliation_status string"
    before = spark.createDataFrame([("same", "1", "MATCH"), ("fixed", "2", "MISMATCH"), ("gone", None, "EXTRA_IN_DEST"),
                                    (None, "3", "MISSING_IN_DEST"), (None, "4", "MISSING_IN_DEST")], schema)
    after = spark.createDataFrame([("same", "1", "MATCH"), ("same", "9", "MATCH"), ("fixed", "2", "MISMATCH"),
                                   ("fixed", "2", "MATCH"), (None, "3", "MISSING_IN_DEST"), (None, None, "EXTRA_IN_DEST")], schema)
    got = {tuple(map(lambda v: tuple(v) if isinstance(v, list) else v, r)) for r in overview.outcome_changes(before, after).collect()}
    assert got == {("fixed", None, ("MISMATCH",), ("MATCH", "MISMATCH")), ("gone", None, ("EXTRA_IN_DEST",), ()),
                   (None, 4, ("MISSING_IN_DEST",), ()), (None, None, (), ("EXTRA_IN_DEST",))}
    assert overview.outcome_changes(before, before).count() == 0


def test_stream_of_updates_keeps_the_newest_versions(spark, tiny, tmp_path):
    """Later deliveries arrive first, one of them twice, and the stream stops in between."""
    src, folder = Tables(spark, tiny), str(tmp_path / "tables")
    for name in ("org_unit", "person", "person_site_map", "org_group", "id_lookup", "column_map"):
        src.table(name).write.parquet(f"{folder}/{name}.parquet")
    late = F.col("id") % 2 == 0
    src.app_user.filter(late).write.parquet(f"{folder}/app_user.parquet")
    src.user_update.write.parquet(f"{folder}/user_update.parquet")
    t, out, at = Tables(spark, folder), str(tmp_path / "results"), str(tmp_path / "checkpoint")
    stream.start_user_update_stream(t, out, at, f"{at}-static").awaitTermination()
    src.app_user.filter(~late).write.mode("append").parquet(f"{folder}/app_user.parquet")
    src.user_update.filter(late).write.mode("append").parquet(f"{folder}/user_update.parquet")
    stream.start_user_update_stream(t, out, at, f"{at}-static").awaitTermination()

    first = [r.asDict() | {"update_id": -1} for r in src.app_user.collect()]
    newest = {}
    for r in sorted(first + [r.asDict() for r in src.user_update.collect()], key=lambda r: (r["updated_at"], r["update_id"])):
        newest[r["id"]] = r
    users = spark.createDataFrame([[r[c] for c in src.app_user.columns] for r in newest.values()], src.app_user.schema)
    want = audits.prepare(src, "employees", origin=extracts.employees_origin(src, users=users)).reconciled
    columns = ["_origin_employee_id", "person_id", "email_expected", "full_name_expected", "reconciliation_status"]
    got = stream.newest_results(t, out, f"{at}-static")
    assert Counter(map(tuple, got.select(columns).collect())) == Counter(map(tuple, want.select(columns).collect()))
