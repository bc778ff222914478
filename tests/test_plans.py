"""Physical-plan checks: no Python in the hot path, no cartesian products,
filters and column pruning reach the parquet scan."""

from __future__ import annotations

import pytest

from parity.plans import jobs


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["reconcile_rows", "audit_trail", "extract_employees_origin",
                                  "extract_sites_destination", "idmap_most_common", "status_by_site",
                                  "feature_flag_matrix", "person_site_fanout"])
def test_no_python_and_no_cartesian(spark, sf001, name):
    text = plan_text(getattr(jobs, name)(spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text, f"{name} plan contains {bad}"


def test_extract_filters_reach_the_scan(spark, sf001):
    df = jobs.extract_employees_origin(spark, sf001)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(role_id), IsNotNull(pay_code_id)" in text or "IsNotNull(role_id)" in text
    scan = jobs.extract_sites_origin(spark, sf001)
    stext = scan._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<id:bigint,group_id:bigint,name:string,short_code:string" in stext


def test_summary_joins_nothing_and_counts_before_each_shuffle(spark, sf001):
    text = plan_text(jobs.status_summary(spark, sf001))
    assert "Join" not in text
    lines = text.split("\n")
    shuffles = [i for i, line in enumerate(lines) if "Exchange hashpartitioning" in line or "Exchange SinglePartition" in line]
    # Only the totals per key, already counted, are gathered without a further count.
    assert len(shuffles) == 4 and sum("partial_" not in lines[i + 1] for i in shuffles) == 1


def test_reconcile_avoids_the_unsplittable_full_outer_join(spark, sf001):
    text = plan_text(jobs.reconcile_rows(spark, sf001))
    assert "FullOuter" not in text and "LeftAnti" in text and "Inner" in text


def test_reconcile_reads_the_written_sides(spark, sf001):
    text = jobs.reconcile_rows(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert "employment_status" not in text  # no extraction is repeated for the key sets
