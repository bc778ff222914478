"""Lookups resolved once for all datasets, and kept up to date batch by batch."""

from __future__ import annotations

from parity.operators.lookup import KEY, lookup_state, resolve_states, resolved_table
from parity.plans import audits
from parity.sources.tables import Tables


def test_stored_lookups_are_not_shuffled_again(spark, tiny, tmp_path):
    t = Tables(spark, tiny)
    names = ["employees", "sites"]
    resolved = audits.stored_lookups(t, names, str(tmp_path))
    before = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = audits.prepare(t, "employees", resolved=resolved).expected._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    lines = plan.split("\n")
    scan = next(i for i, line in enumerate(lines) if "parity_lookup" in line and "_lk_value_last" in line)
    # The lines above the scan are its branch of the join, which begins with a sort.
    sort = max(i for i in range(scan) if "Sort [_lk_join" in lines[i])
    assert "Exchange" not in "".join(lines[sort:scan])
    for name in names:
        want, got = (sorted(map(tuple, audits.prepare(t, name, **kw).expected.collect()), key=repr) for kw in ({}, {"resolved": resolved}))
        assert want == got and want


def test_batches_update_every_strategy(spark, sf001):
    lookup = Tables(spark, sf001).lookup
    states = [lookup_state(lookup.filter(f"seq % 3 = {i}"), "source_id", "destination_id") for i in range(3)]
    merged = resolve_states(states[0].union(states[1]).union(states[2]))
    for strategy in ("first", "last", "most_common"):
        want = sorted(map(tuple, resolved_table(lookup, strategy).collect()), key=repr)
        assert sorted(map(tuple, merged.select(KEY, strategy).collect()), key=repr) == want
