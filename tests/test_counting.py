"""Counts without rows equal counting the reconciled rows.  All rows are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from parity.operators.counting import outcome_counts
from parity.operators.mapping import ColumnRule, Mapping
from parity.operators.reconcile import STATUS, reconcile
from parity.operators.report import counts_of, scorecard_of, summary_of, tally

PARCELS = Mapping("parcels", (ColumnRule("parcel", "parcel", is_key=True), ColumnRule("depot", "depot"), ColumnRule("weight", "weight")))
SCHEMA = "parcel string, depot string, weight string"


def side(spark, rng, rows, parcels):
    pick = lambda *of: rng.choice([*of, None])
    return spark.createDataFrame([(pick(*parcels), pick("north", "south"), pick("1", "2")) for _ in range(rows)], SCHEMA)


@pytest.mark.parametrize("origin,destination", [(90, 80), (40, 0), (0, 40), (0, 0)])
def test_counts_equal_the_reconciled_rows(spark, origin, destination):
    rng = random.Random(origin)
    e, a = side(spark, rng, origin, "abcdef"), side(spark, rng, destination, "defghi")
    rec = reconcile(e, a, PARCELS)
    names = dict(zip(("MATCH", "MISMATCH", "MISSING_IN_DEST", "EXTRA_IN_DEST"), ("matches", "mismatches", "missing", "extra")))
    want = Counter(names[r[STATUS]] for r in rec.collect())
    whole = outcome_counts(e, a, PARCELS)
    assert whole.count() == 1 and whole.first().asDict() == {n: want[n] for n in names.values()}
    assert [(r[0], r[1]) for r in summary_of(whole).collect()] == [(s, want[n]) for s, n in names.items() if want[n]]

    depot = F.coalesce("depot_actual", "depot_expected")
    per_depot = Counter((r["d"], names[r[STATUS]]) for r in rec.select(depot.alias("d"), STATUS).collect())
    want_rows = sorted([(d, *[per_depot[d, n] for n in names.values()]) for d in {d for d, _ in per_depot}], key=repr)
    assert sorted(map(tuple, outcome_counts(e, a, PARCELS, "depot").collect()), key=repr) == want_rows

    tallied = tally(rec, depot)
    assert sorted(map(tuple, counts_of(tallied.filter("per_group"), "group").collect()), key=repr) == want_rows
    assert counts_of(tallied.filter("NOT per_group")).first().asDict() == whole.first().asDict()


def test_a_million_null_keys_on_each_side_are_counted(spark):
    def rows(weight):
        return spark.range(1_000_000).select(F.lit(None).cast("string").alias("parcel"), F.lit("north").alias("depot"), weight.cast("string").alias("weight"))
    counts = outcome_counts(rows(F.col("id") % 1000), rows(F.col("id") % 500), PARCELS)
    card = scorecard_of(counts, "parcels").first()
    assert (card.matches, card.mismatches, card.total) == (500 * 1000 * 2000, 10**12 - 10**9, 10**12)
    assert "Join" not in counts._jdf.queryExecution().toString()


def test_only_compared_columns_group_the_counts(spark):
    empty = side(spark, random.Random(1), 0, "a")
    with pytest.raises(ValueError, match="not a compared column"):
        outcome_counts(empty, empty, PARCELS, "parcel")
