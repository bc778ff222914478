"""Texts cross the network once where documents are dropped or packed, whatever else their table holds."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from parity.llm import decontaminate, lines, packing, simhash


@pytest.mark.parametrize("job", [simhash.drop_near_duplicates, packing.packed_texts])
def test_one_exchange_carries_the_texts(spark, documents, job):
    before = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = job(documents(*[f"text {i} of many" for i in range(50)]))._jdf.queryExecution().explainString(
            spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    exchanges = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plan)
    assert exchanges and sum(bool(re.search(r"\b(text|row)#", e)) for e in exchanges) == 1


def test_columns_may_have_any_name(spark, documents):
    quote = "a passage that stands in the benchmark and must therefore not be learned by heart"
    docs = documents("one two three four", "one two three four", "five six seven eight nine", f"before {quote} after")
    for name in ("id", "hash", "row", "_row", "_id", "_hash", "_key", "_left", "kept", "best"):
        docs = docs.withColumn(name, F.lit(7))
    benchmark = spark.createDataFrame([(1, quote)], "item_id long, text string")
    for job, left in ((simhash.drop_near_duplicates, [0, 2, 3]), (lines.drop_repeated_lines, [0, 2, 3]),
                      (lambda d: decontaminate.drop_contaminated(d, benchmark), [0, 1, 2])):
        kept = job(docs)
        assert kept.columns == docs.columns and sorted((r.doc_id, r.id, r.kept) for r in kept.collect()) == [(i, 7, 7) for i in left]
    assert packing.packed_texts(docs).count() == 4


def test_a_text_without_an_id_still_links_others(spark, monkeypatch):
    """Three fingerprints made up for the test, each two bits from the next; the middle one has no id."""
    prints = spark.createDataFrame([(5, 0b0000), (None, 0b0011), (9, 0b1111), (4, 0xFF00)], "doc_id long, bits long")
    monkeypatch.setattr(simhash, "fingerprints", lambda documents, words: prints)
    got = {(r.doc_id, r.component_id) for r in simhash.near_duplicate_components(prints).collect()}
    assert got == {(5, 5), (None, 5), (9, 5), (4, 4)}
