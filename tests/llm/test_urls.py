"""The URL filter against a plain set, and what it shuffles.  All addresses are made up for the tests."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from parity.llm import urls


@pytest.mark.parametrize("broadcast_blocks", [1_000_000, 0])
def test_verdicts_equal_a_plain_set(spark, monkeypatch, broadcast_blocks):
    monkeypatch.setattr(urls, "BROADCAST_BLOCKS", broadcast_blocks)
    monkeypatch.setattr(urls, "BITS_PER_URL", 2)  # a crowded filter passes many addresses that are not listed
    rng = random.Random(4)
    address = lambda: f"http://{rng.choice(['shop', 'news', 'b'])}.net/{rng.randrange(900)}"
    listed = {address() for _ in range(600)}
    pages = [(i, address()) for i in range(3000)] + [(i, "http://news.net/hot") for i in range(3000, 4000)] + [(4000, None), (4001, "http://a.com/de/x")]
    df = spark.createDataFrame(pages, "page_id long, url string")
    got = {r.page_id: r.verdict for r in urls.judge_urls(df, spark.createDataFrame([(u,) for u in listed], "url string")).collect()}
    assert got == {i: "block" if u in listed or i == 4001 else "allow" for i, u in pages}


def test_only_possible_hits_are_shuffled(spark):
    pages = spark.range(20_000).select(F.col("id").alias("page_id"), F.concat(F.lit("http://shop.net/"), "id").alias("url"))
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = urls.judge_urls(pages, spark.createDataFrame([("http://shop.net/7",)], "url string"))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)
    lines = plan.split("\n")
    filtered = [i for i, line in enumerate(lines) if "BroadcastHashJoin [block" in line]
    shuffled = [i for i, line in enumerate(lines) if "Exchange hashpartitioning(canonical" in line and "shop" not in line]
    # One branch shuffles what the filter passed; the other shuffles no page at all.
    assert len(filtered) == 2 and "SortMergeJoin" not in plan
    assert min(shuffled) < filtered[0] and "Filter" in "".join(lines[min(shuffled):filtered[0]])
    assert not any("Exchange hash" in line for line in lines[filtered[1] - 2:filtered[1]])
