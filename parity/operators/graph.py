"""Iterative graph jobs as DataFrame loops: transitive closure and
connected components.

Each round is a join plus an aggregation; the driver only decides whether
another round is needed.  Every round writes its (narrow) result into the
shared folder, so lineage stays short and a lost executor re-reads a table
instead of replaying earlier rounds.  Rounds grow with the logarithm of the
longest path, and a loop ends only when nothing changes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from parity.session import run_dir


def _round(df: DataFrame, path: str, total: Column) -> tuple[DataFrame, tuple]:
    """Write one round's rows; returns them read back, and their number and ``total`` to tell a change."""
    seen = Observation()
    df.observe(seen, F.count(F.lit(1)).alias("rows"), F.sum(total).alias("total")).write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path), (seen.get["rows"], seen.get["total"])


def transitive_closure(edges: DataFrame, parent: str, child: str) -> DataFrame:
    """Every (ancestor, descendant) pair joined by a path, with its shortest length.

    Path doubling: after round ``k`` all pairs up to ``2**k`` steps apart are
    known, because a path of that length is two known halves joined at its
    middle.  A node that reaches itself gets a row with its shortest cycle
    length; cycles need no special care, since only shorter lengths count as
    a change.
    """
    spark = edges.sparkSession
    base = run_dir(spark, "closure")
    reach, seen = _round(edges.select(F.col(parent).alias("a"), F.col(child).alias("d"))
                         .filter(F.col("a").isNotNull() & F.col("d").isNotNull()).distinct()
                         .withColumn("depth", F.lit(1)), f"{base}/0", F.col("depth"))
    k = 0
    while seen[0]:
        k += 1
        left = reach.select("a", F.col("d").alias("_via"), F.col("depth").alias("_first"))
        right = reach.select(F.col("a").alias("_via"), "d", F.col("depth").alias("_second"))
        longer = left.join(right, "_via").select("a", "d", (F.col("_first") + F.col("_second")).alias("depth"))
        reach, now = _round(reach.unionByName(longer).groupBy("a", "d").agg(F.min("depth").alias("depth")),
                            f"{base}/{k}", F.col("depth"))
        if now == seen:
            break
        seen = now
    return reach.select(F.col("a").alias("ancestor"), F.col("d").alias("descendant"),
                        F.col("depth").cast("int").alias("depth"))


def link_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """Label every linked node with the smallest node of its component.

    ``links`` holds undirected links between the values of columns ``a`` and
    ``b``.  Rounds alternate two star contractions: each node hands its
    larger neighbours, then its smaller ones, to the smallest neighbour it
    has.  Links therefore collapse into one star per component in a number
    of rounds that grows with the logarithm of its diameter, and the number of
    rows never exceeds the number of links.  Returns ``node, component``;
    nodes without a link to another node have no row.
    """
    spark = links.sparkSession
    base = run_dir(spark, "components")
    total = F.xxhash64("hi", "lo").cast("decimal(38,0)")
    e, seen = _round(links.select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo"))
                     .filter(F.col("hi") != F.col("lo")).distinct(), f"{base}/0", total)
    k = 0
    while seen[0]:
        k += 1
        both = e.union(e.select("lo", "hi")).toDF("u", "v")
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        larger = (both.filter("v > u").join(least, "u")
                  .select(F.col("v").alias("hi"), F.col("m").alias("lo")).distinct())
        smallest = larger.groupBy("hi").agg(F.min("lo").alias("m"))
        smaller = (larger.join(smallest, "hi").filter("lo != m")
                   .select(F.col("lo").alias("hi"), F.col("m").alias("lo")))
        e, now = _round(smallest.select("hi", F.col("m").alias("lo")).union(smaller).distinct(), f"{base}/{k}", total)
        if now == seen:
            break
        seen = now
    roots = e.select(F.col("lo").alias("node")).distinct()
    return (e.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
            .union(roots.select("node", F.col("node").alias("component"))))


def connected_components(membership: DataFrame, node: str, group: str) -> DataFrame:
    """Label every node with the smallest node id of its component.

    Nodes are linked when they share a group (``membership`` holds one row
    per node-group pair).  Each member is linked to the smallest member of
    its group only, so a group holding a third of all nodes gives one link per
    node and no pairs within a group are ever generated.
    """
    m = (membership.select(F.col(node).alias("n"), F.col(group).alias("g"))
         .filter(F.col("n").isNotNull() & F.col("g").isNotNull()).distinct())
    first = m.groupBy("g").agg(F.min("n").alias("first"))
    labels = link_components(m.join(first, "g"), "n", "first")
    return (m.select("n").distinct().join(labels, F.col("n") == F.col("node"), "left")
            .select(F.col("n").alias(node), F.coalesce("component", "n").alias("component")))
