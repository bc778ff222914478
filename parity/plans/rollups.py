"""Check a warehouse's totals against the rows they were loaded from.

Totals that two systems computed in different steps differ by rounding noise, so they match
within a tolerance per source row.  Sums are exact decimals; nothing depends on their order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parity.operators.reconcile import EXTRA, MATCH, MISMATCH, MISSING, STATUS
from parity.sources.tables import Tables


def _money(c: str) -> Column:
    """A floating-point amount as a decimal with two places; null when it is not finite."""
    return F.col(c).try_cast("decimal(18,2)")


def customer_revenue(t: Tables) -> DataFrame:
    """Revenue of every order line with its ``o_custkey`` and ``month``, and the line's ``l_shipdate``.

    A line without a price or discount earns nothing; lines without an order are left out."""
    revenue = F.coalesce(_money("l_extendedprice") * (F.lit(1).cast("decimal(3,2)") - _money("l_discount")), F.lit(0))
    return (t.lineitem.join(t.orders, F.col("l_orderkey") == F.col("o_orderkey"))
            .select("o_custkey", F.trunc("o_orderdate", "month").alias("month"), "l_shipdate",
                    revenue.cast("decimal(38,4)").alias("revenue")))


def reconcile_totals(source: DataFrame, totals: DataFrame, keys: list[str], tolerance: str = "0.01") -> DataFrame:
    """Compare the sums of ``source`` (``keys`` and ``revenue``) with the ``total`` that ``totals`` holds per key.

    They match when they differ by at most ``tolerance`` times the number of source rows.  Null
    keys equal each other.  Both tables are aggregated together, so there is no join and a key with many rows is
    combined before the shuffle."""
    amount = "decimal(38,4)"
    rows = source.select(*keys, F.lit(1).alias("_n"), F.col("revenue").cast(amount).alias("_s"), F.lit(None).cast(amount).alias("_t"))
    held = totals.select(*keys, F.lit(0).alias("_n"), F.lit(None).cast(amount).alias("_s"), F.col("total").cast(amount).alias("_t"))
    per = rows.unionByName(held).groupBy(*keys).agg(*[F.sum(c).alias(c) for c in ("_n", "_s", "_t")])
    near = F.abs(F.col("_s") - F.col("_t")) <= F.lit(tolerance).cast("decimal(10,4)") * F.col("_n")
    status = F.when(F.col("_t").isNull(), MISSING).when(F.col("_n") == 0, EXTRA).when(near, MATCH).otherwise(MISMATCH)
    return per.select(*keys, F.col("_n").cast("bigint").alias("source_lines"), F.col("_s").cast("double").alias("source_total"),
                      F.col("_t").cast("double").alias("warehouse_total"), status.alias(STATUS))
