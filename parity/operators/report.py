"""Reports over a reconciled table: summary, scorecard, combined rows, HTML.

All of them are aggregations or projections of the reconciled DataFrame; a
summary shuffles only the status column, never the detail rows.  Summary and scorecard
can also be taken from counts (``matches, mismatches, missing, extra``) alone, such as those of
:func:`parity.operators.counting.outcome_counts`, which need no reconciled rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parity.functions.text import html_escape
from parity.operators.mapping import Mapping
from parity.operators.reconcile import (EXTRA, HASH_A, HASH_E, MATCH, MISMATCH, MISSING, STATUS,
                                        STATUS_ORDER, status_rank)

# Row colours of the HTML report, in status order; anything else is white.
STATUS_COLOURS = {MATCH: "#C6F6D5", MISMATCH: "#FED7D7", MISSING: "#FEEBC8", EXTRA: "#BEE3F8"}
OTHER_COLOUR = "#FFFFFF"

# Column that counts each status, in status order.
COUNTS = ("matches", "mismatches", "missing", "extra")

SCORECARD_COLUMNS = ["dataset", "outcome", "match_pct", "matches", "mismatches", "missing",
                     "extra", "total", "verdict"]


def status_summary(rec: DataFrame) -> DataFrame:
    """Rows per status, statuses in display order; absent statuses omitted."""
    return (rec.groupBy(STATUS).agg(F.count(F.lit(1)).alias("count"))
            .orderBy(status_rank(F.col(STATUS))))


def summary_of(counts: DataFrame) -> DataFrame:
    """The status summary from one row of counts."""
    pairs = F.array(*[F.struct(F.lit(s).alias(STATUS), F.col(c).alias("count")) for s, c in zip(STATUS_ORDER, COUNTS)])
    return (counts.select(F.inline(pairs)).filter(F.col("count") > 0).orderBy(status_rank(F.col(STATUS))))


def _count(status: str) -> Column:
    return F.count_if(F.col(STATUS) == status)


def status_counts(rec: DataFrame, *group: str | Column) -> DataFrame:
    """Rows per status as four columns (matches, mismatches, missing, extra)."""
    aggs = [_count(MATCH).alias("matches"), _count(MISMATCH).alias("mismatches"),
            _count(MISSING).alias("missing"), _count(EXTRA).alias("extra")]
    return rec.groupBy(*group).agg(*aggs) if group else rec.agg(*aggs)


def half_even_pct(part: Column, total: Column) -> Column:
    """100 * part / total rounded half-to-even to one decimal, exactly; 0 when empty.

    Integer arithmetic on tenths avoids binary floating point (3 of 2,000 is
    0.15, which rounds to 0.2).  Returned as decimal(38,1).
    """
    num = part * F.lit(1000)
    base = F.floor(num / total).cast("bigint")
    rem = num - base * total
    up = (rem * 2 > total) | ((rem * 2 == total) & (F.pmod(base, F.lit(2)) == 1))
    tenths = base + F.when(up, F.lit(1)).otherwise(F.lit(0))
    pct = (tenths.cast("decimal(38,0)") / F.lit(10)).cast("decimal(38,1)")
    return F.when(total > 0, pct).otherwise(F.lit(0).cast("decimal(38,1)"))


def tally(rec: DataFrame, by: Column | None = None) -> DataFrame:
    """Rows per status, and with ``by`` also per value of it, from one pass over ``rec``.

    Columns: ``per_group`` (false for the whole table's rows), ``group``, the status and ``count``."""
    rows = rec.select(STATUS, (by if by is not None else F.lit(None)).cast("string").alias("group"))
    sets = [[STATUS]] + ([[STATUS, "group"]] if by is not None else [])
    return (rows.groupingSets(sets, STATUS, "group").agg(F.count(F.lit(1)).alias("count"), F.grouping("group").alias("_all"))
            .select((F.col("_all") == 0).alias("per_group"), "group", STATUS, "count"))


def counts_of(tallied: DataFrame, *group: str) -> DataFrame:
    """The four counts as columns from rows of :func:`tally`."""
    sums = [F.coalesce(F.sum(F.when(F.col(STATUS) == s, F.col("count"))), F.lit(0)).cast("bigint").alias(c)
            for s, c in zip(STATUS_ORDER, COUNTS)]
    return tallied.groupBy(*group).agg(*sums) if group else tallied.agg(*sums)


def scorecard(rec: DataFrame, dataset: str) -> DataFrame:
    """The scorecard of reconciled rows; see :func:`scorecard_of`."""
    return scorecard_of(status_counts(rec), dataset)


def scorecard_of(c: DataFrame, dataset: str) -> DataFrame:
    """One row from one row of counts: match percentage, outcome and verdict text.

    ``Passed`` when nothing mismatches or is missing: extra destination rows
    never fail a dataset.
    """
    total = F.col("matches") + F.col("mismatches") + F.col("missing") + F.col("extra")
    c = c.withColumn("total", total)
    pct = half_even_pct(F.col("matches"), F.col("total"))
    parts = [F.concat(F.lit("Match: "), F.col("matches").cast("string"), F.lit(" ("),
                      pct.cast("string"), F.lit("%)"))]
    for col, label in (("mismatches", "Mismatch"), ("missing", "Missing"), ("extra", "Extra")):
        parts.append(F.when(F.col(col) != 0, F.concat(F.lit(f"{label}: "), F.col(col).cast("string"))))
    outcome = F.when((F.col("mismatches") == 0) & (F.col("missing") == 0), F.lit("Passed")).otherwise(F.lit("Failed"))
    return c.select(
        F.lit(dataset).alias("dataset"), outcome.alias("outcome"), pct.cast("double").alias("match_pct"),
        "matches", "mismatches", "missing", "extra", F.col("total").cast("bigint").alias("total"),
        F.concat_ws(", ", *parts).alias("verdict"))


def detail(rec: DataFrame, mapping: Mapping, audit_cols: list[str]) -> DataFrame:
    """The reconciled rows without fingerprints: keys, audit, both sides, status."""
    return rec.select(*[F.col(f"`{c}`") for c in mapping.keys + audit_cols],
                      *[F.col(f"`{v}_expected`") for v in mapping.values],
                      *[F.col(f"`{v}_actual`") for v in mapping.values], STATUS)


def combined(rec: DataFrame, mapping: Mapping, audit_cols: list[str]) -> DataFrame:
    """Combined report: audit values, keys, destination values under their plain
    names, both fingerprints and the status (expected values are dropped)."""
    return rec.select(*[F.col(f"`{c}`") for c in audit_cols + mapping.keys],
                      *[F.col(f"`{v}_actual`").alias(v) for v in mapping.values],
                      HASH_E, HASH_A, STATUS)


def colour(status: Column) -> Column:
    """Background colour of a status."""
    out = F.lit(OTHER_COLOUR)
    for s in reversed(STATUS_ORDER):
        out = F.when(status == s, F.lit(STATUS_COLOURS[s])).otherwise(out)
    return out


def html_rows(report: DataFrame) -> DataFrame:
    """One ``<tr>`` per row, every cell escaped and coloured by status."""
    col = colour(F.col(STATUS))
    cells = [F.concat(F.lit('<td style="background-color:'), col, F.lit('">'),
                      html_escape(F.coalesce(F.col(f"`{c}`").cast("string"), F.lit(""))), F.lit("</td>"))
             for c in report.columns]
    html = F.concat(F.lit("<tr>"), *cells, F.lit("</tr>"))
    return report.select(F.col(STATUS), col.alias("colour"), html.alias("html"))


def mismatch_columns(rec: DataFrame, mapping: Mapping) -> DataFrame:
    """For each MISMATCH row: keys and the non-key targets whose values differ."""
    names = [F.when(~F.col(f"`{v}_expected`").eqNullSafe(F.col(f"`{v}_actual`")), F.lit(v))
             for v in mapping.values]
    differing = F.array_compact(F.array(*names)) if names else F.array().cast("array<string>")
    return (rec.filter(F.col(STATUS) == MISMATCH)
            .select(*[F.col(f"`{k}`") for k in mapping.keys], differing.alias("differing")))


def mismatch_rate_by_column(differing: DataFrame, mapping: Mapping) -> DataFrame:
    """Per non-key target: MISMATCH rows naming it and their share of all MISMATCH rows."""
    spark = differing.sparkSession
    targets = spark.createDataFrame([(i, v) for i, v in enumerate(mapping.values)],
                                    "pos int, column_name string")
    per = (differing.select(F.explode("differing").alias("column_name"))
           .groupBy("column_name").agg(F.count(F.lit(1)).alias("mismatched_rows")))
    total = differing.select(F.count(F.lit(1))).scalar()
    rows = F.coalesce(F.col("mismatched_rows"), F.lit(0)).cast("bigint")
    share = F.when(total > 0, rows / total).otherwise(F.lit(0.0))
    return (targets.join(per, "column_name", "left")
            .select("column_name", rows.alias("mismatched_rows"), share.cast("double").alias("share"),
                    "pos").orderBy("pos").drop("pos"))
