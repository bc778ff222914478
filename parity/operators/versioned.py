"""Keyed tables kept as append-only versions.

Upserts never rewrite or delete files: every write appends rows under a new
version folder, and readers keep, per key, only the rows of the newest
version that touched the key.  A write repeated after a failure appends the
same rows again under a newer version, which leaves the visible table
unchanged, so retries are safe on any filesystem.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

VERSION = "_version"


def new_version() -> str:
    """A version label that sorts by creation time."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def append_version(rows: DataFrame, table: str, version: str | None = None) -> str:
    """Append ``rows`` as one new version of ``table``; returns the version."""
    v = version or new_version()
    rows.write.mode("errorifexists").parquet(f"{table}/{VERSION}={v}")
    return v


def read_all(spark: SparkSession, table: str) -> DataFrame | None:
    """Every stored row with its version, or None when nothing is stored yet."""
    try:
        df = spark.read.option("basePath", table).parquet(table)
    except AnalysisException:
        return None
    return df.withColumn(VERSION, F.col(VERSION).cast("string"))


def _nullsafe(a: DataFrame, b: DataFrame, keys: list[str], bk: list[str]) -> Column:
    cond = None
    for k, k2 in zip(keys, bk):
        c = a[k].eqNullSafe(b[k2])
        cond = c if cond is None else cond & c
    return cond


def read_current(spark: SparkSession, table: str, keys: list[str], until: str | None = None) -> DataFrame | None:
    """Rows of the newest version per key (all rows of that version for the key),
    leaving out versions after ``until``."""
    df = read_all(spark, table)
    if df is None:
        return None
    if until is not None:
        df = df.filter(F.col(VERSION) <= until)
    bk = [f"_cur_{i}" for i in range(len(keys))]
    newest = df.groupBy(*[F.col(k).alias(b) for k, b in zip(keys, bk)]).agg(F.max(VERSION).alias("_newest"))
    cond = _nullsafe(df, newest, keys, bk) & (df[VERSION] == newest["_newest"])
    return df.join(newest, cond, "left_semi").drop(VERSION)


class BucketedTable:
    """A versioned table whose rows are filed by a hash of their key.

    Every version holds one folder per bucket, so reading the rows of a few keys opens only the
    folders of their buckets, and a reader opens only the versions it names.  ``row_keys`` say which rows
    replace which: of rows that share them, those of the newest version count.  A row marked
    ``_deleted`` replaces earlier ones with nothing."""

    def __init__(self, spark: SparkSession, path: str, keys: list[str], row_keys: list[str], buckets: int):
        self.spark, self.path, self.keys, self.row_keys, self.buckets = spark, path, keys, row_keys, buckets

    def bucket(self, keys: list[str] | None = None) -> Column:
        """The bucket of a row, from its key columns or ``keys`` in their place."""
        return F.pmod(F.xxhash64(*[F.col(f"`{k}`") for k in keys or self.keys]), F.lit(self.buckets)).cast("int")

    def touched(self, rows: DataFrame, keys: list[str] | None = None) -> list[int]:
        """The buckets that rows with these keys belong to: at most as many numbers as there are buckets."""
        return sorted(r[0] for r in rows.select(self.bucket(keys)).distinct().collect())

    def append(self, rows: DataFrame, version: str) -> None:
        """File ``rows`` (with a ``_deleted`` column) under a new version.

        Rebalancing gathers a bucket's rows into few files, and splits a bucket that a hot key fills."""
        (rows.withColumn("_bucket", self.bucket()).hint("rebalance", "_bucket")
         .write.mode("errorifexists").partitionBy("_bucket").option("compression", "zstd").parquet(f"{self.path}/{VERSION}={version}"))

    def current(self, versions: list[str], buckets: list[int] | None = None) -> DataFrame:
        """The rows that count as of ``versions``, of all or the given buckets."""
        df = self.spark.read.option("basePath", self.path).parquet(*[f"{self.path}/{VERSION}={v}" for v in versions])
        df = df.withColumn(VERSION, F.col(VERSION).cast("string"))
        if buckets is not None:
            df = df.filter(F.col("_bucket").isin(buckets))
        if len(versions) == 1:  # nothing older to replace
            return df.filter(~F.col("_deleted")).drop(VERSION, "_bucket", "_deleted")
        names = [f"_cur_{i}" for i in range(len(self.row_keys))]
        newest = df.groupBy(*[F.col(k).alias(b) for k, b in zip(self.row_keys, names)]).agg(F.max(VERSION).alias("_newest"))
        cond = _nullsafe(df, newest, self.row_keys, names) & (df[VERSION] == newest["_newest"])
        return df.join(newest, cond, "left_semi").filter(~F.col("_deleted")).drop(VERSION, "_bucket", "_deleted")


def latest_by_order(rows: DataFrame, keys: list[str], order: str) -> DataFrame:
    """One row per key: the one with the highest ``order`` (partial aggregation)."""
    others = [c for c in rows.columns if c not in keys]
    best = F.max_by(F.struct(*others), F.col(order))
    return rows.groupBy(*keys).agg(best.alias("_r")).select(*keys, *[F.col(f"_r.{c}").alias(c) for c in others])
