"""A report stored in key order, from which single keys are fetched without reading it all.

Rows are range-partitioned by key, so each file holds a narrow range of keys, and the range of every
file is recorded beside them.  A lookup reads that small table first and then only the files that
can hold an asked key.  Rows without a key are stored apart, as no lookup can ask for them; a key with
very many rows spreads over several files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_sorted(rows: DataFrame, key: str, folder: str, files: int | None = None) -> None:
    """Store ``rows`` below ``folder`` sorted by the text column ``key``, in about ``files`` files."""
    k = F.col(f"`{key}`")
    spread = F.xxhash64(*[F.col(f"`{c}`") for c in rows.columns])
    keyed = rows.filter(k.isNotNull())
    parts = keyed.repartitionByRange(files, k, spread) if files else keyed.repartitionByRange(k, spread)
    parts.sortWithinPartitions(k).write.mode("errorifexists").option("compression", "zstd").parquet(f"{folder}/rows")
    rows.filter(k.isNull()).write.mode("errorifexists").parquet(f"{folder}/rows_without_key")
    stored = rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/rows")
    (stored.groupBy(F.col("_metadata.file_path").alias("file")).agg(F.min(k).alias("first"), F.max(k).alias("last"))
     .coalesce(1).write.mode("errorifexists").parquet(f"{folder}/ranges"))


def files_with(spark: SparkSession, folder: str, keys: list[str]) -> list[str]:
    """The stored files whose key range includes one of ``keys``."""
    asked = F.lit(keys).cast("array<string>")
    ranges = spark.read.schema("file string, first string, last string").parquet(f"{folder}/ranges")
    inside = F.exists(asked, lambda k: (k >= F.col("first")) & (k <= F.col("last")))
    return sorted(r["file"] for r in ranges.filter(inside).select("file").collect())


def fetch(spark: SparkSession, folder: str, key: str, keys: list[str]) -> DataFrame:
    """Every stored row whose ``key`` is exactly one of ``keys``, as it was stored."""
    wanted = sorted({k for k in keys if k is not None})
    files = files_with(spark, folder, wanted) if wanted else []
    if not files:
        return spark.read.parquet(f"{folder}/rows_without_key").limit(0)
    return spark.read.parquet(*files).filter(F.col(f"`{key}`").isin(wanted))
