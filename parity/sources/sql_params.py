"""Extraction SQL text with named parameters bound as values.

Scalar parameters bind with ``:name``; list parameters bind as arrays and are
tested with ``array_contains(:name, column)`` (an ``IN (:name)`` list cannot
take an array).  Nulls inside a list are dropped, so they match nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def bind(value):
    """A parameter value as Spark SQL accepts it (lists become arrays)."""
    if isinstance(value, (list, tuple, set)):
        vals = [v for v in value if v is not None]
        if not vals:
            return F.array()  # no element type yet: it takes that of the column it is tested against
        return F.array(*[F.lit(v) for v in vals])
    return value


def run_sql(spark: SparkSession, sql: str, params: dict | None = None,
            views: dict[str, DataFrame] | None = None) -> DataFrame:
    """Run ``sql`` with ``params`` bound by name over the given temporary views."""
    for name, df in (views or {}).items():
        df.createOrReplaceTempView(name)
    args = {k: bind(v) for k, v in (params or {}).items()}
    return spark.sql(sql, args=args)
