"""Small helpers of the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parity.session import run_dir

BROADCAST_ROWS = 500_000


def written(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` into the shared folder and read it back.

    The result no longer depends on its lineage: a lost executor re-reads
    files that every machine sees, and several readers share one computation.
    """
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def document_key() -> list[Column]:
    """Join columns ``id, hash`` that are never null, of ``doc_id`` and ``text``: only rows with the
    same id, or none, and the same text share them.

    Plain columns let a join and the grouping after it use one shuffle; with a struct Spark shuffles twice."""
    return [F.coalesce(F.col("doc_id").cast("long"), F.lit(-2**63)).alias("id"), F.xxhash64("text").alias("hash")]


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Hint a broadcast for a written table of a few narrow columns, once its rows are
    counted and at most ``BROADCAST_ROWS``; a larger one is joined by a shuffle."""
    return df.hint("broadcast") if df.count() <= BROADCAST_ROWS else df


def map_rows(df: DataFrame, make: Callable[[], Callable[[Iterable], list[list]]], schema: str) -> DataFrame:
    """Run a column-wise Python function over Arrow batches.

    ``make`` is called once per task and returns the function that takes the
    batch's columns as Python lists and returns the result's columns.  Batches
    are cut to about four million characters' worth of rows, so the memory of a
    task does not follow the length of the texts.
    """
    from pyspark.sql.types import _parse_datatype_string
    from pyspark.sql.pandas.types import to_arrow_schema
    target = to_arrow_schema(_parse_datatype_string(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = make()
        for batch in batches:
            step = max(1, batch.num_rows * 4_000_000 // max(1, batch.nbytes))
            for at in range(0, batch.num_rows, step):
                part = batch.slice(at, step)
                columns = function(*[c.to_pylist() for c in part.columns])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, f.type) for c, f in zip(columns, target)], schema=target)

    return df.mapInArrow(run, schema)
