"""File sinks and sources that keep audit evidence byte for byte.

Spark's CSV writer trims values and escapes quotes with a backslash by
default; both would alter evidence, so parity writes with doubled quotes and
no trimming, and reads back with a declared all-text schema (no inference:
``007`` stays ``007`` and ``NA`` stays ``NA``).  Null is an empty field and
empty text a quoted empty field, so the two survive a round trip.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parity.functions.text import py_clean_name, py_fold_name

# Values may hold line breaks, so one task reads a whole file.  However much a task writes, its files stay small.
ROWS_PER_FILE = 200_000
CSV_WRITE = {"maxRecordsPerFile": str(ROWS_PER_FILE), "header": "true", "quote": '"', "escape": '"', "nullValue": "",
             "emptyValue": '""', "ignoreLeadingWhiteSpace": "false",
             "ignoreTrailingWhiteSpace": "false", "quoteAll": "false", "encoding": "UTF-8"}
# On read, an unquoted empty field is null and a quoted empty field is empty
# text; the null marker below never occurs in data, so the two stay apart.
NULL_MARK = "\u0001null\u0001"
CSV_READ = {"header": "true", "quote": '"', "escape": '"',
            "nullValue": NULL_MARK, "emptyValue": "",
            "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
            "mode": "FAILFAST", "encoding": "UTF-8"}

# Files whose headers are read at the same time.
HEADERS_AT_ONCE = 16


def write_csv(df: DataFrame, path: str, compression: str = "none") -> None:
    """Write ``df`` as a CSV folder with a header; the folder must not exist.

    Large reports are best packed with ``gzip``; :func:`read_csv` reads them as they are."""
    df.write.mode("errorifexists").options(**CSV_WRITE).option("compression", compression).csv(path)


def read_csv(spark: SparkSession, path: str, columns: list[str] | None = None, line_breaks: bool = True) -> DataFrame:
    """Read a CSV file, or a folder of CSV files, with every column as text.

    Columns go by name: each file's own header says where they stand in it, so files of
    different column order may share a folder.  Names match trimmed and in any case.  ``columns`` names those
    wanted; otherwise the result has those of the first file.  A missing path is an error, and so
    is a file that lacks a wanted column or one that another file has.

    Values may hold line breaks, so a file is read by one task.  For large files without
    such values, ``line_breaks=False`` lets Spark split each over many tasks.
    """
    reader = spark.read.options(**CSV_READ).option("multiLine", line_breaks).option("inferSchema", "false")
    files = sorted(spark.read.text(path).inputFiles())
    layouts: dict[tuple[str, ...], list[str]] = {}
    # Only the first record of a file is read for its header; empty files have none.
    with ThreadPoolExecutor(HEADERS_AT_ONCE) as pool:
        for file, header in zip(files, pool.map(lambda f: tuple(reader.csv(f).columns), files)):
            if header:
                layouts.setdefault(header, []).append(file)
    if not layouts:
        raise ValueError(f"no file below '{path}' has a header")
    places = {header: _places(header, of[0]) for header, of in layouts.items()}
    wanted = columns if columns is not None else [py_clean_name(c) for c in next(iter(layouts))]
    known = {name for place in places.values() for name in place} | {py_fold_name(c) for c in wanted}
    for header, of in layouts.items():
        missing = known - places[header].keys()
        if missing:
            raise ValueError(f"'{of[0]}' lacks the columns {sorted(missing)} that belong to '{path}'")
    parts = []
    for header, of in layouts.items():
        names = [f"_{i}" for i in range(len(header))]
        schema = T.StructType([T.StructField(n, T.StringType(), True) for n in names])
        parts.append(reader.schema(schema).csv(of).select(
            *[F.col(names[places[header][py_fold_name(c)]]).alias(c) for c in wanted]))
    return reduce(DataFrame.unionAll, parts)


def _places(header: tuple[str, ...], file: str) -> dict[str, int]:
    """Position of every column of a header by its folded name."""
    places = {py_fold_name(c): i for i, c in enumerate(header)}
    if len(places) < len(header):
        raise ValueError(f"columns of '{file}' have the same name but for case and spaces: {list(header)}")
    return places


def write_text(df: DataFrame, column: str, path: str) -> None:
    """Write one text column as line-per-row files, packed with gzip: markup repeats in every row."""
    df.select(F.col(column).alias("value")).write.mode("errorifexists").option("compression", "gzip").text(path)


SNAPSHOT_FORMATS = ("csv", "parquet")


def snapshot_path(folder: str, name: str, started: datetime | None = None,
                  include_timestamp: bool = True) -> str:
    """``<folder>/<name>_YYYYMMDD_HHMMSS`` (run start time) or ``<folder>/<name>``."""
    if not include_timestamp:
        return f"{folder.rstrip('/')}/{name}"
    ts = (started or datetime.now()).strftime("%Y%m%d_%H%M%S")
    return f"{folder.rstrip('/')}/{name}_{ts}"


def write_snapshot(df: DataFrame, folder: str, name: str, fmt: str = "csv",
                   include_timestamp: bool = True, started: datetime | None = None) -> DataFrame:
    """Write ``df`` as a snapshot and return one row: ``path`` and ``rows`` written."""
    fmt = fmt.lower()
    if fmt not in SNAPSHOT_FORMATS:
        raise ValueError(f"unknown snapshot format '{fmt}'; use one of {SNAPSHOT_FORMATS}")
    path = snapshot_path(folder, name, started, include_timestamp)
    if fmt == "csv":
        write_csv(df, path)
        back = read_csv(df.sparkSession, path, df.columns)
    else:
        df.write.mode("errorifexists").parquet(path)
        back = df.sparkSession.read.parquet(path)
    return back.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(path).alias("path"), "rows")


def read_snapshot(spark: SparkSession, path: str, fmt: str = "csv", columns: list[str] | None = None) -> DataFrame:
    """Read a snapshot written by :func:`write_snapshot`."""
    if fmt == "csv":
        return read_csv(spark, path, columns)
    return spark.read.parquet(path)
