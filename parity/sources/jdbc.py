"""Extraction queries pushed to the source databases over JDBC.

A connection registry row names a database by key::

    db_key, db_type, host, port, database, user, password, driver

``postgres``/``postgresql`` map to PostgreSQL, ``azuresql``/``azure_sql``/
``sqlserver``/``mssql`` to SQL Server (encrypted, certificate verified,
30 s login timeout).  The query runs on the database server; Spark reads its
result in parallel when a numeric partition column and bounds are given.
Passwords travel as connection properties, never inside the URL.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

POSTGRES = ("postgres", "postgresql")
SQLSERVER = ("azuresql", "azure_sql", "sqlserver", "mssql")
REQUIRED = ("host", "database", "user", "password")


@dataclass(frozen=True)
class Connection:
    url: str
    driver: str
    user: str
    password: str


def connection(row: dict) -> Connection:
    """Build the JDBC URL and driver of a registry row; missing fields are an error."""
    kind = str(row.get("db_type") or "").strip().lower()
    missing = [f for f in REQUIRED if not str(row.get(f) or "").strip()]
    if missing:
        raise ValueError(f"connection '{row.get('db_key')}' lacks {', '.join(missing)}")
    host, db = str(row["host"]).strip(), str(row["database"]).strip()
    if kind in POSTGRES:
        port = int(row.get("port") or 5432)
        return Connection(f"jdbc:postgresql://{host}:{port}/{db}",
                          row.get("driver") or "org.postgresql.Driver", row["user"], row["password"])
    if kind in SQLSERVER:
        port = int(row.get("port") or 1433)
        url = (f"jdbc:sqlserver://{host}:{port};databaseName={db};encrypt=true;"
               f"trustServerCertificate=false;loginTimeout=30")
        return Connection(url, row.get("driver") or "com.microsoft.sqlserver.jdbc.SQLServerDriver",
                          row["user"], row["password"])
    raise ValueError(f"unsupported database type '{row.get('db_type')}' for '{row.get('db_key')}'")


# An outer ORDER BY, unless a LIMIT, OFFSET or FETCH after it gives it a meaning.
_TRAILING_ORDER = re.compile(r"\s+order\s+by\s+(?:(?!\b(?:limit|offset|fetch)\b)[^()])*$", re.IGNORECASE)


def as_subquery(sql: str) -> str:
    """Wrap a query for ``dbtable``: no final ``;`` and no outer ORDER BY
    (SQL Server rejects both inside a derived table), but one that picks rows stays."""
    body = sql.strip()
    body = re.sub(r"(--[^\n]*\s*)+$", "", body).strip().rstrip(";").strip()
    body = _TRAILING_ORDER.sub("", body)
    return f"({body}) q"


def reader_options(conn: Connection, sql: str, partition_column: str | None = None,
                   lower: int | None = None, upper: int | None = None,
                   partitions: int | None = None, fetch_size: int = 10_000) -> dict[str, str]:
    """Options of ``spark.read.format("jdbc")`` for one query."""
    opts = {"url": conn.url, "driver": conn.driver, "user": conn.user, "password": conn.password,
            "dbtable": as_subquery(sql), "fetchsize": str(fetch_size)}
    if partition_column:
        if lower is None or upper is None or not partitions:
            raise ValueError("a partitioned read needs lower, upper and partitions")
        opts.update(partitionColumn=partition_column, lowerBound=str(lower), upperBound=str(upper),
                    numPartitions=str(partitions))
    return opts


def read_query(spark: SparkSession, conn: Connection, sql: str, **kw) -> DataFrame:
    """Run ``sql`` on the database and read its result."""
    return spark.read.format("jdbc").options(**reader_options(conn, sql, **kw)).load()


def registry_row(registry: DataFrame, db_key: str) -> dict:
    """The first registry row with ``db_key`` (the registry is configuration)."""
    from pyspark.sql import functions as F
    rows = registry.filter(F.trim(F.col("db_key")) == db_key).limit(1).collect()
    if not rows:
        raise KeyError(f"no connection with db_key '{db_key}'")
    return rows[0].asDict()


def read_by_key(spark: SparkSession, registry: DataFrame, db_key: str, query_path: str, **kw) -> DataFrame:
    """Run the UTF-8 SQL file ``query_path`` on the database named ``db_key``."""
    sql = "\n".join(r["value"] for r in spark.read.text(query_path, wholetext=True).collect())
    return read_query(spark, connection(registry_row(registry, db_key)), sql, **kw)
