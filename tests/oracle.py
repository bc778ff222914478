"""Compare a job's DataFrame with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from pathlib import Path

import duckdb

TABLES = ("lineitem", "orders", "org_unit", "app_user", "unit_entry", "integration_mapping", "person", "person_site_map",
          "org_group", "org_group_map", "building", "group_setting", "id_lookup", "column_map")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        if Path(f"{folder}/{t}.parquet").exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    con.execute("SET TimeZone = 'UTC'")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, bool):
        return v
    return v


def rows_of(records) -> list[tuple]:
    out = [tuple(norm(x) for x in r) for r in records]
    return sorted(out, key=repr)


def compare(spark_df, sql: str, folder: str) -> tuple[bool, str]:
    """True when both sides hold the same multiset of rows (column order as the job's)."""
    con = duck(folder)
    rel = con.sql(sql)
    d_cols = rel.columns
    d_rows = rows_of(rel.fetchall())
    s_cols = spark_df.columns
    if [c.lower() for c in d_cols] != [c.lower() for c in s_cols]:
        return False, f"columns differ: spark={s_cols} sql={d_cols}"
    s_rows = rows_of([tuple(r) for r in spark_df.collect()])
    if s_rows == d_rows:
        return True, f"{len(s_rows)} rows equal"
    only_s = [r for r in s_rows if r not in set(d_rows)][:3]
    only_d = [r for r in d_rows if r not in set(s_rows)][:3]
    return False, f"spark={len(s_rows)} sql={len(d_rows)} only_spark={only_s} only_sql={only_d}"
