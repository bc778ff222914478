"""JDBC option building (no database is contacted); credentials are made up."""

from __future__ import annotations

import pytest

from parity.sources.jdbc import as_subquery, connection, reader_options


def test_postgres_and_sqlserver_urls():
    pg = connection({"db_key": "o", "db_type": " PostgreSQL ", "host": "db", "database": "hr",
                     "user": "u", "password": "pw-made-up"})
    assert pg.url == "jdbc:postgresql://db:5432/hr" and "pw-made-up" not in pg.url
    ms = connection({"db_key": "d", "db_type": "mssql", "host": "sql", "port": 1444, "database": "wf",
                     "user": "u", "password": "secret"})
    assert ms.url.startswith("jdbc:sqlserver://sql:1444;databaseName=wf;encrypt=true")
    assert "loginTimeout=30" in ms.url and "secret" not in ms.url


def test_missing_fields_and_unknown_type():
    with pytest.raises(ValueError, match="password"):
        connection({"db_key": "x", "db_type": "postgres", "host": "h", "database": "d", "user": "u"})
    with pytest.raises(ValueError, match="unsupported"):
        connection({"db_key": "x", "db_type": "oracle", "host": "h", "database": "d", "user": "u", "password": "p"})


def test_subquery_wrapping():
    assert as_subquery("SELECT a FROM t WHERE x = 1\nORDER BY 1;\n") == "(SELECT a FROM t WHERE x = 1) q"
    assert as_subquery("SELECT a FROM (SELECT a FROM t ORDER BY a) s") == "(SELECT a FROM (SELECT a FROM t ORDER BY a) s) q"


def test_partitioned_read_options():
    c = connection({"db_key": "o", "db_type": "postgres", "host": "h", "database": "d", "user": "u", "password": "p"})
    opts = reader_options(c, "select id from t", "id", 0, 100, 8)
    assert opts["numPartitions"] == "8" and opts["dbtable"] == "(select id from t) q"
    with pytest.raises(ValueError):
        reader_options(c, "select 1", "id")
