"""Every job that has reference SQL equals it on the bundled tables."""

from __future__ import annotations

import pytest

from parity.plans import jobs
from parity.sql import oracle_queries
from parity.streaming import jobs as stream_jobs
from tests.conftest import data_root
from tests.oracle import compare

SQL = oracle_queries()
FAST = sorted(n for n in SQL if not n.startswith(("stream_", "incremental")))


def job(name):
    return getattr(jobs, name, None) or getattr(stream_jobs, name)


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_equals_sql_sf001(spark, name):
    folder = f"{data_root()}/sf0.01"
    ok, msg = compare(job(name)(spark, folder), SQL[name], folder)
    assert ok, msg


@pytest.mark.parametrize("name", FAST)
def test_job_equals_sql_on_odd_rows(spark, name):
    folder = f"{data_root()}/odd"
    ok, msg = compare(job(name)(spark, folder), SQL[name], folder)
    assert ok, msg
