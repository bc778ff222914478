"""Job entry points of the streaming reconciles (session, table folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parity.session import run_dir
from parity.sources.tables import Tables
from parity.streaming import employees as st


def stream_reconcile_employees(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    """Stream origin users into the employees reconcile; return the current results."""
    t = Tables(spark, data_dir)
    base = run_dir(spark, "stream_reconcile_employees", run_id)
    st.start_employee_stream(t, f"{base}/results", f"{base}/checkpoint", f"{base}/static").awaitTermination()
    return st.current_results(t, f"{base}/results", f"{base}/static").select("person_id", "reconciliation_status")


def stream_reconcile_employees_updates(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    """Stream users and their later versions into the employees reconcile; return the results of the newest versions."""
    t = Tables(spark, data_dir)
    base = run_dir(spark, "stream_reconcile_employees_updates", run_id)
    st.start_user_update_stream(t, f"{base}/results", f"{base}/checkpoint", f"{base}/static").awaitTermination()
    return st.newest_results(t, f"{base}/results", f"{base}/static").select(
        "_origin_employee_id", "person_id", "dest_site_id_expected", "email_expected", "full_name_expected",
        "reconciliation_status")


def stream_user_changes_daily(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    """Count user changes per day of change time from the user stream."""
    t = Tables(spark, data_dir)
    base = run_dir(spark, "stream_user_changes_daily", run_id)
    st.user_changes_daily_stream(t, f"{base}/totals", f"{base}/checkpoint").awaitTermination()
    return st.daily_changes(spark, f"{base}/totals")
