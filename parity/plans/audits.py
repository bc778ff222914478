"""Whole reconcile jobs: extract both systems, map, translate ids, reconcile,
write reports, and run many datasets with isolated failures.

A job materialises the reconciled rows once (parquet in its run folder) and
derives every report from that table, so reports agree with each other and
live sources are read only once.
"""

from __future__ import annotations

import threading
import time
import uuid
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial
from typing import Callable

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from parity.functions.text import ws_trim
from parity.operators.lookup import store_resolved
from parity.operators.mapping import Mapping, MappingError, dataset_names, load_mapping, validate_mapping
from parity.operators.reconcile import reconcile, store_reconciled
from parity.operators.report import (SCORECARD_COLUMNS, combined, counts_of, detail, html_rows, scorecard_of,
                                     summary_of, tally)
from parity.operators.transform import apply_mapping, audit_name, audit_rules, check_schema, shared_resolutions
from parity.plans import extracts as x
from parity.sources.files import read_csv, write_csv, write_text
from parity.sources.tables import Tables


@dataclass(frozen=True)
class DatasetPair:
    """How to extract the origin and destination inputs of one dataset, any rows
    set aside from the comparison (written next to the reports), and the mapped
    column that says which site or company a row belongs to."""

    name: str
    origin: Callable[[Tables], DataFrame]
    destination: Callable[[Tables], DataFrame]
    set_aside: Callable[[Tables], DataFrame] | None = None
    place: str = "dest_site_id"


PAIRS = {
    "employees": DatasetPair("employees", x.employees_origin, x.employees_destination),
    "sites": DatasetPair("sites", x.sites_origin, x.sites_destination),
    "departments": DatasetPair("departments", x.departments_origin, x.departments_destination, place="dest_org_id"),
    "feature_flags": DatasetPair("feature_flags", x.enabled_sites_origin, x.feature_flags_destination),
    "flsa_codes": DatasetPair("flsa_codes", x.flsa_codes_origin, x.flsa_codes_destination,
                              x.flsa_code_quarantine),
    "time_off_reasons": DatasetPair("time_off_reasons", x.time_off_reasons_origin,
                                    x.time_off_reasons_destination, place="dest_org_id"),
}


@dataclass
class Prepared:
    """The lazily planned pieces of one dataset's reconcile."""

    mapping: Mapping
    origin: DataFrame
    destination: DataFrame
    expected: DataFrame
    actual: DataFrame
    audit_cols: list[str]
    reconciled: DataFrame


def sides(t: Tables, dataset: str, origin: DataFrame | None = None,
          destination: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The extract inputs of ``dataset`` (or the given replacements)."""
    pair = PAIRS.get(dataset)
    if pair is None and (origin is None or destination is None):
        raise KeyError(f"no extraction queries are defined for dataset '{dataset}'")
    o = origin if origin is not None else pair.origin(t)
    d = destination if destination is not None else pair.destination(t)
    return o, d


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("errorifexists").option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)


def prepare(t: Tables, dataset: str, origin: DataFrame | None = None,
            destination: DataFrame | None = None, mapping: Mapping | None = None,
            pad_keys: bool = False, folder: str | None = None, resolved: dict | None = None,
            decimals: int | None = None, actual: DataFrame | None = None) -> Prepared:
    """Plan one dataset's reconcile; schemas are checked before any join.

    With ``folder`` both mapped sides are written there once (``expected``, ``actual``) and
    the reconcile reads them back: the extraction and id translation run a
    single time, the distinct-key probes scan only the key columns of a
    parquet table, and a lost executor restarts from the written sides.
    ``resolved`` may hold lookups resolved before (see :func:`stored_lookups`), and ``decimals`` the precision
    to compare fractional numbers at.  ``actual`` is the mapped destination side of an earlier call, for runs that
    compare several origins with it.
    """
    mapping = mapping or load_mapping(t.mapping, dataset)
    o, d = sides(t, dataset, origin, destination)
    check_schema(o, mapping, "origin", pad_keys)
    check_schema(d, mapping, "destination", pad_keys)
    def mapped(df: DataFrame, side: str, **kw) -> DataFrame:
        return apply_mapping(df, mapping, side, t.lookup, pad_keys=pad_keys, resolved=resolved, decimals=decimals,
                             folder=f"{folder}/probes/{side}" if folder else None, **kw)

    e = mapped(o, "origin", audit=True)
    a = actual if actual is not None else mapped(d, "destination")
    if folder is not None:
        e = _stored(e, f"{folder}/expected")
        a = a if actual is not None else _stored(a, f"{folder}/actual")
    audit_cols = [audit_name(r) for r in audit_rules(mapping)]
    rec = reconcile(e, a, mapping, audit_cols)
    return Prepared(mapping, o, d, e, a, audit_cols, rec)


def _place(p: Prepared, dataset: str) -> Column | None:
    """The site or company of a reconciled row, if the mapping has it."""
    name = PAIRS[dataset].place if dataset in PAIRS else None
    if name in p.mapping.keys:
        return F.col(f"`{name}`")
    return F.coalesce(f"`{name}_actual`", f"`{name}_expected`") if name in p.mapping.values else None


def stored_lookups(t: Tables, datasets: list[str], folder: str, buckets: int | None = None) -> dict[tuple, DataFrame]:
    """The lookups of all these datasets, resolved once and stored as bucketed tables below ``folder``.

    Pass them as ``resolved``: every dataset then joins the stored files without shuffling the lookup again."""
    n = buckets or int(t.spark.conf.get("spark.sql.shuffle.partitions"))
    wanted = shared_resolutions([load_mapping(t.mapping, d) for d in datasets], t.lookup)
    run = uuid.uuid4().hex
    return {sig: store_resolved(df, f"parity_lookup_{run}_{i}", f"{folder}/lookups/{run}/{i}", n)
            for i, (sig, df) in enumerate(sorted(wanted.items()))}


def write_reports(rec: DataFrame, p: Prepared, dataset: str, folder: str,
                  sort_by_key: bool = False) -> DataFrame:
    """Write combined CSV, HTML rows, summary CSV, counts per site or company and the scorecard
    of a materialised reconcile; returns the scorecard read back.

    One pass over the rows' status feeds all counts.  With ``sort_by_key`` the combined report and
    HTML rows are range-sorted by key (a sort at the sink only, never ahead of the join)."""
    spark = rec.sparkSession
    report = combined(rec, p.mapping, p.audit_cols)
    if sort_by_key:
        report = report.orderBy(*[F.col(f"`{k}`").asc_nulls_first() for k in p.mapping.keys])
    write_csv(report, f"{folder}/combined", "gzip")
    write_text(html_rows(report), "html", f"{folder}/html")
    counted = _stored(tally(rec, _place(p, dataset)), f"{folder}/counts")
    whole = counts_of(counted.filter(~F.col("per_group")))
    write_csv(summary_of(whole).coalesce(1), f"{folder}/summary")
    write_csv(counts_of(counted.filter("per_group"), "group"), f"{folder}/by_place")
    scorecard_of(whole, dataset).coalesce(1).write.mode("errorifexists").parquet(f"{folder}/scorecard")
    return spark.read.parquet(f"{folder}/scorecard")


def run_dataset(t: Tables, dataset: str, folder: str, **kw) -> tuple[DataFrame, DataFrame, Prepared]:
    """Run one dataset job into ``folder`` (which must not exist yet).

    Returns the reconciled table read back from its parquet copy, the scorecard, and the
    planned pieces.
    """
    p = prepare(t, dataset, folder=folder, **kw)
    pair = PAIRS.get(dataset)
    if pair is not None and pair.set_aside is not None and kw.get("origin") is None:
        pair.set_aside(t).write.mode("errorifexists").parquet(f"{folder}/set_aside")
    rec = store_reconciled(p.reconciled, p.mapping, p.audit_cols, f"{folder}/reconciled")
    p = replace(p, reconciled=rec)
    card = write_reports(rec, p, dataset, folder)
    return rec, card, p


def audit(t: Tables, dataset: str, folder: str, **kw) -> DataFrame:
    """Whole job for one dataset; returns the detail rows (no fingerprints)."""
    rec, _card, p = run_dataset(t, dataset, folder, **kw)
    return detail(rec, p.mapping, p.audit_cols)


# --- many datasets ---------------------------------------------------------

RUN_COLUMNS = SCORECARD_COLUMNS + ["error"]
_RUN_SCHEMA = ("dataset string, outcome string, match_pct double, matches bigint, mismatches bigint, "
               "missing bigint, extra bigint, total bigint, verdict string, error string, "
               "duration_seconds double, attempt string, finished_at timestamp")


def _attempt_id() -> str:
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def _read_runs(spark: SparkSession, folder: str) -> DataFrame | None:
    try:
        return (spark.read.schema(_RUN_SCHEMA).option("basePath", f"{folder}/_runs")
                .parquet(f"{folder}/_runs"))
    except AnalysisException:
        return None


def finished_datasets(spark: SparkSession, folder: str) -> set[str]:
    """Datasets of the run in ``folder`` whose scorecard is already written."""
    runs = _read_runs(spark, folder)
    if runs is None:
        return set()
    return {r["dataset"] for r in runs.filter(F.col("error").isNull()).select("dataset").distinct().collect()}


@contextmanager
def _time_limit(spark: SparkSession, tag: str, seconds: float | None):
    """Run the Spark jobs of this thread under ``tag`` and cancel them once ``seconds`` have passed.

    Jobs that start later are cancelled as well, so a dataset can't go on between two of its jobs."""
    context, over, reached = spark.sparkContext, threading.Event(), threading.Event()

    def watch():
        wait = seconds
        while not over.wait(wait):
            reached.set()
            context.cancelJobsWithTag(tag)
            wait = 0.5

    context.addJobTag(tag)
    if seconds is not None:
        threading.Thread(target=watch, daemon=True).start()
    try:
        yield
    except Exception as exc:
        if reached.is_set():
            raise TimeoutError(f"stopped after {seconds:g} seconds") from exc
        raise
    finally:
        over.set()
        context.removeJobTag(tag)


def _run_one(t: Tables, folder: str, name: str, invalid: str | None = None, time_limit: float | None = None,
             inputs: Callable[[str], dict] | None = None, **kw) -> None:
    """Run one dataset of a multi-dataset run and append its row to the run table.

    ``invalid`` is the validation error of the dataset's mapping: such a
    dataset is refused without reading any data.  ``inputs`` gives the dataset's own arguments, such as
    its two sides.  Each dataset has a scheduler pool of its own, so with fair scheduling small
    ones don't queue behind a large one."""
    spark = t.spark
    attempt, started = _attempt_id(), time.monotonic()
    spark.sparkContext.setLocalProperty("spark.scheduler.pool", name)
    try:
        if invalid is not None:
            raise MappingError(f"invalid mapping: {invalid}")
        with _time_limit(spark, attempt, time_limit):
            _rec, card, _p = run_dataset(t, name, f"{folder}/{name}/{attempt}", **{**kw, **(inputs(name) if inputs else {})})
        row = card.select(*SCORECARD_COLUMNS, F.lit(None).cast("string").alias("error"))
    except Exception as exc:  # each dataset is isolated; the error is reported
        row = spark.createDataFrame([(name, None, None, None, None, None, None, None, None,
                                      f"{type(exc).__name__}: {exc}")],
                                    ", ".join(_RUN_SCHEMA.split(", ")[:10]))
    (row.select("*", F.lit(time.monotonic() - started).alias("duration_seconds"), F.current_timestamp().alias("finished_at"))
     .coalesce(1).write.mode("errorifexists").parquet(f"{folder}/_runs/attempt={attempt}"))


def run_all(t: Tables, folder: str, datasets: list[str] | None = None, parallel: int = 4, **kw) -> DataFrame:
    """Run every dataset of the mapping table into ``folder``.

    Datasets share one resolved lookup and run concurrently (``parallel`` at a time, each its own Spark
    jobs), and one failing dataset never stops the others: its row carries
    the error and null counts.  With ``time_limit`` a dataset that takes longer, in seconds, is
    cancelled and reported the same way.  Each finished dataset adds its scorecard to
    the run table ``<folder>/_runs``; rerunning into the same folder skips
    datasets already finished, so a stopped run resumes where it stopped.
    """
    spark = t.spark
    names = datasets if datasets is not None else dataset_names(t.table("column_map"))
    done = finished_datasets(spark, folder)
    todo = [n for n in names if n not in done]
    checks = {r["dataset_name"]: r["error"] for r in validate_mapping(t.mapping)
              .filter(~F.col("valid")).select("dataset_name", "error").collect()}
    sharing = [n for n in todo if n in PAIRS and n not in checks]
    lookups = stored_lookups(t, sharing, folder) if len(sharing) > 1 and "resolved" not in kw else {}
    if lookups:
        kw["resolved"] = lookups
    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        # Tags and pools belong to a thread; the wrapper gives each its own in the JVM too.
        for f in [pool.submit(inheritable_thread_target(spark)(partial(_run_one, t, folder, name, checks.get(name), **kw))) for name in todo]:
            f.result()
    return latest_runs(spark, folder, names)


LIVE, LOCAL = ("YES", "TRUE", "1"), ("LOCAL", "CSV")


def enabled_datasets(catalogue: DataFrame, flags: tuple[str, ...] = LIVE) -> list[str]:
    """Datasets of a catalogue (``dataset, enabled``) whose flag is one of ``flags``, trimmed and in any case."""
    on = F.upper(ws_trim(F.col("enabled"))).isin(*flags)
    return [r["dataset"] for r in catalogue.filter(on).select("dataset").distinct().orderBy("dataset").collect()]


def run_local(t: Tables, catalogue: DataFrame, source: str, folder: str, **kw) -> DataFrame:
    """Audit the datasets that ``catalogue`` marks ``LOCAL`` or ``CSV`` from their CSV folders
    ``<source>/<dataset>/origin`` and ``.../destination``.

    Returns one scorecard row per dataset with its error, if any, and its ``duration_seconds``
    from loading to written reports."""
    def inputs(name: str) -> dict:
        return {side: read_csv(t.spark, f"{source}/{name}/{side}") for side in ("origin", "destination")}

    names = enabled_datasets(catalogue, LOCAL)
    run_all(t, folder, names, inputs=inputs, **kw)
    return latest_runs(t.spark, folder, names, ["duration_seconds"])


def latest_runs(spark: SparkSession, folder: str, names: list[str] | None = None, more: list[str] | None = None) -> DataFrame:
    """One row per dataset: its latest attempt in the run table, with ``more`` of that table's columns."""
    columns = RUN_COLUMNS + (more or [])
    runs = _read_runs(spark, folder)
    if runs is None:
        return spark.createDataFrame([], _RUN_SCHEMA).select(*columns)
    latest = runs.groupBy("dataset").agg(F.max_by(F.struct(*columns), F.col("attempt")).alias("r"))
    out = latest.select("r.*")
    if names is not None:
        out = out.filter(F.col("dataset").isin(names))
    return out.select(*columns)


def run_rollup(runs: DataFrame) -> DataFrame:
    """One row: datasets attempted, succeeded, errored, and outcomes of the successes."""
    ok = F.col("error").isNull()
    return runs.agg(
        F.count(F.lit(1)).alias("datasets"), F.count_if(ok).alias("succeeded"),
        F.count_if(~ok).alias("failed"),
        F.count_if(ok & (F.col("outcome") == "Passed")).alias("passed"),
        F.count_if(ok & (F.col("outcome") == "Failed")).alias("failed_outcome"))


def append_history(runs: DataFrame, history: str, run_id: str, run_started=None) -> DataFrame:
    """Append a run's scorecards to the history table at ``history``.

    Rows carry their run id and attempt as text; readers see only the latest
    attempt of each run id, so rerunning a run id replaces its rows without
    deleting anything.
    """
    spark = runs.sparkSession
    started = F.lit(run_started).cast("timestamp") if run_started is not None else F.current_timestamp()
    (runs.select("dataset", "outcome", "match_pct", "total", "error", started.alias("run_started"),
                 F.lit(run_id).alias("run_id"), F.lit(_attempt_id()).alias("attempt"))
     .coalesce(1).write.mode("append").parquet(history))
    return read_history(spark, history)


def read_history(spark: SparkSession, history: str) -> DataFrame:
    """History rows of the latest attempt of every run id."""
    h = spark.read.parquet(history)
    last = h.groupBy("run_id").agg(F.max("attempt").alias("_last"))
    return (h.join(last, (h["run_id"] == last["run_id"]) & (h["attempt"] == last["_last"]), "left_semi")
            .select("run_id", "dataset", "outcome", "match_pct", "total", "error", "run_started"))


def audit_csv(t: Tables, dataset: str, origin_csv: str, destination_csv: str, folder: str,
              line_breaks: bool = True, **kw) -> DataFrame:
    """Local-mode job: both extracts come from CSV folders, read as text.

    No type is inferred, so ``007`` and ``NA`` stay text; a missing file is an
    error.  ``line_breaks=False`` splits large files over tasks (see
    :func:`parity.sources.files.read_csv`).
    """
    o = read_csv(t.spark, origin_csv, line_breaks=line_breaks)
    d = read_csv(t.spark, destination_csv, line_breaks=line_breaks)
    return audit(t, dataset, folder, origin=o, destination=d, **kw)


def audit_jdbc(t: Tables, dataset: str, registry: DataFrame, origin: tuple[str, str], destination: tuple[str, str],
               folder: str, origin_read: dict | None = None, destination_read: dict | None = None, **kw) -> DataFrame:
    """Live job: both extracts run on their database servers.

    ``origin`` and ``destination`` name a connection key of ``registry`` and the file
    of the query.  ``origin_read`` and ``destination_read`` hold the partition column and bounds
    (see :func:`parity.sources.jdbc.reader_options`) that split a large extract over several connections.
    """
    from parity.sources.jdbc import read_by_key
    o = read_by_key(t.spark, registry, *origin, **(origin_read or {}))
    d = read_by_key(t.spark, registry, *destination, **(destination_read or {}))
    return audit(t, dataset, folder, origin=o, destination=d, **kw)
