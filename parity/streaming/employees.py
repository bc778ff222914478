"""Continuous reconciles over a stream of origin users.

Origin users arrive as files; the destination tables and the lookup are
static.  Both jobs write through Spark's file sink or an idempotent
``foreachBatch`` and keep their progress in a checkpoint below the shared
folder, so a stopped job resumes where it stopped without losing or
repeating rows.
"""

from __future__ import annotations

import uuid
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from parity.functions.text import fingerprint
from parity.functions.time import utc_day, wall_instant
from parity.operators.mapping import load_mapping
from parity.operators.reconcile import EXTRA, HASH_A, HASH_E, MATCH, MISMATCH, MISSING, STATUS
from parity.operators.transform import apply_mapping, audit_name, resolutions
from parity.operators.versioned import new_version
from parity.plans import extracts as x
from parity.sources.tables import Tables

#: Shares that rows without a key are dealt over.
SALTS = 32


def table_stream(spark: SparkSession, folder: str, name: str, max_files: int | None = None) -> DataFrame:
    """A file stream over ``<folder>/<name>.parquet`` (a file or a folder of files)."""
    schema = spark.read.parquet(f"{folder}/{name}.parquet").schema
    # A glob makes the stream source accept a single file as well as a folder.
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(f"{folder}/{name}.parque[t]")


def _pairs(expected: DataFrame, actual: DataFrame, mapping) -> DataFrame:
    """Each origin row with every destination row of its key (or alone).

    A streaming left join against the static destination: adding an origin
    row never changes the pairs of other origin rows, so rows can be emitted
    once and never revisited.

    Every user that the lookup can't translate has the same null key.  Such rows are dealt
    over ``SALTS`` shares by a hash of the row, and the destination's few rows without a key
    are copied to every share, so no task gets them all.
    """
    keys, values = mapping.keys, mapping.values
    no_key = reduce(or_, [F.col(k).isNull() for k in keys])
    shares = F.when(no_key, F.sequence(F.lit(0), F.lit(SALTS - 1))).otherwise(F.array(F.lit(0)))
    a = actual.select(*[F.col(k).alias(f"_ak_{i}") for i, k in enumerate(keys)],
                      *[F.col(v).alias(f"{v}_actual") for v in values],
                      _fp(values).alias(HASH_A), F.explode(shares).alias("_a_salt"))
    salt = F.when(no_key, F.pmod(F.xxhash64(*expected.columns), F.lit(SALTS))).otherwise(F.lit(0)).cast("int")
    e = expected.select(*expected.columns, _fp(values).alias(HASH_E), salt.alias("_e_salt"))
    cond = e["_e_salt"] == a["_a_salt"]
    for i, k in enumerate(keys):
        cond = cond & e[k].eqNullSafe(a[f"_ak_{i}"])
    j = e.join(a, cond, "left")
    status = (F.when(F.col(HASH_A).isNull(), F.lit(MISSING))
              .when(F.col(HASH_E) == F.col(HASH_A), F.lit(MATCH)).otherwise(F.lit(MISMATCH)))
    return j.select(*keys, *[c for c in expected.columns if c.startswith("_origin_")],
                    *[F.col(v).alias(f"{v}_expected") for v in values], HASH_E,
                    *[f"{v}_actual" for v in values], HASH_A, status.alias(STATUS))


def _fp(values):
    return fingerprint([F.col(v) for v in values])


def _read_finished(spark: SparkSession, path: str) -> DataFrame | None:
    """The finished copy below ``path``, if there is one."""
    try:
        done = spark.read.schema("copy string").parquet(f"{path}/finished").agg(F.min("copy").alias("copy")).first()
    except AnalysisException:
        return None
    return spark.read.parquet(done["copy"]) if done["copy"] else None


def _written_once(df: DataFrame, path: str) -> DataFrame:
    """``df`` written below ``path`` on the first start; later starts reuse it.

    Every attempt writes a folder of its own, which counts only once it is listed
    as finished, so a start that breaks off neither blocks the next nor is half read.
    """
    spark = df.sparkSession
    found = _read_finished(spark, path)
    if found is None:
        copy = f"{path}/copy-{uuid.uuid4().hex}"
        df.write.parquet(copy)
        (spark.range(1).select(F.lit(copy).alias("copy")).coalesce(1)
         .write.mode("append").parquet(f"{path}/finished"))
        found = _read_finished(spark, path)
    return found


def _static_inputs(t: Tables, mapping, static: str):
    """The resolved lookups and the mapped destination, written once below ``static``."""
    resolved = {sig: _written_once(df, f"{static}/lookup_{i}")
                for i, (sig, df) in enumerate(sorted(resolutions(mapping, "origin", t.lookup).items()))}
    return resolved, _written_once(apply_mapping(x.employees_destination(t), mapping, "destination", t.lookup),
                                   f"{static}/actual")


def start_employee_stream(t: Tables, out: str, checkpoint: str, static: str | None = None,
                          max_files: int | None = None):
    """Start the streaming employees reconcile into the file table ``out``.

    The static inputs (the mapped destination and the resolved lookups) are
    written once below ``static`` and read by every micro-batch, instead of
    re-aggregating the lookup and re-extracting the destination per batch.
    Returns the started query; ``availableNow`` processes what has arrived
    and stops, a later start resumes from the checkpoint.
    """
    spark = t.spark
    mapping = load_mapping(t.mapping, "employees")
    resolved, actual = _static_inputs(t, mapping, static or f"{checkpoint}_static")
    users = table_stream(spark, t.folder, "app_user", max_files)
    origin = x.employees_origin(t, users=users)
    expected = apply_mapping(origin, mapping, "origin", audit=True, resolved=resolved)
    # Each delivered user also leaves a row without a status, so that a user who no
    # longer passes the extract replaces their earlier results with nothing.
    by_user = audit_name(next(r for r in mapping.rules if r.is_key))
    delivered = users.select(F.col("id").cast("string").alias(by_user))
    rows = (_pairs(expected, actual, mapping).unionByName(delivered, allowMissingColumns=True)
            .withColumn("_version", F.current_timestamp()))
    return (rows.writeStream.format("parquet").option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start(out))


def current_results(t: Tables, out: str, static: str | None = None) -> DataFrame:
    """The reconciled rows as of now: the latest version of every origin
    user's rows, plus destination rows whose key no origin row has.

    ``static`` is the folder of static inputs given to the stream; without it the destination
    is extracted again."""
    mapping = load_mapping(t.mapping, "employees")
    by_user = audit_name(next(r for r in mapping.rules if r.is_key))
    stored = t.spark.read.parquet(out)
    latest = stored.groupBy(F.col(by_user).alias("_u")).agg(F.max("_version").alias("_v"))
    cur = stored.join(latest, (F.col(by_user).eqNullSafe(F.col("_u"))) & (F.col("_version") == F.col("_v")),
                      "left_semi").drop("_version").filter(F.col(STATUS).isNotNull())
    return _with_extra_persons(t, cur, mapping, static)


def _with_extra_persons(t: Tables, cur: DataFrame, mapping, static: str | None) -> DataFrame:
    """``cur`` and the destination rows whose key none of its rows has."""
    keys, values = mapping.keys, mapping.values
    actual = _read_finished(t.spark, f"{static}/actual") if static else None
    if actual is None:
        actual = apply_mapping(x.employees_destination(t), mapping, "destination", t.lookup)
    seen = cur.select(*[F.col(k).alias(f"_sk_{i}") for i, k in enumerate(keys)]).distinct()
    cond = None
    for i, k in enumerate(keys):
        c = actual[k].eqNullSafe(seen[f"_sk_{i}"])
        cond = c if cond is None else cond & c
    extra = actual.join(seen, cond, "left_anti").select(
        *keys, *[F.lit(None).cast("string").alias(c) for c in cur.columns if c.startswith("_origin_")],
        *[F.lit(None).cast("string").alias(f"{v}_expected") for v in values],
        F.lit(None).cast("string").alias(HASH_E),
        *[F.col(v).alias(f"{v}_actual") for v in values], _fp(values).alias(HASH_A),
        F.lit(EXTRA).alias(STATUS))
    return cur.unionByName(extra)


def start_user_update_stream(t: Tables, out: str, checkpoint: str, static: str, max_files: int | None = None):
    """Start the employees reconcile over users that are delivered again.

    The stream holds ``app_user`` and ``user_update``.  Of the users in a micro-batch only the newest
    versions are reconciled.  Their rows carry that version, so a late older delivery never
    replaces a newer result, whatever the batches; a repeated batch adds
    the same rows under a new attempt, which replaces the first.
    """
    mapping = load_mapping(t.mapping, "employees")
    by_user = audit_name(next(r for r in mapping.rules if r.is_key))
    resolved, actual = _static_inputs(t, mapping, static)
    deliveries = x.delivered_users(*[table_stream(t.spark, t.folder, n, max_files) for n in ("app_user", "user_update")])

    def write(batch: DataFrame, batch_id: int) -> None:
        newest = x.newest_users(batch)
        expected = apply_mapping(x.employees_origin(t, users=newest), mapping, "origin", audit=True, resolved=resolved)
        version = newest.select(F.col("id").cast("string").alias("_user"), F.struct(
            "updated_at", "update_id", F.lit(new_version()).alias("attempt")).alias("_version"))
        # A user who fails the extract leaves a row without a status, which replaces earlier results.
        pairs = _pairs(expected, actual, mapping)
        (version.join(pairs, F.col("_user").eqNullSafe(F.col(by_user)), "left")
         .write.mode("append").parquet(out))

    return (deliveries.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def newest_results(t: Tables, out: str, static: str) -> DataFrame:
    """The reconciled rows of every user's newest version, and the destination rows without a user."""
    stored = t.spark.read.parquet(out)
    latest = stored.groupBy(F.col("_user").alias("_u")).agg(F.max("_version").alias("_v"))
    cur = stored.join(latest, F.col("_user").eqNullSafe(F.col("_u")) & F.col("_version").eqNullSafe(F.col("_v")),
                      "left_semi").drop("_user", "_version").filter(F.col(STATUS).isNotNull())
    return _with_extra_persons(t, cur, load_mapping(t.mapping, "employees"), static)


def user_changes_daily_stream(t: Tables, out: str, checkpoint: str, lateness: str = "31 days",
                              max_files: int | None = None):
    """Start the daily user-change counter.

    A watermarked streaming aggregation per (day, user) in update mode; every
    micro-batch writes the updated totals under its batch id, so a replayed
    batch rewrites identical rows and readers take the latest batch per key.
    """
    spark = t.spark
    users = table_stream(spark, t.folder, "app_user", max_files)
    # Watermarks need an instant: read the wall clock as UTC, so windows and
    # days never depend on the session time zone.
    ts = F.col("updated_at")
    instant = wall_instant(ts) if isinstance(users.schema["updated_at"].dataType, T.TimestampNTZType) else ts
    events = users.withColumn("event_time", instant)
    agg = (events.withWatermark("event_time", lateness)
           .groupBy(F.window("event_time", "1 day").alias("w"), F.col("id"))
           .agg(F.count(F.lit(1)).alias("changes"),
                F.count_if(F.col("employment_status") == "terminated").alias("terminated")))

    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.select(utc_day(F.col("w.start")).alias("day"), "id", "changes", "terminated")
         .write.mode("append").parquet(f"{out}/batch_id={batch_id}"))

    return (agg.writeStream.outputMode("update").foreachBatch(write)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def daily_changes(spark: SparkSession, out: str) -> DataFrame:
    """Final per-day counts from the stored per-(day, user) totals."""
    rows = spark.read.parquet(out)
    latest = rows.groupBy("day", "id").agg(F.max_by(F.struct("changes", "terminated"), "batch_id").alias("r"))
    return latest.groupBy("day").agg(
        F.sum("r.changes").cast("bigint").alias("changes"),
        F.sum("r.terminated").cast("bigint").alias("terminated"),
        F.count(F.lit(1)).cast("bigint").alias("users"))
