"""Session construction and shared-folder helpers."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every parity job relies on: UTC rendering of timestamps, adaptive
# execution (runtime broadcast of small join sides, skew splitting, partition
# coalescing) and ANSI casts that fail loudly instead of producing nulls.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "parity",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with parity's default settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that must survive lost executors write intermediate tables and
    streaming checkpoints below this folder.  It is read from the session.
    Only a local-mode session (tests, a laptop) without the setting gets a
    fresh scratch folder; on a cluster an unset folder is an error, because a
    machine-local folder would not be visible to other executors.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder "
                "(for example an object-store prefix) before running parity jobs")
        path = tempfile.mkdtemp(prefix="parity-")
        spark.conf.set("spark.checkpoint.dir", path)
    return path.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` write below the shared folder."""
    base = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{base}/rdd-checkpoints")
    return base


def run_dir(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A folder for one run of ``job`` below the shared folder.

    With ``run_id`` the folder is stable, so a restarted run finds the work
    of the stopped one; without it every call gets a fresh folder.
    """
    rid = run_id or uuid.uuid4().hex
    return f"{shared_dir(spark)}/parity/{job}/{rid}"
