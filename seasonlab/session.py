"""Spark session helpers and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: runtime re-planning (AQE) to coalesce small
# shuffles, split skewed join partitions and pick broadcast joins from measured
# sizes, and UTC as the session time zone so timestamps compare as stored.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "seasonlab",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the package defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Stateful jobs keep their tables, stream checkpoints and lineage cuts
    there, so that a lost executor or a restarted job finds them again.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
            "spark.checkpoint.dir", None)
        if path:
            sc.setCheckpointDir(path)
    if not path and sc.master.startswith("local"):
        # In local mode the driver's machine is the whole cluster.
        path = tempfile.mkdtemp(prefix="run-")
        sc.setCheckpointDir(path)
        path = sc.getCheckpointDir() or path
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every "
            "executor can reach (for example with SparkContext.setCheckpointDir)")
    return path.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh sub-folder of the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df):
    """Writes the DataFrame to the shared checkpoint folder and returns a
    DataFrame reading it back, so that later branches reuse one computation
    and a lost executor does not recompute the upstream plan."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
