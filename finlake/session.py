"""Session settings and the shared working folder of a run."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job here assumes: UTC clocks and adaptive execution.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str = "local[*]", app_name: str = "finlake", shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """A session with the defaults above, for command-line runs and tests."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(SESSION_DEFAULTS)
    conf.update({"spark.sql.shuffle.partitions": str(shuffle_partitions), "spark.ui.enabled": "false"})
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


_LOCAL_BASES: dict[int, str] = {}


def shared_base(spark: SparkSession) -> str:
    """The cluster's shared folder, as named by ``spark.checkpoint.dir``.

    When the setting is absent and Spark runs in local mode, a new folder is
    made and registered as the checkpoint folder; on a cluster the setting is
    required, since a machine-local folder is not visible to executors.
    """
    base = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if base:
        return base
    key = id(spark.sparkContext)
    registered = spark.sparkContext.getCheckpointDir()
    if registered and key not in _LOCAL_BASES:
        # A checkpoint folder set on the context is shared by definition; work
        # goes beside the folder Spark made for this application inside it.
        return os.path.dirname(registered.rstrip("/"))
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
    if key not in _LOCAL_BASES:
        base = tempfile.mkdtemp(prefix="finlake-")
        spark.sparkContext.setCheckpointDir(os.path.join(base, "checkpoints"))
        _LOCAL_BASES[key] = base
    return _LOCAL_BASES[key]


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder for one run of a job, under the shared folder."""
    return os.path.join(shared_base(spark), "runs", f"{name}-{uuid.uuid4().hex[:12]}")
