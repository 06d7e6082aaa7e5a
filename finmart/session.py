"""Session settings and the shared workspace for persisted state.

Jobs that keep state between runs (incremental facts, history, streaming
checkpoints) write under the cluster's shared checkpoint folder, read from
``spark.checkpoint.dir``. Only a local session without that setting gets a
fresh temporary folder, which is what tests and single-machine runs use.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs rely on. AQE re-plans joins from runtime sizes (so only
# sides measured small are broadcast), splits skewed shuffle partitions and
# sizes reducers to the advisory size; scan splits of 256 MB keep map tasks
# few but well inside executor memory.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.aggregatePushdown": "true",
}


def build_session(master: str = "local[*]", app_name: str = "finmart", **conf: str) -> SparkSession:
    builder = SparkSession.builder.master(master).appName(app_name).config("spark.ui.enabled", "false")
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for persisted state.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint directory). A
    local session without one gets a new temporary folder; a cluster session
    without one is an error, since a machine-local folder would lose state
    when an executor goes away.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for persisted job state")
        root = tempfile.mkdtemp(prefix="finmart-")
        spark.conf.set("spark.checkpoint.dir", root)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_workspace(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
