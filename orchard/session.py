"""Session settings and shared working folders.

Jobs that cut lineage (iterative fits, stream state, round trips through
files) write under the folder named by ``spark.checkpoint.dir``.  On a
cluster that setting points to shared storage; it is read from the session
and never replaced.  ``ensure_checkpoint_dir`` sets one only when the
session has none, which is the case in local tests.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Runtime (AQE) conversion to a broadcast join uses the measured size of
    # the materialised side, so only sides proven small are broadcast.
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64MB",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # checkpoints are deleted once no DataFrame refers to them
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "orchard", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only a local-mode session without either gets a fresh temporary folder;
    elsewhere a missing setting is an error, since executors need a shared
    folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    sc_dir = spark.sparkContext._jsc.sc().getCheckpointDir()
    if not root and sc_dir.isDefined():
        root = sc_dir.get()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
        root = tempfile.mkdtemp(prefix="orchard-checkpoint-")
    return ensure_checkpoint_dir(spark, root)


def checkpoint(df: DataFrame) -> DataFrame:
    """Reliable checkpoint (written under the checkpoint root); cuts lineage
    so that a lost executor recomputes from the written copy."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def ensure_checkpoint_dir(spark: SparkSession, local_dir: str) -> str:
    """Use ``local_dir`` as checkpoint folder only if the session has none."""
    current = spark.conf.get("spark.checkpoint.dir", None)
    sc_dir = spark.sparkContext._jsc.sc().getCheckpointDir()
    if current:
        if not sc_dir.isDefined():
            spark.sparkContext.setCheckpointDir(current)
        return current
    if sc_dir.isDefined():
        spark.conf.set("spark.checkpoint.dir", sc_dir.get())
        return sc_dir.get()
    os.makedirs(local_dir, exist_ok=True)
    spark.sparkContext.setCheckpointDir(local_dir)
    spark.conf.set("spark.checkpoint.dir", local_dir)
    return local_dir


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the checkpoint root for one run."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"
