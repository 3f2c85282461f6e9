"""A Spark session configured for the ledger analyses."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

# Settings the analyses rely on: adaptive execution (runtime broadcast of small
# dimensions, coalescing of small shuffles, splitting of skewed join partitions),
# UTC day arithmetic and no web UI.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def get_session(master: str | None = None, app_name: str = "ledgerlens",
                conf: dict | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and outputs.

    On a cluster, ``spark.checkpoint.dir`` (or a checkpoint folder set on the
    Spark context) names a folder every executor can reach. Only when neither
    is set (a local session, as in tests) is a fresh local folder created and
    made the context's checkpoint folder; a cluster session without one is an
    error, since a folder on one machine is not visible to the executors.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerlens-"))
        path = spark.sparkContext.getCheckpointDir()
    return path


def fresh_dir(spark: SparkSession, kind: str) -> str:
    """A new, unused folder under the shared folder, for one run's outputs."""
    import uuid

    return os.path.join(shared_dir(spark), kind, uuid.uuid4().hex)
