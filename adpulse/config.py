"""Run settings shared by the jobs: reporting time, work folders, session."""

from __future__ import annotations

import datetime
import uuid

from pyspark.sql import SparkSession

# Close of the reporting period covered by the delivered exports.  Reports
# that read the clock (churn, risk flags) use it unless given ``as_of``.
REPORTING_PERIOD_END = datetime.datetime(2025, 12, 1, 0, 0, 0)

# Days without events after which a user counts as churned.
CHURN_DAYS = 30


def work_root(spark: SparkSession) -> str:
    """The shared folder this cluster names in ``spark.checkpoint.dir``.

    Jobs keep everything they write for later stages (checkpoints, written
    intermediate tables, outputs of the example jobs) under it, so that any
    executor can read it back after a loss.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the work root for one run of a job."""
    return f"{work_root(spark)}/adpulse/{purpose}/{uuid.uuid4().hex}"


# Settings a production session should carry; ``build_session`` applies them.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.sql.parquet.filterPushdown": "true",
    # Checkpointed key sets are deleted once no plan refers to them any more.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "adpulse", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
