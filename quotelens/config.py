"""Session settings and the shared work folder.

Jobs that must materialise intermediate data (streaming checkpoints, model files,
store copies) write under the folder named by ``spark.checkpoint.dir``. On a
cluster that setting must point at shared storage; only a local session without
it gets a private temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Exchange clock of the Shanghai, Shenzhen and Beijing markets: UTC+8, no DST.
EXCHANGE_UTC_OFFSET_MS = 8 * 3600 * 1000

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "quotelens", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or get a session with the settings the jobs assume (UTC session clock, AQE on)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written intermediates.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint dir). A local
    session without one gets a fresh private folder; a cluster session without
    one is an error, because a machine-local folder would not survive the loss
    of an executor.
    """
    sc = spark.sparkContext
    configured = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
    path = tempfile.mkdtemp(prefix="quotelens-")
    sc.setCheckpointDir(path)
    return sc.getCheckpointDir().rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused sub-folder of the work folder for one run of one job."""
    return f"{work_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def table_path(base: str, name: str) -> str:
    """Path of a named Parquet table inside a data folder."""
    return os.path.join(base, f"{name}.parquet") if "://" not in base else f"{base.rstrip('/')}/{name}.parquet"
