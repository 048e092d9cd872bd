"""Session helpers: recommended settings and the shared work folder.

Every stored output of the library (clean tables, reports, stream state,
quarantine tables) lives under the folder named by ``spark.checkpoint.dir``.
On a cluster that setting must point at shared storage that all executors
and the driver can reach; the library never invents a machine-local folder
there.  Only a local session without the setting gets a fresh temporary
folder, which is what tests rely on.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are tuned for.  Adaptive execution re-plans joins and
# coalesces shuffle partitions at run time and splits skewed join partitions
# (one account may hold a large share of all payments).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "churnlens",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for stored tables and stream checkpoints.

    Read from ``spark.checkpoint.dir``.  When it is unset on a local session a
    fresh temporary folder is created and registered; on a cluster an unset
    value is an error, since a machine-local folder would lose data when an
    executor is lost.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "reachable from every executor")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="churnlens-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/churnlens/{job}/{uuid.uuid4().hex}"


def job_folder(spark: SparkSession, job: str, data_dir: str) -> str:
    """The stable output folder of ``job`` over one input folder.

    Re-running the job on the same input writes to the same place, so stored
    tables are replaced rather than duplicated, and streams and incremental
    loads resume from their checkpoints and commit logs."""
    key = hashlib.sha1(os.path.abspath(data_dir).encode()).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/churnlens/{job}/{key}"


def table_path(data_dir: str, name: str) -> str:
    """Location of a named Parquet table inside a data folder."""
    return os.path.join(data_dir, f"{name}.parquet")
