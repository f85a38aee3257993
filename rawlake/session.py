"""Session settings and the shared work folder.

Loads read and write files on shared storage. Intermediate results that must
outlive a lost executor (landed raw files, lake copies, stream checkpoints)
go under the folder the cluster names in ``spark.checkpoint.dir``. Only a
local session without that setting gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every load relies on: wall-clock timestamps are parsed and
# written without a zone, so the session zone must not shift them; a
# partition overwrite must clear exactly the requested prefix, which is the
# static mode; AQE re-plans joins and coalesces small shuffle outputs.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}

# Fewest tasks among which the listing of many files or folders is dealt.
MIN_LISTING_TASKS = 32


def prepare_session(spark: SparkSession) -> SparkSession:
    """Apply the settings the loaders depend on to an existing session.

    File splits are also frozen: Spark sizes them from the cluster's current
    parallelism, which changes when executors come and go, and line numbers
    need the same splits in the job that counts lines per split and in the
    job that loads them. The minimum split count is therefore fixed once (at
    today's parallelism) unless the session already sets it.

    Spark lists up to 10,000 files or folders in as many tasks, which takes a
    stream with many small files longer than reading them. They are dealt among
    a few tasks a core instead, again unless the session sets their number.
    """
    for key, value in SESSION_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    if spark.conf.get("spark.sql.files.minPartitionNum", None) is None:
        spark.conf.set("spark.sql.files.minPartitionNum",
                       str(spark.sparkContext.defaultParallelism))
    if spark.conf.get("spark.sql.sources.parallelPartitionDiscovery.parallelism", None) is None:
        spark.conf.set("spark.sql.sources.parallelPartitionDiscovery.parallelism",
                       str(max(MIN_LISTING_TASKS, 2 * spark.sparkContext.defaultParallelism)))
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Read from the session; a local session without one gets a fresh
    temporary folder, which is then set as its checkpoint folder. A cluster
    session without one is an error, since executor-local folders do not
    survive the loss of an executor.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; loads need a shared folder for "
            "their intermediate files"
        )
    root = tempfile.mkdtemp(prefix="rawlake-")
    sc.setCheckpointDir(root)
    # setCheckpointDir makes a random sub-folder; use what Spark reports.
    return (sc.getCheckpointDir() or root).rstrip("/")


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the shared root for one run."""
    return f"{shared_root(spark)}/rawlake-runs/{purpose}-{uuid.uuid4().hex[:12]}"


def estimated_bytes(df) -> int:
    """Catalyst's size estimate of a DataFrame (for file scans, the file sizes)."""
    stats = df._jdf.queryExecution().optimizedPlan().stats()
    return int(str(stats.sizeInBytes()))
