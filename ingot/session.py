"""Session settings the warehouse jobs rely on, and the shared work folder.

The jobs are written for a large cluster: adaptive execution re-plans joins and
partition counts at run time and splits skewed join partitions, ANSI mode makes
overflow and impossible dates fail instead of silently producing NULLs, and
lineage is cut by reliable checkpoints in the cluster's shared checkpoint
folder (``spark.checkpoint.dir``), never in a machine-local folder.
"""

from __future__ import annotations

import math
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings a session running the warehouse should carry.  They are applied by
# ``build_session`` and may be passed to any other session builder.
RECOMMENDED_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Remove a checkpoint's files once nothing refers to it any more.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "ingot", **conf: str) -> SparkSession:
    """A session with ``RECOMMENDED_CONF`` applied, plus any extra settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as the session names it.

    Raises when none is set: a machine-local fallback would lose data when an
    executor is lost, so the caller has to name a shared folder.
    """
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
        if path:
            spark.sparkContext.setCheckpointDir(path)
            path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "No checkpoint folder: set spark.checkpoint.dir to a folder shared by the cluster"
        )
    return path


def estimated_bytes(df: DataFrame) -> int:
    """The optimizer's size estimate of a DataFrame, without running it.

    For scans, filters and projections this is bounded by the bytes of the
    files read; for joins it is a deliberately high guess.  Used only to decide
    whether a side is small enough to be worth counting exactly.
    """
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


UNKNOWN_SIZE = 1 << 62


def input_bytes(df: DataFrame) -> int | None:
    """Bytes of the inputs a DataFrame reads: the sum of its plan's leaf size estimates.

    Unlike ``estimated_bytes`` this does not multiply through joins, so it is
    a fair measure of how much data a job moves.  None when an input's size
    is unknown.
    """
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    total = 0
    for i in range(leaves.size()):
        size = int(str(leaves.apply(i).stats().sizeInBytes()))
        if size >= UNKNOWN_SIZE:
            return None
        total += size
    return total


# Rows that one task of a shuffle takes, so that its memory doesn't grow with the tables.
TASK_ROWS = 500_000


def task_count(spark: SparkSession, rows: int) -> int:
    """Tasks for a shuffle of ``rows`` rows: one for every ``TASK_ROWS``, but no fewer than other shuffles have."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), math.ceil(rows / TASK_ROWS))


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder name under the shared checkpoint folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/ingot-{purpose}-{uuid.uuid4().hex}"
