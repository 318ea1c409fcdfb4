"""Session settings and shared working folders.

Jobs take the caller's session.  ``build_session`` is a convenience for the
command line; it turns on adaptive execution (runtime re-planning, partition
coalescing and skew-join splitting), which the joins here rely on when one
key carries a large share of the rows.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

SESSION_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "adreach", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_DEFAULTS, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``, else the context's checkpoint folder.

    On a cluster this must be a shared file system, since executors may be
    lost and lineage is cut by writing there.  Only a local-mode session
    with neither gets a fresh temporary folder.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if sc.master.startswith("local") and not sc.master.startswith("local-cluster"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="adreach-"))
        return sc.getCheckpointDir()
    raise RuntimeError("set spark.checkpoint.dir to a folder on a shared file system")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint()`` has a reliable folder to write to."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))


def work_path(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the checkpoint root for one run's tables."""
    return f"{checkpoint_root(spark)}/adreach/{label}/{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it as a reliable checkpoint in the shared folder.

    The plan is persisted before checkpointing, so the checkpoint write
    reads the persisted blocks instead of computing the plan a second time;
    the blocks are released once the checkpoint exists.  The result has no
    lineage: a lost executor's share is re-read from the checkpoint folder.
    """
    ensure_checkpoint_dir(df.sparkSession)
    df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()


def save(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared folder and return the table.

    Cuts lineage like ``materialize``, in compressed columns: later readers
    scan only what they select, and a lost executor's share is read again.
    """
    path = work_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
