"""Session helpers: building a session, cutting lineage, size-checked broadcasts."""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Row bound under which a dimension-like DataFrame may be broadcast to every task.
DEFAULT_BROADCAST_ROWS = 2_000_000


def build_session(master: str = "local[*]", app: str = "cohortlane",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with adaptive execution and skew handling turned on."""
    b = (SparkSession.builder.master(master).appName(app)
         .config("spark.ui.enabled", "false")
         .config("spark.sql.adaptive.enabled", "true")
         .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
         .config("spark.sql.adaptive.skewJoin.enabled", "true")
         .config("spark.sql.session.timeZone", "UTC")
         .config("spark.sql.execution.arrow.pyspark.enabled", "true"))
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for k, v in (extra or {}).items():
        b = b.config(k, v)
    return b.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints, if any."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    return None


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of a stage result that several later stages reuse.

    With a shared checkpoint folder the rows are written there once as a
    Parquet table and read back: one computation, columnar and compressed,
    and it survives lost executors.  Without one the result is persisted to
    memory and disk, which keeps reuse cheap but not failure-proof.
    """
    base = checkpoint_dir(df.sparkSession)
    if base:
        path = f"{base.rstrip('/')}/stage-{uuid.uuid4().hex}"
        df.write.parquet(path)
        return df.sparkSession.read.parquet(path)
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows.

    Only for small dimension tables (concept sets, settings).  The count is a
    real check; beyond the bound the DataFrame is returned unhinted and the
    join falls back to a shuffle join chosen by the planner.
    """
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df
