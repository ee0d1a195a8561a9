"""Result sinks: partitioned work tables, CSV result files and run markers.

Writes go through Spark's writers only.  Replacing some cohorts (or pathway
targets) of a partitioned table uses dynamic partition overwrite, so other
partitions are never touched; a cohort that came out empty is replaced by an
empty partition written by Spark, so stale rows never survive a rebuild.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlane.session import checkpoint_dir


def replace_partitions(df: DataFrame, path: str, key: str, ids: Iterable[int]) -> None:
    """Write ``df`` partitioned by ``key``, replacing exactly the partitions of ``ids``.

    ``ids`` are the keys being rebuilt (a settings-sized list); any of them
    with no rows gets an empty partition so that its old rows disappear.
    """
    ids = sorted({int(i) for i in ids})
    rows = df.filter(F.col(key).isin(ids)).persist()
    try:
        present = {int(r[0]) for r in rows.select(key).distinct().collect()}
        if present:
            # Rebalance clusters rows by partition value (few files per partition) while
            # adaptive execution still splits a partition that is too large for one task.
            (rows.hint("rebalance", key).write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").partitionBy(key).parquet(path))
        empty = rows.limit(0).drop(key)
        for i in ids:
            if i not in present:
                empty.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{key}={i}")
    finally:
        rows.unpersist()


def write_csv(df: DataFrame, path: str) -> None:
    """One result table as CSV with a snake-case header, in a single file (result tables are small)."""
    renamed = df.toDF(*[c.lower() for c in df.columns])
    renamed.coalesce(1).write.mode("overwrite").option("header", True).csv(path)


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    if partition_by:
        df = df.hint("rebalance", *partition_by)
        # The whole table is replaced: partitions without rows now must not keep their old ones.
        df.write.mode("overwrite").option("partitionOverwriteMode", "static") \
            .partitionBy(*partition_by).parquet(path)
    else:
        df.hint("rebalance").write.mode("overwrite").parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, asked through the cluster's Hadoop file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def read_markers(spark: SparkSession, path: str) -> set[int]:
    """Ids recorded as finished under a marker folder (empty when none yet)."""
    if not path_exists(spark, path):
        return set()
    return {int(r[0]) for r in spark.read.parquet(path).select("id").distinct().collect()}


def add_markers(spark: SparkSession, path: str, ids: Iterable[int]) -> None:
    rows = [(int(i),) for i in ids]
    if rows:
        spark.createDataFrame(rows, "id long").write.mode("append").parquet(path)


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's outputs, under the shared checkpoint folder.

    Only when no shared folder is configured and Spark runs in local mode is
    a folder made under the machine's temporary directory.
    """
    base = checkpoint_dir(spark)
    if base:
        root = base[len("file:"):] if base.startswith("file:") else base
        return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
    if spark.sparkContext.master.startswith("local"):
        return tempfile.mkdtemp(prefix=f"{name}-")
    raise RuntimeError("set spark.checkpoint.dir to a shared folder for run outputs")
