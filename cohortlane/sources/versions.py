"""Tables that grow by versions instead of being rewritten.

A load appends one version: the rows that the persons (or months) it touched
have from now on.  Readers keep the rows of each key's newest version, so keys
that a load does not touch keep their files as they are.  Writing a version
again replaces just that version, so a repeated load changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION = "_version"
LIVE = "_live"


def version_path(table: str, version: int) -> str:
    return f"{table.rstrip('/')}/{VERSION}={version}"


def write_version(rows: DataFrame, table: str, version: int, touched: DataFrame | None = None) -> None:
    """Write ``rows`` as one version.  ``touched`` holds the keys of the load; each gets a marker
    row, which hides the earlier rows of a key that has none any more."""
    marked = rows.withColumn(LIVE, F.lit(True))
    if touched is not None:
        marked = marked.unionByName(touched.distinct().withColumn(LIVE, F.lit(False)), allowMissingColumns=True)
    marked.hint("rebalance").write.mode("overwrite").parquet(version_path(table, version))


def read_newest(spark: SparkSession, table: str, key: str) -> DataFrame:
    """The rows of each key's newest version."""
    rows = spark.read.parquet(table)
    newest = rows.groupBy(F.col(key).alias("_key")).agg(F.max(VERSION).alias("_newest"))
    return (rows.filter(LIVE)
            .join(newest, F.col(key).eqNullSafe(F.col("_key")) & (F.col(VERSION) == F.col("_newest")), "left_semi")
            .drop(VERSION, LIVE))
