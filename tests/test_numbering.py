"""Numbers within groups against a window over each whole group."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from cohortlane.functions.frames import numbered


def test_numbers_equal_those_of_a_window(spark):
    # A third of all rows share one group, and another group's rows differ only in their id.
    rows = spark.range(3000).select(
        F.when(F.col("id") % 3 == 0, "hot").when(F.col("id") % 3 == 1, F.col("id").cast("string")).alias("kind"),
        F.when(F.col("id") % 3 == 2, 1.5).otherwise(F.xxhash64("id") % 50).alias("score"), "id").repartition(7)
    found = numbered(rows, ["kind"], ["score", "id"], "n").where("kind is not null")
    expected = rows.where("kind is not null").withColumn(
        "n", F.row_number().over(Window.partitionBy("kind").orderBy("score", "id")).cast("long"))
    assert found.exceptAll(expected).count() == expected.exceptAll(found).count() == 0
    assert found.count() == 2000
