"""Structured Streaming over the prescription feed.

The feed delivers ``drug_exposure`` rows in load order, re-sent copies and
corrections included.  Each micro-batch is appended to the stored versions,
of which readers keep the latest load per ``drug_exposure_id``, and the derived
tables get new rows for what the batch touched:

* monthly class counts for the months in which a touched prescription starts or
  started before, so a correction that moves one in or out counts once, in the
  right month;
* eras and first prescriptions for the persons that a touched prescription
  names or named before.

Nothing else is read again or rewritten.  A batch writes its own version of each
table and compares with the versions before it, so a batch that is delivered
again, after a stop at any point, ends in the same tables.  Progress lives in the
stream's checkpoint location, which belongs to the output folder: start both anew
or neither.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cohortlane.functions.frames import first_per_group
from cohortlane.operators import cohorts as C
from cohortlane.session import materialize
from cohortlane.sources.cdm import SCHEMAS, current_drug_exposure, current_prescriptions_of
from cohortlane.sources.versions import LIVE, VERSION, read_newest, write_version


def prescription_feed(spark: SparkSession, folder: str, files_per_batch: int = 1) -> DataFrame:
    """The prescription files in ``folder`` as a stream, oldest file first."""
    return (spark.readStream.schema(SCHEMAS["drug_exposure"])
            .option("maxFilesPerTrigger", files_per_batch).parquet(folder))


def _versions(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.parquet(table).drop(LIVE)


def read_current(spark: SparkSession, table: str) -> DataFrame:
    """The current prescriptions: of each id the version loaded last."""
    return current_drug_exposure(_versions(spark, table).drop(VERSION))


def append_batch(batch: DataFrame, table: str, batch_id: int) -> None:
    """Store a batch's prescriptions, one row per id, beside those of earlier batches."""
    write_version(current_drug_exposure(batch), table, batch_id)


def touched_by(spark: SparkSession, table: str, batch_id: int) -> DataFrame:
    """Person and start month of the batch's prescriptions, as they are now and as they were in any earlier batch."""
    rows = _versions(spark, table).filter(F.col(VERSION) <= batch_id)
    ids = rows.filter(F.col(VERSION) == batch_id).select("drug_exposure_id")
    return materialize(rows.join(ids, "drug_exposure_id", "left_semi")
                       .select("person_id", F.trunc("drug_exposure_start_date", "month").alias("start_month"))
                       .distinct())


def monthly_counts(current: DataFrame, regimen: DataFrame) -> DataFrame:
    """Qualifying prescriptions and their persons by class and start month."""
    return (C.qualifying_prescriptions(current, regimen)
            .groupBy("class_id", F.trunc("start_date", "month").alias("start_month"), "person_id")
            .agg(F.count(F.lit(1)).alias("n"))
            .groupBy("class_id", "start_month").agg(F.sum("n").cast("long").alias("prescriptions"),
                                                    F.count(F.lit(1)).cast("long").alias("persons")))


def first_prescriptions(qualifying: DataFrame) -> DataFrame:
    """Each person's earliest qualifying prescription per class by (start, id)."""
    return first_per_group(qualifying, ["person_id", "class_id"], ["start_date", "drug_exposure_id"],
                           ["drug_exposure_id", "start_date", "days_supply"]).select(
        "person_id", "class_id", "drug_exposure_id", "start_date", "days_supply")


def apply_batch(batch: DataFrame, batch_id: int, out: str, regimen: DataFrame | None = None,
                eras: Callable[[DataFrame], DataFrame] | None = None,
                firsts: Callable[[DataFrame], DataFrame] | None = None) -> None:
    """Append one batch to ``out``/current and refresh the derived tables that are asked for."""
    spark, out = batch.sparkSession, out.rstrip("/")
    table = f"{out}/current"
    append_batch(batch, table, batch_id)
    if regimen is None and eras is None and firsts is None:
        return
    touched = touched_by(spark, table, batch_id)
    if regimen is not None:
        # A list of months is bounded by the calendar.
        months = [r[0] for r in touched.select("start_month").distinct().collect() if r[0]]
        start = F.trunc("drug_exposure_start_date", "month")
        write_version(monthly_counts(read_current(spark, table).filter(start.isin(months)), regimen),
                      f"{out}/monthly_counts", batch_id, touched.select("start_month"))
    persons = touched.select("person_id").distinct()
    for name, build in (("eras", eras), ("first_prescriptions", firsts)):
        if build is not None:
            current = current_prescriptions_of(_versions(spark, table).drop(VERSION), persons)
            write_version(build(current), f"{out}/{name}", batch_id, persons)


def read_monthly_counts(spark: SparkSession, out: str) -> DataFrame:
    return read_newest(spark, f"{out.rstrip('/')}/monthly_counts", "start_month")


def read_by_person(spark: SparkSession, out: str, name: str) -> DataFrame:
    """The derived table ``eras`` or ``first_prescriptions``."""
    return read_newest(spark, f"{out.rstrip('/')}/{name}", "person_id")


def start_prescription_stream(feed: DataFrame, out: str, checkpoint_location: str,
                              regimen: DataFrame | None = None,
                              eras: Callable[[DataFrame], DataFrame] | None = None,
                              firsts: Callable[[DataFrame], DataFrame] | None = None,
                              available_now: bool = True) -> StreamingQuery:
    """Start the stream: prescriptions under ``out``/current, plus the optional derived tables
    (monthly counts, eras, first prescriptions) under ``out``."""
    def on_batch(batch: DataFrame, batch_id: int) -> None:
        apply_batch(batch, batch_id, out, regimen, eras, firsts)

    w = feed.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint_location)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start()
