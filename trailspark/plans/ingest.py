"""Bringing delivered event files into one ordered event log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailspark.operators.events import DEDUPED_COLUMNS, cohort_keys, with_journey_key
from trailspark.operators.journey_order import journey_order
from trailspark.sources.ingest import read_event_files
from trailspark.sources.sinks import stage
from trailspark.sources.tables import TOUCHPOINT_SCHEMA


def ingest_event_csv(spark: SparkSession, files: list[str], chosen: DataFrame, out_dir: str) -> DataFrame:
    """Read one CSV file per event type into a single log and mark the chosen customers' events.

    ``chosen`` lists customers by ``use_case`` and ``journey_key``. The log, with repeats as delivered, is written
    to ``events`` in ``out_dir`` in time order (events without a time last), and the chosen customers' part of it
    to ``chosen_events``. A missing file fails the job, is named, and leaves both as they were.
    """
    events = with_journey_key(read_event_files(spark, files, TOUCHPOINT_SCHEMA))
    log = _write_in_order(mark_chosen(events, chosen), f"{out_dir.rstrip('/')}/events")
    _write_in_order(log.where("chosen"), f"{out_dir.rstrip('/')}/chosen_events")
    return log


def mark_chosen(events: DataFrame, chosen: DataFrame) -> DataFrame:
    """The events with a column ``chosen``: whether their customer is listed.

    The list is written first, so Spark sees how short it is and sends it to the events, not the events to it.
    """
    picked = stage(events.sparkSession, cohort_keys(chosen).distinct(), "chosen-customers").withColumn("chosen", F.lit(True))
    return events.join(picked, ["use_case", "journey_key"], "left").select(
        *DEDUPED_COLUMNS, F.coalesce("chosen", F.lit(False)).alias("chosen"))


def _write_in_order(events: DataFrame, path: str) -> DataFrame:
    """Files in time order, each in time order: the log is sorted over ranges, not in one task."""
    order = journey_order()
    events.repartitionByRange(*order).sortWithinPartitions(*order).write.mode("overwrite").parquet(path)
    return events.sparkSession.read.parquet(path)
