"""Structured Streaming jobs over a landing folder of touchpoint files.

Every job reads the folder as a stream (new Parquet files, in arrival order), keeps its progress
in a checkpoint folder, and can be stopped and restarted at any point. Jobs that maintain a
keyed table merge each micro-batch into an :class:`~trailspark.streaming.event_store.EventStore`,
as a whole or not at all, and a replayed micro-batch changes nothing; the quarantine job appends
through the exactly-once file sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailspark.functions.keys import journey_key, normalise_type
from trailspark.operators import journeys as jr
from trailspark.operators.events import DEDUPED_COLUMNS, counting_order
from trailspark.sources.tables import TOUCHPOINT_COLUMNS, TOUCHPOINT_SCHEMA
from trailspark.streaming.event_store import EventStore, Summary

DEFAULT_LATENESS_DAYS = 30


def touchpoint_stream(spark: SparkSession, landing_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(TOUCHPOINT_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(landing_dir)


def _run(query_builder, checkpoint: str, available_now: bool = True):
    writer = query_builder.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def deduped_view(raw: DataFrame) -> DataFrame:
    """The event table as consumers see it: normalised type and journey key."""
    return raw.withColumn("event_type", normalise_type("event_type")).withColumn(
        "journey_key", journey_key()).select(*DEDUPED_COLUMNS)


# Upsert -----------------------------------------------------------------------------------------

def upsert_touchpoints(spark: SparkSession, landing_dir: str, state_dir: str, files_per_trigger: int | None = None,
                       available_now: bool = True):
    """Stream touchpoints into the event table: new ids inserted, later deliveries replace."""
    store = EventStore(spark, f"{state_dir}/store")

    def merge(batch: DataFrame, batch_id: int) -> None:
        store.merge(batch)

    stream = touchpoint_stream(spark, landing_dir, files_per_trigger)
    return _run(stream.writeStream.foreachBatch(merge), f"{state_dir}/checkpoint", available_now)


def upserted_table(spark: SparkSession, state_dir: str) -> DataFrame:
    return deduped_view(EventStore(spark, f"{state_dir}/store").read())


# Late-event quarantine ----------------------------------------------------------------------------

def late_condition(lateness_days: int) -> F.Column:
    limit = F.timestamp_add("DAY", F.lit(lateness_days), F.col("event_ts"))
    return F.col("event_ts").isNull() | (F.col("ingested_at") > limit)


def quarantine_late_events(spark: SparkSession, landing_dir: str, state_dir: str,
                           lateness_days: int = DEFAULT_LATENESS_DAYS, files_per_trigger: int | None = None,
                           available_now: bool = True):
    """Divert late rows (or rows without an event time) to a quarantine table; pass the rest on.

    Both outputs use the file sink, whose commit log makes them exactly-once across restarts.
    """
    stream = touchpoint_stream(spark, landing_dir, files_per_trigger)
    late = late_condition(lateness_days)
    hours = F.timestamp_diff("MICROSECOND", F.col("event_ts"), F.col("ingested_at")) / F.lit(3.6e9)
    quarantine = stream.where(late).select(*TOUCHPOINT_COLUMNS, hours.alias("lateness_hours"))
    on_time = stream.where(~late)
    q1 = _run(quarantine.writeStream.format("parquet").option("path", f"{state_dir}/quarantine"),
              f"{state_dir}/checkpoint-quarantine", available_now)
    q2 = _run(on_time.writeStream.format("parquet").option("path", f"{state_dir}/events"),
              f"{state_dir}/checkpoint-events", available_now)
    return q1, q2


def quarantine_table(spark: SparkSession, state_dir: str) -> DataFrame:
    return spark.read.parquet(f"{state_dir}/quarantine")


# Daily distinct-event counts -----------------------------------------------------------------------

def _with_date(events: DataFrame) -> DataFrame:
    return events.withColumn("event_date", F.to_date("event_ts"))


def day_counts(events: DataFrame) -> DataFrame:
    return events.groupBy("use_case", "event_date", normalise_type("event_type").alias("event_type")).agg(
        F.count(F.lit(1)).alias("n_events"))


DAY_COUNTS = Summary("counts", ("use_case", "event_date"), "use_case string, event_date date, event_type string, n_events long",
                     _with_date, day_counts)


def _daily_store(spark: SparkSession, state_dir: str) -> EventStore:
    return EventStore(spark, f"{state_dir}/store", DAY_COUNTS, order=counting_order)


def daily_type_counts(spark: SparkSession, landing_dir: str, state_dir: str,
                      lateness_days: int = DEFAULT_LATENESS_DAYS, files_per_trigger: int | None = None,
                      available_now: bool = True):
    """Count each event once, in the day and type of its latest row within the lateness limit.

    The days that a micro-batch changes (old and new day of every touched event) are counted anew from
    the event table.
    """
    store = _daily_store(spark, state_dir)

    def merge(batch: DataFrame, batch_id: int) -> None:
        store.merge(batch.where(~late_condition(lateness_days)))

    stream = touchpoint_stream(spark, landing_dir, files_per_trigger)
    return _run(stream.writeStream.foreachBatch(merge), f"{state_dir}/checkpoint", available_now)


def daily_counts_table(spark: SparkSession, state_dir: str) -> DataFrame:
    return _daily_store(spark, state_dir).read_summary()


# Journey transitions ---------------------------------------------------------------------------------

JOURNEY_EDGES = Summary("edges", ("use_case", "journey_key"),
                        "use_case string, journey_key string, source string, target string, weight long",
                        deduped_view, jr.customer_transitions)


def journey_transitions(spark: SparkSession, landing_dir: str, state_dir: str, files_per_trigger: int | None = None,
                        available_now: bool = True):
    """Keep per-journey transition edges current while events arrive out of time order.

    Every journey that a micro-batch touches (through the new or the replaced delivery of an event) has
    its edges computed anew from the event table, so a late event placed between two earlier ones
    replaces their pair with two pairs.
    """
    store = EventStore(spark, f"{state_dir}/store", JOURNEY_EDGES)

    def merge(batch: DataFrame, batch_id: int) -> None:
        store.merge(batch)

    stream = touchpoint_stream(spark, landing_dir, files_per_trigger)
    return _run(stream.writeStream.foreachBatch(merge), f"{state_dir}/checkpoint", available_now)


def transition_counts_table(spark: SparkSession, state_dir: str) -> DataFrame:
    edges = EventStore(spark, f"{state_dir}/store", JOURNEY_EDGES).read_summary()
    return edges.groupBy("use_case", F.col("source").alias("event_type"), F.col("target").alias("next_event_type")).agg(
        F.sum("weight").cast("long").alias("n"))
