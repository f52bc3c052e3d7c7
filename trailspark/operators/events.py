"""Event preparation: one row per event, normalised types, journey keys, cohort filtering.

Touchpoints arrive dirty: exact repeats, redeliveries with a later ``ingested_at``, types that
differ in case or spacing. Every journey job starts from :func:`dedupe_touchpoints` (latest
delivery wins) and :func:`journey_events` (rows whose journey key is known).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailspark.functions.keys import journey_key, normalise_type
from trailspark.sources.tables import TOUCHPOINT_COLUMNS

# Which delivery of an event wins: the latest ingestion, then the smallest event time, type,
# amount and label (nulls last); the key columns only make the choice total.
def delivery_order() -> list[Column]:
    return [
        F.col("ingested_at").desc_nulls_last(),
        F.col("event_ts").asc_nulls_last(),
        F.col("event_type").asc_nulls_last(),
        F.col("amount_net").asc_nulls_last(),
        F.col("target").asc_nulls_last(),
        F.col("use_case").asc_nulls_last(),
        F.col("company_id").asc_nulls_last(),
        F.col("telesales_campaign_id").asc_nulls_last(),
        F.col("person_id").asc_nulls_last(),
        F.col("campaign_id").asc_nulls_last(),
        F.col("primary_key").asc_nulls_last(),
    ]

DEDUPED_COLUMNS = TOUCHPOINT_COLUMNS + ["journey_key"]


def with_journey_key(touchpoints: DataFrame) -> DataFrame:
    """Touchpoints as delivered plus their journey key (null when a key part is null)."""
    return touchpoints.withColumn("journey_key", journey_key())


def counting_order() -> list[Column]:
    """Latest ingestion first, then the smallest type; the rest only makes the choice total."""
    rest = [c for c in delivery_order()[1:]]
    return [delivery_order()[0], F.col("event_type").asc_nulls_last()] + rest


def latest_delivery(touchpoints: DataFrame, order=None, keys: list[str] | None = None) -> DataFrame:
    """One raw row per ``event_id``: the delivery that wins under :func:`delivery_order`.

    One shuffle on ``event_id``; an event is delivered only a handful of times, so no
    partition of this window can grow with the skew of journeys. Rows that are already dealt by something that
    follows from the event's id stay where they are, if ``keys`` names it before ``event_id``.
    """
    w = Window.partitionBy(*(keys or ["event_id"])).orderBy(*(order or delivery_order)())
    return (
        touchpoints.withColumn("_delivery_rank", F.row_number().over(w))
        .where(F.col("_delivery_rank") == 1)
        .drop("_delivery_rank")
    )


def dedupe_touchpoints(touchpoints: DataFrame) -> DataFrame:
    """One row per event: latest delivery, trimmed lower-case type, and the journey key.

    Idempotent: applied to its own output it changes nothing, and added repeats of input rows
    change nothing.
    """
    kept = latest_delivery(touchpoints.select(*TOUCHPOINT_COLUMNS))
    return kept.withColumn("event_type", normalise_type("event_type")).withColumn(
        "journey_key", journey_key()
    ).select(*DEDUPED_COLUMNS)


def journey_events(touchpoints: DataFrame, drop_null_type: bool = False) -> DataFrame:
    """Deduplicated events that belong to a known journey (null key parts dropped)."""
    events = dedupe_touchpoints(touchpoints).where(F.col("journey_key").isNotNull())
    if drop_null_type:
        events = events.where(F.col("event_type").isNotNull())
    return events


def cohort_keys(cohort_members: DataFrame) -> DataFrame:
    """The (use_case, journey_key) of the cohort, for semi joins: repeated keys may stay."""
    return cohort_members.select("use_case", "journey_key").where(
        F.col("journey_key").isNotNull() & F.col("use_case").isNotNull()
    )


def cohort_events(touchpoints: DataFrame, cohort_members: DataFrame) -> DataFrame:
    """Touchpoints as delivered (repeats kept) whose journey is in the cohort, with journey_key.

    A left semi join: a cohort key listed twice cannot multiply rows, and a null key matches
    nothing. Only the cohort's keys are held, in a hash table per partition, and events stream past it: a
    sort-merge join would sort all events of a long journey in one task. Spark splits skewed partitions only where nothing
    after it groups by journey, so counts by journey are taken first and joined by :func:`of_cohort`.
    """
    keyed = with_journey_key(touchpoints.select(*TOUCHPOINT_COLUMNS))
    return keyed.join(cohort_keys(cohort_members).hint("shuffle_hash"), ["use_case", "journey_key"], "left_semi").select(
        *DEDUPED_COLUMNS
    )


def of_cohort(journeys: DataFrame, cohort_members: DataFrame) -> DataFrame:
    """The rows of a per-journey table whose journey is in the cohort.

    A plain join with the distinct keys: Spark would move a semi join in front of the aggregation that made
    the table, and then all events of a long journey would meet in one task.
    """
    return journeys.join(cohort_keys(cohort_members).distinct(), ["use_case", "journey_key"])


def deduped_cohort_events(touchpoints: DataFrame, cohort_members: DataFrame) -> DataFrame:
    """Deduplicated journey events restricted to cohort journeys."""
    return journey_events(touchpoints).join(
        cohort_keys(cohort_members), ["use_case", "journey_key"], "left_semi"
    )
