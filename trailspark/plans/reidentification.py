"""A check before synthetic journeys are released: does one of them retell a real customer's journey?

A synthetic journey with the same event types in the same order as exactly one real journey points at that
customer, whatever its amounts and times. Such journeys are held back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trailspark.functions.keys import normalise_type
from trailspark.operators import events as ev
from trailspark.operators.journey_order import journey_order
from trailspark.operators.ranking import ordered_index
from trailspark.plans.event_sql import DEDUPED_EVENTS_CTE
from trailspark.sources import sinks
from trailspark.sources.tables import cohort_members, synthetic_journeys, touchpoints

SYNTHETIC_KEYS = ["use_case", "target", "customer_id"]
SEQUENCE = ["n_events", "code_a", "code_b"]

AUDIT_SYNTHETIC_REIDENTIFICATION_SQL = DEDUPED_EVENTS_CTE + """,
actual AS (SELECT use_case, journey_key, list(event_type ORDER BY event_ts NULLS LAST, event_id) AS types FROM ev
         WHERE event_type IS NOT NULL AND (use_case, journey_key) IN (SELECT (use_case, journey_key) FROM cohort_members)
         GROUP BY ALL),
known AS (SELECT use_case, types, count(*) AS n FROM actual GROUP BY ALL),
made AS (SELECT use_case, target, customer_id, count(*) AS n_events,
                list(lower(trim(event_type)) ORDER BY date NULLS LAST, row_id, event_type) AS types
         FROM synthetic_journeys GROUP BY use_case, target, customer_id)
SELECT m.use_case, m.target, m.customer_id, m.n_events, coalesce(k.n, 0) AS n_matches, coalesce(k.n, 0) = 1 AS singled_out
FROM made m LEFT JOIN known k ON m.use_case = k.use_case AND m.types = k.types"""


def type_sequences(events: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """Per journey, its number of events and a 128-bit code of its event types in order.

    The code sums up a hash of each event's place and type, so a journey is never gathered in one task.
    """
    placed = ordered_index(events, keys, order, "place")
    codes = [F.sum(F.xxhash64(F.lit(salt), "place", "event_type").cast("decimal(38,0)")) for salt in (1, 2)]
    return placed.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_events"), codes[0].alias("code_a"), codes[1].alias("code_b"))


def match_sequences(synthetic: DataFrame, real: DataFrame) -> DataFrame:
    """Synthetic journeys with the number of real ones of their use case that have the same sequence."""
    known = real.groupBy("use_case", *SEQUENCE).agg(F.count(F.lit(1)).alias("n"))
    n_matches = F.coalesce("n", F.lit(0)).cast("long")
    return synthetic.join(known, ["use_case", *SEQUENCE], "left").select(
        *SYNTHETIC_KEYS, "n_events", n_matches.alias("n_matches"), (n_matches == 1).alias("singled_out"))


def audit_synthetic_reidentification(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the synthetic log without the journeys that single out a real one, ``released_events``, and the
    ``audit`` of all synthetic journeys; returns the audit."""
    log = synthetic_journeys(spark, tables_dir)
    real = ev.deduped_cohort_events(touchpoints(spark, tables_dir), cohort_members(spark, tables_dir))
    synthetic = log.withColumn("event_type", normalise_type("event_type"))
    audit = sinks.stage(spark, match_sequences(
        type_sequences(synthetic, SYNTHETIC_KEYS, [F.col("date").asc_nulls_last(), F.col("row_id"), F.col("event_type")]),
        type_sequences(real.where("event_type is not null"), ["use_case", "journey_key"], journey_order())), "synthetic-audit")
    held = audit.where("singled_out").select(*[F.col(c).alias(f"held_{c}") for c in SYNTHETIC_KEYS])
    same = [F.col(c).eqNullSafe(F.col(f"held_{c}")) for c in SYNTHETIC_KEYS]
    return sinks.write_tables(
        spark, {"released_events": log.join(held, same, "left_anti"), "audit": audit}, out_dir, "synthetic-audit")["audit"]
