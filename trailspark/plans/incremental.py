"""A per-journey cutoff table kept current by merging batches of touchpoints.

Each batch is merged into an :class:`~trailspark.streaming.event_store.EventStore` (one row per
event, latest delivery); the journeys a batch touches, through new events or through replaced
deliveries, get their cutoff rows recomputed from the store, together with the merge or not at all. The
result does not depend on how rows are split into batches. Merged batches are recorded with their id, and a
rerun skips them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailspark.operators.journey_order import order_struct
from trailspark.streaming.event_store import EventStore, Summary
from trailspark.streaming.touchpoint_streams import deduped_view


def journey_cutoffs(events: DataFrame) -> DataFrame:
    """Per journey: last event time, label of its first row with a label, distinct events."""
    return events.where(F.col("journey_key").isNotNull()).groupBy("use_case", "journey_key").agg(
        F.max("event_ts").alias("last_event_ts"),
        F.min_by(F.col("target"), F.when(F.col("target").isNotNull(), order_struct())).alias("target"),
        F.count(F.lit(1)).alias("n_events"),
    )


CUTOFFS = Summary("cutoffs", ("use_case", "journey_key"),
                  "use_case string, journey_key string, last_event_ts timestamp_ntz, target int, n_events long",
                  deduped_view, journey_cutoffs)


class CutoffTable:
    def __init__(self, spark: SparkSession, state_dir: str, buckets: int = 64):
        self.store = EventStore(spark, f"{state_dir.rstrip('/')}/store", CUTOFFS, buckets)

    def merge(self, batch: DataFrame, batch_id: str) -> bool:
        """Merge one batch; returns False when the batch was merged before."""
        if self.store.is_merged(batch_id):
            return False
        self.store.merge(batch, batch_id)
        return True

    def read(self) -> DataFrame:
        return self.store.read_summary()
