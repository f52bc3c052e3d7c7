"""Journey analytics: lengths, first appearances, transitions, timelines, graphs and Sankey links.

Inputs are deduplicated journey events (:func:`trailspark.operators.events.journey_events`):
``use_case, journey_key, event_id, event_type, event_ts, amount_net, target``. Journey order is
``event_ts`` ascending with nulls last, then ``event_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trailspark.functions.keys import nan_to_null
from trailspark.operators.journey_order import journey_order, order_struct, with_next_event
from trailspark.operators.ranking import ordered_index

KEYS = ["use_case", "journey_key"]


def events_per_customer(events: DataFrame) -> DataFrame:
    """Per journey: all its events and its ``contract_created`` events (partial aggregation)."""
    return events.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count_if(F.col("event_type") == "contract_created").alias("n_contracts"),
    )


def distinct_customers(events: DataFrame) -> DataFrame:
    """Each journey's first event and its rank of first appearance within the use case."""
    firsts = events.groupBy(*KEYS).agg(F.min(order_struct()).alias("_first"))
    firsts = firsts.select(*KEYS, F.col("_first.id").alias("first_event_id"),
                           F.col("_first.ts").alias("first_event_ts"))
    return ordered_index(
        firsts, ["use_case"],
        [F.col("first_event_ts").asc_nulls_last(), F.col("first_event_id").asc()],
        "first_seen_rank",
    ).select(*KEYS, "first_event_id", "first_event_ts", "first_seen_rank")


def next_event(events: DataFrame) -> DataFrame:
    """Every event with the type of its journey's next event (null for the last)."""
    return with_next_event(events.select(*KEYS, "event_id", "event_type", "event_ts"), KEYS)


def transitions(events: DataFrame) -> DataFrame:
    """Consecutive typed pairs: ``use_case, journey_key, event_type, next_event_type``."""
    nxt = with_next_event(events.select(*KEYS, "event_id", "event_type", "event_ts"), KEYS)
    return nxt.where(F.col("event_type").isNotNull() & F.col("next_event_type").isNotNull())


def transition_counts(events: DataFrame) -> DataFrame:
    """Per use case, how often one type directly follows another (self-transitions included)."""
    return transitions(events).groupBy("use_case", "event_type", "next_event_type").agg(
        F.count(F.lit(1)).alias("n")
    )


def customer_transitions(events: DataFrame) -> DataFrame:
    """Per journey, the weighted edges of its transition graph."""
    return (
        transitions(events)
        .groupBy(*KEYS, F.col("event_type").alias("source"), F.col("next_event_type").alias("target"))
        .agg(F.count(F.lit(1)).alias("weight"))
    )


def journey_labels(events: DataFrame) -> DataFrame:
    """A journey's label: the target of its first row in journey order with a non-null target."""
    return (
        events.where(F.col("target").isNotNull())
        .groupBy(*KEYS)
        .agg(F.min_by("target", order_struct()).alias("target"))
    )


def transition_counts_by_target(events: DataFrame) -> DataFrame:
    """Transition counts per use case and journey label, with each pair's share of its label."""
    labels = journey_labels(events)
    per_journey = customer_transitions(events)
    counts = (
        per_journey.withColumnRenamed("target", "next_event_type").withColumnRenamed("source", "event_type")
        .join(labels, KEYS)
        .groupBy("use_case", "target", "event_type", "next_event_type")
        .agg(F.sum("weight").alias("n"))
    )
    total = Window.partitionBy("use_case", "target")
    return counts.withColumn("share", F.col("n") / F.sum("n").over(total)).select(
        "use_case", "target", "event_type", "next_event_type", "n", "share"
    )


def journey_graph_nodes(edges: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Nodes of each journey graph: every type that is a source or target of a counted edge."""
    nodes = edges.select(*KEYS, F.col("source").alias("event_type")).union(
        edges.select(*KEYS, F.col("target").alias("event_type"))
    ).distinct()
    return with_groups(nodes, taxonomy).select(*KEYS, "event_type", "event_group", "colour")


def journey_sankey_links(edges: DataFrame) -> DataFrame:
    """Sankey links: edges with the source and target index among the journey's sorted labels."""
    # A journey has at most as many labels as event types, so this window stays small.
    journey = Window.partitionBy(*KEYS)
    labels = F.array_sort(F.array_union(F.collect_set("source").over(journey), F.collect_set("target").over(journey)))
    indexes = [(F.array_position("_labels", F.col(end)) - 1).cast("int").alias(f"{end}_index") for end in ("source", "target")]
    return edges.withColumn("_labels", labels).select(*KEYS, "source", "target", *indexes, F.col("weight").alias("value"))


def with_groups(df: DataFrame, taxonomy: DataFrame, type_col: str = "event_type") -> DataFrame:
    """Attach event_group and colour; unknown types get nulls. The taxonomy is a fixed small table."""
    tax = taxonomy.select(F.col("event_type").alias("_tax_type"), "event_group", "colour")
    return df.join(F.broadcast(tax), F.col(type_col) == F.col("_tax_type"), "left").drop("_tax_type")


def journey_timeline(events: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Every typed event with group, colour and lane (types numbered by first appearance)."""
    typed = events.where(F.col("event_type").isNotNull())
    firsts = typed.groupBy(*KEYS, "event_type").agg(F.min(order_struct()).alias("_first"))
    # At most one row per journey and type, so the per-journey window is small even for the
    # largest journey.
    lanes = firsts.select(
        *KEYS, "event_type",
        (F.dense_rank().over(Window.partitionBy(*KEYS).orderBy("_first")) - 1).cast("int").alias("lane"),
    )
    out = typed.select(*KEYS, "event_id", "event_ts", "event_type").join(lanes, KEYS + ["event_type"])
    return with_groups(out, taxonomy).select(
        *KEYS, "event_id", "event_ts", "event_type", "event_group", "colour", "lane"
    )


def customer_event_summary(events: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Per journey and type: count, summed amount (0 if none), first and last event time."""
    typed = events.where(F.col("event_type").isNotNull())
    summary = typed.groupBy(*KEYS, "event_type").agg(
        F.count(F.lit(1)).alias("event_count"),
        F.coalesce(F.sum(nan_to_null("amount_net")), F.lit(0.0)).alias("event_sum"),
        F.min("event_ts").alias("first_event"),
        F.max("event_ts").alias("last_event"),
    )
    return with_groups(summary, taxonomy).select(
        *KEYS, "event_type", "event_group", "event_count", "event_sum", "first_event", "last_event"
    )


BANDS = [  # (band, lowest contracts, highest contracts or None, positions kept)
    ("one", 1, 1, (0, 1)),
    ("mid", 5, 10, (0, 2)),
    ("many", 51, None, (0, 3)),
]


def representative_customers(events: DataFrame) -> DataFrame:
    """Up to six example journeys per use case, picked by their number of contracts."""
    counts = events_per_customer(events).where(F.col("n_contracts") >= 1)
    band = None
    for name, lo, hi, _ in BANDS:
        cond = F.col("n_contracts") >= lo
        if hi is not None:
            cond = cond & (F.col("n_contracts") <= hi)
        band = F.when(cond, F.lit(name)) if band is None else band.when(cond, F.lit(name))
    banded = counts.withColumn("band", band).where(F.col("band").isNotNull())
    w = Window.partitionBy("use_case", "band").orderBy(F.col("n_contracts").desc(), F.col("journey_key").asc())
    max_pos = max(max(p) for *_, p in BANDS)
    # A bound on the plain row number lets Spark keep only the leading rows per group before shuffling.
    leading = banded.withColumn("_n", F.row_number().over(w)).where(F.col("_n") <= max_pos + 1)
    ranked = leading.withColumn("position", (F.col("_n") - 1).cast("int"))
    keep = None
    for name, _, _, positions in BANDS:
        cond = (F.col("band") == name) & F.col("position").isin(*positions)
        keep = cond if keep is None else keep | cond
    return ranked.where(keep).select("use_case", "band", "position", "journey_key", "n_contracts")


def live_journey_extract(events: DataFrame, picks: DataFrame) -> DataFrame:
    """Full time-ordered history of the picked journeys, numbered from 1."""
    picked = events.join(F.broadcast(picks.select(*KEYS, "band", "position")), KEYS)
    return ordered_index(picked, KEYS, journey_order(), "seq").select(
        *KEYS, "band", "position", "seq", "event_id", "event_type", "event_ts", "amount_net"
    )


def monthly_group_activity(events: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Per use case, month and event group: events, active journeys and net amount."""
    dated = with_groups(events.where(F.col("event_ts").isNotNull()), taxonomy).withColumn(
        "year_month", F.date_format("event_ts", "yyyy-MM")
    )
    return dated.groupBy("use_case", "year_month", "event_group").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count_distinct("journey_key").alias("n_journeys"),
        F.coalesce(F.sum(nan_to_null("amount_net")), F.lit(0.0)).alias("amount_sum"),
    )


def journey_lengths(events: DataFrame) -> DataFrame:
    return events_per_customer(events).select(*KEYS, "n_events")
