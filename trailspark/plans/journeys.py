"""Journey jobs over the touchpoint log: each takes ``(spark, tables_dir)`` and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailspark.operators import events as ev
from trailspark.operators import journeys as jr
from trailspark.plans.event_sql import DEDUPED_EVENTS_CTE
from trailspark.session import new_scratch_dir
from trailspark.sources import sinks
from trailspark.sources.tables import cohort_members, event_taxonomy, touchpoints


def _events(spark: SparkSession, tables_dir: str, drop_null_type: bool = False) -> DataFrame:
    return ev.journey_events(touchpoints(spark, tables_dir), drop_null_type=drop_null_type)


def dedupe_touchpoints(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write one row per event, table ``events``: latest delivery, normalised type, journey key. Returns it."""
    events = ev.dedupe_touchpoints(touchpoints(spark, tables_dir))
    return sinks.write_tables(spark, {"events": events}, out_dir, "deduped-events")["events"]


def events_per_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    events = _events(spark, tables_dir)
    return jr.events_per_customer(events)


def distinct_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    events = _events(spark, tables_dir)
    return jr.distinct_customers(events)


def next_event(spark: SparkSession, tables_dir: str) -> DataFrame:
    events = _events(spark, tables_dir)
    return jr.next_event(events)


def transition_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    events = _events(spark, tables_dir)
    return jr.transition_counts(events)


def customer_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    events = _events(spark, tables_dir)
    return jr.customer_transitions(events)


def cohort_transition_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transition counts of cohort journeys only."""
    events = ev.deduped_cohort_events(touchpoints(spark, tables_dir), cohort_members(spark, tables_dir))
    return jr.transition_counts(events)


def transition_counts_by_target(spark: SparkSession, tables_dir: str) -> DataFrame:
    events = _events(spark, tables_dir)
    return jr.transition_counts_by_target(events)


def journey_graph_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    events = _events(spark, tables_dir)
    return jr.journey_graph_nodes(jr.customer_transitions(events), event_taxonomy(spark, tables_dir))


def journey_sankey_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    events = _events(spark, tables_dir)
    return jr.journey_sankey_links(jr.customer_transitions(events))


def journey_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    events = _events(spark, tables_dir, drop_null_type=True)
    return jr.journey_timeline(events, event_taxonomy(spark, tables_dir))


def customer_journey_analytics(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The journey report job: writes the summary, timeline, graph and Sankey tables.

    Returns the summary: per journey and type, count, summed amount, first and last time, with group.
    The deduplicated events feed all outputs, so they are written once to a staging table in
    the shared checkpoint folder and read back, which also cuts the lineage.
    """
    taxonomy = event_taxonomy(spark, tables_dir)
    columns = [*jr.KEYS, "event_id", "event_type", "event_ts", "amount_net"]
    staged = sinks.stage(spark, _events(spark, tables_dir).select(columns), "journey-events")
    root = out_dir or new_scratch_dir(spark, "journey-report")
    edges = sinks.write_tables(spark, {"graph_edges": jr.customer_transitions(staged)}, root, "journey-report")["graph_edges"]
    return sinks.write_tables(spark, {
        "summary": jr.customer_event_summary(staged, taxonomy),
        "timeline": jr.journey_timeline(staged, taxonomy),
        "graph_nodes": jr.journey_graph_nodes(edges, taxonomy),
        "sankey_links": jr.journey_sankey_links(edges),
    }, root, "journey-report")["summary"]


def representative_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    events = _events(spark, tables_dir)
    return jr.representative_customers(events)


def live_journey_extract(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the representative journeys' events in time order, table ``picked_events``, and return them."""
    events = sinks.stage(spark, _events(spark, tables_dir), "journey-events")
    order = ["use_case", "journey_key", "seq"]
    picked = jr.live_journey_extract(events, jr.representative_customers(events))
    ordered = picked.repartitionByRange(*order).sortWithinPartitions(*order)
    return sinks.write_tables(spark, {"picked_events": ordered}, out_dir, "picked-events")["picked_events"]


def monthly_group_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = touchpoints(spark, tables_dir)
    return jr.monthly_group_activity(ev.dedupe_touchpoints(raw), event_taxonomy(spark, tables_dir))


# Reference SQL for the tests (DuckDB over views named like the tables).

DEDUPED_TOUCHPOINTS_SQL = DEDUPED_EVENTS_CTE + "SELECT * FROM deduped"

EVENTS_PER_CUSTOMER_SQL = DEDUPED_EVENTS_CTE + """
SELECT use_case, journey_key, count(*) AS n_events,
       count(*) FILTER (WHERE event_type = 'contract_created') AS n_contracts
FROM ev GROUP BY 1, 2"""

DISTINCT_CUSTOMERS_SQL = DEDUPED_EVENTS_CTE + """,
firsts AS (
  SELECT use_case, journey_key, event_id AS first_event_id, event_ts AS first_event_ts FROM (
    SELECT *, row_number() OVER (PARTITION BY use_case, journey_key
                                 ORDER BY event_ts ASC NULLS LAST, event_id) AS r FROM ev) WHERE r = 1)
SELECT *, row_number() OVER (PARTITION BY use_case
                             ORDER BY first_event_ts ASC NULLS LAST, first_event_id) AS first_seen_rank
FROM firsts"""

NEXT_EVENT_SQL = DEDUPED_EVENTS_CTE + """
SELECT use_case, journey_key, event_id, event_type, event_ts, next_event_type FROM ev_next"""

TRANSITION_COUNTS_SQL = DEDUPED_EVENTS_CTE + """
SELECT use_case, event_type, next_event_type, count(*) AS n FROM ev_next
WHERE event_type IS NOT NULL AND next_event_type IS NOT NULL GROUP BY 1, 2, 3"""

CUSTOMER_TRANSITIONS_SQL = DEDUPED_EVENTS_CTE + """
SELECT use_case, journey_key, event_type AS source, next_event_type AS target, count(*) AS weight
FROM ev_next WHERE event_type IS NOT NULL AND next_event_type IS NOT NULL GROUP BY 1, 2, 3, 4"""

COHORT_TRANSITION_COUNTS_SQL = DEDUPED_EVENTS_CTE.replace(
    "ev AS (SELECT * FROM deduped WHERE journey_key IS NOT NULL)",
    "ev AS (SELECT * FROM deduped d WHERE journey_key IS NOT NULL AND EXISTS ("
    "SELECT 1 FROM cohort_members c WHERE c.use_case = d.use_case AND c.journey_key = d.journey_key))",
) + """
SELECT use_case, event_type, next_event_type, count(*) AS n FROM ev_next
WHERE event_type IS NOT NULL AND next_event_type IS NOT NULL GROUP BY 1, 2, 3"""

TRANSITION_COUNTS_BY_TARGET_SQL = DEDUPED_EVENTS_CTE + """,
labels AS (
  SELECT use_case, journey_key, target FROM (
    SELECT *, row_number() OVER (PARTITION BY use_case, journey_key
                                 ORDER BY event_ts ASC NULLS LAST, event_id) AS r
    FROM ev WHERE target IS NOT NULL) WHERE r = 1),
counts AS (
  SELECT n.use_case, l.target, n.event_type, n.next_event_type, count(*) AS n
  FROM ev_next n JOIN labels l USING (use_case, journey_key)
  WHERE n.event_type IS NOT NULL AND n.next_event_type IS NOT NULL GROUP BY 1, 2, 3, 4)
SELECT *, n / sum(n) OVER (PARTITION BY use_case, target) AS share FROM counts"""

_EDGES = """,
edges AS (
  SELECT use_case, journey_key, event_type AS source, next_event_type AS target, count(*) AS weight
  FROM ev_next WHERE event_type IS NOT NULL AND next_event_type IS NOT NULL GROUP BY 1, 2, 3, 4),
nodes AS (
  SELECT use_case, journey_key, source AS event_type FROM edges
  UNION SELECT use_case, journey_key, target FROM edges)"""

JOURNEY_GRAPH_NODES_SQL = DEDUPED_EVENTS_CTE + _EDGES + """
SELECT n.use_case, n.journey_key, n.event_type, t.event_group, t.colour
FROM nodes n LEFT JOIN event_taxonomy t USING (event_type)"""

JOURNEY_SANKEY_LINKS_SQL = DEDUPED_EVENTS_CTE + _EDGES + """,
idx AS (SELECT *, CAST(row_number() OVER (PARTITION BY use_case, journey_key ORDER BY event_type) - 1 AS INT) AS i
        FROM nodes)
SELECT e.use_case, e.journey_key, e.source, e.target, s.i AS source_index, d.i AS target_index,
       e.weight AS value
FROM edges e
JOIN idx s ON s.use_case = e.use_case AND s.journey_key = e.journey_key AND s.event_type = e.source
JOIN idx d ON d.use_case = e.use_case AND d.journey_key = e.journey_key AND d.event_type = e.target"""

JOURNEY_TIMELINE_SQL = DEDUPED_EVENTS_CTE + """,
typed AS (SELECT * FROM ev WHERE event_type IS NOT NULL),
ordered AS (
  SELECT *, row_number() OVER (PARTITION BY use_case, journey_key
                               ORDER BY event_ts ASC NULLS LAST, event_id) AS pos FROM typed),
first_pos AS (SELECT use_case, journey_key, event_type, min(pos) AS p FROM ordered GROUP BY 1, 2, 3),
lanes AS (SELECT use_case, journey_key, event_type,
                 CAST(dense_rank() OVER (PARTITION BY use_case, journey_key ORDER BY p) - 1 AS INT) AS lane
          FROM first_pos)
SELECT o.use_case, o.journey_key, o.event_id, o.event_ts, o.event_type, t.event_group, t.colour, l.lane
FROM typed o JOIN lanes l USING (use_case, journey_key, event_type)
LEFT JOIN event_taxonomy t USING (event_type)"""

CUSTOMER_JOURNEY_ANALYTICS_SQL = DEDUPED_EVENTS_CTE + """
SELECT use_case, journey_key, event_type, t.event_group, count(*) AS event_count,
       coalesce(sum(CASE WHEN isnan(amount_net) THEN NULL ELSE amount_net END), 0) AS event_sum,
       min(event_ts) AS first_event, max(event_ts) AS last_event
FROM ev LEFT JOIN event_taxonomy t USING (event_type)
WHERE event_type IS NOT NULL GROUP BY ALL"""

_PICKS = """,
counts AS (SELECT use_case, journey_key,
                  count(*) FILTER (WHERE event_type = 'contract_created') AS n_contracts
           FROM ev GROUP BY 1, 2),
banded AS (SELECT *, CASE WHEN n_contracts = 1 THEN 'one'
                          WHEN n_contracts BETWEEN 5 AND 10 THEN 'mid'
                          WHEN n_contracts > 50 THEN 'many' END AS band
           FROM counts WHERE n_contracts >= 1),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY use_case, band
                                             ORDER BY n_contracts DESC, journey_key) - 1 AS INT) AS position
           FROM banded WHERE band IS NOT NULL),
picks AS (SELECT use_case, band, position, journey_key, n_contracts FROM ranked
          WHERE (band = 'one' AND position IN (0, 1)) OR (band = 'mid' AND position IN (0, 2))
             OR (band = 'many' AND position IN (0, 3)))"""

REPRESENTATIVE_CUSTOMERS_SQL = DEDUPED_EVENTS_CTE + _PICKS + "\nSELECT * FROM picks"

LIVE_JOURNEY_EXTRACT_SQL = DEDUPED_EVENTS_CTE + _PICKS + """
SELECT e.use_case, e.journey_key, p.band, p.position,
       row_number() OVER (PARTITION BY e.use_case, e.journey_key
                          ORDER BY e.event_ts ASC NULLS LAST, e.event_id) AS seq,
       e.event_id, e.event_type, e.event_ts, e.amount_net
FROM ev e JOIN picks p USING (use_case, journey_key)"""

MONTHLY_GROUP_ACTIVITY_SQL = DEDUPED_EVENTS_CTE + """
SELECT use_case, strftime(event_ts, '%Y-%m') AS year_month, t.event_group, count(*) AS n_events,
       count(DISTINCT journey_key) AS n_journeys,
       coalesce(sum(CASE WHEN isnan(amount_net) THEN NULL ELSE amount_net END), 0) AS amount_sum
FROM deduped LEFT JOIN event_taxonomy t USING (event_type)
WHERE event_ts IS NOT NULL GROUP BY ALL"""
