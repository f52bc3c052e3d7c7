import pytest

from trailspark.operators import journey_order
from trailspark.plans import journeys as pj
from trailspark.sources.sinks import stage
from trailspark.testing import assert_same_rows, duckdb_frame

CASES = [
    (pj.dedupe_touchpoints, pj.DEDUPED_TOUCHPOINTS_SQL),
    (pj.events_per_customer, pj.EVENTS_PER_CUSTOMER_SQL),
    (pj.distinct_customers, pj.DISTINCT_CUSTOMERS_SQL),
    (pj.next_event, pj.NEXT_EVENT_SQL),
    (pj.transition_counts, pj.TRANSITION_COUNTS_SQL),
    (pj.customer_transitions, pj.CUSTOMER_TRANSITIONS_SQL),
    (pj.cohort_transition_counts, pj.COHORT_TRANSITION_COUNTS_SQL),
    (pj.transition_counts_by_target, pj.TRANSITION_COUNTS_BY_TARGET_SQL),
    (pj.journey_graph_nodes, pj.JOURNEY_GRAPH_NODES_SQL),
    (pj.journey_sankey_links, pj.JOURNEY_SANKEY_LINKS_SQL),
    (pj.journey_timeline, pj.JOURNEY_TIMELINE_SQL),
    (pj.customer_journey_analytics, pj.CUSTOMER_JOURNEY_ANALYTICS_SQL),
    (pj.representative_customers, pj.REPRESENTATIVE_CUSTOMERS_SQL),
    (pj.live_journey_extract, pj.LIVE_JOURNEY_EXTRACT_SQL),
    (pj.monthly_group_activity, pj.MONTHLY_GROUP_ACTIVITY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_reference_sql(spark, request, which, job, sql):
    tables = request.getfixturevalue(which)
    assert_same_rows(job(spark, tables), duckdb_frame(tables, sql))


def test_a_long_journey_spreads_over_ranges(spark, monkeypatch):
    """One journey with most events fills many ranges, and no pair is lost between them or between batches."""
    rows = [("print", "long" if i % 10 else f"j{i % 70}", None if i % 97 == 0 else i // 3, i, f"t{i % 7}") for i in range(6000)]
    events = spark.createDataFrame(rows, "use_case string, journey_key string, at long, event_id long, event_type string").selectExpr(
        "use_case", "journey_key", "event_id", "event_type", "timestamp_ntz'2021-01-01' + make_dt_interval(0, 0, 0, at) event_ts")
    ranges = []
    monkeypatch.setattr(journey_order, "stage", lambda spark, df, purpose: ranges.append(stage(spark, df, purpose)) or ranges[-1])
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.shuffle.partitions": "12",
                "spark.sql.execution.arrow.maxRecordsPerBatch": "50"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        found = {r.event_id: r.next_event_type for r in journey_order.with_next_event(events).collect()}
        parts = ranges[0].where("journey_key = 'long'").groupBy("_range").count().collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    ordered = sorted(rows, key=lambda r: (r[1], r[2] is None, r[2] or 0, r[3]))
    assert found == {a[3]: b[4] if b and a[1] == b[1] else None for a, b in zip(ordered, [*ordered[1:], None])}
    assert len(parts) > 6 and max(r["count"] for r in parts) < 1500


def test_transitions_sum_law(spark, odd_dir):
    """Per use case: transitions = rows - journeys - consecutive pairs touching a null type."""
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from trailspark.operators import events as ev
    from trailspark.sources.tables import touchpoints

    events = ev.journey_events(touchpoints(spark, odd_dir))
    w = Window.partitionBy("use_case", "journey_key").orderBy(F.col("event_ts").asc_nulls_last(), "event_id")
    pairs = events.select(
        "use_case", "event_type",
        F.lead("event_type").over(w).alias("nxt"),
        F.lead(F.lit(1)).over(w).isNotNull().alias("has_next"),
    ).where("has_next")
    null_pairs = dict(pairs.where(F.col("event_type").isNull() | F.col("nxt").isNull()).groupBy("use_case").count().collect())
    rows = dict(events.groupBy("use_case").count().collect())
    journeys = dict(events.groupBy("use_case").agg(F.countDistinct("journey_key")).collect())
    counts = dict(pj.transition_counts(spark, odd_dir).groupBy("use_case").agg(F.sum("n")).collect())
    for uc, n in counts.items():
        assert n == rows[uc] - journeys[uc] - null_pairs.get(uc, 0)


def test_sankey_links_shuffle_their_edges_once(spark):
    from trailspark.operators.journeys import journey_sankey_links

    edges = spark.createDataFrame([("print", "a", "x", "y", 2), ("print", "a", "b", "x", 1), ("print", "b", "y", "y", 3)],
                                  "use_case string, journey_key string, source string, target string, weight long")
    links = journey_sankey_links(edges)
    assert links._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert sorted(tuple(r) for r in links.collect()) == [
        ("print", "a", "b", "x", 0, 1, 1), ("print", "a", "x", "y", 1, 2, 2), ("print", "b", "y", "y", 0, 0, 3)]
