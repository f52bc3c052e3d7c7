"""Jobs that publish tables: what they write equals what the reference SQL gives."""

import os

import pytest

from trailspark.plans import fidelity, fines, journeys, profiles, synthesis
from trailspark.sources.sinks import read_csv
from trailspark.testing import assert_same_rows, duckdb_frame

CASES = [
    (fines.clean_fine_register, {"register": fines.CLEAN_FINE_REGISTER_SQL}),
    (fines.fines_breakdown, {
        "by_year": fines.FINES_BY_YEAR_SQL, "by_country": fines.FINES_BY_COUNTRY_SQL, "by_type": fines.FINES_BY_TYPE_SQL,
        "by_article": fines.FINES_BY_ARTICLE_SQL, "breakdown": fines.FINES_BREAKDOWN_SQL, "overview": fines.FINES_OVERVIEW_SQL,
        "tail_means": fines.FINES_TAIL_MEANS_SQL, "top_fines": fines.TOP_FINES_SQL,
        "top_fines_per_article": fines.TOP_FINES_PER_ARTICLE_SQL, "top_articles_by_sum": fines.TOP_ARTICLES_BY_SUM_SQL}),
    (journeys.dedupe_touchpoints, {"events": journeys.DEDUPED_TOUCHPOINTS_SQL}),
    (journeys.customer_journey_analytics, {
        "summary": journeys.CUSTOMER_JOURNEY_ANALYTICS_SQL, "timeline": journeys.JOURNEY_TIMELINE_SQL,
        "graph_nodes": journeys.JOURNEY_GRAPH_NODES_SQL, "graph_edges": journeys.CUSTOMER_TRANSITIONS_SQL,
        "sankey_links": journeys.JOURNEY_SANKEY_LINKS_SQL}),
    (journeys.live_journey_extract, {"picked_events": journeys.LIVE_JOURNEY_EXTRACT_SQL}),
    (fidelity.fidelity_report, {"fidelity": fidelity.FIDELITY_REPORT_SQL}),
    (profiles.training_data_audit, {"audit": profiles.TRAINING_DATA_AUDIT_SQL}),
    (synthesis.prepare_cohort_events, {
        "profile": profiles.EVENT_LOG_PROFILE_SQL,
        "label_counts": "SELECT use_case, target, count(*) AS n_rows FROM (" + synthesis.PREPARE_COHORT_EVENTS_SQL
                        + ") WHERE target IN (0, 1) GROUP BY ALL"}),
    (synthesis.publish_synthetic_events, {"cutoff_dates": synthesis.CUSTOMER_CUTOFF_DATES_SQL}),
    (synthesis.validate_touchpoints, {
        "events": "SELECT * EXCLUDE (reasons, valid) FROM (" + synthesis.VALIDATE_TOUCHPOINTS_SQL + ") WHERE valid",
        "quarantine": "SELECT * EXCLUDE (valid) FROM (" + synthesis.VALIDATE_TOUCHPOINTS_SQL + ") WHERE NOT valid"}),
]


@pytest.mark.parametrize("job, tables", CASES, ids=[job.__name__ for job, _ in CASES])
def test_written_tables_match_reference_sql(spark, odd_dir, scratch, job, tables):
    result = job(spark, odd_dir, scratch)
    assert len(result.columns) > 0
    for name, sql in tables.items():
        assert_same_rows(spark.read.parquet(os.path.join(scratch, name)), duckdb_frame(odd_dir, sql))


def test_published_events_are_written_by_type(spark, odd_dir, scratch):
    merged = synthesis.publish_synthetic_events(spark, odd_dir, scratch)
    written = read_csv(spark, os.path.join(scratch, "by_event_type"))
    assert {tuple(r) for r in written.groupBy("use_case", "event_type").count().collect()} == {
        tuple(r) for r in merged.groupBy("use_case", "event_type").count().collect()}


def test_picked_events_are_written_in_order(spark, odd_dir, scratch):
    journeys.live_journey_extract(spark, odd_dir, scratch)
    folder = os.path.join(scratch, "picked_events")
    rows = [(r.use_case, r.journey_key, r.seq) for f in sorted(os.listdir(folder)) if f.startswith("part-")
            for r in spark.read.parquet(os.path.join(folder, f)).collect()]
    assert rows == sorted(rows) and rows
