"""Cohort preparation, the event generator and publishing of synthetic logs.

Each query function takes ``(spark, tables_dir)``; those with an ``out_dir`` also write their outputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailspark.operators import events as ev
from trailspark.operators import flow
from trailspark.operators import profile as pr
from trailspark.operators import synthesis as syn
from trailspark.operators import synthetic_log as sl
from trailspark.operators.validation import validate_touchpoints as validate
from trailspark.plans.event_sql import COHORT_EVENTS_CTE
from trailspark.session import new_scratch_dir
from trailspark.sources import sinks
from trailspark.sources.tables import (
    TOUCHPOINT_COLUMNS, TOUCHPOINT_SCHEMA, USE_CASES, cohort_members, event_taxonomy, synthetic_journeys, touchpoints,
)


def _cohort_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.cohort_events(touchpoints(spark, tables_dir), cohort_members(spark, tables_dir))


def _real_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    lengths = syn.real_journey_lengths(ev.with_journey_key(touchpoints(spark, tables_dir)))
    return ev.of_cohort(lengths, cohort_members(spark, tables_dir))


def validate_touchpoints(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write valid rows to the table ``events`` and invalid ones, with reasons, to ``quarantine``; returns all, checked."""
    checked = sinks.stage(spark, validate(touchpoints(spark, tables_dir), event_taxonomy(spark, tables_dir)), "checked-touchpoints")
    sinks.write_tables(spark, {"events": checked.where("valid").drop("reasons", "valid"),
                               "quarantine": checked.where("NOT valid").drop("valid")}, out_dir, "validated-touchpoints")
    return checked


def prepare_cohort_events(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the cohort's events as one table per use case and label; returns the events of all labels.

    ``by_label`` holds the tables of labels 0 and 1, ``label_counts`` their row counts as read back, and
    ``profile`` the cohort's profile.
    """
    root = out_dir or new_scratch_dir(spark, "cohort-report")
    rows = sinks.stage(spark, _cohort_rows(spark, tables_dir), "cohort-events")
    counts = sinks.write_by_target(rows, f"{root.rstrip('/')}/by_label")
    sinks.write_tables(spark, {"label_counts": counts, "profile": pr.event_log_profile(pr.rows_per_journey(rows))}, root, "cohort-report")
    return rows


def split_events_by_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the cohort events as one table per use case and label, and count each as read back.

    All six tables are written, also those without rows.
    """
    root = new_scratch_dir(spark, "events-by-label")
    rows = _cohort_rows(spark, tables_dir)
    counts = {(r["use_case"], r["target"]): r["n_rows"] for r in sinks.write_by_target(rows, root).collect()}
    tables = [(use_case, label) for use_case in USE_CASES for label in (0, 1)]
    for use_case, label in tables:
        if (use_case, label) not in counts:
            sinks.write_parquet(rows.drop("use_case", "target").limit(0), f"{root}/use_case={use_case}/target={label}")
    return spark.createDataFrame([(*table, counts.get(table, 0)) for table in tables],
                                 "use_case string, target int, n_rows bigint")


def split_events_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the event log as one CSV table per use case and event type, and return what they hold."""
    rows = touchpoints(spark, tables_dir).select(*TOUCHPOINT_COLUMNS).where(F.col("event_type").isNotNull())
    return sinks.split_to_csv(rows, new_scratch_dir(spark, "events-by-type"), ["use_case", "event_type"], TOUCHPOINT_SCHEMA)


def segment_moments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return syn.segment_moments(_cohort_rows(spark, tables_dir))


def flow_training_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    return syn.flow_training_states(_cohort_rows(spark, tables_dir))


def bootstrap_journey_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    return syn.bootstrap_journey_lengths(_real_lengths(spark, tables_dir))


def fit_event_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flow.fit_event_flow(syn.flow_training_states(_cohort_rows(spark, tables_dir)))


class Generator:
    """The event generator's intermediate tables for one run (seed and customer counts fixed)."""

    def __init__(self, spark: SparkSession, tables_dir: str, seed: int = 42, customers=None,
                 epochs: int = 300, identity_flow: bool = False):
        rows = sinks.stage(spark, _cohort_rows(spark, tables_dir), "generator-cohort")
        seg_rows = syn.segment_rows(rows)
        self.seed = seed
        self.moments = syn.segment_moments(rows).persist()
        self.dictionary = syn.type_dictionary(seg_rows).persist()
        self.starts = syn.segment_starts(seg_rows)
        real = _real_lengths(spark, tables_dir)
        counts = syn.customers_like_real(real) if customers is None else customers
        self.lengths = syn.bootstrap_journey_lengths(real, counts, seed)
        states = syn.flow_training_states(rows)
        self.models = (flow.identity_models(self.moments) if identity_flow
                       else flow.fit_event_flow(states, epochs=epochs, seed=seed)).persist()
        self._events = None

    def events(self) -> DataFrame:
        if self._events is None:
            self._events = syn.explode_events(self.lengths)
        return self._events

    def latent(self) -> DataFrame:
        return syn.sample_latent_events(self.events(), self.moments, self.seed)

    def flowed(self) -> DataFrame:
        return flow.apply_event_flow(self.latent(), self.models)

    def decoded(self) -> DataFrame:
        return syn.decode_states(self.flowed(), self.dictionary, self.starts)

    def journeys(self) -> DataFrame:
        """The synthetic log: decoded events with a sampled amount each."""
        with_amounts = syn.sample_amounts(self.flowed(), self.moments, self.seed)
        return syn.decode_states(with_amounts, self.dictionary, self.starts, extra=["amount_net"])


def sample_latent_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Generator(spark, tables_dir, identity_flow=True).latent()


def apply_event_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Generator(spark, tables_dir).flowed()


def sample_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    gen = Generator(spark, tables_dir, identity_flow=True)
    return syn.sample_amounts(gen.events(), gen.moments, gen.seed)


def decode_synthetic_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Generator(spark, tables_dir).decoded()


def generate_synthetic_journeys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Generator(spark, tables_dir).journeys()


def publish_synthetic_events(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the synthetic log's labels and write it as one CSV table per use case and event type, ``by_event_type``,
    with the tables ``cutoff_dates`` and ``type_shares``. Returns the merged log."""
    root = out_dir or new_scratch_dir(spark, "published-events")
    merged = sinks.stage(spark, sl.merge_labels(synthetic_journeys(spark, tables_dir)), "synthetic-merged")
    sinks.write_by_event_type(merged, f"{root.rstrip('/')}/by_event_type")
    sinks.write_tables(spark, {"cutoff_dates": sl.customer_cutoff_dates(merged), "type_shares": pr.event_type_shares(merged)},
                       root, "published-events")
    return merged


def customer_cutoff_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sl.customer_cutoff_dates(sl.merge_labels(synthetic_journeys(spark, tables_dir)))


# Reference SQL for the tests (DuckDB).

PREPARE_COHORT_EVENTS_SQL = COHORT_EVENTS_CTE + "SELECT * FROM cohort_rows"

VALIDATE_TOUCHPOINTS_SQL = """
WITH r AS (
  SELECT t.*, list_sort(list_filter([
      CASE WHEN (use_case = 'telesales' AND (company_id IS NULL OR telesales_campaign_id IS NULL))
             OR (use_case = 'print' AND (person_id IS NULL OR campaign_id IS NULL))
             OR (use_case = 'webinar' AND primary_key IS NULL) THEN 'null_key' END,
      CASE WHEN event_type IS NULL OR lower(trim(event_type)) NOT IN (SELECT event_type FROM event_taxonomy)
           THEN 'bad_type' END,
      CASE WHEN event_ts IS NULL THEN 'null_ts' END,
      CASE WHEN event_ts < TIMESTAMP '2000-01-01' OR event_ts > ingested_at THEN 'bad_ts' END,
      CASE WHEN target IS NULL OR target NOT IN (0, 1) THEN 'bad_target' END,
      CASE WHEN isnan(amount_net) THEN 'bad_amount' END], lambda x: x IS NOT NULL)) AS reasons
  FROM touchpoints t)
SELECT *, len(reasons) = 0 AS valid FROM r"""

SEGMENT_MOMENTS_SQL = COHORT_EVENTS_CTE + """,
seg AS (SELECT * FROM cohort_rows WHERE target IN (0, 1) AND event_ts IS NOT NULL),
dict AS (SELECT use_case, target, event_type, row_number() OVER (PARTITION BY use_case, target ORDER BY event_type) - 1 AS code
         FROM (SELECT DISTINCT use_case, target, event_type FROM seg WHERE event_type IS NOT NULL)),
st AS (SELECT use_case, target, min(event_ts) AS start_ts FROM seg GROUP BY 1, 2),
coded AS (SELECT s.*, d.code, st.start_ts,
                 floor(epoch_us(s.event_ts - st.start_ts) / 86400000000)::BIGINT AS day_offset
          FROM seg s JOIN st USING (use_case, target) LEFT JOIN dict d USING (use_case, target, event_type))
SELECT use_case, target, min(start_ts) AS start_ts, avg(code) AS type_mean, stddev_samp(code) AS type_std,
       avg(day_offset) AS day_mean, stddev_samp(day_offset) AS day_std,
       avg(CASE WHEN isnan(amount_net) THEN NULL ELSE amount_net END) AS amount_mean,
       stddev_samp(CASE WHEN isnan(amount_net) THEN NULL ELSE amount_net END) AS amount_std
FROM coded GROUP BY 1, 2"""

FLOW_TRAINING_STATES_SQL = COHORT_EVENTS_CTE + """,
seg AS (SELECT * FROM cohort_rows WHERE target IN (0, 1) AND event_ts IS NOT NULL AND event_type IS NOT NULL),
dict AS (SELECT use_case, target, event_type,
                CAST(row_number() OVER (PARTITION BY use_case, target ORDER BY event_type) - 1 AS INTEGER) AS type_code
         FROM (SELECT DISTINCT use_case, target, event_type FROM seg)),
st AS (SELECT use_case, target, min(event_ts) AS start_ts FROM seg GROUP BY 1, 2)
SELECT s.use_case, s.target, d.type_code, s.event_type,
       CAST(floor(epoch_us(s.event_ts - st.start_ts) / 86400000000) AS INTEGER) AS day_offset, count(*) AS weight
FROM seg s JOIN st USING (use_case, target) JOIN dict d USING (use_case, target, event_type)
GROUP BY 1, 2, 3, 4, 5"""

PUBLISH_SYNTHETIC_EVENTS_SQL = """
SELECT row_id, use_case, target, CAST(target AS VARCHAR) || '_' || customer_id AS customer_id, event_type,
       event_time, date, amount_net
FROM synthetic_journeys"""

CUSTOMER_CUTOFF_DATES_SQL = """
SELECT use_case, CAST(target AS VARCHAR) || '_' || customer_id AS customer_id, max(date) AS date, max(target) AS target
FROM synthetic_journeys GROUP BY 1, 2"""
