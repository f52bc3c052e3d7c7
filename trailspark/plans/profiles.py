"""Profiling and audit jobs: each takes ``(spark, tables_dir)`` and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trailspark.operators import audit
from trailspark.operators import events as ev
from trailspark.operators import fidelity as fd
from trailspark.operators import journeys as jr
from trailspark.operators import profile as pr
from trailspark.plans.event_sql import COHORT_EVENTS_CTE, DEDUPED_EVENTS_CTE
from trailspark.sources import sinks
from trailspark.sources.tables import (
    FEATURE_COLUMNS, cohort_members, feature_rows, model_summaries, synthetic_journeys, touchpoints,
)


def event_log_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    journeys = pr.rows_per_journey(ev.with_journey_key(touchpoints(spark, tables_dir)))
    return pr.event_log_profile(ev.of_cohort(journeys, cohort_members(spark, tables_dir)))


def event_type_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pr.event_type_shares(ev.dedupe_touchpoints(touchpoints(spark, tables_dir)))


def event_type_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    shares = pr.event_type_shares(ev.dedupe_touchpoints(touchpoints(spark, tables_dir)))
    return pr.event_type_extremes(shares)


def journey_length_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    events = ev.journey_events(touchpoints(spark, tables_dir))
    return pr.journey_length_histogram(jr.journey_lengths(events))


def describe_synthetic_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pr.describe_columns(synthetic_journeys(spark, tables_dir), ["use_case", "target"],
                               ["event_time", "amount_net"])


def describe_cohort_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The real cohort log described like the synthetic one, per use case and label.

    Columns described: ``event_days`` (days since the fidelity origin, the scale the synthetic
    log's dates are compared on) and ``amount_net``. Set beside describe_synthetic_events, it shows
    where the generated segments drift from the real ones.
    """
    rows = ev.cohort_events(touchpoints(spark, tables_dir), cohort_members(spark, tables_dir)).select(
        "use_case", "target", fd.days_since_origin("event_ts").alias("event_days"), "amount_net")
    return pr.describe_columns(rows, ["use_case", "target"], ["event_days", "amount_net"])


def class_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.class_balance(feature_rows(spark, tables_dir))


def duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.duplicate_stats(feature_rows(spark, tables_dir)).select(
        "use_case", "split", "n_rows", "n_distinct", "dup_groups")


def heavy_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.duplicate_stats(feature_rows(spark, tables_dir)).select(
        "use_case", "split", "heavy_groups", "heavy_rows")


def flag_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.flag_duplicates(feature_rows(spark, tables_dir))


def duplicates_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.duplicates_report(feature_rows(spark, tables_dir))


def model_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.model_report(model_summaries(spark, tables_dir), feature_rows(spark, tables_dir))


def training_data_audit(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the audit of the training data, table ``audit``, and return it."""
    report = audit.training_data_audit(feature_rows(spark, tables_dir), model_summaries(spark, tables_dir))
    return sinks.write_tables(spark, {"audit": report}, out_dir, "training-audit")["audit"]


# Reference SQL for the tests (DuckDB).

EVENT_LOG_PROFILE_SQL = COHORT_EVENTS_CTE + """,
lens AS (SELECT use_case, journey_key, count(*) AS n FROM cohort_rows WHERE journey_key IS NOT NULL GROUP BY 1, 2),
spread AS (SELECT use_case, count(*) AS n_journeys, min(n) AS min_events, max(n) AS max_events,
                  avg(n) AS mean_events, median(n) AS median_events FROM lens GROUP BY 1),
rc AS (SELECT use_case, count(*) AS n_rows FROM cohort_rows GROUP BY 1)
SELECT rc.use_case, n_rows, coalesce(n_journeys, 0) AS n_journeys, min_events, max_events, mean_events,
       median_events
FROM rc LEFT JOIN spread USING (use_case)"""

EVENT_TYPE_SHARES_SQL = DEDUPED_EVENTS_CTE + """,
tot AS (SELECT use_case, count(*) AS a, count(event_type) AS t FROM deduped GROUP BY 1),
c AS (SELECT use_case, event_type, count(*) AS n FROM deduped WHERE event_type IS NOT NULL GROUP BY 1, 2)
SELECT c.use_case, event_type, n, 100.0 * n / t AS pct, n / a AS fraction_of_rows,
       CAST(row_number() OVER (PARTITION BY c.use_case ORDER BY n DESC, event_type) AS INTEGER) AS rank
FROM c JOIN tot USING (use_case)"""

EVENT_TYPE_EXTREMES_SQL = DEDUPED_EVENTS_CTE + """,
tot AS (SELECT use_case, count(event_type) AS t FROM deduped GROUP BY 1),
c AS (SELECT use_case, event_type, count(*) AS n FROM deduped WHERE event_type IS NOT NULL GROUP BY 1, 2),
s AS (SELECT c.*, 100.0 * n / t AS pct,
             row_number() OVER (PARTITION BY c.use_case ORDER BY n DESC, event_type) AS rm,
             row_number() OVER (PARTITION BY c.use_case ORDER BY n ASC, event_type) AS rl
      FROM c JOIN tot USING (use_case))
SELECT a.use_case, a.event_type AS most_type, a.n AS most_n, a.pct AS most_pct,
       b.event_type AS least_type, b.n AS least_n, b.pct AS least_pct
FROM s a JOIN s b ON a.use_case = b.use_case AND a.rm = 1 AND b.rl = 1"""

JOURNEY_LENGTH_HISTOGRAM_SQL = DEDUPED_EVENTS_CTE + """,
lens AS (SELECT use_case, journey_key, count(*) AS n FROM ev GROUP BY 1, 2),
b0 AS (SELECT use_case, min(n)::DOUBLE AS lo0, max(n)::DOUBLE AS hi0 FROM lens GROUP BY 1),
b AS (SELECT use_case, CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
             CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi FROM b0),
bw AS (SELECT *, (hi - lo) / 20 AS w FROM b),
binned AS (SELECT l.use_case, least(19, greatest(0, floor((l.n - bw.lo) / bw.w)))::INTEGER AS bin
           FROM lens l JOIN bw USING (use_case)),
cnt AS (SELECT use_case, bin, count(*) AS n FROM binned GROUP BY 1, 2),
grid AS (SELECT use_case, lo, w, unnest(range(0, 20))::INTEGER AS bin FROM bw)
SELECT g.use_case, g.bin, g.lo + g.bin * g.w AS bin_lo, g.lo + (g.bin + 1) * g.w AS bin_hi,
       coalesce(c.n, 0) AS n_journeys
FROM grid g LEFT JOIN cnt c USING (use_case, bin)"""

DESCRIBE_SYNTHETIC_EVENTS_SQL = """
WITH long AS (
  SELECT use_case, target, 'event_time' AS "column", CASE WHEN isnan(event_time) THEN NULL ELSE event_time END AS v
  FROM synthetic_journeys
  UNION ALL
  SELECT use_case, target, 'amount_net', CASE WHEN isnan(amount_net) THEN NULL ELSE amount_net END
  FROM synthetic_journeys)
SELECT use_case, target, "column", count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM long GROUP BY 1, 2, 3"""

DESCRIBE_COHORT_EVENTS_SQL = COHORT_EVENTS_CTE + """,
long AS (
  SELECT use_case, target, 'event_days' AS "column", epoch_us(event_ts - TIMESTAMP '2021-01-01') / 86400e6 AS v
  FROM cohort_rows
  UNION ALL
  SELECT use_case, target, 'amount_net', CASE WHEN isnan(amount_net) THEN NULL ELSE amount_net END
  FROM cohort_rows)
SELECT use_case, target, "column", count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM long GROUP BY 1, 2, 3"""

_VECTOR = ", ".join(FEATURE_COLUMNS)

_VECTOR_STATS = f"""
WITH vc AS (SELECT use_case, split, {_VECTOR}, count(*) AS copies FROM feature_rows GROUP BY ALL),
st AS (SELECT use_case, split, sum(copies)::BIGINT AS n_rows, count(*) AS n_distinct,
              count(*) FILTER (WHERE copies >= 2) AS dup_groups,
              count(*) FILTER (WHERE copies > 10 AND {' AND '.join(c + ' IS NOT NULL' for c in FEATURE_COLUMNS)}) AS heavy_groups,
              coalesce(sum(copies) FILTER (WHERE copies > 10 AND {' AND '.join(c + ' IS NOT NULL' for c in FEATURE_COLUMNS)}), 0)::BIGINT AS heavy_rows
       FROM vc GROUP BY 1, 2)
"""

CLASS_BALANCE_SQL = """
SELECT use_case, split, count(*) FILTER (WHERE target = 1) AS n_pos, count(*) FILTER (WHERE target = 0) AS n_neg,
       CASE WHEN count(*) FILTER (WHERE target IN (0, 1)) > 0
            THEN (count(*) FILTER (WHERE target = 1)) / (count(*) FILTER (WHERE target IN (0, 1))) END AS positive_share
FROM feature_rows GROUP BY 1, 2"""

DUPLICATE_GROUPS_SQL = _VECTOR_STATS + "SELECT use_case, split, n_rows, n_distinct, dup_groups FROM st"

HEAVY_DUPLICATE_GROUPS_SQL = _VECTOR_STATS + "SELECT use_case, split, heavy_groups, heavy_rows FROM st"

FLAG_DUPLICATES_SQL = f"""
SELECT row_id, use_case, split,
       count(*) OVER (PARTITION BY use_case, split, {_VECTOR}) AS copies,
       count(*) OVER (PARTITION BY use_case, split, {_VECTOR}) > 1 AS is_duplicate
FROM feature_rows"""

_REPORT = _VECTOR_STATS + """,
rep AS (
  SELECT use_case,
    coalesce(max(n_rows) FILTER (WHERE split = 'train'), 0)::BIGINT AS train_rows,
    coalesce(max(dup_groups) FILTER (WHERE split = 'train'), 0)::BIGINT AS train_dup_groups,
    coalesce(max(heavy_groups) FILTER (WHERE split = 'train'), 0)::BIGINT AS train_heavy_groups,
    coalesce(max(n_rows) FILTER (WHERE split = 'test'), 0)::BIGINT AS test_rows,
    coalesce(max(dup_groups) FILTER (WHERE split = 'test'), 0)::BIGINT AS test_dup_groups,
    coalesce(max(heavy_groups) FILTER (WHERE split = 'test'), 0)::BIGINT AS test_heavy_groups
  FROM st GROUP BY 1)
"""

DUPLICATES_REPORT_SQL = _REPORT + """
SELECT use_case, train_rows, train_dup_groups,
       CASE WHEN train_rows > 0 THEN 100.0 * train_dup_groups / train_rows END AS train_dup_pct,
       train_heavy_groups, CASE WHEN train_rows > 0 THEN 100.0 * train_heavy_groups / train_rows END AS train_heavy_pct,
       test_rows, test_dup_groups, CASE WHEN test_rows > 0 THEN 100.0 * test_dup_groups / test_rows END AS test_dup_pct,
       test_heavy_groups, CASE WHEN test_rows > 0 THEN 100.0 * test_heavy_groups / test_rows END AS test_heavy_pct
FROM rep"""

_SCORES = """
sc AS (SELECT use_case, train_size['0']::BIGINT AS train_size, test_size['0']::BIGINT AS test_size,
              f1_grid_test['0']::DOUBLE AS f1, balanced_acc_grid_test['0']::DOUBLE AS balanced_accuracy,
              (confusion_matrix['0'][2][1] + confusion_matrix['0'][2][2])::BIGINT AS test_pos,
              (confusion_matrix['0'][1][1] + confusion_matrix['0'][1][2])::BIGINT AS test_neg
       FROM model_summaries),
tc AS (SELECT use_case, count(*) FILTER (WHERE target = 1) AS train_pos, count(*) FILTER (WHERE target = 0) AS train_neg
       FROM feature_rows WHERE split = 'train' GROUP BY 1)
"""

MODEL_REPORT_SQL = "WITH " + _SCORES + """
SELECT sc.use_case, train_size, test_size, f1, balanced_accuracy, test_pos, test_neg,
       coalesce(train_pos, 0)::BIGINT AS train_pos, coalesce(train_neg, 0)::BIGINT AS train_neg
FROM sc LEFT JOIN tc USING (use_case)"""

TRAINING_DATA_AUDIT_SQL = _REPORT + "," + _SCORES + """,
ids AS (SELECT use_case FROM feature_rows UNION SELECT use_case FROM model_summaries)
SELECT ids.use_case, coalesce(train_rows, 0)::BIGINT AS train_rows, coalesce(test_rows, 0)::BIGINT AS test_rows,
       coalesce(train_dup_groups, 0)::BIGINT AS train_dup_groups, coalesce(test_dup_groups, 0)::BIGINT AS test_dup_groups,
       coalesce(train_heavy_groups, 0)::BIGINT AS train_heavy_groups,
       coalesce(test_heavy_groups, 0)::BIGINT AS test_heavy_groups,
       coalesce(train_pos, 0)::BIGINT AS train_pos, coalesce(train_neg, 0)::BIGINT AS train_neg,
       train_size, test_size, f1, balanced_accuracy, test_pos, test_neg
FROM ids LEFT JOIN rep USING (use_case) LEFT JOIN tc USING (use_case) LEFT JOIN sc USING (use_case)"""


def approx_distinct_journeys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pr.approx_distinct_journeys(ev.with_journey_key(touchpoints(spark, tables_dir)))


def approx_journey_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pr.approx_length_quantiles(jr.journey_lengths(ev.journey_events(touchpoints(spark, tables_dir))))
