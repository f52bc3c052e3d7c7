"""Fidelity jobs: real cohort events against the synthetic log. Each takes ``(spark, tables_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailspark.functions.keys import normalise_type
from trailspark.operators import events as ev
from trailspark.operators import fidelity as fd
from trailspark.operators import journeys as jr
from trailspark.operators import synthesis as syn
from trailspark.plans.event_sql import COHORT_EVENTS_CTE, DEDUPED_EVENTS_CTE, JOURNEY_KEY_SQL
from trailspark.sources import sinks
from trailspark.sources.tables import cohort_members, event_taxonomy, synthetic_journeys, touchpoints

UC = ["use_case"]


def _real(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.cohort_events(touchpoints(spark, tables_dir), cohort_members(spark, tables_dir))


def _sides(spark: SparkSession, tables_dir: str):
    real = _real(spark, tables_dir).select(
        "use_case", "amount_net", fd.days_since_origin("event_ts").alias("days"),
        normalise_type("event_type").alias("event_type"))
    synth = synthetic_journeys(spark, tables_dir).select(
        "use_case", "amount_net", fd.days_since_origin("date").alias("days"), "event_type")
    return real, synth


def wasserstein_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    real, synth = _sides(spark, tables_dir)
    return fd.wasserstein(real, synth, UC, "amount_net")


def wasserstein_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    real, synth = _sides(spark, tables_dir)
    return fd.wasserstein(real, synth, UC, "days")


def wasserstein_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    real, synth = _sides(spark, tables_dir)
    return fd.wasserstein_categorical(real, synth, UC, "event_type")


def shared_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    real, synth = _sides(spark, tables_dir)
    return fd.shared_histogram(real, synth, UC, "amount_net")


def js_distance_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    real, synth = _sides(spark, tables_dir)
    return fd.js_distance(fd.shared_histogram(real, synth, UC, "amount_net"), UC)


def js_distance_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    real, synth = _sides(spark, tables_dir)
    return fd.js_distance_categorical(real, synth, UC, "event_type")


def js_distance_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per use case, Jensen-Shannon distance between real and synthetic event-group frequencies.

    A coarser view than the per-type distance: a synthetic log that swaps one financial type for
    another scores well here. Types outside the taxonomy (and null types) have no group and are
    left out on both sides. The taxonomy is a fixed 20-row lookup, so it is broadcast.
    """
    real, synth = _sides(spark, tables_dir)
    groups = F.broadcast(event_taxonomy(spark, tables_dir).select("event_type", "event_group"))
    return fd.js_distance_categorical(real.join(groups, "event_type", "left"),
                                      synth.join(groups, "event_type", "left"), UC, "event_group")


def synthetic_transition_counts(synthetic: DataFrame) -> DataFrame:
    """Transitions between consecutive rows of each synthetic customer (by date, then row_id)."""
    keyed = synthetic.select(
        "use_case", F.concat(F.col("target").cast("string"), F.lit("_"), F.col("customer_id")).alias("journey_key"),
        F.col("row_id").alias("event_id"), F.col("date").alias("event_ts"), "event_type")
    return jr.transition_counts(keyed)


def transition_fidelity(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = touchpoints(spark, tables_dir)
    real_events = ev.deduped_cohort_events(raw, cohort_members(spark, tables_dir))
    real_counts = jr.transition_counts(real_events)
    synth_counts = synthetic_transition_counts(synthetic_journeys(spark, tables_dir))
    return fd.transition_fidelity(real_counts, synth_counts)


def journey_length_fidelity(spark: SparkSession, tables_dir: str) -> DataFrame:
    seg = ["use_case", "target"]
    real = ev.of_cohort(syn.real_journey_lengths(ev.with_journey_key(touchpoints(spark, tables_dir))), cohort_members(spark, tables_dir))
    synth = synthetic_journeys(spark, tables_dir).groupBy("use_case", "target", "customer_id").agg(
        F.count(F.lit(1)).alias("n_events"))
    dist = fd.wasserstein(real, synth, seg, "n_events")
    means = real.groupBy(*seg).agg(F.avg("n_events").alias("mean_real")).join(
        synth.groupBy(*seg).agg(F.avg("n_events").alias("mean_synthetic")), seg)
    return dist.join(means, seg).select(*seg, "distance", "n_real", "n_synthetic", "mean_real", "mean_synthetic")


def fidelity_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per use case: Wasserstein on date, amount and type; Jensen-Shannon on amount and type.

    Writes the report, table ``fidelity``, and returns it.
    """
    real, synth = _sides(spark, tables_dir)

    def tag(df: DataFrame, metric: str, feature: str) -> DataFrame:
        return df.select("use_case", F.lit(metric).alias("metric"), F.lit(feature).alias("feature"), "distance")

    parts = [
        tag(fd.wasserstein(real, synth, UC, "days"), "wasserstein", "date"),
        tag(fd.wasserstein(real, synth, UC, "amount_net"), "wasserstein", "amount"),
        tag(fd.wasserstein_categorical(real, synth, UC, "event_type"), "wasserstein", "type"),
        tag(fd.js_distance(fd.shared_histogram(real, synth, UC, "amount_net"), UC), "js", "amount"),
        tag(fd.js_distance_categorical(real, synth, UC, "event_type"), "js", "type"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return sinks.write_tables(spark, {"fidelity": out}, out_dir, "fidelity-report")["fidelity"]


# Reference SQL for the tests (DuckDB).

_SIDES = COHORT_EVENTS_CTE + """,
real_v AS (SELECT use_case, amount_net, epoch_us(event_ts - TIMESTAMP '2021-01-01') / 86400e6 AS days,
                  lower(trim(event_type)) AS event_type FROM cohort_rows),
syn_v AS (SELECT use_case, amount_net, epoch_us(date - TIMESTAMP '2021-01-01') / 86400e6 AS days, event_type
          FROM synthetic_journeys)"""


def _wasserstein_sql(real: str, synth: str, group: str = "use_case") -> str:
    """SQL computing the exact first Wasserstein distance of two (group, v) relations."""
    return f"""
vals AS (SELECT {group}, v, 1 AS r, 0 AS s FROM ({real}) WHERE v IS NOT NULL AND NOT isnan(v)
         UNION ALL SELECT {group}, v, 0, 1 FROM ({synth}) WHERE v IS NOT NULL AND NOT isnan(v)),
c AS (SELECT {group}, v, sum(r) AS cr, sum(s) AS cs FROM vals GROUP BY ALL),
t AS (SELECT {group}, sum(cr) AS nr, sum(cs) AS ns FROM c GROUP BY ALL HAVING sum(cr) > 0 AND sum(cs) > 0),
run AS (SELECT c.*, sum(cr) OVER (PARTITION BY {group} ORDER BY v ROWS UNBOUNDED PRECEDING) AS cum_r,
               sum(cs) OVER (PARTITION BY {group} ORDER BY v ROWS UNBOUNDED PRECEDING) AS cum_s,
               lead(v) OVER (PARTITION BY {group} ORDER BY v) AS nv FROM c)
SELECT {group}, sum(abs(cum_r / nr - cum_s / ns) * coalesce(nv - v, 0)) AS distance,
       nr::BIGINT AS n_real, ns::BIGINT AS n_synthetic
FROM run JOIN t USING ({group}) GROUP BY ALL"""


WASSERSTEIN_AMOUNT_SQL = _SIDES + "," + _wasserstein_sql(
    "SELECT use_case, amount_net::DOUBLE AS v FROM real_v", "SELECT use_case, amount_net::DOUBLE AS v FROM syn_v")

WASSERSTEIN_TIME_SQL = _SIDES + "," + _wasserstein_sql(
    "SELECT use_case, days::DOUBLE AS v FROM real_v", "SELECT use_case, days::DOUBLE AS v FROM syn_v")

_CODES = """,
codes AS (SELECT use_case, event_type, (row_number() OVER (PARTITION BY use_case ORDER BY event_type) - 1)::DOUBLE AS code
          FROM (SELECT use_case, event_type FROM real_v WHERE event_type IS NOT NULL
                UNION SELECT use_case, event_type FROM syn_v WHERE event_type IS NOT NULL))"""

WASSERSTEIN_TYPE_SQL = _SIDES + _CODES + "," + _wasserstein_sql(
    "SELECT use_case, code AS v FROM real_v JOIN codes USING (use_case, event_type)",
    "SELECT use_case, code AS v FROM syn_v JOIN codes USING (use_case, event_type)")

_HIST = _SIDES + """,
vals AS (SELECT use_case, amount_net AS v, 1 AS r, 0 AS s FROM real_v WHERE amount_net IS NOT NULL AND NOT isnan(amount_net)
         UNION ALL SELECT use_case, amount_net, 0, 1 FROM syn_v WHERE amount_net IS NOT NULL AND NOT isnan(amount_net)),
b AS (SELECT use_case, min(v) AS lo, max(v) AS hi, sum(r) AS nr, sum(s) AS ns, (max(v) - min(v)) / 29 AS w
      FROM vals GROUP BY 1 HAVING sum(r) > 0 AND sum(s) > 0),
binned AS (SELECT vals.use_case, r, s,
                  CASE WHEN lo = hi THEN 0 ELSE least(28, greatest(0, floor((v - lo) / w)))::INTEGER END AS bin
           FROM vals JOIN b USING (use_case)),
cnt AS (SELECT use_case, bin, sum(r) AS cr, sum(s) AS cs FROM binned GROUP BY 1, 2),
grid AS (SELECT use_case, lo, hi, w, nr, ns, unnest(CASE WHEN lo = hi THEN [0] ELSE range(0, 29) END)::INTEGER AS bin FROM b),
hist AS (SELECT g.use_case, g.bin,
                CASE WHEN lo = hi THEN lo ELSE lo + g.bin * w END AS bin_lo,
                CASE WHEN lo = hi THEN hi ELSE lo + (g.bin + 1) * w END AS bin_hi,
                coalesce(cr, 0) / nr AS p, coalesce(cs, 0) / ns AS q
         FROM grid g LEFT JOIN cnt c USING (use_case, bin))"""

SHARED_HISTOGRAM_SQL = _HIST + "\nSELECT * FROM hist"

_JS = """
SELECT use_case, sqrt(greatest(0, (sum(CASE WHEN p > 0 THEN p * ln(p / ((p + q) / 2)) ELSE 0 END)
                                 + sum(CASE WHEN q > 0 THEN q * ln(q / ((p + q) / 2)) ELSE 0 END)) / 2)) AS distance
FROM {src} GROUP BY 1"""

JS_DISTANCE_AMOUNT_SQL = _HIST + _JS.format(src="hist")

JS_DISTANCE_TYPE_SQL = _SIDES + """,
c AS (SELECT use_case, event_type, sum(r) AS cr, sum(s) AS cs FROM (
        SELECT use_case, event_type, 1 AS r, 0 AS s FROM real_v WHERE event_type IS NOT NULL
        UNION ALL SELECT use_case, event_type, 0, 1 FROM syn_v WHERE event_type IS NOT NULL) GROUP BY 1, 2),
t AS (SELECT use_case, sum(cr) AS nr, sum(cs) AS ns FROM c GROUP BY 1 HAVING sum(cr) > 0 AND sum(cs) > 0),
shares AS (SELECT use_case, cr / nr AS p, cs / ns AS q FROM c JOIN t USING (use_case))""" + _JS.format(src="shares")

JS_DISTANCE_GROUP_SQL = _SIDES + """,
g AS (SELECT DISTINCT event_type, event_group FROM event_taxonomy),
c AS (SELECT use_case, event_group, sum(r) AS cr, sum(s) AS cs FROM (
        SELECT use_case, g.event_group, 1 AS r, 0 AS s FROM real_v JOIN g USING (event_type)
        UNION ALL SELECT use_case, g.event_group, 0, 1 FROM syn_v JOIN g USING (event_type)) GROUP BY 1, 2),
t AS (SELECT use_case, sum(cr) AS nr, sum(cs) AS ns FROM c GROUP BY 1 HAVING sum(cr) > 0 AND sum(cs) > 0),
shares AS (SELECT use_case, cr / nr AS p, cs / ns AS q FROM c JOIN t USING (use_case))""" + _JS.format(src="shares")

TRANSITION_FIDELITY_SQL = DEDUPED_EVENTS_CTE.replace(
    "ev AS (SELECT * FROM deduped WHERE journey_key IS NOT NULL)",
    "ev AS (SELECT * FROM deduped d WHERE journey_key IS NOT NULL AND EXISTS ("
    "SELECT 1 FROM cohort_members c WHERE c.use_case = d.use_case AND c.journey_key = d.journey_key))",
) + """,
rc AS (SELECT use_case, event_type, next_event_type, count(*) AS n FROM ev_next
       WHERE event_type IS NOT NULL AND next_event_type IS NOT NULL GROUP BY 1, 2, 3),
sn AS (SELECT use_case, event_type, lead(event_type) OVER (PARTITION BY use_case, target, customer_id
                                                         ORDER BY date ASC NULLS LAST, row_id) AS next_event_type
       FROM synthetic_journeys),
sc AS (SELECT use_case, event_type, next_event_type, count(*) AS n FROM sn
       WHERE event_type IS NOT NULL AND next_event_type IS NOT NULL GROUP BY 1, 2, 3),
c AS (SELECT use_case, event_type, next_event_type, sum(cr) AS cr, sum(cs) AS cs FROM (
        SELECT use_case, event_type, next_event_type, n AS cr, 0 AS cs FROM rc
        UNION ALL SELECT use_case, event_type, next_event_type, 0, n FROM sc) GROUP BY 1, 2, 3),
t AS (SELECT use_case, event_type, sum(cr) AS nr, sum(cs) AS ns FROM c GROUP BY 1, 2 HAVING sum(cr) > 0 AND sum(cs) > 0),
shares AS (SELECT use_case, event_type, cr / nr AS p, cs / ns AS q FROM c JOIN t USING (use_case, event_type))
SELECT use_case, event_type,
       sqrt(greatest(0, (sum(CASE WHEN p > 0 THEN p * ln(p / ((p + q) / 2)) ELSE 0 END)
                       + sum(CASE WHEN q > 0 THEN q * ln(q / ((p + q) / 2)) ELSE 0 END)) / 2)) AS distance,
       any_value(nr)::BIGINT AS n_real, any_value(ns)::BIGINT AS n_synthetic
FROM shares JOIN t USING (use_case, event_type) GROUP BY 1, 2"""

JOURNEY_LENGTH_FIDELITY_SQL = COHORT_EVENTS_CTE + """,
rl AS (SELECT use_case, target, journey_key, count(*) AS n FROM cohort_rows
       WHERE target IN (0, 1) AND journey_key IS NOT NULL GROUP BY 1, 2, 3),
sl AS (SELECT use_case, target, customer_id, count(*) AS n FROM synthetic_journeys GROUP BY 1, 2, 3),
means AS (SELECT use_case, target, avg(n) AS mean_real FROM rl GROUP BY 1, 2),
smeans AS (SELECT use_case, target, avg(n) AS mean_synthetic FROM sl GROUP BY 1, 2),
w AS (WITH """ + _wasserstein_sql("SELECT use_case, target, n::DOUBLE AS v FROM rl",
                                   "SELECT use_case, target, n::DOUBLE AS v FROM sl", "use_case, target") + """)
SELECT w.use_case, w.target, distance, n_real, n_synthetic, mean_real, mean_synthetic
FROM w JOIN means USING (use_case, target) JOIN smeans USING (use_case, target)"""

FIDELITY_REPORT_SQL = f"""
SELECT use_case, 'wasserstein' AS metric, 'date' AS feature, distance FROM ({WASSERSTEIN_TIME_SQL})
UNION ALL SELECT use_case, 'wasserstein', 'amount', distance FROM ({WASSERSTEIN_AMOUNT_SQL})
UNION ALL SELECT use_case, 'wasserstein', 'type', distance FROM ({WASSERSTEIN_TYPE_SQL})
UNION ALL SELECT use_case, 'js', 'amount', distance FROM ({JS_DISTANCE_AMOUNT_SQL})
UNION ALL SELECT use_case, 'js', 'type', distance FROM ({JS_DISTANCE_TYPE_SQL})"""

__all__ = ["JOURNEY_KEY_SQL"]
