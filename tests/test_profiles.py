import pytest

from trailspark.plans import profiles as pp
from trailspark.testing import assert_same_rows, duckdb_frame

CASES = [
    (pp.event_log_profile, pp.EVENT_LOG_PROFILE_SQL),
    (pp.event_type_shares, pp.EVENT_TYPE_SHARES_SQL),
    (pp.event_type_extremes, pp.EVENT_TYPE_EXTREMES_SQL),
    (pp.journey_length_histogram, pp.JOURNEY_LENGTH_HISTOGRAM_SQL),
    (pp.describe_synthetic_events, pp.DESCRIBE_SYNTHETIC_EVENTS_SQL),
    (pp.describe_cohort_events, pp.DESCRIBE_COHORT_EVENTS_SQL),
    (pp.class_balance, pp.CLASS_BALANCE_SQL),
    (pp.duplicate_groups, pp.DUPLICATE_GROUPS_SQL),
    (pp.heavy_duplicate_groups, pp.HEAVY_DUPLICATE_GROUPS_SQL),
    (pp.flag_duplicates, pp.FLAG_DUPLICATES_SQL),
    (pp.duplicates_report, pp.DUPLICATES_REPORT_SQL),
    (pp.model_report, pp.MODEL_REPORT_SQL),
    (pp.training_data_audit, pp.TRAINING_DATA_AUDIT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_reference_sql(spark, request, which, job, sql):
    tables = request.getfixturevalue(which)
    assert_same_rows(job(spark, tables), duckdb_frame(tables, sql), rel=1e-9, abs_tol=1e-9)


def test_heavy_threshold_is_strict(spark):
    from trailspark.operators.audit import duplicate_stats

    cols = ["a", "b"]
    rows = [("u", "train", 1.0, 1.0)] * 10 + [("u", "train", 2.0, 2.0)] * 11 + [("u", "train", None, 3.0)] * 12
    df = spark.createDataFrame(rows, "use_case string, split string, a double, b double")
    r = duplicate_stats(df, cols=cols).collect()[0]
    assert (r["n_rows"], r["n_distinct"], r["dup_groups"], r["heavy_groups"], r["heavy_rows"]) == (33, 3, 3, 1, 11)


def test_approx_distinct_within_five_percent(spark, sf001):
    from trailspark.testing import duckdb_frame

    got = {(r[0], r[1]): r[2] for r in pp.approx_distinct_journeys(spark, sf001).collect()}
    exact = duckdb_frame(sf001, """
        SELECT use_case, strftime(event_ts, '%Y-%m') AS ym, count(DISTINCT CASE use_case
          WHEN 'telesales' THEN CAST(company_id AS VARCHAR) || '_' || CAST(telesales_campaign_id AS VARCHAR)
          WHEN 'print' THEN CAST(person_id AS VARCHAR) || '_' || CAST(campaign_id AS VARCHAR)
          WHEN 'webinar' THEN primary_key END) AS n
        FROM touchpoints WHERE event_ts IS NOT NULL GROUP BY 1, 2 HAVING n > 0""")
    assert len(got) == len(exact)
    for _, r in exact.iterrows():
        est = got[(r["use_case"], r["ym"])]
        assert est > 0 and abs(est - r["n"]) <= 0.05 * r["n"]


def test_approx_length_quantiles_rank_error(spark, odd_dir):
    from trailspark.testing import duckdb_frame

    lengths = duckdb_frame(odd_dir, pp.JOURNEY_LENGTH_HISTOGRAM_SQL.split("lens AS")[0] +
                           "lens AS (SELECT use_case, journey_key, count(*) AS n FROM ev GROUP BY 1, 2) SELECT * FROM lens")
    for r in pp.approx_journey_length_quantiles(spark, odd_dir).collect():
        ls = lengths[lengths["use_case"] == r["use_case"]]["n"]
        n = len(ls)
        assert r["length"] in set(ls)
        assert (ls < r["length"]).sum() <= (r["q"] + 0.01) * n
        assert (ls <= r["length"]).sum() >= (r["q"] - 0.01) * n
