import pytest
from pyspark.sql import functions as F

from trailspark.plans import synthesis as ps
from trailspark.testing import assert_same_rows, duckdb_frame

CASES = [
    (ps.validate_touchpoints, ps.VALIDATE_TOUCHPOINTS_SQL),
    (ps.prepare_cohort_events, ps.PREPARE_COHORT_EVENTS_SQL),
    (ps.segment_moments, ps.SEGMENT_MOMENTS_SQL),
    (ps.flow_training_states, ps.FLOW_TRAINING_STATES_SQL),
    (ps.publish_synthetic_events, ps.PUBLISH_SYNTHETIC_EVENTS_SQL),
    (ps.customer_cutoff_dates, ps.CUSTOMER_CUTOFF_DATES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_reference_sql(spark, request, which, job, sql):
    tables = request.getfixturevalue(which)
    assert_same_rows(job(spark, tables), duckdb_frame(tables, sql), rel=1e-9, abs_tol=1e-9)


def test_bootstrap_lengths_are_real_and_repeatable(spark, sf001):
    from trailspark.operators import synthesis as syn
    from trailspark.operators.events import cohort_events
    from trailspark.sources.tables import cohort_members, touchpoints

    lengths = syn.real_journey_lengths(cohort_events(touchpoints(spark, sf001), cohort_members(spark, sf001)))
    customers = {("telesales", 0): 50, ("print", 1): 7, ("webinar", 1): 0}
    a = syn.bootstrap_journey_lengths(lengths, customers, seed=7)
    b = syn.bootstrap_journey_lengths(lengths.repartition(3), customers, seed=7)
    assert sorted(a.collect()) == sorted(b.collect())
    assert a.count() == 57
    assert a.join(lengths, ["use_case", "target", "n_events"], "left_anti").count() == 0


def test_bootstrap_draws_each_journey_alike(spark):
    from trailspark.operators import synthesis as syn

    lengths = spark.range(3000).selectExpr("'print' use_case", "1 target", "string(id) journey_key",
                                           "if(id < 2400, 2, if(id < 2401, 9, 100 + id)) n_events")
    drawn = syn.bootstrap_journey_lengths(lengths, {("print", 1): 20_000, ("webinar", 0): 5}).toPandas().n_events
    assert len(drawn) == 20_000 and abs((drawn == 2).mean() - 0.8) < 0.02 and drawn.nunique() > 590


def test_decode_wraps_type_codes(spark):
    from trailspark.operators.synthesis import decode_states

    states = spark.createDataFrame(
        [("u", 1, 0, 0, -1.7, 0.5), ("u", 1, 0, 1, 5.2, -1.0), ("u", 1, 1, 0, 2.9, 0.0)],
        "use_case string, target int, customer_no long, event_no long, x double, t double")
    dictionary = spark.createDataFrame([("u", 1, t, i) for i, t in enumerate("abcde")],
                                       "use_case string, target int, event_type string, type_code int")
    starts = spark.sql("SELECT 'u' AS use_case, 1 AS target, TIMESTAMP_NTZ'2021-01-01 00:00:00' AS start_ts")
    got = {(r["customer_id"], r["event_no"]): r for r in decode_states(states, dictionary, starts).collect()}
    assert got[("synthetic_0", 0)]["event_type"] == "e"
    assert got[("synthetic_0", 1)]["event_type"] == "a"
    assert got[("synthetic_1", 0)]["event_type"] == "c"
    assert str(got[("synthetic_0", 0)]["date"]) == "2021-01-01 12:00:00"
    assert str(got[("synthetic_0", 1)]["date"]) == "2020-12-31 00:00:00"


def test_flow_gradient_matches_finite_differences():
    import numpy as np

    from trailspark.operators import flow

    rng = np.random.default_rng(0)
    params = flow.init_params(3)
    x0 = rng.normal(size=(7, 2))
    w = rng.uniform(1, 3, size=7)
    _, grads = flow.loss_and_grad(params, x0, w, steps=2)
    eps = 1e-6
    for layer in (0, 3, 4):
        idx = tuple(0 for _ in params[layer].shape)
        bumped = [p.copy() for p in params]
        bumped[layer][idx] += eps
        up, _ = flow.loss_and_grad(bumped, x0, w, 2)
        bumped[layer][idx] -= 2 * eps
        down, _ = flow.loss_and_grad(bumped, x0, w, 2)
        assert abs((up - down) / (2 * eps) - grads[layer][idx]) < 1e-6


def test_flow_loss_falls_and_weights_equal_repeats():
    import numpy as np

    from trailspark.operators import flow

    x = np.array([[0.0, 1.0], [3.0, 10.0], [5.0, 2.0]])
    w = np.array([1.0, 2.0, 1.0])
    repeated = np.repeat(x, [1, 2, 1], axis=0)
    lw, _ = flow.loss_and_grad(flow.init_params(1), x, w, 2)
    lr, _ = flow.loss_and_grad(flow.init_params(1), repeated, np.ones(4), 2)
    assert abs(lw - lr) < 1e-12
    _, history, final = flow.fit(x, w, epochs=60, seed=1)
    assert final < history[0]


def test_generator_runs_end_to_end(spark, sf0001):
    gen = ps.Generator(spark, sf0001, epochs=20)
    out = gen.journeys()
    assert out.columns == ["use_case", "target", "customer_id", "event_no", "event_type", "event_time", "date", "amount_net"]
    n = out.count()
    expected = gen.lengths.agg(F.sum("n_events")).first()[0]
    assert n == expected
    assert out.where(F.col("event_type").isNull()).count() == 0


def test_flow_loss_of_blocks_is_that_of_all_states(monkeypatch):
    import numpy as np

    from trailspark.operators import flow

    rng = np.random.default_rng(4)
    states, weights, params = rng.normal(size=(50, 2)) * 300, rng.uniform(1, 9, 50), flow.init_params(2)
    loss, grads = flow.loss_and_grad(params, states, weights, 2)
    sizes = []
    field = flow.field
    monkeypatch.setattr(flow, "BLOCK_STATES", 8)
    monkeypatch.setattr(flow, "field", lambda p, x: sizes.append(len(x)) or field(p, x))
    in_blocks, block_grads = flow.loss_and_grad(params, states, weights, 2)
    assert max(sizes) == 8 and np.isclose(loss, in_blocks, rtol=1e-12)
    assert all(np.allclose(a, b, rtol=1e-9) for a, b in zip(grads, block_grads))
    assert np.allclose(flow.tanh(states), np.tanh(states), atol=1e-15)


def test_flow_trains_segments_in_tasks_of_their_own(spark):
    from trailspark.operators import flow

    states = spark.range(60).selectExpr("concat('u', id % 6) use_case", "1 target", "int(id) type_code", "int(id) day_offset", "1L weight")
    models = flow.fit_event_flow(states, epochs=1).select("use_case", F.spark_partition_id().alias("task")).collect()
    assert len(models) == 6 and len({m["task"] for m in models}) >= 4
