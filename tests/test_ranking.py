import numpy as np
import pytest
from pyspark.sql import functions as F

from trailspark.operators import stats
from trailspark.operators.ranking import ordered_index, running_totals


def test_ordered_index_numbers_null_groups_like_any_other(spark):
    rows = [(g, i, float((i * 7) % 11)) for g in ("a", "b", None) for i in range(40)]
    df = spark.createDataFrame(rows, "g string, id long, v double")
    got = {(r["g"], r["id"]): r["pos"] for r in
           ordered_index(df, ["g"], [F.col("v").asc(), F.col("id").asc()], "pos", num_partitions=5).collect()}
    for g in ("a", "b", None):
        members = sorted((v, i) for gg, i, v in rows if gg == g)
        assert [got[(g, i)] for _, i in members] == list(range(1, len(members) + 1))


def test_running_totals_with_null_group(spark):
    rows = [(g, k, float(k)) for g in ("a", None) for k in range(30)]
    df = spark.createDataFrame(rows, "g string, k long, x double")
    got = {(r["g"], r["k"]): (r["cum_x"], r["next_k"]) for r in running_totals(df, ["g"], "k", ["x"], 4).collect()}
    for g in ("a", None):
        for k in range(30):
            assert got[(g, k)] == (float(sum(range(k + 1))), k + 1 if k < 29 else None)


def test_ordered_index_is_gapless_when_ranges_are_sampled(spark):
    """With few sampled rows the range bounds are guesses; extra columns are pruned in one use only."""
    setting = "spark.sql.execution.rangeExchange.sampleSizePerPartition"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "2")
    try:
        df = spark.range(20_000).selectExpr("id % 3 as g", "hash(id) as v", "id", "repeat('x', 20) as extra").repartition(16)
        got = ordered_index(df, ["g"], [F.col("v").asc(), F.col("id").asc()], "pos", num_partitions=8)
        rows = got.groupBy("g").agg(F.count("*"), F.countDistinct("pos"), F.min("pos"), F.max("pos")).collect()
    finally:
        spark.conf.set(setting, before)
    assert len(rows) == 3
    assert all(n == distinct == last and first == 1 for _, n, distinct, first, last in rows)


@pytest.mark.parametrize("accuracy", [50, stats.ACCURACY])
def test_quantiles_equal_those_of_the_sorted_values(spark, monkeypatch, accuracy):
    """Ties, a tail, nulls, a null group and a group of one row, with brackets that leave most rows out."""
    monkeypatch.setattr(stats, "ACCURACY", accuracy)
    rng = np.random.default_rng(2)
    groups = {"ties": rng.integers(0, 4, 3000), "tail": rng.pareto(0.5, 2501), None: rng.normal(size=777), "one": [3.5]}
    rows = [(g, float(v)) for g, values in groups.items() for v in values] + [("ties", None), ("none", None)]
    probs = [0.0, 0.001, 0.25, 0.5, 0.9, 1.0]
    found = {(r.g, r.q): r.quantile for r in
             stats.exact_quantiles(spark.createDataFrame(rows, "g string, v double"), "v", ["g"], probs).collect()}
    assert len(found) == len(groups) * len(probs)
    for group, values in groups.items():
        assert np.allclose([found[group, p] for p in probs], np.quantile(values, probs), rtol=1e-12)
