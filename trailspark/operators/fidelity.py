"""How closely a synthetic sample matches a real one: Wasserstein and Jensen-Shannon distances.

Inputs are long tables ``group..., value`` for each side. The exact first Wasserstein distance
is the integral of ``|F_real - F_syn|`` over the empirical distribution functions: values are
reduced to counts per distinct value, running counts come from a distributed range sort
(:func:`trailspark.operators.ranking.running_totals`), and each gap between consecutive distinct
values contributes ``|F_real - F_syn| * gap``. Jensen-Shannon distances use natural logs and
are the square root of the divergence.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trailspark.operators.ranking import running_totals

JS_EDGES = 30  # 30 edges give 29 equal-width bins
DAY_ORIGIN = "2021-01-01 00:00:00"


def days_since_origin(col: str) -> F.Column:
    origin = F.lit(DAY_ORIGIN).cast("timestamp_ntz")
    return F.timestamp_diff("MICROSECOND", origin, F.col(col)) / F.lit(86400e6)


def _sides(real: DataFrame, synthetic: DataFrame, group: list[str], value: str) -> DataFrame:
    r = real.select(*group, F.col(value).cast("double").alias("_v"), F.lit(1).alias("_r"), F.lit(0).alias("_s"))
    s = synthetic.select(*group, F.col(value).cast("double").alias("_v"), F.lit(0).alias("_r"), F.lit(1).alias("_s"))
    both = r.unionByName(s)
    return both.where(F.col("_v").isNotNull() & ~F.isnan("_v"))


def wasserstein(real: DataFrame, synthetic: DataFrame, group: list[str], value: str) -> DataFrame:
    """Per group with values on both sides: ``distance, n_real, n_synthetic``."""
    counts = _sides(real, synthetic, group, value).groupBy(*group, "_v").agg(
        F.sum("_r").cast("long").alias("cr"), F.sum("_s").cast("long").alias("cs")
    )
    totals = counts.groupBy(*group).agg(F.sum("cr").alias("n_real"), F.sum("cs").alias("n_synthetic")).where(
        (F.col("n_real") > 0) & (F.col("n_synthetic") > 0)
    )
    run = running_totals(counts, group, "_v", ["cr", "cs"])
    gaps = run.join(F.broadcast(totals), group).select(
        *group,
        (F.abs(F.col("cum_cr") / F.col("n_real") - F.col("cum_cs") / F.col("n_synthetic"))
         * F.coalesce(F.col("next__v") - F.col("_v"), F.lit(0.0))).alias("_area"),
    )
    dist = gaps.groupBy(*group).agg(F.sum("_area").alias("distance"))
    return dist.join(totals, group).select(*group, "distance", F.col("n_real").cast("long"),
                                           F.col("n_synthetic").cast("long"))


def category_codes(real: DataFrame, synthetic: DataFrame, group: list[str], category: str) -> DataFrame:
    """Codes 0..K-1 for the union of both sides' categories per group, in text order."""
    cats = real.select(*group, category).union(synthetic.select(*group, category)).where(
        F.col(category).isNotNull()).distinct()
    # One row per group and category: a few dozen per group.
    w = Window.partitionBy(*group).orderBy(category)
    return cats.withColumn("_code", (F.row_number().over(w) - 1).cast("double"))


def wasserstein_categorical(real: DataFrame, synthetic: DataFrame, group: list[str], category: str) -> DataFrame:
    codes = F.broadcast(category_codes(real, synthetic, group, category))
    r = real.where(F.col(category).isNotNull()).join(codes, group + [category])
    s = synthetic.where(F.col(category).isNotNull()).join(codes, group + [category])
    return wasserstein(r, s, group, "_code")


def shared_histogram(real: DataFrame, synthetic: DataFrame, group: list[str], value: str,
                     edges: int = JS_EDGES) -> DataFrame:
    """Shares of each side over ``edges - 1`` equal-width bins of the joint range (last bin closed)."""
    bins = edges - 1
    both = _sides(real, synthetic, group, value)
    bounds = both.groupBy(*group).agg(
        F.min("_v").alias("_lo"), F.max("_v").alias("_hi"),
        F.sum("_r").alias("_nr"), F.sum("_s").alias("_ns"),
    ).where((F.col("_nr") > 0) & (F.col("_ns") > 0)).withColumn("_w", (F.col("_hi") - F.col("_lo")) / bins)
    flat = F.col("_lo") == F.col("_hi")
    binned = both.join(F.broadcast(bounds), group).withColumn(
        "bin",
        F.when(flat, F.lit(0)).otherwise(
            F.least(F.lit(bins - 1), F.greatest(F.lit(0), F.floor((F.col("_v") - F.col("_lo")) / F.col("_w"))))
        ).cast("int"),
    )
    counts = binned.groupBy(*group, "bin").agg(F.sum("_r").alias("_cr"), F.sum("_s").alias("_cs"))
    grid = bounds.select(
        *group, "_lo", "_hi", "_w", "_nr", "_ns",
        F.explode(F.when(flat, F.array(F.lit(0))).otherwise(F.sequence(F.lit(0), F.lit(bins - 1)))).alias("bin"),
    )
    return grid.join(counts, group + ["bin"], "left").select(
        *group, F.col("bin").cast("int").alias("bin"),
        F.when(flat, F.col("_lo")).otherwise(F.col("_lo") + F.col("bin") * F.col("_w")).alias("bin_lo"),
        F.when(flat, F.col("_hi")).otherwise(F.col("_lo") + (F.col("bin") + 1) * F.col("_w")).alias("bin_hi"),
        (F.coalesce(F.col("_cr"), F.lit(0)) / F.col("_nr")).alias("p"),
        (F.coalesce(F.col("_cs"), F.lit(0)) / F.col("_ns")).alias("q"),
    )


def js_distance(shares: DataFrame, group: list[str], p: str = "p", q: str = "q") -> DataFrame:
    """sqrt((KL(p, m) + KL(q, m)) / 2) with m = (p + q) / 2; zero shares add nothing."""
    m = (F.col(p) + F.col(q)) / 2
    kl_p = F.when(F.col(p) > 0, F.col(p) * F.log(F.col(p) / m)).otherwise(F.lit(0.0))
    kl_q = F.when(F.col(q) > 0, F.col(q) * F.log(F.col(q) / m)).otherwise(F.lit(0.0))
    return shares.groupBy(*group).agg(
        F.sqrt(F.greatest(F.lit(0.0), (F.sum(kl_p) + F.sum(kl_q)) / 2)).alias("distance")
    )


def category_shares(real: DataFrame, synthetic: DataFrame, group: list[str], category: str) -> DataFrame:
    """Per group with categories on both sides: each category's share on each side (0 if absent)."""
    r = real.where(F.col(category).isNotNull()).select(*group, category, F.lit(1).alias("_r"), F.lit(0).alias("_s"))
    s = synthetic.where(F.col(category).isNotNull()).select(*group, category, F.lit(0).alias("_r"), F.lit(1).alias("_s"))
    counts = r.unionByName(s).groupBy(*group, category).agg(F.sum("_r").alias("_cr"), F.sum("_s").alias("_cs"))
    totals = counts.groupBy(*group).agg(F.sum("_cr").alias("_nr"), F.sum("_cs").alias("_ns")).where(
        (F.col("_nr") > 0) & (F.col("_ns") > 0))
    return counts.join(F.broadcast(totals), group).select(
        *group, category, (F.col("_cr") / F.col("_nr")).alias("p"), (F.col("_cs") / F.col("_ns")).alias("q"),
        F.col("_nr").cast("long").alias("n_real"), F.col("_ns").cast("long").alias("n_synthetic"),
    )


def js_distance_categorical(real: DataFrame, synthetic: DataFrame, group: list[str], category: str) -> DataFrame:
    return js_distance(category_shares(real, synthetic, group, category), group)


def transition_fidelity(real_counts: DataFrame, synthetic_counts: DataFrame) -> DataFrame:
    """Per (use_case, event_type) starting transitions on both sides: JS distance of next types."""
    group = ["use_case", "event_type"]
    r = real_counts.select(*group, "next_event_type", F.col("n").alias("_cr"), F.lit(0).cast("long").alias("_cs"))
    s = synthetic_counts.select(*group, "next_event_type", F.lit(0).cast("long").alias("_cr"), F.col("n").alias("_cs"))
    counts = r.unionByName(s).groupBy(*group, "next_event_type").agg(F.sum("_cr").alias("_cr"), F.sum("_cs").alias("_cs"))
    totals = counts.groupBy(*group).agg(F.sum("_cr").alias("n_real"), F.sum("_cs").alias("n_synthetic")).where(
        (F.col("n_real") > 0) & (F.col("n_synthetic") > 0))
    shares = counts.join(totals, group).select(
        *group, (F.col("_cr") / F.col("n_real")).alias("p"), (F.col("_cs") / F.col("n_synthetic")).alias("q"))
    return js_distance(shares, group).join(totals, group).select(
        *group, "distance", F.col("n_real").cast("long"), F.col("n_synthetic").cast("long"))


MAX_JS = math.sqrt(math.log(2.0))
