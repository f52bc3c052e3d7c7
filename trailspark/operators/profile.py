"""Profiles of event logs: journey-length spread, type shares, histograms, column summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trailspark.functions.keys import nan_to_null
from trailspark.operators.stats import quantile_columns


def rows_per_journey(rows: DataFrame) -> DataFrame:
    """``use_case, journey_key, n``: rows by journey, counted within each task first."""
    return rows.groupBy("use_case", "journey_key").agg(F.count(F.lit(1)).alias("n"))


def event_log_profile(journeys: DataFrame) -> DataFrame:
    """Per use case: rows, distinct journeys, and min/max/mean/median events per journey.

    ``journeys`` come from :func:`rows_per_journey`; rows without a journey key count only towards ``n_rows``.
    """
    n_rows = journeys.groupBy("use_case").agg(F.sum("n").alias("n_rows"))
    lengths = journeys.where(F.col("journey_key").isNotNull())
    spread = lengths.groupBy("use_case").agg(
        F.count(F.lit(1)).alias("n_journeys"), F.min("n").alias("min_events"),
        F.max("n").alias("max_events"), F.avg("n").alias("mean_events"),
    )
    median = quantile_columns(lengths, "n", ["use_case"], {"median_events": 0.5})
    return n_rows.join(spread, "use_case", "left").join(median, "use_case", "left").select(
        "use_case", "n_rows", F.coalesce("n_journeys", F.lit(0)).alias("n_journeys"),
        "min_events", "max_events", "mean_events", "median_events",
    )


def event_type_shares(events: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Per segment and non-null type: count, percent of typed rows, fraction of all rows, rank."""
    by = by or ["use_case"]
    totals = events.groupBy(*by).agg(
        F.count(F.lit(1)).alias("_all"), F.count("event_type").alias("_typed")
    )
    counts = events.where(F.col("event_type").isNotNull()).groupBy(*by, "event_type").agg(
        F.count(F.lit(1)).alias("n")
    )
    # One row per segment and type: a few dozen rows per segment, so a plain window is cheap.
    w = Window.partitionBy(*by).orderBy(F.col("n").desc(), F.col("event_type").asc())
    return counts.join(F.broadcast(totals), by).select(
        *by, "event_type", "n",
        (100.0 * F.col("n") / F.col("_typed")).alias("pct"),
        (F.col("n") / F.col("_all")).alias("fraction_of_rows"),
        F.row_number().over(w).cast("int").alias("rank"),
    )


def event_type_extremes(shares: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Most and least common type per segment; ties go to the type first in text order."""
    by = by or ["use_case"]
    most = F.struct((-F.col("n")).alias("k"), F.col("event_type").alias("t"))
    least = F.struct(F.col("n").alias("k"), F.col("event_type").alias("t"))
    payload = F.struct("event_type", "n", "pct")
    agg = shares.groupBy(*by).agg(F.min_by(payload, most).alias("m"), F.min_by(payload, least).alias("l"))
    return agg.select(
        *by, F.col("m.event_type").alias("most_type"), F.col("m.n").alias("most_n"), F.col("m.pct").alias("most_pct"),
        F.col("l.event_type").alias("least_type"), F.col("l.n").alias("least_n"), F.col("l.pct").alias("least_pct"),
    )


def equal_width_histogram(values: DataFrame, value: str, by: list[str], bins: int,
                          widen_equal: float | None = 0.5) -> DataFrame:
    """Counts in ``bins`` equal-width bins over each segment's range; every bin listed.

    The last bin is closed. A zero range is widened by ``widen_equal`` on both sides.
    """
    bounds = values.groupBy(*by).agg(F.min(value).cast("double").alias("_lo0"), F.max(value).cast("double").alias("_hi0"))
    eq = F.col("_lo0") == F.col("_hi0")
    bounds = bounds.select(
        *by,
        F.when(eq, F.col("_lo0") - widen_equal).otherwise(F.col("_lo0")).alias("_lo"),
        F.when(eq, F.col("_hi0") + widen_equal).otherwise(F.col("_hi0")).alias("_hi"),
    ).withColumn("_w", (F.col("_hi") - F.col("_lo")) / bins)
    # One row per segment: broadcast to the values.
    binned = values.join(F.broadcast(bounds), by).select(
        *by,
        F.least(F.lit(bins - 1), F.greatest(F.lit(0), F.floor((F.col(value) - F.col("_lo")) / F.col("_w")))).cast("int").alias("bin"),
    )
    counts = binned.groupBy(*by, "bin").agg(F.count(F.lit(1)).alias("n"))
    grid = bounds.select(*by, "_lo", "_w", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    return grid.join(counts, by + ["bin"], "left").select(
        *by, F.col("bin").cast("int").alias("bin"),
        (F.col("_lo") + F.col("bin") * F.col("_w")).alias("bin_lo"),
        (F.col("_lo") + (F.col("bin") + 1) * F.col("_w")).alias("bin_hi"),
        F.coalesce("n", F.lit(0)).cast("long").alias("n"),
    )


def journey_length_histogram(lengths: DataFrame, bins: int = 20) -> DataFrame:
    hist = equal_width_histogram(lengths, "n_events", ["use_case"], bins)
    return hist.withColumnRenamed("n", "n_journeys")


def describe_columns(df: DataFrame, by: list[str], columns: list[str]) -> DataFrame:
    """Per segment and column: count, mean, sample deviation, min, exact quartiles, max."""
    long = df.select(
        *by, F.explode(F.array(*[F.struct(F.lit(c).alias("column"), nan_to_null(F.col(c).cast("double")).alias("value"))
                                 for c in columns])).alias("_kv")
    ).select(*by, "_kv.column", "_kv.value")
    keys = by + ["column"]
    moments = long.groupBy(*keys).agg(
        F.count("value").alias("count"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"), F.max("value").alias("max"),
    )
    quartiles = quantile_columns(long, "value", keys, {"q25": 0.25, "q50": 0.5, "q75": 0.75}).alias("q")
    # Null-safe on the keys: a segment with a null label is described like any other.
    on = [F.col(f"m.{k}").eqNullSafe(F.col(f"q.{k}")) for k in keys]
    return moments.alias("m").join(quartiles, on, "left").select(
        *[F.col(f"m.{k}").alias(k) for k in keys], "m.count", "m.mean", "m.std", "m.min", "q.q25", "q.q50",
        "q.q75", "m.max"
    )


def approx_distinct_journeys(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per use case and month, a HyperLogLog++ estimate of distinct active journeys.

    Sketches are merged map-side, so the cost stays one pass whatever the number of journeys.
    """
    rows = events.where(F.col("event_ts").isNotNull() & F.col("journey_key").isNotNull())
    return rows.groupBy("use_case", F.date_format("event_ts", "yyyy-MM").alias("year_month")).agg(
        F.approx_count_distinct("journey_key", rsd).alias("approx_journeys"))


def approx_length_quantiles(lengths: DataFrame, probs=(0.5, 0.9, 0.99), accuracy: int = 10000) -> DataFrame:
    """Per use case, approximate quantiles of events per journey (rank error about 1/accuracy)."""
    q = lengths.groupBy("use_case").agg(
        F.percentile_approx("n_events", list(probs), accuracy).alias("_q"))
    return q.select("use_case", F.posexplode("_q").alias("_i", "length")).select(
        "use_case", F.element_at(F.array(*[F.lit(float(p)) for p in probs]), F.col("_i") + 1).alias("q"),
        F.col("length").cast("long").alias("length"))
