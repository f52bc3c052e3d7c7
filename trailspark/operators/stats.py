"""Exact order statistics without gathering or sorting a group.

Spark's ``percentile``/``median`` aggregates keep every distinct value of a group in one buffer
that a single task merges. Here a first pass brackets each quantile between two approximate ones
that lie a known number of ranks to either side. A second pass counts the values below the bracket
and each value within it, and only these few are put in order. Interpolation is linear between the
order statistics at ``floor(p * (n - 1))`` and ``ceil(p * (n - 1))`` (positions from 0).

Groups are expected to be few (use cases, segments, columns): the per-group brackets are
broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailspark.operators.ranking import running_totals


#: An approximate quantile is off by one part in so many of a group's ranks at most.
ACCURACY = 10_000
#: A bracket reaches so many times that error to either side. Groups of up to ``ACCURACY`` rows are taken whole.
REACH = 5


def _null_safe_on(left: str, right: str, cols: list[str]) -> list[Column]:
    return [F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")) for c in cols]


def exact_quantiles(df: DataFrame, value: str, group_cols: list[str], probs: list[float]) -> DataFrame:
    """One row per group and probability: ``group_cols..., q, quantile``; null values skipped."""
    vals = df.select(*group_cols, F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    marks = [min(1.0, max(0.0, float(p) + side * REACH / ACCURACY)) for p in probs for side in (-1, 1)]
    found = vals.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("_n"), F.percentile_approx("_v", marks, ACCURACY).alias("_m"))
    whole = F.col("_n") <= ACCURACY
    # NaN is the largest value.
    brackets = found.select(*group_cols, "_n", F.explode(F.array(*[
        F.struct(F.lit(float(p)).alias("q"),
                 F.when(whole | F.lit(marks[2 * i] == 0), float("-inf")).otherwise(F.col("_m")[2 * i]).alias("_from"),
                 F.when(whole | F.lit(marks[2 * i + 1] == 1), float("nan")).otherwise(F.col("_m")[2 * i + 1]).alias("_to"))
        for i, p in enumerate(probs)])).alias("_b")).select(*group_cols, "_n", "_b.*")
    inside = F.col("_v") >= F.col("_from")
    keys = [*group_cols, "q", "_n"]
    counted = (vals.alias("v").join(F.broadcast(brackets.alias("b")), _null_safe_on("v", "b", group_cols) or F.lit(True))
               .where(F.col("_v") <= F.col("_to"))
               .select(*[F.col(f"b.{c}") for c in keys], F.struct(inside.alias("inside"), F.when(inside, F.col("_v")).alias("v")).alias("_at"))
               .groupBy(*keys, "_at").agg(F.count(F.lit(1)).alias("_c")))
    ordered = running_totals(counted, keys, "_at", ["_c"])
    place = F.col("q") * (F.col("_n") - 1)

    def value_at(position: Column) -> Column:
        here = (F.col("cum__c") - F.col("_c") <= position) & (position < F.col("cum__c"))
        return F.max(F.when(here, F.col("_at.v")))

    ends = ordered.groupBy(*keys).agg(value_at(F.floor(place)).alias("_lo"), value_at(F.ceil(place)).alias("_hi"))
    between = F.col("_lo") + (place - F.floor(place)) * (F.col("_hi") - F.col("_lo"))
    missed = F.raise_error(F.lit("a quantile lies outside its bracket")).cast("double")
    return ends.select(*group_cols, "q", F.when(F.col("_lo").isNull() | F.col("_hi").isNull(), missed).otherwise(between).alias("quantile"))


def quantile_columns(df: DataFrame, value: str, group_cols: list[str], probs: dict[str, float]) -> DataFrame:
    """Exact quantiles as columns: ``group_cols..., <name>...`` for ``probs = {name: p}``."""
    q = exact_quantiles(df, value, group_cols, list(probs.values()))
    aggs = [F.max(F.when(F.col("q") == float(p), F.col("quantile"))).alias(name) for name, p in probs.items()]
    if group_cols:
        return q.groupBy(*group_cols).agg(*aggs)
    return q.agg(*aggs)
