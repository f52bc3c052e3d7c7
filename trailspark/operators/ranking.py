"""Row numbers over large groups without a single-task sort.

``row_number().over(Window.partitionBy(g).orderBy(o))`` sorts each group ``g`` inside one task.
When a group is as large as a table (for example all journeys of one use case), that task holds
the whole group. :func:`ordered_index` gives the same numbers from a distributed range sort: rows
are range-partitioned on ``(g, o)``, numbered inside each range partition, and shifted by the
row counts of the earlier partitions of the same group, taken from a table with one row per
(partition, group).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailspark.sources.sinks import stage


def _range_partitioned(df: DataFrame, order: list[Column], num_partitions: int | None) -> DataFrame:
    """``df`` dealt out by ranges of ``order``, with the partition's number, written once and read back.

    Spark samples the rows to choose the ranges. Two uses of the same unwritten plan may sample
    differently, and then offsets taken from one don't fit the rows of the other.
    """
    spark = df.sparkSession
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    return stage(spark, df.repartitionByRange(parts, *order).withColumn("_range_part", F.spark_partition_id()), "ranges")


def ordered_index(df: DataFrame, group_cols: list[str], order_cols: list[Column], out: str,
                  num_partitions: int | None = None) -> DataFrame:
    """Add ``out``: 1-based position of each row within its group under ``order_cols``.

    ``order_cols`` must make the order total (end with a unique column).
    """
    ranged = _range_partitioned(df, [*map(F.col, group_cols), *order_cols], num_partitions)
    w = Window.partitionBy("_range_part", *group_cols).orderBy(*order_cols)
    local = ranged.withColumn("_local_index", F.row_number().over(w))
    counts = ranged.groupBy("_range_part", *group_cols).agg(F.count(F.lit(1)).alias("_part_rows"))
    before = Window.partitionBy(*group_cols).orderBy("_range_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_range_part", *group_cols,
                            F.coalesce(F.sum("_part_rows").over(before), F.lit(0)).alias("_offset"))
    # One row per (range partition, group): at most partitions x groups rows.
    return (
        _join_offsets(local, offsets, group_cols)
        .withColumn(out, (F.col("_local_index") + F.col("_offset")).cast("long"))
        .drop("_range_part", "_local_index", "_offset")
    )


def _join_offsets(rows: DataFrame, offsets: DataFrame, group_cols: list[str]) -> DataFrame:
    """Left join of the per-(range partition, group) table, null-safe on the group keys."""
    renamed = offsets.select(*[F.col(c).alias(f"_o_{c}") for c in ["_range_part", *group_cols]],
                             *[c for c in offsets.columns if c not in ["_range_part", *group_cols]])
    on = [F.col(c).eqNullSafe(F.col(f"_o_{c}")) for c in ["_range_part", *group_cols]]
    return rows.join(F.broadcast(renamed), on, "left").drop(*[f"_o_{c}" for c in ["_range_part", *group_cols]])


def running_totals(df: DataFrame, group_cols: list[str], order_col: str, sum_cols: list[str],
                   num_partitions: int | None = None) -> DataFrame:
    """Add ``cum_<c>`` (running sum of ``c`` up to and including the row) and ``next_<order_col>``.

    ``order_col`` must be unique within a group (for example after grouping by it). Like
    :func:`ordered_index`, the running sums come from a range sort with per-partition offsets, so
    no group has to fit in one task.
    """
    ranged = _range_partitioned(df, [*map(F.col, group_cols), F.col(order_col)], num_partitions)
    w = Window.partitionBy("_range_part", *group_cols).orderBy(order_col)
    cum = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = ranged.select(
        "*", *[F.sum(c).over(cum).alias(f"_local_cum_{c}") for c in sum_cols],
        F.lead(order_col).over(w).alias("_local_next"),
    )
    stats = ranged.groupBy("_range_part", *group_cols).agg(
        *[F.sum(c).alias(f"_part_{c}") for c in sum_cols], F.min(order_col).alias("_part_first")
    )
    wp = Window.partitionBy(*group_cols).orderBy("_range_part")
    before = wp.rowsBetween(Window.unboundedPreceding, -1)
    offsets = stats.select(
        "_range_part", *group_cols,
        *[F.coalesce(F.sum(f"_part_{c}").over(before), F.lit(0)).alias(f"_off_{c}") for c in sum_cols],
        F.lead("_part_first").over(wp).alias("_next_part_first"),
    )
    # One row per (range partition, group): at most partitions + groups rows.
    out = _join_offsets(local, offsets, group_cols)
    for c in sum_cols:
        out = out.withColumn(f"cum_{c}", F.col(f"_local_cum_{c}") + F.col(f"_off_{c}"))
    out = out.withColumn(f"next_{order_col}", F.coalesce(F.col("_local_next"), F.col("_next_part_first")))
    drop = ["_range_part", "_local_next", "_next_part_first"] + [f"_local_cum_{c}" for c in sum_cols] + [
        f"_off_{c}" for c in sum_cols]
    return out.drop(*drop)
