"""Publishing a synthetic event log: collision-free ids, cutoff dates, per-type outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SYNTHETIC_COLUMNS = ["row_id", "use_case", "target", "customer_id", "event_type", "event_time", "date", "amount_net"]


def merge_labels(synthetic: DataFrame) -> DataFrame:
    """Prefix customer ids with the label (``1_synthetic_7``) so both labels can share a table."""
    return synthetic.withColumn(
        "customer_id", F.concat(F.col("target").cast("string"), F.lit("_"), F.col("customer_id"))
    ).select(*SYNTHETIC_COLUMNS)


def customer_cutoff_dates(merged: DataFrame) -> DataFrame:
    """Per merged customer: the latest event date and the label."""
    return merged.groupBy("use_case", "customer_id").agg(
        F.max("date").alias("date"), F.max("target").alias("target")
    )
