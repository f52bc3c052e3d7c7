"""Rule checks for raw touchpoints: every row gets the sorted list of rules it breaks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailspark.functions.keys import key_part_missing, normalise_type
from trailspark.sources.tables import TOUCHPOINT_COLUMNS

EARLIEST_VALID_TS = "2000-01-01 00:00:00"


def validate_touchpoints(touchpoints: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """All touchpoint columns plus ``reasons`` (sorted codes) and ``valid`` (no reason).

    Codes: null_key, bad_type (null or not a known type after trimming and lower-casing),
    null_ts, bad_ts (before 2000-01-01 or after ingestion), bad_target (null or not 0/1),
    bad_amount (NaN).
    """
    known = F.broadcast(taxonomy.select(F.col("event_type").alias("_known_type")).distinct())
    rows = touchpoints.select(*TOUCHPOINT_COLUMNS).join(
        known, normalise_type("event_type") == F.col("_known_type"), "left"
    )
    ts = F.col("event_ts")
    checks = [
        ("null_key", key_part_missing()),
        ("bad_type", F.col("event_type").isNull() | F.col("_known_type").isNull()),
        ("null_ts", ts.isNull()),
        ("bad_ts", ts.isNotNull() & ((ts < F.lit(EARLIEST_VALID_TS).cast("timestamp_ntz")) | (ts > F.col("ingested_at")))),
        ("bad_target", F.col("target").isNull() | ~F.col("target").isin(0, 1)),
        ("bad_amount", F.col("amount_net").isNotNull() & F.isnan("amount_net")),
    ]
    codes = F.array(*[F.when(cond, F.lit(code)) for code, cond in checks])
    reasons = F.array_sort(F.filter(codes, lambda c: c.isNotNull()))
    return rows.withColumn("reasons", reasons).withColumn("valid", F.size("reasons") == 0).select(
        *TOUCHPOINT_COLUMNS, "reasons", "valid"
    )
