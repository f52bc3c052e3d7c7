"""Event-log synthesis: segment statistics, training states, journey lengths, sampling, decoding.

A *segment* is one use case and one label. The generator draws, per synthetic event, a latent
(type code, day offset) state from normals with the segment's moments, moves it along a fitted
flow (:mod:`trailspark.operators.flow`), and decodes it back into an event type and a date. Each
synthetic customer gets the length of a real cohort journey of its segment, drawn with
replacement, and amounts are independent normal draws.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trailspark.functions.keyed_random import normal, uniform
from trailspark.functions.keys import nan_to_null

SEGMENT = ["use_case", "target"]

# Synthetic customers per segment (use case, label): the default generation sizes.
DEFAULT_CUSTOMERS = {
    ("telesales", 0): 9663, ("telesales", 1): 5262,
    ("print", 0): 7349, ("print", 1): 6285,
    ("webinar", 0): 81648, ("webinar", 1): 36352,
}


def segment_rows(cohort_rows: DataFrame) -> DataFrame:
    """Cohort rows with a 0/1 label and an event time."""
    return cohort_rows.where(F.col("target").isin(0, 1) & F.col("event_ts").isNotNull())


def type_dictionary(rows: DataFrame) -> DataFrame:
    """Per segment, its distinct non-null types as written, coded 0..K-1 in text order."""
    types = rows.where(F.col("event_type").isNotNull()).select(*SEGMENT, "event_type").distinct()
    # At most segments x types rows.
    w = Window.partitionBy(*SEGMENT).orderBy("event_type")
    return types.withColumn("type_code", (F.row_number().over(w) - 1).cast("int"))


def segment_starts(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*SEGMENT).agg(F.min("event_ts").alias("start_ts"))


def coded_rows(rows: DataFrame) -> DataFrame:
    """Segment rows with type_code (null for a null type) and whole days since the segment start."""
    dictionary = type_dictionary(rows)
    starts = segment_starts(rows)
    return (
        rows.join(F.broadcast(starts), SEGMENT)
        .join(F.broadcast(dictionary), SEGMENT + ["event_type"], "left")
        .withColumn("day_offset", F.timestamp_diff("DAY", F.col("start_ts"), F.col("event_ts")).cast("int"))
    )


def segment_moments(cohort_rows: DataFrame) -> DataFrame:
    """Per segment: start time, mean and sample deviation of type code, day offset and amount."""
    coded = coded_rows(segment_rows(cohort_rows))
    amount = nan_to_null("amount_net")
    return coded.groupBy(*SEGMENT).agg(
        F.min("start_ts").alias("start_ts"),
        F.avg("type_code").alias("type_mean"), F.stddev_samp("type_code").alias("type_std"),
        F.avg("day_offset").alias("day_mean"), F.stddev_samp("day_offset").alias("day_std"),
        F.avg(amount).alias("amount_mean"), F.stddev_samp(amount).alias("amount_std"),
    )


def flow_training_states(cohort_rows: DataFrame) -> DataFrame:
    """Weighted (type code, day offset) states per segment: the flow's training input."""
    rows = segment_rows(cohort_rows).where(F.col("event_type").isNotNull())
    return coded_rows(rows).groupBy(*SEGMENT, "type_code", "event_type", "day_offset").agg(
        F.count(F.lit(1)).alias("weight")
    ).select(*SEGMENT, "type_code", "event_type", "day_offset", "weight")


def real_journey_lengths(rows: DataFrame) -> DataFrame:
    """Per segment (label 0 or 1), rows per non-null journey key."""
    return rows.where(F.col("target").isin(0, 1) & F.col("journey_key").isNotNull()).groupBy(
        *SEGMENT, "journey_key"
    ).agg(F.count(F.lit(1)).alias("n_events"))


def customers_table(spark, customers) -> DataFrame:
    """One row per synthetic customer: ``use_case, target, customer_no``.

    ``customers`` is a dict ``{(use_case, target): count}`` or a DataFrame ``use_case, target, n``.
    Rows come from ``spark.range`` over the total and a broadcast table of segment offsets (one
    row per segment), so they are generated in parallel however large the counts are.
    """
    if isinstance(customers, dict):
        customers = spark.createDataFrame([(uc, int(t), int(n)) for (uc, t), n in sorted(customers.items())],
                                          "use_case string, target int, n long")
    w = Window.orderBy("use_case", "target").rowsBetween(Window.unboundedPreceding, -1)
    seg = customers.select("use_case", "target", F.col("n").cast("long").alias("n")).withColumn(
        "lo", F.coalesce(F.sum("n").over(w), F.lit(0)).cast("long")
    ).withColumn("hi", F.col("lo") + F.col("n")).persist()
    total = seg.agg(F.max("hi")).first()[0] or 0
    ids = spark.range(total)
    return ids.join(F.broadcast(seg), (F.col("id") >= F.col("lo")) & (F.col("id") < F.col("hi"))).select(
        "use_case", "target", (F.col("id") - F.col("lo")).alias("customer_no")
    )


def customers_like_real(lengths: DataFrame) -> DataFrame:
    """As many synthetic customers per segment as it has real cohort journeys."""
    return lengths.groupBy(*SEGMENT).agg(F.count(F.lit(1)).alias("n"))


#: Stretches of a segment's draws that its lengths are looked up by.
LOOKUP_STRETCHES = 1024


def bootstrap_journey_lengths(lengths: DataFrame, customers=None, seed: int = 42) -> DataFrame:
    """Each synthetic customer gets the length of a real journey of its segment, with replacement.

    ``lengths`` (:func:`real_journey_lengths`) has one row per real journey, each equally likely. Journeys are
    counted by length, so that a segment's distinct lengths cover the numbers from 0 to its journeys; a customer
    draws a number. Segments without real journeys give no rows.
    """
    counted = lengths.groupBy(*SEGMENT, "n_events").agg(F.count(F.lit(1)).alias("_c"))
    total = Window.partitionBy(*SEGMENT)
    # A row per distinct length: far fewer than journeys.
    spans = counted.withColumn("_to", F.sum("_c").over(total.orderBy("n_events"))).withColumn("_n", F.sum("_c").over(total))
    stretch = F.ceil(F.col("_n") / LOOKUP_STRETCHES)
    spans = spans.select(*SEGMENT, "n_events", (F.col("_to") - F.col("_c")).alias("_from"), "_to", F.explode(F.sequence(
        F.floor((F.col("_to") - F.col("_c")) / stretch), F.floor((F.col("_to") - 1) / stretch))).alias("_stretch"))
    sizes = counted.groupBy(*SEGMENT).agg(F.sum("_c").alias("_n"))
    cust = customers_table(lengths.sparkSession, DEFAULT_CUSTOMERS if customers is None else customers)
    draws = cust.join(F.broadcast(sizes), SEGMENT).withColumn(
        "_draw", F.floor(uniform(seed, "journey_length", "use_case", "target", "customer_no") * F.col("_n"))
    ).withColumn("_stretch", F.floor(F.col("_draw") / stretch))
    hit = (F.col("_from") <= F.col("_draw")) & (F.col("_draw") < F.col("_to"))
    return draws.join(spans, [*SEGMENT, "_stretch"]).where(hit).select(
        *SEGMENT, "customer_no", F.col("n_events").cast("long").alias("n_events"))


def explode_events(lengths: DataFrame, block: int = 4096) -> DataFrame:
    """One row per (customer, event_no) for ``n_events`` events per customer.

    A customer's events are first split into blocks of ``block`` rows and the blocks spread over
    partitions, so one very long journey does not make one task generate all its rows.
    """
    blocks = lengths.withColumn(
        "_block", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("n_events") - 1) / block).cast("long")))
    )
    spread = blocks.repartition(*SEGMENT, "customer_no", "_block")
    return spread.withColumn(
        "event_no",
        F.explode(F.sequence(F.col("_block") * block,
                             F.least(F.col("n_events"), (F.col("_block") + 1) * block) - 1)),
    ).drop("_block")


def sample_latent_events(events: DataFrame, moments: DataFrame, seed: int = 42) -> DataFrame:
    """Per synthetic event: x ~ N(type_mean, type_std) and t ~ N(day_mean, day_std)."""
    keys = ["use_case", "target", "customer_no", "event_no"]
    m = F.broadcast(moments.select(*SEGMENT, "type_mean", "type_std", "day_mean", "day_std"))
    return events.join(m, SEGMENT).select(
        *keys,
        (F.col("type_mean") + F.coalesce(F.col("type_std"), F.lit(0.0)) * normal(seed, "type", *keys)).alias("x"),
        (F.col("day_mean") + F.coalesce(F.col("day_std"), F.lit(0.0)) * normal(seed, "day", *keys)).alias("t"),
    )


def sample_amounts(events: DataFrame, moments: DataFrame, seed: int = 42) -> DataFrame:
    """Per synthetic event: a normal amount with the segment's mean and deviation."""
    keys = ["use_case", "target", "customer_no", "event_no"]
    m = F.broadcast(moments.select(*SEGMENT, "amount_mean", "amount_std"))
    return events.join(m, SEGMENT).withColumn(
        "amount_net",
        F.col("amount_mean") + F.coalesce(F.col("amount_std"), F.lit(0.0)) * normal(seed, "amount", *keys),
    ).drop("amount_mean", "amount_std")


def decode_states(states: DataFrame, dictionary: DataFrame, starts: DataFrame,
                  extra: list[str] | None = None) -> DataFrame:
    """Flowed (x, t) states to event type, event time and date of the synthetic log.

    The type is the category numbered ``(x truncated toward zero) mod K``, taken non-negative;
    the date is the segment start plus ``t`` days, rounded to the microsecond.
    """
    k = dictionary.groupBy(*SEGMENT).agg(F.count(F.lit(1)).alias("_k"))
    seg = F.broadcast(starts.join(k, SEGMENT))
    coded = states.join(seg, SEGMENT).withColumn(
        "type_code", F.pmod(F.col("x").cast("long"), F.col("_k")).cast("int")
    )
    return coded.join(F.broadcast(dictionary), SEGMENT + ["type_code"], "left").select(
        *SEGMENT,
        F.concat(F.lit("synthetic_"), F.col("customer_no").cast("string")).alias("customer_id"),
        F.col("event_no").cast("long").alias("event_no"),
        "event_type",
        F.col("t").alias("event_time"),
        F.timestamp_add("MICROSECOND", F.round(F.col("t") * F.lit(86400e6)).cast("long"), F.col("start_ts")).alias("date"),
        *(extra or []),
    )
