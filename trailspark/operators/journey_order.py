"""Journey order: what follows an event within its journey.

The obvious ``Window.partitionBy(journey).orderBy(...)`` puts a whole journey into one task, and one journey may
hold a large share of all events. Here all events are sorted once, by journey and time, over ranges of about equal
size: a long journey simply fills several of them. Each task looks at its range from front to back, and where a
journey goes on in the next range, that range's first event is handed to the one before.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from trailspark.sources.sinks import stage


def journey_order() -> list[Column]:
    """Journey order: event time ascending with nulls last, then event id."""
    return [F.col("event_ts").asc_nulls_last(), F.col("event_id").asc()]


def order_struct() -> Column:
    """A struct whose natural order is journey order (min over it picks the first event)."""
    return F.struct(F.col("event_ts").isNull().alias("ts_null"), F.col("event_ts").alias("ts"),
                    F.col("event_id").alias("id"))


def with_next_event(events: DataFrame, keys: list[str] | None = None, order: list[Column] | None = None,
                    value: str = "event_type", out: str = "next_event_type") -> DataFrame:
    """Add ``out``: ``value`` of the next row of the same journey in journey order (null at the end).

    ``keys`` name a journey and ``order`` its order, by default :func:`journey_order`; both must make the order of
    all rows total. The sorted rows are written once and read back, because Spark chooses the ranges by sampling
    and might choose others if it sorted again.
    """
    keys = keys or ["use_case", "journey_key"]
    order = [*[F.col(k).asc() for k in keys], *(order or journey_order())]
    ranges = events.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_range", F.spark_partition_id())
    schema = StructType([*ranges.schema, StructField(out, events.schema[value].dataType),
                         StructField("_first", BooleanType()), StructField("_last", BooleanType())])
    rows = stage(events.sparkSession, ranges.mapInArrow(
        lambda batches: _followed(batches, keys, value, out), schema), "ordered-events")

    # One row per range: its first event, for the last row of the range before.
    firsts = rows.where("_first").select("_range", F.struct(*keys).alias("_journey"), F.col(value).alias("_value"))
    by_range = Window.orderBy("_range")
    following = firsts.select("_range", F.lead("_journey").over(by_range).alias("_journey"), F.lead("_value").over(by_range).alias("_value"))
    goes_on = F.col("_last") & F.struct(*keys).eqNullSafe(F.col("_journey"))
    joined = rows.join(F.broadcast(following), "_range", "left")
    return joined.withColumn(out, F.when(goes_on, F.col("_value")).otherwise(F.col(out))).select(*events.columns, out)


def _followed(batches: Iterator[pa.RecordBatch], keys: list[str], value: str, out: str) -> Iterator[pa.RecordBatch]:
    """The sorted rows of a range with the next row's ``value`` if it is of the same journey, and marks on the first and
    last row. A batch waits for the first row of the next one."""
    def followed(batch: pa.RecordBatch, after: pa.RecordBatch | None, first: bool) -> pa.RecordBatch:
        n = len(batch)

        def next_values(name: str) -> pa.Array:
            column = batch.column(name)
            return pa.concat_arrays([column.slice(1), after.column(name).slice(0, 1) if after else pa.nulls(1, column.type)])

        same = pa.array([True] * (n - 1) + [after is not None])
        for key in keys:
            here, there = batch.column(key), next_values(key)
            same = pc.and_(same, pc.if_else(here.is_null(), there.is_null(), pc.fill_null(pc.equal(here, there), False)))
        following = pc.if_else(same, next_values(value), pa.nulls(n, batch.column(value).type))
        marks = [pa.array([first] + [False] * (n - 1)), pa.array([False] * (n - 1) + [after is None])]
        return pa.RecordBatch.from_arrays([*batch.columns, following, *marks], [*batch.schema.names, out, "_first", "_last"])

    waiting, first = None, True
    for batch in batches:
        if len(batch):
            if waiting:
                yield followed(waiting, batch, first)
                first = False
            waiting = batch
    if waiting:
        yield followed(waiting, None, first)
