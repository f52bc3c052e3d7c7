"""An event table, and tables summed up from it, that batches and micro-batches merge into.

The event table holds, per event, the delivery that wins under
:func:`trailspark.operators.events.delivery_order` (latest ingestion first), as raw touchpoint columns.
A summary has rows for each key (a day, a journey) that follow from the key's events alone.

All tables are cut into buckets by a hash of their key. A batch writes the buckets that it touches anew,
into folders of its own, and nothing of it counts until one last small file names these folders. So a
batch that is stopped anywhere leaves every table as it was and can start over, and readers never see half
of it. Merging a batch twice, or batches in any order, gives the same tables. Replaced folders stay, for
those who still read them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailspark.operators.events import latest_delivery
from trailspark.sources.sinks import stage
from trailspark.sources.tables import TOUCHPOINT_COLUMNS, TOUCHPOINT_SCHEMA, path_exists

BUCKET = "_bucket"
EVENTS = "events"
COMMIT_SCHEMA = "number long, batch_id string, table string, bucket int, folder string, n_rows long"


@dataclass(frozen=True)
class Summary:
    """A table with rows per key: ``events`` gives raw touchpoints their key (null keys have no rows), and
    ``rows`` makes a key's rows from all its events."""

    name: str
    keys: tuple[str, ...]
    schema: str
    events: Callable[[DataFrame], DataFrame]
    rows: Callable[[DataFrame], DataFrame]


class EventStore:
    def __init__(self, spark: SparkSession, path: str, summary: Summary | None = None, buckets: int = 64, order=None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.summary = summary
        self.buckets = buckets
        self.order = order

    def read(self) -> DataFrame:
        """The current latest delivery per event (raw touchpoint columns)."""
        return self._read(EVENTS, TOUCHPOINT_SCHEMA)

    def read_summary(self) -> DataFrame:
        return self._read(self.summary.name, self.summary.schema)

    def is_merged(self, batch_id: str) -> bool:
        return not self._commits().where(F.col("batch_id") == batch_id).isEmpty()

    def merge(self, batch: DataFrame, batch_id: str | None = None) -> None:
        """Merge raw touchpoints into the event table and bring the summary of every key they touch up to date.

        Keys are touched by an event's new delivery and by the one it replaces. Only the buckets of the
        batch's events and of the touched keys are written.
        """
        incoming = stage(self.spark, batch.select(*TOUCHPOINT_COLUMNS), "deliveries")
        touched = self._buckets_of(incoming, ["event_id"])
        before = self._read(EVENTS, TOUCHPOINT_SCHEMA, touched)
        # Events are dealt into buckets first and compared there, so that the table is shuffled once.
        merged = latest_delivery(self._dealt(before.unionByName(incoming), ["event_id"]), self.order, [BUCKET, "event_id"])
        written = [self._write(EVENTS, merged, touched)]
        if self.summary:
            after = self._open(TOUCHPOINT_SCHEMA, written[0])
            written.append(self._update_summary(incoming, before, after, touched))
        self._commit([entry for entries in written for entry in entries], batch_id)

    def _update_summary(self, incoming: DataFrame, before: DataFrame, after: DataFrame, touched: set[int]) -> list[tuple]:
        summary, keys = self.summary, list(self.summary.keys)
        changed = before.join(incoming.select("event_id"), "event_id", "left_semi").unionByName(incoming)
        changed_keys = stage(self.spark, summary.events(changed).select(*keys).dropna().distinct(), "changed-keys")
        untouched = self._read(EVENTS, TOUCHPOINT_SCHEMA, set(range(self.buckets)) - touched)
        fresh = summary.rows(summary.events(untouched.unionByName(after)).join(changed_keys, keys, "left_semi"))
        key_buckets = self._buckets_of(changed_keys, keys)
        kept = self._read(summary.name, summary.schema, key_buckets).join(changed_keys, keys, "left_anti")
        return self._write(summary.name, self._dealt(kept.unionByName(fresh), keys), key_buckets)

    def _bucket(self, keys: list[str]) -> F.Column:
        return F.pmod(F.xxhash64(*keys), F.lit(self.buckets)).cast("int")

    def _buckets_of(self, rows: DataFrame, keys: list[str]) -> set[int]:
        return {r[0] for r in rows.select(self._bucket(keys)).distinct().collect()}

    def _commits(self) -> DataFrame:
        if not path_exists(self.spark, f"{self.path}/commits"):
            return self.spark.createDataFrame([], COMMIT_SCHEMA)
        return self.spark.read.schema(COMMIT_SCHEMA).parquet(f"{self.path}/commits")

    def _read(self, table: str, schema: str, buckets: set[int] | None = None) -> DataFrame:
        newest = self._commits().where(F.col("table") == table).groupBy("bucket").agg(
            F.max_by(F.struct("table", "bucket", "folder", "n_rows"), "number").alias("e")).select("e.*").collect()
        return self._open(schema, [e for e in newest if buckets is None or e.bucket in buckets])

    def _open(self, schema: str, entries: list[tuple]) -> DataFrame:
        folders = [f"{self.path}/{table}/{folder}/{BUCKET}={bucket}" for table, bucket, folder, n_rows in entries if n_rows]
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def _dealt(self, rows: DataFrame, keys: list[str]) -> DataFrame:
        """The rows with their bucket, each bucket in one task."""
        return rows.withColumn(BUCKET, self._bucket(keys)).repartition(BUCKET)

    def _write(self, table: str, dealt: DataFrame, buckets: set[int]) -> list[tuple]:
        """Write whole buckets to a new folder; returns each one's table, number, folder and count of rows."""
        folder = uuid.uuid4().hex
        path = f"{self.path}/{table}/{folder}"
        dealt.write.partitionBy(BUCKET).parquet(path)
        counts = {}
        if buckets:
            counts = dict(self.spark.read.schema(f"{BUCKET} int").parquet(path).groupBy(BUCKET).count().collect())
        return [(table, bucket, folder, counts.get(bucket, 0)) for bucket in sorted(buckets)]

    def _commit(self, entries: list[tuple], batch_id: str | None) -> None:
        number = (self._commits().agg(F.max("number")).first()[0] or 0) + 1
        rows = [(number, batch_id, *entry) for entry in entries] or [(number, batch_id, None, None, None, 0)]
        # One file, so that it is there as a whole or not at all.
        self.spark.createDataFrame(rows, COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.path}/commits")
