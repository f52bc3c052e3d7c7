"""Streams that are stopped between two of their writes end with the same tables after a restart."""

from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from trailspark.plans.incremental import CutoffTable
from trailspark.sources.tables import TOUCHPOINT_COLUMNS, TOUCHPOINT_SCHEMA
from trailspark.streaming import touchpoint_streams as streams
from trailspark.streaming.event_store import BUCKET, EVENTS, EventStore


def _touchpoint(event_id, journey, event_type, day, arrived):
    values = dict(event_id=event_id, use_case="webinar", event_type=event_type, event_ts=datetime(2024, 1, day),
                  primary_key=journey, ingested_at=datetime(2024, 1, arrived), target=0)
    return tuple(values.get(c) for c in TOUCHPOINT_COLUMNS)


# Made up for the test: the second delivery moves event 2 to another journey, day and type, and event 4
# comes between two earlier ones.
FIRST = [_touchpoint(1, "a", "open", 1, 10), _touchpoint(2, "a", "click", 2, 10), _touchpoint(3, "a", "buy", 5, 10)]
SECOND = [_touchpoint(2, "b", "visit", 3, 12), _touchpoint(4, "a", "call", 4, 12), _touchpoint(5, "b", "buy", 9, 12)]


def _stop_at(monkeypatch, place):
    """End the next merge with an error where it writes a table, or before it commits."""
    write, commit = EventStore._write, EventStore._commit

    def failing_write(self, table, *args):
        if place == "summary" and table != EVENTS:
            raise OSError("stopped")
        return write(self, table, *args)

    def failing_commit(self, *args):
        if place == "commit":
            raise OSError("stopped")
        return commit(self, *args)

    monkeypatch.setattr(EventStore, "_write", failing_write)
    monkeypatch.setattr(EventStore, "_commit", failing_commit)


@pytest.mark.parametrize("place", ["summary", "commit"])
@pytest.mark.parametrize("job,table,after_first,after_second", [
    (streams.journey_transitions, streams.transition_counts_table,
     {("open", "click", 1), ("click", "buy", 1)}, {("open", "call", 1), ("call", "buy", 1), ("visit", "buy", 1)}),
    (streams.daily_type_counts, streams.daily_counts_table,
     {(1, "open", 1), (2, "click", 1), (5, "buy", 1)},
     {(1, "open", 1), (3, "visit", 1), (4, "call", 1), (5, "buy", 1), (9, "buy", 1)}),
], ids=["transitions", "days"])
def test_stopped_stream_goes_on(spark, tmp_path, monkeypatch, place, job, table, after_first, after_second):
    landing, state = str(tmp_path / "landing"), str(tmp_path / "state")

    def rows():
        return {tuple(getattr(v, "day", v) for v in r[1:]) for r in table(spark, state).collect()}

    spark.createDataFrame(FIRST, TOUCHPOINT_SCHEMA).coalesce(1).write.parquet(landing)
    job(spark, landing, state)
    assert rows() == after_first
    spark.createDataFrame(SECOND, TOUCHPOINT_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
    with monkeypatch.context() as stopped, pytest.raises(StreamingQueryException):
        _stop_at(stopped, place)
        job(spark, landing, state)
    assert rows() == after_first
    job(spark, landing, state)
    assert rows() == after_second


def test_stopped_batch_is_merged_later_and_once(spark, tmp_path, monkeypatch):
    table = CutoffTable(spark, str(tmp_path), buckets=4)
    first, second = (spark.createDataFrame(rows, TOUCHPOINT_SCHEMA) for rows in (FIRST, SECOND))
    assert table.merge(first, "one")
    with monkeypatch.context() as stopped, pytest.raises(OSError):
        _stop_at(stopped, "commit")
        table.merge(second, "two")
    assert {(r.journey_key, r.n_events) for r in table.read().collect()} == {("a", 3)}
    assert table.merge(second, "two") and not table.merge(second, "two")
    assert table.merge(first.limit(0), "empty") and not table.merge(first, "empty")
    assert {(r.journey_key, r.n_events, r.last_event_ts.day) for r in table.read().collect()} == {("a", 3, 5), ("b", 2, 9)}


def test_a_merge_shuffles_the_event_table_once(spark, tmp_path, monkeypatch):
    shuffles = []
    write = EventStore._write

    def seen(self, table, rows, *args):
        if table == EVENTS:
            # Rows without their bucket would be shuffled again to be written.
            plan = rows._jdf.queryExecution().executedPlan().toString()
            shuffles.append(plan.count("Exchange hashpartitioning") + (BUCKET not in rows.columns))
        return write(self, table, rows, *args)

    monkeypatch.setattr(EventStore, "_write", seen)
    table = CutoffTable(spark, str(tmp_path), buckets=4)
    for batch, rows in (("one", FIRST), ("two", SECOND + SECOND)):
        table.merge(spark.createDataFrame(rows, TOUCHPOINT_SCHEMA), batch)
    assert shuffles == [1, 1]
    assert {(r.journey_key, r.n_events, r.last_event_ts.day) for r in table.read().collect()} == {("a", 3, 5), ("b", 2, 9)}
