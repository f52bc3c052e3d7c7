import json
import os

import pytest
from pyspark.sql import functions as F

from trailspark.operators.audit import model_scores
from trailspark.operators.events import cohort_events, with_journey_key
from trailspark.plans.ingest import ingest_event_csv, mark_chosen
from trailspark.sources import sinks
from trailspark.sources.tables import TOUCHPOINT_COLUMNS, TOUCHPOINT_SCHEMA, read_json_documents, touchpoints
from trailspark.testing import assert_same_rows


def _counts(df, cols):
    return sorted(tuple(r) for r in df.groupBy(*cols).count().collect())


def test_write_by_event_type_round_trip(spark, odd_dir, scratch):
    events = touchpoints(spark, odd_dir)
    root = os.path.join(scratch, "by-type")
    sinks.write_by_event_type(events, root)
    back = sinks.read_csv(spark, root, TOUCHPOINT_SCHEMA.replace("use_case string, event_type string, ", ""))
    kept = events.where(F.col("event_type").isNotNull())
    assert back.count() == kept.count()
    assert _counts(back, ["use_case", "event_type"]) == _counts(kept, ["use_case", "event_type"])
    assert_same_rows(back.select(*events.columns), kept.toPandas(), rel=0, abs_tol=0)


def test_write_by_target_drops_other_labels(spark, odd_dir, scratch):
    events = touchpoints(spark, odd_dir)
    root = os.path.join(scratch, "by-target")
    counts = {(r["use_case"], r["target"]): r["n_rows"] for r in sinks.write_by_target(events, root).collect()}
    expected = {(r[0], r[1]): r[2] for r in _counts(events.where(F.col("target").isin(0, 1)), ["use_case", "target"])}
    assert counts == expected
    assert spark.read.parquet(root).count() == sum(expected.values())


def test_event_files_become_one_ordered_log(spark, odd_dir, scratch):
    events = touchpoints(spark, odd_dir).select(*TOUCHPOINT_COLUMNS)
    # Made-up values that CSV files easily lose.
    strange = spark.createDataFrame(
        [(-1, "webinar", "letter", None, float("nan"), 1, None, None, None, None, ' a, "b" \n c', None),
         (-2, "webinar", "letter", None, None, 1, None, None, None, None, "", None)], TOUCHPOINT_SCHEMA)
    events = events.union(strange).union(strange)
    types = ["letter", "activity", "never delivered"]
    files = [os.path.join(scratch, f"{i}.csv") for i in range(len(types))]
    for path, event_type in zip(files, types):
        sinks.write_csv(events.where(F.col("event_type") == event_type), path)
    keyed = with_journey_key(events.where(F.col("event_type").isin(types)))
    chosen = keyed.where("event_id % 5 = 0").select("use_case", "journey_key")
    chosen = chosen.union(chosen).union(spark.createDataFrame([("webinar", "")], "use_case string, journey_key string"))
    out = os.path.join(scratch, "out")
    with pytest.raises(FileNotFoundError, match="gone.csv"):
        ingest_event_csv(spark, [*files, os.path.join(scratch, "gone.csv")], chosen, out)
    assert not os.path.exists(out)

    log = ingest_event_csv(spark, files, chosen, out)
    keys = {tuple(r) for r in chosen.collect() if r.journey_key is not None}
    want = sorted(repr((*r, (r.use_case, r.journey_key) in keys)) for r in keyed.collect())
    assert sorted(repr(tuple(r)) for r in log.collect()) == want and 0 < log.where("chosen").count() < len(want)
    for name, rows in (("events", log), ("chosen_events", log.where("chosen"))):
        written = [spark.read.parquet(os.path.join(out, name, f)).collect()
                   for f in sorted(os.listdir(os.path.join(out, name))) if f.startswith("part-")]
        written = [r for part in written for r in part]
        assert len(written) == rows.count()
        times = [(r.event_ts is None, r.event_ts or 0, r.event_id) for r in written]
        assert times == sorted(times)


def test_json_summaries_match_table_reading(spark, scratch):
    # A made-up classifier summary for the test; grid point "0" is missing from one map.
    doc = {"use_case": "print", "train_size": {"0": 80, "1": 70}, "test_size": {"0": 20},
           "f1_grid_test": {"1": 0.5}, "balanced_acc_grid_test": {"0": 0.75},
           "confusion_matrix": {"0": [[7, 3], [2, 8]]}}
    path = os.path.join(scratch, "print.json")
    with open(path, "w") as fh:
        json.dump(doc, fh, indent=2)
    row = model_scores(read_json_documents(spark, [path])).first()
    assert (row["train_size"], row["test_size"], row["f1"], row["balanced_accuracy"]) == (80, 20, None, 0.75)
    assert (row["test_pos"], row["test_neg"]) == (10, 10)


def test_overwriting_leaves_no_old_partitions(spark, scratch):
    rows = spark.createDataFrame([("print", "letter", 1), ("print", "call", 0)], "use_case string, event_type string, target int")
    for name, write in (("label", sinks.write_by_target), ("type", sinks.write_by_event_type)):
        root = os.path.join(scratch, name)
        write(rows, root)
        write(rows.where("target = 1"), root)
        left = spark.read.parquet(root) if name == "label" else sinks.read_csv(spark, root)
        assert left.count() == 1


def test_split_to_csv_keeps_every_value(spark, scratch):
    # Made-up values that CSV files and folder names easily lose.
    rows = spark.createDataFrame(
        [("print", t, v, x) for t in ("letter", "Letter", " letter", "", "007")
         for v, x in ((None, None), ("", float("nan")), (' a, "b" \n c\\', 0.1), (' a, "b" \n c\\', 0.1))] + [(None, "x", "y", 1.0)],
        "use_case string, event_type string, note string, amount double")
    root = os.path.join(scratch, "split")
    schema = "use_case string, event_type string, note string, amount double"
    back = sinks.split_to_csv(rows, root, ["use_case", "event_type"], schema)
    assert sorted(map(repr, back.collect())) == sorted(map(repr, rows.collect()))
    assert sinks.split_to_csv(rows.where("event_type = 'letter'"), root, ["use_case", "event_type"], schema).count() == 4


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _some_events(spark):
    return spark.createDataFrame(
        [(i, "webinar", "letter", None, 1.0, i % 2, None, None, None, None, f"p{i % 3}", None) for i in range(9)], TOUCHPOINT_SCHEMA)


def test_cohort_events_are_not_sorted_by_journey(spark):
    cohort = spark.createDataFrame([("p0", "webinar"), ("p0", "webinar"), (None, "webinar")], "journey_key string, use_case string")
    with sinks.session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        kept = cohort_events(_some_events(spark), cohort)
        assert "Sort" not in _plan(kept)
        assert sorted(r.event_id for r in kept.collect()) == [0, 3, 6]


def test_a_short_list_of_customers_is_sent_to_the_events(spark):
    chosen = spark.createDataFrame([("webinar", "p1")], "use_case string, journey_key string")
    marked = mark_chosen(with_journey_key(_some_events(spark)), chosen)
    assert "BroadcastHashJoin" in _plan(marked)
    assert sorted(r.event_id for r in marked.where("chosen").collect()) == [1, 4, 7]


@pytest.mark.parametrize("form", ["csv", "parquet"])
def test_partitioned_tables_are_written_without_sorting(spark, scratch, monkeypatch, form):
    key = "spark.sql.maxConcurrentOutputFileWriters"
    rows = spark.range(20).withColumn("part", F.col("id") % 2)
    writer, before, seen = type(rows.write), spark.conf.get(key), []
    write = getattr(writer, form)
    monkeypatch.setattr(writer, form, lambda *args: (seen.append(int(spark.conf.get(key))), write(*args)))
    getattr(sinks, f"write_{form}")(rows, os.path.join(scratch, "parts"), ["part"])
    assert seen[0] > 2 and spark.conf.get(key) == before
