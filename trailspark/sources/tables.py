"""The input tables and how to read them.

Every job reads its inputs by name from one folder holding ``<name>.parquet`` tables. Reading
through :func:`read_table` keeps the plan declarative, so Catalyst prunes columns and pushes
filters into the Parquet scan.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TOUCHPOINTS = "touchpoints"
COHORT_MEMBERS = "cohort_members"
FEATURE_ROWS = "feature_rows"
MODEL_SUMMARIES = "model_summaries"
FINE_DECISIONS = "fine_decisions"
SYNTHETIC_JOURNEYS = "synthetic_journeys"
EVENT_TAXONOMY = "event_taxonomy"

TOUCHPOINT_COLUMNS = [
    "event_id", "use_case", "event_type", "event_ts", "amount_net", "target", "company_id",
    "telesales_campaign_id", "person_id", "campaign_id", "primary_key", "ingested_at",
]

TOUCHPOINT_SCHEMA = (
    "event_id bigint, use_case string, event_type string, event_ts timestamp_ntz, "
    "amount_net double, target int, company_id bigint, telesales_campaign_id bigint, "
    "person_id bigint, campaign_id bigint, primary_key string, ingested_at timestamp_ntz"
)

# The nine feature columns of a feature row, in vector order.
FEATURE_COLUMNS = [
    "n_activity", "n_email_click", "n_letter", "n_tm_called_on", "n_webinar_attendee",
    "n_invoice_received", "n_payment_booked", "amount_net_sum", "days_since_first",
]

USE_CASES = ["telesales", "print", "webinar"]

MODEL_SUMMARY_SCHEMA = (
    "use_case string, train_size map<string,bigint>, test_size map<string,bigint>, "
    "f1_grid_test map<string,double>, balanced_acc_grid_test map<string,double>, "
    "confusion_matrix map<string,array<array<bigint>>>"
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists and is not an empty folder (any Hadoop file system)."""
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath)) and (not fs.getFileStatus(hpath).isDirectory() or len(fs.listStatus(hpath)) > 0)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def touchpoints(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, TOUCHPOINTS)


def cohort_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, COHORT_MEMBERS)


def feature_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, FEATURE_ROWS)


def model_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, MODEL_SUMMARIES)


def fine_decisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, FINE_DECISIONS)


def synthetic_journeys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, SYNTHETIC_JOURNEYS)


def event_taxonomy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, EVENT_TAXONOMY)


def read_model_summaries(spark: SparkSession, documents: dict[str, str]) -> DataFrame:
    """Read one JSON summary per use case, given by its path, into one row per grid point.

    A document has the form ``{metric: {grid point: value}}``. Every grid point that a metric has gets a
    row; values that its document lacks are null. A missing or unreadable document fails the job.
    """
    summaries = [spark.read.schema(MODEL_SUMMARY_SCHEMA).option("multiLine", True).option("mode", "FAILFAST")
                 .json(path).withColumn("use_case", F.lit(use_case)) for use_case, path in documents.items()]
    maps = ["train_size", "test_size", "f1_grid_test", "balanced_acc_grid_test", "confusion_matrix"]
    keys = [F.coalesce(F.map_keys(m), F.array().cast("array<string>")) for m in maps]
    points = reduce(DataFrame.unionByName, summaries).withColumn("grid_point", F.explode(F.array_distinct(F.concat(*keys))))
    value = {m: F.try_element_at(m, F.col("grid_point")) for m in maps}
    cell = {name: F.get(F.get(value["confusion_matrix"], F.lit(i)), F.lit(j)).alias(name)
            for name, i, j in (("tn", 0, 0), ("fp", 0, 1), ("fn", 1, 0), ("tp", 1, 1))}
    return points.select("use_case", "grid_point", value["train_size"].alias("train_size"), value["test_size"].alias("test_size"),
                         value["f1_grid_test"].alias("f1"), value["balanced_acc_grid_test"].alias("balanced_accuracy"), *cell.values())


def read_json_documents(spark: SparkSession, paths: str | list[str], schema: str = MODEL_SUMMARY_SCHEMA) -> DataFrame:
    """Read pretty-printed JSON documents (one per file), such as classifier summaries."""
    return spark.read.schema(schema).option("multiLine", True).json(paths)
