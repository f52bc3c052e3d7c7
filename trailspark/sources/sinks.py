"""Writing outputs and staging intermediate tables in the shared scratch folder."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailspark.session import new_scratch_dir

#: Lets Spark delete a job's shuffle files at its end, not when the driver next collects garbage.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: With so many files open at once, a task writes partitioned tables as rows come, without sorting them all first.
OPEN_FILES = {"spark.sql.maxConcurrentOutputFileWriters": "512"}
#: Stands for quoted empty text while a CSV file is parsed; Spark would make it null.
EMPTY_TEXT = "\x00empty\x00"


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Hold session settings while a table is written."""
    before = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write a table, replacing the old one with all its partitions, whatever the session's setting."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    with session_settings(df.sparkSession, OPEN_FILES):
        writer.parquet(path)


def write_csv(df: DataFrame, path: str, partition_by: list[str] | None = None, compression: str = "none") -> None:
    """Write CSV with a header; quotes, spaces, line breaks and microseconds survive a round trip."""
    writer = (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .option("header", True)
        .option("compression", compression)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS")
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    with session_settings(df.sparkSession, OPEN_FILES):
        writer.csv(path)


def read_csv(spark: SparkSession, path: str | list[str], schema: str | None = None) -> DataFrame:
    reader = (
        spark.read.option("header", True)
        .option("multiLine", True)
        .option("emptyValue", EMPTY_TEXT)
        .option("escape", '"')
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS")
    )
    if schema:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", True)
    return reader.csv(path).replace(EMPTY_TEXT, "")


def stage(spark: SparkSession, df: DataFrame, purpose: str) -> DataFrame:
    """Materialise ``df`` as Parquet in the shared checkpoint folder and read it back.

    Used where one intermediate feeds several outputs: it is computed once, survives the loss
    of executors, and cuts the lineage. The shuffle files behind it go as soon as it is written.
    """
    path = new_scratch_dir(spark, purpose)
    with session_settings(spark, {SHUFFLE_CLEANUP: "true"}):
        df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def write_tables(spark: SparkSession, tables: dict[str, DataFrame], out_dir: str | None, job: str) -> dict[str, DataFrame]:
    """Write each table to the folder of its name in ``out_dir``, replacing the old one, and read it back.

    Without ``out_dir`` the tables go to a new folder of the job in the shared scratch folder.
    """
    root = (out_dir or new_scratch_dir(spark, job)).rstrip("/")
    for name, df in tables.items():
        write_parquet(df, f"{root}/{name}")
    return {name: spark.read.parquet(f"{root}/{name}") for name in tables}


def write_by_event_type(events: DataFrame, root: str) -> None:
    """One CSV folder per use case and event type (``use_case=../event_type=..``); null types dropped."""
    write_csv(events.where(F.col("event_type").isNotNull()), root, ["use_case", "event_type"])


def split_to_csv(rows: DataFrame, root: str, by: list[str], schema: str) -> DataFrame:
    """One CSV table per combination of the columns ``by``; returns the rows as read back.

    The tables hold all columns, so a value that a folder name can't express, such as empty text,
    is not lost. Fails if what was written differs from ``rows``.
    """
    folders = {c: f"{c}_table" for c in by}
    write_csv(rows.select("*", *[F.col(c).alias(folder) for c, folder in folders.items()]), root, list(folders.values()))
    back = read_csv(rows.sparkSession, root, schema).select(*rows.columns)
    if _checksum(back) != _checksum(rows):
        raise ValueError(f"the tables in {root} differ from the rows written")
    return back


def _checksum(rows: DataFrame) -> tuple:
    """Row count and an order-free sum of row hashes; nulls count with their column."""
    row_hash = F.xxhash64(*rows.columns, *[F.col(c).isNull() for c in rows.columns])
    return tuple(rows.agg(F.count(F.lit(1)), F.sum(row_hash.cast("decimal(38,0)"))).first())


def write_by_target(events: DataFrame, root: str) -> DataFrame:
    """One Parquet table per use case and label 0 or 1; other labels are dropped.

    Returns the row count of each written (use_case, target) table, counted from what was written.
    """
    write_parquet(events.where(F.col("target").isin(0, 1)), root, ["use_case", "target"])
    spark = events.sparkSession
    return spark.read.parquet(root).groupBy("use_case", "target").agg(F.count(F.lit(1)).alias("n_rows"))
