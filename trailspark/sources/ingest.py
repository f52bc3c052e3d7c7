"""Ingesting per-type event sources into one raw event table per use case.

Each use case delivers one source per event type (a Parquet folder on any Hadoop file system).
Sources are read one by one so that a missing or unreadable source is skipped and reported
instead of failing the run; the readable ones are stacked by column name (missing columns
become null) and written as the use case's raw table.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from trailspark.sources import sinks
from trailspark.sources.tables import path_exists


@dataclass(frozen=True)
class EventSource:
    use_case: str
    event_type: str
    path: str


@dataclass
class IngestResult:
    tables: dict[str, DataFrame] = field(default_factory=dict)
    skipped: list[tuple[EventSource, str]] = field(default_factory=list)
    written: dict[str, str] = field(default_factory=dict)


def read_sources(spark: SparkSession, sources: list[EventSource], schema: str | None = None) -> IngestResult:
    """Stack the readable sources per use case; record the ones that could not be read."""
    result = IngestResult()
    for source in sources:
        try:
            reader = spark.read.schema(schema) if schema else spark.read
            df = reader.parquet(source.path)
            # A count without columns reads only the footers of every file, as a distributed
            # job: a missing folder or a file that is not Parquet fails here, not in the write.
            df.select().count()
        except Exception as err:  # a bad source is reported, never fatal
            result.skipped.append((source, str(err).splitlines()[0] if str(err) else type(err).__name__))
            continue
        current = result.tables.get(source.use_case)
        result.tables[source.use_case] = df if current is None else current.unionByName(df, allowMissingColumns=True)
    return result


def ingest_event_sources(spark: SparkSession, sources: list[EventSource], out_dir: str | None = None,
                         schema: str | None = None) -> IngestResult:
    """Read, stack and (when ``out_dir`` is given) write one Parquet table per use case.

    A use case without any readable source writes nothing, so its previous table stays.
    """
    result = read_sources(spark, sources, schema)
    if out_dir:
        for use_case, df in result.tables.items():
            path = f"{out_dir.rstrip('/')}/{use_case}"
            sinks.write_parquet(df, path)
            result.written[use_case] = path
    return result


def stacked(result: IngestResult) -> DataFrame | None:
    """All ingested rows of all use cases as one DataFrame."""
    out = None
    for df in result.tables.values():
        out = df if out is None else out.unionByName(df, allowMissingColumns=True)
    return out


def read_event_files(spark: SparkSession, files: list[str], schema: str) -> DataFrame:
    """Read CSV files, or folders of them, with one schema as one table.

    Unlike :func:`read_sources`, every file must exist: all missing ones are named in the error.
    """
    missing = [path for path in files if not path_exists(spark, path)]
    if missing:
        raise FileNotFoundError(f"missing event files: {', '.join(missing)}")
    return sinks.read_csv(spark, files, schema)
