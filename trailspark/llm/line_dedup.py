"""Removal of repeated line runs, by a suffix array over the corpus's lines.

A document is a sequence of line ids. Prefix doubling ranks its suffixes: first by one line, then by two,
four and so on, where the rank of ``2k`` lines is that of the pair of ranks ``k`` lines apart. Suffixes of
equal rank share a prefix and lie side by side in the suffix array; they are an interval of it. Suffixes
whose rank is theirs alone have no copy and leave the work.

An interval of runs of at least ``min_words`` words is a repeated run. Its first occurrence in the order of
documents stays, and the lines of all later ones go. Every line of a longer repeated run lies in a shortest
run of ``min_words`` words that begins or ends inside it, so only these are looked up.

Everything is joins, groupings and windows within a document; a line that a third of all documents share is
one row of the rank tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailspark.sources.sinks import stage

#: A line weighs this much for each word and 1 besides, so that a document's lines have rising weight sums.
WORD_WEIGHT = 64


def document_key() -> Column:
    """Rows that share both id and text are one document."""
    return F.xxhash64("doc_id", "text")


def _ranked(suffixes: DataFrame, by: list[str]) -> DataFrame:
    """Give suffixes with equal ``by`` a common ``rank`` in sort order, and drop those without an equal."""
    spark = suffixes.sparkSession
    equal = suffixes.groupBy(*by).count().where("count > 1").select(*by)
    ranks = equal.repartitionByRange(*by).sortWithinPartitions(*by).withColumn("_rank", F.monotonically_increasing_id())
    ranked = suffixes.join(stage(spark, ranks, "line-ranks"), by)
    return ranked.select(*[c for c in suffixes.columns if c not in by], F.col("_rank").alias("rank"))


def _shortest_runs(lines: DataFrame, min_words: int) -> DataFrame:
    """``doc_id, key, start, n_lines``: for each line the shortest run of ``min_words`` words that begins
    there, and the one that ends there, within unbroken stretches of repeated lines."""
    in_doc = Window.partitionBy("key").orderBy("pos")
    stretches = lines.withColumn("stretch", F.col("pos") - F.row_number().over(in_doc))
    upto = F.sum("weight").over(Window.partitionBy("key", "stretch").orderBy("pos").rowsBetween(Window.unboundedPreceding, 0))
    stretches = stretches.withColumn("after", upto).withColumn("before", F.col("after") - F.col("weight"))
    enough = min_words * WORD_WEIGHT
    forward = Window.partitionBy("key", "stretch").orderBy("before").rangeBetween(0, enough - 1)
    backward = Window.partitionBy("key", "stretch").orderBy("after").rangeBetween(1 - enough, 0)
    runs = stretches.select(
        "doc_id", "key",
        F.struct(F.col("pos").alias("start"), F.count("*").over(forward).cast("int").alias("n_lines"),
                 F.sum("weight").over(forward).alias("weight")).alias("one"),
        F.struct(F.min("pos").over(backward).alias("start"), F.count("*").over(backward).cast("int").alias("n_lines"),
                 F.sum("weight").over(backward).alias("weight")).alias("two"))
    runs = runs.select("doc_id", "key", F.explode(F.array_distinct(F.array("one", "two"))).alias("run"))
    return runs.where(F.col("run.weight") >= enough).select("doc_id", "key", "run.start", "run.n_lines").distinct()


def repeated_runs(docs: DataFrame, *, min_words: int = 50) -> DataFrame:
    """The later copies of repeated line runs: per document ``key``, ``runs`` of lines ``start`` to ``end``
    (not included), counted from 0 and merged where they touch.

    The first copy is the one with the smallest ``doc_id`` (rows without one come first), then the first in
    the document. A copy that overlaps the first one is left alone.
    """
    spark = docs.sparkSession
    lines = docs.select("doc_id", document_key().alias("key"), F.posexplode(F.split("text", "\n")).alias("pos", "line"))
    n_words = F.when(F.trim("line") == "", 0).otherwise(
        F.length("line") - F.length(F.replace("line", F.lit(" "), F.lit(""))) + 1)
    lines = lines.select("doc_id", "key", "pos", (n_words * WORD_WEIGHT + 1).alias("weight"),
                         F.xxhash64("line").alias("id"), F.hash("line").alias("id2")).where("key is not null")
    lines = stage(spark, _ranked(lines, ["id", "id2"]).distinct(), "repeated-lines")
    runs = stage(spark, _shortest_runs(lines, min_words), "line-runs")

    longest = runs.agg(F.max("n_lines")).first()[0] or 0
    level = lines.select("key", "pos", "rank")
    levels = level.withColumn("level", F.lit(0))
    for k in range(1, longest.bit_length()):
        half = 1 << (k - 1)
        ahead = level.select("key", (F.col("pos") - half).alias("pos"), F.col("rank").alias("next_rank"))
        level = stage(spark, _ranked(level.join(ahead, ["key", "pos"]), ["rank", "next_rank"]), "line-suffixes")
        levels = levels.union(level.withColumn("level", F.lit(k)))

    # A run of n lines is the same as another if their first and their last 2**level lines are.
    runs = runs.withColumn("level", F.floor(F.log2("n_lines") + 1e-9).cast("int"))
    first = levels.select("level", "key", F.col("pos").alias("start"), F.col("rank").alias("first_rank"))
    last = levels.select("level", "key", F.col("pos").alias("last"), F.col("rank").alias("last_rank"))
    runs = (runs.withColumn("last", F.expr("start + n_lines - shiftleft(1, level)"))
            .join(first, ["level", "key", "start"]).join(last, ["level", "key", "last"]))
    same = ["n_lines", "first_rank", "last_rank"]
    at = F.struct("doc_id", "key", "start")
    origin = runs.groupBy(*same).agg(F.min(at).alias("origin"), F.count("*").alias("copies")).where("copies > 1")
    later = runs.join(origin.drop("copies"), same).where(
        "key <> origin.key or start >= origin.start + n_lines").select(
        "key", "start", (F.col("start") + F.col("n_lines")).alias("end"))

    earlier = Window.partitionBy("key").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    upto_here = Window.partitionBy("key").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, 0)
    apart = F.coalesce(F.col("start") > F.max("end").over(earlier), F.lit(True)).cast("int")
    merged = (later.distinct().withColumn("apart", apart).withColumn("part", F.sum("apart").over(upto_here))
              .groupBy("key", "part").agg(F.min("start").alias("start"), F.max("end").alias("end")))
    return merged.groupBy("key").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("runs"))


def remove_repeated_runs(docs: DataFrame, *, min_words: int = 50) -> DataFrame:
    """The documents with later copies of line runs of at least ``min_words`` words removed from ``text``.

    Adds ``removed_runs`` (``start``, ``end`` lines of the old text; null if none was removed). A document
    that is a later copy as a whole keeps an empty text. Null texts stay null.
    """
    runs = repeated_runs(docs, min_words=min_words).select(F.col("key").alias("_key"), F.col("runs").alias("removed_runs"))
    kept = F.filter(F.split("text", "\n"), lambda line, i: ~F.exists(
        "removed_runs", lambda r: (i >= r["start"]) & (i < r["end"])))
    joined = docs.drop("removed_runs").withColumn("_key", document_key()).join(runs, "_key", "left").drop("_key")
    return joined.withColumn("text", F.when(F.col("removed_runs").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")))


def drop_repeated_runs(docs: DataFrame, *, min_words: int = 50) -> DataFrame:
    """As :func:`remove_repeated_runs`, with the columns of ``docs`` only and without the documents of
    which nothing but white space is left."""
    cleaned = remove_repeated_runs(docs, min_words=min_words)
    return cleaned.where("removed_runs is null or text rlike '\\\\S'").select(*docs.columns)
