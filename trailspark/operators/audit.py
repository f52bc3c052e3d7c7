"""Training-set audits: repeated feature vectors, class balance and external model scores.

A feature vector is the nine feature columns; two vectors are equal when every position is
equal, null equal to null (grouping semantics). Counting vectors is a grouping on the vector
columns with map-side partial counts, so the very common all-zero vector of idle journeys never
gathers its rows in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailspark.sources.tables import FEATURE_COLUMNS

SEGMENT = ["use_case", "split"]
HEAVY_COPIES = 10  # a vector is heavy when it occurs more than this many times


def _no_nulls(cols: list[str]):
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])


def vector_counts(features: DataFrame, by: list[str] | None = None, cols: list[str] | None = None) -> DataFrame:
    """One row per distinct vector within ``by``: ``by..., cols..., copies``."""
    by = by or SEGMENT
    cols = cols or FEATURE_COLUMNS
    return features.groupBy(*by, *cols).agg(F.count(F.lit(1)).alias("copies"))


def duplicate_stats(features: DataFrame, by: list[str] | None = None, cols: list[str] | None = None,
                    heavy_copies: int = HEAVY_COPIES) -> DataFrame:
    """Per segment: rows, distinct vectors, vectors seen twice or more, heavy vectors and their rows."""
    by = by or SEGMENT
    cols = cols or FEATURE_COLUMNS
    heavy = (F.col("copies") > heavy_copies) & _no_nulls(cols)
    return vector_counts(features, by, cols).groupBy(*by).agg(
        F.sum("copies").cast("long").alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct"),
        F.count_if(F.col("copies") >= 2).alias("dup_groups"),
        F.count_if(heavy).alias("heavy_groups"),
        F.coalesce(F.sum(F.when(heavy, F.col("copies"))), F.lit(0)).cast("long").alias("heavy_rows"),
    )


def flag_duplicates(features: DataFrame, by: list[str] | None = None, cols: list[str] | None = None) -> DataFrame:
    """Every row with the number of rows sharing its vector in its segment, and a flag.

    The per-vector counts are joined back on the vector with null-safe equality. A very common
    vector is one hot join key; adaptive execution splits that partition of the row side.
    """
    by = by or SEGMENT
    cols = cols or FEATURE_COLUMNS
    counts = vector_counts(features, by, cols).alias("c")
    rows = features.select("row_id", *by, *cols).alias("r")
    cond = [F.col(f"r.{c}").eqNullSafe(F.col(f"c.{c}")) for c in by + cols]
    return rows.join(counts, cond, "left").select(
        F.col("r.row_id").alias("row_id"), *[F.col(f"r.{c}").alias(c) for c in by],
        F.col("c.copies").alias("copies"), (F.col("c.copies") > 1).alias("is_duplicate"),
    )


def class_balance(features: DataFrame, by: list[str] | None = None) -> DataFrame:
    by = by or SEGMENT
    return features.groupBy(*by).agg(
        F.count_if(F.col("target") == 1).alias("n_pos"),
        F.count_if(F.col("target") == 0).alias("n_neg"),
    ).withColumn("positive_share", F.try_divide(F.col("n_pos"), F.col("n_pos") + F.col("n_neg")))


def duplicates_report(features: DataFrame) -> DataFrame:
    """Per use case, train and test side by side, with groups as percentages of rows."""
    stats = duplicate_stats(features)
    cols = []
    for split in ("train", "test"):
        s = F.col("split") == split
        rows = F.coalesce(F.max(F.when(s, F.col("n_rows"))), F.lit(0)).cast("long")
        dup = F.coalesce(F.max(F.when(s, F.col("dup_groups"))), F.lit(0)).cast("long")
        heavy = F.coalesce(F.max(F.when(s, F.col("heavy_groups"))), F.lit(0)).cast("long")
        cols += [rows.alias(f"{split}_rows"), dup.alias(f"{split}_dup_groups"),
                 heavy.alias(f"{split}_heavy_groups")]
    out = stats.groupBy("use_case").agg(*cols)
    for split in ("train", "test"):
        for kind in ("dup", "heavy"):
            out = out.withColumn(
                f"{split}_{kind}_pct",
                F.when(F.col(f"{split}_rows") > 0, 100.0 * F.col(f"{split}_{kind}_groups") / F.col(f"{split}_rows")),
            )
    return out.select(
        "use_case", "train_rows", "train_dup_groups", "train_dup_pct", "train_heavy_groups", "train_heavy_pct",
        "test_rows", "test_dup_groups", "test_dup_pct", "test_heavy_groups", "test_heavy_pct",
    )


GRID_POINT = "0"


def model_scores(summaries: DataFrame, grid_point: str = GRID_POINT) -> DataFrame:
    """Sizes, scores and test class counts at one grid point; null where the map lacks it."""
    cm = F.col("confusion_matrix").getItem(grid_point)
    return summaries.select(
        "use_case",
        F.col("train_size").getItem(grid_point).cast("long").alias("train_size"),
        F.col("test_size").getItem(grid_point).cast("long").alias("test_size"),
        F.col("f1_grid_test").getItem(grid_point).cast("double").alias("f1"),
        F.col("balanced_acc_grid_test").getItem(grid_point).cast("double").alias("balanced_accuracy"),
        (cm.getItem(1).getItem(0) + cm.getItem(1).getItem(1)).cast("long").alias("test_pos"),
        (cm.getItem(0).getItem(0) + cm.getItem(0).getItem(1)).cast("long").alias("test_neg"),
    )


def train_class_counts(features: DataFrame) -> DataFrame:
    return features.where(F.col("split") == "train").groupBy("use_case").agg(
        F.count_if(F.col("target") == 1).alias("train_pos"),
        F.count_if(F.col("target") == 0).alias("train_neg"),
    )


def model_report(summaries: DataFrame, features: DataFrame) -> DataFrame:
    scores = model_scores(summaries)
    counts = train_class_counts(features)
    return scores.join(counts, "use_case", "left").select(
        "use_case", "train_size", "test_size", "f1", "balanced_accuracy", "test_pos", "test_neg",
        F.coalesce("train_pos", F.lit(0)).cast("long").alias("train_pos"),
        F.coalesce("train_neg", F.lit(0)).cast("long").alias("train_neg"),
    )


def training_data_audit(features: DataFrame, summaries: DataFrame) -> DataFrame:
    """Per use case in either table: repeated vectors, class balance and model scores."""
    report = duplicates_report(features)
    counts = train_class_counts(features)
    scores = model_scores(summaries)
    joined = report.join(counts, "use_case", "full").join(scores, "use_case", "full")
    def zero(c: str):
        return F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)

    return joined.select(
        "use_case", zero("train_rows"), zero("test_rows"), zero("train_dup_groups"), zero("test_dup_groups"),
        zero("train_heavy_groups"), zero("test_heavy_groups"), zero("train_pos"), zero("train_neg"),
        "train_size", "test_size", "f1", "balanced_accuracy", "test_pos", "test_neg",
    )
