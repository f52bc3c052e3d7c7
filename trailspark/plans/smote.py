"""SMOTE jobs on the feature table: each takes ``(spark, tables_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailspark.operators import smote as sm
from trailspark.operators.neighbors import max_cosine
from trailspark.sources.sinks import stage
from trailspark.sources.tables import FEATURE_COLUMNS, feature_rows

DEFAULT_K = 15

# Brute force over all same-class pairs: the k nearest by distance, then neighbour row_id.
KNN_WITHIN_CLASS_SQL = f"""
WITH v AS (
  SELECT row_id, use_case, target, {", ".join(f"CAST({c} AS DOUBLE) AS f{i}" for i, c in enumerate(FEATURE_COLUMNS))}
  FROM feature_rows
  WHERE split = 'train' AND {" AND ".join(f"{c} IS NOT NULL" for c in FEATURE_COLUMNS)}
), d AS (
  SELECT a.row_id, b.row_id AS neighbour_row_id,
         sqrt({" + ".join(f"(a.f{i} - b.f{i}) * (a.f{i} - b.f{i})" for i in range(len(FEATURE_COLUMNS)))}) AS distance
  FROM v a JOIN v b ON a.use_case = b.use_case AND a.target = b.target AND a.row_id <> b.row_id
), r AS (
  SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY distance, neighbour_row_id) AS rank FROM d
)
SELECT row_id, CAST(rank AS INTEGER) AS rank, neighbour_row_id, distance FROM r WHERE rank <= {DEFAULT_K}
"""


def knn_within_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sm.knn_within_class(sm.train_vectors(feature_rows(spark, tables_dir)), DEFAULT_K)


def smote_generate(spark: SparkSession, tables_dir: str, k: int = DEFAULT_K, seed: int = 42) -> DataFrame:
    vectors = stage(spark, sm.train_vectors(feature_rows(spark, tables_dir)), "train-vectors")
    knn = stage(spark, sm.knn_within_class(vectors, k), "knn")
    return sm.smote_generate(vectors, knn, k, seed).select(
        "use_case", "target", "synthetic_no", "base_row_id", "neighbour_row_id", "u", "features")


def gaussian_noise(spark: SparkSession, tables_dir: str, sigma: float = 0.05) -> DataFrame:
    return sm.gaussian_noise(smote_generate(spark, tables_dir), sigma)


def cosine_best_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    vectors = sm.train_vectors(feature_rows(spark, tables_dir))
    synthetic = stage(spark, smote_generate(spark, tables_dir), "smote")
    return max_cosine(vectors, synthetic, ["use_case"], "row_id", "features").select(
        "row_id", "use_case", "max_cosine")


def mean_max_cosine(spark: SparkSession, tables_dir: str) -> DataFrame:
    vectors = sm.train_vectors(feature_rows(spark, tables_dir))
    synthetic = stage(spark, smote_generate(spark, tables_dir), "smote")
    best = max_cosine(vectors, synthetic, ["use_case"], "row_id", "features")
    n_syn = synthetic.groupBy("use_case").agg(F.count(F.lit(1)).alias("n_synthetic"))
    return best.groupBy("use_case").agg(F.avg("max_cosine").alias("mean_max_cosine"),
                                        F.count(F.lit(1)).alias("n_real")).join(n_syn, "use_case", "left").select(
        "use_case", "mean_max_cosine", "n_real", F.coalesce("n_synthetic", F.lit(0)).alias("n_synthetic"))
