"""Whitening: vectors as uncorrelated components of variance one.

The components are the leading eigenvectors of the covariance of the distinct vectors, so copies don't turn
them. The covariance matrix is never built: :mod:`trailspark.llm.eigenvectors` needs only its products with a
few directions, and each of these is one Spark pass over the distinct vectors. Vectors hold whole numbers and
are centred by whole-number arithmetic before anything is multiplied, so that a mean far from zero costs no
precision.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from trailspark.llm.eigenvectors import leading_eigenvectors
from trailspark.sources.sinks import stage

#: Numbers in a packed block of vectors.
BLOCK_VALUES = 1 << 18


@dataclass(frozen=True)
class Whitening:
    """What was learnt from ``n`` distinct vectors: all of it is bounded by their dimension.

    ``sums`` are the exact sums of each dimension, ``components`` the unit eigenvectors (columns) in the order
    of their falling ``variances``, ``total_variance`` the trace of the covariance. ``identity_error`` is the
    largest absolute entry of the whitened vectors' covariance minus the identity matrix.
    """

    n: int
    sums: tuple[int, ...]
    components: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float


def is_complete_vector(vector: Column) -> Column:
    """Whether a vector is there, not empty, and free of nulls, NaN and infinite entries."""
    finite = F.forall(vector, lambda e: e.isNotNull() & ~F.isnan(e) & (F.abs(e) < float("inf")))
    return F.coalesce(finite & (F.size(vector) > 0), F.lit(False))


def _centred(block: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """Vectors minus the mean: the mean's whole part is subtracted without rounding."""
    whole, rest = np.divmod(sums, n)
    return (block - whole) - rest / n


def learn_whitening(vectors: DataFrame, vector_col: str = "vector", n_components: int = 16) -> Whitening | None:
    """Learn from the distinct vectors of ``vector_col``, an array of whole numbers without nulls.

    Null vectors are left out; without any vector there is nothing to learn and the result is None. All must
    have one length, else the job fails. Components whose variance is no more than rounding are left out, so a
    table of few or dependent vectors has fewer than ``n_components``.
    """
    spark = vectors.sparkSession
    distinct = vectors.select(F.col(vector_col).cast("array<bigint>").alias("vector")).where("vector is not null").distinct()
    packed = stage(spark, distinct.mapInArrow(_pack, "n long, dimension int, vectors binary, sums array<long>"), "vectors")
    totals = (packed.select("dimension", F.posexplode("sums").alias("place", "part"), "n").groupBy("dimension", "place")
              .agg(F.sum(F.col("part").cast("decimal(38,0)")).alias("total"), F.sum("n").alias("n")).orderBy("place").collect())
    if not totals:
        return None
    if len({r.dimension for r in totals}) > 1:
        raise ValueError(f"vectors of different lengths: {sorted({r.dimension for r in totals})}")
    n, dimension, sums = int(totals[0].n), len(totals), np.array([int(r.total) for r in totals])

    def multiply(directions: np.ndarray) -> np.ndarray:
        """The covariance times each column."""
        return _summed_products(packed, n, sums, directions)

    trace = _summed_squares(packed, n, sums)
    if trace == 0:
        return Whitening(n, tuple(map(int, sums)), np.zeros((dimension, 0)), np.zeros(0), 0.0, 0.0)
    variances, components = leading_eigenvectors(multiply, dimension, n_components)
    real = variances > dimension * np.finfo(float).eps * variances[0]
    variances, components = variances[real], components[:, real]
    scaled = components / np.sqrt(variances)
    error = np.abs(scaled.T @ multiply(scaled) - np.eye(len(variances))).max()
    return Whitening(n, tuple(map(int, sums)), components, variances, trace, float(error))


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors as blocks of 64-bit integers, with each block's sums."""
    for batch in batches:
        column = batch.column(0)
        lengths = column.value_lengths().to_numpy(zero_copy_only=False)
        values, ends = column.flatten().to_numpy(zero_copy_only=False), np.cumsum(lengths)
        for length in np.unique(lengths):
            of_length = np.concatenate([values[e - length:e] for e in ends[lengths == length]] or [values[:0]])
            of_length = of_length.reshape(-1, length)
            step = max(1, BLOCK_VALUES // max(1, length))
            blocks = [of_length[i:i + step] for i in range(0, len(of_length), step)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([len(b) for b in blocks], pa.int64()), pa.array([length] * len(blocks), pa.int32()),
                 pa.array([b.tobytes() for b in blocks], pa.binary()),
                 pa.array([b.sum(axis=0).tolist() for b in blocks], pa.list_(pa.int64()))],
                ["n", "dimension", "vectors", "sums"])


def _blocks(batches: Iterator[pa.RecordBatch], n: int, sums: np.ndarray) -> Iterator[np.ndarray]:
    for batch in batches:
        for block in batch.column(0):
            yield _centred(np.frombuffer(block.as_buffer(), np.int64).reshape(-1, len(sums)), n, sums)


def _summed_products(packed: DataFrame, n: int, sums: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """One pass: each task adds up its share of ``covariance @ directions``, and Spark adds the shares."""
    names = [f"c{i}" for i in range(directions.shape[1])]

    def products(batches):
        total = np.zeros(directions.shape)
        for block in _blocks(batches, n, sums):
            total += block.T @ (block @ directions)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(len(total)), pa.int32()), *map(pa.array, np.ascontiguousarray(total.T))], ["place", *names])

    shares = packed.select("vectors").mapInArrow(products, ", ".join(["place int", *[f"{c} double" for c in names]]))
    rows = shares.groupBy("place").agg(*[F.sum(c) for c in names]).orderBy("place").collect()
    return np.array([r[1:] for r in rows]) / n


def _summed_squares(packed: DataFrame, n: int, sums: np.ndarray) -> float:
    """The trace of the covariance."""
    def squares(batches):
        yield pa.RecordBatch.from_arrays(
            [pa.array([sum(float((b * b).sum()) for b in _blocks(batches, n, sums))], pa.float64())], ["total"])

    return packed.select("vectors").mapInArrow(squares, "total double").agg(F.sum("total")).first()[0] / n


def whitened(vector: Column, model: Whitening) -> Column:
    """Each vector's components divided by their deviations; null for a null vector."""
    sums, scaled = np.array(model.sums), model.components / np.sqrt(model.variances)

    @pandas_udf("array<double>")
    def project(column: pd.Series) -> pd.Series:
        there = np.flatnonzero(column.notna())
        out = np.full(len(column), None, object)
        if len(there):
            for i, row in zip(there, _centred(np.stack(column.iloc[there]).astype(np.int64), model.n, sums) @ scaled):
                out[i] = row
        return pd.Series(out)

    return project(vector)


def squared_deviation(vector: Column, model: Whitening) -> Column:
    """The exact sum over dimensions of ``(n * x - sum) ** 2``: ``n ** 2`` times the squared distance from the mean."""
    sums = F.array(*[F.lit(s) for s in model.sums])
    differences = F.zip_with(vector, sums, lambda x, s: x * F.lit(model.n).cast("bigint") - s)
    return F.aggregate(differences, F.lit(0).cast("bigint"), lambda total, d: total + d * d)


def whiten(vectors: DataFrame, vector_col: str = "vector", n_components: int = 16) -> DataFrame:
    """One row per row of ``vectors`` and component, from 1 by falling variance.

    ``vector_col`` holds arrays of whole numbers. It gives way to ``component``, ``n`` (distinct vectors learnt
    from), ``deviation`` (see :func:`squared_deviation`), ``whitened``, ``explained`` (the component's share of
    all variance) and ``identity_error``; other columns stay, except those with these names. Rows with a null
    vector have no components and so no row, nor have equal vectors throughout or an empty table.
    """
    added = "component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
    others = [c for c in vectors.columns if c != vector_col and c not in [a.split()[0] for a in added.split(", ")]]
    model = learn_whitening(vectors, vector_col, n_components)
    if model is None or not len(model.variances):
        return vectors.select(*others, *[F.lit(None).cast(a.split()[1]).alias(a.split()[0]) for a in added.split(", ")]).limit(0)
    vector = F.col(vector_col).cast("array<bigint>")
    shares = F.array(*[F.lit(float(v / model.total_variance)) for v in model.variances])
    rows = vectors.where(F.col(vector_col).isNotNull()).select(
        *others, squared_deviation(vector, model).alias("deviation"), whitened(vector, model).alias("_all"))
    return rows.select(*others, "deviation", F.posexplode("_all").alias("_place", "whitened")).select(
        *others, (F.col("_place") + 1).alias("component"), F.lit(model.n).cast("bigint").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("_place")).alias("explained"), F.lit(model.identity_error).alias("identity_error"))
