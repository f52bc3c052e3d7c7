"""Nearest vectors by randomly rotated one-bit codes.

Every vector is taken from a common centre, turned by a random rotation and kept as one bit per dimension, the
sign, with two numbers that correct for what the signs lose: its length, and the product of its direction with
the direction that its signs stand for. From these, the product with any query is estimated, and with it the
distance, within an error that the same numbers bound. Only vectors whose distance may be below that of the
``k`` nearest known so far are compared exactly.

A search goes over the whole index for all queries. The queries are written to the shared folder in files of
bounded size; each task holds its share of the index against one file.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trailspark.llm.shared_files import read_parquet_file
from trailspark.sources.sinks import stage

#: Rows that the centre and the first distance limits are taken from.
SAMPLE_VECTORS = 4096
#: Deviations of the estimate's error that its bound allows for.
ERROR_DEVIATIONS = 2.5
#: Queries in a file, and pairs that a task estimates or compares at once.
QUERY_FILE_ROWS = 1 << 15
PAIRS_AT_ONCE = 1 << 20


def usable_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id, vector`` (doubles) of the rows that can be searched: those with an id and a vector that isn't all
    zeros and has no null, NaN or infinite entry."""
    good = F.forall("vector", lambda e: e.isNotNull() & ~F.isnan(e) & (F.abs(e) < float("inf"))) & F.exists("vector", lambda e: e != 0)
    return vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector")).where(
        F.col("id").isNotNull() & good)


class OneBitCodes:
    """The rotation and centre shared by all codes; both are bounded by the vectors' dimension."""

    def __init__(self, sample: np.ndarray, seed: int):
        dimension = sample.shape[1]
        self.centre = sample.mean(axis=0)
        self.rotation = np.linalg.qr(np.random.default_rng(seed).standard_normal((dimension, dimension)))[0]

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each vector's packed signs, its length from the centre, and its direction's product with its signs'."""
        moved = (vectors - self.centre) @ self.rotation
        lengths = np.linalg.norm(moved, axis=1)
        agreement = np.abs(moved).sum(axis=1) / np.sqrt(moved.shape[1]) / np.where(lengths > 0, lengths, 1)
        return np.packbits(moved > 0, axis=1), lengths, np.where(lengths > 0, agreement, 1)

    def least_distances(self, queries: np.ndarray, codes: np.ndarray, lengths: np.ndarray, agreement: np.ndarray) -> np.ndarray:
        """For each query (row) and code, a squared distance that the true one is hardly ever below."""
        dimension = queries.shape[1]
        moved = ((queries - self.centre) @ self.rotation).astype(np.float32)
        signs = np.unpackbits(codes, axis=1, count=dimension).astype(np.float32) * 2 - 1
        from_centre = np.linalg.norm(moved, axis=1)
        product = (moved @ signs.T) * (lengths / agreement / np.sqrt(dimension)).astype(np.float32)
        error = ERROR_DEVIATIONS * lengths * np.sqrt(np.maximum(0, 1 / agreement ** 2 - 1) / max(1, dimension - 1))
        spread = from_centre[:, None] * (1e-5 * lengths + error).astype(np.float32)
        return from_centre[:, None] ** 2 + (lengths ** 2).astype(np.float32) - 2 * (product + spread)


def nearest_vectors(vectors: DataFrame, queries: DataFrame, id_col: str = "id", vector_col: str = "vector",
                    k: int = 10, seed: int = 0) -> DataFrame:
    """The ``k`` nearest of ``vectors`` for each of ``queries`` by Euclidean distance: ``query_id``, ``rank`` from
    1, the neighbour's ``id`` and its exact ``distance``.

    Rows with a query's own id are no neighbours of it. Equally near ones are ranked by id; a query has fewer than
    ``k`` if there are no more. Unusable vectors (see :func:`usable_vectors`) take no part, repeated rows count
    once, and all vectors must have one length. An empty table gives an empty result.

    The distances are exact; a neighbour is missed only where its estimate errs by more than its bound.
    """
    spark = vectors.sparkSession
    usable = usable_vectors(vectors, id_col, vector_col)
    rows = usable.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_VECTORS).collect()
    if not rows:
        return spark.createDataFrame([], "query_id long, rank int, id long, distance double")
    sample = np.array([r.id for r in rows]), np.array([r.vector for r in rows])
    shared = OneBitCodes(sample[1], seed)
    index = stage(spark, usable.mapInArrow(
        lambda batches: _encode(batches, shared), "id long, vector array<double>, code binary, length double, agreement double"), "codes")

    asked = usable_vectors(queries, id_col, vector_col).distinct()
    before = spark.conf.get("spark.sql.files.maxRecordsPerFile")
    spark.conf.set("spark.sql.files.maxRecordsPerFile", QUERY_FILE_ROWS)
    try:
        asked = stage(spark, asked, "queries")
    finally:
        spark.conf.set("spark.sql.files.maxRecordsPerFile", before)
    pairs = "query_id long, id long, distance double"
    found = [asked.mapInArrow(lambda batches: _sampled_neighbours(batches, sample, k), pairs)]
    for file in asked.inputFiles():
        found.append(index.mapInArrow(lambda batches, file=file: _search(batches, file, shared, sample, k), pairs))
    order = Window.partitionBy("query_id").orderBy("distance", "id")
    ranked = reduce(DataFrame.union, found).distinct().withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "id", "distance")


def _matrix(column: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    if (lengths != dimension).any():
        raise ValueError(f"vectors of different lengths: {dimension} and {lengths[lengths != dimension][0]}")
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dimension)


def _encode(batches: Iterator[pa.RecordBatch], shared: OneBitCodes) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        codes, lengths, agreement = shared.encode(_matrix(batch.column(1), len(shared.centre)))
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(lengths), pa.array(agreement)],
            ["id", "vector", "code", "length", "agreement"])


class _Nearest:
    """The ``k`` nearest found so far for each query, and the distance to beat; at first, those of the sample."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, sample: tuple[np.ndarray, np.ndarray], k: int):
        self.ids, self.vectors, self.k = ids, vectors, k
        self.limits = np.full(len(ids), np.inf)
        self.found = np.zeros(0, [("query", np.int64), ("distance", np.float64), ("id", np.int64)])
        sample_ids, sample_vectors = sample
        squares, n = (sample_vectors ** 2).sum(axis=1), min(k + 1, len(sample_ids))  # the query may be one of them
        step = max(1, PAIRS_AT_ONCE // len(sample_ids))
        for i in range(0, len(ids), step):
            row = np.argpartition(squares - 2 * vectors[i:i + step] @ sample_vectors.T, n - 1, axis=1)[:, :n].ravel()
            query = np.repeat(np.arange(i, min(i + step, len(ids))), n)
            self.add(query, sample_ids[row], sample_vectors[row])

    def arrow(self, found: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(self.ids[found["query"]]), *[pa.array(found[c].copy()) for c in ("id", "distance")]],
                                          ["query_id", "id", "distance"])

    def add(self, query: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Compare pairs exactly and keep the nearest."""
        pairs = np.zeros(len(query), self.found.dtype)
        pairs["query"], pairs["id"] = query, ids
        step = max(1, PAIRS_AT_ONCE // self.vectors.shape[1])
        for i in range(0, len(query), step):
            differences = self.vectors[query[i:i + step]] - vectors[i:i + step]
            pairs["distance"][i:i + step] = np.sqrt(np.einsum("ij,ij->i", differences, differences))
        pairs = pairs[(ids != self.ids[query]) & (pairs["distance"] <= self.limits[query])]
        merged = np.unique(np.concatenate([self.found, pairs]))
        first = np.searchsorted(merged["query"], merged["query"])
        place = np.arange(len(merged)) - first
        self.found = merged[place < self.k]
        last = merged[place == self.k - 1]
        self.limits[last["query"]] = last["distance"]


def _sampled_neighbours(batches: Iterator[pa.RecordBatch], sample: tuple[np.ndarray, np.ndarray], k: int) -> Iterator[pa.RecordBatch]:
    """Each query's nearest vectors in the sample."""
    for batch in batches:
        nearest = _Nearest(batch.column(0).to_numpy(), _matrix(batch.column(1), sample[1].shape[1]), sample, k)
        yield nearest.arrow(nearest.found)


def _search(batches: Iterator[pa.RecordBatch], file: str, shared: OneBitCodes, sample: tuple[np.ndarray, np.ndarray],
            k: int) -> Iterator[pa.RecordBatch]:
    """The vectors in this task's share of the index that may be among the nearest of a query in ``file``."""
    asked = read_parquet_file(file)
    nearest = _Nearest(asked["id"].to_numpy(), _matrix(asked["vector"], len(shared.centre)), sample, k)
    sampled = nearest.found
    for batch in batches:
        ids, vectors = batch.column(0).to_numpy(), _matrix(batch.column(1), len(shared.centre))
        codes = np.frombuffer(b"".join(batch.column(2).to_pylist()), np.uint8).reshape(len(ids), -1)
        lengths, agreement = batch.column(3).to_numpy(), batch.column(4).to_numpy()
        step = max(1, PAIRS_AT_ONCE // max(1, len(ids)))
        for i in range(0, len(nearest.ids), step):
            least = shared.least_distances(nearest.vectors[i:i + step], codes, lengths, agreement)
            query, row = np.nonzero(least <= (nearest.limits[i:i + step] ** 2)[:, None])
            for j in range(0, len(query), PAIRS_AT_ONCE // 8):
                some = slice(j, j + PAIRS_AT_ONCE // 8)
                nearest.add(query[some] + i, ids[row[some]], vectors[row[some]])
    yield nearest.arrow(np.setdiff1d(nearest.found, sampled))
