"""Approximate nearest neighbours by random-projection hashing.

For feature tables where even the exact search is too costly, candidates are the rows whose vectors share a
hash bucket with the query in at least one of several hash tables. Each table turns the space by a random
rotation and cuts it at medians of a bounded sample, so that a bucket holds a few hundred vectors however many
there are and however they are spread, and the work grows with the rows. Exact distances are computed within
buckets only and the k best kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from trailspark.operators.neighbors import CellTree, all_distances, first_within, knn_within_groups, sample_for_cells

#: Vectors of a bucket that are compared with all of it at once.
STRIP = 256


class HashTables:
    """The buckets of a group's vectors: one number for each table."""

    def __init__(self, sample: np.ndarray, levels: int, n_tables: int, seed: int):
        rng = np.random.default_rng(seed)
        self.rotations = [np.linalg.qr(rng.normal(size=(sample.shape[1],) * 2))[0] for _ in range(n_tables if levels else 1)]
        self.trees = [CellTree(sample @ rotation, levels) for rotation in self.rotations]

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        if not self.trees[0].levels:
            return np.zeros((len(vectors), 1), np.int64)  # the whole group is one bucket
        return np.stack([tree.cell(vectors @ rotation) for tree, rotation in zip(self.trees, self.rotations)], axis=1)


def _buckets(tables: dict[str, HashTables]) -> Column:
    @pandas_udf("array<long>")
    def buckets(groups: pd.Series, vectors: pd.Series) -> pd.Series:
        out = np.empty(len(groups), object)
        for group, rows in groups.groupby(groups).indices.items():
            for row, found in zip(rows, tables[group].buckets(np.stack(vectors.iloc[rows]))):
                out[row] = found
        return pd.Series(out)

    return buckets("_g", "_v")


def _nearest_in_bucket(rows: pd.DataFrame, k: int) -> Iterator[pd.DataFrame]:
    ids, vectors = rows["_id"].to_numpy(), np.stack(rows["_v"])
    asked = np.flatnonzero(rows["_asked"])
    for start in range(0, len(asked), STRIP):
        strip = asked[start:start + STRIP]
        distances = all_distances(vectors[strip], vectors)
        limits = np.partition(distances, k - 1, axis=1)[:, k - 1] if len(ids) > k else np.full(len(strip), np.inf)
        query, found, distance = first_within(distances, limits, ids, k)
        ends = np.searchsorted(query, np.arange(1, len(strip)))
        yield pd.DataFrame({"_g": rows["_g"].iloc[0], "_q": ids[strip], "_ds": np.split(distance, ends), "_ids": np.split(ids[found], ends)})


def approx_knn_within_groups(rows: DataFrame, group: list[str], rid: str, vec: str, k: int, n_tables: int = 6,
                             seed: int = 42) -> DataFrame:
    """As :func:`trailspark.operators.neighbors.knn_within_groups`, but a few neighbours may be missed for farther ones."""

    def search(searched: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
        tables = {g: HashTables(*sample, n_tables, seed) for g, sample in sample_for_cells(vectors).items()}
        asked = searched.select("_g", "_id", "_v", F.lit(True).alias("_asked"))
        others = vectors.join(searched.select("_g", "_id"), ["_g", "_id"], "left_anti").select("_g", "_id", "_v", F.lit(False).alias("_asked"))
        hashed = asked.union(others).select("*", F.posexplode(_buckets(tables)).alias("_table", "_bucket"))

        def nearest(buckets: pd.DataFrame) -> pd.DataFrame:
            found = list(_nearest_in_bucket(buckets, k))
            return pd.concat(found) if found else pd.DataFrame({"_g": [], "_q": [], "_ds": [], "_ids": []})

        found = hashed.groupBy("_g", "_table", "_bucket").applyInPandas(nearest, "_g string, _q long, _ds array<double>, _ids array<long>")
        pairs = F.flatten(F.collect_list(F.arrays_zip(F.col("_ds").alias("_d"), F.col("_ids").alias("_id"))))
        return found.groupBy("_g", "_q").agg(F.slice(F.array_sort(F.array_distinct(pairs)), 1, k).alias("_near"))

    return knn_within_groups(rows, group, rid, vec, k, search)
