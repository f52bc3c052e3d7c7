import math

import numpy as np
import pytest


def _points(spark, rows):
    return spark.createDataFrame(rows, "g string, id long, pc1 double, pc2 double, cluster int")


def _brute_silhouette(rows):
    pts = np.array([[r[2], r[3]] for r in rows])
    lab = np.array([r[4] for r in rows])
    s = []
    for i in range(len(rows)):
        d = np.sqrt(((pts - pts[i]) ** 2).sum(1))
        own = lab == lab[i]
        if own.sum() <= 1:
            s.append(0.0)
            continue
        a = d[own].sum() / (own.sum() - 1)
        b = d[~own].mean()
        s.append(0.0 if max(a, b) == 0 else (b - a) / max(a, b))
    return float(np.mean(s))


def test_buckets_of_hash_tables_stay_small():
    from trailspark.operators.approx_neighbors import HashTables

    points = np.exp(np.random.default_rng(3).normal(size=(16_384, 3)) * 2)
    buckets = HashTables(points[::32], 6, 4, 1).buckets(points)
    assert all(np.bincount(table).max() < 4 * len(points) / 2 ** 6 for table in buckets.T)
