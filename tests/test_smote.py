import numpy as np
import pandas as pd
import pytest


def _brute_knn(rows, k):
    out = {}
    by_class = {}
    for rid, uc, t, v in rows:
        by_class.setdefault((uc, t), []).append((rid, np.array(v)))
    for members in by_class.values():
        for rid, v in members:
            cands = sorted((float(np.linalg.norm(v - w)), oid) for oid, w in members if oid != rid)
            out[rid] = [(oid, d) for d, oid in cands[:k]]
    return out


def _odd_rows(rng, n):
    rows = []
    for i in range(n):
        t = int(i % 3 == 0)
        if i % 5 == 0:
            v = [0.0, 0.0, 0.0]  # many copies of one vector
        elif i % 7 == 0:
            v = [1.0, 2.0, 3.0]
        else:
            v = [float(x) for x in rng.integers(0, 6, size=3)]
        rows.append((i, "u", t, v))
    rows.append((n, "w", 0, [5.0, 5.0, 5.0]))
    for j in range(1, 8):
        rows.append((n + j, "w", 0, [float(j), 0.0, -float(j)]))
    return rows


def test_knn_job_matches_reference_sql(spark, sf0001):
    from trailspark.plans import smote as psm
    from trailspark.testing import assert_same_rows, duckdb_frame

    assert_same_rows(psm.knn_within_class(spark, sf0001), duckdb_frame(sf0001, psm.KNN_WITHIN_CLASS_SQL),
                     rel=1e-9, abs_tol=1e-9)
