"""Comparing a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import math
import os

import pandas as pd

TABLES = [
    "touchpoints", "cohort_members", "feature_rows", "model_summaries", "fine_decisions",
    "synthetic_journeys", "event_taxonomy",
]


def duckdb_frame(tables_dir: str, sql: str) -> pd.DataFrame:
    import duckdb

    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = pd.DataFrame(index=range(len(df)))
    for col in df.columns:
        s = df[col].reset_index(drop=True)
        if pd.api.types.is_datetime64_any_dtype(s):
            s = pd.to_datetime(s).dt.tz_localize(None).astype("datetime64[us]").astype("string")
        elif pd.api.types.is_bool_dtype(s):
            s = s.astype("object")
        elif pd.api.types.is_numeric_dtype(s):
            s = s.astype("float64")
        else:
            s = s.map(lambda v: None if v is None or (isinstance(v, float) and math.isnan(v)) else
                      (str(list(v)) if hasattr(v, "__len__") and not isinstance(v, str) else str(v)))
        out[col] = s
    return out


def assert_same_rows(spark_df, expected: pd.DataFrame, rel: float = 1e-9, abs_tol: float = 1e-9) -> None:
    """Assert equal multisets of rows; floats compare within tolerance; column order matters."""
    actual = spark_df.toPandas() if hasattr(spark_df, "toPandas") else spark_df
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), f"row count {len(actual)} != {len(expected)}"
    a, e = _normalise(actual), _normalise(expected)
    float_cols = [c for c in a.columns if a[c].dtype == "float64"]
    key_cols = [c for c in a.columns if c not in float_cols]
    sort_cols = key_cols + float_cols
    a = a.sort_values(sort_cols, na_position="last", kind="mergesort").reset_index(drop=True)
    e = e.sort_values(sort_cols, na_position="last", kind="mergesort").reset_index(drop=True)
    for c in key_cols:
        bad = ~((a[c] == e[c]) | (a[c].isna() & e[c].isna()))
        assert not bad.any(), f"column {c} differs:\n{pd.concat([a[bad].head(), e[bad].head()])}"
    for c in float_cols:
        x, y = a[c].to_numpy(), e[c].to_numpy()
        for i, (u, v) in enumerate(zip(x, y)):
            if (isinstance(u, float) and math.isnan(u)) and (isinstance(v, float) and math.isnan(v)):
                continue
            assert math.isclose(u, v, rel_tol=rel, abs_tol=abs_tol), f"column {c} row {i}: {u} != {v}"
