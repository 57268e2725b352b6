"""Helpers to compare a Spark result with an independent DuckDB answer."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

TABLES = ("run_requests", "sheet_lines", "observations", "gene_counts", "umi_reads", "precursors",
          "job_events", "run_log", "storage_listing", "genes", "gene_set_lines", "catalog", "study_samples",
          "study_contrasts", "reference_entries", "atlas_cells")


def duckdb_answer(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, float)) and not isinstance(v, bool):
        v = float(v)
        if math.isnan(v):
            return None
        if v.is_integer() and abs(v) < 2 ** 53:
            return int(v)
        return round(v, 6) if abs(v) < 1e6 else float(f"{v:.9e}")
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if v is pd.NA:
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    return v


def rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(x if not (isinstance(x, float) and math.isnan(x)) else None) for x in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same(spark_df, expected: pd.DataFrame) -> None:
    columns = spark_df.columns
    got = spark_df.toPandas()
    exp = expected.copy()
    exp.columns = [c.lower() for c in exp.columns]
    a = rows(got, columns)
    b = rows(exp, columns)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs duckdb {len(b)}"
    bad = [(x, y) for x, y in zip(a, b) if x != y]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
