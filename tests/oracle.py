"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd


def data_root(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, (np.floating,)):
        f = float(v)
        return None if math.isnan(f) else f
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if v is pd.NaT:
        return None
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def rows_of(records, columns):
    return [tuple(_norm(r[c]) for c in columns) for r in records]


def _key(row):
    return tuple((0, "") if v is None else (1, round(v, 6) if isinstance(v, float) else str(v)) for v in row)


def same_value(a, b, rel: float, abs_tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
        except (TypeError, ValueError):
            return False
    return a == b


def compare(spark_df, con, sql: str, rel: float = 1e-6, abs_tol: float = 1e-9, key=None) -> None:
    """Assert equal columns and equal multisets of rows (floats within tolerance)."""
    columns = spark_df.columns
    got = rows_of([r.asDict() for r in spark_df.collect()], columns)
    cur = con.execute(sql)
    ref_cols = [d[0] for d in cur.description]
    assert ref_cols == columns, f"columns differ: {ref_cols} vs {columns}"
    want = [tuple(_norm(v) for v in r) for r in cur.fetchall()]
    assert len(got) == len(want), f"row count {len(got)} vs {len(want)}"
    if key:
        idx = [columns.index(k) for k in key]
        kf = lambda r: tuple(str(r[i]) for i in idx)
        got.sort(key=kf)
        want.sort(key=kf)
    else:
        got.sort(key=_key)
        want.sort(key=_key)
    for g, w in zip(got, want):
        for c, a, b in zip(columns, g, w):
            assert same_value(a, b, rel, abs_tol), f"column {c}: {a!r} vs {b!r} in {g} / {w}"


def compare_in_duckdb(spark_df, con, sql: str, digits: int = 6) -> None:
    """Diff a large Spark result against SQL inside DuckDB (doubles rounded)."""
    import tempfile
    path = tempfile.mkdtemp(prefix="oracle-") + "/got"
    spark_df.write.parquet(path)
    con.execute(f"CREATE OR REPLACE TEMP VIEW got AS SELECT * FROM read_parquet('{path}/*.parquet')")
    con.execute(f"CREATE OR REPLACE TEMP VIEW want AS {sql}")
    cols = [d[0] for d in con.execute("SELECT * FROM want LIMIT 0").description]
    assert cols == spark_df.columns, f"columns differ: {cols} vs {spark_df.columns}"
    types = dict((r[0], r[1]) for r in con.execute("DESCRIBE want").fetchall())

    def proj(c):
        q = f'"{c}"'
        if types[c] in ("DOUBLE", "FLOAT") or types[c].startswith("DECIMAL"):
            return f"round(CAST({q} AS DOUBLE) / greatest(1, pow(10, floor(log10(abs(CAST({q} AS DOUBLE)) + 1e-300)) - 3)), {digits})"
        if types[c].startswith("TIMESTAMP"):
            return f"CAST({q} AS TIMESTAMP)"
        return q
    sel = ", ".join(proj(c) for c in cols)
    n_got = con.execute("SELECT count(*) FROM got").fetchone()[0]
    n_want = con.execute("SELECT count(*) FROM want").fetchone()[0]
    assert n_got == n_want, f"row count {n_got} vs {n_want}"
    extra = con.execute(f"SELECT * FROM (SELECT {sel} FROM got EXCEPT ALL SELECT {sel} FROM want) LIMIT 3").fetchall()
    missing = con.execute(f"SELECT * FROM (SELECT {sel} FROM want EXCEPT ALL SELECT {sel} FROM got) LIMIT 3").fetchall()
    assert not extra and not missing, f"differ: got-only {extra} want-only {missing}"
