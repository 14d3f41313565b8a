"""Compare a Spark result with DuckDB reference SQL over the same Parquet tables."""

import math
import os

import duckdb

TABLES = ["payments", "accounts", "score_requests", "loans", "repayments"]


def duckdb_rows(data_dir, sql):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    cols = rel.columns
    return cols, [dict(zip(cols, r)) for r in rel.fetchall()]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _same(a, b, rel=1e-9, abs_tol=1e-6):
    a, b = _norm(a), _norm(b)
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if hasattr(b, "__float__") and not isinstance(b, (bool, int)) and isinstance(a, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def assert_matches(df, data_dir, sql, key):
    cols, expected = duckdb_rows(data_dir, sql)
    actual = [r.asDict(recursive=True) for r in df.collect()]
    assert list(df.columns) == cols, (df.columns, cols)
    key = [key] if isinstance(key, str) else list(key)
    exp = {tuple(r[k] for k in key): r for r in expected}
    act = {tuple(r[k] for k in key): r for r in actual}
    assert len(act) == len(actual), "duplicate keys in Spark result"
    assert set(act) == set(exp), (len(set(act) - set(exp)), len(set(exp) - set(act)))
    bad = []
    for k, row in act.items():
        for c in cols:
            if not _same(row[c], exp[k][c]):
                bad.append((k, c, row[c], exp[k][c]))
    assert not bad, bad[:10]
