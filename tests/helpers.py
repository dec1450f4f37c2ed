"""Small helpers shared by the tests."""

import math

import duckdb
from pyspark.sql import Row


def norm(v):
    """Nested values in a comparable form: structs and maps become sorted
    (key, value) tuples, lists become tuples."""
    if isinstance(v, Row):
        return tuple(sorted((k, norm(x)) for k, x in v.asDict().items()))
    if isinstance(v, dict):
        return tuple(sorted((str(k), norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def rows_of(df, columns=None):
    """Collect a DataFrame as a sorted list of normalized tuples."""
    cols = columns or df.columns
    return sorted((tuple(norm(r[c]) for c in cols) for r in df.select(*cols).collect()), key=_key)


def _key(t):
    return tuple((v is None, str(type(v)), v if v is not None else 0) if not isinstance(v, tuple)
                 else (False, "tuple", str(v)) for v in t)


def close(u, v, tol):
    if isinstance(u, float) or isinstance(v, float):
        if u is None or v is None:
            return u is v
        return math.isclose(u, v, rel_tol=tol, abs_tol=tol)
    if isinstance(u, tuple) and isinstance(v, tuple):
        return len(u) == len(v) and all(close(a, b, tol) for a, b in zip(u, v))
    return u == v


def same_rows(a, b, tol=1e-6):
    """Compare two sorted row lists; floats within ``tol``, nested values too."""
    return len(a) == len(b) and all(close(x, y, tol) for x, y in zip(a, b))


def duck(sf_dir, sql, tables=("processes", "hosts", "slurm_jobs", "gpu_stats", "slurm_node_alloc")):
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_dir}/{t}.parquet')")
    rel = con.execute(sql)
    return [tuple(norm(v) for v in r) for r in rel.fetchall()]
