"""Comparing Spark results with reference results."""

import duckdb
import numpy as np
import pandas as pd


def _prepared(df: pd.DataFrame) -> pd.DataFrame:
    """Comparable columns: dates as timestamps, lists as tuples, NULLs as None."""
    out = pd.DataFrame(index=df.index)
    for c in df.columns:
        col = df[c]
        kinds = {type(v).__name__ for v in col.dropna().head(50)}
        if kinds & {"list", "ndarray", "tuple"}:
            out[c] = col.map(lambda v: None if v is None else tuple(v))
        elif kinds & {"date", "datetime", "Timestamp"} or str(col.dtype).startswith("datetime"):
            out[c] = pd.to_datetime(col)
        elif pd.api.types.is_numeric_dtype(col) and not pd.api.types.is_bool_dtype(col):
            out[c] = pd.to_numeric(col).astype("float64")
        else:
            out[c] = col.astype(object).where(col.notna(), None)
    return out


def q(name: str) -> str:
    return '"' + name + '"'


def assert_same_rows(got: pd.DataFrame, want: pd.DataFrame, rel: float = 1e-9) -> None:
    """Equal multisets of rows, columns in order, numbers to ``rel``.

    Rows are paired in DuckDB by their non-numeric columns and a rank
    within equal ones; every pair must agree and none may be left over.
    """
    assert list(got.columns) == list(want.columns)
    assert len(got) == len(want)
    a, b = _prepared(got), _prepared(want)
    cols = list(a.columns)
    floats = [c for c in cols if a[c].dtype == "float64" or b[c].dtype == "float64"]
    keys = [c for c in cols if c not in floats]
    con = duckdb.connect()
    con.register("a_rows", a)
    con.register("b_rows", b)
    part = f"PARTITION BY {', '.join(q(k) for k in keys)}" if keys else ""
    rank = f"row_number() OVER ({part} ORDER BY {', '.join(q(f) + ' NULLS FIRST' for f in floats) or '1'})"
    on = [f"x.{q(k)} IS NOT DISTINCT FROM y.{q(k)}" for k in keys] + ["x._rn = y._rn"]
    close = [
        f"((x.{q(f)} IS NULL AND y.{q(f)} IS NULL) OR abs(x.{q(f)} - y.{q(f)}) <= {rel} * greatest(abs(x.{q(f)}), abs(y.{q(f)})) + 1e-12)"
        for f in floats
    ]
    sql = f"""
    WITH x AS (SELECT *, {rank} AS _rn FROM a_rows), y AS (SELECT *, {rank} AS _rn FROM b_rows)
    SELECT x.*, y.* FROM x FULL OUTER JOIN y ON {' AND '.join(on)}
    WHERE x._rn IS NULL OR y._rn IS NULL {''.join(' OR NOT ' + c for c in close)}
    LIMIT 3
    """
    bad = con.sql(sql).fetchall()
    assert not bad, f"rows differ, for example: {bad[:3]}"


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with the film tables of ``tables_dir`` registered as views."""
    con = duckdb.connect()
    for t in ["films", "film_credits", "genres"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con
