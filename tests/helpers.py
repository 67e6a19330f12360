"""Comparison helpers for tests."""

import math

import duckdb


def rows_as_set(df, cols=None, ndigits=9):
    cols = cols or df.columns
    return sorted((tuple(_norm(r[c], ndigits) for c in cols) for r in df.select(*cols).collect()), key=repr)


def _norm(v, ndigits):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, ndigits)
    if isinstance(v, (bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, list):
        return tuple(_norm(x, ndigits) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x, ndigits) for x in v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None) if v.utcoffset() is None else (v - v.utcoffset()).replace(tzinfo=None)
    return v


def duckdb_rows(folder, sql, cols, ndigits=9):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ("raw_reports", "stage_messages", "index_documents"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.sql(sql)
    names = rel.columns
    out = []
    for r in rel.fetchall():
        d = dict(zip(names, r))
        out.append(tuple(_norm(_duck(d[c]), ndigits) for c in cols))
    return sorted(out, key=repr)


def _duck(v):
    if isinstance(v, dict):
        return tuple(v.values())
    return v
