"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

import math
import os

import duckdb

TABLES = ["site_profiles", "crawl_seeds", "link_pages", "url_queue", "fetch_attempts",
          "payloads", "parsed_articles", "translation_pairs"]


def duck(tables_dir: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        p = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con.execute(sql).fetchall(), [d[0] for d in con.description]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            pass
    return v


def rows_of(df):
    cols = df.columns
    return [tuple(_norm(r[c]) for c in cols) for r in df.collect()], cols


def assert_same(spark_df, tables_dir: str, sql: str):
    got, cols = rows_of(spark_df)
    want, wcols = duck(tables_dir, sql)
    assert [c.lower() for c in cols] == [c.lower() for c in wcols], (cols, wcols)
    want = [tuple(_norm(x) for x in r) for r in want]
    key = lambda r: tuple((x is None, repr(type(x)), x if x is not None else 0) for x in r)
    g, w = sorted(got, key=key), sorted(want, key=key)
    assert len(g) == len(w), f"row count {len(g)} != {len(w)}"
    for a, b in zip(g, w):
        assert a == b, f"\n spark: {a}\n duck:  {b}"
