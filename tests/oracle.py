"""Compare a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ["documents", "labels", "dump_files", "name_lists", "label_lists", "label_pairs", "prediction_dumps"]


def duck(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{path}'")
    cur = con.execute(sql)
    cols = [c[0] for c in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def assert_same(spark_df, tables_dir: str, sql: str, key: list[str], rel: float = 1e-9):
    """Same columns, same key set, equal values (floats within ``rel``)."""
    cols, rows = duck(tables_dir, sql)
    got = [r.asDict() for r in spark_df.collect()]
    assert set(cols) == set(spark_df.columns), (cols, spark_df.columns)
    want = [dict(zip(cols, r)) for r in rows]
    gmap = {tuple(r[c] for c in key): r for r in got}
    wmap = {tuple(r[c] for c in key): r for r in want}
    assert len(gmap) == len(got) and len(wmap) == len(want), "key not unique"
    assert gmap.keys() == wmap.keys(), (set(gmap) ^ set(wmap))
    for key_val, w in wmap.items():
        g = gmap[key_val]
        for c in cols:
            a, b = _norm(g[c]), _norm(w[c])
            if isinstance(a, float) or isinstance(b, float):
                if a is None or b is None:
                    assert a is None and b is None, (key_val, c, a, b)
                else:
                    assert math.isclose(a, b, rel_tol=rel, abs_tol=1e-9), (key_val, c, a, b)
            else:
                assert a == b, (key_val, c, a, b)
