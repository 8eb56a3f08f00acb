"""Row-set comparison of a Spark result with a DuckDB reference query."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb

from tests.conftest import FEEDS


def duck_rows(sql: str, raw_dir: str, tables=FEEDS) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{raw_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, bool) or v is None:
        return v
    if isinstance(v, Decimal):
        return ("num", float(v))
    if isinstance(v, (int, float)):
        f = float(v)
        return ("nan",) if math.isnan(f) else ("num", f)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v)
    return v


def _key(row):
    return tuple(
        (0, "") if v is None else (1, repr(v[1] if isinstance(v, tuple) and len(v) == 2 else v)) for v in row
    )


def _close(a, b, rel=1e-9, abs_=1e-9):
    if isinstance(a, tuple) and isinstance(b, tuple) and a and b and a[0] == b[0] == "num":
        return math.isclose(a[1], b[1], rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_same_rows(spark_df, sql: str, raw_dir: str, ordered: bool = False):
    """Spark rows equal the DuckDB rows as multisets (or in order), floats within 1e-9."""
    got_cols = spark_df.columns
    exp_cols, exp = duck_rows(sql, raw_dir)
    assert [c.lower() for c in got_cols] == [c.lower() for c in exp_cols], (got_cols, exp_cols)
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    exp = [tuple(_norm(v) for v in r) for r in exp]
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    if not ordered:
        got = sorted(got, key=_key)
        exp = sorted(exp, key=_key)
    bad = [(g, e) for g, e in zip(got, exp) if not all(_close(x, y) for x, y in zip(g, e))]
    if bad:
        # Fall back to exact multiset comparison when sort order interleaves near-equal floats.
        if Counter(got) != Counter(exp):
            raise AssertionError(f"{len(bad)} rows differ, first: {bad[:3]}")
