"""Comparison of Spark results with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb


def duck_for(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in sorted(os.listdir(root)):
        if name.endswith(".parquet"):
            table = name[: -len(".parquet")]
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{root}/{name}')")
    return con


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, Decimal):
        return round(float(v), digits)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def spark_rows(df, digits=6):
    return [tuple(_norm(x, digits) for x in r) for r in df.collect()]


def duck_rows(con, sql, digits=6):
    return [tuple(_norm(x, digits) for x in r) for r in con.execute(sql).fetchall()]


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def assert_same_rows(df, con, sql, digits=6, ordered=False):
    got = spark_rows(df, digits)
    want = duck_rows(con, sql, digits)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    if not ordered:
        got = sorted(got, key=_key)
        want = sorted(want, key=_key)
    for i, (g, w) in enumerate(zip(got, want)):
        assert _close(g, w, 10.0 ** -digits), f"row {i}: {g} != {w}"


def _close(a, b, tol) -> bool:
    """Equal, with floats allowed to differ by one unit in the last kept
    digit (sums of doubles depend on their order)."""
    if isinstance(a, float) and isinstance(b, float):
        return abs(a - b) <= tol * 1.0000001
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def most_rows(df) -> int:
    """Run ``df``; the most rows that any step of its plan put out."""
    df.collect()

    def walk(node) -> int:
        rows = node.metrics().get("numOutputRows")
        own = rows.get().value() if rows.isDefined() else 0
        name = node.getClass().getSimpleName()
        inner = [node.executedPlan()] if name == "AdaptiveSparkPlanExec" else [node.plan()] if name.endswith("QueryStageExec") else []
        children = node.children()
        return max([own, *map(walk, inner), *(walk(children.apply(i)) for i in range(children.size()))])
    return walk(df._jdf.queryExecution().executedPlan())
