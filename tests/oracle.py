"""Compare a Spark result with the same question asked in SQL over DuckDB."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ("meal_ratings", "rating_messages", "review_events", "members", "meals", "meal_reviews",
          "order_history", "review_forms", "embeddings", "item_factors")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def rows_of(records, columns, digits=6):
    return sorted((tuple(_norm(r[c], digits) for c in columns) for r in records), key=repr)


def assert_same(spark_df, con, sql, digits=6):
    """Equal as multisets of rows, doubles rounded to ``digits`` places."""
    columns = spark_df.columns
    got = rows_of([r.asDict() for r in spark_df.collect()], columns, digits)
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    want_raw = [dict(zip(names, row)) for row in res.fetchall()]
    want = rows_of(want_raw, columns, digits)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    diff = [(g, w) for g, w in zip(got, want) if g != w]
    assert not diff, f"{len(diff)} rows differ, first: {diff[:3]}"
