"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime
import decimal
import json
import math

import duckdb

LANDED_TABLES = ["tenants", "subscription_registry", "workspace_pages", "scan_results", "activity_events",
                 "directory_pages", "license_responses", "usage_records", "cost_responses",
                 "workspace_archive_pages", "sku_prices"]


def duckdb_over(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in LANDED_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dict):
        return tuple(sorted((str(a), str(b)) for a, b in v.items()))
    if isinstance(v, (list, tuple)):
        items = list(v)
        if items and isinstance(items[0], tuple) and len(items[0]) == 2:
            return tuple(sorted((str(a), str(b)) for a, b in items))
        return tuple(_norm(x) for x in items)
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    if isinstance(v, str) and v[:1] in "{[":
        try:
            return json.dumps(json.loads(v), sort_keys=True)
        except ValueError:
            return v
    return v


def normalized(rows) -> list[tuple]:
    out = [tuple(_norm(x) for x in r) for r in rows]
    return sorted(out, key=lambda t: tuple(str(x) for x in t))


def assert_same(spark_df, con: duckdb.DuckDBPyConnection, sql: str) -> None:
    res = con.execute(sql)
    duck_cols = [c[0] for c in res.description]
    duck_rows = normalized(res.fetchall())
    assert spark_df.columns == duck_cols
    spark_rows = normalized(tuple(r) for r in spark_df.collect())
    assert len(spark_rows) == len(duck_rows)
    assert spark_rows == duck_rows
