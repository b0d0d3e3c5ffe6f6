"""Compare a Spark DataFrame with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import pandas as pd

PROJECT_TABLES = ("txn_messages", "customers", "accounts", "account_updates", "feature_history",
                  "merchant_risk", "merchant_risk_updates", "app_customers", "email_changes",
                  "cdc_messages", "outbox", "documents", "interventions", "credit_outcomes")


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in PROJECT_TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, decimal.Decimal):
        return str(v.normalize()) if v != 0 else "0"
    if isinstance(v, float):
        return repr(round(v, 9))
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def spark_rows(df) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=repr)


def duck_rows(con, sql: str) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()), key=repr)


def assert_same(df, con, sql: str, max_show: int = 5) -> int:
    got = spark_rows(df)
    want = duck_rows(con, sql)
    if got != want:
        gs, ws = set(got), set(want)
        extra = sorted(gs - ws, key=repr)[:max_show]
        missing = sorted(ws - gs, key=repr)[:max_show]
        raise AssertionError(
            f"spark {len(got)} rows vs duckdb {len(want)} rows\nonly in spark: {extra}\nonly in duckdb: {missing}")
    return len(got)
