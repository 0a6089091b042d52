"""Running a job's reference SQL on DuckDB and comparing it with the Spark result."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = [
    "mb_prod", "mb_drop", "ta_drop", "concordance_drops", "concordance_history", "drop_files", "login_users",
    "db_users", "db_members", "db_roles", "app_accounts", "account_edits",
]


def canon(v, digits: int = 9):
    if v is None:
        return None
    if hasattr(v, "asDict"):
        return tuple(canon(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(canon(x, digits) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(canon(x, digits) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else float(f"{v:.{digits}g}")
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def sql_rows(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()


def assert_same(df, folder: str, sql: str, digits: int = 9) -> None:
    names, expected = sql_rows(folder, sql)
    assert sorted(df.columns) == sorted(names)
    idx = [names.index(c) for c in df.columns]
    want = Counter(tuple(canon(r[i], digits) for i in idx) for r in expected)
    have = Counter(tuple(canon(x, digits) for x in r) for r in df.collect())
    missing = list((want - have).elements())[:3]
    extra = list((have - want).elements())[:3]
    assert want == have, f"missing {missing}, extra {extra}"
