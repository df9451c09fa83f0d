"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import decimal
import os
from collections import Counter

import duckdb

TABLES = ("members", "partners", "partner_slots", "bookings", "payments", "visits", "feedback",
          "risk_scores", "companies", "company_staff", "site_events", "ad_spend",
          "health_readings", "challenges", "achievements", "events")


def connect(folder: str):
    """A connection with a view of each table in `folder`."""
    con = duckdb.connect()
    for t in TABLES:
        if os.path.exists(f"{folder}/{t}.parquet"):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def duck(folder: str, sql: str):
    cur = connect(folder).execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    if isinstance(v, (decimal.Decimal, float)):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


DUCK_TYPES = {"BIGINT": "bigint", "INTEGER": "int", "VARCHAR": "string", "DOUBLE": "double",
              "DATE": "date", "BOOLEAN": "boolean", "TIMESTAMP": "timestamp_ntz"}


def duck_type(t: str) -> str:
    t = t.upper()
    if t.startswith("DECIMAL"):
        return t.lower().replace(" ", "")
    if t.endswith("[]"):
        return f"array<{duck_type(t[:-2])}>"
    return DUCK_TYPES.get(t, t.lower())


def duck_types(folder: str, sql: str) -> list[str]:
    return [duck_type(str(r[1])) for r in connect(folder).execute(f"DESCRIBE {sql}").fetchall()]


def same_rows(spark_df, folder: str, sql: str) -> tuple[bool, str]:
    cols, expected = duck(folder, sql)
    got = spark_df.collect()
    if list(spark_df.columns) != cols:
        return False, f"columns {spark_df.columns} != {cols}"
    spark_types = [f.dataType.simpleString() for f in spark_df.schema.fields]
    sql_types = duck_types(folder, sql)
    if spark_types != sql_types:
        return False, f"types {spark_types} != {sql_types}"
    a = Counter(tuple(norm(x) for x in r) for r in got)
    b = Counter(tuple(norm(x) for x in r) for r in expected)
    if a == b:
        return True, f"{len(got)} rows"
    only_a = list((a - b).elements())[:3]
    only_b = list((b - a).elements())[:3]
    return False, f"{len(got)} vs {len(expected)} rows; spark only {only_a}; duckdb only {only_b}"
