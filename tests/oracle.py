"""Compare a Spark DataFrame with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os
from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import duckdb

TABLES = (
    "fund_ledger",
    "company_ledger",
    "ledger_extracts",
    "check_runs",
    "country_aliases",
    "transaction_currencies",
    "exchange_rates",
    "holding_transactions",
)


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, Decimal):
        return v.normalize() if v == v else v
    if isinstance(v, (date, datetime, str, int, bool)) or v is None:
        return v
    return v


def normalized(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def diff(spark_df, folder: str, sql: str, limit: int = 5) -> str | None:
    """None when the DataFrame and the SQL give the same multiset of rows and column names."""
    cols, expected = duckdb_rows(folder, sql)
    if list(spark_df.columns) != cols:
        return f"columns differ: spark {spark_df.columns} vs sql {cols}"
    got = normalized(tuple(r) for r in spark_df.collect())
    want = normalized(expected)
    if got == want:
        return None
    extra = list((got - want).items())[:limit]
    missing = list((want - got).items())[:limit]
    return (
        f"{sum(got.values())} rows vs {sum(want.values())} expected; "
        f"unexpected {extra}; missing {missing}"
    )
