"""Helpers that compare a Spark result with DuckDB reference SQL as multisets of rows."""

from __future__ import annotations

import math
from collections import Counter
from decimal import Decimal

import duckdb

ERP_AND_LOG = (
    "fa_heads", "fa_rows", "ph_heads", "ph_rows", "move_heads", "move_rows", "partners", "code_lists",
    "stock_cards", "card_prices", "card_lots", "sync_log",
)


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in ERP_AND_LOG:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.12g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of_spark(df) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in df.collect())


def rows_of_duck(con, sql: str) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall())


def assert_same_rows(df, con, sql: str) -> None:
    got, want = rows_of_spark(df), rows_of_duck(con, sql)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} unexpected; "
        f"e.g. missing {list(missing)[:2]} extra {list(extra)[:2]}"
    )
