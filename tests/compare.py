"""Compare a Spark result with DuckDB reference SQL over the same tables."""

from __future__ import annotations

import math
from decimal import Decimal

import duckdb

TABLES = ("raw_crm_customers", "raw_crm_campaign_responses", "raw_ecom_orders",
          "raw_ecom_order_items", "raw_ga_sessions", "raw_google_ads", "raw_fb_ads",
          "topic_messages", "api_responses")


def duck(base: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"create view {t} as select * from read_parquet('{base}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__) if x is not None else "", x if x is not None else 0)
                 if not isinstance(x, float) else (False, "num", round(x, 6)) for x in row)


def same_rows(a, b, rel=1e-9, abs_tol=1e-9):
    """Order-insensitive equality of two row lists, floats within tolerance."""
    if len(a) != len(b):
        return False, f"row count {len(a)} != {len(b)}"
    a = sorted((tuple(_norm(x) for x in r) for r in a), key=_key)
    b = sorted((tuple(_norm(x) for x in r) for r in b), key=_key)
    for ra, rb in zip(a, b):
        if len(ra) != len(rb):
            return False, f"width {len(ra)} != {len(rb)}"
        for x, y in zip(ra, rb):
            if isinstance(x, float) and isinstance(y, (float, int)) or \
                    isinstance(y, float) and isinstance(x, (float, int)):
                if not math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol):
                    return False, f"{ra} != {rb}"
            elif x != y:
                return False, f"{ra} != {rb}"
    return True, ""
