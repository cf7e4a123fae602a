"""Helpers shared by the tests: raw feed rows and result comparison."""

import math
from datetime import datetime

import duckdb

from shelfwise.sources.schema import STORE_DAILY

RAW_COLUMNS = STORE_DAILY.fieldNames()


def feed_row(seq, date, store="S00001", product="P000001", units=10, stock=100, price=9.99,
             category="Groceries", promo=0, forecast=12.0, competitor=10.5, discount=0.0,
             region="North", weather="Sunny", season="Winter", ordered=0, received=None):
    """One raw feed line (all values invented for the tests)."""
    return (seq, received or datetime(2024, 1, 1, 1, 0, 0), date, store, product, category, region,
            stock, units, ordered, forecast, price, discount, weather, promo, competitor, season)


def feed(spark, rows):
    return spark.createDataFrame(rows, STORE_DAILY)


def duckdb_rows(sql, data_dir, tables=("store_daily", "forecast_runs", "action_decisions",
                                       "approval_ledger", "policy_docs", "chunk_vectors",
                                       "doc_questions", "shown_actions", "resent_daily")):
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if v is None:
        return ("0", "")
    if isinstance(v, float):
        if math.isnan(v):
            return ("0", "")
        return ("1", round(v, 6) if math.isfinite(v) else str(v))
    if isinstance(v, dict):
        return ("2", repr(sorted((k, _norm(x)) for k, x in v.items())))
    if isinstance(v, (list, tuple)):
        return ("2", repr([_norm(x) for x in v]))
    if hasattr(v, "isoformat"):
        return ("1", v.isoformat().replace("T", " "))
    if isinstance(v, bool):
        return ("1", int(v))
    return ("1", v)


def same_rows(left, right, tol=1e-6):
    """Multiset equality of row tuples, floats compared with a relative tolerance."""
    if len(left) != len(right):
        return False
    a = sorted((tuple(_norm(x) for x in r) for r in left), key=repr)
    b = sorted((tuple(_norm(x) for x in r) for r in right), key=repr)
    for ra, rb in zip(a, b):
        for (ka, va), (kb, vb) in zip(ra, rb):
            if isinstance(va, float) and isinstance(vb, (int, float)):
                if not math.isclose(va, vb, rel_tol=tol, abs_tol=tol):
                    return False
            elif va != vb:
                return False
    return True
