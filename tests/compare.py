"""Compare a Spark result with a DuckDB reference query over the same tables."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

TABLES = ["raw_social_events", "landing_fetches", "score_cache", "comment_labels", "annotators",
          "sentiment_lexicon", "stop_words"]


def duck_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return cols, rows


def _norm(v, places: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places) + 0.0
    if isinstance(v, Decimal):
        return round(float(v), places) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def normalize(rows, places: int = 6) -> list[tuple]:
    out = [tuple(_norm(v, places) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def diff(spark_df, tables_dir: str, sql: str, places: int = 6) -> str | None:
    """None when both sides hold the same rows (order-free, doubles rounded),
    else a short description of the first differences."""
    cols, expected = duck_rows(tables_dir, sql)
    got_cols = spark_df.columns
    if [c.lower() for c in cols] != [c.lower() for c in got_cols]:
        return f"columns differ: spark {got_cols} vs reference {cols}"
    got = normalize([tuple(r) for r in spark_df.collect()], places)
    exp = normalize(expected, places)
    if got == exp:
        return None
    gs, es = set(got), set(exp)
    only_got = [r for r in got if r not in es][:3]
    only_exp = [r for r in exp if r not in gs][:3]
    return (f"rows differ: spark {len(got)} vs reference {len(exp)}; "
            f"only in spark {only_got}; only in reference {only_exp}")
