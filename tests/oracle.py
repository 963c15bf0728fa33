"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = (
    "block", "tx", "tx_out", "tx_in", "ma_tx_out", "ma_tx_mint", "multi_asset",
    "watch_wallets", "protocol_addresses", "saved_history", "hash_lists", "price_ticks",
)


def duckdb_rows(root: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, Decimal):
        return ("d", str(v.quantize(Decimal("0.000001")) if v.as_tuple().exponent < 0 else v.normalize() if v == 0 else v))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, float):
        if math.isnan(v):
            return ("f", "nan")
        return ("f", float(f"{v:.9g}"))
    if isinstance(v, int):
        return ("i", v)
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return ("D", v.isoformat())
    return ("s", str(v))


def _num(v):
    # Integers and decimals compare by value.
    if isinstance(v, tuple) and v[0] in ("i", "d"):
        return ("n", str(Decimal(v[1]).normalize()) if v[1] != "0" else "0")
    return v


def normalise(rows):
    out = Counter()
    for r in rows:
        out[tuple(_num(_norm(v)) for v in r)] += 1
    return out


def compare(spark_df, root: str, sql: str) -> tuple[bool, str]:
    cols, expected = duckdb_rows(root, sql)
    got_df = spark_df.select(*cols) if set(cols) <= set(spark_df.columns) else spark_df
    got = [tuple(r) for r in got_df.collect()]
    e, g = normalise(expected), normalise(got)
    if e == g:
        return True, f"{len(got)} rows match"
    missing = list((e - g).elements())[:5]
    extra = list((g - e).elements())[:5]
    return False, (
        f"expected {sum(e.values())} rows, got {sum(g.values())}; "
        f"missing {missing}; unexpected {extra}"
    )
