"""Result comparison helpers: multiset equality with a tolerance for doubles."""

from __future__ import annotations

import math
from decimal import Decimal

import duckdb

TABLES = ("card_trades", "card_accounts", "card_merchants", "weather_samples", "venue_sites")


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _key(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        return (1, f"{v:.6g}")
    if isinstance(v, (int, Decimal)):
        return (1, f"{float(v):.6g}")
    if isinstance(v, (list, tuple)):
        return (2, tuple(_key(x) for x in v))
    return (3, str(v))


def _same(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        fa, fb = float(a), float(b)
        if math.isnan(fa) or math.isnan(fb):
            return math.isnan(fa) and math.isnan(fb)
        return math.isclose(fa, fb, rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_same(x, y, rel) for x, y in zip(a, b))
    return a == b


def assert_same_rows(columns: list[str], got: list[tuple], want: list[tuple], rel: float = 1e-9) -> None:
    """``got`` and ``want`` hold the same rows in any order (doubles within ``rel``)."""
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    got_s = sorted(got, key=lambda r: tuple(_key(v) for v in r))
    want_s = sorted(want, key=lambda r: tuple(_key(v) for v in r))
    for g, w in zip(got_s, want_s):
        for c, a, b in zip(columns, g, w):
            assert _same(a, b, rel), f"column {c}: {a!r} != {b!r}\n got row {g}\nwant row {w}"
