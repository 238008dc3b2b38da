"""Helpers shared by the tests: data folders, DuckDB views and row comparison.

The folder holding sf0.001, sf0.01, sf0.1 and odd comes from the
TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def duck(folder: str):
    """A DuckDB connection with the raw tables of a data folder as views."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("raw_users", "raw_transactions", "status_updates"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(folder, name + '.parquet')}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.astimezone()
        return ("ts", v.astimezone(dt.timezone.utc).replace(tzinfo=None).isoformat())
    if isinstance(v, bool):
        return ("b", str(v))
    if isinstance(v, (int, decimal.Decimal)) and not isinstance(v, bool):
        return ("n", format(decimal.Decimal(v).normalize(), "f"))
    if isinstance(v, float):
        if math.isnan(v):
            return ("f", "nan")
        return ("f", f"{v:.9g}")
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if v is None:
        return ("0", "")
    return ("s", str(v))


def _close(a, b) -> bool:
    if a == b:
        return True
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return False
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(a, (int, decimal.Decimal)) and isinstance(b, (int, decimal.Decimal)):
        return decimal.Decimal(a) == decimal.Decimal(b)
    if isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
        return _norm(a) == _norm(b)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return False


def assert_same_rows(got: list[tuple], want: list[tuple], ordered: bool = False) -> None:
    """Rows equal as multisets (or lists), numbers compared with a tolerance."""
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    if not ordered:
        got = sorted(got, key=lambda r: tuple(_norm(v) for v in r))
        want = sorted(want, key=lambda r: tuple(_norm(v) for v in r))
    for g, w in zip(got, want):
        assert len(g) == len(w), f"width {len(g)} != {len(w)}"
        assert all(_close(x, y) for x, y in zip(g, w)), f"row differs:\n got  {g}\n want {w}"
