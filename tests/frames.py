"""Compare query results as multisets of rows, with float tolerance."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

PLANT_TABLES = (
    "hx_messages",
    "distillation_messages",
    "text_messages",
    "heat_exchanger_data",
    "distillation_column_data",
    "consumer_offsets",
)


def duckdb_result(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in PLANT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    # Python objects, so that NULL stays None, NaN stays NaN and longs stay exact.
    return pd.DataFrame(cur.fetchall(), columns=columns, dtype=object)


def _norm(v):
    if v is None:
        return ("null",)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return ("b", bytes(v))
    if isinstance(v, pd.Timestamp):
        ts = v.tz_convert("UTC") if v.tzinfo else v.tz_localize("UTC")
        return ("t", ts.value // 1000)
    if hasattr(v, "isoformat") and hasattr(v, "tzinfo"):
        ts = pd.Timestamp(v)
        ts = ts.tz_convert("UTC") if ts.tzinfo else ts.tz_localize("UTC")
        return ("t", ts.value // 1000)
    if isinstance(v, bool):
        return ("i", int(v))
    if isinstance(v, int):
        return ("i", v)
    try:
        if pd.isna(v):
            return ("null",)
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        return _norm(v.item())
    return ("s", str(v))


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _close(a, b, rel=1e-9, abs_tol=1e-9) -> bool:
    if a == b:
        return True
    if a[0] == "f" and b[0] in ("f", "i") or a[0] == "i" and b[0] == "f":
        return math.isclose(float(a[1]), float(b[1]), rel_tol=rel, abs_tol=abs_tol)
    return False


def _key(row):
    return tuple((t[0], round(t[1], 6)) if t[0] == "f" else t for t in row)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, columns: list[str] | None = None):
    """Equal as multisets of rows; floats within a relative 1e-9, NaN equal to NaN."""
    columns = columns or list(expected.columns)
    assert list(actual.columns)[: len(columns)] == columns or set(columns) <= set(actual.columns)
    a = sorted(rows_of(actual, columns), key=_key)
    e = sorted(rows_of(expected, columns), key=_key)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    for i, (ra, re_) in enumerate(zip(a, e)):
        assert all(_close(x, y) for x, y in zip(ra, re_)), f"row {i}: {ra} != {re_}"


def spark_rows(df) -> pd.DataFrame:
    rows = df.collect()
    return pd.DataFrame([tuple(r) for r in rows], columns=df.columns, dtype=object)
