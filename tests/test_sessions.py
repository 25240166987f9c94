"""Sessions split across time buckets agree with a plain ordered scan."""

from __future__ import annotations

import random

import pandas as pd
from frames import assert_same_rows, spark_rows

from plantflow.operators.sessions import sessions


def _brute(rows, gap):
    out = []
    for unit, g in pd.DataFrame(rows, columns=["unit", "timestamp"]).groupby("unit", dropna=False):
        ts = sorted(g.timestamp)
        start, prev, n = ts[0], ts[0], 0
        for t in ts:
            if t - prev > gap:
                out.append((None if pd.isna(unit) else unit, start, prev, n))
                start, n = t, 0
            prev, n = t, n + 1
        out.append((None if pd.isna(unit) else unit, start, prev, n))
    return pd.DataFrame(out, columns=["unit", "session_start", "session_end", "readings"])


def test_sessions_match_ordered_scan(spark):
    rng = random.Random(7)
    rows = []
    for unit in ["hot", "a", "b"]:
        t = rng.randint(-50_000, 50_000)
        for _ in range(3000 if unit == "hot" else 200):
            t += rng.choice([0, 1, 5, 40, 90, 100, 101, 250, 1000])
            rows.append((unit, t))
    rows += [(None, 10), (None, 20), (None, 500)]  # readings without a unit id
    df = spark.createDataFrame(rows, "unit STRING, timestamp BIGINT")
    for gap, bucket in [(100, 1000), (100, 37), (100, 10**9), (0, 500)]:
        got = spark_rows(sessions(df, ["unit"], gap=gap, bucket=bucket))
        assert_same_rows(got, _brute(rows, gap))
