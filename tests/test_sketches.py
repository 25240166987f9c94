"""Approximate jobs stay within their stated error of the exact answers."""

from __future__ import annotations

import math

import numpy as np
from brute import TOPIC, stored, valid
from frames import spark_rows

from plantflow.plans import analytics


def test_units_per_hour_within_five_percent(spark, medium_dir):
    got = spark_rows(analytics.approx_units_per_hour(spark, medium_dir)).set_index(["topic", "hour_start"])
    exact = {}
    for kind in TOPIC:
        v = valid(medium_dir, kind)
        hours = v.timestamp - (v.timestamp % 3_600_000)
        for (h,), g in v.assign(h=hours).groupby(["h"]):
            exact[(TOPIC[kind], h)] = g.uuid_bytes.nunique()
    assert set(got.index) == set(exact)
    for k, n in exact.items():
        assert abs(got.loc[k].units - n) <= 0.05 * n


def test_distinct_keys_within_two_percent(spark, medium_dir):
    got = spark_rows(analytics.approx_distinct_keys(spark, medium_dir)).set_index("topic")
    for kind in TOPIC:
        v = valid(medium_dir, kind)
        n = len(set(zip(v.uuid_bytes, v.timestamp)))
        assert abs(got.loc[TOPIC[kind]]["keys"] - n) <= 0.02 * n
        assert got.loc[TOPIC[kind]]["messages"] == len(v)


def test_quantiles_within_one_percent_of_rank(spark, small_dir):
    got = spark_rows(analytics.approx_measure_quantiles(spark, small_dir))
    s = stored(small_dir, "hx")
    for r in got.itertuples(index=False):
        values = np.sort(s[s.uuid == r.uuid][r.measure].to_numpy())
        values = values[~np.isnan(values)]
        n = len(values)
        assert r.readings == n
        for q, est in ((0.5, r.p50), (0.95, r.p95)):
            exact_rank = math.ceil(q * n)
            ranks = np.nonzero(values == est)[0] + 1
            assert len(ranks), f"{est} is not a value of the unit"
            assert min(abs(ranks - exact_rank)) <= max(1, 0.01 * n)
