"""The unsupervised models: what they must hold whatever the data."""

from __future__ import annotations

import math

from brute import MEASURES, stored, valid
from frames import spark_rows

from plantflow.kinds import HEAT_EXCHANGER
from plantflow.plans import models
from plantflow.plans.plant import Plant


def test_anomaly_scores_flag_far_readings_and_few_normal_ones(spark, medium_dir):
    got = spark_rows(models.reading_anomaly_model(spark, medium_dir))
    for kind in ("hx", "distillation"):
        v = valid(medium_dir, kind)
        part = got[got.kind == kind]
        assert len(part) == len(v)  # every arriving valid reading is scored once
        far = v[v[MEASURES[kind]].apply(lambda r: any(abs(x) >= 1000 or math.isnan(x) for x in r), axis=1)]
        flagged = set(zip(part[part.is_anomaly].partition, part[part.is_anomaly].offset))
        assert far.empty or all((p, o) in flagged for p, o in zip(far.partition, far.offset))
        assert part.is_anomaly.mean() < 0.05


def test_robust_scales_come_from_finite_readings(spark, small_dir):
    params = models.fit_robust_scales(Plant(spark, small_dir).stored(HEAT_EXCHANGER), HEAT_EXCHANGER)
    assert set(params) == set(MEASURES["hx"])
    assert all(math.isfinite(c) and s > 0 for c, s in params.values())


def test_every_finite_reading_gets_one_mode(spark, small_dir):
    got = spark_rows(models.operating_mode_clusters(spark, small_dir, k=3))
    for kind in ("hx", "distillation"):
        s = stored(small_dir, kind)
        part = got[got.kind == kind]
        assert sorted(zip(part.uuid, part.timestamp)) == sorted(zip(s.uuid, s.timestamp))
        finite = s[MEASURES[kind]].apply(lambda r: all(math.isfinite(x) for x in r), axis=1)
        modes = dict(zip(zip(part.uuid, part.timestamp), part["mode"]))
        for u, t, ok in zip(s.uuid, s.timestamp, finite):
            m = modes[(u, t)]
            assert (m in (0, 1, 2)) if ok else m is None


def test_clustering_is_repeatable(spark, small_dir):
    a = spark_rows(models.operating_mode_clusters(spark, small_dir, k=3))
    b = spark_rows(models.operating_mode_clusters(spark, small_dir, k=3))
    key = lambda df: sorted(zip(df.kind, df.uuid, df.timestamp, df["mode"].map(lambda m: -1 if m is None else m)))
    assert key(a) == key(b)
