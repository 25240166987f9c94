"""Reports on losses, fouling, production, jumps, drift and repairs against plain Python over the same tables."""

from __future__ import annotations

import datetime as dt
import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pandas as pd
import pytest
from brute import MEASURES, TOPIC, decoded, messages, read_record, stored, valid

from plantflow.operators.neighbours import last_before, with_previous
from plantflow.plans import load, performance

DAY = 86_400_000
KINDS = ["hx", "distillation"]


@pytest.fixture(params=["small_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def close(a, b) -> bool:
    return a == b or a is not None and b is not None and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)


def test_lost_readings(spark, folder):
    expected = set()
    for kind in KINDS:
        times = defaultdict(set)
        for r in valid(folder, kind).itertuples():
            times[r.uuid].add(r.timestamp)
        for uuid, found in times.items():
            found = sorted(found)
            gaps = sorted(b - a for a, b in zip(found, found[1:]) if b - a <= 300_000)
            if gaps:
                usual = gaps[(len(gaps) + 1) // 2 - 1]
                lost = sum(max(0, (2 * g + usual) // (2 * usual) - 1) for g in gaps)
                expected.add((TOPIC[kind], uuid, len(found), usual, lost))
    assert {tuple(r) for r in performance.lost_readings_report(spark, folder).collect()} == expected


def test_one_hot_unit_is_spread_over_time(spark):
    rows = [("u", 1_000 * i + i % 7, i) for i in range(40_000)] + [("u", -(2**63), 1), ("u", 2**63 - 1, 1), ("v", 5, 1)]
    found = with_previous(spark.createDataFrame(rows, "uuid string, timestamp long, n int"), ["uuid"], ["n"], 300_000)
    pairs = {r.timestamp: r.previous and r.previous.timestamp for r in found.where("uuid = 'u'").collect()}
    times = sorted(t for u, t, _ in rows if u == "u")
    assert pairs == {t: before if before is not None and t - before <= 300_000 else None for before, t in zip([None, *times], times)}


def test_last_row_before_is_carried_over_days(spark):
    held = [("u", t, float(t)) for t in (5, 5 * DAY, 5 * DAY + 9, 9 * DAY)] + [("v", 7, 7.0)]
    asked = [("u", t) for t in (0, 5, 6, 4 * DAY, 5 * DAY, 5 * DAY + 1, 8 * DAY, 9 * DAY, 20 * DAY)] + [("w", 8), ("v", 8)]
    found = last_before(
        spark.createDataFrame(asked, "uuid string, timestamp long"),
        spark.createDataFrame(held, "uuid string, timestamp long, m double"), "uuid", ["m"],
    )
    expected = {(u, t): max((x for v, x, _ in held if v == u and x < t), default=None) for u, t in asked}
    assert {(r.uuid, r.timestamp): r.last and r.last.timestamp for r in found.collect()} == expected


def test_fouling(spark, folder):
    days = defaultdict(list)
    for r in stored(folder, "hx").itertuples():
        if 0 <= r.tc_in <= r.th_out <= r.th_in < 100 and r.tc_in < r.th_in:
            days[r.uuid, r.timestamp // DAY].append((r.th_in - r.th_out) / (r.th_in - r.tc_in))
    mean = {k: sum(v) / len(v) for k, v in days.items()}
    best = {u: max(m for (v, _), m in mean.items() if v == u) for u, _ in mean}
    found = performance.hx_fouling_report(spark, folder).collect()
    assert len(found) == len(days)
    for r in found:
        key = r.uuid, r.day
        assert r.readings == len(days[key]) and close(r.effectiveness, mean[key])
        assert close(r.share_of_best, mean[key] / best[r.uuid] if best[r.uuid] else None)


def test_production(spark, folder):
    units, made = defaultdict(dict), defaultdict(lambda: [0, 0.0, 0.0])
    for r in stored(folder, "distillation").itertuples():
        if 0 <= r.top_flow_rate < math.inf and 0 <= r.bottom_flow_rate < math.inf:
            units[r.uuid][r.timestamp] = (r.top_flow_rate, r.bottom_flow_rate)
    for uuid, rows in units.items():
        times = sorted(rows)
        for a, b in zip(times, times[1:]):
            border = b // DAY * DAY
            for start, end in ((a, min(b, max(a, border))), (max(a, border), b)) if b - a <= 300_000 else ():
                if end > start:
                    day = made[uuid, start // DAY]
                    for i, x in enumerate((end - start, *(flow * (end - start) / 3_600_000 for flow in rows[a]))):
                        day[i] += x
    found = {(r.uuid, r.day): r[2:] for r in performance.distillation_production_report(spark, folder).collect()}
    assert found.keys() == made.keys()
    assert all(close(a, b) for key in made for a, b in zip(found[key], made[key]))


def test_arriving_jumps(spark, folder):
    found = {(r.topic, r.partition, r.offset): r for r in performance.arriving_jumps(spark, folder).collect()}
    total = 0
    for kind in KINDS:
        held = defaultdict(dict)
        for r in stored(folder, kind).itertuples():
            held[r.uuid][r.timestamp] = r
        times = {u: sorted(rows) for u, rows in held.items()}
        for r in valid(folder, kind).itertuples():
            total += 1
            row = found[r.topic, r.partition, r.offset]
            at = bisect_left(times.get(r.uuid, []), r.timestamp)
            last = held[r.uuid][times[r.uuid][at - 1]] if at else None
            assert row.stored_timestamp == (last.timestamp if last else None)
            for m in MEASURES[kind]:
                jump, expected = row[f"jump_{m}"], getattr(r, m) - getattr(last, m) if last else None
                assert jump == expected or math.isnan(jump) and math.isnan(expected)
    assert total == len(found)


def test_drift_is_within_its_bound(spark, folder):
    values = defaultdict(list)
    for kind in KINDS:
        for r in stored(folder, kind).itertuples():
            for m in MEASURES[kind]:
                if not math.isnan(getattr(r, m)):
                    values[kind, r.uuid, m, r.timestamp // DAY].append(getattr(r, m))
    expected, latest = {}, {}
    for *unit, day in sorted(values):
        unit, now = tuple(unit), sorted(values[*unit, day])
        if unit in latest:
            before = sorted(values[*unit, latest[unit]])
            drift = max(abs(bisect_right(now, x) / len(now) - bisect_right(before, x) / len(before)) for x in now + before)
            expected[*unit, day] = (latest[unit], len(now), drift)
        latest[unit] = day
    found = {tuple(r[:4]): r[4:] for r in performance.measure_drift(spark, folder).collect()}
    assert found.keys() == expected.keys()
    for key, (previous, n, drift) in expected.items():
        assert found[key][:2] == (previous, n) and 0 <= found[key][2] <= 1 and abs(found[key][2] - drift) <= 0.02


def brute_repairs(rows: dict[str, list]) -> set:
    size = {k: len(MEASURES[k]) for k in KINDS}

    def fits(value, kind):
        status, _, uuid, *_ = read_record(value, size[kind])
        return uuid if status == "ok" else None

    out = set()
    for kind, other in (KINDS, KINDS[::-1]):
        at_home = {fits(v, kind) for *_, v in rows[kind]} - {None}
        for partition, offset, key, value in rows[kind]:
            if value is None or fits(value, kind) is not None:
                continue
            rest = value[5:] if value[:1] == b"\0" else None
            if (unit := fits(value, other)) is not None:
                target = None if unit in at_home else (other, value)
            else:
                target = next(((k, rest) for k in (kind, other) if rest is not None and fits(rest, k) is not None), None)
            if target:
                out.add((TOPIC[kind], partition, offset, TOPIC[target[0]], key, target[1]))
    return out


def test_rejected_messages(spark, folder):
    found = {(r.topic, r.partition, r.offset): r for r in load.rejected_messages(spark, folder).collect()}
    reasons = Counter()
    for kind in KINDS:
        table = {(r.uuid, r.timestamp): r for r in stored(folder, kind).itertuples()}
        before = set(table)
        d = decoded(folder, kind).sort_values(["broker_time", "partition", "offset"])
        arrived, later = set(), []
        for r in d.itertuples():
            key = r.uuid, r.timestamp
            if r.status in ("null", "unreadable"):
                later.append((r, {"null": "null_payload"}.get(r.status, r.status)))
            elif key in arrived:
                later.append((r, "repeat"))
            elif key in before:
                later.append((r, "already_stored"))
            else:
                table[key] = r
            arrived.add(key)
        for r, reason in later:
            row = found[r.topic, r.partition, r.offset]
            reasons[reason] += 1
            assert row.reason == reason and row.uuid == r.uuid and row.timestamp == r.timestamp
            if reason in ("repeat", "already_stored"):
                held = table[r.uuid, r.timestamp]
                pairs = [(float(getattr(r, m)), float(getattr(held, m))) for m in MEASURES[kind]]
                assert row.differs == any(a != b and not (math.isnan(a) and math.isnan(b)) for a, b in pairs)
            else:
                assert row.differs is None
    assert reasons.total() == len(found)
