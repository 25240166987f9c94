"""Decode-based jobs against a row-at-a-time reference over the same tables."""

from __future__ import annotations

import math

import pandas as pd
import pytest
from brute import MEASURES, TOPIC, decoded, float_key, stored, valid
from frames import assert_same_rows, spark_rows

from plantflow.kinds import kind_by_name
from plantflow.plans import ingest, monitoring, quality

KINDS = ["hx", "distillation"]
DIRS = ["small_dir", "odd_dir"]


@pytest.fixture(params=DIRS)
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("kind", KINDS)
def test_payload_check(spark, folder, kind):
    got = spark_rows(ingest.payload_check(spark, folder, kind_by_name(kind)))
    exp = decoded(folder, kind)[["partition", "offset", "status", "payload_bytes", "trailing_bytes"]]
    assert_same_rows(got, exp)


@pytest.mark.parametrize("kind", KINDS)
def test_conform(spark, folder, kind):
    got = spark_rows(ingest.conform_topic(spark, folder, kind_by_name(kind)))
    exp = valid(folder, kind)[["partition", "offset", "uuid", "timestamp", *MEASURES[kind]]]
    assert_same_rows(got, exp)


@pytest.mark.parametrize("kind", KINDS)
def test_required_fields_split_covers_every_message(spark, folder, kind):
    passed, rejected = ingest.required_fields_split(spark, folder, kind_by_name(kind))
    d = decoded(folder, kind)
    ok = d.status.isin(["ok", "trailing"])
    assert_same_rows(spark_rows(passed), d[ok][["partition", "offset", "uuid", "timestamp", *MEASURES[kind]]])
    rej = spark_rows(rejected)
    exp = d[~ok].assign(reason=d[~ok].status.map({"null": "null_payload", "unreadable": "unreadable"}))
    assert_same_rows(rej, exp[["partition", "offset", "reason"]])


def _earliest(v: pd.DataFrame, latest: bool = False) -> pd.DataFrame:
    v = v.sort_values(["broker_time", "partition", "offset"], ascending=not latest)
    return v.drop_duplicates(["uuid_bytes", "timestamp"], keep="first")


@pytest.mark.parametrize("kind", KINDS)
def test_unique_readings(spark, folder, kind):
    got = spark_rows(ingest.unique_readings(spark, folder, kind_by_name(kind)))
    exp = _earliest(valid(folder, kind))[["uuid", "timestamp", *MEASURES[kind], "partition", "offset"]]
    assert_same_rows(got, exp)


@pytest.mark.parametrize("kind", KINDS)
def test_new_readings(spark, folder, kind):
    got = spark_rows(ingest.new_readings(spark, folder, kind_by_name(kind)))
    first = _earliest(valid(folder, kind))
    keys = set(zip(stored(folder, kind).uuid, stored(folder, kind).timestamp))
    exp = first[[(u, t) not in keys for u, t in zip(first.uuid, first.timestamp)]]
    assert_same_rows(got, exp[["uuid", "timestamp", *MEASURES[kind], "partition", "offset"]])


def test_misrouted_payloads(spark, folder):
    got = spark_rows(ingest.misrouted_payloads(spark, folder))
    parts = []
    for kind, other in (("hx", "distillation"), ("distillation", "hx")):
        d = decoded(folder, kind, as_kind=other)
        parts.append(d[d.status == "ok"][["topic", "partition", "offset", "uuid", "timestamp"]])
    assert_same_rows(got, pd.concat(parts))


def test_payload_triage_matches_strict_utf8(spark, folder):
    from brute import messages

    got = spark_rows(ingest.payload_triage(spark, folder))
    rows = []
    for r in messages(folder, "text_messages").itertuples(index=False):
        if r.value is None:
            rows.append((r.partition, r.offset, "null", None))
            continue
        try:
            rows.append((r.partition, r.offset, "text", bytes(r.value).decode("utf-8", "strict")))
        except UnicodeDecodeError:
            rows.append((r.partition, r.offset, "invalid", None))
    assert_same_rows(got, pd.DataFrame(rows, columns=["partition", "offset", "status", "text"]))


def _all_valid(folder):
    return pd.concat([valid(folder, k) for k in KINDS])


def test_arrival_lag(spark, folder):
    got = spark_rows(monitoring.arrival_lag(spark, folder))
    v = _all_valid(folder)
    ms = v.broker_time.map(lambda t: pd.Timestamp(t).value // 1_000_000)
    v = v.assign(lag=ms - v.timestamp)
    exp = v.groupby(["topic", "uuid"]).agg(
        messages=("lag", "size"),
        late_messages=("lag", lambda s: int((s > 60000).sum())),
        early_messages=("lag", lambda s: int((s < 0).sum())),
        min_lag_ms=("lag", "min"),
        max_lag_ms=("lag", "max"),
    ).reset_index()
    assert_same_rows(got, exp)


def test_resend_report(spark, folder):
    got = spark_rows(monitoring.resend_report(spark, folder))
    rows = []
    for kind in KINDS:
        v = valid(folder, kind)
        v = v.assign(version=v[MEASURES[kind]].apply(lambda r: "|".join(float_key(x) for x in r), axis=1))
        for (u, t), g in v.groupby(["uuid", "timestamp"]):
            if len(g) >= 2:
                rows.append((TOPIC[kind], u, t, len(g), g.version.nunique(), g.broker_time.min(), g.broker_time.max()))
    exp = pd.DataFrame(rows, columns=["topic", "uuid", "timestamp", "copies", "versions", "first_arrival", "last_arrival"])
    assert_same_rows(got, exp)


def test_top_units(spark, folder):
    got = spark_rows(monitoring.top_units(spark, folder))
    rows = []
    for kind in KINDS:
        v = valid(folder, kind)
        counts = v.groupby("uuid_bytes").size().reset_index(name="messages")
        counts = counts.sort_values(["messages", "uuid_bytes"], ascending=[False, True]).head(10)
        for rank, r in enumerate(counts.itertuples(index=False), start=1):
            rows.append((TOPIC[kind], rank, r.uuid_bytes.decode("utf-8", "replace"), r.messages))
    assert_same_rows(got, pd.DataFrame(rows, columns=["topic", "rank", "uuid", "messages"]))


def test_unit_roster(spark, folder):
    got = spark_rows(monitoring.unit_roster(spark, folder))
    rows = []
    for kind in KINDS:
        v = valid(folder, kind)[["uuid", "timestamp"]].assign(s=0, m=1)
        s = stored(folder, kind)[["uuid", "timestamp"]].assign(s=1, m=0)
        both = pd.concat([v, s])
        for u, g in both.groupby("uuid"):
            rows.append((kind, u, int(g.s.sum()), int(g.m.sum()), g.timestamp.min(), g.timestamp.max()))
    exp = pd.DataFrame(rows, columns=["kind", "uuid", "stored_rows", "message_rows", "first_time", "last_time"])
    assert_same_rows(got, exp)


CANONICAL = __import__("re").compile(r"[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}")


def test_nonconforming_unit_ids(spark, folder):
    got = spark_rows(quality.nonconforming_unit_ids(spark, folder))
    rows = []
    for kind in KINDS:
        for source, ids in ((f"{kind}_messages" if kind == "hx" else "distillation_messages", valid(folder, kind).uuid),
                            ({"hx": "heat_exchanger_data", "distillation": "distillation_column_data"}[kind], stored(folder, kind).uuid)):
            bad = [u for u in ids if not (len(u) == 36 and CANONICAL.fullmatch(u))]
            for u, n in pd.Series(bad, dtype=object).value_counts().items():
                rows.append((source, u, int(n)))
    assert_same_rows(got, pd.DataFrame(rows, columns=["source", "uuid", "rows"]))


def test_stored_conflicts(spark, folder):
    got = spark_rows(quality.hx_stored_conflicts(spark, folder))
    v = valid(folder, "hx")
    s = stored(folder, "hx").set_index(["uuid", "timestamp"])
    rows = []
    for (u, t), g in v.groupby(["uuid", "timestamp"]):
        if (u, t) not in s.index:
            continue
        ref = s.loc[(u, t)]
        ref = ref.iloc[0] if isinstance(ref, pd.DataFrame) else ref
        diff = 0
        for r in g.itertuples(index=False):
            for m in MEASURES["hx"]:
                a, b = float(getattr(r, m)), float(ref[m])
                if not ((math.isnan(a) and math.isnan(b)) or a == b):
                    diff += 1
                    break
        if diff:
            rows.append((u, t, len(g), diff))
    assert_same_rows(got, pd.DataFrame(rows, columns=["uuid", "timestamp", "messages", "differing"]))
