"""Keyed loads: outcomes, idempotence, strict mode and merges."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from dataclasses import replace

import pandas as pd
import pytest
from pyspark.sql import functions as F
from brute import MEASURES, stored, valid, write_record
from frames import assert_same_rows, spark_rows

from plantflow.kinds import ENVELOPE_SCHEMA, kind_by_name
from plantflow.plans import load
from plantflow.plans.plant import Plant

KINDS = ["hx", "distillation"]


def _expected_table(folder, kind):
    v = valid(folder, kind).sort_values(["broker_time", "partition", "offset"])
    first = v.drop_duplicates(["uuid_bytes", "timestamp"], keep="first")
    s = stored(folder, kind)
    keys = set(zip(s.uuid, s.timestamp))
    new = first[[(u, t) not in keys for u, t in zip(first.uuid, first.timestamp)]]
    cols = ["uuid", "timestamp", *MEASURES[kind]]
    return pd.concat([s[cols], new[cols]]), len(v) - len(first), len(first) - len(new), len(new)


@pytest.mark.parametrize("kind", KINDS)
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_load_and_audit(spark, request, which, kind):
    folder = request.getfixturevalue(which)
    result = load.table_load(spark, folder, kind_by_name(kind))
    table, repeats, already, new = _expected_table(folder, kind)
    assert_same_rows(spark_rows(result.table.read(spark)), table)
    counts = {r.outcome: r.messages for r in result.counts().collect()}
    assert list(counts) == list(load.OUTCOMES)
    assert counts["repeat"] == repeats and counts["already_stored"] == already and counts["stored"] == new
    total = Plant(spark, folder).messages(kind_by_name(kind)).count()
    assert sum(counts.values()) == total
    # the rejected messages and the stored ones cover every message once
    assert result.rejected.count() + counts["stored"] == total


def test_second_load_changes_nothing(spark, small_dir):
    kind = kind_by_name("hx")
    first = load.table_load(spark, small_dir, kind)
    before = spark_rows(first.table.read(spark))
    again = load.load_messages(spark, Plant(spark, small_dir).messages(kind), first.table)
    assert_same_rows(spark_rows(first.table.read(spark)), before)
    counts = {r.outcome: r.messages for r in again.counts().collect()}
    assert counts["stored"] == 0


@pytest.mark.parametrize("broadcast", ["10MB", "-1"])
def test_rejects_of_copied_and_unplaced_messages(spark, scratch, broadcast):
    """Made-up messages; two lie in the topic twice, and two have no place in it."""
    kind = kind_by_name("hx")
    table = load.working_table(spark, f"{scratch}/none", kind, "copies")
    table = replace(table, base=None)

    def load_all(sent):
        rows = [(None, value, kind.topic, p, o, dt.datetime(2026, 1, 1), 0) for p, o, value in sent]
        result = load.load_messages(spark, spark.createDataFrame(rows, ENVELOPE_SCHEMA), table)
        return Counter((r.partition, r.offset, r.uuid, r.reason) for r in result.rejected.collect())

    a, b, c, d = (write_record(unit, 1, [1.0] * 6) for unit in "abcd")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    try:
        assert load_all([(0, 0, a), (0, 0, a)]) == {}
        assert load_all([(0, 1, a), (0, 1, a), (0, 2, a), (0, 3, b), (0, 3, b), (0, 4, b), (0, 5, None), (None, 6, c), (0, None, d)]) == {
            (0, 1, "a", "already_stored"): 2,
            (0, 2, "a", "repeat"): 1,
            (0, 4, "b", "repeat"): 1,
            (0, 5, None, "null_payload"): 1,
            (None, 6, "c", "repeat"): 1,
            (0, None, "d", "repeat"): 1,
        }
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert table.read(spark).count() == 4


def test_strict_load_writes_nothing(spark, small_dir):
    kind = kind_by_name("hx")
    table = load.working_table(spark, small_dir, kind, "strict")
    before = table.read(spark).count()
    with pytest.raises(load.LoadRejected):
        load.load_messages(spark, Plant(spark, small_dir).messages(kind), table, strict=True)
    assert table.read(spark).count() == before


def test_table_create_only_when_absent(spark, small_dir, scratch):
    created, rows = load.table_create(spark, small_dir, kind_by_name("hx"))
    assert not created and rows.count() == stored(small_dir, "hx").shape[0]
    created, rows = load.table_create(spark, scratch, kind_by_name("hx"))
    assert created and rows.count() == 0


@pytest.mark.parametrize("kind", KINDS)
def test_upsert_keeps_latest_reading(spark, small_dir, kind):
    k = kind_by_name(kind)
    table = load.working_table(spark, small_dir, k, "upsert-test", overlay=True)
    msgs = Plant(spark, small_dir).messages(k)
    load.upsert_messages(spark, msgs, table)
    first = spark_rows(table.read(spark))
    v = valid(small_dir, kind).sort_values(["broker_time", "partition", "offset"], ascending=False)
    latest = v.drop_duplicates(["uuid_bytes", "timestamp"], keep="first")
    s = stored(small_dir, kind)
    keys = set(zip(latest.uuid, latest.timestamp))
    cols = ["uuid", "timestamp", *MEASURES[kind]]
    keep = s[[(u, t) not in keys for u, t in zip(s.uuid, s.timestamp)]]
    assert_same_rows(first, pd.concat([keep[cols], latest[cols]]))
    load.upsert_messages(spark, msgs, table)
    assert_same_rows(spark_rows(table.read(spark)), first)


def test_publish_round_trips(spark, small_dir):
    from brute import read_record

    rows = load.publish_table(spark, small_dir, kind_by_name("hx")).collect()
    s = stored(small_dir, "hx")
    assert len(rows) == len(s)
    assert {r.topic for r in rows} == {"hx-topic"} and {bytes(r.key) for r in rows} == {b"key"}
    got = []
    for r in rows:
        status, _, uuid, ts, fl = read_record(bytes(r.value), 6)
        assert status == "ok"
        got.append((uuid.decode(), ts, *fl))
    exp = [(r.uuid, r.timestamp, *[float(__import__("numpy").float32(getattr(r, m))) for m in MEASURES["hx"]]) for r in s.itertuples()]
    key = lambda t: tuple("nan" if isinstance(x, float) and math.isnan(x) else x for x in t)
    assert sorted(map(key, got)) == sorted(map(key, exp))


def test_publish_reports_rows_it_cannot_send(spark, small_dir, scratch):
    rows = spark.read.parquet(f"{small_dir}/heat_exchanger_data.parquet").limit(5)
    nameless = rows.withColumn("uuid", F.when(F.col("timestamp") != rows.first().timestamp, F.col("uuid")))
    nameless.write.parquet(f"{scratch}/heat_exchanger_data.parquet")
    with pytest.raises(load.PublishFailed, match="1 rows"):
        load.hx_publish(spark, scratch)


def test_topic_publish_copies_bytes(spark, small_dir):
    from brute import messages
    from plantflow.session import new_workspace
    from plantflow.sources.topics import TopicDump, publish_to_dump

    src = messages(small_dir, "text_messages")
    out = spark_rows(load.topic_publish(spark, small_dir, "copy-topic"))
    assert sorted(map(repr, zip(out.key, out.value))) == sorted(map(repr, zip(src.key, src.value)))
    assert set(out.topic) == {"copy-topic"}
    # a second publish adds to the topic
    target = TopicDump(new_workspace(spark, "twice"), "twice")
    text = Plant(spark, small_dir).text_messages().select("key", "value")
    publish_to_dump(text, target)
    assert publish_to_dump(text, target).count() == 2 * len(src) == target.read(spark).count()
