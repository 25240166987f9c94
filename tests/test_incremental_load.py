"""Loads that continue at a group's saved positions, stopped at every step and run again."""

from __future__ import annotations

import datetime as dt
import uuid

import pandas as pd
import pytest
from brute import MEASURES, stored, valid, write_record
from frames import assert_same_rows, spark_rows

from plantflow.kinds import ENVELOPE_SCHEMA, HEAT_EXCHANGER, KINDS
from plantflow.plans import incremental
from plantflow.plans.plant import COMMITS_SCHEMA
from plantflow.sources.tables import ReadingTable


def test_loads_only_unread_messages(spark, small_dir):
    commits = pd.read_parquet(f"{small_dir}/consumer_offsets.parquet").sort_values(["commit_time", "committed_offset"])
    expected = []
    for kind in KINDS:
        group = commits[(commits.group_id == incremental.LOADER_GROUPS[kind.name]) & (commits.topic == kind.topic)]
        position = dict(zip(group.partition, group.committed_offset))
        v = valid(small_dir, kind.name).sort_values(["broker_time", "partition", "offset"])
        v = v[[o >= position.get(p, 0) for p, o in zip(v.partition, v.offset)]].drop_duplicates(["uuid", "timestamp"])
        s = stored(small_dir, kind.name)
        known = set(zip(s.uuid, s.timestamp))
        new = v[[key not in known for key in zip(v.uuid, v.timestamp)]]
        for part in (s, new):
            expected.append(part[["uuid", "timestamp", *MEASURES[kind.name]]].astype(object).assign(kind=kind.name))
    names = ["kind", "uuid", "timestamp", *(m for k in KINDS for m in k.measure_names)]
    rows = [{c: r.get(c) for c in names} for part in expected for r in part.to_dict("records")]
    assert_same_rows(spark_rows(incremental.incremental_table_load(spark, small_dir)), pd.DataFrame(rows, columns=names, dtype=object))


# Made-up readings of one unit: offset, reading time, value.
FIRST = [(0, 1_000, 1.0), (1, 2_000, 2.0), (2, 1_000, 9.0)]
SECOND = [(3, 2_000, 8.0), (4, 3_000, 3.0)]


def _send(spark, folder, readings, partition=0):
    rows = [(None, write_record("u", t, [x] * 6), "hx-topic", partition, o, dt.datetime(1970, 1, 1, 0, 0, o), 0) for o, t, x in readings]
    spark.createDataFrame(rows, ENVELOPE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def _run(spark, scratch):
    """One run as a new session would start it: only the folders remain."""
    table = ReadingTable(HEAT_EXCHANGER, f"run_{uuid.uuid4().hex[:8]}", f"{scratch}/table")
    topic = spark.read.schema(ENVELOPE_SCHEMA).parquet(f"{scratch}/topic")
    commits = spark.createDataFrame([], COMMITS_SCHEMA)
    incremental.load_unread(spark, topic, commits, table, "hx-loader", f"{scratch}/state")
    return sorted((r.timestamp, r.tc_in) for r in table.read(spark).collect())


class Stopped(Exception):
    pass


@pytest.mark.parametrize("step", ["load", "append", "after_append", "commit", None])
def test_a_stop_at_any_step_changes_nothing(spark, scratch, monkeypatch, step):
    _send(spark, f"{scratch}/topic", FIRST)

    def stop(*_, **__):
        raise Stopped

    with monkeypatch.context() as broken:
        append = ReadingTable.append
        if step == "load":
            broken.setattr(incremental, "load_messages", stop)
        elif step == "append":
            broken.setattr(ReadingTable, "append", stop)
        elif step == "after_append":
            broken.setattr(ReadingTable, "append", lambda *args: (append(*args), stop()))
        elif step == "commit":
            broken.setattr(incremental, "quarantine", lambda *args, write=incremental.quarantine: (write(*args), stop()))
        if step:
            with pytest.raises(Stopped):
                _run(spark, scratch)
    _send(spark, f"{scratch}/topic", SECOND)  # arrives before the run is repeated
    for _ in range(3):
        rows = _run(spark, scratch)
    assert rows == [(1_000, 1.0), (2_000, 2.0), (3_000, 3.0)]
    rejects = spark.read.parquet(f"{scratch}/state/rejects")
    assert {(r.offset, r.reason) for r in rejects.collect()} in (
        {(2, "repeat"), (3, "already_stored")},
        {(2, "repeat"), (3, "repeat")},  # both parts in one run
    )
    assert rejects.count() == 2
    # A partition seen for the first time is read from its oldest message.
    _send(spark, f"{scratch}/topic", [(3, 4_000, 4.0)], partition=1)
    assert _run(spark, scratch)[-1] == (4_000, 4.0)
