"""Streams: exactly-once resume, failure handling, keyed loads, dedup and state."""

from __future__ import annotations

import datetime as dt
import time

import pytest
from brute import write_record
from frames import assert_same_rows, spark_rows

from plantflow.kinds import ENVELOPE_SCHEMA, HEAT_EXCHANGER
from plantflow.plans import load
from plantflow.sources.topics import TopicDump
from plantflow.streaming import  state

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def _message(offset, uuid, ts, measures, arrival_s, value=None, partition=0):
    payload = write_record(uuid, ts, measures) if value is None else value
    return (b"key", payload, "hx-topic", partition, offset, T0 + dt.timedelta(seconds=arrival_s), 0)


def _write_file(spark, folder, rows, name):
    # One new file per call, side by side in the topic folder, as a dump grows.
    spark.createDataFrame(rows, ENVELOPE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


# Made-up readings for the test: two units, one resend, one conflicting late
# copy, a null payload and a cut payload.
def _batches():
    u1, u2 = "00000000-0000-4000-8000-000000000001", "00000000-0000-4000-8000-000000000002"
    m = [1.0, 2.0, 3.0, 4.0, 5.0, 0.5]
    first = [
        _message(0, u1, 1_000, m, 1),
        _message(1, u2, 1_000, m, 2),
        _message(2, u1, 2_000, m, 3),
        _message(3, "", 0, m, 4, value=None),
    ]
    first[3] = (b"key", None, "hx-topic", 0, 3, T0 + dt.timedelta(seconds=4), 0)
    second = [
        _message(4, u1, 2_000, m, 5),  # plain resend
        _message(5, u2, 3_000, [9.0] * 6, 6),
        (b"key", write_record(u1, 4_000, m)[:-3], "hx-topic", 0, 6, T0 + dt.timedelta(seconds=7), 0),
    ]
    third = [
        _message(7, u1, 1_000, [7.0] * 6, 3600),  # an hour late, conflicting
        _message(8, u2, 500, [8.0] * 6, 3700),  # late and older than u2's newest
    ]
    return [first, second, third]


def _topic(spark, folder, upto):
    for i, rows in enumerate(_batches()[:upto]):
        _write_file(spark, folder, rows, f"batch{i}")
    return TopicDump(folder, "hx-topic", "*.parquet")


CONSOLE_SCRIPT = """
import sys, tempfile
sys.path.insert(0, sys.argv[1])
from plantflow.kinds import ENVELOPE_SCHEMA, HEAT_EXCHANGER
from plantflow.session import local_session
from plantflow.sources.topics import TopicDump
from plantflow.streaming import ingestion, runner
import datetime as dt
sys.path.insert(0, sys.argv[1] + "/tests")
from brute import write_record
spark = local_session(cores=2)
folder = tempfile.mkdtemp()
# A made-up reading for the test, with a unit id longer than the console's default cell width.
uuid = "00000000-0000-4000-8000-" + "f" * 12 + "-and-a-long-tail-past-twenty-characters"
row = (b"key", write_record(uuid, 1, [1.0] * 6), "hx-topic", 0, 0, dt.datetime(2026, 3, 1), 0)
spark.createDataFrame([row], ENVELOPE_SCHEMA).write.parquet(folder + "/topic")
stream = ingestion.reading_stream(TopicDump(folder + "/topic", "hx-topic").read_stream(spark), HEAT_EXCHANGER)
runner.run_together([runner.start_console(stream, checkpoint=folder + "/ckpt")])
"""


SMALL_DRIVER_SCRIPT = """
import sys, tempfile
sys.path[:0] = [sys.argv[1], sys.argv[1] + "/tests"]
from brute import write_record
from pyspark.sql import functions as F
from plantflow.kinds import ENVELOPE_SCHEMA, KINDS
from plantflow.session import local_session
from plantflow.streaming import ingestion
spark = local_session(cores=2)
folder = tempfile.mkdtemp()
for kind in KINDS:
    # One made-up reading, sent 40,000 times.
    value = write_record("unit", 1, [1.0] * len(kind.measure_names))
    sent = {"key": F.lit(b"key"), "value": F.lit(value), "topic": F.lit(kind.topic), "offset": F.col("id")}
    columns = [sent.get(f.name, F.lit(0)).cast(f.dataType).alias(f.name) for f in ENVELOPE_SCHEMA.fields]
    spark.range(40_000).select(columns).write.parquet(f"{folder}/{kind.messages_table}.parquet")
print("readings:", getattr(ingestion, sys.argv[2])(spark, folder).count())
"""


def test_topic_scan_as_stream_equals_batch(spark, small_dir):
    from plantflow.plans import monitoring

    streamed = spark_rows(monitoring.topic_scan(spark, small_dir, "distillation-topic", streaming=True))
    batch = spark_rows(monitoring.topic_scan(spark, small_dir, "distillation-topic"))
    assert_same_rows(streamed, batch)
