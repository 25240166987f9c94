"""Topics stored as folders of part files give the same rows as single files, and repeated jobs see new data."""

from __future__ import annotations

import shutil
from pathlib import Path

import pytest

from plantflow.plans import ingest, monitoring

TABLES = ["hx_messages", "distillation_messages", "text_messages", "consumer_offsets"]


@pytest.fixture()
def in_parts(spark, small_dir, scratch) -> str:
    for table in TABLES:
        spark.read.parquet(f"{small_dir}/{table}.parquet").repartition(3).write.parquet(f"{scratch}/{table}.parquet")
    return scratch


@pytest.mark.parametrize(
    "job", [ingest.hx_payload_check, monitoring.topic_scan, monitoring.consumer_lag, monitoring.topic_replay]
)
def test_folder_dump_equals_single_file(spark, small_dir, in_parts, job):
    single, parts = (sorted(map(str, job(spark, where).collect())) for where in (small_dir, in_parts))
    assert single and parts == single


def test_lag_follows_new_commits(spark, small_dir, scratch):
    for table in TABLES:
        shutil.copyfile(f"{small_dir}/{table}.parquet", f"{scratch}/{table}.parquet")
    before = monitoring.consumer_lag(spark, scratch).collect()
    commits = spark.read.parquet(f"{small_dir}/consumer_offsets.parquet").toPandas()
    commits["committed_offset"] = 0
    commits["commit_time"] = commits["commit_time"].astype("datetime64[us]")
    commits.to_parquet(Path(scratch) / "consumer_offsets.parquet")  # as another program would
    assert monitoring.consumer_lag(spark, scratch).collect() != before
