"""Consuming the text topic from saved positions, and committing progress."""

from __future__ import annotations

import pandas as pd
from brute import messages

from plantflow.plans import monitoring
from plantflow.plans.plant import Plant


def _saved(folder):
    c = messages(folder, "consumer_offsets").drop_duplicates()
    c = c[(c.group_id == "test-group") & (c.topic == "test-topic")]
    c = c.sort_values(["commit_time", "committed_offset"]).groupby("partition").tail(1)
    return dict(zip(c.partition, c.committed_offset))


def test_consume_reads_from_saved_position_and_commits(spark, small_dir, scratch):
    plant = Plant(spark, small_dir)
    log = f"{scratch}/commits"
    consumed = monitoring.consume_and_commit(plant.text_messages(), plant.commits(), "test-group", "test-topic", log)
    got = consumed.toPandas()
    saved = _saved(small_dir)
    src = messages(small_dir, "text_messages")
    expected = src[[o >= saved.get(p, -1) for p, o in zip(src.partition, src.offset)]]
    assert sorted(zip(got.partition, got.offset)) == sorted(zip(expected.partition, expected.offset))
    commits = spark.read.parquet(log).toPandas()
    assert set(commits.columns) >= {"group_id", "topic", "partition", "committed_offset", "commit_time"}
    last = expected.groupby("partition").offset.max() + 1
    assert dict(zip(commits.partition, commits.committed_offset)) == last.to_dict()
    # a second consume from the new positions finds nothing new
    again = monitoring.consume_and_commit(
        plant.text_messages(), plant.commits().unionByName(spark.read.parquet(log)), "test-group", "test-topic", log
    )
    assert again.count() == 0
    assert isinstance(got, pd.DataFrame)
