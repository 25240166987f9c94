"""Load what a consumer group has not read yet, and continue there the next time.

A run takes four steps, and a stop between any two does no harm:

1. Plan: the offsets up to which each partition is read are saved.
2. Load: the batch's decision is saved, then its readings are appended.
3. Set aside: rejected messages are written with their reason.
4. Commit: the new positions of all partitions are saved in one write.

A run that finds a plan which starts at the current positions repeats it with
its saved decision, whatever has arrived since, and so ends where the stopped
run would have.
"""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantflow.kinds import KINDS
from plantflow.operators.joins import lookup
from plantflow.plans.load import load_messages, working_table
from plantflow.plans.plant import COMMITS_SCHEMA, Plant
from plantflow.session import new_workspace, read_if_present
from plantflow.sources.tables import ReadingTable
from plantflow.sources.topics import replay_from_positions, saved_positions
from plantflow.streaming.to_table import combined_tables, quarantine

LOADER_GROUPS = {"hx": "hx-loader", "distillation": "dc-loader"}
_PLAN = "partition INT, start BIGINT, until BIGINT"


def _plan(spark: SparkSession, messages: DataFrame, positions: DataFrame, path: str) -> list:
    """The range to read of each partition: that of an unfinished run, or all unread messages.

    A row per partition comes to Spark's driver, as when it reads a topic itself.
    """
    current = {row["partition"]: row["committed_offset"] for row in positions.collect()}
    saved = read_if_present(spark, path, _PLAN)
    ranges = saved.collect() if saved is not None else []
    if ranges and all(current.get(r["partition"]) == r["start"] for r in ranges):
        return ranges
    ends = replay_from_positions(messages, positions).groupBy("partition").agg((F.max("offset") + 1).alias("until"))
    ranges = [(r["partition"], current.get(r["partition"]), r["until"]) for r in ends.collect()]
    if ranges:
        planned = spark.createDataFrame(ranges, _PLAN).coalesce(1)
        planned.write.mode("overwrite").parquet(path)
        return planned.collect()
    return []


def load_unread(spark: SparkSession, messages: DataFrame, commits: DataFrame, table: ReadingTable, group_id: str, state: str) -> DataFrame:
    """Load a topic's messages from a group's positions on into ``table``; returns the group's commits.

    ``state`` is a folder that belongs to the group from run to run. It collects
    ``commits`` in the columns of ``consumer_offsets``, and ``rejects``. Messages
    before a partition's position are not considered; a partition without one
    is read from its oldest message.
    """
    topic = table.kind.topic
    own = read_if_present(spark, f"{state}/commits", COMMITS_SCHEMA)
    known = commits if own is None else commits.unionByName(own)
    known = known.where((F.col("group_id") == group_id) & (F.col("topic") == topic))
    ranges = _plan(spark, messages, saved_positions(known, group_id, topic), f"{state}/plan")
    if not ranges:
        table.create_if_absent(spark)
        return known
    planned = spark.createDataFrame(ranges, _PLAN)
    unread = messages.join(lookup(planned), "partition").where("offset >= coalesce(start, offset) AND offset < until")
    # No two runs read the same ranges, so these identify the run.
    run = zlib.crc32(repr(sorted(tuple(r) for r in ranges)).encode())
    result = load_messages(spark, unread, table, scratch=f"{state}/decision", batch_id=run)
    quarantine(result.rejected, f"{state}/rejects", run)
    result.release()
    # The latest commit wins, so a clock behind the earlier commits' must not matter.
    last = known.agg(F.max("commit_time")).first()[0]
    committed = planned.select(
        F.lit(group_id).alias("group_id"),
        F.lit(topic).alias("topic"),
        "partition",
        F.col("until").alias("committed_offset"),
        F.greatest(F.current_timestamp(), F.lit(last).cast("timestamp")).alias("commit_time"),
    )
    committed.coalesce(1).write.mode("append").parquet(f"{state}/commits")
    return known.unionByName(committed)


def incremental_table_load(spark: SparkSession, tables_dir: str, state: str | None = None) -> DataFrame:
    """Both tables after loading what their loader groups had not read from the two topics.

    ``state`` keeps positions and rejects from run to run; by default each run
    starts from the plant's own commits in a fresh folder.
    """
    plant = Plant(spark, tables_dir)
    state = state or new_workspace(spark, "incremental-load")
    tables = []
    for kind in KINDS:
        table = working_table(spark, tables_dir, kind, f"{kind.name}-incremental", location=f"{state}/{kind.table}")
        load_unread(spark, plant.messages(kind), plant.commits(), table, LOADER_GROUPS[kind.name], f"{state}/{kind.name}")
        tables.append(table)
    return combined_tables(spark, tables)
