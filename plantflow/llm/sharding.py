"""Balanced shards by a consistent-hash ring with virtual nodes and bounded loads.

Every shard stands at many points of a ring. A text's hash is its place on
the ring, and the next shard clockwise takes it, unless that shard is full;
then it goes on clockwise to the next one with room. The bounds add up to the
number of rows, so shards differ by one row at most, and another shard moves
few rows besides those that it takes. Equal texts stay together as far as
the bounds allow.

Rows are not walked one by one: they are counted per cell of the ring, the
walk runs over the counts, and each row finds its shard by its rank in its cell.
"""

from __future__ import annotations

import json
import zlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantflow.session import materialize

CELLS = 1024
# Points at which each shard stands.
POINTS = 64
# Each cell is counted in so many parts, so that a text with very many copies is ranked by many tasks.
PARTS = 64


def walk(counts: dict[int, int], shards: int) -> list[dict]:
    """Where the rows of each counted part go: ``part, low, high, shard, slot``.

    Rows ranked ``low`` to ``high - 1`` in a part fill the shard from ``slot``
    on. Parts are numbered clockwise, PARTS to a cell. At most CELLS * PARTS
    counts come in, whatever the number of rows.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    rows = sum(counts.values())
    room = [rows // shards + (shard < rows % shards) for shard in range(shards)]
    filled = [0] * shards
    standing: dict[int, list[int]] = {}
    for shard in range(shards):
        for point in range(POINTS):
            standing.setdefault(zlib.crc32(f"{shard}/{point}".encode()) % CELLS, []).append(shard)
    waiting: list[tuple[int, int, int]] = []
    moves = []
    # Rows still waiting after one round meet the shards that have room left in the second.
    for step in range(2 * CELLS):
        cell = step % CELLS
        if step < CELLS:
            parts = range(cell * PARTS, (cell + 1) * PARTS)
            waiting += [(part, 0, counts[part]) for part in parts if counts.get(part)]
        for shard in standing.get(cell, []):
            while waiting and filled[shard] < room[shard]:
                part, low, high = waiting.pop()
                taken = min(high - low, room[shard] - filled[shard])
                moves.append({"part": part, "low": low, "high": low + taken, "shard": shard, "slot": filled[shard]})
                filled[shard] += taken
                if low + taken < high:
                    waiting.append((part, low + taken, high))
    return moves


def assign_shards(docs: DataFrame, shards: int = 24) -> DataFrame:
    """Put every row into one of ``shards`` shards whose row counts differ by one at most.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A null
    text counts as empty. Returns ``doc_id``, ``size`` (the text's UTF-8 bytes
    and 8 for the id), ``text_crc32``, ``shard`` and ``slot``, the row's place
    in its shard, counted from 0 without gaps. Repeated rows get slots of
    their own. An empty table gives no rows.
    """
    text = F.coalesce("text", F.lit(""))
    place = F.xxhash64(text)
    rows = docs.select(
        "doc_id",
        (F.octet_length(text) + F.lit(8)).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        (F.pmod(place, F.lit(CELLS)) * PARTS + F.pmod(F.xxhash64("doc_id"), F.lit(PARTS))).cast("int").alias("part"),
    )
    rows = materialize(rows, "ring-places")
    counts = {row["part"]: row["count"] for row in rows.groupBy("part").count().collect()}
    moves = docs.sparkSession.range(1).select(
        F.inline(F.from_json(F.lit(json.dumps(walk(counts, shards))), "array<struct<part:int,low:long,high:long,shard:int,slot:long>>"))
    )
    rank = F.row_number().over(Window.partitionBy("part").orderBy("doc_id", "text_crc32", "size")) - 1
    ranked = rows.withColumn("rank", rank.cast("long"))
    return ranked.join(F.broadcast(moves), (ranked["part"] == moves["part"]) & F.col("rank").between(F.col("low"), F.col("high") - 1)).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("slot") + F.col("rank") - F.col("low")).alias("slot")
    )


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """``documents`` in 24 shards of equal row counts, for training jobs that read one shard each."""
    placed = assign_shards(spark.read.parquet(f"{tables}/documents.parquet"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
