"""Connected components of a table of links, without collecting any of them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantflow.session import materialize


def _stars(links: DataFrame, larger: bool) -> DataFrame:
    """Hang a node's neighbours on the least of them.

    ``links`` has ``a > b``. With ``larger`` a node's larger neighbours move,
    else its smaller ones and the node itself. The least neighbour is an
    aggregate joined back, so a node with very many links is never one group.
    """
    if larger:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        moved = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        least = links.groupBy("a").agg(F.min("b").alias("least"))
        moved = links.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        moved = moved.unionByName(least.select("a", F.col("least").alias("b")))
    return moved.where("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the least node reachable, for nodes of ``links`` (a, b) that aren't least.

    Alternates the two star steps until every node hangs on its component's
    least node. Each pass is written to the shared checkpoint folder, so a
    lost executor costs one pass. Repeated links, links in either direction
    and links of a node with itself are allowed; no links give no rows.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    current, before = materialize(links, "links"), None
    while True:
        # In a finished forest of stars no node is both a leaf and a centre, and no leaf has two centres.
        state = current.agg(F.count("*"), F.count_distinct("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
        current = materialize(_stars(_stars(current, True), False), "links")
