"""Joins against small lookup tables.

A per-unit statistics table or a per-partition position table is usually tiny
next to the readings it is joined with, and broadcasting it avoids shuffling
the readings -- which matters when one unit or one partition holds a third of
them. But such tables grow with the fleet, so their size has to decide.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from plantflow.session import materialize


def lookup(small: DataFrame) -> DataFrame:
    """``small`` as a written table, whose size in bytes Spark knows when it plans a join.

    Below the session's broadcast threshold it is broadcast; above it the join
    stays a shuffle join, and adaptive execution splits skewed partitions.
    """
    return materialize(small, "lookup")
