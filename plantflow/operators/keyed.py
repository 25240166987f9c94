"""Keep a time-series table's primary key without a database index.

Parquet tables have no unique index, so ``(uuid, timestamp)`` is kept unique
by the jobs themselves:

* ``earliest_arrival`` / ``latest_arrival`` reduce a batch to one reading
  per key, choosing by arrival (broker time, then partition, then offset).
  The aggregate is partial before the shuffle, and the shuffle is on the
  whole key, so a unit that sends a third of all readings still spreads
  over every task by its reading times.
* ``exclude_stored`` admits only keys the table does not hold yet, reading
  only the table's day partitions the batch touches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY = ["uuid", "timestamp"]
ARRIVAL = ["broker_time", "partition", "offset"]
DAY_MS = 86_400_000

# A batch that touches more days than this is matched against the whole
# table instead of a list of day partitions.
MAX_PRUNED_DAYS = 2000


def day_of(timestamp: Column) -> Column:
    """UTC day number of a Unix-ms reading time; the tables' hidden partition."""
    return F.floor(timestamp / F.lit(DAY_MS)).cast("bigint")


def _pick(readings: DataFrame, payload: list[str], pick) -> DataFrame:
    chosen = pick(F.struct(*[F.col(c) for c in ARRIVAL + payload])).alias("_chosen")
    return readings.groupBy(*KEY).agg(chosen, F.count("*").alias("arrivals")).select(
        *KEY, *[F.col(f"_chosen.{c}").alias(c) for c in payload + ["partition", "offset", "broker_time"]], "arrivals"
    )


def earliest_arrival(readings: DataFrame, payload: list[str]) -> DataFrame:
    """One row per (uuid, timestamp): the first to arrive, with its position and the number of ``arrivals``.

    Arrival order is least broker time, then partition, then offset; these
    are unique per message, so the choice never depends on the measures.
    """
    return _pick(readings, payload, F.min)


def latest_arrival(readings: DataFrame, payload: list[str]) -> DataFrame:
    """One row per (uuid, timestamp): the last to arrive."""
    return _pick(readings, payload, F.max)


def batch_days(readings: DataFrame) -> list[int] | None:
    """The distinct days a batch touches, or None when there are too many to list."""
    rows = readings.select(day_of(F.col("timestamp")).alias("day")).distinct().limit(MAX_PRUNED_DAYS + 1).collect()
    if len(rows) > MAX_PRUNED_DAYS:
        return None
    return [r.day for r in rows]


def exclude_stored(readings: DataFrame, stored_keys: DataFrame) -> DataFrame:
    """Readings whose (uuid, timestamp) the table does not hold; keys compare exactly."""
    return readings.join(stored_keys.select(*KEY), KEY, "left_anti")


def repeats(readings: DataFrame, chosen: DataFrame) -> DataFrame:
    """Valid readings that lost the choice for their key."""
    picked = chosen.select(*KEY, F.col("partition").alias("_p"), F.col("offset").alias("_o"))
    joined = readings.join(picked, KEY)
    return joined.where(
        ~(F.col("partition").eqNullSafe(F.col("_p")) & F.col("offset").eqNullSafe(F.col("_o")))
    ).drop("_p", "_o")
