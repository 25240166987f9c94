"""Compare each row with an earlier one of its unit, without putting a whole unit in one task.

A window over a unit ordered by time would send all of its rows to one task,
and one unit may hold a third of them. Here the rows are dealt by unit and
time, and what a stretch of time must know about the one before it is carried
over the border.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantflow.operators.keyed import day_of

BUCKET_MS = 3_600_000


def with_previous(rows: DataFrame, unit: list[str], carry: list[str], reach: int, bucket: int = BUCKET_MS) -> DataFrame:
    """Add ``previous``: ``timestamp`` and ``carry`` of the unit's row before, if at most ``reach`` ms earlier.

    Rows near the end of a time bucket are sent to the next one too, so that
    its first rows find them; ``bucket`` must not be shorter than ``reach``.
    Of several rows with one time, each but one has another as its previous.
    """
    own = F.expr(f"timestamp div {bucket}")
    ahead = F.expr(f"try_add(timestamp, {reach}L) div {bucket}")
    dealt = rows.withColumn("_own", own).withColumn("_bucket", F.explode(F.array_distinct(F.array_compact(F.array(own, ahead)))))
    # At one time, rows from the bucket before come first.
    in_bucket = Window.partitionBy(*unit, "_bucket").orderBy("timestamp")
    before = F.lag(F.struct("timestamp", *carry)).over(in_bucket)
    found = dealt.withColumn("previous", before).where(F.col("_bucket") == F.col("_own"))
    near = F.col("timestamp") - F.col("previous.timestamp") <= reach
    return found.withColumn("previous", F.when(near, F.col("previous"))).drop("_own", "_bucket")


def last_before(rows: DataFrame, stored: DataFrame, unit: str, carry: list[str]) -> DataFrame:
    """Add ``last``: ``timestamp`` and ``carry`` of the unit's latest ``stored`` row before each row's time, however old.

    Both sides are dealt by unit and day. Within a day the latest stored row is
    carried forward; a row without one in its day takes the last of the nearest
    earlier day that has any, found among one summary row per unit and day.
    """
    columns = rows.columns
    value = F.struct("timestamp", *carry)
    both = rows.withColumn("_stored", F.lit(False)).unionByName(
        stored.select(unit, "timestamp", value.alias("_value"), F.lit(True).alias("_stored")), allowMissingColumns=True
    )
    both = both.withColumn("_day", day_of(F.col("timestamp")))
    # Of one time, arriving rows sort first, so that they don't see a stored row of their own time.
    in_day = Window.partitionBy(unit, "_day").orderBy("timestamp", "_stored").rowsBetween(Window.unboundedPreceding, 0)
    found = both.withColumn("_in_day", F.last("_value", ignorenulls=True).over(in_day)).where(~F.col("_stored"))

    days = both.groupBy(unit, "_day").agg(F.max(F.struct("_value.timestamp", "_value")).alias("_last"))
    latest = F.when(F.col("_last.timestamp").isNotNull(), F.col("_last._value"))
    earlier = Window.partitionBy(unit).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select(F.col(unit).alias("_unit"), F.col("_day").alias("_of"), F.last(latest, ignorenulls=True).over(earlier).alias("_carried"))
    same = F.col(unit).eqNullSafe(F.col("_unit")) & (F.col("_day") == F.col("_of"))
    return found.join(carried, same).select(*columns, F.coalesce("_in_day", "_carried").alias("last"))
