"""Reporting sessions per unit, without putting a whole unit in one task.

A session is a run of a unit's readings with no silence longer than
``gap``. The obvious plan, a window over each unit ordered by time, sends
all of a unit's readings to one task, and one unit may hold a third of the
data. Instead:

1. Readings are shuffled once by (unit, time bucket) and sorted; a window
   cuts each bucket into *segments* at silences longer than ``gap``. The
   segments are aggregated in place (start, end, readings), with no further
   shuffle, and written out.
2. A bucket summary (one row per unit and bucket) tells whether each
   bucket's first segment continues the previous bucket's last one, and
   carries forward the latest true session start.
3. Segments take their session start from that summary and are summed per
   (unit, session start), partially before the shuffle.

Only step 1 touches every reading; a task holds at most one unit's bucket.
Steps 2 and 3 work on segments and buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantflow.session import materialize

DEFAULT_GAP_MS = 300_000
DEFAULT_BUCKET_MS = 3_600_000


def segments(rows: DataFrame, unit: list[str], time: str, gap: int, bucket: int) -> DataFrame:
    """Runs of readings inside each (unit, bucket) with no silence longer than ``gap``."""
    data = rows.select(*unit, F.col(time).alias("_t")).where(F.col("_t").isNotNull())
    data = data.withColumn("_bucket", F.floor(F.col("_t") / F.lit(bucket)).cast("bigint"))
    in_bucket = Window.partitionBy(*unit, "_bucket").orderBy("_t")
    prev = F.lag("_t").over(in_bucket)
    data = data.withColumn("_cut", prev.isNull() | (F.col("_t") - prev > gap))
    # A range frame takes in every reading with the same time, so readings
    # that tie with a segment's first one join that segment whatever order
    # the sort gave them.
    running = in_bucket.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    data = data.withColumn("_seg_start", F.max(F.when(F.col("_cut"), F.col("_t"))).over(running))
    return data.groupBy(*unit, "_bucket", "_seg_start").agg(
        F.max("_t").alias("_seg_end"), F.count(F.lit(1)).alias("_n")
    )


def sessions(
    rows: DataFrame,
    unit: list[str],
    time: str = "timestamp",
    gap: int = DEFAULT_GAP_MS,
    bucket: int = DEFAULT_BUCKET_MS,
) -> DataFrame:
    """Sessions of ``rows`` per ``unit`` columns: session_start, session_end, readings.

    A new session starts at a unit's first reading and wherever a reading's
    time exceeds the previous one's by more than ``gap``.
    """
    segs = materialize(segments(rows, unit, time, gap, bucket), "session-segments")
    b = [*unit, "_bucket"]
    across = Window.partitionBy(*unit).orderBy("_bucket")
    summary = segs.groupBy(*b).agg(
        F.min("_seg_start").alias("_first_start"),
        F.max("_seg_end").alias("_last_end"),
        F.max("_seg_start").alias("_last_start"),
        F.count(F.lit(1)).alias("_segments"),
    )
    prev_end = F.lag("_last_end").over(across)
    summary = summary.withColumn("_first_is_start", prev_end.isNull() | (F.col("_first_start") - prev_end > gap))
    # Every segment after a bucket's first begins a session; the first one
    # does when the silence before it is long enough.
    latest_true_start = F.when(F.col("_segments") > 1, F.col("_last_start")).when(
        F.col("_first_is_start"), F.col("_first_start")
    )
    summary = summary.withColumn("_latest_true_start", latest_true_start)
    summary = summary.withColumn(
        "_carried", F.max("_latest_true_start").over(across.rowsBetween(Window.unboundedPreceding, -1))
    ).select(*[F.col(c).alias(f"_s{c}") for c in b], "_first_start", "_first_is_start", "_carried")
    # Null-safe, so that readings without a unit id still form their own sessions.
    on = [F.col(c).eqNullSafe(F.col(f"_s{c}")) for c in b]
    cond = on[0]
    for c in on[1:]:
        cond = cond & c
    joined = segs.join(summary, cond)
    continues = (F.col("_seg_start") == F.col("_first_start")) & ~F.col("_first_is_start")
    start = F.when(continues, F.col("_carried")).otherwise(F.col("_seg_start"))
    return joined.groupBy(*unit, start.alias("session_start")).agg(
        F.max("_seg_end").alias("session_end"), F.sum("_n").cast("bigint").alias("readings")
    )
