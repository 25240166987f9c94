"""How the plant's equipment performs, from its readings: losses, fouling, production and drifting sensors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantflow.kinds import DISTILLATION, HEAT_EXCHANGER, KINDS
from plantflow.operators import readings
from plantflow.operators.keyed import DAY_MS, day_of
from plantflow.operators.neighbours import last_before, with_previous
from plantflow.plans.plant import Plant

# A longer time between two readings of a unit is a silence.
SILENCE_MS = 300_000


def lost_readings(valid: DataFrame, silence: int = SILENCE_MS) -> DataFrame:
    """Readings missing from each unit's usual rhythm: topic, uuid, readings, interval_ms, lost.

    ``valid`` has topic, uuid and timestamp. The rhythm is the median time
    between neighbours, silences left out; it is found from a count of each
    distinct gap, of which a unit has ``silence`` at most.
    """
    unit = ["topic", "uuid"]
    gap = (F.col("timestamp") - F.col("previous.timestamp")).alias("gap")
    gaps = with_previous(valid.select(*unit, "timestamp"), unit, [], silence).select(*unit, gap)
    counted = gaps.where(F.col("gap").isNull() | (F.col("gap") > 0)).groupBy(*unit, "gap").agg(F.count("*").alias("n"))
    by_gap = Window.partitionBy(*unit).orderBy(F.col("gap").asc_nulls_last())
    whole = Window.partitionBy(*unit)
    within = F.when(F.col("gap").isNotNull(), F.col("n"))
    half = counted.select("*", F.sum("n").over(whole).alias("readings"), (2 * F.sum(within).over(by_gap) >= F.sum(within).over(whole)).alias("reached"))
    usual = half.withColumn("interval_ms", F.min(F.when(F.col("reached"), F.col("gap"))).over(whole)).where("gap is not null")
    missing = F.expr("n * greatest((2 * gap + interval_ms) div (2 * interval_ms) - 1, 0)")
    return usual.groupBy(*unit, "readings", "interval_ms").agg(F.sum(missing).alias("lost"))


def lost_readings_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per unit on both reading topics, how many readings never arrived in usable form."""
    plant = Plant(spark, tables_dir)
    hx, distillation = (readings.valid_readings(plant.messages(k), k).select("topic", "uuid", "timestamp") for k in KINDS)
    return lost_readings(hx.unionByName(distillation))


def hx_fouling_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each heat exchanger's daily effectiveness, and its share of the unit's best day.

    Effectiveness is the part of the possible cooling that the hot fluid gets:
    it falls as deposits build up. Readings with implausible temperatures are
    left out. Only daily means are compared with each other.
    """
    plausible = "0 <= tc_in AND tc_in <= th_out AND th_out <= th_in AND th_in < 100 AND tc_in < th_in"
    effectiveness = (F.col("th_in") - F.col("th_out")) / (F.col("th_in") - F.col("tc_in"))
    rows = Plant(spark, tables_dir).stored(HEAT_EXCHANGER).where(plausible)
    daily = rows.groupBy("uuid", day_of(F.col("timestamp")).alias("day")).agg(
        F.count("*").alias("readings"), F.avg(effectiveness).alias("effectiveness")
    )
    best = F.max("effectiveness").over(Window.partitionBy("uuid"))
    return daily.withColumn("share_of_best", F.col("effectiveness") / F.nullif(best, F.lit(0.0)))


def distillation_production_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top and bottom product of each distillation column per day (m³), and the time it is known to have run.

    Between two readings a column runs at the first one's flow rates; a silence
    adds nothing. Time across midnight UTC is divided between the days.
    """
    flows = ["top_flow_rate", "bottom_flow_rate"]
    rows = Plant(spark, tables_dir).stored(DISTILLATION)
    for flow in flows:  # NaN counts as greater than any number
        rows = rows.where((F.col(flow) >= 0) & (F.col(flow) < float("inf")))
    ran = with_previous(rows.select("uuid", "timestamp", *flows), ["uuid"], flows, SILENCE_MS).where("previous is not null")
    start, end = F.col("previous.timestamp"), F.col("timestamp")
    midnight = end - F.pmod(end, F.lit(DAY_MS))
    parts = F.array(
        F.struct(day_of(start).alias("day"), (F.least(end, F.greatest(midnight, start)) - start).alias("ms")),
        F.struct(day_of(end).alias("day"), (end - F.greatest(midnight, start)).alias("ms")),
    )
    # Within one day the first part is empty.
    pieces = ran.select("uuid", "previous", F.explode(parts).alias("part")).where("part.ms > 0")
    volume = {flow: F.sum(F.col(f"previous.{flow}") * F.col("part.ms") / 3_600_000) for flow in flows}
    return pieces.groupBy("uuid", F.col("part.day").alias("day")).agg(
        F.sum("part.ms").alias("running_ms"),
        volume["top_flow_rate"].alias("top_volume"),
        volume["bottom_flow_rate"].alias("bottom_volume"),
    )


def arriving_jumps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each arriving reading against its unit's last stored reading before it: the jump in each measure."""
    plant = Plant(spark, tables_dir)
    all_measures = [m for k in KINDS for m in k.measure_names]
    parts = []
    for kind in KINDS:
        valid = readings.valid_readings(plant.messages(kind), kind)
        arriving = valid.select("topic", "partition", "offset", "uuid", "timestamp", *readings.widen(kind))
        compared = last_before(arriving, plant.stored(kind), "uuid", kind.measure_names)
        jumps = [
            (F.col(m) - F.col(f"last.{m}") if m in kind.measure_names else F.lit(None).cast("double")).alias(f"jump_{m}")
            for m in all_measures
        ]
        position = ["topic", "partition", "offset", "uuid", "timestamp"]
        parts.append(compared.select(*position, F.col("last.timestamp").alias("stored_timestamp"), *jumps))
    return parts[0].unionByName(parts[1])


# Points of each day's distribution that are compared, and the precision at which they are found.
# The drift is off by less than 1 / POINTS + 2 / PRECISION.
POINTS = 100
PRECISION = 2_000


def _greatest_difference(now: pa.Array, before: pa.Array) -> pa.Array:
    """The greatest difference between two distributions, each given by its quantiles."""
    a, b = (np.sort(x.flatten().to_numpy(zero_copy_only=False).reshape(-1, POINTS), axis=1) for x in (now, before))
    drift = np.zeros(len(a))
    for i in range(len(a)):
        at = np.concatenate([a[i], b[i]])
        drift[i] = np.abs(np.searchsorted(a[i], at, "right") - np.searchsorted(b[i], at, "right")).max() / POINTS
    return pa.array(drift)


def measure_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each stored measure's distribution moved from a unit's previous day to the next.

    The drift is the greatest difference between the two days' shares of values
    up to any number. Days are summarised by mergeable quantile sketches, so
    only sketches are shuffled; the result is within 0.02 of the exact one.
    """
    plant = Plant(spark, tables_dir)
    shares = F.array(*[F.lit((i + 1) / POINTS) for i in range(POINTS)])
    parts = []
    for kind in KINDS:
        summaries = []
        for m in kind.measure_names:
            value = F.when(~F.isnan(m), F.col(m))
            quantiles = F.percentile_approx(value, shares, PRECISION)
            summaries.append(F.struct(F.lit(m).alias("measure"), F.count(value).alias("readings"), quantiles.alias("quantiles")).alias(m))
        daily = plant.stored(kind).groupBy("uuid", day_of(F.col("timestamp")).alias("day")).agg(*summaries)
        parts.append(daily.select(F.lit(kind.name).alias("kind"), "uuid", "day", F.inline(F.array(*kind.measure_names))))
    days = parts[0].unionByName(parts[1]).where("readings > 0")
    earlier = Window.partitionBy("kind", "uuid", "measure").orderBy("day")
    pairs = days.withColumn("previous", F.lag(F.struct("day", "quantiles")).over(earlier)).where("previous is not null")
    drift = F.arrow_udf(_greatest_difference, "double")
    return pairs.select(
        "kind", "uuid", "measure", "day", F.col("previous.day").alias("previous_day"), "readings",
        drift("quantiles", "previous.quantiles").alias("drift"),
    )
