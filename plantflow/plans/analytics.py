"""Analytics over stored readings and topics: rollups, sessions, sketches, models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantflow.kinds import DISTILLATION, HEAT_EXCHANGER, KINDS, Kind
from plantflow.operators import readings
from plantflow.operators.sessions import DEFAULT_GAP_MS, sessions
from plantflow.plans.plant import Plant

MINUTE_MS = 60_000
HOUR_MS = 3_600_000


def floor_to(ts, width_ms: int):
    """A Unix-ms time floored to a multiple of ``width_ms`` (toward negative infinity), exactly.

    A time so far in the past that no 64-bit multiple lies before it gets the least number.
    """
    return F.coalesce(F.try_subtract(ts, F.pmod(ts, F.lit(width_ms).cast("bigint"))), F.when(ts < 0, F.lit(-(2**63))))


def minute_rollup(rows: DataFrame, kind: Kind) -> DataFrame:
    """Per unit and minute: reading count, count with any NaN, and the mean of each measure.

    Means are over the minute's rows that have no NaN in any measure.
    """
    has_nan = F.lit(False)
    for m in kind.measure_names:
        has_nan = has_nan | F.isnan(m)
    clean = ~has_nan
    return rows.groupBy("uuid", floor_to(F.col("timestamp"), MINUTE_MS).alias("minute_start")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(has_nan).alias("nan_readings"),
        *[F.avg(F.when(clean, F.col(m))).alias(f"avg_{m}") for m in kind.measure_names],
    )


def hx_minute_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Heat-exchanger readings per unit and minute: counts and means."""
    return minute_rollup(Plant(spark, tables_dir).stored(HEAT_EXCHANGER), HEAT_EXCHANGER)


def distillation_minute_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distillation readings per unit and minute: counts and means."""
    return minute_rollup(Plant(spark, tables_dir).stored(DISTILLATION), DISTILLATION)


def unit_sessions(spark: SparkSession, tables_dir: str, gap: int = DEFAULT_GAP_MS) -> DataFrame:
    """Each unit's stored readings split into sessions at silences longer than ``gap`` ms."""
    plant = Plant(spark, tables_dir)
    rows = None
    for k in KINDS:
        part = plant.stored(k).select(F.lit(k.name).alias("kind"), "uuid", "timestamp")
        rows = part if rows is None else rows.unionByName(part)
    return sessions(rows, ["kind", "uuid"], gap=gap).select(
        "kind", "uuid", "session_start", "session_end", "readings"
    )


def stored_readings_scan(
    spark: SparkSession,
    tables_dir: str,
    unit: str | None = None,
    start_ms: int | None = None,
    end_ms: int | None = None,
) -> DataFrame:
    """One unit's stored heat-exchanger readings with ``start_ms <= timestamp < end_ms``.

    The unit id matches byte for byte. Both filters reach the Parquet scan.
    Without a ``unit``, the unit with the most stored readings is read.
    """
    stored = Plant(spark, tables_dir).stored(HEAT_EXCHANGER)
    if unit is None:
        top = (
            stored.groupBy("uuid")
            .agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.col("n").desc(), F.col("uuid"))
            .limit(1)
            .collect()
        )
        if not top:
            return stored.where(F.lit(False))
        unit = top[0].uuid
    cond = F.col("uuid") == F.lit(unit)
    if start_ms is not None:
        cond = cond & (F.col("timestamp") >= F.lit(start_ms))
    if end_ms is not None:
        cond = cond & (F.col("timestamp") < F.lit(end_ms))
    return stored.where(cond)


def _valid_by_topic(plant: Plant) -> DataFrame:
    parts = [readings.valid_readings(plant.messages(k), k).select("topic", "uuid", "timestamp") for k in KINDS]
    return parts[0].unionByName(parts[1])


def distinct_key(uuid: str = "uuid", timestamp: str = "timestamp"):
    """One text value per (uuid, timestamp), unambiguous for any id: its byte length leads."""
    return F.concat_ws(":", F.octet_length(uuid).cast("string"), F.col(uuid), F.col(timestamp).cast("string"))


def approx_units_per_hour(spark: SparkSession, tables_dir: str, lg_k: int = 14) -> DataFrame:
    """Estimated distinct units reporting per topic and hour of reading time.

    Uses mergeable HLL sketches (``hll_sketch_agg``): each task sketches its
    rows, and only sketches cross the shuffle. ``lg_k=14`` gives a relative
    standard error near 0.8%, and small groups are counted exactly.
    """
    valid = _valid_by_topic(Plant(spark, tables_dir))
    return valid.groupBy("topic", floor_to(F.col("timestamp"), HOUR_MS).alias("hour_start")).agg(
        # The sketch skips empty strings, so every id is sketched behind a prefix.
        F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("u:"), F.col("uuid")), lg_k)).alias("units")
    )


def approx_distinct_keys(spark: SparkSession, tables_dir: str, lg_k: int = 16) -> DataFrame:
    """Estimated distinct (uuid, timestamp) keys per topic, and the exact count of valid readings.

    ``lg_k=16`` gives a relative standard error near 0.4%.
    """
    valid = _valid_by_topic(Plant(spark, tables_dir))
    return valid.groupBy("topic").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(distinct_key(), lg_k)).alias("keys"),
        F.count(F.lit(1)).alias("messages"),
    )


def approx_measure_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 2000) -> DataFrame:
    """Per heat-exchanger unit and measure: non-NaN count and estimated median and 95th percentile.

    ``percentile_approx`` keeps a mergeable sketch per group, so the hot
    unit's values are summarised in every task before the shuffle.
    """
    kind = HEAT_EXCHANGER
    stored = Plant(spark, tables_dir).stored(kind)
    long = stored.select("uuid", *kind.measure_names).unpivot(["uuid"], kind.measure_names, "measure", "value")
    long = long.where(~F.isnan("value"))
    q = F.percentile_approx("value", [0.5, 0.95], accuracy)
    return (
        long.groupBy("uuid", "measure")
        .agg(F.count(F.lit(1)).alias("readings"), q.alias("_q"))
        .select("uuid", "measure", "readings", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"))
    )


# --- reference SQL (DuckDB, tables registered as views under their names) ------
# NaN is tested through its text form, which DuckDB builds reliably.

def _minute_rollup_sql(table: str, measures: list[str]) -> str:
    has_nan = " OR ".join(f"CAST({m} AS VARCHAR) IN ('nan', '-nan')" for m in measures)
    avgs = ", ".join(f"avg({m}) FILTER (WHERE NOT has_nan) AS avg_{m}" for m in measures)
    return f"""
SELECT uuid, minute_start, count(*) AS readings, count(*) FILTER (WHERE has_nan) AS nan_readings, {avgs}
FROM (SELECT *, "timestamp" - ((("timestamp" % 60000) + 60000) % 60000) AS minute_start,
             ({has_nan}) AS has_nan
      FROM {table}) AS t
GROUP BY uuid, minute_start
"""


HX_MINUTE_ROLLUP_SQL = _minute_rollup_sql(HEAT_EXCHANGER.table, HEAT_EXCHANGER.measure_names)
DISTILLATION_MINUTE_ROLLUP_SQL = _minute_rollup_sql(DISTILLATION.table, DISTILLATION.measure_names)

UNIT_SESSIONS_SQL = """
WITH r AS (SELECT 'hx' AS kind, uuid, "timestamp" FROM heat_exchanger_data
           UNION ALL SELECT 'distillation', uuid, "timestamp" FROM distillation_column_data),
p AS (SELECT *, lag("timestamp") OVER (PARTITION BY kind, uuid ORDER BY "timestamp") AS prev FROM r),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR "timestamp" - prev > 300000 THEN 1 ELSE 0 END)
                OVER (PARTITION BY kind, uuid ORDER BY "timestamp" ROWS UNBOUNDED PRECEDING) AS sid
      FROM p)
SELECT kind, uuid, min("timestamp") AS session_start, max("timestamp") AS session_end, count(*) AS readings
FROM s GROUP BY kind, uuid, sid
"""

BUSIEST_UNIT_SCAN_SQL = """
SELECT * FROM heat_exchanger_data
WHERE uuid = (SELECT uuid FROM heat_exchanger_data GROUP BY uuid ORDER BY count(*) DESC, uuid LIMIT 1)
"""
