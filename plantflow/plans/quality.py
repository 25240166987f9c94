"""Data-quality jobs over the stored tables and the topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantflow.functions.payloads import is_canonical_uuid
from plantflow.kinds import DISTILLATION, HEAT_EXCHANGER, KINDS, Kind
from plantflow.operators import readings
from plantflow.operators.joins import lookup
from plantflow.plans.plant import Plant

# A measure is flagged when it lies more than this many standard deviations
# from its unit's mean.
Z_LIMIT = 4.0


def _unpivot(rows: DataFrame, kind: Kind, ids: list[str]) -> DataFrame:
    """One row per stored row and measure: ids, ``measure`` (name), ``value``."""
    return rows.select(*ids, *[F.col(m).cast("double").alias(m) for m in kind.measure_names]).unpivot(
        ids, kind.measure_names, "measure", "value"
    )


def table_key_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys that break a stored table's rules: a repeated (uuid, timestamp), or a null column."""
    plant = Plant(spark, tables_dir)
    parts = []
    for k in KINDS:
        t = plant.stored(k)
        any_null = F.lit(False)
        for c in k.stored_columns:
            any_null = any_null | F.col(c).isNull()
        per_key = t.groupBy("uuid", "timestamp").agg(
            F.count(F.lit(1)).alias("all_rows"), F.count_if(any_null).alias("null_rows")
        )
        repeated = per_key.where(F.col("all_rows") > 1).select(
            "uuid", "timestamp", F.lit("repeated_key").alias("problem"), F.col("all_rows").alias("rows")
        )
        nulls = per_key.where(F.col("null_rows") > 0).select(
            "uuid", "timestamp", F.lit("null_column").alias("problem"), F.col("null_rows").alias("rows")
        )
        parts.append(repeated.unionByName(nulls).select(F.lit(k.table).alias("table_name"), "*"))
    return parts[0].unionByName(parts[1])


def nonconforming_unit_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unit ids that are not canonical lower-case v4 UUIDs, per source table, with counts."""
    plant = Plant(spark, tables_dir)
    sources = []
    for k in KINDS:
        sources.append(readings.valid_readings(plant.messages(k), k).select(F.lit(k.messages_table).alias("source"), "uuid"))
        sources.append(plant.stored(k).select(F.lit(k.table).alias("source"), "uuid"))
    out = sources[0]
    for s in sources[1:]:
        out = out.unionByName(s)
    return (
        out.where(~is_canonical_uuid(F.col("uuid")))
        .groupBy("source", "uuid")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def out_of_range_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored measures outside the generator's half-open ranges, or not finite."""
    plant = Plant(spark, tables_dir)
    parts = []
    for k in KINDS:
        long = _unpivot(plant.stored(k), k, ["uuid", "timestamp"])
        low = F.lit(None).cast("double")
        high = F.lit(None).cast("double")
        for m in k.measures:
            low = F.when(F.col("measure") == m.name, F.lit(m.low)).otherwise(low)
            high = F.when(F.col("measure") == m.name, F.lit(m.high)).otherwise(high)
        v = F.col("value")
        bad = F.isnan(v) | v.isin(float("inf"), float("-inf")) | (v < low) | (v >= high)
        parts.append(
            long.where(bad).select(F.lit(k.table).alias("table_name"), "uuid", "timestamp", "measure", "value")
        )
    return parts[0].unionByName(parts[1])


def zscore_outliers(spark: SparkSession, tables_dir: str, kind: Kind, limit: float = Z_LIMIT) -> DataFrame:
    """Stored measures of a kind more than ``limit`` standard deviations from their unit's mean.

    Per-unit statistics are an aggregation (partial before the shuffle), and
    the statistics table -- one row per unit and measure -- is joined back
    after a size check, so the hot unit's rows are never shuffled to one task.
    """
    long = _unpivot(Plant(spark, tables_dir).stored(kind), kind, ["uuid", "timestamp"])
    finite = long.where(~F.isnan("value") & ~F.col("value").isin(float("inf"), float("-inf")))
    stats = (
        finite.groupBy("uuid", "measure")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.avg("value").alias("mean"),
            F.stddev_pop("value").alias("sd"),
        )
        .where((F.col("n") >= 2) & (F.col("sd") > 0))
        .select("uuid", "measure", "mean", "sd")
    )
    z = (F.col("value") - F.col("mean")) / F.col("sd")
    return (
        finite.join(lookup(stats), ["uuid", "measure"])
        .select("uuid", "timestamp", "measure", "value", z.alias("z"))
        .where(F.abs(F.col("z")) > limit)
    )


def measure_zscores(spark: SparkSession, tables_dir: str, limit: float = Z_LIMIT) -> DataFrame:
    """Stored heat-exchanger measures far from their unit's own mean, in standard deviations."""
    return zscore_outliers(spark, tables_dir, HEAT_EXCHANGER, limit)


def distillation_measure_zscores(spark: SparkSession, tables_dir: str, limit: float = Z_LIMIT) -> DataFrame:
    """Stored distillation measures far from their unit's own mean, in standard deviations."""
    return zscore_outliers(spark, tables_dir, DISTILLATION, limit)


def stored_conflicts(spark: SparkSession, tables_dir: str, kind: Kind) -> DataFrame:
    """Stored readings that arriving valid readings contradict: same key, other measures.

    Measures compare as doubles, where NaN equals NaN and -0.0 equals 0.0.
    """
    plant = Plant(spark, tables_dir)
    arriving = readings.valid_readings(plant.messages(kind), kind).select(
        "uuid", "timestamp", *[F.col(m).cast("double").alias(f"_new_{m}") for m in kind.measure_names]
    )
    stored = plant.stored(kind)
    differs = F.lit(False)
    for m in kind.measure_names:
        differs = differs | ~F.col(m).eqNullSafe(F.col(f"_new_{m}"))
    return (
        arriving.join(stored, ["uuid", "timestamp"])
        .groupBy("uuid", "timestamp")
        .agg(F.count(F.lit(1)).alias("messages"), F.count_if(differs).alias("differing"))
        .where(F.col("differing") > 0)
    )


def hx_stored_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored heat-exchanger readings that arriving messages contradict."""
    return stored_conflicts(spark, tables_dir, HEAT_EXCHANGER)


def distillation_stored_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored distillation readings that arriving messages contradict."""
    return stored_conflicts(spark, tables_dir, DISTILLATION)


# --- reference SQL (DuckDB, tables registered as views under their names) ------
# NaN is tested through its text form, which DuckDB builds reliably.

TABLE_KEY_AUDIT_SQL = """
WITH t AS (
  SELECT 'heat_exchanger_data' AS table_name, uuid, "timestamp",
         (uuid IS NULL OR "timestamp" IS NULL OR tc_in IS NULL OR tc_out IS NULL OR th_in IS NULL
          OR th_out IS NULL OR flow_rate IS NULL OR pressure_drop IS NULL) AS has_null
  FROM heat_exchanger_data
  UNION ALL
  SELECT 'distillation_column_data', uuid, "timestamp",
         (uuid IS NULL OR "timestamp" IS NULL OR temperature IS NULL OR pressure IS NULL
          OR reflux_ratio IS NULL OR bottom_flow_rate IS NULL OR top_flow_rate IS NULL)
  FROM distillation_column_data),
g AS (SELECT table_name, uuid, "timestamp", count(*) AS n, count(*) FILTER (WHERE has_null) AS nn
      FROM t GROUP BY table_name, uuid, "timestamp")
SELECT table_name, uuid, "timestamp", 'repeated_key' AS problem, n AS "rows" FROM g WHERE n > 1
UNION ALL
SELECT table_name, uuid, "timestamp", 'null_column' AS problem, nn AS "rows" FROM g WHERE nn > 0
"""

OUT_OF_RANGE_READINGS_SQL = """
WITH u AS (
  SELECT 'heat_exchanger_data' AS table_name, uuid, "timestamp", measure, value
  FROM (UNPIVOT heat_exchanger_data ON tc_in, tc_out, th_in, th_out, flow_rate, pressure_drop
        INTO NAME measure VALUE value) AS a
  UNION ALL
  SELECT 'distillation_column_data', uuid, "timestamp", measure, value
  FROM (UNPIVOT distillation_column_data ON temperature, pressure, reflux_ratio, bottom_flow_rate, top_flow_rate
        INTO NAME measure VALUE value) AS b),
r AS (SELECT *, CASE measure WHEN 'flow_rate' THEN 10 WHEN 'pressure_drop' THEN 5 WHEN 'temperature' THEN 200
                             WHEN 'pressure' THEN 10 WHEN 'reflux_ratio' THEN 1 ELSE 100 END AS high
      FROM u)
SELECT table_name, uuid, "timestamp", measure, value FROM r
WHERE CAST(value AS VARCHAR) IN ('nan', '-nan') OR isinf(value) OR value < 0 OR value >= high
"""

def _zscores_sql(kind: Kind) -> str:
    return f"""
WITH u AS (
  SELECT uuid, "timestamp", measure, value
  FROM (UNPIVOT {kind.table} ON {", ".join(kind.measure_names)}
        INTO NAME measure VALUE value) AS a
  WHERE NOT CAST(value AS VARCHAR) IN ('nan', '-nan') AND NOT isinf(value)),
s AS (SELECT uuid, measure, count(*) AS n, avg(value) AS mean, stddev_pop(value) AS sd
      FROM u GROUP BY uuid, measure)
SELECT u.uuid, u."timestamp", u.measure, u.value, (u.value - s.mean) / s.sd AS z
FROM u JOIN s ON s.uuid = u.uuid AND s.measure = u.measure
WHERE s.n >= 2 AND s.sd > 0 AND abs((u.value - s.mean) / s.sd) > {Z_LIMIT}
"""


MEASURE_ZSCORES_SQL = _zscores_sql(HEAT_EXCHANGER)
DISTILLATION_MEASURE_ZSCORES_SQL = _zscores_sql(DISTILLATION)


def _nonconforming_unit_ids_sql() -> str:
    from plantflow.functions.payloads import CANONICAL_UUID_PATTERN
    from plantflow.plans.ingest import valid_readings_sql

    parts = []
    for k in KINDS:
        parts.append(f"SELECT '{k.messages_table}' AS source, uuid FROM ({valid_readings_sql(k)}) AS v")
        parts.append(f"SELECT '{k.table}', uuid FROM {k.table}")
    union = "\nUNION ALL\n".join(parts)
    return f"""
SELECT source, uuid, count(*) AS "rows" FROM ({union}) AS a
WHERE NOT coalesce(regexp_full_match(uuid, '{CANONICAL_UUID_PATTERN.strip("^$")}'), false)
GROUP BY source, uuid
"""


def _stored_conflicts_sql(kind: Kind) -> str:
    from plantflow.plans.ingest import valid_readings_sql

    same = " AND ".join(f"v.{m} IS NOT DISTINCT FROM s.{m}" for m in kind.measure_names)
    return f"""
SELECT v.uuid, v.ts AS "timestamp", count(*) AS messages, count(*) FILTER (WHERE NOT ({same})) AS differing
FROM ({valid_readings_sql(kind)}) AS v
JOIN {kind.table} AS s ON s.uuid = v.uuid AND s."timestamp" = v.ts
GROUP BY v.uuid, v.ts
HAVING count(*) FILTER (WHERE NOT ({same})) > 0
"""


NONCONFORMING_UNIT_IDS_SQL = _nonconforming_unit_ids_sql()
HX_STORED_CONFLICTS_SQL = _stored_conflicts_sql(HEAT_EXCHANGER)
DISTILLATION_STORED_CONFLICTS_SQL = _stored_conflicts_sql(DISTILLATION)
