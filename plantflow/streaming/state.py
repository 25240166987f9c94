"""Stateful streams: each unit's latest reading, and per-minute rollups.

Both are streaming aggregations. Spark aggregates partially before the
state shuffle, and state is keyed by unit (latest reading) or by unit and
minute with a watermark (rollups), so it stays bounded by the fleet size
or the watermark horizon.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantflow.kinds import HEAT_EXCHANGER, Kind
from plantflow.operators import keyed, readings
from plantflow.plans.plant import Plant
from plantflow.session import new_workspace
from plantflow.streaming.runner import run_together, start_file_sink


# The start of year 1, before which timestamps have no calendar date.
EARLIEST_MS = -62_135_596_800_000


def latest_per_unit(valid: DataFrame, kind: Kind) -> DataFrame:
    """Per unit, the reading with the greatest payload time; ties go to the latest arrival."""
    pick = F.max(F.struct("timestamp", *keyed.ARRIVAL, *kind.measure_names)).alias("_latest")
    return valid.groupBy("uuid").agg(pick).select(
        "uuid", F.col("_latest.timestamp").alias("timestamp"), *[F.col(f"_latest.{m}").alias(m) for m in kind.measure_names]
    )


def start_latest_state_stream(spark: SparkSession, messages_stream: DataFrame, kind: Kind, output: str, checkpoint: str):
    """Keep ``output`` holding each unit's most recent reading as the stream runs.

    The state store keeps one row per unit (bounded by the fleet, not the
    data), and every batch writes the complete table, so a restart needs
    nothing but the checkpoint. A late message with an older time never
    wins the max.
    """
    latest = latest_per_unit(readings.valid_readings(messages_stream, kind), kind)

    def publish(table: DataFrame, batch_id: int) -> None:
        table.write.mode("overwrite").parquet(output)

    spark.createDataFrame([], latest.schema).write.mode("append").parquet(output)
    q = (
        latest.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .queryName(f"{kind.name}_latest_state")
        .start()
    )
    return q, latest.schema


def hx_latest_state_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each heat-exchanger unit's most recent reading after the stream consumed hx-topic."""
    kind = HEAT_EXCHANGER
    workspace = new_workspace(spark, "hx-latest")
    q, schema = start_latest_state_stream(
        spark, Plant(spark, tables_dir).dump(kind).read_stream(spark), kind, f"{workspace}/state", f"{workspace}/checkpoint"
    )
    run_together([q])
    return spark.read.schema(schema).parquet(f"{workspace}/state")


def minute_rollup_stream(valid: DataFrame, kind: Kind, lateness: str = "10 minutes") -> DataFrame:
    """Per unit and event-time minute: readings, NaN readings and means of NaN-free readings.

    Readings whose minute the watermark (max reading time seen minus
    ``lateness``) has already passed are dropped. A reading from a clock that
    runs further ahead of the broker than ``lateness`` counts in the minute of
    its arrival, so that it cannot move the watermark past everyone else's.
    """
    has_nan = F.lit(False)
    for m in kind.measure_names:
        has_nan = has_nan | F.isnan(m)
    latest = F.unix_millis(F.col("broker_time") + F.expr(f"INTERVAL {lateness}"))
    sent = F.when(F.col("timestamp") <= latest, F.greatest("timestamp", F.lit(EARLIEST_MS)))
    event_time = F.coalesce(F.timestamp_millis(sent), F.col("broker_time"))
    event = valid.withColumn("event_time", event_time).withWatermark("event_time", lateness)
    agg = event.groupBy("uuid", F.window("event_time", "1 minute").alias("minute")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(has_nan).alias("nan_readings"),
        *[F.avg(F.when(~has_nan, F.col(m).cast("double"))).alias(f"avg_{m}") for m in kind.measure_names],
    )
    return agg.select(
        "uuid",
        F.unix_millis(F.col("minute.start")).alias("minute_start"),
        "readings",
        "nan_readings",
        *[f"avg_{m}" for m in kind.measure_names],
    )


def hx_minute_rollup_stream(spark: SparkSession, tables_dir: str, lateness: str = "10 minutes") -> DataFrame:
    """One-minute event-time rollups per heat-exchanger unit over hx-topic, late readings dropped."""
    kind = HEAT_EXCHANGER
    stream = readings.valid_readings(Plant(spark, tables_dir).dump(kind).read_stream(spark), kind)
    rollup = minute_rollup_stream(stream, kind, lateness)
    workspace = new_workspace(spark, "hx-rollup-stream")
    run_together([start_file_sink(rollup, f"{workspace}/out", f"{workspace}/checkpoint")])
    return spark.read.schema(rollup.schema).parquet(f"{workspace}/out")


# --- reference SQL (DuckDB, tables registered as views under their names) ------

def _latest_state_sql(kind: Kind) -> str:
    from plantflow.plans.ingest import valid_readings_sql

    floats = ", ".join(f"{m}::FLOAT AS {m}" for m in kind.measure_names)
    return f"""
SELECT uuid, ts AS "timestamp", {floats} FROM (
  SELECT *, row_number() OVER (PARTITION BY uuid ORDER BY ts DESC, broker_time DESC, "partition" DESC, "offset" DESC) AS rn
  FROM ({valid_readings_sql(kind)}) AS v) AS r
WHERE rn = 1
"""


HX_LATEST_STATE_SQL = _latest_state_sql(HEAT_EXCHANGER)
