"""Topic and consumer monitoring jobs.

All are aggregations. Spark aggregates partially inside each task before
the shuffle, so a hot partition or a unit that sends a third of a topic
costs one partial row per task, not a third of the data in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantflow.functions.payloads import broker_millis, utf8_status, utf8_text
from plantflow.kinds import KINDS, TEXT_TOPIC
from plantflow.operators import readings
from plantflow.operators.joins import lookup
from plantflow.plans.plant import Plant
from plantflow.session import materialize
from plantflow.sources.topics import ENVELOPE_COLUMNS, replay_from_positions, saved_positions

# A reading that reaches the broker more than this after its own time is late.
LATE_AFTER_MS = 60_000


def _valid_all_topics(plant: Plant) -> DataFrame:
    """Valid readings of both reading topics: topic, uuid, timestamp, broker time."""
    parts = [
        readings.valid_readings(plant.messages(k), k).select(
            "topic", "partition", "offset", "uuid", "timestamp", "broker_time"
        )
        for k in KINDS
    ]
    return parts[0].unionByName(parts[1])


def topic_partition_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition: volume, offset range and gaps, null keys and payloads, time range."""
    msgs = Plant(spark, tables_dir).all_messages()
    stats = msgs.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.count_if(F.col("key").isNull()).alias("null_keys"),
        F.count_if(F.col("value").isNull()).alias("null_values"),
        F.min("timestamp").alias("first_time"),
        F.max("timestamp").alias("last_time"),
    )
    return stats.select(
        "topic",
        "partition",
        "messages",
        "first_offset",
        "last_offset",
        (F.col("last_offset") - F.col("first_offset") + 1 - F.col("messages")).alias("missing_offsets"),
        "null_keys",
        "null_values",
        "first_time",
        "last_time",
    )


def consumer_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each consumer group trails the end of each partition it committed on.

    Messages are read once: each is matched with the saved positions of its
    partition (a broadcast table, one row per group and partition, after a
    size check) and aggregated per group and partition, partially before
    the shuffle. Both the end offsets and the unread counts come from that
    one small aggregate, which is written out so that it is computed once.
    """
    plant = Plant(spark, tables_dir)
    latest = (
        plant.commits()
        .groupBy("group_id", "topic", "partition")
        .agg(F.max(F.struct("commit_time", "committed_offset")).alias("latest"))
        .select("group_id", "topic", "partition", F.col("latest.committed_offset").alias("committed_offset"))
    )
    msgs = plant.all_messages().select("topic", "partition", "offset")
    per_group = materialize(
        msgs.join(lookup(latest), ["topic", "partition"], "left")
        .groupBy("topic", "partition", "group_id")
        .agg(
            F.max("offset").alias("_last"),
            F.count_if(F.col("offset") >= F.col("committed_offset")).alias("unread"),
        ),
        "consumer-lag",
    )
    ends = per_group.groupBy("topic", "partition").agg((F.max("_last") + 1).alias("end_offset"))
    unread = per_group.where(F.col("group_id").isNotNull()).select("group_id", "topic", "partition", "unread")
    return (
        latest.join(ends, ["topic", "partition"], "left")
        .join(unread, ["group_id", "topic", "partition"], "left")
        .select(
            "group_id",
            "topic",
            "partition",
            "committed_offset",
            "end_offset",
            (F.col("end_offset") - F.col("committed_offset")).alias("lag"),
            F.coalesce(F.col("unread"), F.lit(0)).cast("bigint").alias("unread"),
        )
    )


def topic_throughput(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages and payload bytes per topic per minute of broker time."""
    msgs = Plant(spark, tables_dir).all_messages()
    return (
        msgs.groupBy("topic", F.date_trunc("minute", F.col("timestamp")).alias("minute_start"))
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.coalesce(F.sum(F.octet_length("value")), F.lit(0)).cast("bigint").alias("payload_bytes"),
            F.count_if(F.col("value").isNull()).alias("null_payloads"),
        )
    )


def arrival_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic and unit: how long readings take to reach the broker, late and early counts.

    A lag too long for a 64-bit number, from a clock far in the past, counts as the longest one.
    """
    valid = _valid_all_topics(Plant(spark, tables_dir))
    lag = F.coalesce(F.try_subtract(broker_millis(F.col("broker_time")), F.col("timestamp")), F.lit(2**63 - 1))
    return (
        valid.select("topic", "uuid", lag.alias("lag"))
        .groupBy("topic", "uuid")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.count_if(F.col("lag") > LATE_AFTER_MS).alias("late_messages"),
            F.count_if(F.col("lag") < 0).alias("early_messages"),
            F.min("lag").alias("min_lag_ms"),
            F.max("lag").alias("max_lag_ms"),
        )
    )


def resend_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings that arrived more than once: copies, distinct versions, first and last arrival.

    Versions compare the measures as the floats the topic carries, NaN equal to NaN.
    """
    plant = Plant(spark, tables_dir)
    parts = []
    for k in KINDS:
        v = readings.valid_readings(plant.messages(k), k)
        # Java's shortest float text names each float exactly: distinct floats
        # (including 0.0 and -0.0) differ, and every NaN reads "NaN".
        version = F.concat_ws("|", *[F.col(m).cast("string") for m in k.measure_names])
        parts.append(v.select("topic", "uuid", "timestamp", "broker_time", version.alias("version")))
    allv = parts[0].unionByName(parts[1])
    return (
        allv.groupBy("topic", "uuid", "timestamp")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct("version").alias("versions"),
            F.min("broker_time").alias("first_arrival"),
            F.max("broker_time").alias("last_arrival"),
        )
        .where(F.col("copies") >= 2)
    )


def top_units(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` units sending the most valid readings on each reading topic.

    Counts are aggregated first (one row per unit), and only that small
    table is ranked, so the hot unit costs nothing extra.
    """
    valid = _valid_all_topics(Plant(spark, tables_dir))
    counts = valid.groupBy("topic", "uuid").agg(F.count(F.lit(1)).alias("messages"))
    w = Window.partitionBy("topic").orderBy(F.col("messages").desc(), F.col("uuid").asc())
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select("topic", F.col("rank").cast("int"), "uuid", "messages")
    )


def unit_roster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every unit per kind: stored and arriving reading counts and the time span it covers."""
    plant = Plant(spark, tables_dir)
    parts = []
    for k in KINDS:
        stored = plant.stored(k).select(
            "uuid", "timestamp", F.lit(1).alias("stored"), F.lit(0).alias("arriving")
        )
        arriving = readings.valid_readings(plant.messages(k), k).select(
            "uuid", "timestamp", F.lit(0).alias("stored"), F.lit(1).alias("arriving")
        )
        both = stored.unionByName(arriving).groupBy("uuid").agg(
            F.sum("stored").cast("bigint").alias("stored_rows"),
            F.sum("arriving").cast("bigint").alias("message_rows"),
            F.min("timestamp").alias("first_time"),
            F.max("timestamp").alias("last_time"),
        )
        parts.append(both.select(F.lit(k.name).alias("kind"), "*"))
    return parts[0].unionByName(parts[1])


def topic_scan(spark: SparkSession, tables_dir: str, topic: str = "hx-topic", streaming: bool = False) -> DataFrame:
    """One topic's raw messages, as stored, from its dump; a stream when ``streaming``."""
    dump = Plant(spark, tables_dir).dump_for_topic(topic)
    if not streaming:
        return dump.read(spark).select(*ENVELOPE_COLUMNS)
    from plantflow.streaming.runner import run_to_table

    return run_to_table(spark, dump.read_stream(spark), label="topic-scan")


def topic_replay(
    spark: SparkSession, tables_dir: str, topic: str = "hx-topic", group_id: str = "hx-loader"
) -> DataFrame:
    """A topic read from a consumer group's saved positions, or from the oldest message."""
    plant = Plant(spark, tables_dir)
    positions = saved_positions(plant.commits(), group_id, topic)
    return replay_from_positions(plant.dump_for_topic(topic).read(spark), positions)


def consume_and_commit(
    messages: DataFrame, commits: DataFrame, group_id: str, topic: str, commit_log: str
) -> DataFrame:
    """Read a text topic from a group's saved positions, classify each payload, commit.

    The classified messages are written out first, so positions are
    committed only for messages already handled; then each partition's new
    position (its last handled offset plus one) is appended to
    ``commit_log``, in the columns of ``consumer_offsets``.
    """
    unread = replay_from_positions(messages, saved_positions(commits, group_id, topic))
    consumed = materialize(
        unread.select(
            "partition",
            "offset",
            utf8_status(F.col("value")).alias("status"),
            utf8_text(F.col("value")).alias("text"),
        ),
        f"{group_id}-consumed",
    )
    text_topic_commits(consumed, group_id, topic).write.mode("append").parquet(commit_log)
    return consumed


def text_topic_consume(
    spark: SparkSession, tables_dir: str, group_id: str = "test-group", topic: str = TEXT_TOPIC
) -> DataFrame:
    """Consume the text topic for a group from its saved positions, classify payloads, commit.

    The group's new commits go to a commit log in a fresh shared folder; the
    plant folder itself is only read.
    """
    from plantflow.session import new_workspace

    plant = Plant(spark, tables_dir)
    log_folder = f"{new_workspace(spark, f'{group_id}-commits')}/consumer_offsets"
    return consume_and_commit(plant.dump_for_topic(topic).read(spark), plant.commits(), group_id, topic, log_folder)


def text_topic_commits(consumed: DataFrame, group_id: str, topic: str = TEXT_TOPIC) -> DataFrame:
    """Commits after a consume: each partition's position is its last handled offset plus one."""
    return consumed.groupBy("partition").agg((F.max("offset") + 1).alias("committed_offset")).select(
        F.lit(group_id).alias("group_id"),
        F.lit(topic).alias("topic"),
        "partition",
        "committed_offset",
        F.current_timestamp().alias("commit_time"),
    )


# --- reference SQL (DuckDB, tables registered as views under their names) ------

ALL_MESSAGES_SQL = """
SELECT * FROM hx_messages
UNION ALL SELECT * FROM distillation_messages
UNION ALL SELECT * FROM text_messages
"""

TOPIC_PARTITION_STATS_SQL = f"""
SELECT topic, "partition", count(*) AS messages,
       min("offset") AS first_offset, max("offset") AS last_offset,
       max("offset") - min("offset") + 1 - count(*) AS missing_offsets,
       count(*) FILTER (WHERE "key" IS NULL) AS null_keys,
       count(*) FILTER (WHERE "value" IS NULL) AS null_values,
       min("timestamp") AS first_time, max("timestamp") AS last_time
FROM ({ALL_MESSAGES_SQL}) AS m
GROUP BY topic, "partition"
"""

LATEST_COMMITS_SQL = """
SELECT group_id, topic, "partition", committed_offset FROM (
  SELECT *, row_number() OVER (PARTITION BY group_id, topic, "partition"
                               ORDER BY commit_time DESC, committed_offset DESC) AS rn
  FROM (SELECT DISTINCT * FROM consumer_offsets) AS c) AS r
WHERE rn = 1
"""

CONSUMER_LAG_SQL = f"""
WITH latest AS ({LATEST_COMMITS_SQL}),
m AS (SELECT topic, "partition", "offset" FROM ({ALL_MESSAGES_SQL}) AS a),
ends AS (SELECT topic, "partition", max("offset") + 1 AS end_offset FROM m GROUP BY topic, "partition")
SELECT l.group_id, l.topic, l."partition", l.committed_offset, e.end_offset,
       e.end_offset - l.committed_offset AS lag,
       (SELECT count(*) FROM m WHERE m.topic = l.topic AND m."partition" = l."partition"
          AND m."offset" >= l.committed_offset) AS unread
FROM latest AS l LEFT JOIN ends AS e ON e.topic = l.topic AND e."partition" = l."partition"
"""

TOPIC_THROUGHPUT_SQL = f"""
SELECT topic, date_trunc('minute', "timestamp") AS minute_start, count(*) AS messages,
       coalesce(sum(octet_length("value")), 0) AS payload_bytes,
       count(*) FILTER (WHERE "value" IS NULL) AS null_payloads
FROM ({ALL_MESSAGES_SQL}) AS m
GROUP BY topic, date_trunc('minute', "timestamp")
"""

HX_TOPIC_SCAN_SQL = """
SELECT "key", "value", topic, "partition", "offset", "timestamp", timestampType FROM hx_messages
"""

HX_LOADER_REPLAY_SQL = f"""
WITH latest AS (SELECT * FROM ({LATEST_COMMITS_SQL}) AS l
                WHERE group_id = 'hx-loader' AND topic = 'hx-topic')
SELECT m."key", m."value", m.topic, m."partition", m."offset", m."timestamp", m.timestampType
FROM hx_messages AS m LEFT JOIN latest AS l ON l."partition" = m."partition"
WHERE l.committed_offset IS NULL OR m."offset" >= l.committed_offset
"""


def _valid_all_topics_sql() -> str:
    from plantflow.plans.ingest import valid_readings_sql

    cols = 'topic, "partition", "offset", broker_time, uuid, ts, float_hex'
    return "\nUNION ALL\n".join(f"SELECT {cols} FROM ({valid_readings_sql(k)}) AS v" for k in KINDS)


ARRIVAL_LAG_SQL = f"""
SELECT topic, uuid, count(*) AS messages,
       count(*) FILTER (WHERE lag > {LATE_AFTER_MS}) AS late_messages,
       count(*) FILTER (WHERE lag < 0) AS early_messages,
       min(lag) AS min_lag_ms, max(lag) AS max_lag_ms
FROM (SELECT topic, uuid, (epoch_us(broker_time) // 1000) - ts AS lag FROM ({_valid_all_topics_sql()}) AS a) AS l
GROUP BY topic, uuid
"""

# Versions compare the floats' 4-byte encodings.
RESEND_REPORT_SQL = f"""
SELECT topic, uuid, ts AS "timestamp", count(*) AS copies, count(DISTINCT float_hex) AS versions,
       min(broker_time) AS first_arrival, max(broker_time) AS last_arrival
FROM ({_valid_all_topics_sql()}) AS a
GROUP BY topic, uuid, ts
HAVING count(*) >= 2
"""

TOP_UNITS_SQL = f"""
SELECT topic, "rank"::INTEGER AS "rank", uuid, messages FROM (
  SELECT topic, uuid, count(*) AS messages,
         row_number() OVER (PARTITION BY topic ORDER BY count(*) DESC, uuid) AS "rank"
  FROM ({_valid_all_topics_sql()}) AS a
  GROUP BY topic, uuid) AS r
WHERE "rank" <= 10
"""


def _unit_roster_sql() -> str:
    from plantflow.plans.ingest import valid_readings_sql

    parts = []
    for k in KINDS:
        parts.append(f"SELECT '{k.name}' AS kind, uuid, \"timestamp\" AS t, 1 AS s, 0 AS m FROM {k.table}")
        parts.append(f"SELECT '{k.name}', uuid, ts, 0, 1 FROM ({valid_readings_sql(k)}) AS v")
    union = "\nUNION ALL\n".join(parts)
    return f"""
SELECT kind, uuid, sum(s) AS stored_rows, sum(m) AS message_rows, min(t) AS first_time, max(t) AS last_time
FROM ({union}) AS a
GROUP BY kind, uuid
"""


UNIT_ROSTER_SQL = _unit_roster_sql()

TEST_GROUP_CONSUME_SQL = f"""
WITH latest AS (SELECT * FROM ({LATEST_COMMITS_SQL}) AS l
                WHERE group_id = 'test-group' AND topic = 'test-topic')
SELECT m."partition", m."offset",
       CASE WHEN m."value" IS NULL THEN 'null' WHEN TRY(decode(m."value")) IS NULL THEN 'invalid' ELSE 'text' END
         AS status,
       TRY(decode(m."value")) AS text
FROM text_messages AS m LEFT JOIN latest AS l ON l."partition" = m."partition"
WHERE l.committed_offset IS NULL OR m."offset" >= l.committed_offset
"""


# A unit is silent when its latest reading is more than this behind its kind's topic.
SILENCE_AFTER_MS = 3_600_000


def unit_silence_report(spark: SparkSession, tables_dir: str, threshold_ms: int = SILENCE_AFTER_MS) -> DataFrame:
    """Units that stopped sending: latest reading time per unit against its topic's latest broker time.

    ``as_of`` is the latest broker time on the kind's topic, in Unix ms (broker
    time, so a unit whose clock runs ahead does not move it). ``silent_ms`` is
    how far the unit's latest stored or arriving reading trails it; units
    more than ``threshold_ms`` behind are ``silent``. The as-of table has one
    row per kind, so it is broadcast.
    """
    plant = Plant(spark, tables_dir)
    roster = unit_roster(spark, tables_dir)
    parts = [
        plant.messages(k).select(F.lit(k.name).alias("kind"), broker_millis(F.col("timestamp")).alias("t"))
        for k in KINDS
    ]
    as_of = parts[0].unionByName(parts[1]).groupBy("kind").agg(F.max("t").alias("as_of"))
    # A time too far in the past to subtract gives the longest silence.
    silent_ms = F.coalesce(F.try_subtract("as_of", "last_time"), F.when(F.col("last_time") < 0, F.lit(2**63 - 1)))
    return roster.join(F.broadcast(as_of), "kind", "left").select(
        "kind",
        "uuid",
        "last_time",
        "as_of",
        silent_ms.alias("silent_ms"),
        F.coalesce(silent_ms > threshold_ms, F.lit(False)).alias("silent"),
    )


UNIT_SILENCE_REPORT_SQL = f"""
WITH r AS ({UNIT_ROSTER_SQL}),
a AS (SELECT 'hx' AS kind, max(epoch_us("timestamp") // 1000) AS as_of FROM hx_messages
      UNION ALL
      SELECT 'distillation', max(epoch_us("timestamp") // 1000) FROM distillation_messages)
SELECT r.kind, r.uuid, r.last_time, a.as_of, a.as_of - r.last_time AS silent_ms,
       coalesce(a.as_of - r.last_time > {SILENCE_AFTER_MS}, false) AS silent
FROM r LEFT JOIN a ON a.kind = r.kind
"""
