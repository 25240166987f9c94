"""Keyed loads of topic messages into the plant's time-series tables.

A load applies the table's rules in order -- the payload must read, every
field must be present (NaN is a value), one reading per ``(uuid,
timestamp)`` (the first arrival wins), and keys already stored are left
alone -- then appends what is left. Every message gets exactly one outcome:
``null_payload``, ``unreadable``, ``null_field``, ``repeat``,
``already_stored`` or ``stored``.

What a load decides about its batch -- the chosen readings and which of their
keys were stored before -- is written out before anything is appended. The audit
therefore never sees the load's own rows, and a batch that is replayed after a
stop takes up the saved decision: it appends what is still missing and reports
the same outcomes.
One writer per table is assumed.
"""

from __future__ import annotations

import logging
import uuid as _uuid
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from plantflow.functions.payloads import read_payload
from plantflow.kinds import DISTILLATION, HEAT_EXCHANGER, KINDS, TEXT_TOPIC, Kind
from plantflow.operators import keyed, readings
from plantflow.operators.readings import OUTCOMES, STORED
from plantflow.plans.ingest import encode_rows
from plantflow.plans.plant import Plant
from plantflow.session import ensure_checkpoint_dir, materialize, new_workspace, read_if_present
from plantflow.sources.tables import ReadingTable, snapshot_path
from plantflow.sources.topics import TopicDump, publish_to_dump

log = logging.getLogger("plantflow")


class LoadRejected(Exception):
    """Raised by a strict load, before writing, when any message would be rejected."""


def message_outcomes(classified: DataFrame, chosen: DataFrame, details: list[str]) -> DataFrame:
    """The ``details`` of every message with its outcome.

    A message that arrived alone for its key, which no table held before, was
    stored. So only the other chosen readings, usually few, are matched.

    Readings take many times more memory than their Parquet files do on disk. By
    file size Spark would broadcast a whole batch through the driver, hence the hint.
    """
    alone = (F.col("arrivals") == 1) & F.col("partition").isNotNull() & F.col("offset").isNotNull()
    picked = chosen.where(F.col("stored_before") | ~F.coalesce(alone, F.lit(False))).select(
        *keyed.KEY, F.col("partition").alias("_p"), F.col("offset").alias("_o"), "stored_before"
    )
    first = (F.col("partition") == F.col("_p")) & (F.col("offset") == F.col("_o"))
    return classified.join(picked.hint("merge"), keyed.KEY, "left").select(
        *details,
        F.when(F.col("reject").isNotNull(), F.col("reject"))
        .when(first & F.col("stored_before"), F.lit(readings.ALREADY_STORED))
        .when(first | F.col("stored_before").isNull(), F.lit(STORED))
        .otherwise(F.lit(readings.REPEAT))
        .alias("outcome"),
    )


@dataclass
class LoadResult:
    """What a load did. ``classified`` is the decoded batch with its first
    failed check; ``chosen`` holds one reading per key with ``stored_before``.
    Both depend only on the batch and on files written before the append, so
    every view below stays fixed after the load."""

    table: ReadingTable
    classified: DataFrame
    chosen: DataFrame

    @property
    def outcomes(self) -> DataFrame:
        """One row per message: its position and times, the reading's key and its outcome."""
        details = ["topic", "partition", "offset", "broker_time", "uuid", "timestamp"]
        return message_outcomes(self.classified, self.chosen, details)

    @property
    def rejected(self) -> DataFrame:
        """Messages not stored, with the reason."""
        return self.outcomes.where(F.col("outcome") != STORED).withColumnRenamed("outcome", "reason")

    def release(self) -> None:
        """Drop the cached decoded batch; later views recompute it from the messages."""
        self.classified.unpersist()

    def counts(self) -> DataFrame:
        """One row per outcome, all six present, counts adding up to the messages.

        Counted from aggregates, without matching messages one by one: every
        valid message counts as a repeat, and each chosen reading moves one
        of them to ``already_stored`` or ``stored``.
        """
        spark = self.classified.sparkSession
        per_message = self.classified.select(
            F.coalesce(F.col("reject"), F.lit(readings.REPEAT)).alias("outcome"), F.lit(1).alias("n")
        )
        chosen_in = self.chosen.select(
            F.when(F.col("stored_before"), F.lit(readings.ALREADY_STORED)).otherwise(F.lit(STORED)).alias("outcome"),
            F.lit(1).alias("n"),
        )
        chosen_out = self.chosen.select(F.lit(readings.REPEAT).alias("outcome"), F.lit(-1).alias("n"))
        counted = (
            per_message.unionByName(chosen_in)
            .unionByName(chosen_out)
            .groupBy("outcome")
            .agg(F.sum("n").alias("messages"))
        )
        names = spark.createDataFrame([(o, i) for i, o in enumerate(OUTCOMES)], "outcome STRING, _order INT")
        return (
            names.join(counted, "outcome", "left")
            .select("outcome", F.coalesce(F.col("messages"), F.lit(0)).cast("bigint").alias("messages"), "_order")
            .orderBy("_order")
            .drop("_order")
        )


def _decided(spark: SparkSession, folder: str) -> int | None:
    """The batch whose decision ``folder`` holds in full, if any."""
    saved = read_if_present(spark, f"{folder}/decided", "id BIGINT")
    row = saved.first() if saved is not None else None
    return row.id if row else None


def classify_batch(
    spark: SparkSession, messages: DataFrame, table: ReadingTable, folder: str
) -> tuple[DataFrame, DataFrame]:
    """Decode a batch and write its chosen readings, and which of their keys are stored, to ``folder``.

    Returns the decoded batch with ``reject``, cached for the passes over it
    (lost blocks are recomputed), and the chosen readings with
    ``stored_before``. Stored keys are matched from the batch's side: a small
    batch is broadcast, and the stored days are read without a shuffle.
    """
    kind = table.kind
    classified = _classified(messages, kind)
    valid = classified.where(F.col("reject").isNull()).select(
        "uuid", "timestamp", *readings.widen(kind), *keyed.ARRIVAL
    )
    chosen = materialize(keyed.earliest_arrival(valid, kind.measure_names), "chosen", path=f"{folder}/chosen")
    stored = table.read_days(spark, keyed.batch_days(chosen))
    materialize(known_keys(stored, chosen), "known", path=f"{folder}/known")
    return classified, _saved_decision(spark, kind, folder)


def known_keys(stored: DataFrame, chosen: DataFrame) -> DataFrame:
    """The keys of ``chosen`` readings that are stored.

    Spark would run a semi join once for each part of the stored readings, and
    read and shuffle the chosen ones each time.
    """
    return stored.select(*keyed.KEY).join(chosen.select(*keyed.KEY), keyed.KEY).distinct()


def _classified(messages: DataFrame, kind: Kind) -> DataFrame:
    """The decoded batch with ``reject``, cached in the columns that loads and their reports use."""
    columns = ["topic", *keyed.ARRIVAL, *keyed.KEY, *kind.measure_names, "reject"]
    classified = readings.classify(readings.decode(messages, kind), kind).select(*columns)
    return classified.persist(StorageLevel.MEMORY_AND_DISK)


def _chosen_schema(kind: Kind) -> str:
    measures = ", ".join(f"{m} DOUBLE" for m in kind.measure_names)
    return f"uuid STRING, timestamp BIGINT, {measures}, partition INT, offset BIGINT, broker_time TIMESTAMP, arrivals BIGINT"


def _saved_decision(spark: SparkSession, kind: Kind, folder: str) -> DataFrame:
    # A decision saved before arrivals were counted has none; they read as null.
    chosen = spark.read.schema(_chosen_schema(kind)).parquet(f"{folder}/chosen")
    known = spark.read.schema("uuid STRING, timestamp BIGINT").parquet(f"{folder}/known")
    flagged = chosen.join(known.withColumn("_stored", F.lit(True)), keyed.KEY, "left")
    return flagged.withColumn("stored_before", F.coalesce(F.col("_stored"), F.lit(False))).drop("_stored")


def load_messages(
    spark: SparkSession,
    messages: DataFrame,
    table: ReadingTable,
    strict: bool = False,
    scratch: str | None = None,
    batch_id: int | None = None,
) -> LoadResult:
    """Load a batch of messages into ``table`` under its key and NOT NULL rules.

    In ``strict`` mode any rejected message raises ``LoadRejected`` before
    anything is written. ``scratch`` is a folder for the batch's decision;
    repeated loads (micro-batches) that share it overwrite it. With a
    ``batch_id``, a batch that ``scratch`` has a decision for is being
    replayed: only readings that did not reach the table are appended.
    """
    ensure_checkpoint_dir(spark)
    table.create_if_absent(spark)
    folder = scratch or new_workspace(spark, f"{table.kind.name}-decision")
    replayed = batch_id is not None and _decided(spark, folder) == batch_id
    if replayed:
        classified, chosen = _classified(messages, table.kind), _saved_decision(spark, table.kind, folder)
    else:
        classified, chosen = classify_batch(spark, messages, table, folder)
    result = LoadResult(table, classified, chosen)
    if strict and result.rejected.limit(1).count() > 0:
        raise LoadRejected(f"{result.rejected.count()} messages rejected; nothing written to {table.name}")
    if batch_id is not None and not replayed:
        spark.range(batch_id, batch_id + 1).write.mode("overwrite").parquet(f"{folder}/decided")
    fresh = chosen.where(~F.col("stored_before")).select(*table.kind.stored_columns)
    if replayed:
        fresh = keyed.exclude_stored(fresh, table.read_own_days(spark, keyed.batch_days(fresh)))
    table.append(fresh)
    return result


def upsert_messages(spark: SparkSession, messages: DataFrame, table: ReadingTable) -> tuple[DataFrame, DataFrame]:
    """Merge a batch into ``table`` so each key holds its latest valid reading.

    Only the table's own day partitions that the batch touches are rewritten:
    their rows without a new reading, plus the latest reading of every key in
    the batch (latest arrival: greatest broker time, then partition, offset).
    Returns (rejected messages with reason, merged rows written).
    """
    ensure_checkpoint_dir(spark)
    table.create_if_absent(spark)
    kind = table.kind
    classified = readings.classify(readings.decode(messages, kind), kind)
    valid = classified.where(F.col("reject").isNull()).select(
        "uuid", "timestamp", *readings.widen(kind), *keyed.ARRIVAL
    )
    latest = materialize(
        keyed.latest_arrival(valid, kind.measure_names).select(*kind.stored_columns), f"{kind.name}-latest"
    )
    days = keyed.batch_days(latest)
    current = table.read_own_days(spark, days)
    merged = materialize(keyed.exclude_stored(current, latest).unionByName(latest), f"{kind.name}-merged")
    table.overwrite_days(merged)
    rejected = classified.where(F.col("reject").isNotNull()).select(
        "partition", "offset", F.col("reject").alias("reason")
    )
    return rejected, merged


# --- jobs over a plant folder ---------------------------------------------------

def _database() -> str:
    return f"plant_{_uuid.uuid4().hex[:12]}"


def working_table(
    spark: SparkSession, tables_dir: str, kind: Kind, label: str, overlay: bool = False, location: str | None = None
) -> ReadingTable:
    """A writable table that stands on a kind's stored readings without copying them.

    Its rows go to ``location``, by default in a fresh workspace.
    """
    workspace = new_workspace(spark, label)
    database = _database()
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{workspace}/catalog'")
    table = ReadingTable(kind, database, location or f"{workspace}/{kind.table}", snapshot_path(tables_dir, kind), overlay)
    table.create_if_absent(spark)
    return table


def table_load(spark: SparkSession, tables_dir: str, kind: Kind, strict: bool = False) -> LoadResult:
    """Load all of a kind's topic dump beside its stored readings."""
    table = working_table(spark, tables_dir, kind, f"{kind.name}-load")
    return load_messages(spark, Plant(spark, tables_dir).messages(kind), table, strict=strict)


def hx_table_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """heat_exchanger_data after loading every hx message under the table's rules."""
    result = table_load(spark, tables_dir, HEAT_EXCHANGER)
    result.release()
    return result.table.read(spark)


def distillation_table_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """distillation_column_data after loading every distillation message under the table's rules."""
    result = table_load(spark, tables_dir, DISTILLATION)
    result.release()
    return result.table.read(spark)


def load_audit(spark: SparkSession, tables_dir: str, kind: Kind) -> DataFrame:
    result = table_load(spark, tables_dir, kind)
    counts = materialize(result.counts(), f"{kind.name}-audit")
    result.release()
    return counts


def hx_load_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages per outcome of a full heat-exchanger load."""
    return load_audit(spark, tables_dir, HEAT_EXCHANGER)


def distillation_load_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages per outcome of a full distillation load."""
    return load_audit(spark, tables_dir, DISTILLATION)


def table_upsert(spark: SparkSession, tables_dir: str, kind: Kind) -> DataFrame:
    table = working_table(spark, tables_dir, kind, f"{kind.name}-upsert", overlay=True)
    upsert_messages(spark, Plant(spark, tables_dir).messages(kind), table)
    return table.read(spark)


def hx_table_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """heat_exchanger_data after merging the topic so each key holds its latest valid reading."""
    return table_upsert(spark, tables_dir, HEAT_EXCHANGER)


def distillation_table_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """distillation_column_data after merging the topic so each key holds its latest valid reading."""
    return table_upsert(spark, tables_dir, DISTILLATION)


def register_existing_tables(spark: SparkSession, tables_dir: str, database: str) -> list[str]:
    """Register the stored tables present in a plant folder in ``database``, as they are."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    found = []
    for k in KINDS:
        path = f"{tables_dir.rstrip('/')}/{k.table}.parquet"
        if read_if_present(spark, path, "uuid STRING") is None:
            continue
        spark.catalog.createTable(f"{database}.{k.table}", path=path, source="parquet")
        found.append(k.table)
    return found


def table_create(spark: SparkSession, tables_dir: str, kind: Kind) -> tuple[bool, DataFrame]:
    """Create the kind's table in the plant's catalog if absent; (created, rows after)."""
    workspace = new_workspace(spark, f"{kind.name}-create")
    database = _database()
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{workspace}/catalog'")
    register_existing_tables(spark, tables_dir, database)
    table = ReadingTable(kind, database, f"{workspace}/{kind.table}")
    created = table.create_if_absent(spark)
    log.info("%s: %s", kind.table, "new, empty" if created else "kept as found")
    return created, spark.table(table.name).select(*kind.stored_columns)


def hx_table_create(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create heat_exchanger_data if absent; its rows after the job."""
    return table_create(spark, tables_dir, HEAT_EXCHANGER)[1]


def distillation_table_create(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create distillation_column_data if absent; its rows after the job."""
    return table_create(spark, tables_dir, DISTILLATION)[1]


def rejected_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message that a full load of both kinds rejects, with its reason and payload.

    ``differs`` tells whether the table now holds other measures for the
    message's key (NaN equals NaN).
    """
    plant = Plant(spark, tables_dir)
    parts = []
    for kind in KINDS:
        result = table_load(spark, tables_dir, kind)
        result.release()
        names = kind.measure_names
        details = ["topic", "partition", "offset", "uuid", "timestamp", "value"]
        messages = readings.classify(readings.decode(plant.messages(kind), kind, keep=("value",)), kind)
        outcomes = message_outcomes(messages, result.chosen, [*details, "reject"])
        # Written out, so that the topic is read and matched once. The measures of
        # the few refused readings are read from their payloads again, not shuffled.
        refused = materialize(outcomes.where(F.col("outcome") != STORED), f"{kind.name}-refused")
        unfit = refused.where(F.col("reject").isNotNull()).select(
            *details, F.col("outcome").alias("reason"), F.lit(None).cast("boolean").alias("differs")
        )
        valid = refused.where(F.col("reject").isNull()).withColumn("_read", read_payload(F.col("value"), names))
        held = result.table.read(spark).select(*keyed.KEY, *[F.col(m).alias(f"held_{m}") for m in names])
        days = keyed.batch_days(refused.where(F.col("reject").isNull()))
        if days is not None:
            held = held.where(keyed.day_of(F.col("timestamp")).isin(days))
        same = F.lit(True)
        for m in names:
            same = same & (F.col(f"_read.{m}").cast("double") == F.col(f"held_{m}"))
        compared = valid.join(held.hint("merge"), keyed.KEY, "left").select(
            *details, F.col("outcome").alias("reason"), (~same).alias("differs")
        )
        parts.append(
            unfit.unionByName(compared).select(
                "topic", "partition", "offset", "reason", "uuid", "timestamp", "differs", "value"
            )
        )
    return parts[0].unionByName(parts[1])


# --- publish --------------------------------------------------------------------

# The plant's producer sends every reading with the same literal key.
PRODUCER_KEY = b"key"


class PublishFailed(Exception):
    """Raised after a publish when some rows could not become messages."""


def publish_table(spark: SparkSession, tables_dir: str, kind: Kind) -> DataFrame:
    """Encode every stored row and publish it to the kind's topic, in a fresh topic folder.

    Rows that cannot be encoded, for lack of an id or a time, are counted as
    the others are sent, and reported by ``PublishFailed``.
    """
    encoded = encode_rows(Plant(spark, tables_dir).stored(kind), kind)
    failed = Observation("publish")
    encoded = encoded.observe(failed, F.count_if(F.col("value").isNull()).alias("rows"))
    messages = encoded.where(F.col("value").isNotNull()).select(F.lit(PRODUCER_KEY).alias("key"), "value")
    published = publish_to_dump(messages, TopicDump(new_workspace(spark, kind.topic), kind.topic))
    if failed.get["rows"]:
        raise PublishFailed(f"{failed.get['rows']} rows of {kind.table} were not published to {kind.topic}")
    return published


def hx_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every heat_exchanger_data row as an Avro message on hx-topic."""
    return publish_table(spark, tables_dir, HEAT_EXCHANGER)


def distillation_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distillation_column_data row as an Avro message on distillation-topic."""
    return publish_table(spark, tables_dir, DISTILLATION)


def topic_publish(spark: SparkSession, tables_dir: str, target_topic: str = f"{TEXT_TOPIC}-mirror") -> DataFrame:
    """Copy every text-topic message, key and payload byte for byte, to ``target_topic``."""
    source = Plant(spark, tables_dir).text_messages().select("key", "value")
    target = TopicDump(new_workspace(spark, target_topic), target_topic)
    return publish_to_dump(source, target)


# --- reference SQL (DuckDB, tables registered as views under their names) ------

# Creating a table that already exists leaves its rows as they are.
HX_TABLE_AS_IS_SQL = "SELECT * FROM heat_exchanger_data"
DISTILLATION_TABLE_AS_IS_SQL = "SELECT * FROM distillation_column_data"


def table_load_sql(kind: Kind) -> str:
    """The stored rows plus the new unique readings of the kind's topic."""
    from plantflow.plans.ingest import new_readings_sql

    cols = ", ".join(["uuid", '"timestamp"', *kind.measure_names])
    return f"SELECT {cols} FROM {kind.table}\nUNION ALL\nSELECT {cols} FROM ({new_readings_sql(kind)}) AS n"


def load_audit_sql(kind: Kind) -> str:
    from plantflow.plans.ingest import decoded_messages_sql

    decoded = decoded_messages_sql(kind.messages_table, kind.measure_names)
    names = ", ".join(f"('{o}')" for o in OUTCOMES)
    return f"""
WITH d AS ({decoded}),
f AS (SELECT *, row_number() OVER (PARTITION BY uuid, ts ORDER BY broker_time, "partition", "offset") AS rn
      FROM d WHERE status IN ('ok', 'trailing')),
o AS (
  SELECT CASE status WHEN 'null' THEN 'null_payload' ELSE 'unreadable' END AS outcome
  FROM d WHERE status IN ('null', 'unreadable')
  UNION ALL
  SELECT CASE WHEN rn > 1 THEN 'repeat'
              WHEN EXISTS (SELECT 1 FROM {kind.table} AS s WHERE s.uuid = f.uuid AND s."timestamp" = f.ts)
              THEN 'already_stored'
              ELSE 'stored' END
  FROM f),
names AS (SELECT * FROM (VALUES {names}) AS t(outcome))
SELECT n.outcome, count(o.outcome) AS messages FROM names AS n LEFT JOIN o ON o.outcome = n.outcome
GROUP BY n.outcome
"""


def table_upsert_sql(kind: Kind) -> str:
    from plantflow.plans.ingest import valid_readings_sql

    ms = ", ".join(kind.measure_names)
    return f"""
WITH l AS (
  SELECT uuid, ts AS "timestamp", {ms} FROM (
    SELECT *, row_number() OVER (PARTITION BY uuid, ts ORDER BY broker_time DESC, "partition" DESC, "offset" DESC) AS rn
    FROM ({valid_readings_sql(kind)}) AS v) AS r
  WHERE rn = 1)
SELECT s.uuid, s."timestamp", {", ".join(f"s.{m}" for m in kind.measure_names)} FROM {kind.table} AS s
WHERE NOT EXISTS (SELECT 1 FROM l WHERE l.uuid = s.uuid AND l."timestamp" = s."timestamp")
UNION ALL
SELECT * FROM l
"""


HX_TABLE_LOAD_SQL = table_load_sql(HEAT_EXCHANGER)
DISTILLATION_TABLE_LOAD_SQL = table_load_sql(DISTILLATION)
HX_LOAD_AUDIT_SQL = load_audit_sql(HEAT_EXCHANGER)
DISTILLATION_LOAD_AUDIT_SQL = load_audit_sql(DISTILLATION)
HX_TABLE_UPSERT_SQL = table_upsert_sql(HEAT_EXCHANGER)
DISTILLATION_TABLE_UPSERT_SQL = table_upsert_sql(DISTILLATION)


def publish_sql(kind: Kind) -> str:
    """The messages a table's publish adds: topic, the producer's key, the datum."""
    from plantflow.plans.ingest import encode_sql

    return f"SELECT '{kind.topic}' AS topic, encode('{PRODUCER_KEY.decode()}') AS \"key\", \"value\" FROM ({encode_sql(kind)}) AS e"


HX_PUBLISH_SQL = publish_sql(HEAT_EXCHANGER)
DISTILLATION_PUBLISH_SQL = publish_sql(DISTILLATION)
TEXT_TOPIC_MIRROR_SQL = f"SELECT '{TEXT_TOPIC}-mirror' AS topic, \"key\", \"value\" FROM text_messages"
