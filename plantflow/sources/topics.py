"""Message topics: read raw messages as a batch or a stream, and publish.

Two transports share one interface:

* ``KafkaTopic`` uses Spark's Kafka source and sink (the
  ``spark-sql-kafka`` package must be on the cluster's classpath).
* ``TopicDump`` keeps a topic as Parquet files holding Kafka's message
  columns (``key, value, topic, partition, offset, timestamp,
  timestampType``). It serves offline replays, tests and load tests, and
  is read with Spark's file source, whose checkpoint tracks the files a
  stream has already handled.

Both give DataFrames with the same columns, so every job downstream runs
unchanged on either.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantflow.kinds import ENVELOPE_SCHEMA

ENVELOPE_COLUMNS = [f.name for f in ENVELOPE_SCHEMA.fields]

# Delivery settings of the plant's producer: a send fails after 5 s, and a
# full send queue is waited on for at most 2 s.
DELIVERY_TIMEOUT_MS = 5000
QUEUE_WAIT_MS = 2000


@dataclass(frozen=True)
class TopicDump:
    """A topic stored as Parquet files with Kafka's message columns.

    ``pattern`` selects this topic's dump in ``folder``, which may hold several
    topics' dumps side by side. It matches Parquet files, or folders of them.
    """

    folder: str
    topic: str
    pattern: str = "*.parquet"

    @property
    def path(self) -> str:
        return f"{self.folder.rstrip('/')}/{self.pattern}"

    def read(self, spark: SparkSession) -> DataFrame:
        """All messages as a batch."""
        return spark.read.schema(ENVELOPE_SCHEMA).parquet(self.path)

    def read_stream(self, spark: SparkSession, max_files_per_trigger: int | None = None) -> DataFrame:
        """All messages as a stream; a checkpoint remembers the files already read."""
        reader = spark.readStream.schema(ENVELOPE_SCHEMA)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        # Braces make the path a pattern; without one, a stream takes folders only.
        return reader.parquet(f"{self.folder.rstrip('/')}/{{{self.pattern}}}")


@dataclass(frozen=True)
class KafkaTopic:
    """A topic on a Kafka cluster.

    A stream without a checkpoint starts at ``starting_offsets``, which is
    ``latest`` by default, as a plain Kafka consumer does; a checkpointed
    stream resumes from its saved offsets.

    Spark reads each Kafka partition in one task unless ``minPartitions``
    asks for more; since a constant message key puts most of a topic in one
    partition, reads ask for at least the cluster's parallelism
    (``min_partitions``), which splits a hot partition by offset range.
    """

    bootstrap_servers: str
    topic: str
    starting_offsets: str = "latest"
    min_partitions: int | None = None
    options: dict = field(default_factory=dict)

    def _reader(self, spark: SparkSession, reader):
        reader = (
            reader.format("kafka")
            .option("kafka.bootstrap.servers", self.bootstrap_servers)
            .option("subscribe", self.topic)
            .option("minPartitions", str(self.min_partitions or spark.sparkContext.defaultParallelism))
        )
        for k, v in self.options.items():
            reader = reader.option(k, v)
        return reader

    def read(self, spark: SparkSession) -> DataFrame:
        """Every retained message, oldest first, as a batch."""
        return self._reader(spark, spark.read).option("startingOffsets", "earliest").load()

    def read_stream(self, spark: SparkSession, max_offsets_per_trigger: int | None = None) -> DataFrame:
        reader = self._reader(spark, spark.readStream).option("startingOffsets", self.starting_offsets)
        if max_offsets_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
        return reader.load()


def message_keys(messages: DataFrame) -> DataFrame:
    """Keys as text, bytes kept unchanged, and the payload; broker columns dropped."""
    return messages.select(F.col("key").cast("string").alias("key"), "value")


def saved_positions(commits: DataFrame, group_id: str, topic: str) -> DataFrame:
    """The saved position of each partition for a consumer group and topic.

    The latest commit wins: greatest ``commit_time``, then greatest
    ``committed_offset``; exact repeats of a commit count once.
    """
    latest = F.max(F.struct("commit_time", "committed_offset"))
    return (
        commits.where((F.col("group_id") == group_id) & (F.col("topic") == topic))
        .groupBy("partition")
        .agg(latest.alias("latest"))
        .select("partition", F.col("latest.committed_offset").alias("committed_offset"))
    )


def replay_from_positions(messages: DataFrame, positions: DataFrame) -> DataFrame:
    """Messages at or after their partition's saved position.

    Partitions without a saved position are read from their oldest message.
    ``positions`` holds one row per partition, so it is as small as the
    topic's partition count; it is broadcast after a size check, so the
    messages of a hot partition are never shuffled.
    """
    from plantflow.operators.joins import lookup

    joined = messages.join(lookup(positions), "partition", "left")
    keep = F.col("committed_offset").isNull() | (F.col("offset") >= F.col("committed_offset"))
    return joined.where(keep).select(*ENVELOPE_COLUMNS)


def publish_to_dump(messages: DataFrame, target: TopicDump) -> DataFrame:
    """Append ``key``/``value`` rows to a file-backed topic; returns all of the topic's messages.

    Partitions, offsets and times are a broker's to give, so they stay null
    here.
    """
    sent = messages.select(F.lit(target.topic).alias("topic"), "key", "value")
    sent.write.mode("append").parquet(target.folder)
    return messages.sparkSession.read.schema(sent.schema).parquet(target.folder)


def publish_to_kafka(messages: DataFrame, target: KafkaTopic) -> None:
    """Send ``key``/``value`` rows to a Kafka topic.

    A send that is not acknowledged within the delivery timeout fails its
    task, and Spark retries the task, so no reading is silently lost; the
    idempotent producer keeps retries from writing a message twice.
    """
    writer = (
        messages.select("key", "value")
        .write.format("kafka")
        .option("kafka.bootstrap.servers", target.bootstrap_servers)
        .option("topic", target.topic)
        .option("kafka.delivery.timeout.ms", str(DELIVERY_TIMEOUT_MS))
        .option("kafka.request.timeout.ms", str(DELIVERY_TIMEOUT_MS))
        .option("kafka.max.block.ms", str(QUEUE_WAIT_MS))
        .option("kafka.enable.idempotence", "true")
    )
    for k, v in target.options.items():
        writer = writer.option(k, v)
    writer.save()
