"""Access to one plant data folder: topic dumps, stored tables and commits.

A plant folder holds one Parquet file per table: the topic dumps
(``hx_messages``, ``distillation_messages``, ``text_messages``), the keyed
tables (``heat_exchanger_data``, ``distillation_column_data``) and the
consumer-group commits (``consumer_offsets``).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from plantflow.kinds import CONSUMER_OFFSETS_TABLE, KINDS, TEXT_MESSAGES_TABLE, TEXT_TOPIC, Kind
from plantflow.sources.tables import stored_table_snapshot
from plantflow.sources.topics import TopicDump

COMMITS_SCHEMA = T.StructType(
    [
        T.StructField("group_id", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("committed_offset", T.LongType()),
        T.StructField("commit_time", T.TimestampType()),
    ]
)


@dataclass(frozen=True)
class Plant:
    spark: SparkSession
    folder: str

    @property
    def root(self) -> str:
        return self.folder.rstrip("/")

    def dump(self, kind: Kind) -> TopicDump:
        return TopicDump(self.root, kind.topic, f"{kind.messages_table}.parquet")

    def text_dump(self) -> TopicDump:
        return TopicDump(self.root, TEXT_TOPIC, f"{TEXT_MESSAGES_TABLE}.parquet")

    def dump_for_topic(self, topic: str) -> TopicDump:
        if topic == TEXT_TOPIC:
            return self.text_dump()
        for k in KINDS:
            if k.topic == topic:
                return self.dump(k)
        raise KeyError(f"no dump for topic {topic!r}")

    def messages(self, kind: Kind) -> DataFrame:
        return self.dump(kind).read(self.spark)

    def text_messages(self) -> DataFrame:
        return self.text_dump().read(self.spark)

    def all_messages(self) -> DataFrame:
        """Every message of the three dumps."""
        out = self.text_messages()
        for k in KINDS:
            out = out.unionByName(self.messages(k))
        return out

    def stored(self, kind: Kind) -> DataFrame:
        return stored_table_snapshot(self.spark, self.root, kind)

    def commits(self) -> DataFrame:
        return self.spark.read.schema(COMMITS_SCHEMA).parquet(f"{self.root}/{CONSUMER_OFFSETS_TABLE}.parquet")
