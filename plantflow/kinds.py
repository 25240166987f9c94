"""Equipment kinds: one declaration per kind of plant unit.

Every schema the library needs for a kind -- the reading on the wire, the
reading as stored, the table DDL -- is derived from the
single declaration here, so that adding a kind means adding one `Kind`.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class Measure:
    """A 32-bit float measure, with the half-open range the generator draws from."""

    name: str
    low: float
    high: float


@dataclass(frozen=True)
class Kind:
    """One kind of equipment: its topic, its keyed table and its record layout.

    The Avro record is always: ``uuid`` string, ``timestamp`` long (Unix ms),
    then the measures as floats, in the declared order.
    """

    name: str
    record: str
    topic: str
    table: str
    messages_table: str
    measures: tuple[Measure, ...]

    @property
    def measure_names(self) -> list[str]:
        return [m.name for m in self.measures]

    @property
    def n_measures(self) -> int:
        return len(self.measures)

    @property
    def reading_schema(self) -> T.StructType:
        """The reading as carried on the topic: 32-bit float measures."""
        return T.StructType(
            [T.StructField("uuid", T.StringType()), T.StructField("timestamp", T.LongType())]
            + [T.StructField(m, T.FloatType()) for m in self.measure_names]
        )

    @property
    def stored_schema(self) -> T.StructType:
        """The reading as stored in the keyed table: measures widened to double."""
        return T.StructType(
            [
                T.StructField("uuid", T.StringType(), False),
                T.StructField("timestamp", T.LongType(), False),
            ]
            + [T.StructField(m, T.DoubleType(), False) for m in self.measure_names]
        )

    @property
    def stored_columns(self) -> list[str]:
        return ["uuid", "timestamp", *self.measure_names]

    def table_ddl(self, qualified_name: str, location: str | None = None) -> str:
        """``CREATE TABLE IF NOT EXISTS`` for the keyed table, partitioned by UTC day.

        Parquet tables cannot declare a primary key; the load jobs keep
        ``(uuid, timestamp)`` unique and every column non-null themselves.
        """
        cols = ["uuid STRING NOT NULL", "timestamp BIGINT NOT NULL"]
        cols += [f"{m} DOUBLE NOT NULL" for m in self.measure_names]
        cols.append("day BIGINT")
        loc = f" LOCATION '{location}'" if location else ""
        return (
            f"CREATE TABLE IF NOT EXISTS {qualified_name} ({', '.join(cols)}) "
            f"USING parquet PARTITIONED BY (day){loc}"
        )


# Heat exchanger record HeatExchangerData: field order and generator ranges
# (coolant and hot-fluid temperatures in and out in degrees C, flow in m3/h,
# pressure drop in bar).
HEAT_EXCHANGER = Kind(
    name="hx",
    record="HeatExchangerData",
    topic="hx-topic",
    table="heat_exchanger_data",
    messages_table="hx_messages",
    measures=(
        Measure("tc_in", 0.0, 100.0),
        Measure("tc_out", 0.0, 100.0),
        Measure("th_in", 0.0, 100.0),
        Measure("th_out", 0.0, 100.0),
        Measure("flow_rate", 0.0, 10.0),
        Measure("pressure_drop", 0.0, 5.0),
    ),
)

# Distillation column record DistillationColumnData: field order and generator
# ranges (temperature in degrees C, pressure in bar, reflux ratio, bottom and
# top flow in m3/h).
DISTILLATION = Kind(
    name="distillation",
    record="DistillationColumnData",
    topic="distillation-topic",
    table="distillation_column_data",
    messages_table="distillation_messages",
    measures=(
        Measure("temperature", 0.0, 200.0),
        Measure("pressure", 0.0, 10.0),
        Measure("reflux_ratio", 0.0, 1.0),
        Measure("bottom_flow_rate", 0.0, 100.0),
        Measure("top_flow_rate", 0.0, 100.0),
    ),
)

KINDS: tuple[Kind, ...] = (HEAT_EXCHANGER, DISTILLATION)

# The free-text topic that carries status lines and notes.
TEXT_TOPIC = "test-topic"
TEXT_MESSAGES_TABLE = "text_messages"
CONSUMER_OFFSETS_TABLE = "consumer_offsets"


def kind_by_name(name: str) -> Kind:
    for k in KINDS:
        if name in (k.name, k.topic, k.table, k.record):
            return k
    raise KeyError(f"unknown equipment kind: {name!r}")


# Kafka's message columns, as Spark's Kafka source returns them.
ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)
