"""Decode reading messages and sort them into valid readings and rejects.

``decode`` turns a DataFrame of raw messages (Kafka's columns) into one row
per message with its position, the read outcome and the flat reading. It is
stateless and narrow: it works unchanged on batches and streams and adds no
shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantflow.functions import avro
from plantflow.functions.payloads import read_payload, status_name
from plantflow.kinds import Kind

# Reasons a message does not become a stored reading, in the order they are checked.
NULL_PAYLOAD = "null_payload"
UNREADABLE = "unreadable"
NULL_FIELD = "null_field"
REPEAT = "repeat"
ALREADY_STORED = "already_stored"
STORED = "stored"
OUTCOMES = (NULL_PAYLOAD, UNREADABLE, NULL_FIELD, REPEAT, ALREADY_STORED, STORED)



def decode(messages: DataFrame, kind: Kind, on_unreadable: str = "null", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per message: position, read outcome and the reading.

    Columns: ``key`` (text, bytes kept as they are), ``topic``,
    ``partition``, ``offset``, ``broker_time``, ``status`` ('ok',
    'trailing', 'unreadable' or 'null'), ``payload_bytes``,
    ``trailing_bytes``, ``uuid``, ``timestamp`` and the kind's measures as
    32-bit floats. Reading columns are null for null and unreadable payloads.

    ``on_unreadable='fail'`` makes any unreadable non-null payload fail the
    job, as a strict Avro decoder does; ``'null'`` keeps going. ``keep`` names
    further message columns to carry along.
    """
    if on_unreadable not in ("fail", "null"):
        raise ValueError("on_unreadable must be 'fail' or 'null'")
    read = messages.select(
        F.col("key").cast("string").alias("key"),
        "topic",
        "partition",
        "offset",
        F.col("timestamp").alias("broker_time"),
        read_payload(F.col("value"), kind.measure_names).alias("_read"),
        *keep,
    )
    code = F.col("_read.status")
    uuid = F.col("_read.uuid").cast("string")
    if on_unreadable == "fail":
        message = F.concat(
            F.lit(f"unreadable {kind.record} payload at "),
            F.coalesce(F.col("topic"), F.lit("?")),
            F.lit(" partition "),
            F.coalesce(F.col("partition").cast("string"), F.lit("?")),
            F.lit(" offset "),
            F.coalesce(F.col("offset").cast("string"), F.lit("?")),
        )
        # A filter, not a projected column, so that no column pruning can skip it.
        check = F.when(code == avro.UNREADABLE, F.raise_error(message)).cast("boolean")
        read = read.where(F.coalesce(check, F.lit(True)))
    return read.select(
        "key",
        "topic",
        "partition",
        "offset",
        "broker_time",
        status_name(code).alias("status"),
        F.col("_read.payload_bytes").alias("payload_bytes"),
        F.col("_read.trailing_bytes").alias("trailing_bytes"),
        uuid.alias("uuid"),
        F.col("_read.timestamp").alias("timestamp"),
        *[F.col(f"_read.{m}").alias(m) for m in kind.measure_names],
        *keep,
    )


def fields_present(kind: Kind) -> Column:
    """True when the reading has every field; NaN is a value, not a gap."""
    cond = F.col("uuid").isNotNull() & F.col("timestamp").isNotNull()
    for m in kind.measure_names:
        cond = cond & F.col(m).isNotNull()
    return cond


def rejection(kind: Kind) -> Column:
    """Why a decoded message cannot be a reading, or null when it can."""
    return (
        F.when(F.col("status") == "null", F.lit(NULL_PAYLOAD))
        .when(F.col("status") == "unreadable", F.lit(UNREADABLE))
        .when(~fields_present(kind), F.lit(NULL_FIELD))
    )


def classify(decoded: DataFrame, kind: Kind) -> DataFrame:
    """Add ``reject``: the first failed check, or null for a valid reading."""
    return decoded.withColumn("reject", rejection(kind))


def valid_readings(messages: DataFrame, kind: Kind) -> DataFrame:
    """Messages whose payload reads as the kind's record with every field present.

    Trailing bytes after the record are ignored, and NaN counts as a value.
    """
    return decode(messages, kind).where(F.col("status").isin("ok", "trailing") & fields_present(kind))


def widen(kind: Kind) -> list[Column]:
    """The measures widened exactly from 32-bit float to double."""
    return [F.col(m).cast("double").alias(m) for m in kind.measure_names]


def conform(decoded: DataFrame, kind: Kind) -> DataFrame:
    """Readable readings in the stored table's shape, with their position.

    Drops the message key and broker columns and widens measures to double.
    """
    return decoded.where(F.col("status").isin("ok", "trailing")).select(
        "partition", "offset", "uuid", "timestamp", *widen(kind)
    )


def split_required(decoded: DataFrame, kind: Kind) -> tuple[DataFrame, DataFrame]:
    """(passed, rejected) by the table's NOT NULL rules.

    Null and unreadable payloads count as readings with every field null.
    Passed rows carry the reading widened to double; rejected rows carry the
    position and the reason.
    """
    classified = classify(decoded, kind)
    passed = classified.where(F.col("reject").isNull()).select(
        "partition", "offset", "uuid", "timestamp", *widen(kind)
    )
    rejected = classified.where(F.col("reject").isNotNull()).select(
        "partition", "offset", F.col("reject").alias("reason")
    )
    return passed, rejected
