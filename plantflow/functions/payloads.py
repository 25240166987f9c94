"""Spark column functions over message payloads.

The Avro codec runs on executors inside Arrow-batched UDFs: each call gets a
whole Arrow batch of payloads and handles it with NumPy, never row by row.
The codec module is shipped by value with the UDF, so executors need only
NumPy and PyArrow, not this package on their path.

Text checks (UTF-8 triage) and unit-id checks are built-in Spark
expressions and stay inside whole-stage code generation.
"""

from __future__ import annotations

import functools

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plantflow.functions import avro
from plantflow.kinds import Kind

cloudpickle.register_pickle_by_value(avro)

STATUS_OK = "ok"
STATUS_TRAILING = "trailing"
STATUS_UNREADABLE = "unreadable"
STATUS_NULL = "null"


@functools.lru_cache(maxsize=None)
def _read_udf(measures: tuple[str, ...]):
    fields = [
        T.StructField("status", T.ByteType()),
        T.StructField("payload_bytes", T.IntegerType()),
        T.StructField("trailing_bytes", T.IntegerType()),
        T.StructField("uuid", T.BinaryType()),
        T.StructField("timestamp", T.LongType()),
    ] + [T.StructField(m, T.FloatType()) for m in measures]
    names = [f.name for f in fields]
    n_floats = len(measures)
    read_records = avro.read_records

    def read(values: pa.Array) -> pa.Array:
        r = read_records(values, n_floats)
        ok, valid = r["ok"], r["valid"]
        cols = [
            pa.array(r["status"], pa.int8()),
            pa.array(r["payload_bytes"].astype("int32"), pa.int32(), mask=~valid),
            pa.array(r["trailing_bytes"].astype("int32"), pa.int32(), mask=~ok),
            r["uuid"],
            pa.array(r["timestamp"], pa.int64(), mask=~ok),
        ]
        floats = r["floats"]
        for i in range(n_floats):
            cols.append(pa.array(floats[:, i], pa.float32(), mask=~ok))
        return pa.StructArray.from_arrays(cols, names=names)

    udf = F.arrow_udf(read, T.StructType(fields))
    # Nondeterministic so that the optimizer never copies the call into a
    # filter above it: every payload is read exactly once.
    return udf.asNondeterministic()


def read_payload(value: Column, measures: list[str] | tuple[str, ...]) -> Column:
    """Read each payload as a record of ``uuid``, ``timestamp`` and ``measures``.

    Returns a struct with a numeric ``status`` code, ``payload_bytes``,
    ``trailing_bytes``, ``uuid`` (bytes), ``timestamp`` and the measures as
    floats. Alias it in its own ``select`` and expand the fields in the next
    one, so that the read runs once per row.
    """
    return _read_udf(tuple(measures))(value)


def status_name(code: Column) -> Column:
    """Name of a read outcome code."""
    return (
        F.when(code == avro.OK, F.lit(STATUS_OK))
        .when(code == avro.TRAILING, F.lit(STATUS_TRAILING))
        .when(code == avro.UNREADABLE, F.lit(STATUS_UNREADABLE))
        .otherwise(F.lit(STATUS_NULL))
    )


@functools.lru_cache(maxsize=None)
def _write_udf(n_measures: int):
    write_records = avro.write_records

    def write(uuid: pa.Array, timestamp: pa.Array, *measures: pa.Array) -> pa.Array:
        return write_records(uuid, timestamp, list(measures))

    return F.arrow_udf(write, T.BinaryType())


def write_payload(kind: Kind, uuid: Column, timestamp: Column, measures: list[Column]) -> Column:
    """The bare Avro datum of a reading, measures narrowed to 32-bit floats."""
    if len(measures) != kind.n_measures:
        raise ValueError(f"{kind.record} has {kind.n_measures} measures, got {len(measures)}")
    return _write_udf(kind.n_measures)(
        uuid.cast("string"), timestamp.cast("bigint"), *[m.cast("double") for m in measures]
    )


def utf8_status(value: Column) -> Column:
    """'null', 'invalid' or 'text' for a payload meant to be UTF-8 text."""
    as_text = value.cast("string")
    return (
        F.when(value.isNull(), F.lit("null"))
        .when(F.is_valid_utf8(as_text), F.lit("text"))
        .otherwise(F.lit("invalid"))
    )


def utf8_text(value: Column) -> Column:
    """The payload as text when it is well-formed UTF-8, else null."""
    return F.try_validate_utf8(value.cast("string"))


# A canonical unit id: 36 characters, lower-case hex groups 8-4-4-4-12,
# version digit 4, variant digit 8, 9, a or b.
CANONICAL_UUID_PATTERN = r"^[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}$"


def is_canonical_uuid(uuid: Column) -> Column:
    """True when the id is a canonical lower-case version-4 UUID, compared as is."""
    return F.coalesce(
        (F.length(uuid) == 36) & uuid.rlike(CANONICAL_UUID_PATTERN), F.lit(False)
    )


def broker_millis(ts: Column) -> Column:
    """A timestamp as whole milliseconds since the epoch, microseconds truncated."""
    return F.unix_millis(ts)
