"""Batch ingestion jobs over the reading topics.

Each job reads a topic dump in a plant folder and returns a DataFrame. The
per-kind jobs share one implementation and differ only in the ``Kind``.
All are narrow (no shuffle) except the key reductions, which shuffle once
on the full ``(uuid, timestamp)`` key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantflow.functions.payloads import utf8_status, utf8_text, write_payload
from plantflow.kinds import DISTILLATION, HEAT_EXCHANGER, KINDS, Kind
from plantflow.operators import keyed, readings
from plantflow.plans.plant import Plant
from plantflow.sources.topics import message_keys as _message_keys


# --- decode ---------------------------------------------------------------

def decode_topic(spark: SparkSession, tables_dir: str, kind: Kind, strict: bool = False) -> DataFrame:
    """Every message as a flat typed reading with its position.

    A null or unreadable payload gives null reading columns; with ``strict``
    an unreadable one fails the job instead.
    """
    decoded = readings.decode(Plant(spark, tables_dir).messages(kind), kind, on_unreadable="fail" if strict else "null")
    return decoded.select("partition", "offset", "key", "uuid", "timestamp", *kind.measure_names)


def hx_decode(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    """Decode every heat-exchanger message into a flat reading, keeping its position."""
    return decode_topic(spark, tables_dir, HEAT_EXCHANGER, strict)


def distillation_decode(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    """Decode every distillation message into a flat reading, keeping its position."""
    return decode_topic(spark, tables_dir, DISTILLATION, strict)


def message_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Heat-exchanger message keys as text, with the payload; broker columns dropped."""
    return _message_keys(Plant(spark, tables_dir).messages(HEAT_EXCHANGER))


# --- conform and required fields --------------------------------------------

def conform_topic(spark: SparkSession, tables_dir: str, kind: Kind) -> DataFrame:
    return readings.conform(readings.decode(Plant(spark, tables_dir).messages(kind), kind), kind)


def hx_conform(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readable heat-exchanger readings in the stored shape (key dropped, measures as double)."""
    return conform_topic(spark, tables_dir, HEAT_EXCHANGER)


def distillation_conform(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readable distillation readings in the stored shape (key dropped, measures as double)."""
    return conform_topic(spark, tables_dir, DISTILLATION)


def required_fields_split(spark: SparkSession, tables_dir: str, kind: Kind) -> tuple[DataFrame, DataFrame]:
    """(passed, rejected) messages of a topic under the table's NOT NULL rules."""
    return readings.split_required(readings.decode(Plant(spark, tables_dir).messages(kind), kind), kind)


def hx_required_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Heat-exchanger readings with every field present; rejects via ``required_fields_split``."""
    return required_fields_split(spark, tables_dir, HEAT_EXCHANGER)[0]


def distillation_required_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distillation readings with every field present; rejects via ``required_fields_split``."""
    return required_fields_split(spark, tables_dir, DISTILLATION)[0]


# --- one reading per key ------------------------------------------------------

def unique_readings(spark: SparkSession, tables_dir: str, kind: Kind) -> DataFrame:
    """One valid reading per (uuid, timestamp), from its earliest arrival."""
    valid = readings.valid_readings(Plant(spark, tables_dir).messages(kind), kind)
    widened = valid.select("uuid", "timestamp", *readings.widen(kind), *keyed.ARRIVAL)
    first = keyed.earliest_arrival(widened, kind.measure_names)
    return first.select("uuid", "timestamp", *kind.measure_names, "partition", "offset")


def hx_unique_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One heat-exchanger reading per key, first arrival wins."""
    return unique_readings(spark, tables_dir, HEAT_EXCHANGER)


def distillation_unique_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One distillation reading per key, first arrival wins."""
    return unique_readings(spark, tables_dir, DISTILLATION)


def new_readings(spark: SparkSession, tables_dir: str, kind: Kind) -> DataFrame:
    """Unique readings whose key the stored table does not hold yet."""
    unique = unique_readings(spark, tables_dir, kind)
    return keyed.exclude_stored(unique, Plant(spark, tables_dir).stored(kind))


def hx_new_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Heat-exchanger readings not yet in heat_exchanger_data."""
    return new_readings(spark, tables_dir, HEAT_EXCHANGER)


def distillation_new_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distillation readings not yet in distillation_column_data."""
    return new_readings(spark, tables_dir, DISTILLATION)


# --- payload checks -----------------------------------------------------------

def payload_check(spark: SparkSession, tables_dir: str, kind: Kind) -> DataFrame:
    """Outcome of reading every payload, without failing: null, unreadable, trailing or ok."""
    decoded = readings.decode(Plant(spark, tables_dir).messages(kind), kind)
    return decoded.select("partition", "offset", "status", "payload_bytes", "trailing_bytes")


def hx_payload_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check every heat-exchanger payload."""
    return payload_check(spark, tables_dir, HEAT_EXCHANGER)


def distillation_payload_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check every distillation payload."""
    return payload_check(spark, tables_dir, DISTILLATION)


def misrouted_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payloads that read exactly as the other kind's record: sent to the wrong topic."""
    plant = Plant(spark, tables_dir)
    parts = []
    for kind in KINDS:
        other = next(k for k in KINDS if k is not kind)
        as_other = readings.decode(plant.messages(kind), other)
        parts.append(
            as_other.where(F.col("status") == "ok").select(
                "topic", "partition", "offset", "uuid", "timestamp"
            )
        )
    return parts[0].unionByName(parts[1])


def payload_triage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classify every text-topic payload as UTF-8 text, invalid bytes or null."""
    msgs = Plant(spark, tables_dir).text_messages()
    return msgs.select(
        "partition",
        "offset",
        utf8_status(F.col("value")).alias("status"),
        utf8_text(F.col("value")).alias("text"),
    )


# --- encode -------------------------------------------------------------------

def encode_rows(rows: DataFrame, kind: Kind) -> DataFrame:
    """Each stored row with its bare Avro datum."""
    value = write_payload(kind, F.col("uuid"), F.col("timestamp"), [F.col(m) for m in kind.measure_names])
    return rows.select("uuid", "timestamp", value.alias("value"))


def hx_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every heat_exchanger_data row as the datum hx-topic carries."""
    return encode_rows(Plant(spark, tables_dir).stored(HEAT_EXCHANGER), HEAT_EXCHANGER)


def distillation_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every distillation_column_data row as the datum distillation-topic carries."""
    return encode_rows(Plant(spark, tables_dir).stored(DISTILLATION), DISTILLATION)


# --- reference SQL (DuckDB, tables registered as views under their names) ------

MESSAGE_KEYS_SQL = """
SELECT decode("key") AS "key", "value" FROM hx_messages
"""


def _float_sql(first_byte: str) -> str:
    """A little-endian IEEE float from four list bytes, exactly, as DOUBLE."""
    b = first_byte
    bits = f"(b[{b}]::BIGINT + b[{b} + 1] * 256 + b[{b} + 2] * 65536 + b[{b} + 3]::BIGINT * 16777216)"
    sign = f"(CASE WHEN {bits} >= 2147483648 THEN -1.0::DOUBLE ELSE 1.0::DOUBLE END)"
    exp = f"(({bits} // 8388608) % 256)"
    mant = f"({bits} % 8388608)"
    return (
        f"CASE WHEN {exp} = 255 AND {mant} = 0 THEN {sign} * 'inf'::DOUBLE "
        f"WHEN {exp} = 255 THEN 'nan'::DOUBLE "
        f"WHEN {exp} = 0 THEN {sign} * {mant}::DOUBLE * pow(2.0, -149) "
        f"ELSE {sign} * (8388608 + {mant})::DOUBLE * pow(2.0, {exp} - 150) END"
    )


def _zigzag_sql(u: str) -> str:
    return f"(CASE WHEN {u} % 2 = 0 THEN {u} // 2 ELSE -({u} // 2) - 1 END)"


def decoded_messages_sql(table: str, measures: list[str]) -> str:
    """DuckDB SQL reading every payload of a topic dump as a record with ``measures``.

    Columns: topic, partition, offset, broker_time, key (text), payload_bytes,
    status, trailing_bytes, uuid, ts, float_hex (the floats' bytes) and the
    measures as exact doubles; reading columns are null unless the record reads.
    """
    n = len(measures)
    floats = ",\n       ".join(
        f"CASE WHEN readable THEN {_float_sql(f'e2 + {1 + 4 * i}')} END AS {m}" for i, m in enumerate(measures)
    )
    two64 = "18446744073709551616"
    return f"""
SELECT topic, "partition", "offset", "timestamp" AS broker_time, decode("key") AS "key", payload_bytes,
       CASE WHEN h IS NULL THEN 'null' WHEN NOT readable THEN 'unreadable'
            WHEN payload_bytes > e2 + {4 * n} THEN 'trailing' ELSE 'ok' END AS status,
       CASE WHEN readable THEN payload_bytes - (e2 + {4 * n}) END AS trailing_bytes,
       CASE WHEN readable THEN decode(unhex(substr(h, 2 * e1 + 1, 2 * id_len))) END AS uuid,
       CASE WHEN readable THEN ts END AS ts,
       CASE WHEN readable THEN substr(h, 2 * e2 + 1, {8 * n}) END AS float_hex,
       {floats}
FROM (
  SELECT *, coalesce(ok1 AND e2 IS NOT NULL AND e2 + {4 * n} <= payload_bytes, false) AS readable,
         CASE WHEN e2 IS NOT NULL THEN {_zigzag_sql(f"(list_sum(list_transform(range(s2, e2 + 1), lambda j: (b[j] & 127)::HUGEINT << (7 * (j - s2)))) % {two64})")}::BIGINT END AS ts
  FROM (
    SELECT *, CASE WHEN ok1 THEN list_filter(range(s2, least(s2 + 10, payload_bytes + 1)), lambda k: b[k] < 128)[1] END AS e2
    FROM (
      SELECT *, coalesce(e1 IS NOT NULL AND id_len >= 0 AND id_len <= payload_bytes - e1, false) AS ok1,
             CASE WHEN id_len >= 0 AND id_len <= payload_bytes - e1 THEN e1 + id_len + 1 END AS s2
      FROM (
        SELECT *, {_zigzag_sql(f"(list_sum(list_transform(range(1, e1 + 1), lambda j: (b[j] & 127)::HUGEINT << (7 * (j - 1)))) % {two64})")}::BIGINT AS id_len
        FROM (
          SELECT *, list_filter(range(1, least(11, payload_bytes + 1)), lambda k: b[k] < 128)[1] AS e1
          FROM (
            SELECT *, list_transform(range(payload_bytes), lambda i: ('0x' || substr(h, 2 * i + 1, 2))::INTEGER) AS b
            FROM (SELECT *, hex("value") AS h, octet_length("value") AS payload_bytes FROM {table}) AS s0
          ) AS s1
        ) AS s2
      ) AS s3
    ) AS s4
  ) AS s5
) AS s6
"""


def valid_readings_sql(kind: Kind) -> str:
    """DuckDB SQL: the readable records of a kind's topic dump (no field can be null once read)."""
    return (
        f"SELECT * FROM ({decoded_messages_sql(kind.messages_table, kind.measure_names)}) AS d "
        "WHERE status IN ('ok', 'trailing')"
    )


def _first_per_key_sql(kind: Kind, order: str) -> str:
    return f"""
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY uuid, ts ORDER BY {order}) AS rn
  FROM ({valid_readings_sql(kind)}) AS v) AS r
WHERE rn = 1
"""


def unique_readings_sql(kind: Kind) -> str:
    ms = ", ".join(kind.measure_names)
    first = _first_per_key_sql(kind, 'broker_time, "partition", "offset"')
    return f'SELECT uuid, ts AS "timestamp", {ms}, "partition", "offset" FROM ({first}) AS f'


def new_readings_sql(kind: Kind) -> str:
    return f"""
SELECT u.* FROM ({unique_readings_sql(kind)}) AS u
WHERE NOT EXISTS (SELECT 1 FROM {kind.table} AS s WHERE s.uuid = u.uuid AND s."timestamp" = u."timestamp")
"""


def payload_check_sql(kind: Kind) -> str:
    return (
        'SELECT "partition", "offset", status, payload_bytes, trailing_bytes '
        f"FROM ({decoded_messages_sql(kind.messages_table, kind.measure_names)}) AS d"
    )


def conform_sql(kind: Kind) -> str:
    ms = ", ".join(kind.measure_names)
    return f'SELECT "partition", "offset", uuid, ts AS "timestamp", {ms} FROM ({valid_readings_sql(kind)}) AS v'


def misrouted_payloads_sql() -> str:
    parts = []
    for kind in KINDS:
        other = next(k for k in KINDS if k is not kind)
        decoded = decoded_messages_sql(kind.messages_table, other.measure_names)
        parts.append(f"""SELECT topic, "partition", "offset", uuid, ts AS "timestamp" FROM ({decoded}) AS d WHERE status = 'ok'""")
    return "\nUNION ALL\n".join(parts)


HX_PAYLOAD_CHECK_SQL = payload_check_sql(HEAT_EXCHANGER)
DISTILLATION_PAYLOAD_CHECK_SQL = payload_check_sql(DISTILLATION)
HX_CONFORM_SQL = conform_sql(HEAT_EXCHANGER)
DISTILLATION_CONFORM_SQL = conform_sql(DISTILLATION)
# No field of a readable record can be null, so the readings that pass the
# NOT NULL rules are exactly the readable ones.
HX_REQUIRED_FIELDS_SQL = HX_CONFORM_SQL
DISTILLATION_REQUIRED_FIELDS_SQL = DISTILLATION_CONFORM_SQL
HX_UNIQUE_READINGS_SQL = unique_readings_sql(HEAT_EXCHANGER)
DISTILLATION_UNIQUE_READINGS_SQL = unique_readings_sql(DISTILLATION)
HX_NEW_READINGS_SQL = new_readings_sql(HEAT_EXCHANGER)
DISTILLATION_NEW_READINGS_SQL = new_readings_sql(DISTILLATION)
MISROUTED_PAYLOADS_SQL = misrouted_payloads_sql()


# DuckDB's decode rejects overlong forms, surrogates, code points above
# U+10FFFF and cut sequences, as well-formed UTF-8 requires.
PAYLOAD_TRIAGE_SQL = """
SELECT "partition", "offset",
       CASE WHEN "value" IS NULL THEN 'null' WHEN TRY(decode("value")) IS NULL THEN 'invalid' ELSE 'text' END AS status,
       TRY(decode("value")) AS text
FROM text_messages
"""


def _varint_hex_sql(u: str) -> str:
    """Hex of the varint of an unsigned value ``u`` (HUGEINT below 2**64)."""
    width = f"(1 + len(list_filter(range(1, 10), lambda k: {u} >= (1::HUGEINT << (7 * k)))))"
    return (
        f"array_to_string(list_transform(range({width}), lambda i: printf('%02X', "
        f"((({u}) >> (7 * i)) & 127)::INTEGER + CASE WHEN i < {width} - 1 THEN 128 ELSE 0 END)), '')"
    )


def _float_hex_sql(x: str) -> str:
    """Little-endian hex of a double narrowed to the nearest float (NaN as 0x7FC00000)."""
    f = f"({x})::FLOAT::DOUBLE"
    a = f"abs({f})"
    e0 = f"floor(log2({a}))::INTEGER"
    e = (
        f"(CASE WHEN pow(2.0, {e0}) > {a} THEN {e0} - 1 "
        f"WHEN pow(2.0, {e0} + 1) <= {a} THEN {e0} + 1 ELSE {e0} END)"
    )
    sign = f"(CASE WHEN {f} < 0 OR CAST({f} AS VARCHAR) LIKE '-%' THEN 2147483648 ELSE 0 END)"
    bits = (
        f"(CASE WHEN CAST({f} AS VARCHAR) IN ('nan', '-nan') THEN 2143289344 "
        f"WHEN isinf({f}) THEN {sign} + 2139095040 "
        f"WHEN {a} = 0 THEN {sign} "
        f"WHEN {e} < -126 THEN {sign} + ({a} / pow(2.0, -149))::BIGINT "
        f"ELSE {sign} + ({e} + 127)::BIGINT * 8388608 + (({a} / pow(2.0, {e}) - 1.0) * 8388608)::BIGINT END)"
    )
    h = f"printf('%08X', {bits}::BIGINT)"
    return f"(substr({h}, 7, 2) || substr({h}, 5, 2) || substr({h}, 3, 2) || substr({h}, 1, 2))"


def encode_sql(kind: Kind) -> str:
    """DuckDB SQL: each stored row of a kind with its bare Avro datum."""
    ts = '"timestamp"'
    zigzag = f"(CASE WHEN {ts} >= 0 THEN 2 * {ts}::HUGEINT ELSE -2 * {ts}::HUGEINT - 1 END)"
    parts = [
        _varint_hex_sql("(2 * octet_length(encode(uuid))::HUGEINT)"),
        "hex(encode(uuid))",
        _varint_hex_sql(zigzag),
        *[_float_hex_sql(m) for m in kind.measure_names],
    ]
    return f'SELECT uuid, {ts}, unhex({" || ".join(parts)}) AS "value" FROM {kind.table}'


HX_ENCODE_SQL = encode_sql(HEAT_EXCHANGER)
DISTILLATION_ENCODE_SQL = encode_sql(DISTILLATION)
