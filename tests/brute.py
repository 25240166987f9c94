"""Brute-force, row-at-a-time versions of the jobs, written from the Avro
specification, to check the Spark jobs against. Test code only."""

from __future__ import annotations

import math
import struct

import pandas as pd
import pyarrow.parquet as pq

HX = ["tc_in", "tc_out", "th_in", "th_out", "flow_rate", "pressure_drop"]
DIST = ["temperature", "pressure", "reflux_ratio", "bottom_flow_rate", "top_flow_rate"]
MEASURES = {"hx": HX, "distillation": DIST}
TOPIC = {"hx": "hx-topic", "distillation": "distillation-topic"}
MESSAGES = {"hx": "hx_messages", "distillation": "distillation_messages"}
TABLE = {"hx": "heat_exchanger_data", "distillation": "distillation_column_data"}


def read_long(b: bytes, pos: int):
    acc = 0
    for k in range(10):
        if pos >= len(b):
            return None
        byte = b[pos]
        pos += 1
        acc |= (byte & 0x7F) << (7 * k)
        if byte < 0x80:
            acc &= (1 << 64) - 1
            return (acc >> 1) ^ -(acc & 1), pos
    return None


def read_record(b, n_floats: int):
    """(status, trailing, uuid bytes, timestamp, floats) of one payload."""
    if b is None:
        return "null", None, None, None, None
    r = read_long(b, 0)
    if r is None:
        return "unreadable", None, None, None, None
    n, pos = r
    if n < 0 or pos + n > len(b):
        return "unreadable", None, None, None, None
    uuid = bytes(b[pos : pos + n])
    pos += n
    r = read_long(b, pos)
    if r is None:
        return "unreadable", None, None, None, None
    ts, pos = r
    if pos + 4 * n_floats > len(b):
        return "unreadable", None, None, None, None
    floats = struct.unpack(f"<{n_floats}f", bytes(b[pos : pos + 4 * n_floats]))
    rest = len(b) - pos - 4 * n_floats
    return ("ok" if rest == 0 else "trailing"), rest, uuid, ts, floats


def write_long(v: int) -> bytes:
    u = ((v << 1) ^ (v >> 63)) & ((1 << 64) - 1)
    out = bytearray()
    while True:
        if u < 0x80:
            out.append(u)
            return bytes(out)
        out.append((u & 0x7F) | 0x80)
        u >>= 7


def write_record(uuid: str, ts: int, measures) -> bytes:
    raw = uuid.encode("utf-8", "surrogateescape")
    body = write_long(len(raw)) + raw + write_long(ts)
    for m in measures:
        if math.isnan(m):
            body += bytes.fromhex("0000C07F")
        else:
            body += struct.pack("<f", m)
    return body


def messages(folder: str, table: str) -> pd.DataFrame:
    return pq.read_table(f"{folder}/{table}.parquet").to_pandas()


def decoded(folder: str, kind: str, as_kind: str | None = None) -> pd.DataFrame:
    """Every message of a kind's dump with the brute-force read of its payload."""
    m = messages(folder, MESSAGES[kind])
    names = MEASURES[as_kind or kind]
    rows = []
    for rec in m.itertuples(index=False):
        status, rest, uuid, ts, floats = read_record(rec.value, len(names))
        row = {
            "topic": rec.topic,
            "partition": rec.partition,
            "offset": rec.offset,
            "broker_time": rec.timestamp,
            "status": status,
            "payload_bytes": None if rec.value is None else len(rec.value),
            "trailing_bytes": rest,
            "uuid": None if uuid is None else uuid.decode("utf-8", "replace"),
            "uuid_bytes": uuid,
            "timestamp": ts,
        }
        for i, n in enumerate(names):
            row[n] = None if floats is None else floats[i]
        rows.append(row)
    # Python objects, so that null readings stay None and long times stay exact.
    return pd.DataFrame(rows, dtype=object)


def valid(folder: str, kind: str) -> pd.DataFrame:
    d = decoded(folder, kind)
    return d[d.status.isin(["ok", "trailing"])].copy()


def stored(folder: str, kind: str) -> pd.DataFrame:
    return messages(folder, TABLE[kind])


def float_key(v) -> str:
    return "nan" if isinstance(v, float) and math.isnan(v) else repr(float(v))
