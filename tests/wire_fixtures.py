"""Builders for small broker records used by the tests.

Every device, product and message below is made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from devpulse.sources.wire import WIRE_FIELDS

UTC = dt.timezone.utc


def zigzag_varint(n: int) -> bytes:
    z = (n << 1) ^ (n >> 63)
    z &= (1 << 64) - 1
    out = bytearray()
    while True:
        b = z & 0x7F
        z >>= 7
        if z:
            out.append(b | 0x80)
        else:
            out.append(b)
            return bytes(out)


def encode_message(**fields) -> bytes:
    """Encode a wire message; fields not given are null."""
    out = bytearray()
    for name in WIRE_FIELDS:
        value = fields.get(name)
        if value is None:
            out += b"\x00"
        else:
            raw = value.encode("utf-8")
            out += b"\x02" + zigzag_varint(len(raw)) + raw
    return bytes(out)


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


PAYLOAD_SCHEMA = ("topic string, part_no int, msg_offset bigint, arrival_ts timestamp, "
                  "msg_key binary, value binary")


def payload_row(offset: int, arrival: str, value: bytes | None, topic: str = "t", part: int = 0):
    return (topic, part, offset, ts(arrival), None, value)


def event_payloads(spark, rows):
    """Payload DataFrame from (offset, arrival, device, product, type, dateTime[, extra]) rows."""
    out = []
    for r in rows:
        offset, arrival, device, product, dtype, when = r[:6]
        extra = r[6] if len(r) > 6 else {}
        value = encode_message(deviceId=device, productKey=product, dataType=dtype,
                               dateTime=when, **extra)
        out.append(payload_row(offset, arrival, value))
    return spark.createDataFrame(out, PAYLOAD_SCHEMA)
