"""Brute-force, row-by-row models of the jobs, used to check the Spark results.

Everything here is plain Python over rows read with pyarrow: a per-record
decoder, dictionaries for grouping and sorted lists for orderings.  It is
deliberately simple and slow, and shares no code with the library.
"""

from __future__ import annotations

import datetime as dt
import re
from collections import defaultdict

import pyarrow.parquet as pq

FIELDS = ("deviceId", "deviceType", "apiKey", "productKey", "dateTime", "curMapType",
          "longitude", "latitude", "direction", "mnc", "lac", "cellid", "messageId",
          "dataType", "onLine", "alarm", "simNum", "version", "body")

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
HOUR = 3_600_000
DAY = 86_400_000


def to_ms(t: dt.datetime) -> int:
    if t.tzinfo is None:
        t = t.replace(tzinfo=dt.timezone.utc)
    return (t - EPOCH) // dt.timedelta(milliseconds=1)


def from_ms(ms: int) -> dt.datetime:
    return EPOCH + dt.timedelta(milliseconds=ms)


def read_rows(folder: str, table: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def decode(value: bytes | None):
    """Per-record decoder: list of 19 values, or None when undecodable."""
    if value is None:
        return None
    pos = 0

    def varint():
        nonlocal pos
        raw, shift = 0, 0
        for _ in range(10):
            if pos >= len(value):
                raise ValueError("truncated")
            b = value[pos]
            pos += 1
            raw |= (b & 0x7F) << shift
            shift += 7
            if not b & 0x80:
                return (raw >> 1) ^ -(raw & 1)
        raise ValueError("varint too long")

    out = []
    try:
        for _ in FIELDS:
            branch = varint()
            if branch == 0:
                out.append(None)
            elif branch == 1:
                n = varint()
                if n < 0 or pos + n > len(value):
                    raise ValueError("bad length")
                out.append(value[pos:pos + n].decode("utf-8"))
                pos += n
            else:
                raise ValueError("bad branch")
    except (ValueError, UnicodeDecodeError):
        return None
    return out


def is_blank(s):
    return s is not None and all(ord(c) <= 0x20 for c in s)


def strict_long(s):
    if s is None or not re.fullmatch(r"[+-]?[0-9]+", s):
        return None
    v = int(s)
    return v if -(1 << 63) <= v < (1 << 63) else None


def records(folder: str) -> list[dict]:
    """Distinct broker records with decoded fields."""
    seen = {}
    for r in read_rows(folder, "payloads"):
        key = (r["topic"], r["part_no"], r["msg_offset"])
        if key in seen:
            continue
        fields = decode(r["value"])
        rec = {"topic": r["topic"], "part_no": r["part_no"], "msg_offset": r["msg_offset"],
               "arrival_ts": r["arrival_ts"], "arrival_ms": to_ms(r["arrival_ts"]),
               "payload_bytes": len(r["value"]) if r["value"] is not None else 0,
               "null_value": r["value"] is None, "decoded": fields is not None}
        for i, name in enumerate(FIELDS):
            rec[name] = fields[i] if fields is not None else None
        seen[key] = rec
    return list(seen.values())


def reject_reason(rec) -> str | None:
    if rec["null_value"]:
        return "null_value"
    if not rec["decoded"]:
        return "undecodable"
    if rec["deviceId"] is None:
        return "missing_device"
    if rec["productKey"] is None:
        return "missing_product"
    if rec["dataType"] is None:
        return "missing_type"
    if rec["dateTime"] is None:
        return "missing_time"
    if not (is_blank(rec["dateTime"]) or strict_long(rec["dateTime"]) is not None):
        return "bad_time"
    return None


def events_from(recs: list[dict]) -> list[dict]:
    out = []
    for rec in recs:
        if reject_reason(rec) is not None:
            continue
        blank = is_blank(rec["dateTime"])
        out.append({
            "topic": rec["topic"], "part_no": rec["part_no"], "msg_offset": rec["msg_offset"],
            "arrival_ts": rec["arrival_ts"], "arrival_ms": rec["arrival_ms"],
            "device_id": rec["deviceId"], "product_key": rec["productKey"],
            "data_type": rec["dataType"],
            "event_ms": rec["arrival_ms"] if blank else strict_long(rec["dateTime"]),
            "payload_bytes": rec["payload_bytes"], "blank_time": blank,
        })
    return out


def order_key(e):
    return (e["arrival_ms"], e["topic"], e["part_no"], e["msg_offset"])


def device_stats(events: list[dict], size_ms: int, offset_ms: int = 0, order=order_key) -> dict:
    """Key (window_start_ms, device, type) -> measures."""
    groups = defaultdict(list)
    for e in events:
        a = e["arrival_ms"]
        ws = a - (a - offset_ms) % size_ms
        groups[(ws, e["device_id"], e["data_type"])].append(e)
    out = {}
    for key, rows in groups.items():
        rows = sorted(rows, key=order)
        prod = next((r["product_key"] for r in rows if r["product_key"] != ""), "")
        first = next((r["event_ms"] for r in rows if r["event_ms"] != 0), 0)
        out[key] = {"window_end_ms": key[0] + size_ms, "product_key": prod, "first_event_ms": first,
                    "last_arrival_ms": max(r["arrival_ms"] for r in rows),
                    "msg_count": len(rows), "traffic_bytes": sum(r["payload_bytes"] for r in rows)}
    return out


def legacy_running(stats: dict, zone_hours: int = 0) -> dict:
    """Row-by-row store model of the legacy running total.

    Returns key (window_start_ms, device, type) -> total.
    """
    by_key = defaultdict(list)
    for (ws, dev, typ), m in stats.items():
        by_key[(m["product_key"], dev)].append((ws, m["last_arrival_ms"], typ, m))
    out = {}
    for (prod, dev), rows in by_key.items():
        rows.sort(key=lambda r: (r[0], r[1], r[2]))
        total, last_end = None, None
        for ws, la, typ, m in rows:
            end = m["window_end_ms"]
            if last_end is not None and end - last_end >= DAY:
                total = None
            local = la + zone_hours * HOUR
            hour = (local // HOUR) % 24
            minute = (local // 60_000) % 60
            if hour % 12 == 0 and minute < 10:
                total = m["msg_count"]
            else:
                total = (total or 0) + m["msg_count"]
            last_end = end
            out[(ws, dev, typ)] = total
    return out


def local_date(ms: int, zone_hours: int = 8) -> dt.date:
    return (EPOCH + dt.timedelta(milliseconds=ms + zone_hours * HOUR)).date()
