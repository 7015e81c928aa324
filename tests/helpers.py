"""Helpers for comparing Spark results with the brute-force model."""

from __future__ import annotations

import datetime as dt

from tests import model


def rows(df) -> list[dict]:
    return [r.asDict(recursive=True) for r in df.collect()]


def ms(value) -> int:
    return model.to_ms(value) if isinstance(value, dt.datetime) else value


def keyed(df, *key) -> dict:
    out = {}
    for r in rows(df):
        k = tuple(ms(r[c]) for c in key)
        assert k not in out, f"duplicate key {k}"
        out[k] = r
    return out
