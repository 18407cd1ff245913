"""Small landings made up for the golden tests."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from keyflow.sources.topics import BINARY_RECORDS, TEXT_RECORDS

T0 = datetime(2026, 3, 2, tzinfo=timezone.utc)


def at(seconds: float) -> datetime:
    return T0 + timedelta(seconds=seconds)


def landing(spark, rows, topic="t", binary=False):
    """rows: (key, value, partition, offset, seconds)."""
    data = [(k, v, topic, p, o, at(s)) for k, v, p, o, s in rows]
    return spark.createDataFrame(data, BINARY_RECORDS if binary else TEXT_RECORDS)
