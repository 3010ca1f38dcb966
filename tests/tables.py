"""Writing small made-up tables for tests."""

from __future__ import annotations

import datetime as dt
import os
import time

import pyarrow as pa
import pyarrow.parquet as pq

TOPIC_ARROW = pa.schema([
    ("key", pa.binary()), ("value", pa.binary()), ("topic", pa.string()), ("partition", pa.int32()),
    ("offset", pa.int64()), ("timestamp", pa.timestamp("us", tz="UTC")), ("timestampType", pa.int32()),
])


def topic_rows(values: list[bytes | None], topic: str = "t", start: dt.datetime | None = None,
               partition: int = 0, first_offset: int = 0, step_seconds: int = 1) -> pa.Table:
    """A topic table with one record per value, consecutive offsets and broker times."""
    start = start or dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    n = len(values)
    return pa.table({
        "key": pa.array([None] * n, pa.binary()),
        "value": pa.array(values, pa.binary()),
        "topic": [topic] * n,
        "partition": pa.array([partition] * n, pa.int32()),
        "offset": pa.array(range(first_offset, first_offset + n), pa.int64()),
        "timestamp": pa.array([start + dt.timedelta(seconds=i * step_seconds) for i in range(n)],
                              pa.timestamp("us", tz="UTC")),
        "timestampType": pa.array([0] * n, pa.int32()),
    }, schema=TOPIC_ARROW)


def write(table: pa.Table, folder: str, name: str) -> str:
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, f"{name}.parquet")
    pq.write_table(table, path)
    return path


def write_in_order(tables: list[pa.Table], folder: str, prefix: str) -> list[str]:
    """Write files whose modification times follow their order (one stream batch each)."""
    os.makedirs(folder, exist_ok=True)
    paths = []
    base = time.time() - 1000
    for i, table in enumerate(tables):
        path = os.path.join(folder, f"{prefix}-{i:04d}.parquet")
        pq.write_table(table, path)
        os.utime(path, (base + i * 10, base + i * 10))
        paths.append(path)
    return paths
