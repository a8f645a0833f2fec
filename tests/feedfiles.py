"""Test helper: lay broker records out as Parquet files in broker order, one micro-batch per file."""

from __future__ import annotations

import datetime as dt
import json
import os
import time

from plantpulse.schemas import MESSAGE_SCHEMA


def _stamp(folder: str) -> None:
    """Give the data files rising modification times in name order, so a file stream takes them in order."""
    names = sorted(n for n in os.listdir(folder) if n.endswith(".parquet"))
    base = time.time() - 10 * len(names) - 60
    for i, n in enumerate(names):
        os.utime(os.path.join(folder, n), (base + 10 * i, base + 10 * i))


def split_feed(messages, folder: str, files: int) -> None:
    """Write ``messages`` into ``files`` Parquet files covering consecutive stretches of broker order."""
    (messages.repartitionByRange(files, "timestamp", "partition", "offset")
     .sortWithinPartitions("timestamp", "partition", "offset")
     .write.mode("overwrite").parquet(folder))
    _stamp(folder)


def append_batch(spark, folder: str, rows: list[tuple], index: int) -> None:
    """Write one file of broker records as batch ``index`` (rows: payload dict or text, broker time, offset)."""
    records = []
    for payload, broker_time, offset in rows:
        text = payload if isinstance(payload, str) or payload is None else json.dumps(payload)
        records.append((None, None if text is None else text.encode(), "t", 0, offset, broker_time, 1))
    df = spark.createDataFrame(records, MESSAGE_SCHEMA).coalesce(1)
    tmp = os.path.join(folder, f"_tmp{index}")
    df.write.mode("overwrite").parquet(tmp)
    for n in os.listdir(tmp):
        if n.endswith(".parquet"):
            target = os.path.join(folder, f"batch-{index:04d}.parquet")
            os.replace(os.path.join(tmp, n), target)
            stamp = time.time() - 1000 + index * 10
            os.utime(target, (stamp, stamp))


def reading(device: str, seconds: float, **measures) -> dict:
    t = dt.datetime(2024, 1, 1) + dt.timedelta(seconds=seconds)
    out = {"device_id": device, "timestamp": t.strftime("%Y-%m-%dT%H:%M:%S.%f")[:-3] + "+00:00",
           "temperature": 40.0, "humidity": 50.0, "pressure": 100.0, "vibration": 30.0,
           "simulated_anomaly": False, "reading_id": f"{device}-{seconds}"}
    out.update(measures)
    return out
