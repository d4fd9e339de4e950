"""Alerts on stalled scans against a plain look at all arrival times, however they are batched."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from voxelspark.streaming import alerts
from voxelspark.streaming.alerts import alert_stalled_scans
from voxelspark.streaming.jobs import SCAN_VOXELS_SCHEMA

LIMIT = 100


def plain_alerts(rows, nz):
    newest, found = max(t for _, _, t in rows), set()
    for scan in {s for s, _, _ in rows}:
        first = {}
        for _, z, t in sorted((r for r in rows if r[0] == scan), key=lambda r: r[2]):
            first.setdefault(z, t)
        for since in set(first.values()):
            held = {z for z, t in first.items() if t <= since}
            finished = nz.get(scan) is not None and held >= set(range(nz[scan]))
            if not finished and newest > since + LIMIT and not any(since < t <= since + LIMIT for t in first.values()):
                found.add((scan, since, len(held)))
    return found


@pytest.mark.parametrize("batches", [1, 4])
def test_alerts(spark, tmp_path, batches):
    draw, rows, nz = random.Random(3), [], {1: 6, 2: 9, 3: None, 5: 3}
    for scan in range(1, 6):
        at = 1000
        for z in range(draw.randrange(4, 8)):
            at += draw.choice((20, 60, 100, 101, 250))
            rows += [(scan, z, at), (scan, z, at), (scan, z, at + 30)]
        rows.append((scan, 0, at + 90))  # sent again
    rows.append((4, 3, 2500))
    rows.sort(key=lambda r: r[2])
    volumes = spark.createDataFrame(list(nz.items()), "scan_id bigint, nz int")
    cuts = [i * len(rows) // batches for i in range(batches + 1)]
    for part, (low, high) in enumerate(zip(cuts, cuts[1:])):
        some = spark.createDataFrame(rows[low:high], "scan_id bigint, z int, t int").coalesce(1).select(
            "scan_id", F.lit(0).alias("x"), F.lit(0).alias("y"), "z", F.lit(1.0).alias("intensity"),
            F.timestamp_seconds("t").alias("acquired_at"), F.timestamp_seconds("t").alias("received_at"))
        some.write.parquet(f"{tmp_path}/in/{part}")
        if part % 2 or part == batches - 1:  # starts anew after every second delivery
            stream = spark.readStream.schema(SCAN_VOXELS_SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{tmp_path}/in/*")
            alert_stalled_scans(stream, volumes, f"{tmp_path}/out", f"{tmp_path}/ck", LIMIT)
            got = [(r.scan_id, r.t, r.slices) for r in spark.read.parquet(f"{tmp_path}/out").select(
                "scan_id", F.unix_seconds("stalled_since").alias("t"), "slices").collect()]
            assert len(got) == len(set(got)) and set(got) == plain_alerts(rows[:high], nz)
    assert len(got) > 5


@pytest.mark.parametrize("held", [3, 500_000])
def test_a_task_passes_on_two_times_of_each_slice(monkeypatch, held):
    monkeypatch.setattr(alerts, "SLICES_HELD", held)
    rows = [(scan, z, 10 * z + i) for i in range(50) for scan in (1, 2) for z in (0, 1)]
    columns = zip(*rows, strict=True)
    table = pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.timestamp("us")), strict=True)], ["scan_id", "z", "received_at"])
    found = pa.Table.from_batches(alerts._slice_times(iter(table.to_batches(max_chunksize=7))))
    times = {}
    for scan, z, at in zip(*(c.to_pylist() for c in found.set_column(2, "at", found["received_at"].cast(pa.int64())).columns), strict=True):
        times.setdefault((scan, z), []).append(at)
    assert {k: (min(v), max(v)) for k, v in times.items()} == {(scan, z): (10 * z, 10 * z + 49) for scan in (1, 2) for z in (0, 1)}
    assert held == 3 or len(found) == 8
