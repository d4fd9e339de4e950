"""Alerts on scans that stop arriving before they are complete."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from voxelspark.session import ship_package

ALERTS = "scan_id bigint, since bigint, slices bigint"
STATE = "seen array<int>, last bigint, slices bigint, waiting boolean"


#: Slices of which a task keeps the times before it passes them on.
SLICES_HELD = 500_000


def _slice_times(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The first and last time of each slice in a task's rows, which is all that matters of its voxels."""
    names = ["scan_id", "z", "first", "last"]

    def merged(tables: list[pa.Table]) -> pa.Table:
        found = pa.concat_tables(tables).group_by(names[:2]).aggregate([("first", "min"), ("last", "max")])
        return found.select(["scan_id", "z", "first_min", "last_max"]).rename_columns(names)

    def sent(found: pa.Table) -> Iterator[pa.RecordBatch]:
        for which in names[2:]:
            yield from found.select([*names[:2], which]).rename_columns([*names[:2], "received_at"]).combine_chunks().to_batches()

    held, new, rows = [], [], 0
    for batch in batches:
        times = batch.column("received_at")
        new.append(pa.table([batch.column("scan_id"), batch.column("z"), times, times], names))
        rows += len(batch)
        if rows >= SLICES_HELD:
            held, new, rows = [merged(held + new)], [], 0
            if len(held[0]) >= SLICES_HELD:
                yield from sent(held.pop())
    if held or new:
        yield from sent(merged(held + new))


def stalled_scans(deliveries: DataFrame, volumes: DataFrame, limit_s: int = 3600) -> DataFrame:
    """``scan_id, stalled_since, slices``: an alert whenever an unfinished scan has had no new slice
    for ``limit_s`` seconds.

    ``deliveries`` is a stream of voxels in order of ``received_at``.  An alert comes as soon as
    any row of the stream is newer than the limit allows, by a timer that Spark keeps for
    each scan.  A scan is finished when all slices that ``volumes`` declares (``nz``) have arrived;
    without such a number it never is.  A scan that goes on and stalls again is reported again.
    Times are compared to the millisecond.
    """
    ship_package(deliveries.sparkSession)
    limit = limit_s * 1_000_000

    def follow(key: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        seen, last, slices, waiting = state.get if state.exists else ([], None, 0, False)
        alerts = []
        if state.hasTimedOut:
            alerts.append((last, slices))
            waiting = False
        else:
            rows = pd.concat(parts)
            nz = rows["nz"].iloc[0]
            arrived, seen = rows.groupby("z")["at"].min(), set(seen)
            new = arrived[~arrived.index.isin(list(seen))]
            for at, these in new.groupby(new).groups.items():
                if waiting and at // 1000 > (last + limit) // 1000:
                    alerts.append((last, slices))
                seen |= {int(z) for z in these}
                last, slices = int(at), len(seen)
                waiting = bool(np.isnan(nz)) or not seen.issuperset(range(int(nz)))
            if waiting and rows["at"].max() // 1000 > (last + limit) // 1000:
                alerts.append((last, slices))
                waiting = False
        state.update((sorted(seen), last, slices, waiting))
        if waiting:
            # The watermark is a millisecond behind the newest row.
            state.setTimeoutTimestamp((last + limit) // 1000 - 1)
        yield pd.DataFrame([(key[0], *alert) for alert in alerts], columns=["scan_id", "since", "slices"])

    times = deliveries.select("scan_id", "z", "received_at").mapInArrow(_slice_times, "scan_id bigint, z int, received_at timestamp")
    # Rows at the very time of the newest one so far may still come.
    times = times.withWatermark("received_at", "1 millisecond").join(volumes.select("scan_id", F.col("nz").cast("double").alias("nz")), "scan_id", "left")
    alerts = times.withColumn("at", F.unix_micros("received_at")).groupBy("scan_id").applyInPandasWithState(
        follow, ALERTS, STATE, "append", GroupStateTimeout.EventTimeTimeout)
    return alerts.select("scan_id", F.timestamp_micros("since").alias("stalled_since"), "slices")


def alert_stalled_scans(deliveries: DataFrame, volumes: DataFrame, out: str, checkpoint: str, limit_s: int = 3600) -> str:
    """Append the alerts of :func:`stalled_scans` to the folder ``out``, each once, also after restarts."""
    query = (
        stalled_scans(deliveries, volumes, limit_s).writeStream.format("parquet")
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start(out))
    query.awaitTermination()
    return out
