"""How near a foreground map and a hand-drawn trace come to each other, in voxels."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxelspark.operators.cubes import CUBE, Cube, in_cubes
from voxelspark.operators.volume import VOXEL
from voxelspark.session import ship_package

SIDE = 64
FAR = 1 << 20
COUNTS = ["predicted", "predicted_near", "traced", "traced_near"]


def squared_distances(held: np.ndarray, reach: int) -> np.ndarray:
    """For each cell, the squared distance to the nearest held one, exact up to ``reach``.

    The nearest one in a cell's line is found first, then the nearest in its plane from
    those lines, then in the whole block from the planes.
    """
    nearest = np.where(held, 0, FAR)
    for axis in range(held.ndim):
        lines = np.moveaxis(nearest, axis, 0)
        found = lines.copy()
        for step in range(1, min(reach, len(lines) - 1) + 1):
            np.minimum(found[step:], lines[:-step] + step * step, out=found[step:])
            np.minimum(found[:-step], lines[step:] + step * step, out=found[:-step])
        nearest = np.moveaxis(found, 0, axis)
    return nearest


def distance_scores(scored: DataFrame, trace: DataFrame, farthest: int = 5) -> DataFrame:
    """Precision and recall of the vote for each scan and tolerance from 0 to ``farthest``.

    ``scored`` has a ``vote`` for each voxel of the map, ``trace`` the current ``label`` of each
    marked voxel.  A predicted voxel is right when a traced position lies within the
    tolerance, mapped or not; a traced voxel of the map is found when a predicted one does.
    """
    ship_package(scored.sparkSession)
    traced = trace.where("label = 1").select(*VOXEL, F.lit(True).alias("traced"))
    both = scored.select(*VOXEL, (F.col("vote") == 1).alias("predicted"), F.lit(True).alias("mapped")).join(traced, VOXEL, "full")
    marked = both.na.fill(False, ["predicted", "mapped", "traced"]).where("predicted OR traced")

    nothing = pa.schema(
        [("scan_id", pa.int64()), ("tolerance", pa.int32()), *((c, pa.int64()) for c in COUNTS)]).empty_table()

    def measure(key: tuple, rows: pa.Table) -> pa.Table:
        scan, *place = (k.as_py() for k in key)
        cube = Cube(place, *(rows.column(axis).to_numpy() for axis in "xyz"), SIDE, farthest)
        if not cube.core.any():
            return nothing
        # Nothing lies outside the voxels' own box, so no distance is needed there.
        box = tuple(slice(axis.min(), axis.max() + 1) for axis in cube.at)
        at = tuple(axis - axis.min() for axis in cube.at)
        predicted, on_trace, mapped = (rows.column(c).to_numpy() for c in ("predicted", "traced", "mapped"))
        columns = []
        for these, others in ((predicted, on_trace), (on_trace & mapped, predicted)):
            apart = squared_distances(cube.block(others, False)[box], farthest)[at][these & cube.core]
            columns += [np.full(farthest + 1, len(apart)), (apart <= np.arange(farthest + 1)[:, None] ** 2).sum(1)]
        return pa.table([np.full(farthest + 1, scan), np.arange(farthest + 1, dtype=np.int32), *columns], ["scan_id", "tolerance", *COUNTS])

    # Few voxels are marked, but a cube of them takes long: with a number given, Spark doesn't merge these partitions.
    tasks = int(scored.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = in_cubes(marked, SIDE, farthest).repartition(tasks, *CUBE).groupBy(*CUBE).applyInArrow(
        measure, "scan_id bigint, tolerance int, " + ", ".join(f"{c} bigint" for c in COUNTS))
    counts = counts.groupBy("scan_id", "tolerance").agg(*[F.sum(c).alias(c) for c in COUNTS])
    scans = scored.select("scan_id").distinct().withColumn("tolerance", F.explode(F.sequence(F.lit(0), F.lit(farthest))))
    share = lambda near, all_: F.when(F.col(all_) > 0, F.col(near) / F.col(all_))
    return scans.join(counts, ["scan_id", "tolerance"], "left").na.fill(0, COUNTS).select(
        "scan_id", "tolerance", *COUNTS, share("predicted_near", "predicted").alias("precision"),
        share("traced_near", "traced").alias("recall"))
