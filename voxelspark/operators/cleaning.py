"""Even out the brightness of slices and take specks out of scans, before they are classified."""

from __future__ import annotations

from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voxelspark.operators.cubes import CUBE, Cube, in_cubes
from voxelspark.operators.volume import VOXEL, valid_intensity
from voxelspark.session import run_folder, ship_package

SIDE = 24
#: Neighbours that a voxel is judged by at least, and those on either side that may be specks themselves.
FEWEST, SPECKS = 5, 2


def slice_levels(current: DataFrame) -> DataFrame:
    """``scan_id, z, level, scan_level``: the middle half's mean brightness of each slice, and the
    median of these in the scan.

    Equal intensities are counted first, so a slice is put in order by its distinct values only.
    """
    one_slice = Window.partitionBy("scan_id", "z")
    counts = current.where(valid_intensity(F.col("intensity"))).groupBy("scan_id", "z", "intensity").agg(F.count(F.lit(1)).alias("k"))
    upto = F.sum("k").over(one_slice.orderBy("intensity").rowsBetween(Window.unboundedPreceding, 0))
    ranked = counts.withColumns({"upto": upto, "n": F.sum("k").over(one_slice)}).withColumn("cut", F.floor(F.col("n") / 4))
    inner = F.greatest(F.least("upto", F.col("n") - F.col("cut")) - F.greatest(F.col("upto") - F.col("k"), "cut"), F.lit(0))
    levels = ranked.groupBy("scan_id", "z").agg((F.sum(inner * F.col("intensity")) / F.sum(inner)).alias("level"))
    return levels.withColumn("scan_level", F.median("level").over(Window.partitionBy("scan_id")))


def without_specks(values: np.ndarray, around: np.ndarray) -> np.ndarray:
    """``values`` within the range of their neighbours (one row each, NaN for none), but for the
    ``SPECKS`` most extreme on either side; missing ones become the neighbours' median."""
    ordered = np.sort(around, axis=1)  # NaN last
    known = (~np.isnan(around)).sum(1)
    rank = lambda k: np.take_along_axis(ordered, np.clip(k, 0, around.shape[1] - 1)[:, None], 1)[:, 0]
    bounded = np.clip(values, rank(np.full(len(values), SPECKS)), rank(known - 1 - SPECKS))
    median = (rank((known - 1) // 2) + rank(known // 2)) / 2
    return np.where(known < FEWEST, values, np.where(np.isnan(values), median, bounded))


def clean_volume(current: DataFrame) -> DataFrame:
    """``scan_id, x, y, z, levelled, clean`` for the voxels of a current volume.

    ``levelled`` scales each intensity so that its slice is as bright as the scan; those that
    are missing, NaN or not within 0 and 255 become null.  ``clean`` also pulls a voxel that
    stands out from its 26 neighbours back to the third most extreme of them, and fills missing
    ones.  Lines stay, as a voxel of a line has two neighbours on it or more.
    """
    spark = current.sparkSession
    ship_package(spark)
    # Stored, so that Spark sees how few they are and needn't shuffle the voxels to join them.
    levels, path = slice_levels(current), run_folder(spark, "slice_levels")
    levels.write.parquet(path)
    v, level, scan_level = F.col("intensity"), F.col("level"), F.col("scan_level")
    scaled = F.when((level == 0) | (scan_level == 0), v).otherwise(F.least(v * scan_level / F.nullif(level, F.lit(0.0)), F.lit(255.0)))
    levelled = current.select(*VOXEL, "intensity").join(spark.read.schema(levels.schema).parquet(path), ["scan_id", "z"], "left").select(
        *VOXEL, F.when(valid_intensity(v), scaled).alias("levelled"))
    steps = np.array([s for s in product((-1, 0, 1), repeat=3) if any(s)])

    def clean(key: tuple, rows: pa.Table) -> pa.Table:
        values = rows.column("levelled").to_numpy()  # null as NaN
        cube = Cube([k.as_py() for k in key[1:]], *(rows.column(axis).to_numpy() for axis in "xyz"), SIDE, 1)
        block, core = cube.block(values, np.nan), np.flatnonzero(cube.core)
        around = block[tuple(axis[core, None] + step for axis, step in zip(cube.at, steps.T, strict=True))]
        found = pa.array(without_specks(values[core], around), from_pandas=True)
        kept = rows.select([*VOXEL, "levelled"]).take(pa.array(core))
        return kept.append_column("clean", found)

    return in_cubes(levelled, SIDE, 1).groupBy(*CUBE).applyInArrow(
        clean, "scan_id bigint, x int, y int, z int, levelled double, clean double")
