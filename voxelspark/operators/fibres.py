"""Join traced voxels into connected fibres.

A scan is cut into cubes.  Voxels of a cube that touch are joined into pieces
there, and pieces of neighbouring cubes are linked where their voxels touch
across a side.  Only these links, far fewer than the voxels, go through the
iterations that find whole fibres, so a fibre may run through any number of cubes.
"""

from __future__ import annotations

from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxelspark.operators.graph import components, least_reached
from voxelspark.operators.volume import VOXEL
from voxelspark.session import ship_package, work_root

#: Side of a cube: at most 262,144 voxels are joined in one task.
SIDE = 64
#: Steps (z, y, x) to the half of a voxel's 26 neighbours that come after it.
AHEAD = [step for step in product((-1, 0, 1), repeat=3) if step > (0, 0, 0)]

PIECES = "scan_id bigint, x int, y int, z int, piece_z int, piece_y int, piece_x int"


def join_touching(z: np.ndarray, y: np.ndarray, x: np.ndarray) -> np.ndarray:
    """For distinct voxels in order of z, y and x, the first one of each one's piece."""
    lowest = [int(axis.min()) - 1 for axis in (z, y, x)]
    width, depth = int(x.max()) - lowest[2] + 2, int(y.max()) - lowest[1] + 2
    place = ((z.astype(np.int64) - lowest[0]) * depth + y - lowest[1]) * width + x - lowest[2]
    links = []
    for up, across, along in AHEAD:
        wanted = place + (up * depth + across) * width + along
        at = np.minimum(np.searchsorted(place, wanted), len(place) - 1)
        touching = np.flatnonzero(place[at] == wanted)
        links.append(np.stack([touching, at[touching]]))
    return least_reached(len(place), np.concatenate(links, axis=1))


def _pieces(cube: pd.DataFrame) -> pd.DataFrame:
    cube = cube.sort_values(["z", "y", "x"], ignore_index=True)
    first = join_touching(*(cube[axis].to_numpy() for axis in "zyx"))
    voxels = cube[VOXEL]
    return voxels.assign(**{f"piece_{axis}": cube[axis].to_numpy()[first] for axis in "zyx"})


def label_fibres(voxels: DataFrame) -> DataFrame:
    """``scan_id, x, y, z, first_x, first_y, first_z`` for distinct foreground voxels.

    Voxels touch when x, y and z each differ by at most 1.  A fibre is named by
    its voxel with the smallest z, then y, then x.
    """
    ship_package(voxels.sparkSession)
    work_root(voxels.sparkSession)
    cube = [F.floor(F.col(axis) / SIDE).alias(f"cube_{axis}") for axis in "xyz"]
    pieces = (
        voxels.select(*VOXEL, *cube).groupBy("scan_id", "cube_x", "cube_y", "cube_z")
        .applyInPandas(_pieces, PIECES)
        .select(*VOXEL, F.struct("scan_id", "piece_z", "piece_y", "piece_x").alias("piece"))
        .checkpoint())

    inner = F.lit(True)
    for axis in "xyz":
        inner &= F.pmod(F.col(axis), F.lit(SIDE)).between(1, SIDE - 2)
    rim = pieces.where(~inner)
    steps = F.array(*[
        F.struct(*[(F.col(axis) + by).alias(axis) for axis, by in zip("zyx", step, strict=True)]) for step in AHEAD])
    beside = rim.select("scan_id", F.col("piece").alias("a"), F.explode(steps).alias("at")).select("scan_id", "at.*", "a")
    links = beside.join(rim.withColumnRenamed("piece", "b"), VOXEL).where("a <> b").select("a", "b").distinct()

    whole = components(links)
    first = F.coalesce("component", "piece")
    return pieces.join(whole, F.col("piece") == F.col("node"), "left").select(
        *VOXEL, *[first[f"piece_{axis}"].alias(f"first_{axis}") for axis in "xyz"])


def measure_fibres(labelled: DataFrame) -> DataFrame:
    """Extent and number of voxels of each fibre."""
    return labelled.groupBy("scan_id", "first_x", "first_y", "first_z").agg(
        F.max("z").alias("last_z"), F.min("x").alias("min_x"), F.max("x").alias("max_x"),
        F.min("y").alias("min_y"), F.max("y").alias("max_y"), F.count(F.lit(1)).alias("voxels"))
