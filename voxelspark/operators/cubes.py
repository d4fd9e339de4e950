"""Cut scans into cubes with a margin, for work on a voxel's surroundings."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CUBE = ["scan_id", "cube_x", "cube_y", "cube_z"]


def in_cubes(voxels: DataFrame, side: int, margin: int) -> DataFrame:
    """Every voxel once for each cube that holds it in its core or margin, with the columns of ``CUBE``."""
    for axis in "xyz":
        first, last = (F.floor((F.col(axis) + by) / side) for by in (-margin, margin))
        voxels = voxels.withColumn(f"cube_{axis}", F.explode(F.sequence(first, last)))
    return voxels


class Cube:
    """One cube's voxels as dense blocks, which also hold the margin."""

    def __init__(self, place: Sequence[int], x: np.ndarray, y: np.ndarray, z: np.ndarray, side: int, margin: int):
        low = [side * p - margin for p in place]
        self.shape = (side + 2 * margin,) * 3
        self.at = tuple(axis.astype(np.int64) - start for axis, start in zip((x, y, z), low, strict=True))
        self.core = np.all([(axis >= margin) & (axis < margin + side) for axis in self.at], axis=0)

    def block(self, values: np.ndarray, empty: float | bool) -> np.ndarray:
        block = np.full(self.shape, empty, values.dtype)
        block[self.at] = values
        return block
