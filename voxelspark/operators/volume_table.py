"""The persistent volume table: one row per voxel, the latest delivery winning.

A :class:`~voxelspark.operators.versioned_table.VersionedTable` whose merge is
:func:`voxelspark.operators.volume.merge_voxels`: the maximum of the winning
delivery and the sum of delivery counts, which is associative and commutative,
so any split of the deliveries into batches, in any order, gives the same
table.  Its parts are blocks of slices, so a new slice of a long scan rewrites
its own block only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voxelspark.operators.versioned_table import VersionedTable, part_name
from voxelspark.operators.volume import VOXEL, merge_voxels

COLUMNS = [*VOXEL, "intensity", "acquired_at", "received_at", "deliveries"]
SLICES_PER_PART = 16
BY_SLICE = ["scan_id", "z", "x", "y"]


def slice_block() -> Column:
    """The part of a voxel: its scan and block of slices."""
    return part_name(F.col("scan_id"), F.floor(F.col("z") / SLICES_PER_PART))


def _as_voxels(batch: DataFrame) -> DataFrame:
    """Raw deliveries as rows of the table, each delivered once; merged voxels stay as they are."""
    return batch if "deliveries" in batch.columns else batch.withColumn("deliveries", F.lit(1).cast("bigint"))


class VolumeTable(VersionedTable):
    def __init__(self, spark: SparkSession, path: str):
        super().__init__(
            spark, path, COLUMNS, merge=merge_voxels, part=slice_block(), range_keys=BY_SLICE, prepare=_as_voxels,
            merges_in_place=True)
