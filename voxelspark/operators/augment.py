"""Symmetry augmentation of foreground patches.

Foreground is rare (about 0.5%), so every foreground patch is also used in its
seven other symmetries.  One ``explode`` of a label-dependent list of variant
numbers does this in a single narrow pass; each variant then gathers its
pixels through its permutation.  No union of eight scans, no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxelspark.functions.geometry import VARIANTS, all_permutations, gather
from voxelspark.sources.patch_lines import DEFAULT_SHAPE, PatchShape


def augment_foreground(
    df: DataFrame,
    shape: PatchShape = DEFAULT_SHAPE,
    pixels_col: str = "pixels",
    label_col: str = "label",
    augment: F.Column | None = None,
) -> DataFrame:
    """Keep every row as ``variant='identity'`` and add seven variants of each
    label-1 row (or of each row where ``augment`` is true and the label is 1).

    Output count = n0 + 8 * n1 over the augmented rows.
    """
    wanted = F.col(label_col) == 1
    if augment is not None:
        wanted = wanted & augment
    last = F.when(wanted, F.lit(len(VARIANTS) - 1)).otherwise(F.lit(0))
    names = F.array(*[F.lit(v) for v in VARIANTS])
    exploded = df.withColumn("_v", F.explode(F.sequence(F.lit(0), last)))
    perm = F.element_at(all_permutations(shape), F.col("_v") + 1)
    pixels = F.when(F.col("_v") == 0, F.col(pixels_col)).otherwise(gather(F.col(pixels_col), perm))
    return (
        exploded.withColumn("variant", F.element_at(names, F.col("_v") + 1))
        .withColumn(pixels_col, pixels)
        .drop("_v")
    )
