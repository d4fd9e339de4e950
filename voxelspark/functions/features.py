"""Feature expressions: raw, normalised and thresholded intensities.

All are array expressions evaluated in the JVM; ``to_vector`` turns the final
array into an ``ml`` vector for the learners.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column
from pyspark.sql import functions as F

# Intensities at or below this value count as background and become 0.
DEFAULT_THRESHOLD = 20.0
# Intensities are 0-255; normalised features divide by this fixed constant.
INTENSITY_SCALE = 255.0


def thresholded(pixels: Column, threshold: float | Column = DEFAULT_THRESHOLD) -> Column:
    """``v`` where ``v > threshold`` and not NaN, else 0.  Null counts as 0."""
    t = threshold if isinstance(threshold, Column) else F.lit(float(threshold))
    return F.transform(
        pixels, lambda v: F.when((v > t) & ~F.isnan(v), v).otherwise(F.lit(0.0))
    )


def normalized(pixels: Column) -> Column:
    """``v / 255``; no clipping, NaN stays NaN."""
    return F.transform(pixels, lambda v: v / F.lit(INTENSITY_SCALE))


def nonzero_count(values: Column) -> Column:
    return F.size(F.filter(values, lambda v: v != 0)).cast("int")


def nan_count(values: Column) -> Column:
    return F.size(F.filter(values, lambda v: F.isnan(v))).cast("int")


def to_vector(values: Column) -> Column:
    return array_to_vector(values)


def fenced(df, **columns: Column):
    """Add ``columns`` so that each is computed once per row.

    Catalyst inlines deterministic projections into the expressions that use
    them, including the bodies of higher-order functions, where an array
    built from a whole line would then be rebuilt once per element, and it
    pushes filters below them the same way.  A one-row generator
    (``inline`` of a one-element array) is an optimizer fence: its outputs
    are attributes that nothing can be inlined through.
    """
    names = list(columns)
    packed = F.inline(F.array(F.struct(*[columns[n].alias(n) for n in names])))
    keep = [c for c in df.columns if c not in names]
    return df.select(*keep, packed)
