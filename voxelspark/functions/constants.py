"""Integer arrays as plan constants.

``F.lit`` of a Python list makes one literal expression, and one call into
the JVM, per element; a permutation of 3,087 indices or a forest's leaf table
then takes seconds just to build and analyse.  Here each array is sent as one
comma-joined string that Spark splits and casts.  Both steps are foldable, so
the optimizer turns the expression into a single array literal before the
job runs.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def int_array(values: Iterable[int]) -> Column:
    """``array<int>`` constant of ``values``."""
    text = ",".join(str(int(v)) for v in values)
    if not text:
        return F.array().cast("array<int>")
    return F.split(F.lit(text), ",").cast("array<int>")
