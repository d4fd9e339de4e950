"""Patch symmetries as gathers.

Each transform acts inside every slice and leaves slice order alone.  With
``m = side - 1``, the output cell ``out(s, r, c)`` of each variant reads the
input cell below.  A variant is a fixed permutation of indices, built once in
Python for the patch shape and passed to Spark as an array literal; the gather
``transform(perm, k -> pixels[k])`` then runs inside the JVM.

The eight variants are the symmetries of the square: the identity, three
rotations, a mirror and the mirror followed by each rotation.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from voxelspark.functions.constants import int_array
from voxelspark.sources.patch_lines import DEFAULT_SHAPE, PatchShape

# Source cell (row, column) of output cell (r, c) for each variant, m = side - 1.
SOURCE_CELL: dict[str, Callable[[int, int, int], tuple[int, int]]] = {
    "identity": lambda r, c, m: (r, c),
    "rotate90": lambda r, c, m: (m - c, r),
    "rotate180": lambda r, c, m: (m - r, m - c),
    "rotate270": lambda r, c, m: (c, m - r),
    "mirror": lambda r, c, m: (m - r, c),
    "mirror_rotate90": lambda r, c, m: (c, r),
    "mirror_rotate180": lambda r, c, m: (r, m - c),
    "mirror_rotate270": lambda r, c, m: (m - c, m - r),
}

VARIANTS = tuple(SOURCE_CELL)


def permutation(variant: str, shape: PatchShape = DEFAULT_SHAPE) -> list[int]:
    """0-based source index of every output index, slice by slice."""
    rule = SOURCE_CELL[variant]
    n, m = shape.side, shape.side - 1
    perm = []
    for s in range(shape.depth):
        for r in range(n):
            for c in range(n):
                sr, sc = rule(r, c, m)
                perm.append(s * n * n + sr * n + sc)
    return perm


def permutation_literal(variant: str, shape: PatchShape = DEFAULT_SHAPE) -> Column:
    """The permutation as one ``array<int>`` constant."""
    return int_array(permutation(variant, shape))


def gather(pixels: Column, perm: Column) -> Column:
    """``out[i] = pixels[perm[i]]`` (0-based perm)."""
    return F.transform(perm, lambda k: F.element_at(pixels, k + 1))


def apply_variant(pixels: Column, variant: str, shape: PatchShape = DEFAULT_SHAPE) -> Column:
    if variant == "identity":
        return pixels
    return gather(pixels, permutation_literal(variant, shape))


def mirror_rotate_name(angle: int) -> str:
    if angle not in (90, 180, 270):
        raise ValueError(f"angle must be 90, 180 or 270, got {angle}")
    return f"mirror_rotate{angle}"


def all_permutations(shape: PatchShape = DEFAULT_SHAPE) -> Column:
    """Array literal of the eight permutations, in :data:`VARIANTS` order."""
    return F.array(*[permutation_literal(v, shape) for v in VARIANTS])
