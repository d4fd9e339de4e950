"""Slice symmetries: goldens on one 3 x 3 slice, group laws on 21 x 21 x 7 patches."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from voxelspark.functions.geometry import VARIANTS, apply_variant, permutation
from voxelspark.sources.patch_lines import PatchShape

SMALL = PatchShape(side=3, depth=1)
FULL = PatchShape()

GOLDEN = {
    "identity": [1, 2, 3, 4, 5, 6, 7, 8, 9],
    "rotate90": [7, 4, 1, 8, 5, 2, 9, 6, 3],
    "rotate180": [9, 8, 7, 6, 5, 4, 3, 2, 1],
    "rotate270": [3, 6, 9, 2, 5, 8, 1, 4, 7],
    "mirror": [7, 8, 9, 4, 5, 6, 1, 2, 3],
    "mirror_rotate90": [1, 4, 7, 2, 5, 8, 3, 6, 9],
    "mirror_rotate180": [3, 2, 1, 6, 5, 4, 9, 8, 7],
    "mirror_rotate270": [9, 6, 3, 8, 5, 2, 7, 4, 1],
}


def _apply(values, variant, shape):
    return [values[k] for k in permutation(variant, shape)]


@pytest.mark.parametrize("variant", VARIANTS)
def test_golden_3x3(variant):
    assert _apply(list(range(1, 10)), variant, SMALL) == GOLDEN[variant]


def test_laws_on_full_patches():
    rng = np.random.default_rng(7)
    p = list(rng.integers(0, 256, FULL.width))
    def r90(v):
        return _apply(v, "rotate90", FULL)

    assert r90(r90(r90(r90(p)))) == p
    assert r90(r90(p)) == _apply(p, "rotate180", FULL)
    assert r90(r90(r90(p))) == _apply(p, "rotate270", FULL)
    assert _apply(_apply(p, "rotate90", FULL), "rotate270", FULL) == p
    assert _apply(_apply(p, "mirror", FULL), "mirror", FULL) == p
    for a in (90, 180, 270):
        rot = {90: "rotate90", 180: "rotate180", 270: "rotate270"}[a]
        assert _apply(_apply(p, "mirror", FULL), rot, FULL) == _apply(p, f"mirror_rotate{a}", FULL)
    # rotate270 is a rotation, not a reflection
    assert _apply(p, "rotate270", FULL) != _apply(p, "mirror_rotate270", FULL)
    # slices never mix: every output index reads from its own slice
    for v in VARIANTS:
        perm = permutation(v, FULL)
        assert all(k // 441 == i // 441 for i, k in enumerate(perm))
        assert sorted(perm) == list(range(FULL.width))


def test_spark_gather_matches_numpy(spark):
    rng = np.random.default_rng(3)
    rows = [(i, [float(x) for x in rng.normal(size=FULL.width)]) for i in range(4)]
    rows[0][1][5] = float("nan")
    df = spark.createDataFrame(rows, "id int, pixels array<double>")
    for v in VARIANTS:
        got = {r.id: r.p for r in df.select("id", apply_variant(F.col("pixels"), v).alias("p")).collect()}
        perm = np.array(permutation(v, FULL))
        for i, px in rows:
            expected = np.array(px)[perm]
            np.testing.assert_array_equal(np.array(got[i]), expected)
