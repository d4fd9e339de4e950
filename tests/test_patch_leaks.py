"""Leaked patches found by sketches against a comparison of all pairs."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from voxelspark.functions.geometry import VARIANTS, permutation
from voxelspark.operators import patch_leaks
from voxelspark.operators.patch_leaks import leaked_patches

SCHEMA = "file string, line bigint, pixels array<double>"


def test_finds_turned_brighter_and_noisy_copies_only(spark):
    rng = np.random.default_rng(2)
    train = np.abs(rng.normal(10, 8, (150, 3087))).round()
    train[:40] = train[0]  # copies of one patch hide no other
    orders = [permutation(v) for v in VARIANTS]
    tests = []
    for i in range(160):  # made-up copies with a different change each, and some patches of their own
        copy = train[i % 150][orders[i % 8]] + (i % 5) * 0.9
        tests.append(copy + rng.normal(0, 1.2, 3087) * (i % 3 == 0) if i < 120 else np.abs(rng.normal(10, 8, 3087)))
    tests[7][:3], tests[8][5] = np.nan, np.nan
    apart = [min(np.abs(np.nan_to_num(t)[o] - train).mean(1).min() for o in orders) for t in tests]
    want = {i for i, d in enumerate(apart) if d <= 2.5}

    rows = lambda name, patches: spark.createDataFrame([(name, i, p.tolist()) for i, p in enumerate(patches)], SCHEMA)
    got = leaked_patches(rows("test/a", tests), rows("train/a", train)).collect()
    assert {r.line for r in got} <= want and len(got) >= 0.9 * len(want) > 50
    for r in got:
        found = min(np.abs(np.nan_to_num(tests[r.line])[o] - train[r.train_line]).mean() for o in orders)
        assert abs(r.difference - found) < 1e-9 and found <= 2.5
    assert leaked_patches(rows("a", tests[:2]), rows("b", train).limit(0)).collect() == []


def test_patches_are_packed_without_loss():
    patches = [[0.0] * 3000 + [0.1, 255.0, -3.5], [7.0] * 3000 + [float("nan"), None, 1e-9]]
    packed = patch_leaks._packed.func(pa.array(patches, pa.list_(pa.float64())))
    assert all(len(patch) < 300 for patch in packed.to_pylist())
    assert patch_leaks._unpacked(packed).tolist() == [patches[0], [7.0] * 3000 + [0.0, 0.0, 1e-9]]
