"""Patch-line jobs against reference SQL, on the regular and the odd tables."""

from __future__ import annotations

import pytest

from tests.oracle import assert_same
from voxelspark.plans import patch_jobs as J

CASES = [
    ("read_patches", J.read_patches, J.READ_PATCHES_SQL),
    ("validate_patch_lines", J.validate_patch_lines, J.VALIDATE_PATCH_LINES_SQL),
    ("parse_patches", J.parse_patches, J.PARSE_PATCHES_SQL),
    ("with_row_id", J.with_row_id, J.WITH_ROW_ID_SQL),
    ("filter_class", J.filter_class, J.FILTER_CLASS_SQL),
    ("union_patches", J.union_patches, J.UNION_PATCHES_SQL),
    ("split_rows", J.split_rows, J.SPLIT_ROWS_SQL),
    ("rebalance", J.rebalance, J.REBALANCE_SQL),
    ("class_distribution", J.class_distribution, J.CLASS_DISTRIBUTION_SQL),
    ("class_weights", J.class_weights, J.CLASS_WEIGHTS_SQL),
    ("threshold_density", J.threshold_density, J.THRESHOLD_DENSITY_SQL),
    ("rotate90", J.rotate90, J.ROTATE90_SQL),
    ("rotate180", J.rotate180, J.ROTATE180_SQL),
    ("rotate270", J.rotate270, J.ROTATE270_SQL),
    ("mirror", J.mirror, J.MIRROR_SQL),
    ("mirror_rotate", J.mirror_rotate, J.MIRROR_ROTATE_SQL),
    ("augment_foreground", J.augment_foreground, J.AUGMENT_FOREGROUND_SQL),
    ("augment_training_only", J.augment_training_only, J.AUGMENT_TRAINING_ONLY_SQL),
    ("mean_patch_by_label", J.mean_patch_by_label, J.MEAN_PATCH_BY_LABEL_SQL),
    ("duplicate_patch_lines", J.duplicate_patch_lines, J.DUPLICATE_PATCH_LINES_SQL),
    ("threshold_sweep", J.threshold_sweep, J.THRESHOLD_SWEEP_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, name, job, sql):
    folder = request.getfixturevalue(which)
    assert assert_same(job(spark, folder), folder, sql) > 0
