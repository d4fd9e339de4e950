"""Prediction-table jobs against reference SQL, on the regular and the odd tables."""

from __future__ import annotations

import pytest
from voxelspark.operators import predictions as P


def test_aligned_rows_take_the_label_of_the_forest(spark):
    rows = [(1, m, n, label, 1.0) for n, labels in enumerate([(1.0, 0.0, None), (None, 1.0, 1.0), (0.0, None, None)])
            for m, label in zip(("RF1", "BT1", "BT2"), labels)]
    outputs = spark.createDataFrame(rows, "run_id bigint, model string, row_no bigint, label double, prediction double")
    assert [r.label for r in P.align_by_id(outputs).orderBy("row_no").collect()] == [1, None, 0]
    # each model's own label counts for its own metrics, RF1's for the vote
    assert {r.model: (r.n, r.correct) for r in P.accuracy(outputs).collect()} == {
        "RF1": (2, 1), "BT1": (2, 1), "BT2": (1, 1), "VOTE": (2, 1)}
