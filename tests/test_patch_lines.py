"""Line format rules, dense row ids and repeatable sampling."""

from __future__ import annotations

import math
import os

from pyspark.sql import functions as F

from voxelspark.operators import sampling
from voxelspark.sources import patch_lines as PL

TINY = PL.PatchShape(side=2, depth=1)  # four pixels per line


def _lines(spark, values, folder="train"):
    return spark.createDataFrame(
        [(f"{folder}/a.csv", i + 1, v) for i, v in enumerate(values)], "file string, line bigint, value string"
    )


def test_line_rules(spark):
    # Made-up lines covering each rule of the format.
    values = [
        "0,20,20.5,255,1",
        "1,2,3,4,0",
        "30,0,0,0,0,",
        "NaN,30,0,0,0",
        "30,0,0,0",
        "30,0,0,0,?",
        "30,,0,0,1",
        "30,0,0,0,2",
        " 12.0,1,2,3,1",
    ]
    checked = {r.line: r for r in PL.validate(_lines(spark, values), TINY).collect()}
    reasons = [checked[i + 1].reason for i in range(len(values))]
    assert reasons == [None, None, None, None, "width", "not_number", "empty", "label", None]
    parsed = {r.line: r for r in PL.parse(_lines(spark, values), TINY).collect()}
    assert parsed[1].pixels == [0.0, 20.0, 20.5, 255.0] and parsed[1].label == 1
    assert parsed[3].pixels == [30.0, 0.0, 0.0, 0.0]
    assert math.isnan(parsed[4].pixels[0])
    assert parsed[9].pixels[0] == 12.0
    assert set(parsed) == {1, 2, 3, 4, 9}


def test_only_lines_that_may_need_it_are_searched(spark):
    # Made-up lines: commas at the end go also before a line break.
    values = ["1,2,3,4,0,,\n", "1,2,3,4,0,\r\n", "1,2,3,4,0,\u2028", ",,,", "1, ,x,4,0", "1,2,3,4,0\n"]
    checked = PL.validate(_lines(spark, values), TINY)
    assert [r.reason for r in checked.orderBy("line").collect()] == [None, None, "not_number", "width", "empty", None]
    steps = checked._jdf.queryExecution().optimizedPlan().toString().splitlines()
    split = next(i for i, step in enumerate(steps) if "Generate inline" in step)
    assert "RLIKE" in "".join(steps[:split]) and "RLIKE" not in "".join(steps[split:])


def test_strict_mode_fails_on_bad_lines(spark):
    import pytest

    with pytest.raises(PL.InvalidPatchLines):
        PL.parse(_lines(spark, ["30,0,0,0"]), TINY, mode="strict")


def test_unlabelled_lines_read_no_label(spark):
    rows = PL.parse_unlabelled(_lines(spark, ["1,2,3,4", "1,2,3,4,5"], folder="score"), TINY).collect()
    assert [r.pixels for r in rows] == [[1.0, 2.0, 3.0, 4.0]]


def test_dense_row_ids_follow_file_then_line(spark, tmp_path):
    # Two files of very different sizes, read in many small splits.
    a = [("a.csv", i, "x" * 40) for i in range(1, 301)]
    b = [("b.csv", i, "y" * 40) for i in range(1, 5001)]
    path = os.path.join(str(tmp_path), "lines")
    spark.createDataFrame(b + a, "file string, line bigint, value string").repartition(7).write.parquet(path)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        ids = PL.with_row_id(spark.read.parquet(path)).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    got = sorted((r.row_id, r.file, r.line) for r in ids)
    expected = [(i, f, n) for i, (f, n) in enumerate(sorted((f, n) for f, n, _ in a + b))]
    assert got == expected


def test_split_sizes_and_independence(spark):
    n = 30000
    df = spark.range(n).select(F.col("id").cast("string").alias("file"), F.lit(1).alias("line"),
                               (F.col("id") % 50 == 0).cast("int").alias("label"))
    parts = {r.split: (r["count"], r.pos) for r in sampling.split_rows(df, ["file", "line"]).groupBy("split")
             .agg(F.count("*").alias("count"), F.sum("label").alias("pos")).collect()}
    m = n // 50
    for k in (0, 1, 2):
        size, pos = parts[k]
        assert abs(size - n / 3) <= 5 * math.sqrt(2 * n / 9)
        assert abs(pos - m / 3) <= 5 * math.sqrt(2 * m / 9)
    again = sampling.split_rows(df, ["file", "line"]).collect()
    assert sorted(again) == sorted(sampling.split_rows(df, ["file", "line"]).collect())


def test_rebalance_keeps_foreground_and_a_share_of_background(spark):
    n = 20000
    df = spark.range(n).select(F.col("id").alias("k"), (F.col("id") % 100 == 0).cast("int").alias("label"))
    for f in (0.125, 0.5):
        kept = sampling.rebalance(df, ["k"], f)
        n1 = kept.where("label = 1").count()
        n0 = kept.where("label = 0").count()
        assert n1 == n // 100
        bg = n - n // 100
        assert abs(n0 - f * bg) <= 5 * math.sqrt(bg * f * (1 - f)) + 1
    assert sampling.rebalance(df, ["k"], 1.0).count() == n


def test_lines_of_one_folder_are_parsed_by_many_tasks(spark, tmp_path):
    """Also when they all lie in one of many files."""
    from voxelspark.plans import model_jobs

    for n in range(12):
        part = "test" if n == 5 else "train"
        lines = spark.range(64).select(F.lit(f"{part}/{n}.txt").alias("file"), F.col("id").alias("line"), F.lit("1").alias("value"))
        lines.coalesce(1).write.mode("append").parquet(f"{tmp_path}/patch_lines.parquet")
    shares = model_jobs._lines(spark, str(tmp_path), ("test",)).groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in shares) == 64
    assert max(r["count"] for r in shares) <= 16
