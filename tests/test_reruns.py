"""Jobs that write: what a second run, or a grown table, changes for readers."""

from __future__ import annotations

from pyspark.sql import functions as F

from voxelspark.plans import patch_jobs, volume_jobs


def test_invalid_lines_reach_the_quarantine(spark, sf001, tmp_path):
    checked = patch_jobs.validate_patch_lines(spark, sf001, str(tmp_path / "bad"))
    bad = spark.read.parquet(str(tmp_path / "bad"))
    columns = ["file", "line", "reason"]
    assert bad.count() > 0
    assert sorted(bad.select(columns).collect()) == sorted(checked.where(~F.col("valid")).select(columns).collect())


def test_a_grown_table_is_merged_like_a_new_one(spark, sf0001, sf001, tmp_path):
    table = str(tmp_path / "volume")
    volume_jobs.merge_voxel_batches(spark, sf0001, table)
    for _ in range(2):
        grown = volume_jobs.merge_voxel_batches(spark, sf001, table)
    fresh = volume_jobs.merge_voxel_batches(spark, sf001, str(tmp_path / "fresh"))
    assert grown.count() == fresh.count()
    assert grown.exceptAll(fresh).isEmpty()
