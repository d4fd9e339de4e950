"""Scan, trace and centre jobs against reference SQL, on the regular and odd tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same
from voxelspark.operators import fibres, volume
from voxelspark.plans import volume_jobs as J

CASES = [
    ("merge_voxel_batches", J.merge_voxel_batches, J.MERGE_VOXEL_BATCHES_SQL),
    ("current_trace", J.current_trace, J.CURRENT_TRACE_SQL),
    ("trace_fibres", J.trace_fibres, J.TRACE_FIBRES_SQL),
    ("trace_disagreements", J.trace_disagreements, J.TRACE_DISAGREEMENTS_SQL),
    ("scan_summary", J.scan_summary, J.SCAN_SUMMARY_SQL),
    ("scan_class_share", J.scan_class_share, J.SCAN_CLASS_SHARE_SQL),
    ("volume_completeness", J.volume_completeness, J.VOLUME_COMPLETENESS_SQL),
    ("late_slices", J.late_slices, J.LATE_SLICES_SQL),
    ("intensity_histogram", J.intensity_histogram, J.INTENSITY_HISTOGRAM_SQL),
    ("label_centres", J.label_centres, J.LABEL_CENTRES_SQL),
    ("test_centre_overlap", J.test_centre_overlap, J.TEST_CENTRE_OVERLAP_SQL),
    ("scan_tile_summary", J.scan_tile_summary, J.SCAN_TILE_SUMMARY_SQL),
    ("project_scans", J.project_scans, J.PROJECT_SCANS_SQL),
    ("extract_patches", J.extract_patches, J.EXTRACT_PATCHES_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, name, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), folder, sql)


def test_fibres_run_through_many_cubes(spark):
    # a made-up spiral from below zero through several cubes, one voxel apart from it, and the same place in another scan
    spiral = [(1, i - 70, (i * 3 // 4) % 200 - 20, i // 2) for i in range(260)]
    rows = [*spiral, (1, 500, 0, 0), (2, spiral[0][1], spiral[0][2], spiral[0][3]), (2, 63, 63, 63), (2, 64, 64, 64)]
    voxels = spark.createDataFrame(rows, "scan_id bigint, x int, y int, z int").distinct()
    found = fibres.measure_fibres(fibres.label_fibres(voxels))
    want = [(1, -70, -20, 0, 260), (1, 500, 0, 0, 1), (2, -70, -20, 0, 1), (2, 63, 63, 63, 2)]
    assert sorted(map(tuple, found.select("scan_id", "first_x", "first_y", "first_z", "voxels").collect())) == want
    assert fibres.label_fibres(voxels.where("false")).count() == 0


def test_zone_around_the_trace(spark):
    trace = spark.createDataFrame([(1, 0, 0, 0, 1), (1, 3, 0, 0, 1), (1, 9, 9, 9, 0)], "scan_id bigint, x int, y int, z int, label int")
    got = {(r.x, r.y, r.z): r.traced for r in volume.trace_zone(trace).collect()}
    assert got == {(x, y, z): y == z == 0 and x in (0, 3) for x in range(-2, 6) for y in range(-2, 3) for z in range(-2, 3)}


def test_cleaning_merges_the_deliveries_once(spark, sf0001, monkeypatch):
    clean, seen = J.cleaning.clean_volume, []
    monkeypatch.setattr(J.cleaning, "clean_volume", lambda current: seen.append(current.inputFiles()) or clean(current))
    J.clean_volumes(spark, sf0001)
    assert seen[0] and not any("scan_voxels" in name for name in seen[0])


@pytest.fixture
def small_tasks(spark, monkeypatch):
    monkeypatch.setattr(volume, "ROWS_PER_TASK", 10)
    return spark.range(1000).select(
        F.lit(1).cast("bigint").alias("scan_id"), F.col("id").cast("int").alias("x"), F.lit(0).alias("y"), F.lit(0).alias("z"),
        F.timestamp_seconds("id").alias("received_at"))


def test_class_shares_are_counted_in_small_tasks(spark, small_tasks):
    share = volume.scan_class_share(small_tasks, small_tasks.where("x < 10").withColumn("label", F.lit(1)))
    assert ", 100), REPARTITION_BY_NUM" in share._jdf.queryExecution().executedPlan().toString()
    assert share.first()["foreground"] == 10


def test_slices_are_checked_in_small_tasks(spark, small_tasks):
    volumes = spark.createDataFrame([(1, 1001, 1)], "scan_id bigint, nx int, ny int")
    found = volume.volume_completeness(small_tasks, volumes)
    assert ", 100), REPARTITION_BY_NUM" in found._jdf.queryExecution().executedPlan().toString()
    assert found.first()["missing"] == 1
