"""The volume table: any batching, any order and replays give the same rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from voxelspark.operators.versioned_table import OtherStream
from voxelspark.operators.volume import merge_voxels
from voxelspark.operators.volume_table import SLICES_PER_PART, VolumeTable

SCHEMA = "scan_id bigint, x int, y int, z int, intensity double, acquired_at timestamp, received_at timestamp"


def _deliveries(spark):
    t0 = dt.datetime(2026, 1, 1)
    h = dt.timedelta(hours=1)
    rows = [
        (1, 0, 0, 0, 5.0, t0, t0 + h),
        (1, 0, 0, 0, 7.0, t0, t0 + 2 * h),        # later delivery wins
        (1, 0, 0, 0, 7.0, t0, t0 + 2 * h),        # exact repeat, still counted
        (1, 0, 0, 1, None, t0, t0 + h),
        (1, 0, 0, 1, 3.0, t0, t0 + h),            # tie: a value beats null
        (1, 0, 0, 2, float("nan"), t0, t0 + h),
        (1, 0, 0, 2, 250.0, t0, t0 + h),          # tie: NaN above all numbers
        (2, 5, 5, 5, 4095.0, t0, t0 + h),         # out of range is kept
    ]
    return spark.createDataFrame(rows, SCHEMA)


def _rows(df):
    return sorted((tuple("nan" if isinstance(v, float) and v != v else v for v in r) for r in df.collect()), key=repr)


def test_batches_in_any_order_and_replays(spark, tmp_path):
    d = _deliveries(spark)
    whole = _rows(merge_voxels(d))
    got = dict(((r[0], r[1], r[2], r[3]), r) for r in whole)
    assert got[(1, 0, 0, 0)][4] == 7.0 and got[(1, 0, 0, 0)][7] == 3
    assert got[(1, 0, 0, 1)][4] == 3.0
    assert got[(1, 0, 0, 2)][4] == "nan"
    rows = d.collect()
    first, second = spark.createDataFrame(rows[:4], SCHEMA), spark.createDataFrame(rows[4:], SCHEMA)
    for order in ((first, second), (second, first)):
        table = VolumeTable(spark, str(tmp_path / f"t{id(order)}"))
        assert table.upsert(order[0], "a")
        assert table.upsert(order[1], "b")
        assert not table.upsert(order[1], "b")
        assert _rows(table.read()) == whole


def _parts(table):
    return table._marker()["parts"]


def test_upsert_rewrites_only_touched_slices(spark, tmp_path):
    d = _deliveries(spark)
    table = VolumeTable(spark, str(tmp_path / "t"))
    assert table.upsert(d, "all")
    before = _parts(table)
    assert set(before) == {"1_0", "2_0"}
    new_slice = d.where("scan_id = 1 AND z = 0").withColumn("z", F.lit(SLICES_PER_PART))
    more = d.where("scan_id = 2").unionByName(new_slice)
    assert table.upsert(more, "again")
    after = _parts(table)
    assert set(after) == {"1_0", "1_1", "2_0"}
    assert after["1_0"] == before["1_0"]
    assert after["2_0"] != before["2_0"]
    assert _rows(table.read()) == _rows(merge_voxels(d.unionByName(more)))


def test_many_small_batches_and_null_scans_keep_rows(spark, tmp_path):
    t0 = dt.datetime(2026, 1, 1)
    null_scan = spark.createDataFrame([(None, 1, 1, 1, 9.0, t0, t0)], SCHEMA)
    d = _deliveries(spark).unionByName(null_scan)
    table = VolumeTable(spark, str(tmp_path / "t"))
    for i, r in enumerate(d.collect()):
        assert table.upsert(spark.createDataFrame([r], SCHEMA), f"b{i}")
    assert _rows(table.read()) == _rows(merge_voxels(d))


def test_streamed_batches_are_merged_once_and_by_one_stream(spark, tmp_path):
    d = _deliveries(spark)
    table = VolumeTable(spark, str(tmp_path / "t"))
    assert table.upsert(d, 0, "first")
    assert not table.upsert(d, 0, "first")
    assert table.upsert(d, 1, "first")
    with pytest.raises(OtherStream):
        table.upsert(d, 0, "second")
    assert _rows(table.read()) == _rows(merge_voxels(d.unionByName(d)))


def test_an_empty_table_can_be_read(spark, tmp_path):
    table = VolumeTable(spark, str(tmp_path / "t"))
    assert table.replace(merge_voxels(_deliveries(spark).limit(0)), "none")
    assert table.read().count() == 0
    assert table.upsert(_deliveries(spark), "some")
    assert _rows(table.read()) == _rows(merge_voxels(_deliveries(spark)))


def test_an_upsert_shuffles_its_rows_once(spark, tmp_path, monkeypatch):
    write, plans = VolumeTable._write, []
    monkeypatch.setattr(VolumeTable, "_write", lambda self, rows, *rest: plans.append(
        rows._jdf.queryExecution().executedPlan().toString()) or write(self, rows, *rest))
    table, d = VolumeTable(spark, str(tmp_path / "t")), _deliveries(spark)
    assert table.upsert(d, "a") and table.upsert(d, "b")
    assert [plan.count("Exchange ") for plan in plans] == [1, 1]
    assert _rows(table.read()) == _rows(merge_voxels(d.unionByName(d)))
