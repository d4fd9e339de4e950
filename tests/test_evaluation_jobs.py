"""Training and scoring jobs: their reports and files against counts made from the stored predictions."""

from __future__ import annotations

import glob
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from voxelspark.operators import map_distance, sampling
from voxelspark.plans import model_jobs as M
from voxelspark.plans import patch_jobs, volume_jobs
from voxelspark.session import latest_complete_version
from voxelspark.sources import tables

SETTING = "smoke"


@pytest.fixture(scope="module")
def trained(spark, sf001, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("trained"))
    report = M.train_and_evaluate(spark, sf001, SETTING, out_root=root).collect()
    return report, latest_complete_version(spark, root)


def _counts(pairs):
    cells = Counter(pairs)
    return tuple(cells[c] for c in ((0, 0), (0, 1), (1, 0), (1, 1)))


def _report(rows):
    return {r.model: (r.tn, r.fp, r.fn, r.tp) for r in rows}


def test_training_report_and_files(spark, sf001, trained):
    report, version = trained
    labels = {r.label for r in spark.read.parquet(f"{version}/predictions").collect()}
    preds = spark.read.parquet(f"{version}/predictions").orderBy("row_id").collect()
    of = {m: {r.row_id: (r.label, int(r.prediction)) for r in preds if r.model == m} for m in ("RF1", "BT1", "BT2")}
    n = patch_jobs.parse_patches(spark, sf001).where("folder = 'test'").count()
    assert labels == {0, 1} and all(sorted(rows) == list(range(n)) for rows in of.values())
    votes = {r.row_id: r.vote for r in spark.read.parquet(f"{version}/keyed_votes").collect()}
    assert votes == {i: int(all(of[m][i][1] for m in of)) for i in range(n)}
    want = {m: _counts(rows.values()) for m, rows in of.items()} | {"VOTE": _counts((of["RF1"][i][0], v) for i, v in votes.items())}
    assert _report(report) == want
    assert all(r.accuracy == pytest.approx((r.tn + r.tp) / n) for r in report)
    written = spark.read.csv(f"{version}/accuracy").orderBy("_c0").collect()
    assert [(r[1], float(r[2])) for r in written] == [(m, pytest.approx((want[m][0] + want[m][3]) / n)) for m in ("RF1", "BT1", "BT2", "VOTE")]


def test_scoring_with_the_saved_ensemble(spark, sf001, trained, tmp_path):
    report, version = trained
    again = M.predict_and_evaluate(spark, sf001, out_root=f"{tmp_path}/out", ensemble_root=f"{version}/ensemble").collect()
    assert _report(again) == _report(report)
    votes = [r.vote for r in spark.read.parquet(f"{version}/keyed_votes").orderBy("row_id").collect()]
    (lines,) = [f for f in glob.glob(f"{tmp_path}/out/votes/*/part-*") if open(f).read()]
    assert open(lines).read().split() == list(map(str, votes))
    scored = M.score_unlabelled_patches(spark, sf001, ensemble_root=f"{version}/ensemble")
    valid = patch_jobs.validate_patch_lines(spark, sf001).where("valid AND folder = 'score'").select("file", "line")
    assert sorted(scored.select("file", "line").collect()) == sorted(valid.collect())


@pytest.mark.parametrize("job", [M.weighted_forest, M.train_forest_augmented])
def test_other_forests_judge_every_test_patch(spark, sf001, job):
    cells = {(r.actual, r.predicted): r.n for r in job(spark, sf001, SETTING).collect()}
    labels = Counter(r.label for r in patch_jobs.parse_patches(spark, sf001).where("folder = 'test'").select("label").collect())
    assert len(cells) == 4 and {k: cells[k, 0] + cells[k, 1] for k in (0, 1)} == labels


def test_the_forest_is_judged_on_the_other_two_splits(spark, sf001, monkeypatch):
    monkeypatch.setattr(M.E, "check_two_classes", lambda *a, **k: None)  # few rows: a third may hold one class
    cells = {(r.actual, r.predicted): r.n for r in M.train_forest(spark, sf001, SETTING).collect()}
    rows = patch_jobs.parse_patches(spark, sf001).where("folder = 'train'").select("file", "line", "label")
    held = sampling.split_rows(rows, ["file", "line"], M.settings(spark, sf001, SETTING).split_seed).where("split > 0")
    assert {k: cells[k, 0] + cells[k, 1] for k in (0, 1)} == Counter(r.label for r in held.collect())


def test_every_setting_is_reported(spark, sf001, monkeypatch):
    smoke = M.settings(spark, sf001, SETTING)
    monkeypatch.setattr(M, "settings", lambda s, f, name: smoke.with_(name=name, rf_trees=2, bt1_rounds=1, bt2_rounds=1))
    monkeypatch.setattr(M, "job_root", lambda s, job, *key: f"{M.run_folder(s, job)}")
    rows = M.evaluate_settings(spark, sf001).collect()
    names = {r.name for r in tables.ensemble_settings(spark, sf001).collect()}
    assert Counter(r.setting for r in rows) == dict.fromkeys(names, 4)
    assert len({(r.tn + r.fp, r.fn + r.tp) for r in rows}) == 1


def test_features_equal_numpy(spark, sf001):
    def pixels(rows):
        return {(r.file, r.line): r for r in rows}

    raw = pixels(patch_jobs.parse_patches(spark, sf001).collect())
    jobs = {
        patch_jobs.dense_features: lambda p: p, patch_jobs.normalized_features: lambda p: p / 255,
        patch_jobs.threshold_features: lambda p: np.where(p > 20, p, 0),
    }
    assert any(20.0 in r.pixels for r in raw.values()) and any(np.isnan(r.pixels).any() for r in raw.values())
    for job, rule in jobs.items():
        got = pixels(job(spark, sf001).collect())
        assert got.keys() == raw.keys()
        for key, row in got.items():
            want = rule(np.array(raw[key].pixels, float))
            assert row.label == raw[key].label and np.array_equal(row.features.toArray(), want, equal_nan=True)
            if "kept" in row:
                assert row.kept == np.count_nonzero(want)
    augmented = patch_jobs.augmented_features(spark, sf001).collect()
    plain = {(r.file, r.line, r.variant): r.pixels for r in patch_jobs.augment_foreground(spark, sf001).collect()}
    assert len(augmented) == len(plain) == sum(8 if r.label else 1 for r in raw.values())
    for r in augmented:
        p = np.array(plain[r.file, r.line, r.variant], float)
        assert np.array_equal(r.features.toArray(), np.where(p > 20, p, 0))


def test_retraining_on_hard_background(spark, sf001, tmp_path):
    first = M.retrain_on_hard_background(spark, sf001, SETTING, 5, f"{tmp_path}/a").collect()
    assert len(first) == 8 and len({(r.tn + r.fp, r.fn + r.tp) for r in first}) == 1
    plain = M.volume_train_and_evaluate(spark, sf001, SETTING).collect()
    assert _report(plain) == _report(r for r in first if r["round"] == 0)
    drawn = lambda run: sorted(map(tuple, spark.read.parquet(f"{tmp_path}/{run}/drawn").collect()))
    scans = volume_jobs.extract_patches(spark, sf001).where("purpose = 'train'").select("scan_id").distinct().collect()
    assert Counter(r[0] for r in drawn("a")) == {s.scan_id: 5 for s in scans}
    M.retrain_on_hard_background(spark, sf001, SETTING, 5, f"{tmp_path}/b")
    assert drawn("a") == drawn("b")


def test_rows_are_drawn_by_weight(spark):
    rows = spark.range(6000).select(F.col("id"), (F.col("id") % 1500).alias("g"), (F.floor(F.col("id") / 1500) + 1).alias("w"))
    got = Counter(r.w for r in sampling.draw_weighted(rows, ["g"], ["id"], F.col("w"), 1, 7).collect())
    assert sum(got.values()) == 1500  # of four rows with weights 1 to 4
    assert all(abs(got[w] - 150 * w) < 75 for w in (1, 2, 3, 4))
    assert sampling.draw_weighted(rows, ["g"], ["id"], F.col("w"), 9, 7).count() == 6000


def test_approximate_counts_and_quantiles(spark, sf001):
    exact = {r[0]: r[1] for r in tables.patch_lines(spark, sf001).groupBy(F.substring_index("file", "/", 1)).agg(F.count_distinct("value")).collect()}
    for r in patch_jobs.approx_distinct_lines(spark, sf001).collect():
        assert abs(r.distinct_estimate - exact[r.folder]) <= 0.05 * exact[r.folder]
    values = {}
    for r in volume_jobs.current_volume(spark, sf001).where("intensity BETWEEN 0 AND 255").select("scan_id", "intensity").collect():
        values.setdefault(r.scan_id, []).append(r.intensity)
    for r in volume_jobs.intensity_quantiles_approx(spark, sf001).collect():
        have = np.sort(values[r.scan_id])
        for q, share in ((r.q50, 0.5), (r.q90, 0.9), (r.q99, 0.99), (r.q999, 0.999)):
            low, high = np.searchsorted(have, q, "left") / len(have), np.searchsorted(have, q, "right") / len(have)
            assert low - 0.001 <= share <= high + 0.001


def test_exported_lines_and_sampled_centres(spark, sf001, tmp_path):
    lines = volume_jobs.export_patch_lines(spark, sf001, f"{tmp_path}/out").collect()
    patches = {r.centre_id: r for r in volume_jobs.extract_patches(spark, sf001).where("purpose IN ('train', 'test')").collect()}
    assert {r.centre_id for r in lines} == set(patches)
    for r in lines:
        *pixels, label = map(float, r.value.split(","))
        want = [float("nan") if p is None else p for p in patches[r.centre_id].pixels]
        assert np.array_equal(pixels, want, equal_nan=True) and label == patches[r.centre_id].label
    for part in ("train", "test"):
        assert sorted(r.value for r in spark.read.text(f"{tmp_path}/out/{part}").collect()) == sorted(r.value for r in lines if r.folder == part)
    all_ = volume_jobs.sample_centres(spark, sf001, 1.0)
    some = volume_jobs.sample_centres(spark, sf001, 0.2)
    n = all_.where("label = 0").count()
    assert some.where("label = 1").count() == all_.where("label = 1").count()
    assert abs(some.where("label = 0").count() - 0.2 * n) < 4 * (0.16 * n) ** 0.5 and some.exceptAll(all_).isEmpty()


def test_distances_are_measured_by_many_tasks(spark):
    """Few voxels are marked, but each cube of them takes long."""
    at = spark.range(40).select(F.lit(1).cast("bigint").alias("scan_id"), *[(F.col("id") * 64).cast("int").alias(a) for a in "xyz"])
    found = map_distance.distance_scores(at.withColumn("vote", F.lit(1)), at.withColumn("label", F.lit(1)))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "REPARTITION_BY_NUM" in plan
    assert {(r["predicted"], r["predicted_near"], r["traced_near"]) for r in found.collect()} == {(40, 40, 40)}


def test_settings_share_patches_that_are_parsed_once(spark, tmp_path, monkeypatch):
    spark.createDataFrame([(1, "one"), (2, "two")], "setting_id int, name string").write.parquet(f"{tmp_path}/ensemble_settings.parquet")
    parsed, trained = [], []
    metrics = spark.createDataFrame([("VOTE", 1, 0, 0, 1, 1.0)], "model string, tn bigint, fp bigint, fn bigint, tp bigint, accuracy double")
    monkeypatch.setattr(M, "_stored_patches", lambda *args: parsed.append(args) or "patches")
    monkeypatch.setattr(M, "train_and_evaluate", lambda spark, folder, name, patches: trained.append((name, patches)) or metrics)
    assert [r.setting for r in M.evaluate_settings(spark, str(tmp_path)).orderBy("setting").collect()] == ["one", "two"]
    assert len(parsed) == 1 and trained == [("one", "patches"), ("two", "patches")]
