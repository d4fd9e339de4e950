"""The ensemble: hard forest votes, boosted margins, save and load, exact learning."""

from __future__ import annotations

import os

import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import functions as F

from voxelspark.operators import ensemble as E
from voxelspark.plans import model_jobs, volume_jobs
from voxelspark.session import latest_complete_version
from voxelspark.operators import predictions as P

SMALL = E.EnsembleSettings(name="test", rf_trees=15, rf_depth=6, bt1_rounds=8, bt2_rounds=5, width=4)


def _learnable(spark, n=600):
    """Made-up 2 x 2 patches whose label shows in every cell, with noise
    that never crosses the threshold (every tenth row is foreground)."""
    rows = []
    for i in range(n):
        fg = i % 10 == 0
        px = [float(200 + (i // 10 + j) % 8) if fg else float((i + j) % 21) for j in range(4)]
        rows.append((str(i), 1, px, int(fg)))
    return spark.createDataFrame(rows, "file string, line bigint, pixels array<double>, label int")


def _noisy(spark, n=500):
    """Made-up patches with deliberately conflicting labels, so that leaves
    are impure and averaged probabilities differ from tree votes."""
    rows = []
    for i in range(n):
        px = [float((i * 7 + j * 13) % 60) for j in range(4)]
        label = int((px[0] + px[1] > 60) != (i % 5 == 0))
        rows.append((str(i), 1, px, label))
    return spark.createDataFrame(rows, "file string, line bigint, pixels array<double>, label int")


def test_exactly_learnable_patches(spark, tmp_path):
    df = _learnable(spark)
    ens = E.fit_ensemble(df, ["file", "line"], SMALL, strict=True)
    E.save_ensemble(ens, str(tmp_path / "ens"))
    scored = E.score(E.with_features(df, SMALL.threshold, width=4), ens)
    cells = {(r.model, r.actual, r.predicted): r.n for r in _cells(scored)}
    for m in ("RF1", "BT1", "BT2", "VOTE"):
        assert cells.get((m, 0, 1), 0) == 0 and cells.get((m, 1, 0), 0) == 0
        assert cells[(m, 1, 1)] == 60


def _cells(scored):
    long = scored.select(
        F.col("label").alias("actual"),
        F.explode(F.array(*[F.struct(F.lit(m).alias("model"), F.col(c).alias("predicted"))
                            for m, c in (("RF1", "rf1"), ("BT1", "bt1"), ("BT2", "bt2"), ("VOTE", "vote"))])).alias("p"),
    ).select("p.model", "actual", "p.predicted")
    return long.groupBy("model", "actual", "predicted").count().withColumnRenamed("count", "n").collect()


def test_models_do_not_depend_on_how_rows_were_read(spark):
    df = _noisy(spark)
    small = SMALL.with_(bt1_rounds=2, bt2_rounds=2)
    one, many = (E.fit_ensemble(df.repartition(n), ["file", "line"], small) for n in (1, 7))
    assert one.rf1.toDebugString.split("\n")[1:] == many.rf1.toDebugString.split("\n")[1:]


def test_forest_votes_count_trees(spark, tmp_path):
    df = E.with_features(_noisy(spark), 20.0, width=4)
    forest = E.fit_forest(df, SMALL.with_(rf_trees=20, rf_depth=4))
    voted = {r.file: (r.trees_for_1, r.rf1) for r in E.score_forest_votes(df, forest).collect()}
    per_tree = [
        {r.file: int(r.prediction) for r in t.transform(df).select("file", "prediction").collect()}
        for t in forest.trees
    ]
    for key, (count, vote) in voted.items():
        assert count == sum(t[key] for t in per_tree)
        assert vote == int(2 * count > len(per_tree))


def test_forest_votes_survive_saving(spark, tmp_path):
    df = E.with_features(_noisy(spark, 200), 20.0, width=4)
    forest = E.fit_forest(df, SMALL.with_(rf_trees=10, rf_depth=4))
    forest.write().save(str(tmp_path / "rf"))
    loaded = type(forest).load(str(tmp_path / "rf"))
    a = sorted(E.score_forest_votes(df, forest).select("file", "trees_for_1").collect())
    assert a == sorted(E.score_forest_votes(df, loaded).select("file", "trees_for_1").collect())
    assert len({r.trees_for_1 for r in a}) > 2


def test_a_forest_of_one_class_never_votes_for_1(spark):
    df = E.with_features(_noisy(spark, 60), 20.0, width=4).withColumn("label", F.lit(0))
    forest = E.fit_forest(df, SMALL.with_(rf_trees=3, rf_depth=2))
    assert {(r.trees_for_1, r.rf1) for r in E.score_forest_votes(df, forest).collect()} == {(0, 0)}


def test_boosted_models_of_one_class_are_kept(spark, sf0001, tmp_path, monkeypatch):
    monkeypatch.setattr(model_jobs, "_train_rows", lambda s, f, get=model_jobs._train_rows: get(s, f).where("label = 0"))
    for job, rounds in ((model_jobs.train_boosted, "bt1_rounds"), (model_jobs.train_boosted_rebalanced, "bt2_rounds")):
        root = str(tmp_path / rounds)
        n = job(spark, sf0001, "smoke", model_root=root).count()
        assert n == getattr(model_jobs.settings(spark, sf0001, "smoke"), rounds)
        assert len(GBTClassificationModel.load(root).trees) == n


def test_scoring_takes_an_ensemble_saved_earlier(spark, sf0001, tmp_path, monkeypatch):
    model_jobs.train_and_evaluate(spark, sf0001, "smoke", out_root=str(tmp_path))
    root = f"{latest_complete_version(spark, str(tmp_path))}/ensemble"
    monkeypatch.setattr(E, "fit_ensemble", None)  # nothing may be trained now
    first = model_jobs.load_ensemble(spark, sf0001, ensemble_root=root)
    assert first.count() > 0
    assert sorted(first.collect()) == sorted(model_jobs.load_ensemble(spark, sf0001, ensemble_root=root).collect())
    assert model_jobs.predict_and_evaluate(spark, sf0001, ensemble_root=root).count() == 4


def test_parsed_patches_are_stored_without_a_sort(spark, sf0001, tmp_path, monkeypatch):
    monkeypatch.setattr(model_jobs.sinks, "write_partitioned", None)  # sorts the rows by folder
    stored = model_jobs._stored_patches(spark, sf0001, str(tmp_path / "patches"), ("train", "test"))
    columns = ["file", "line", "folder", "label", "pixels"]
    hashed = lambda df: sorted(r[0] for r in df.select(F.xxhash64(*columns)).collect())
    assert hashed(stored) == hashed(model_jobs._parsed(spark, sf0001)) != []


def test_boosted_prediction_follows_margin(spark):
    df = E.with_features(_noisy(spark), 20.0, width=4)
    model = E.fit_boosted(df, SMALL, 6)
    out = E.score_boosted_margin(df, model, "bt1").collect()
    assert all(r.bt1 == int(r.bt1_margin > 0) for r in out)
    rounds = E.boosting_rounds(model, df)
    assert [r["iteration"] for r in rounds] == list(range(6))
    assert rounds[0]["weight"] == 1.0 and all(r["weight"] == 0.1 for r in rounds[1:])
    assert all(0 <= r["depth"] <= 2 for r in rounds)


def test_save_and_load_give_the_same_predictions(spark, tmp_path):
    df = _noisy(spark)
    ens = E.fit_ensemble(df, ["file", "line"], SMALL)
    root = str(tmp_path / "ens")
    E.save_ensemble(ens, root)
    with pytest.raises(FileExistsError):
        E.save_ensemble(ens, root)
    feats = E.with_features(df, SMALL.threshold, width=4)
    before = sorted(E.score(feats, ens).select("file", "rf1", "bt1", "bt2", "vote").collect())
    loaded = E.load_ensemble(spark, root)
    after = sorted(E.score(feats, loaded).select("file", "rf1", "bt1", "bt2", "vote").collect())
    assert before == after
    assert loaded.settings == SMALL
    described = {d["model"]: d for d in E.describe_ensemble(loaded)}
    assert described["RF1"]["trees"] == 15 and described["BT2"]["trees"] == 5
    assert all(d["max_depth"] <= 6 for d in described.values())


def test_missing_model_fails(spark, tmp_path):
    root = str(tmp_path / "empty")
    os.makedirs(os.path.join(root, "v00001"))
    open(os.path.join(root, "v00001", "_COMPLETE"), "w").close()
    with pytest.raises(FileNotFoundError):
        E.load_ensemble(spark, root)


def test_one_class_split_fails_clearly(spark):
    df = _learnable(spark).where("label = 0")
    with pytest.raises(E.OneClassSplit):
        E.check_two_classes(df, "split 0")


def test_vote_rule(spark):
    df = spark.createDataFrame([(1, 1, 1), (1, 1, 0), (1, 0, 0), (0, 0, 0)], "rf1 int, bt1 int, bt2 int")
    for k, expected in ((1, [1, 1, 1, 0]), (2, [1, 1, 0, 0]), (3, [1, 0, 0, 0])):
        got = [r.v for r in df.select(P.vote_expr(k).alias("v")).collect()]
        assert got == expected


def test_vector_values_are_thresholded(spark):
    df = spark.createDataFrame([("a", 1, [20.0, 21.0, float("nan"), 300.0], 0)],
                               "file string, line bigint, pixels array<double>, label int")
    v = E.with_features(df, 20.0, width=4).select(vector_to_array("features").alias("f")).collect()[0].f
    assert v == [0.0, 21.0, 0.0, 300.0]


def test_estimator_interface(spark, tmp_path):
    df = _learnable(spark, 300)
    model = E.VoxelEnsemble(SMALL).fit(df)
    out = model.transform(df)
    assert {"rf1", "bt1", "bt2", "vote", "trees_for_1"} <= set(out.columns)
    root = str(tmp_path / "m")
    model.save(root)
    again = E.VoxelEnsembleModel.load(root).transform(df)
    assert sorted(out.select("file", "vote").collect()) == sorted(again.select("file", "vote").collect())


def test_volume_map_is_compared_with_the_trace(spark, sf001, tmp_path):
    model_jobs.train_and_evaluate(spark, sf001, "smoke", out_root=str(tmp_path))
    root = f"{latest_complete_version(spark, str(tmp_path))}/ensemble"
    judged = {r.scan_id: r["count"] for r in model_jobs.classify_volume(spark, sf001, ensemble_root=root).groupBy("scan_id").count().collect()}
    rows = model_jobs.evaluate_volume_map(spark, sf001, ensemble_root=root).collect()
    assert {(r.scan_id, r.model) for r in rows} == {(s, m) for s in judged for m in model_jobs.MODEL_COLUMNS}
    assert all(r.tn + r.fp + r.fn + r.tp + r.uncertain == judged[r.scan_id] for r in rows)
    assert len({(r.scan_id, r.tn + r.fp, r.fn + r.tp, r.uncertain) for r in rows}) == len(judged)


def test_scans_are_held_out_in_turn(spark, sf001):
    rows = model_jobs.cross_validate_scans(spark, sf001, "smoke").collect()
    patches = volume_jobs.extract_patches(spark, sf001).where("purpose = 'train'").groupBy("scan_id", "label").count().collect()
    sizes = {(r.scan_id, r.label): r["count"] for r in patches}
    scans = {s for s, _ in sizes}
    assert {(r.scan_id, r.model) for r in rows} == {(s, m) for s in scans for m in model_jobs.MODEL_COLUMNS}
    assert all((r.tn + r.fp, r.fn + r.tp) == (sizes.get((r.scan_id, 0), 0), sizes.get((r.scan_id, 1), 0)) for r in rows)
    assert {r.fold for r in rows} == set(range(min(3, len(scans)))) and len({(r.scan_id, r.fold) for r in rows}) == len(scans)


def test_training_shuffles_features_over_enough_tasks(spark, monkeypatch):
    placed, seen = E.placed, []
    monkeypatch.setattr(E, "ROWS_PER_TASK", 50)
    monkeypatch.setattr(E, "placed", lambda rows, keys, s: seen.append((rows.columns, s.training_partitions)) or placed(rows, keys, s))
    E.fit_ensemble(_learnable(spark), ["file", "line"], SMALL.with_(rf_trees=2, bt1_rounds=1, bt2_rounds=1, training_partitions=2))
    assert seen == [(["file", "line", "label", "features"], 12)]


def test_a_million_rows_train_in_few_tasks():
    settings = E.EnsembleSettings()
    assert [E.training_tasks(n, settings) for n in (1_000, 900_000, 1_200_000)] == [16, 16, 20]
