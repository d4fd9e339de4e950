"""Training, scoring and evaluation jobs for the three-model ensemble.

Each function takes a session and the folder holding the tables and returns a
DataFrame.  Jobs that need a saved ensemble use the one that
:func:`train_and_evaluate` saved last for the same tables and setting,
training it first when there is none.
"""

from __future__ import annotations

import hashlib
import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxelspark.operators import ensemble as E
from voxelspark.operators import predictions as P
from voxelspark.operators import sampling, sinks
from voxelspark.operators.augment import augment_foreground
from voxelspark.operators.ordering import dense_position
from voxelspark.operators.volume_map import MAP_COLUMNS, score_volume
from voxelspark.session import latest_complete_version, next_version, run_folder, work_root, write_new_text
from voxelspark.sources import patch_lines as PL
from voxelspark.sources.tables import deal, ensemble_settings, patch_lines, scan_voxels, spread

LOG = logging.getLogger(__name__)

KEYS = ["file", "line"]


def _lines(spark: SparkSession, folder: str, folders: tuple[str, ...]) -> DataFrame:
    """The lines of some folders.  Those of a single one may lie in few of the table's files, so they are dealt evenly."""
    lines = patch_lines(spark, folder).select("file", "line", "value").where(PL.in_folders(F.col("file"), folders))
    return deal(lines) if len(folders) == 1 else spread(lines)


def _parsed(spark: SparkSession, folder: str) -> DataFrame:
    return PL.parse(_lines(spark, folder, PL.LABELLED_FOLDERS))


def _train_rows(spark: SparkSession, folder: str) -> DataFrame:
    return PL.parse(_lines(spark, folder, ("train",)), folders=("train",)).select(*KEYS, "pixels", "label")


def _test_rows(spark: SparkSession, folder: str) -> DataFrame:
    return PL.parse(_lines(spark, folder, ("test",)), folders=("test",)).select(*KEYS, "pixels", "label")


def settings(spark: SparkSession, folder: str, name: str = "reference") -> E.EnsembleSettings:
    return E.load_settings(ensemble_settings(spark, folder), name)


def job_root(spark: SparkSession, job: str, *key: str) -> str:
    """Stable output root of ``job`` for the given key (tables folder, setting)."""
    digest = hashlib.sha1("|".join(key).encode()).hexdigest()[:12]
    return f"{work_root(spark)}/voxelspark/{job}/{digest}"


MODEL_COLUMNS = {"RF1": "rf1", "BT1": "bt1", "BT2": "bt2", "VOTE": "vote"}


def _cells(scored: DataFrame, cols: dict[str, str], keys: tuple[str, ...] = ()) -> DataFrame:
    """Long (keys, model, actual, predicted) rows from prediction columns."""
    pairs = F.array(
        *[F.struct(F.lit(m).alias("model"), F.col(c).alias("predicted")) for m, c in cols.items()]
    )
    return scored.select(*keys, F.col("label").alias("actual"), F.explode(pairs).alias("p")).select(
        *keys, "p.model", "actual", "p.predicted"
    )


def model_metrics(scored: DataFrame) -> DataFrame:
    """``(model, tn, fp, fn, tp, accuracy)`` for RF1, BT1, BT2 and VOTE."""
    counts = P.confusion_counts(_cells(scored, MODEL_COLUMNS), ["model"])
    return counts.select(
        "model", "tn", "fp", "fn", "tp", ((F.col("tn") + F.col("tp")) / F.col("n")).alias("accuracy")
    )


def _features(df: DataFrame, s: E.EnsembleSettings) -> DataFrame:
    return E.with_features(df, s.threshold, width=s.width)


def _computed(result: DataFrame, *cached: DataFrame) -> DataFrame:
    """``result``, computed and stored, so that what it was made from can leave the cache."""
    work_root(result.sparkSession)
    result = result.checkpoint()
    for df in cached:
        df.unpersist()
    return result


# ----------------------------------------------------------------- single models


def _split(spark: SparkSession, folder: str, s: E.EnsembleSettings) -> DataFrame:
    return E.split_training(_features(_train_rows(spark, folder), s), KEYS, s)


def train_forest(spark: SparkSession, folder: str, setting: str = "reference") -> DataFrame:
    """RF1 on split 0, scored on splits 1 and 2 by tree votes: four confusion cells."""
    s = settings(spark, folder, setting)
    feats = _split(spark, folder, s).persist()
    train = feats.where(F.col("split") == 0)
    E.check_two_classes(train, "split 0 (RF1)")
    forest = E.fit_forest(train, s)
    held_out = feats.where(F.col("split") != 0)
    scored = E.score_forest_votes(held_out, forest).select("label", "rf1")
    counts = P.confusion_counts(scored.select(F.col("label").alias("actual"), F.col("rf1").alias("predicted")), [])
    return _computed(P.cells_long(counts, []), feats)


def _rounds_frame(spark: SparkSession, rows: list[dict], extra: dict | None = None) -> DataFrame:
    extra = extra or {}
    data = [{**r, **extra} for r in rows]
    schema = "iteration int, weight double, depth int, train_loss double" + (
        ", train_rows bigint" if "train_rows" in extra else ""
    )
    return spark.createDataFrame(data, schema)


def train_boosted(
    spark: SparkSession, folder: str, setting: str = "reference", model_root: str | None = None
) -> DataFrame:
    """BT1 on split 1: one row per boosting round.

    The fitted model is saved to ``model_root``, by default in a folder of the run.
    """
    s = settings(spark, folder, setting)
    train = _split(spark, folder, s).where(F.col("split") == 1).persist()
    E.check_two_classes(train, "split 1 (BT1)", strict=False)
    model = E.fit_boosted(train, s, s.bt1_rounds)
    model.write().save(model_root or f"{run_folder(spark, 'train_boosted')}/BT1")
    rows = E.boosting_rounds(model, train)
    train.unpersist()
    return _rounds_frame(spark, rows)


def train_boosted_rebalanced(
    spark: SparkSession, folder: str, setting: str = "reference", model_root: str | None = None
) -> DataFrame:
    """BT2 on split 2 after rebalancing: one row per boosting round.

    The fitted model is saved to ``model_root``, by default in a folder of the run.
    """
    s = settings(spark, folder, setting)
    split2 = _split(spark, folder, s).where(F.col("split") == 2)
    train = sampling.rebalance(split2, KEYS, s.background_fraction, seed=s.rebalance_seed).persist()
    n = train.count()
    E.check_two_classes(train, "split 2 (BT2)", strict=False)
    model = E.fit_boosted(train, s, s.bt2_rounds)
    model.write().save(model_root or f"{run_folder(spark, 'train_boosted_rebalanced')}/BT2")
    rows = E.boosting_rounds(model, train)
    train.unpersist()
    return _rounds_frame(spark, rows, {"train_rows": int(n)})


def _fitted(spark: SparkSession, folder: str, setting: str, ensemble_root: str | None) -> E.Ensemble:
    """The ensemble saved under ``ensemble_root``, or else the newest of this folder and setting."""
    return E.load_ensemble(spark, ensemble_root or saved_ensemble(spark, folder, setting))


def score_forest(
    spark: SparkSession, folder: str, setting: str = "reference", ensemble_root: str | None = None
) -> DataFrame:
    ens = _fitted(spark, folder, setting, ensemble_root)
    test = _features(_test_rows(spark, folder), ens.settings)
    return E.score_forest_votes(test, ens.rf1).select("file", "line", "label", "trees_for_1", "rf1")


def score_boosted(
    spark: SparkSession, folder: str, setting: str = "reference", ensemble_root: str | None = None
) -> DataFrame:
    ens = _fitted(spark, folder, setting, ensemble_root)
    test = _features(_test_rows(spark, folder), ens.settings)
    out = E.score_boosted_margin(test, ens.bt1, "bt1")
    out = E.score_boosted_margin(out, ens.bt2, "bt2")
    per_model = F.array(
        F.struct(F.lit("BT1").alias("model"), F.col("bt1_margin").alias("margin"), F.col("bt1").alias("prediction")),
        F.struct(F.lit("BT2").alias("model"), F.col("bt2_margin").alias("margin"), F.col("bt2").alias("prediction")),
    )
    return out.select("file", "line", "label", F.explode(per_model).alias("m")).select(
        "file", "line", "m.model", "label", "m.margin", "m.prediction"
    )


# ----------------------------------------------------------------- the ensemble


def saved_ensemble(spark: SparkSession, folder: str, setting: str = "reference") -> str:
    """Root of the newest complete ensemble of :func:`train_and_evaluate` for this folder and
    setting, from this or any earlier session; trains one when there is none yet."""
    root = job_root(spark, "train_and_evaluate", folder, setting)
    if latest_complete_version(spark, root) is None:
        train_and_evaluate(spark, folder, setting)
    return f"{latest_complete_version(spark, root)}/ensemble"


def train_and_evaluate(
    spark: SparkSession, folder: str, setting: str = "reference", out_root: str | None = None,
    patches: DataFrame | None = None,
) -> DataFrame:
    """Train RF1, BT1 and BT2 on the train/ lines, score and vote on the test/
    lines, and write models, predictions, keyed votes, accuracy and
    confusion tables as the next version under ``out_root``.

    ``patches`` are the valid patches of these lines, when they have been parsed and stored before."""
    s = settings(spark, folder, setting)
    root = out_root or job_root(spark, "train_and_evaluate", folder, setting)
    version = f"{root}/v{next_version(spark, root):05d}"
    if patches is None:
        patches = _stored_patches(spark, folder, f"{version}/patches", PL.LABELLED_FOLDERS)
    rows = {part: patches.where(F.col("folder") == part).select(*KEYS, "pixels", "label") for part in ("train", "test")}
    ens = E.fit_ensemble(rows["train"], KEYS, s)
    E.save_ensemble(ens, f"{version}/ensemble")
    scored = _score_with_ids(spark, rows["test"], ens).persist()
    try:
        _write_outputs(scored, version)
        metrics = model_metrics(scored)
        sinks.write_table(metrics.coalesce(1), f"{version}/metrics")
    finally:
        scored.unpersist()
    write_new_text(spark, f"{version}/_COMPLETE", "")
    return spark.read.parquet(f"{version}/metrics").select("model", "tn", "fp", "fn", "tp", "accuracy")


def _stored_patches(spark: SparkSession, folder: str, path: str, folders: tuple[str, ...]) -> DataFrame:
    """The valid patches of some folders, parsed once and read back from ``path``; logs how many lines were bad.

    Each folder is written by itself.  To write them together, Spark would sort all parsed patches, some 25 kB each."""
    lines = _lines(spark, folder, folders)
    judged = PL.parse_and_judge(lines)
    for part in folders:
        rows = PL.parse_and_judge(lines.where(PL.in_folders(F.col("file"), (part,))))
        sinks.write_table(rows.drop("folder"), f"{path}/folder={part}")
    stored = spark.read.schema(judged.schema).parquet(path)
    bad = {r.reason: r["count"] for r in stored.where("reason IS NOT NULL").groupBy("reason").count().collect()}
    if bad:
        LOG.warning("passed over invalid lines of %s: %s", ", ".join(folders), bad)
    return stored.where("reason IS NULL").drop("reason")


def _score_with_ids(spark: SparkSession, test: DataFrame, ens: E.Ensemble) -> DataFrame:
    ids = dense_position(test.select(*KEYS), [], KEYS, out_col="row_id")
    feats = _features(test, ens.settings)
    scored = E.score(feats, ens).select(*KEYS, "label", "rf1", "bt1", "bt2", "vote")
    return scored.join(ids, KEYS)


def _write_outputs(scored: DataFrame, version: str) -> None:
    per_model = F.array(
        *[F.struct(F.lit(m).alias("model"), F.col(m.lower()).alias("prediction")) for m in P.MODELS]
    )
    preds = scored.select("row_id", "label", F.explode(per_model).alias("p")).select(
        "row_id", "label", "p.model", "p.prediction"
    )
    sinks.write_partitioned(preds, f"{version}/predictions", "model")
    sinks.write_table(scored.select("row_id", "vote"), f"{version}/keyed_votes")
    metrics = model_metrics(scored)
    acc = metrics.select(P.report_position(F.col("model")).alias("position"), "model", "accuracy")
    sinks.write_table(acc.coalesce(1).sortWithinPartitions("position"), f"{version}/accuracy", "csv")
    cells = P.cells_long(metrics.withColumn("n", F.lit(0)), ["model"]).withColumn(
        "position", P.report_position(F.col("model"))
    )
    sinks.write_table(
        cells.coalesce(1).sortWithinPartitions("position", "actual", "predicted"), f"{version}/confusion", "csv"
    )


def save_ensemble(
    spark: SparkSession, folder: str, setting: str = "reference", ensemble_root: str | None = None
) -> DataFrame:
    """What the saved ensemble holds: trees, depth, threshold, width, vote rule."""
    ens = _fitted(spark, folder, setting, ensemble_root)
    return spark.createDataFrame(
        E.describe_ensemble(ens),
        "model string, trees int, max_depth int, threshold double, width int, min_votes int",
    )


def load_ensemble(
    spark: SparkSession, folder: str, setting: str = "reference", ensemble_root: str | None = None
) -> DataFrame:
    """Scores of the test/ lines by the ensemble loaded back from its root."""
    ens = _fitted(spark, folder, setting, ensemble_root)
    feats = _features(_test_rows(spark, folder), ens.settings)
    return E.score(feats, ens).select(*KEYS, "rf1", "bt1", "bt2", "vote")


def predict_and_evaluate(
    spark: SparkSession, folder: str, setting: str = "reference", out_root: str | None = None,
    ensemble_root: str | None = None,
) -> DataFrame:
    """Load the saved ensemble, score and vote on the test/ lines, export the
    votes in input order as one text file, and write accuracy and confusion."""
    ens = _fitted(spark, folder, setting, ensemble_root)
    out = out_root or run_folder(spark, "predict_and_evaluate")
    test = _stored_patches(spark, folder, f"{out}/patches", ("test",))
    scored = _score_with_ids(spark, test, ens).persist()
    try:
        votes = scored.select(F.col("row_id").alias("position"), "vote").withColumn("_one", F.lit(1))
        sinks.write_vote_lines(votes, f"{out}/votes", group="_one")
        metrics = model_metrics(scored)
        sinks.write_table(metrics.coalesce(1), f"{out}/metrics")
        acc = metrics.select(P.report_position(F.col("model")).alias("position"), "model", "accuracy")
        sinks.write_table(acc.coalesce(1).sortWithinPartitions("position"), f"{out}/accuracy", "csv")
        sinks.write_table(metrics.coalesce(1), f"{out}/confusion", "csv")
    finally:
        scored.unpersist()
    return spark.read.parquet(f"{out}/metrics").select("model", "tn", "fp", "fn", "tp", "accuracy")


def score_unlabelled_patches(
    spark: SparkSession, folder: str, setting: str = "reference", out_root: str | None = None,
    ensemble_root: str | None = None,
) -> DataFrame:
    """Score the valid score/ lines with the saved ensemble; votes written by file and line."""
    ens = _fitted(spark, folder, setting, ensemble_root)
    patches = f"{run_folder(spark, 'score_unlabelled')}/patches"
    rows = _stored_patches(spark, folder, patches, PL.UNLABELLED_FOLDERS).select(*KEYS, "pixels")
    scored = E.score(_features(rows, ens.settings), ens).select(*KEYS, "rf1", "bt1", "bt2", "vote")
    out = out_root or run_folder(spark, "score_unlabelled")
    sinks.write_table(scored.repartitionByRange(*KEYS).sortWithinPartitions(*KEYS), out)
    return spark.read.parquet(out).select(*KEYS, "rf1", "bt1", "bt2", "vote")


def _held_out_forest(spark: SparkSession, train: DataFrame, test: DataFrame, s: E.EnsembleSettings, weight_col: str | None = None) -> DataFrame:
    E.check_two_classes(train, "training rows")
    forest = E.fit_forest(train, s, weight_col)
    scored = E.score_forest_votes(test, forest)
    counts = P.confusion_counts(scored.select(F.col("label").alias("actual"), F.col("rf1").alias("predicted")), [])
    return P.cells_long(counts, [])


def weighted_forest(spark: SparkSession, folder: str, setting: str = "reference") -> DataFrame:
    """A forest with RF1's settings on all train/ rows weighted by class frequency."""
    s = settings(spark, folder, setting)
    train = _features(E.placed(sampling.class_weights(_train_rows(spark, folder)), KEYS, s), s).persist()
    test = _features(_test_rows(spark, folder), s)
    return _computed(_held_out_forest(spark, train, test, s, weight_col="weight"), train)


def train_forest_augmented(spark: SparkSession, folder: str, setting: str = "reference") -> DataFrame:
    """A forest with RF1's settings on symmetry-augmented train/ rows, scored on test/."""
    s = settings(spark, folder, setting)
    rows = _parsed(spark, folder).withColumnRenamed("folder", "role")
    aug = augment_foreground(rows, augment=F.col("role") == "train")
    rows = E.placed(aug.select(*KEYS, "variant", "role", "pixels", "label"), [*KEYS, "variant"], s)
    feats = _features(rows, s).persist()
    train = feats.where(F.col("role") == "train")
    test = feats.where(F.col("role") == "test")
    return _computed(_held_out_forest(spark, train, test, s), feats)


def evaluate_settings(spark: SparkSession, folder: str) -> DataFrame:
    """train_and_evaluate once per named setting, on lines that are parsed once for all; results side by side."""
    names = [r["name"] for r in ensemble_settings(spark, folder).select("name").orderBy("setting_id").collect()]
    patches = _stored_patches(spark, folder, f"{run_folder(spark, 'evaluate_settings')}/patches", PL.LABELLED_FOLDERS)
    frames = []
    for name in names:
        metrics = train_and_evaluate(spark, folder, name, patches=patches)
        frames.append(metrics.withColumn("setting", F.lit(name)))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.select("setting", "model", "tn", "fp", "fn", "tp", "accuracy")


# ----------------------------------------------------------------- volumes


def _fit_on_patches(spark: SparkSession, patches: DataFrame, s: E.EnsembleSettings, out: str) -> DataFrame:
    """Train on the ``train`` patches, score and vote on the ``test`` ones, and write the ensemble and metrics."""
    rows = {part: patches.where(F.col("purpose") == part).select("centre_id", "pixels", "label") for part in ("train", "test")}
    ens = E.fit_ensemble(rows["train"], ["centre_id"], s)
    E.save_ensemble(ens, f"{out}/ensemble")
    scored = E.score(_features(rows["test"], s), ens).select("centre_id", "label", "rf1", "bt1", "bt2", "vote")
    metrics = model_metrics(scored)
    sinks.write_table(metrics.coalesce(1), f"{out}/metrics")
    sinks.write_table(metrics.coalesce(1), f"{out}/confusion", "csv")
    acc = metrics.select(P.report_position(F.col("model")).alias("position"), "model", "accuracy")
    sinks.write_table(acc.coalesce(1).sortWithinPartitions("position"), f"{out}/accuracy", "csv")
    return spark.read.parquet(f"{out}/metrics").select("model", "tn", "fp", "fn", "tp", "accuracy")


def _centre_patches(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """The patches of all train and test centres, written to ``out`` once."""
    from voxelspark.plans.volume_jobs import extract_patches

    patches = extract_patches(spark, folder).where(F.col("purpose").isin("train", "test"))
    sinks.write_table(patches, out)
    return spark.read.schema(patches.schema).parquet(out)


def volume_train_and_evaluate(
    spark: SparkSession, folder: str, setting: str = "reference", out_root: str | None = None
) -> DataFrame:
    """Extract labelled patches once, train the ensemble on train centres,
    score and vote on test centres, and write the ensemble and metrics."""
    s = settings(spark, folder, setting)
    out = out_root or run_folder(spark, "volume_train_and_evaluate")
    return _fit_on_patches(spark, _centre_patches(spark, folder, f"{out}/patches"), s, out)


def retrain_on_hard_background(
    spark: SparkSession, folder: str, setting: str = "reference", per_scan: int = 100, out: str | None = None
) -> DataFrame:
    """Train twice, the second time with background voxels that the first forest finds hard.

    From each scan with training patches, ``per_scan`` untraced voxels are drawn that are
    neither near the trace nor a patch centre.  The more trees take a voxel for
    foreground, the likelier it is drawn.  Both ensembles, their metrics and the drawn voxels
    are written under ``out``; the same tables give the same voxels.
    """
    from voxelspark.operators import volume as V
    from voxelspark.operators.patches import extract_patches, near_centres
    from voxelspark.plans.volume_jobs import current_trace
    from voxelspark.sources.tables import patch_centres

    s = settings(spark, folder, setting)
    out = out or run_folder(spark, "hard_background")
    patches = _centre_patches(spark, folder, f"{out}/patches")
    rounds = [_fit_on_patches(spark, patches, s, f"{out}/round-0")]

    ens = E.load_ensemble(spark, f"{out}/round-0/ensemble")
    scans = patches.where("purpose = 'train'").select("scan_id").distinct()
    scored = score_volume(scan_voxels(spark, folder).join(scans, "scan_id", "left_semi"), ens)
    for known in (V.trace_zone(current_trace(spark, folder)), patch_centres(spark, folder)):
        scored = scored.join(known.select(*V.VOXEL), V.VOXEL, "left_anti")
    drawn = sampling.draw_weighted(scored.select(*V.VOXEL, "trees_for_1"), ["scan_id"], V.VOXEL, 1 + F.col("trees_for_1"), per_scan, s.split_seed)
    sinks.write_table(drawn, f"{out}/drawn")
    centres = spark.read.schema(drawn.schema).parquet(f"{out}/drawn").select(
        (-1 - F.shiftrightunsigned(F.xxhash64(*V.VOXEL), 1)).alias("centre_id"), *V.VOXEL, F.lit("train").alias("purpose"), F.lit(0).alias("label"))
    hard = extract_patches(V.merge_voxels(near_centres(scan_voxels(spark, folder), centres)), centres)
    sinks.write_table(hard, f"{out}/hard")
    both = patches.unionByName(spark.read.schema(hard.schema).parquet(f"{out}/hard"))
    rounds.append(_fit_on_patches(spark, both, s, f"{out}/round-1"))
    return reduce(DataFrame.union, [r.select(F.lit(n).alias("round"), "model", "tn", "fp", "fn", "tp") for n, r in enumerate(rounds)])


def classify_volume(
    spark: SparkSession,
    folder: str,
    scan_ids: list[int] | None = None,
    setting: str = "reference",
    out: str | None = None,
    ensemble_root: str | None = None,
) -> DataFrame:
    """Foreground map: every voxel with a full neighbourhood, scored by the
    saved ensemble; written partitioned by scan."""
    ens = _fitted(spark, folder, setting, ensemble_root)
    deliveries = scan_voxels(spark, folder)
    if scan_ids is not None:
        deliveries = deliveries.where(F.col("scan_id").isin(*scan_ids))
    scored = score_volume(deliveries, ens).select(*MAP_COLUMNS)
    out = out or run_folder(spark, "foreground_map")
    sinks.write_partitioned(scored, out, "scan_id")
    return spark.read.schema(scored.schema).parquet(out).select(*MAP_COLUMNS)


def evaluate_volume_map(
    spark: SparkSession, folder: str, setting: str = "reference", ensemble_root: str | None = None
) -> DataFrame:
    """Confusion counts of the foreground map against the trace, per scan and model.

    Unmarked voxels within two voxels of the trace are counted apart, as uncertain:
    traces are drawn by hand and may be off by so much.
    """
    from voxelspark.operators import volume as V
    from voxelspark.plans.volume_jobs import current_trace

    scored = classify_volume(spark, folder, setting=setting, ensemble_root=ensemble_root)
    zone = V.trace_zone(current_trace(spark, folder))
    label = F.when(F.col("traced").isNull(), 0).when(F.col("traced"), 1)  # null: uncertain
    cells = _cells(scored.join(zone, V.VOXEL, "left").withColumn("label", label), MODEL_COLUMNS, ("scan_id",))
    count = lambda actual, predicted: F.count_if((F.col("actual") == actual) & (F.col("predicted") == predicted))
    return cells.groupBy("scan_id", "model").agg(
        count(0, 0).alias("tn"), count(0, 1).alias("fp"), count(1, 0).alias("fn"), count(1, 1).alias("tp"),
        F.count_if(F.col("actual").isNull()).alias("uncertain"))


def cross_validate_scans(
    spark: SparkSession, folder: str, setting: str = "reference", folds: int = 3
) -> DataFrame:
    """Confusion counts of each scan's training patches by an ensemble that saw none of its scan.

    Scans are dealt into ``folds`` folds, or one each when there are fewer.  Each
    fold is scored by an ensemble trained on the patches of all others.
    """
    from voxelspark.plans.volume_jobs import extract_patches

    s = settings(spark, folder, setting)
    work_root(spark)
    patches = extract_patches(spark, folder).where("purpose = 'train'").select("centre_id", "scan_id", "pixels", "label").checkpoint()
    scans = dense_position(patches.select("scan_id").distinct(), [], ["scan_id"], out_col="place")
    n = scans.count()
    if n < 2:
        raise ValueError(f"{n} scans hold complete training patches; at least two are needed to hold one out")
    folds = min(folds, n)
    dealt = patches.join(scans.select("scan_id", (F.col("place") % folds).cast("int").alias("fold")), "scan_id").checkpoint()
    parts = []
    for fold in range(folds):
        ens = E.fit_ensemble(dealt.where(F.col("fold") != fold), ["centre_id"], s)
        scored = E.score(_features(dealt.where(F.col("fold") == fold), s), ens)
        parts.append(_cells(scored, MODEL_COLUMNS, ("scan_id", "fold")))
    cells = reduce(DataFrame.union, parts)
    return P.confusion_counts(cells, ["scan_id", "model", "fold"]).select("scan_id", "model", "fold", "tn", "fp", "fn", "tp")
