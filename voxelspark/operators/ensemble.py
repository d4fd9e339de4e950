"""The three-model tree ensemble: RF1, BT1 and BT2, and their vote.

* RF1, a random forest (entropy, about sqrt(width) features per split,
  bootstrap), fits split 0 of the training rows.
* BT1, gradient-boosted trees of depth 2 (logistic loss, step 0.1), fits
  split 1.
* BT2, a shorter boosting run, fits split 2 after keeping every foreground row
  and a share of the background.

Features are the patch intensities, each set to 0 when NaN or not above the
threshold; ``VectorAssembler`` stores each row in the smaller of dense and
sparse form, which for mostly-dark patches is sparse.

The forest predicts the class most trees vote for, ties to 0.  ``pyspark.ml``
averages leaf probabilities instead, so the forest runs with ``leafCol`` and
each row's leaf indices are looked up in a per-tree table of leaf classes,
read from the saved model.  The boosted models predict 1 when the weighted
tree sum (their margin) is above 0, which is ``pyspark.ml``'s own rule.

An ensemble is saved under one root as a version folder holding the three
models and a settings file (threshold, width, vote rule); see
:func:`save_ensemble`.
"""

from __future__ import annotations

import json
import logging
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass, fields, replace

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorAssembler, VectorSizeHint
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voxelspark.functions.features import thresholded
from voxelspark.operators.predictions import vote_expr
from voxelspark.operators.sampling import REBALANCE_SEED, rebalance, split_rows
from voxelspark.session import (
    latest_complete_version,
    next_version,
    path_exists,
    read_text,
    run_folder,
    write_new_text,
)
from voxelspark.sources.patch_lines import DEFAULT_SHAPE

LOG = logging.getLogger(__name__)

#: Training rows that one task holds at most, on average; each of the three learners sees a third.
#: In every step of a tree, each task sends counts for all pixels, so fewer tasks shuffle less.
ROWS_PER_TASK = 60_000


@dataclass(frozen=True)
class EnsembleSettings:
    """What a trained ensemble depends on, besides its rows.

    ``training_partitions`` is the least number of tasks that training can use at once.
    Another number draws other samples.  An ensemble's training uses more when there are more than
    ``ROWS_PER_TASK`` rows for each.
    """

    name: str = "reference"
    rf_trees: int = 100
    rf_depth: int = 30
    rf_impurity: str = "entropy"
    rf_seed: int = 123917
    bt1_rounds: int = 100
    bt2_rounds: int = 50
    bt_depth: int = 2
    threshold: float = 20.0
    split_seed: int = 11
    min_votes: int = 3
    background_fraction: float = 1.0
    max_bins: int = 32
    bt_seed: int = 0
    step_size: float = 0.1
    rebalance_seed: int = REBALANCE_SEED
    width: int = DEFAULT_SHAPE.width
    training_partitions: int = 16

    @classmethod
    def from_row(cls, row) -> "EnsembleSettings":
        d = row.asDict()
        kw = {f.name: d[f.name] for f in fields(cls) if f.name in d and d[f.name] is not None}
        for f in fields(cls):
            if f.name in kw:
                kw[f.name] = type(getattr(cls(), f.name))(kw[f.name])
        return cls(**kw)

    def with_(self, **kw) -> "EnsembleSettings":
        return replace(self, **kw)


def load_settings(settings_table: DataFrame, name: str = "reference") -> EnsembleSettings:
    """One named row of a settings table (a handful of rows) as settings."""
    rows = settings_table.where(F.col("name") == name).limit(2).collect()
    if len(rows) != 1:
        raise KeyError(f"no single ensemble setting named {name!r}")
    return EnsembleSettings.from_row(rows[0])


class OneClassSplit(ValueError):
    pass


def feature_column(pixels: Column, threshold: float | None) -> Column:
    """The feature vector; ``threshold`` is None for pixels that have been through it."""
    return array_to_vector(pixels if threshold is None else thresholded(pixels, threshold))


# Declares the label as a two-valued class, so that the learners know both
# classes even when a small training split holds rows of only one.
_BINARY_LABEL = {"ml_attr": {"type": "nominal", "num_vals": 2, "name": "label"}}


def with_features(
    df: DataFrame, threshold: float | None, pixels_col: str = "pixels", width: int = DEFAULT_SHAPE.width
) -> DataFrame:
    """Replace ``pixels`` with a ``features`` vector (dense or sparse storage).

    The declared width lets the step run on streams too, where the assembler
    cannot look at rows to learn vector sizes.
    """
    dense = df.withColumn("_dense", feature_column(F.col(pixels_col), threshold)).drop(pixels_col)
    if "label" in dense.columns:
        dense = dense.withColumn("label", F.col("label").alias("label", metadata=_BINARY_LABEL))
    sized = VectorSizeHint(inputCol="_dense", size=width, handleInvalid="error").transform(dense)
    return VectorAssembler(inputCols=["_dense"], outputCol="features").transform(sized).drop("_dense")


def _forest(s: EnsembleSettings) -> RandomForestClassifier:
    return RandomForestClassifier(
        featuresCol="features",
        labelCol="label",
        numTrees=s.rf_trees,
        maxDepth=s.rf_depth,
        impurity=s.rf_impurity,
        featureSubsetStrategy="sqrt",
        subsamplingRate=1.0,
        bootstrap=True,
        maxBins=s.max_bins,
        minInstancesPerNode=1,
        minInfoGain=0.0,
        seed=s.rf_seed,
    )


def _boosted(s: EnsembleSettings, rounds: int) -> GBTClassifier:
    return GBTClassifier(
        featuresCol="features",
        labelCol="label",
        maxIter=rounds,
        maxDepth=s.bt_depth,
        stepSize=s.step_size,
        lossType="logistic",
        featureSubsetStrategy="all",
        subsamplingRate=1.0,
        maxBins=s.max_bins,
        minInstancesPerNode=1,
        minInfoGain=0.0,
        seed=s.bt_seed,
    )


def check_two_classes(df: DataFrame, what: str, strict: bool = True) -> dict[int, int]:
    """Label counts of ``df``; fails (or, with ``strict=False``, warns) when
    fewer than two classes are present, and always fails on no rows."""
    counts = {int(r["label"]): int(r["count"]) for r in df.groupBy("label").count().collect()}
    present = [k for k, v in counts.items() if v > 0]
    if not present:
        raise OneClassSplit(f"{what} holds no rows")
    if len(present) < 2:
        if strict:
            raise OneClassSplit(f"{what} holds only one class: {counts}")
        LOG.warning("%s holds only one class %s; its model will predict that class", what, counts)
    return counts


def fit_forest(train: DataFrame, s: EnsembleSettings, weight_col: str | None = None) -> RandomForestClassificationModel:
    est = _forest(s)
    if weight_col:
        est = est.setWeightCol(weight_col)
    return voting_forest(train.sparkSession, est.fit(train))


def fit_boosted(train: DataFrame, s: EnsembleSettings, rounds: int) -> GBTClassificationModel:
    return _boosted(s, rounds).fit(train)


@dataclass
class Ensemble:
    settings: EnsembleSettings
    rf1: RandomForestClassificationModel
    bt1: GBTClassificationModel
    bt2: GBTClassificationModel
    root: str | None = None
    version_dir: str | None = None

    def models(self) -> dict:
        return {"RF1": self.rf1, "BT1": self.bt1, "BT2": self.bt2}


def placed(rows: DataFrame, keys: list[str], s: EnsembleSettings) -> DataFrame:
    """``rows`` dealt by their keys over ``s.training_partitions``, in key order.

    The learners draw their samples partition by partition.  This way the same rows
    give the same models, however they were read and on any number of cores."""
    return rows.repartition(s.training_partitions, *keys).sortWithinPartitions(*keys)


def split_training(rows: DataFrame, keys: list[str], s: EnsembleSettings) -> DataFrame:
    """``rows`` with their ``split`` 0, 1 or 2, placed for training."""
    return split_rows(placed(rows, keys, s), keys, seed=s.split_seed)


def training_tasks(rows: int, s: EnsembleSettings) -> int:
    """Over how many tasks an ensemble's training rows are dealt."""
    return max(s.training_partitions, -(-rows // ROWS_PER_TASK))


def fit_ensemble(rows: DataFrame, keys: list[str], s: EnsembleSettings, strict: bool = False) -> Ensemble:
    """Fit RF1, BT1 and BT2 on three disjoint random thirds of ``rows``
    (``keys``, ``pixels``, ``label``).  With ``strict``, a split holding one
    class is an error; otherwise a warning."""
    tasks = training_tasks(rows.count(), s)
    # Features first: mostly dark patches are far smaller in sparse form, and these are shuffled and sorted.
    feats = with_features(rows.select(*keys, "pixels", "label"), s.threshold, width=s.width)
    feats = split_training(feats, keys, s.with_(training_partitions=tasks)).persist()
    try:
        s0 = feats.where(F.col("split") == 0)
        s1 = feats.where(F.col("split") == 1)
        s2 = rebalance(
            feats.where(F.col("split") == 2), keys, s.background_fraction, seed=s.rebalance_seed
        )
        for part, name in ((s0, "split 0 (RF1)"), (s1, "split 1 (BT1)"), (s2, "split 2 (BT2)")):
            check_two_classes(part, name, strict)
        # The three learners share nothing but the cached features, so they
        # are fitted at once from three driver threads; Spark runs their jobs
        # side by side on the free cores.  Seeds fix each model, so the result
        # does not depend on how the jobs interleave.
        with ThreadPoolExecutor(max_workers=3) as pool:
            rf1_job = pool.submit(fit_forest, s0, s)
            bt1_job = pool.submit(fit_boosted, s1, s, s.bt1_rounds)
            bt2_job = pool.submit(fit_boosted, s2, s, s.bt2_rounds)
            rf1, bt1, bt2 = rf1_job.result(), bt1_job.result(), bt2_job.result()
    finally:
        feats.unpersist()
    return Ensemble(s, rf1, bt1, bt2)


# ---------------------------------------------------------------- saving


def save_ensemble(ens: Ensemble, root: str, replace_existing: bool = False) -> str:
    """Write the three models and the settings as the next version of ``root``.

    An existing ensemble under ``root`` is replaced only when
    ``replace_existing`` is true; the old version is left in place and the
    new one, marked complete last, is what :func:`load_ensemble` reads.
    """
    spark = SparkSession.getActiveSession()
    if latest_complete_version(spark, root) is not None and not replace_existing:
        raise FileExistsError(f"an ensemble is already saved under {root}")
    folder = f"{root.rstrip('/')}/v{next_version(spark, root):05d}"
    for name, model in ens.models().items():
        model.write().save(f"{folder}/{name}")
    write_new_text(spark, f"{folder}/settings.json", json.dumps(asdict(ens.settings)))
    write_new_text(spark, f"{folder}/_COMPLETE", "")
    ens.root, ens.version_dir = root, folder
    return folder


def load_ensemble(spark: SparkSession, root: str) -> Ensemble:
    folder = latest_complete_version(spark, root)
    if folder is None:
        raise FileNotFoundError(f"no saved ensemble under {root}")
    for name in ("RF1", "BT1", "BT2"):
        if not path_exists(spark, f"{folder}/{name}/metadata"):
            raise FileNotFoundError(f"saved ensemble {folder} lacks model {name}")
    settings = EnsembleSettings(**json.loads(read_text(spark, f"{folder}/settings.json")))
    ens = Ensemble(
        settings,
        RandomForestClassificationModel.load(f"{folder}/RF1"),
        GBTClassificationModel.load(f"{folder}/BT1"),
        GBTClassificationModel.load(f"{folder}/BT2"),
    )
    ens.root, ens.version_dir = root, folder
    return ens


def describe_ensemble(ens: Ensemble) -> list[dict]:
    s = ens.settings
    out = []
    for name, model in ens.models().items():
        out.append(
            {
                "model": name,
                "trees": int(len(model.trees)),
                "max_depth": int(max(t.depth for t in model.trees)),
                "threshold": float(s.threshold),
                "width": int(s.width),
                "min_votes": int(s.min_votes),
            }
        )
    return out


# ---------------------------------------------------------------- scoring


def voting_forest(spark: SparkSession, forest: RandomForestClassificationModel) -> RandomForestClassificationModel:
    """The same forest with one whole vote in every leaf, for the leaf's class.

    A forest adds up the class shares of the leaves that a row falls into.  With
    a single 1 in each leaf that sum is the number of trees that vote for a class.
    The saved node table is rewritten by Spark, so a forest may be of any size.
    """
    scratch = run_folder(spark, "forest")
    fitted, voting = f"{scratch}/fitted", f"{scratch}/voting"
    forest.write().save(fitted)
    nodes = spark.read.parquet(f"{fitted}/data")
    vote = F.transform("nodeData.impurityStats", lambda _, c: (c == F.col("nodeData.prediction")).cast("double"))
    nodes.withColumn("nodeData", F.col("nodeData").withField("impurityStats", vote)).write.parquet(f"{voting}/data")
    spark.read.parquet(f"{fitted}/treesMetadata").write.parquet(f"{voting}/treesMetadata")
    spark.read.text(f"{fitted}/metadata").coalesce(1).write.text(f"{voting}/metadata")
    return RandomForestClassificationModel.load(voting)


def score_forest_votes(df: DataFrame, forest: RandomForestClassificationModel) -> DataFrame:
    """Add ``trees_for_1`` and ``rf1`` (1 when more than half the trees vote 1).

    ``forest`` is one that :func:`fit_forest` made.
    """
    model = forest.copy()
    model.setRawPredictionCol("_votes").setProbabilityCol("").setPredictionCol("")
    votes = F.coalesce(F.get(vector_to_array("_votes"), F.lit(1)), F.lit(0.0))  # one class only: no votes for 1
    return (
        model.transform(df)
        .withColumn("trees_for_1", F.round(votes).cast("int"))
        .withColumn("rf1", (F.col("trees_for_1") * 2 > F.lit(forest.getNumTrees)).cast("int"))
        .drop("_votes")
    )


def score_boosted_margin(df: DataFrame, model: GBTClassificationModel, name: str) -> DataFrame:
    """Add ``<name>_margin`` (weighted tree sum) and ``<name>`` (margin > 0)."""
    m = model.copy()
    raw = f"_{name}_raw"
    m.setRawPredictionCol(raw).setProbabilityCol("").setPredictionCol("")
    out = m.transform(df)
    margin = vector_to_array(F.col(raw))[1]
    return (
        out.withColumn(f"{name}_margin", margin)
        .withColumn(name, (F.col(f"{name}_margin") > 0).cast("int"))
        .drop(raw)
    )


def score(
    df: DataFrame,
    ens: Ensemble,
    min_votes: int | None = None,
) -> DataFrame:
    """Add rf1, bt1, bt2 and vote to rows with a ``features`` column.

    All three models run in one narrow pass over the rows.
    """
    out = score_forest_votes(df, ens.rf1)
    out = score_boosted_margin(out, ens.bt1, "bt1")
    out = score_boosted_margin(out, ens.bt2, "bt2")
    mv = ens.settings.min_votes if min_votes is None else min_votes
    return out.withColumn("vote", vote_expr(mv)).drop("bt1_margin", "bt2_margin")


def boosting_rounds(model: GBTClassificationModel, train: DataFrame) -> list[dict]:
    """Per round: tree weight, tree depth and the training loss after it."""
    losses = model.evaluateEachIteration(train)
    return [
        {
            "iteration": i,
            "weight": float(w),
            "depth": int(t.depth),
            "train_loss": float(loss),
        }
        for i, (w, t, loss) in enumerate(zip(model.treeWeights, model.trees, losses))
    ]


# ---------------------------------------------------------------- ml interface


class VoxelEnsemble(Estimator):
    """``pyspark.ml`` estimator for the ensemble, for use in pipelines.

    ``fit`` takes rows with ``keys``, ``pixels`` and ``label`` and returns a
    :class:`VoxelEnsembleModel`; the split, rebalancing and the three learners
    follow ``settings``.
    """

    def __init__(self, settings: EnsembleSettings = EnsembleSettings(), keys: tuple[str, ...] = ("file", "line")):
        super().__init__()
        self.settings = settings
        self.keys = list(keys)

    def _fit(self, dataset: DataFrame) -> "VoxelEnsembleModel":
        return VoxelEnsembleModel(fit_ensemble(dataset, self.keys, self.settings))


class VoxelEnsembleModel(Model):
    """Adds ``trees_for_1``, ``rf1``, ``bt1``, ``bt2`` and ``vote`` to rows with ``pixels``."""

    def __init__(self, ensemble: Ensemble):
        super().__init__()
        self.ensemble = ensemble

    def _transform(self, dataset: DataFrame) -> DataFrame:
        s = self.ensemble.settings
        feats = with_features(dataset, s.threshold, width=s.width)
        return score(feats, self.ensemble)

    def save(self, root: str, replace_existing: bool = False) -> str:
        return save_ensemble(self.ensemble, root, replace_existing)

    @staticmethod
    def load(root: str) -> "VoxelEnsembleModel":
        return VoxelEnsembleModel(load_ensemble(SparkSession.getActiveSession(), root))
