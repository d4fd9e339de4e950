"""Operators over prediction tables: alignment, voting and metrics.

A prediction table holds one row per (run_id, model, row_no) with the row's
label and the model's prediction; retried writers may have written a row twice,
identically.  Every operator here starts from one aggregation, the *grid*:
``groupBy(run_id, row_no)`` with one conditional aggregate per model.  That
single shuffle replaces the chain of equi-joins that gathers three prediction
sets, collapses repeated rows for free (a repeat gives the same maximum), and
keeps the hot path inside whole-stage codegen.  Metrics are then small
partial aggregations over the grid.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voxelspark.operators.ordering import dense_position

# Model names in their fixed report order; VOTE is the ensemble.
MODELS = ("RF1", "BT1", "BT2")
REPORT_ORDER = ("RF1", "BT1", "BT2", "VOTE")
DEFAULT_MIN_VOTES = 3


def distinct_predictions(outputs: DataFrame) -> DataFrame:
    """One row per (run_id, model, row_no): repeated writes count once."""
    return outputs.select(
        "run_id",
        "model",
        "row_no",
        F.col("label").cast("int").alias("label"),
        F.col("prediction").cast("int").alias("prediction"),
    ).dropDuplicates(["run_id", "model", "row_no"])


def prediction_grid(outputs: DataFrame) -> DataFrame:
    """``(run_id, row_no, label, rf1, bt1, bt2)``; a model's column is null
    where that model has no row.  Every (run_id, row_no) held by any model
    appears once."""
    aggs = [
        F.max(F.when(F.col("model") == m, F.col("prediction"))).cast("int").alias(m.lower())
        for m in MODELS
    ]
    labels = [
        F.max(F.when(F.col("model") == m, F.col("label"))).cast("int").alias(f"{m.lower()}_label")
        for m in MODELS
    ]
    grid = outputs.groupBy("run_id", "row_no").agg(*labels, *aggs)
    # An aligned row and its vote have the label that RF1's row states, null included.
    return grid.withColumn("label", F.col("rf1_label"))


def _all_present() -> Column:
    return F.col("rf1").isNotNull() & F.col("bt1").isNotNull() & F.col("bt2").isNotNull()


def align_by_id(outputs: DataFrame) -> DataFrame:
    """Rows that all three models scored, with the three predictions side by side."""
    return prediction_grid(outputs).where(_all_present()).select(
        "run_id", "row_no", "label", "rf1", "bt1", "bt2"
    )


def vote_expr(min_votes: int | Column = DEFAULT_MIN_VOTES) -> Column:
    """1 when at least ``min_votes`` of rf1, bt1, bt2 are 1, else 0."""
    votes = F.col("rf1") + F.col("bt1") + F.col("bt2")
    threshold = min_votes if isinstance(min_votes, Column) else F.lit(int(min_votes))
    return (votes >= threshold).cast("int")


def ensemble_vote(aligned: DataFrame, min_votes: int = DEFAULT_MIN_VOTES) -> DataFrame:
    """Add ``votes`` and ``vote`` to aligned rows (default: unanimous)."""
    if int(min_votes) not in (1, 2, 3):
        raise ValueError(f"min_votes must be 1, 2 or 3, got {min_votes}")
    return aligned.select(
        "run_id",
        "row_no",
        "label",
        (F.col("rf1") + F.col("bt1") + F.col("bt2")).cast("int").alias("votes"),
        vote_expr(min_votes).alias("vote"),
    )


def scored_long(outputs: DataFrame, min_votes: int = DEFAULT_MIN_VOTES) -> DataFrame:
    """Labelled rows as ``(run_id, row_no, model, actual, predicted)``.

    Each model contributes the rows it scored; VOTE contributes the rows all
    three scored.  Runs whose labels are null contribute nothing.
    """
    grid = prediction_grid(outputs)
    vote = F.when(_all_present(), vote_expr(min_votes))
    pairs = F.array(
        *[
            F.struct(
                F.lit(m).alias("model"),
                F.col(f"{m.lower()}_label").alias("actual"),
                F.col(m.lower()).alias("predicted"),
            )
            for m in MODELS
        ],
        F.struct(F.lit("VOTE").alias("model"), F.col("label").alias("actual"), vote.alias("predicted")),
    )
    return (
        grid.select("run_id", "row_no", F.explode(pairs).alias("p"))
        .select("run_id", "row_no", "p.model", "p.actual", "p.predicted")
        .where(F.col("predicted").isNotNull() & F.col("actual").isNotNull())
    )


def confusion_counts(scored: DataFrame, keys: list[str]) -> DataFrame:
    """Per ``keys``: n, tn, fp, fn, tp from ``actual`` and ``predicted`` columns."""
    a, p = F.col("actual"), F.col("predicted")

    def cell(actual: int, predicted: int) -> Column:
        return F.sum(((a == actual) & (p == predicted)).cast("long")).alias(
            {(0, 0): "tn", (0, 1): "fp", (1, 0): "fn", (1, 1): "tp"}[(actual, predicted)]
        )

    return scored.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), cell(0, 0), cell(0, 1), cell(1, 0), cell(1, 1)
    )


def _accuracy_col() -> Column:
    return ((F.col("tn") + F.col("tp")) / F.col("n")).alias("accuracy")


def model_confusion(outputs: DataFrame, min_votes: int = DEFAULT_MIN_VOTES) -> DataFrame:
    """``(run_id, model, n, tn, fp, fn, tp)`` for RF1, BT1, BT2 and VOTE per labelled run."""
    return confusion_counts(scored_long(outputs, min_votes), ["run_id", "model"])


def accuracy(outputs: DataFrame, min_votes: int = DEFAULT_MIN_VOTES) -> DataFrame:
    return model_confusion(outputs, min_votes).select(
        "run_id",
        "model",
        "n",
        (F.col("tn") + F.col("tp")).alias("correct"),
        _accuracy_col(),
    )


def cells_long(counts: DataFrame, keys: list[str]) -> DataFrame:
    """Unpivot tn/fp/fn/tp into four ``(actual, predicted, n)`` rows per key."""
    cells = F.array(
        *[
            F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"), F.col(name).alias("n"))
            for a, p, name in ((0, 0, "tn"), (0, 1, "fp"), (1, 0, "fn"), (1, 1, "tp"))
        ]
    )
    return counts.select(*keys, F.explode(cells).alias("c")).select(
        *keys, "c.actual", "c.predicted", "c.n"
    )


def confusion_matrix(outputs: DataFrame, min_votes: int = DEFAULT_MIN_VOTES) -> DataFrame:
    """All four (actual, predicted) cells per labelled run and model, zero-filled."""
    return cells_long(model_confusion(outputs, min_votes), ["run_id", "model"])


def precision_recall(outputs: DataFrame, min_votes: int = DEFAULT_MIN_VOTES) -> DataFrame:
    c = model_confusion(outputs, min_votes)
    tp, fp, fn, tn = (F.col(x) for x in ("tp", "fp", "fn", "tn"))

    def ratio(num: Column, den: Column) -> Column:
        return F.when(den > 0, num / den)

    return c.select(
        "run_id",
        "model",
        "tp",
        "fp",
        "fn",
        "tn",
        ratio(tp, tp + fp).alias("precision"),
        ratio(tp, tp + fn).alias("recall"),
        ratio(2 * tp, 2 * tp + fp + fn).alias("f1"),
        ratio(tn, tn + fp).alias("specificity"),
    )


def baseline_comparison(outputs: DataFrame, min_votes: int = DEFAULT_MIN_VOTES) -> DataFrame:
    """Accuracy against always predicting the majority class of the same rows."""
    c = model_confusion(outputs, min_votes)
    share0 = (F.col("tn") + F.col("fp")) / F.col("n")
    share1 = (F.col("fn") + F.col("tp")) / F.col("n")
    return (
        c.select("run_id", "model", _accuracy_col(), F.greatest(share0, share1).alias("baseline"))
        .withColumn("lift", F.col("accuracy") - F.col("baseline"))
        .withColumn("beats", F.col("lift") > 0)
    )


def vote_rule_comparison(outputs: DataFrame) -> DataFrame:
    """Confusion counts of the vote for min_votes 1, 2 and 3 per labelled run.

    Rows are first reduced to (run, votes, label) counts, at most eight per
    run, and only those are expanded over the three rules."""
    aligned = align_by_id(outputs).where(F.col("label").isNotNull())
    pre = aligned.groupBy(
        "run_id", (F.col("rf1") + F.col("bt1") + F.col("bt2")).alias("votes"), "label"
    ).agg(F.count(F.lit(1)).alias("k"))
    rules = pre.select("*", F.explode(F.array(F.lit(1), F.lit(2), F.lit(3))).alias("min_votes"))
    voted = (F.col("votes") >= F.col("min_votes")).cast("int")

    def cell(a: int, p: int) -> Column:
        return F.sum(F.when((F.col("label") == a) & (voted == p), F.col("k")).otherwise(0))

    return (
        rules.groupBy("run_id", "min_votes")
        .agg(
            cell(0, 0).cast("long").alias("tn"),
            cell(0, 1).cast("long").alias("fp"),
            cell(1, 0).cast("long").alias("fn"),
            cell(1, 1).cast("long").alias("tp"),
            F.sum("k").alias("n"),
        )
        .select("run_id", F.col("min_votes").cast("int"), "tn", "fp", "fn", "tp", _accuracy_col())
    )


def model_agreement(outputs: DataFrame) -> DataFrame:
    return align_by_id(outputs).groupBy("run_id", "rf1", "bt1", "bt2").agg(
        F.count(F.lit(1)).alias("n"), F.sum("label").cast("long").alias("positives")
    )


def prediction_completeness(outputs: DataFrame) -> DataFrame:
    """Lost and repeated rows per run and model, before voting."""
    per_row = outputs.groupBy("run_id", "row_no").agg(
        *[F.sum((F.col("model") == m).cast("long")).alias(m) for m in MODELS]
    )
    per_model = per_row.select(
        "run_id",
        F.explode(
            F.array(*[F.struct(F.lit(m).alias("model"), F.col(m).alias("k")) for m in MODELS])
        ).alias("e"),
    ).select("run_id", "e.model", "e.k")
    rows_in = F.sum("k")
    distinct_rows = F.sum((F.col("k") > 0).cast("long"))
    missing = F.sum((F.col("k") == 0).cast("long"))
    return per_model.groupBy("run_id", "model").agg(
        rows_in.alias("rows_in"),
        distinct_rows.alias("distinct_rows"),
        (rows_in - distinct_rows).alias("repeated"),
        missing.alias("missing"),
        (missing == 0).alias("complete"),
    )


def align_by_position(outputs: DataFrame) -> DataFrame:
    """Pair the n-th prediction of each model in a run, as for sets written
    without ids.  Positions come from :func:`dense_position`, so no run is
    gathered into one task."""
    rows = distinct_predictions(outputs).where(F.col("model").isin(*MODELS))
    positioned = dense_position(rows, ["run_id", "model"], ["row_no"])
    aggs = [
        F.max(F.when(F.col("model") == m, F.col("prediction"))).cast("int").alias(m.lower())
        for m in MODELS
    ]
    return (
        positioned.groupBy("run_id", "position")
        .agg(F.max(F.when(F.col("model") == "RF1", F.col("label"))).cast("int").alias("label"), *aggs)
        .where(_all_present())
        .select("run_id", "position", "label", "rf1", "bt1", "bt2")
    )


def unequal_runs(outputs: DataFrame) -> DataFrame:
    """Runs whose three models hold different numbers of distinct rows."""
    counts = distinct_predictions(outputs).groupBy("run_id").agg(
        *[F.sum((F.col("model") == m).cast("long")).alias(m.lower()) for m in MODELS]
    )
    return counts.where(
        (F.col("rf1") != F.col("bt1")) | (F.col("rf1") != F.col("bt2"))
    )


def keyed_votes(outputs: DataFrame, min_votes: int = DEFAULT_MIN_VOTES) -> DataFrame:
    return align_by_id(outputs).select("run_id", "row_no", vote_expr(min_votes).alias("vote"))


def ordered_votes(outputs: DataFrame, min_votes: int = DEFAULT_MIN_VOTES) -> DataFrame:
    """One vote per row scored by all three models, numbered in row order per run."""
    votes = keyed_votes(outputs, min_votes)
    return dense_position(votes, ["run_id"], ["row_no"]).select(
        "run_id", "position", "row_no", F.col("vote").cast("string").alias("vote")
    )


def report_position(model: Column) -> Column:
    """1, 2, 3, 4 for RF1, BT1, BT2, VOTE."""
    expr = None
    for i, name in enumerate(REPORT_ORDER, start=1):
        expr = (F.when(model == name, i) if expr is None else expr.when(model == name, i))
    return expr.cast("int")
