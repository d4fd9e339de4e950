"""Repeatable random splits and samples.

Spark's ``randomSplit`` and ``sample`` depend on how rows are partitioned.
Here every row draws ``u`` in [0, 1) from a hash of a seed and the row's key
columns (the first 32 bits of an MD5 digest), so a row's draw depends on
nothing but its key and the seed: the same input gives the same assignment
on any cluster, each draw is a per-row narrow expression, and no shuffle is
needed.  Different seeds give independent draws.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SPLIT_SEED = 11
REBALANCE_SEED = 12345
DEFAULT_WEIGHTS = (0.33, 0.33, 0.33)


def uniform(seed: int, keys: Sequence[str | Column]) -> Column:
    """``u`` in [0, 1) from MD5 of ``seed:key1:key2...``."""
    text = F.concat_ws(":", F.lit(str(seed)), *[F.col(k) if isinstance(k, str) else k for k in keys])
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)


def split_index(u: Column, weights: Sequence[float] = DEFAULT_WEIGHTS) -> Column:
    """Split number from ``u`` and the weights, normalised to sum to 1."""
    total = float(sum(weights))
    if total <= 0 or any(w < 0 for w in weights):
        raise ValueError(f"bad split weights {weights}")
    bounds, acc = [], 0.0
    for w in weights[:-1]:
        acc += w / total
        bounds.append(acc)
    expr = None
    for i, b in enumerate(bounds):
        expr = F.when(u < b, i) if expr is None else expr.when(u < b, i)
    last = len(weights) - 1
    return (F.lit(last) if expr is None else expr.otherwise(last)).cast("int")


def split_rows(
    df: DataFrame,
    keys: Sequence[str],
    seed: int = SPLIT_SEED,
    weights: Sequence[float] = DEFAULT_WEIGHTS,
) -> DataFrame:
    """Add ``split``: 0, 1 or 2, unstratified, one per row."""
    return df.withColumn("split", split_index(uniform(seed, keys), weights))


def rebalance(
    df: DataFrame,
    keys: Sequence[str],
    background_fraction: float = 1.0,
    seed: int = REBALANCE_SEED,
    label_col: str = "label",
) -> DataFrame:
    """Keep every label-1 row and each label-0 row with probability ``f``.

    ``f = 1`` keeps every row.  The draw uses its own seed, independent of
    the split's.
    """
    f = float(background_fraction)
    if not 0.0 <= f <= 1.0:
        raise ValueError(f"background_fraction must be in [0, 1], got {f}")
    if f >= 1.0:
        return df
    return df.where((F.col(label_col) == 1) | (uniform(seed, keys) < F.lit(f)))


def draw_weighted(
    df: DataFrame, groups: Sequence[str], keys: Sequence[str], weight: Column, n: int, seed: int
) -> DataFrame:
    """``n`` rows of each group (all when it has fewer), drawn one after another without
    replacement, each with a chance in proportion to its weight.

    Every row waits for a random time that is shorter the larger its weight, and the first
    ones are taken.  Tasks hand on their own first ``n`` of a group only.
    """
    wait = -F.log(1 - uniform(seed, keys)) / weight
    first = Window.partitionBy(*groups).orderBy("_wait", *keys)
    return df.withColumn("_wait", wait).withColumn("_place", F.row_number().over(first)).where(
        F.col("_place") <= n).drop("_wait", "_place")


def filter_class(df: DataFrame, k: int, label_col: str = "label") -> DataFrame:
    if k not in (0, 1):
        raise ValueError(f"class must be 0 or 1, got {k}")
    return df.where(F.col(label_col) == k)


def union_patches(a: DataFrame, b: DataFrame) -> DataFrame:
    """Bag union by column name; duplicates kept."""
    return a.unionByName(b)


def class_counts(df: DataFrame, group_cols: Sequence[str], label_col: str = "label") -> DataFrame:
    """Per group: n0, n1 and n (a partial aggregation)."""
    lab = F.col(label_col)
    return df.groupBy(*group_cols).agg(
        F.sum((lab == 0).cast("long")).alias("n0"),
        F.sum((lab == 1).cast("long")).alias("n1"),
        F.count(F.lit(1)).alias("n"),
    )


def class_distribution(df: DataFrame, group_cols: Sequence[str], label_col: str = "label") -> DataFrame:
    """One row per group and label 0 and 1 (zero-filled) with ``n`` and ``share``."""
    counts = class_counts(df, group_cols, label_col)
    cells = F.array(
        F.struct(F.lit(0).alias("label"), F.col("n0").alias("k")),
        F.struct(F.lit(1).alias("label"), F.col("n1").alias("k")),
    )
    return counts.select(*group_cols, "n", F.explode(cells).alias("c")).select(
        *group_cols,
        F.col("c.label").cast("int").alias("label"),
        F.col("c.k").alias("n"),
        F.round(F.col("c.k") / F.col("n"), 6).alias("share"),
    )


def class_weights(df: DataFrame, label_col: str = "label") -> DataFrame:
    """Add ``weight = N / (2 * n_label)``; both classes then weigh N/2 in total.

    The per-label counts have at most one row per label, so they are
    broadcast to the rows.
    """
    counts = df.groupBy(label_col).agg(F.count(F.lit(1)).alias("_n_label"))
    counts = counts.withColumn("_n", F.sum("_n_label").over(Window.partitionBy()))
    weights = counts.select(
        label_col, (F.col("_n") / (F.lit(2.0) * F.col("_n_label"))).alias("weight")
    )
    return df.join(F.broadcast(weights), on=label_col, how="inner")
