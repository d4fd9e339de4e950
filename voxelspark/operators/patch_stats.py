"""Summaries of parsed patches and raw lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxelspark.functions.features import DEFAULT_THRESHOLD, nan_count, nonzero_count, thresholded, to_vector
from voxelspark.sources.patch_lines import folder_of


def threshold_density(df: DataFrame, group_cols: Sequence[str], threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Per group: rows, min/max/mean of pixels kept by the threshold, NaN pixels."""
    per_row = df.select(
        *group_cols,
        nonzero_count(thresholded(F.col("pixels"), threshold)).alias("kept"),
        nan_count(F.col("pixels")).alias("nans"),
    )
    return per_row.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("kept").cast("int").alias("min_kept"),
        F.max("kept").cast("int").alias("max_kept"),
        F.avg("kept").alias("mean_kept"),
        F.sum("nans").cast("long").alias("nan_pixels"),
    )


def mean_patch(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Position-wise mean pixel per group, skipping NaN.

    Two vector sums (NaN set to 0, and a not-NaN indicator) run through the
    built-in ``Summarizer`` aggregate, which combines partial sums map-side;
    no pixel is exploded into a row of its own.
    """
    values = to_vector(F.transform("pixels", lambda v: F.when(F.isnan(v), 0.0).otherwise(v)))
    present = to_vector(F.transform("pixels", lambda v: F.when(F.isnan(v), 0.0).otherwise(1.0)))
    sums = df.select(*group_cols, values.alias("_v"), present.alias("_p")).groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("n"),
        Summarizer.sum(F.col("_v")).alias("_sum"),
        Summarizer.sum(F.col("_p")).alias("_cnt"),
    )
    mean = F.zip_with(
        vector_to_array(F.col("_sum")),
        vector_to_array(F.col("_cnt")),
        lambda s, c: F.when(c > 0, s / c),
    )
    return sums.select(*group_cols, "n", mean.alias("mean_pixels"))


def duplicate_lines(lines: DataFrame) -> DataFrame:
    """Values held by two or more rows, byte for byte.

    Lines are grouped by a SHA-256 digest and the length of the value instead
    of the value itself, so the shuffle carries a 64-byte key rather than the
    whole line.  Rows are first reduced per (digest, file), which also keeps a
    value repeated across a huge share of the input from landing in one task
    unreduced.
    """
    keyed = lines.select(
        F.sha2(F.col("value"), 256).alias("_h"),
        F.length("value").alias("_len"),
        "file",
        "line",
    )
    per_file = keyed.groupBy("_h", "_len", "file").agg(
        F.count(F.lit(1)).alias("_k"), F.min("line").alias("_first_line")
    )
    per_value = per_file.groupBy("_h", "_len").agg(
        F.sum("_k").alias("copies"),
        F.count(F.lit(1)).alias("files"),
        F.countDistinct(folder_of(F.col("file"))).alias("folders"),
        F.min(F.struct("file", "_first_line")).alias("_first"),
    )
    return per_value.where(F.col("copies") >= 2).select(
        F.col("_first.file").alias("first_file"),
        F.col("_first._first_line").alias("first_line"),
        "copies",
        "files",
        "folders",
    )


def approx_distinct_lines(lines: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Per folder: exact line count and a HyperLogLog++ distinct estimate."""
    return lines.groupBy(folder_of(F.col("file")).alias("folder")).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.approx_count_distinct("value", rsd).alias("distinct_estimate"),
    )


def threshold_sweep(df: DataFrame, group_cols: Sequence[str], thresholds: Sequence[float]) -> DataFrame:
    """Per group and candidate threshold: rows, mean pixels kept and rows
    keeping any pixel.  All thresholds are counted in one pass over each
    row's pixels; only the small (group, threshold) counts are shuffled."""
    ts = F.array(*[F.lit(float(t)) for t in thresholds])
    kept = F.transform(
        ts,
        lambda t: F.struct(
            t.alias("threshold"),
            F.size(F.filter("pixels", lambda v: (v > t) & ~F.isnan(v))).alias("kept"),
        ),
    )
    per_row = df.select(*group_cols, F.explode(kept).alias("k")).select(*group_cols, "k.threshold", "k.kept")
    return per_row.groupBy(*group_cols, "threshold").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg("kept").alias("mean_kept"),
        F.sum((F.col("kept") > 0).cast("long")).alias("rows_with_any"),
    )
