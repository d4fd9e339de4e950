"""Find patches that also occur among others, even turned, mirrored or slightly brighter.

Random weights that are equal under all eight symmetries of a slice, and add up to zero,
sum up each patch in a few hundred numbers.  These do not change when a patch is turned or
mirrored, or made evenly brighter, and change little with its noise.  Each of several tables
rounds some of them to a key and sorts the patches by it; a patch is compared with its
neighbours in that order only, however many share the key.  The numbers tell most of the
wrong neighbours apart before any pixels are compared.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DoubleType, FloatType

from voxelspark.functions.geometry import VARIANTS, permutation
from voxelspark.session import run_folder, ship_package

#: Tables, numbers rounded to a key in each, and the width they are rounded to.
TABLES, KEYS, WIDTH = 12, 16, 16.0
#: How far the numbers of two patches may be apart, as a multiple of the pixels' difference.
#: Even noise makes them 1.25 times as far apart.
SLACK = 2.0


@cache
def _symmetries() -> np.ndarray:
    return np.array([permutation(v) for v in VARIANTS])


@cache
def _weights() -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(5)
    weights = rng.normal(size=(_symmetries().shape[1], TABLES * (KEYS + 1)))
    weights = sum(weights[order] for order in _symmetries())
    weights -= weights.mean(0)
    return weights / np.linalg.norm(weights, axis=0), rng.uniform(0, WIDTH, weights.shape[1])


def _pixels(patches: pa.Array) -> np.ndarray:
    return np.nan_to_num(patches.flatten().to_numpy(zero_copy_only=False).reshape(len(patches), -1))


@F.arrow_udf(ArrayType(FloatType()))
def _summary(patches: pa.Array) -> pa.Array:
    weights, start = _weights()
    if not len(patches):
        return pa.array([], pa.list_(pa.float32()))
    return pa.array(list((_pixels(patches) @ weights + start).astype(np.float32)), pa.list_(pa.float32()))


@F.arrow_udf(BinaryType())
def _packed(patches: pa.Array) -> pa.Array:
    """Patches as compressed bytes, a fraction of their size when they are moved between tasks."""
    return pa.array([zlib.compress(row.tobytes(), 1) for row in _pixels(patches)] if len(patches) else [], pa.binary())


def _unpacked(patches: pa.Array) -> np.ndarray:
    return np.stack([np.frombuffer(zlib.decompress(patch)) for patch in patches.to_pylist()])


@F.arrow_udf(DoubleType())
def _difference(a: pa.Array, b: pa.Array) -> pa.Array:
    if not len(a):
        return pa.array([], pa.float64())
    one, other = _unpacked(a), _unpacked(b)
    return pa.array(np.min([np.abs(one[:, order] - other).mean(1) for order in _symmetries()], axis=0))


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For rows in order: each patch in question with the known ones next to it under its key."""
    for batch in batches:
        known, id_, table, key = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("known", "id", "table", "key"))
        place = np.arange(len(id_))
        before = np.maximum.accumulate(np.where(known, place, -1))
        after = np.minimum.accumulate(np.where(known, place, len(id_))[::-1])[::-1]
        for near, exists in ((before, before >= 0), (after, after < len(id_))):
            asked = np.flatnonzero(~known & exists)
            asked = asked[(table[asked] == table[near[asked]]) & (key[asked] == key[near[asked]])]
            yield pa.RecordBatch.from_arrays([pa.array(id_[asked]), pa.array(id_[near[asked]])], ["id", "other"])


def leaked_patches(tests: DataFrame, train: DataFrame, most: float = 2.5) -> DataFrame:
    """``file, line, train_file, train_line, difference`` for the patches of ``tests`` that also
    occur in ``train`` (both ``file, line, pixels``).

    The difference is the mean over all pixels of the difference in intensity, under the
    symmetry that makes it least, with NaN as 0.  Of the training patches found within ``most``,
    the nearest is named.  Nearly all patches that are turned, mirrored, evenly brighter or a
    little noisy copies are found; no other patch is.
    """
    spark = tests.sparkSession
    ship_package(spark)
    out = run_folder(spark, "patch_leaks")

    def written(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{out}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{out}/{name}")

    both = train.select("file", "line", "pixels", F.lit(True).alias("known")).union(
        tests.select("file", "line", "pixels", F.lit(False).alias("known")))
    patches = written(both.withColumn("id", F.monotonically_increasing_id()), "patches")
    summed = written(patches.select("id", "known", F.xxhash64("pixels").alias("content"), _summary("pixels").alias("numbers")), "numbers")

    # Copies of one training patch would only hide other neighbours.
    asked = summed.where("NOT known").select("id", "known", "numbers").union(
        summed.where("known").groupBy("content").agg(F.min_by(F.struct("id", "known", "numbers"), "id").alias("row")).select("row.*"))
    first = F.col("table") * (KEYS + 1) + 1
    rounded = F.transform(F.slice("numbers", first, F.lit(KEYS)), lambda v: F.floor(v / WIDTH))
    keyed = asked.withColumn("table", F.explode(F.sequence(F.lit(0), F.lit(TABLES - 1)))).select(
        "id", "known", "table", F.xxhash64(rounded).alias("key"), F.element_at("numbers", first + KEYS).alias("last"))
    order = ["table", "key", "last", "known", "id"]
    pairs = keyed.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_neighbours, "id bigint, other bigint").distinct()

    numbers = lambda name: summed.select(F.col("id").alias(name), F.col("numbers").alias(f"{name}_numbers"))
    square = F.aggregate(F.zip_with("id_numbers", "other_numbers", lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda t, v: t + v)
    likely = pairs.join(numbers("id"), "id").join(numbers("other"), "other").where(
        square <= (SLACK * most) ** 2 * TABLES * (KEYS + 1)).select("id", "other")
    packed = patches.withColumn("pixels", _packed("pixels"))
    asked_pixels = packed.select("id", "file", "line", "pixels")
    known_pixels = packed.select(
        F.col("id").alias("other"), F.col("file").alias("train_file"), F.col("line").alias("train_line"), F.col("pixels").alias("known_pixels"))
    compared = likely.join(asked_pixels, "id").join(known_pixels, "other").select(
        "file", "line", "train_file", "train_line", _difference("pixels", "known_pixels").alias("difference"))
    nearest = F.min(F.struct("difference", "train_file", "train_line")).alias("nearest")
    return compared.where(F.col("difference") <= most).groupBy("file", "line").agg(nearest).select(
        "file", "line", "nearest.train_file", "nearest.train_line", "nearest.difference")
