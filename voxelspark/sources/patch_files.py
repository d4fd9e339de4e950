"""Folders of patch text files, read as numbered lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voxelspark.session import uri_path, work_root


def read_patch_files(spark: SparkSession, root: str) -> DataFrame:
    """``(file, line, value)`` for every line of every file under ``root``.

    ``file`` is the path below ``root`` and ``line`` counts from 1, however Spark
    splits the files.  Files whose name begins with ``_`` or ``.`` are left out.

    Spark reads a large file in blocks, the lines of each in order.  A line's number
    is its place in its block plus the lines of the blocks before it; only one row
    for each block is sorted.  The lines are checkpointed first, so that both steps
    see the same blocks even if executors come or go in between.
    """
    work_root(spark)
    path = F.regexp_replace("_metadata.file_path", r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "")
    path = F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
    raw = (
        spark.read.option("recursiveFileLookup", "true").text(root)
        .select(
            F.substring(path, len(uri_path(spark, root).rstrip("/")) + 2, 2**31 - 1).alias("file"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("place"),
            "value",
        )
        .where(~F.substring_index("file", "/", -1).rlike("^[_.]"))
        .checkpoint()
    )
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = raw.groupBy("file", "block").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("lines"))
    blocks = blocks.withColumn("before", F.coalesce(F.sum("lines").over(earlier), F.lit(0)))
    line = F.col("place") - F.col("first") + F.col("before") + 1
    return raw.join(blocks, ["file", "block"]).select("file", line.alias("line"), "value")
