"""Shards that all hold the same mixture of sources.

Rows are shuffled within each source by a seeded hash, and their rank is divided
by the size of the source.  Sorted by that fraction, every stretch of rows holds
each source in proportion; the order is cut into shards of equal row counts.

Hashes and fractions are spread evenly, so both orders are numbered through
equal ranges of them: rows are numbered within a range, and the ranges' counts
are summed up.  No source, however large, has to be sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voxelspark.session import work_root

#: Equal ranges that an order is numbered by.
RANGES = 4096


def _numbered(rows: DataFrame, group: list[str], fraction: Column, order: list[str]) -> DataFrame:
    """Adds ``place`` (from 0) and ``total`` of each row in its group's order.

    ``order`` must go up with ``fraction``, which lies in [0, 1).
    """
    ranged = rows.withColumn("part", F.floor(fraction * RANGES).cast("int"))
    counts = ranged.groupBy(*group, "part").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy(*group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*group)
    offsets = counts.select(
        *[F.col(g).alias(f"of_{g}") for g in group], F.col("part").alias("of_part"),
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"), F.sum("n").over(whole).alias("total"))
    same = F.col("part") == F.col("of_part")
    for g in group:
        same &= F.col(g).eqNullSafe(F.col(f"of_{g}"))
    within = F.row_number().over(Window.partitionBy(*group, "part").orderBy(*order)) - 1
    return ranged.withColumn("within", within).join(offsets, same).select(
        *rows.columns, (F.col("offset") + F.col("within")).alias("place"), "total")


def assign_shards(
    docs: DataFrame, *, shards: int = 8, seed: int = 0,
    id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
) -> DataFrame:
    """``doc, source, size, text_crc32, shard, slot`` for every input row.

    Shard sizes are at most one row apart, and ``slot`` numbers the rows of a
    shard from 0.  ``size`` is the bytes of the text and one more.  Null texts
    are empty and null sources are a source of their own.  Repeated rows get
    slots of their own; which one gets which makes no difference.
    """
    work_root(docs.sparkSession)
    text = F.coalesce(F.col(text_col), F.lit(""))
    mixed = F.xxhash64(F.lit(seed), F.col(id_col), F.crc32(text))
    rows = docs.select(
        F.col(id_col).alias("doc"), F.col(source_col).alias("source"),
        (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"),
        mixed.alias("mixed")).checkpoint()  # texts are read once
    # the upper 52 bits of the hash as a fraction
    spread = (F.shiftrightunsigned("mixed", 12).cast("double")) / float(1 << 52)
    ranked = _numbered(rows.withColumn("spread", spread), ["source"], F.col("spread"), ["spread", "mixed", "doc", "text_crc32"])
    # Each source starts at a place of its own, so that small ones do not all fall together.
    start = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.lit("start"), "source"), 12) / float(1 << 52)
    share = ranked.select("*", ((F.col("place") + start) / F.col("total")).alias("share")).drop("place", "total", "spread")
    share = share.checkpoint()
    placed = _numbered(share, [], F.col("share"), ["share", "source", "mixed", "doc", "text_crc32"])
    shard = F.expr(f"(place * {shards}) div total")
    first = F.expr(f"(shard * total + {shards - 1}) div {shards}")
    return placed.withColumn("shard", shard).select(
        "doc", "source", "size", "text_crc32", F.col("shard").cast("int").alias("shard"), (F.col("place") - first).alias("slot"))
