"""Sinks for predictions, votes and metrics.

Writers take a target folder.  They never delete: a folder that already holds
data is refused, so reruns write to a fresh folder (see
:func:`voxelspark.session.run_folder`) and readers take the newest one.
Small report tables are written one file per run; large tables stay
partitioned and parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_partitioned(df: DataFrame, path: str, by: str, fmt: str = "parquet") -> None:
    """Write ``df`` partitioned by column ``by``; refuses an existing target."""
    df.write.mode("errorifexists").partitionBy(by).format(fmt).save(path)


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    df.write.mode("errorifexists").format(fmt).save(path)


def write_one_file_per_group(
    df: DataFrame, path: str, group: str, order: list[str], fmt: str = "csv"
) -> None:
    """One file per value of ``group``, lines in ``order``.

    Hash-partitioning by the group puts each group's rows in one task, which
    then writes a single file for it, sorted.  Use for small per-run reports
    and for exports whose consumers need a single ordered file.
    """
    out = df.repartition(group).sortWithinPartitions(group, *order)
    writer = out.write.mode("errorifexists").partitionBy(group)
    if fmt == "text":
        writer.text(path)
    else:
        writer.option("header", "true").format(fmt).save(path)


def write_vote_lines(df: DataFrame, path: str, group: str = "run_id") -> None:
    """Bare ``0``/``1`` lines, one text file per group, in ``position`` order."""
    lines = df.select(group, "position", F.col("vote").cast("string").alias("value"))
    out = lines.repartition(group).sortWithinPartitions(group, "position").drop("position")
    out.write.mode("errorifexists").partitionBy(group).text(path)
