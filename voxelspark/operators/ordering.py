"""Dense positions in a total order, without a single-partition window.

A global ``row_number()`` window moves every row into one task.  Here the rows
are range-partitioned and sorted instead; each partition numbers its own rows,
a small table of per-partition counts gives every partition its offset, and
the offset is added back.  Only the count table, at most one row per
(partition, group), is ever gathered.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voxelspark.session import work_root


def dense_position(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    out_col: str = "position",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``out_col``: the 0-based rank of each row within its group.

    ``group_cols`` + ``order_cols`` must identify rows uniquely, so the result
    does not depend on how the input is split.  Groups may be as large as the
    whole table: no group is ever gathered into one task.
    """
    keys = list(group_cols) + list(order_cols)
    spark = df.sparkSession
    work_root(spark)  # the checkpoint below needs a reliable folder
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    numbered = (
        df.repartitionByRange(parts, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn(
            "_idx",
            F.monotonically_increasing_id() - F.shiftleft(F.col("_pid").cast("long"), 33),
        )
        # Materialise once, so the ids seen by the counts and by the rows agree.
        .checkpoint(eager=True)
    )
    counts = numbered.groupBy("_pid", *group_cols).agg(
        F.count(F.lit(1)).alias("_cnt"), F.min("_idx").alias("_first")
    )
    earlier = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = counts.withColumn(
        "_offset", F.coalesce(F.sum("_cnt").over(earlier), F.lit(0)).cast("long")
    ).drop("_cnt")
    joined = numbered.join(offsets, on=["_pid", *group_cols], how="inner")
    return joined.withColumn(
        out_col, (F.col("_offset") + F.col("_idx") - F.col("_first")).cast("long")
    ).drop("_pid", "_idx", "_first", "_offset")
