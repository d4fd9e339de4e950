"""Table readers.

Each table is one Parquet dataset ``<folder>/<name>.parquet``.  Readers
select only the columns a job needs, so Catalyst prunes the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCAN_VOLUMES = "scan_volumes"
SCAN_VOXELS = "scan_voxels"
TRACE_MARKS = "trace_marks"
PATCH_CENTRES = "patch_centres"
PATCH_LINES = "patch_lines"
MODEL_OUTPUTS = "model_outputs"
ENSEMBLE_SETTINGS = "ensemble_settings"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def scan_volumes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, SCAN_VOLUMES)


def scan_voxels(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, SCAN_VOXELS)


def trace_marks(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, TRACE_MARKS)


def patch_centres(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, PATCH_CENTRES)


def patch_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, PATCH_LINES)


def model_outputs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, MODEL_OUTPUTS)


def ensemble_settings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, ENSEMBLE_SETTINGS)


def spread(df: DataFrame) -> DataFrame:
    """Spread an input with fewer partitions than the cluster has cores.

    Parsing a patch line costs far more than moving it, so when a scan yields
    fewer splits than ``defaultParallelism`` (one small file, say) the rows
    are dealt round-robin over all cores first.  A large input has many more
    splits than cores and is left as it is, with no shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def deal(df: DataFrame) -> DataFrame:
    """Deal a part of an input round-robin over as many tasks as the whole has, or as there are cores.

    Rows picked by a filter may all lie in a few files.  Without this, the tasks that read those
    would do all of the work on them, however many cores there are.
    """
    return df.repartition(max(df.sparkSession.sparkContext.defaultParallelism, df.rdd.getNumPartitions()))
