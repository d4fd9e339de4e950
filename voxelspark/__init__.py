"""voxelspark: classify voxels of 3-D scans as foreground or background on Spark.

The library is a set of ``DataFrame -> DataFrame`` operators over patch lines,
voxel deliveries, trace marks and prediction tables, a three-model tree
ensemble built on ``pyspark.ml``, and batch and streaming jobs that tie them
together.  Everything runs as Spark plans; Python only orchestrates.
"""

__version__ = "0.1.0"
