"""Session helpers: where jobs write, and the settings they rely on."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def work_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and job outputs.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint dir).
    When neither is set, a local session gets a fresh folder, registered as
    the checkpoint dir; on a cluster that is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if spark.sparkContext.master.split("[")[0] != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="voxelspark-")
    spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh, unique output folder for one run of ``job`` under the work root.

    Every run writes into a folder of its own, so a rerun never has to
    delete an earlier run's files; readers take the newest run.
    """
    return f"{work_root(spark)}/voxelspark/{job}/run-{uuid.uuid4().hex}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on executors, once per Spark context.

    Operators that run Python on executors (Arrow-batched functions) need the
    package there.  It is zipped on the driver and handed to
    ``addPyFile``, which distributes it with the job, so nothing has to be
    installed on the workers.
    """
    import zipfile

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out_dir = tempfile.mkdtemp(prefix="voxelspark-pyfiles-")
    archive = os.path.join(out_dir, "voxelspark.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _dirs, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(base, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(app)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def uri_path(spark: SparkSession, path: str) -> str:
    """``path`` in full, without the file system's name."""
    fs, p = _fs(spark, path)
    return fs.makeQualified(p).toUri().getPath()


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on any file system Spark can reach."""
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def read_text(spark: SparkSession, path: str) -> str | None:
    """Contents of a small text file, or None when it does not exist."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
        )
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def write_new_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file that must not exist yet."""
    fs, p = _fs(spark, path)
    out = fs.create(p, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when missing)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [st.getPath().getName() for st in fs.listStatus(p)]


def next_version(spark: SparkSession, root: str) -> int:
    """1 + the highest ``vNNNNN`` folder under ``root``."""
    nums = [int(n[1:]) for n in list_names(spark, root) if n.startswith("v") and n[1:].isdigit()]
    return max(nums, default=0) + 1


def latest_complete_version(spark: SparkSession, root: str) -> str | None:
    """Newest ``root/vNNNNN`` folder holding a ``_COMPLETE`` marker.

    Versioned folders let a rerun replace what readers see without deleting
    anything: it writes the next version and marks it complete last.
    """
    nums = sorted(
        (int(n[1:]) for n in list_names(spark, root) if n.startswith("v") and n[1:].isdigit()),
        reverse=True,
    )
    for n in nums:
        folder = f"{root.rstrip('/')}/v{n:05d}"
        if path_exists(spark, f"{folder}/_COMPLETE"):
            return folder
    return None
