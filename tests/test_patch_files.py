"""Reading folders of patch text files."""

from __future__ import annotations

from voxelspark.sources.patch_files import read_patch_files


def _write(root, name, data):
    path = root / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(data)


def test_lines_are_numbered_however_files_are_split(spark, tmp_path):
    # Made-up files with all kinds of line ends, and names that need escaping.
    long = [f"{i},{'7' * (i % 50)}," for i in range(3000)]
    _write(tmp_path, "train/long.csv", "\n".join(long).encode())
    _write(tmp_path, "train/a b+c%20é.csv", b" 1, 2,\r\n\n3\n3\n")
    _write(tmp_path, "score/empty.csv", b"")
    _write(tmp_path, "score/_SUCCESS", b"no line\n")
    want = {("train/long.csv", i + 1, v) for i, v in enumerate(long)}
    want |= {("train/a b+c%20é.csv", i + 1, v) for i, v in enumerate([" 1, 2,", "", "3", "3"])}
    for size in ("1m", "7k"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        try:
            got = [tuple(r) for r in read_patch_files(spark, str(tmp_path)).collect()]
        finally:
            spark.conf.unset("spark.sql.files.maxPartitionBytes")
        assert len(got) == len(want) and set(got) == want
