"""A keyed table upserted batch by batch.

Rows lie in parts, named by an expression over their columns (a scan and a block
of its slices, say).  An upsert reads and rewrites only the parts that its batch
touches, so its cost follows the batch, not the table.  It writes them into the
next version folder ``vNNNNN`` and marks that folder complete last, with a list of
the folder that holds each part now.  A version left incomplete by a crash is
ignored, and older versions stay for readers still using them.

A batch is merged once.  Batches of a stream count upwards, so the table keeps the
stream's id and its last number; other batches are known by name.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from voxelspark.session import latest_complete_version, list_names, next_version, read_text, write_new_text

PART = "part"


class OtherStream(ValueError):
    """A second stream writes to a table that a first one keeps."""


def part_name(*columns: Column) -> Column:
    """A folder name made of numbers, ``null`` for a missing one."""
    return F.concat_ws("_", *[F.coalesce(c.cast("string"), F.lit("null")) for c in columns])


class VersionedTable:
    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: Sequence[str],
        merge: Callable[[DataFrame], DataFrame],
        part: Column,
        range_keys: Sequence[str],
        prepare: Callable[[DataFrame], DataFrame] | None = None,
        merges_in_place: bool = False,
    ):
        """``prepare`` turns a raw batch into table rows (default: unchanged);
        ``merge`` reduces stored rows and prepared rows to one row per key;
        ``part`` names a row's part by columns that are in every key and in raw
        batches; ``range_keys`` spread the rows over the writers, the columns of
        ``part`` first; ``merges_in_place`` says that ``merge`` groups by just these, so that
        rows are sent to their writers before they are merged, and only once."""
        self.spark = spark
        self.path = path.rstrip("/")
        self.columns = list(columns)
        self.merge = merge
        self.part = part
        self.range_keys = list(range_keys)
        self.prepare = prepare or (lambda df: df)
        self.merges_in_place = merges_in_place

    def _marker(self) -> dict:
        latest = latest_complete_version(self.spark, self.path)
        if latest is None:
            return {"parts": {}, "schema": None, "batches": [], "stream": None, "last": -1}
        return json.loads(read_text(self.spark, f"{latest}/_COMPLETE"))

    def _is_merged(self, marker: dict, batch_id: str | int, stream: str | None) -> bool:
        if stream is None:
            return batch_id in marker["batches"]
        if marker["stream"] not in (None, stream):
            raise OtherStream(
                f"table {self.path} is kept by stream {marker['stream']}; go on from its checkpoint or use a new table"
            )
        return int(batch_id) <= marker["last"]

    def parts_of(self, batch: DataFrame) -> list[str]:
        """The parts that hold the keys of ``batch``."""
        return [r[0] for r in batch.select(self.part).distinct().collect()]

    def _read(self, marker: dict, parts: Iterable[str]) -> DataFrame:
        schema = StructType.fromJson(json.loads(marker["schema"]))
        folders = [f"{marker['parts'][p]}/{PART}={p}" for p in parts if p in marker["parts"]]
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*folders)

    def read(self, parts: Iterable[str] | None = None) -> DataFrame:
        """Current rows, of all parts or of ``parts`` only."""
        marker = self._marker()
        if marker["schema"] is None:
            raise FileNotFoundError(f"table {self.path} holds no complete version")
        return self._read(marker, marker["parts"] if parts is None else parts)

    def upsert(self, batch: DataFrame, batch_id: str | int, stream: str | None = None) -> bool:
        """Merge ``batch`` unless it was merged before; True when merged."""
        marker = self._marker()
        if self._is_merged(marker, batch_id, stream):
            return False
        rows, touched = self.prepare(batch).select(*self.columns), []
        if marker["parts"]:
            touched = self.parts_of(batch)
            rows = self._read(marker, touched).unionByName(rows)
        if self.merges_in_place:
            rows = self.merge(rows.repartitionByRange(*self.range_keys))
        else:
            rows = self.merge(rows).repartitionByRange(*self.range_keys)
        self._write(rows, touched, marker, batch_id, stream)
        return True

    def replace(
        self, rows: DataFrame, batch_id: str | int, stream: str | None = None, parts: Iterable[str] | None = None
    ) -> bool:
        """Make ``rows`` the whole content of ``parts``, or of the table."""
        marker = self._marker()
        if self._is_merged(marker, batch_id, stream):
            return False
        rows = rows.repartitionByRange(*self.range_keys)
        self._write(rows, marker["parts"] if parts is None else parts, marker, batch_id, stream)
        return True

    def _write(
        self, rows: DataFrame, replaced: Iterable[str], marker: dict, batch_id: str | int, stream: str | None
    ) -> None:
        """``rows`` come in ranges of their keys, which spreads a part with most rows over many writers."""
        rows = rows.select(*self.columns)
        target = f"{self.path}/v{next_version(self.spark, self.path):05d}"
        rows.withColumn(PART, self.part).write.mode("errorifexists").partitionBy(PART).parquet(f"{target}/data")
        gone = set(replaced)
        parts = {p: folder for p, folder in marker["parts"].items() if p not in gone}
        for name in list_names(self.spark, f"{target}/data"):
            if name.startswith(f"{PART}="):
                parts[name.removeprefix(f"{PART}=")] = f"{target}/data"
        done = {"batches": [*marker["batches"], batch_id]} if stream is None else {"stream": stream, "last": int(batch_id)}
        new = {**marker, "parts": parts, "schema": rows.schema.json(), **done}
        write_new_text(self.spark, f"{target}/_COMPLETE", json.dumps(new))
