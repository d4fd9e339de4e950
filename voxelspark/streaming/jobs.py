"""Structured Streaming jobs.

Each job takes a streaming DataFrame (a file source, a queue, ...) with the
columns of its table, and runs until the input available at start has been
processed (``availableNow``), so the same code serves a continuous stream and
a catch-up run.  Every job restarts from its checkpoint without losing or
repeating rows:

* Row-wise jobs (ingest, scoring) write through Spark's file sink, whose
  commit log makes each micro-batch visible exactly once.
* Upserting jobs merge each micro-batch into a versioned keyed table inside
  ``foreachBatch``; the stream's id and the micro-batch's number are recorded
  with each version, so a batch replayed after a failure is skipped, and a
  second stream can't write to the table.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from voxelspark.operators import ensemble as E
from voxelspark.operators import predictions as P
from voxelspark.operators import volume as V
from voxelspark.operators.patches import TILE, halo_voxels, tile_of
from voxelspark.operators.versioned_table import VersionedTable, part_name
from voxelspark.operators.volume_map import MAP_COLUMNS, score_volume
from voxelspark.operators.volume_table import BY_SLICE, VolumeTable, slice_block
from voxelspark.session import read_text
from voxelspark.sources import patch_lines as PL

PATCH_LINES_SCHEMA = "file string, line bigint, value string, arrived_at timestamp"
SCAN_VOXELS_SCHEMA = (
    "scan_id bigint, x int, y int, z int, intensity double, acquired_at timestamp, received_at timestamp"
)
TRACE_MARKS_SCHEMA = (
    "mark_id bigint, scan_id bigint, x int, y int, z int, label int, tracer string, marked_at timestamp"
)
MODEL_OUTPUTS_SCHEMA = (
    "run_id bigint, model string, row_no bigint, label double, prediction double, written_at timestamp"
)


def _file_sink(df: DataFrame, path: str, checkpoint: str) -> StreamingQuery:
    return (
        df.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start(path)
    )


def _run_batches(df: DataFrame, fn: Callable[[DataFrame, int, str], object], checkpoint: str) -> None:
    """Call ``fn`` with every micro-batch, its number and the stream's id, which the
    checkpoint keeps across restarts."""
    def step(batch: DataFrame, number: int) -> None:
        fn(batch, number, json.loads(read_text(df.sparkSession, f"{checkpoint}/metadata"))["id"])

    q = df.writeStream.foreachBatch(step).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


# ----------------------------------------------------------------- patch lines


@dataclass
class IngestOutputs:
    parsed: str
    quarantine: str


def ingest_patch_lines(lines: DataFrame, out_root: str, checkpoint_root: str) -> IngestOutputs:
    """Append valid train/ and test/ lines, parsed, to one table and invalid
    lines, with the reason, to a quarantine table."""
    out = IngestOutputs(f"{out_root}/parsed", f"{out_root}/quarantine")
    parsed = PL.parse(lines)
    bad = PL.quarantine(lines)
    queries = [
        _file_sink(parsed, out.parsed, f"{checkpoint_root}/parsed"),
        _file_sink(bad, out.quarantine, f"{checkpoint_root}/quarantine"),
    ]
    for q in queries:
        q.awaitTermination()
    return out


def score_patch_lines(
    lines: DataFrame, ensemble_root: str, out_root: str, checkpoint_root: str
) -> IngestOutputs:
    """Score valid score/ lines with a saved ensemble as they arrive.

    The ensemble is loaded once per start; invalid lines go to a quarantine
    table (their count is the number of its rows)."""
    spark = lines.sparkSession
    ens = E.load_ensemble(spark, ensemble_root)
    score_lines = lines.where(PL.in_folders(F.col("file"), PL.UNLABELLED_FOLDERS))
    rows = PL.parse_unlabelled(score_lines).select("file", "line", "pixels")
    feats = E.with_features(rows, ens.settings.threshold, width=ens.settings.width)
    scored = E.score(feats, ens).select("file", "line", "rf1", "bt1", "bt2", "vote")
    out = IngestOutputs(f"{out_root}/votes", f"{out_root}/quarantine")
    queries = [
        _file_sink(scored, out.parsed, f"{checkpoint_root}/votes"),
        _file_sink(PL.quarantine(score_lines), out.quarantine, f"{checkpoint_root}/quarantine"),
    ]
    for q in queries:
        q.awaitTermination()
    return out


# ----------------------------------------------------------------- voxels


def upsert_voxels(deliveries: DataFrame, table_path: str, checkpoint: str) -> VolumeTable:
    """Merge every micro-batch of deliveries into the volume table."""
    table = VolumeTable(deliveries.sparkSession, table_path)
    _run_batches(deliveries, table.upsert, checkpoint)
    return table


def map_volume(deliveries: DataFrame, ensemble_root: str, root: str, checkpoint: str) -> VersionedTable:
    """Keep the foreground map of scans up to date while their voxels arrive.

    A voxel enters the map once its whole neighbourhood is there, and is scored again when
    a later delivery reaches it.  Each micro-batch is merged into a volume table first.
    Then only the tiles whose core or halo holds one of its voxels are scored anew,
    from the volume as it is now, and take the place of their earlier rows.  So the map
    does not depend on how the deliveries are batched, and a batch that comes twice, or again
    after a crash between the two tables, changes nothing.
    """
    spark = deliveries.sparkSession
    ens = E.load_ensemble(spark, ensemble_root)
    volume = VolumeTable(spark, f"{root}/volume")
    found = VersionedTable(
        spark, f"{root}/map", MAP_COLUMNS, merge=lambda df: df, part=slice_block(), range_keys=BY_SLICE)

    def step(batch: DataFrame, number: int, stream: str) -> None:
        batch = batch.persist()
        tiles, kept = halo_voxels(batch).select(*TILE).distinct().persist(), []
        try:
            volume.upsert(batch, number, stream)
            # A tile is as deep as a block of slices; its halo lies in the blocks before and after.
            near = tiles.select("scan_id", F.explode(F.sequence(F.col("_tz") - 1, F.col("_tz") + 1)).alias("_tz")).distinct()
            blocks = lambda df: [r[0] for r in df.select(part_name(F.col("scan_id"), F.col("_tz"))).distinct().collect()]
            rows, touched = score_volume(volume.read(blocks(near)), ens, tiles).select(*MAP_COLUMNS), blocks(tiles)
            kept.append(rows.persist())  # the table reads its rows twice, first to deal them in ranges
            if number > 0:
                earlier = found.read(touched).withColumns(tile_of())
                rows = rows.unionByName(earlier.join(tiles, TILE, "left_anti").select(*MAP_COLUMNS))
            found.replace(rows, number, stream, touched)
        finally:
            for df in (*kept, tiles, batch):
                df.unpersist()

    _run_batches(deliveries, step, checkpoint)
    return found


SLICE_PARTIAL_COLUMNS = ["scan_id", "z", "x", "y", "on_time_rows", "late_rows", "last_acquired"]
SLICE_COUNT_COLUMNS = ["scan_id", "z", "on_time_positions", "on_time_rows", "late_rows"]


def _merge_partials(df: DataFrame) -> DataFrame:
    return df.groupBy("scan_id", "z", "x", "y").agg(
        F.sum("on_time_rows").alias("on_time_rows"),
        F.sum("late_rows").alias("late_rows"),
        F.max("last_acquired").alias("last_acquired"),
    )


def _slices(partials: DataFrame) -> DataFrame:
    return partials.groupBy("scan_id", "z").agg(
        F.sum((F.col("on_time_rows") > 0).cast("long")).alias("on_time_positions"),
        F.sum("on_time_rows").cast("long").alias("on_time_rows"),
        F.sum("late_rows").cast("long").alias("late_rows"),
        F.max("last_acquired").alias("last_acquired"),
    )


@dataclass
class SliceArrival:
    """``late`` is the folder of late rows; ``emitted`` holds the counts of each
    slice as they stood when its time was over."""

    partials: VersionedTable
    late: str
    emitted: VersionedTable

    def counts(self) -> DataFrame:
        """Per slice: distinct on-time positions, on-time rows and late rows."""
        return _slices(self.partials.read()).select(*SLICE_COUNT_COLUMNS)


def track_slice_arrival(
    deliveries: DataFrame, root: str, checkpoint: str, lateness_s: int = 3600
) -> SliceArrival:
    """Count on-time and late voxels per slice as deliveries stream in.

    A row is on time when it arrived within ``lateness_s`` of its
    acquisition.  Per-position partial counts are merged batch by batch (an
    associative sum, so batching does not matter); late rows also go to a
    side table.  A slice's counts are emitted once the stream's arrival time
    has passed the slice's last acquisition by the allowed lateness, after
    which no on-time row can still come for it.  A batch reads the slices that it
    touches and those still waiting to be emitted, no others.
    """
    spark = deliveries.sparkSession
    allowed = F.expr(f"INTERVAL {int(lateness_s)} SECONDS")
    on_time = F.col("received_at") <= F.col("acquired_at") + allowed

    def prepare(batch: DataFrame) -> DataFrame:
        return batch.select(
            "scan_id", "z", "x", "y", on_time.cast("long").alias("on_time_rows"),
            (~on_time).cast("long").alias("late_rows"), F.col("acquired_at").alias("last_acquired"))

    def slice_table(name: str, columns: list[str]) -> VersionedTable:
        return VersionedTable(
            spark, f"{root}/{name}", columns, merge=lambda df: df, part=slice_block(), range_keys=["scan_id", "z"])

    partials = VersionedTable(
        spark, f"{root}/partials", SLICE_PARTIAL_COLUMNS, merge=_merge_partials, part=slice_block(),
        range_keys=BY_SLICE, prepare=prepare, merges_in_place=True,
    )
    emitted = slice_table("emitted", SLICE_COUNT_COLUMNS)
    waiting = slice_table("waiting", [*SLICE_COUNT_COLUMNS, "last_acquired"])

    def step(batch: DataFrame, number: int, stream: str) -> None:
        batch = batch.persist()
        try:
            now = batch.agg(F.max("received_at")).first()[0]
            touched = partials.parts_of(batch)
            partials.upsert(batch, number, stream)
            slices = _slices(partials.read(touched))
            if number > 0:
                slices = slices.join(emitted.read(touched), ["scan_id", "z"], "left_anti")
                slices = slices.unionByName(waiting.read().join(slices, ["scan_id", "z"], "left_anti"))
            slices = slices.checkpoint()
            over = F.coalesce(F.col("last_acquired") + allowed < F.lit(now), F.lit(False))
            emitted.upsert(slices.where(over), number, stream)
            waiting.replace(slices.where(~over), number, stream)
        finally:
            batch.unpersist()

    late = _file_sink(deliveries.where(~on_time), f"{root}/late", f"{checkpoint}/late")
    _run_batches(deliveries, step, f"{checkpoint}/counts")
    late.awaitTermination()
    return SliceArrival(partials, f"{root}/late", emitted)


# ----------------------------------------------------------------- traces


MARK_COLUMNS = ["mark_id", "scan_id", "x", "y", "z", "label", "tracer", "marked_at"]
TRACE_COLUMNS = [*V.VOXEL, "label", "marks", "tracers", "last_marked_at"]


@dataclass
class TraceTables:
    marks: VersionedTable
    trace: VersionedTable


def update_trace(marks: DataFrame, root: str, checkpoint: str) -> TraceTables:
    """Keep the current trace up to date as marks stream in.

    Marks are kept once per mark id, so a replayed mark changes nothing.  Each
    micro-batch merges its marks into the blocks of slices that it touches and
    derives the current trace of those blocks anew, from all their marks."""
    spark = marks.sparkSession
    mark_table = VersionedTable(
        spark, f"{root}/marks", MARK_COLUMNS,
        merge=lambda df: df.dropDuplicates(["mark_id"]), part=slice_block(), range_keys=BY_SLICE,
    )
    trace_table = VersionedTable(
        spark, f"{root}/trace", TRACE_COLUMNS, merge=lambda df: df, part=slice_block(), range_keys=BY_SLICE
    )

    def step(batch: DataFrame, number: int, stream: str) -> None:
        batch = batch.persist()
        try:
            touched = mark_table.parts_of(batch)
            mark_table.upsert(batch, number, stream)
            trace_table.replace(V.current_trace(mark_table.read(touched)), number, stream, touched)
        finally:
            batch.unpersist()

    _run_batches(marks, step, checkpoint)
    return TraceTables(mark_table, trace_table)


# ----------------------------------------------------------------- predictions


PREDICTION_COLUMNS = ["run_id", "model", "row_no", "label", "prediction"]
CONFUSION_COLUMNS = ["run_id", "model", "actual", "predicted", "n"]


@dataclass
class VoteMetrics:
    predictions: VersionedTable
    confusion: VersionedTable


def maintain_vote_metrics(outputs: DataFrame, root: str, checkpoint: str, min_votes: int = 3) -> VoteMetrics:
    """Confusion counts per run, model and vote while prediction files stream in.

    Each row's predictions are kept (once per run, model and row) until all
    three models have it; after every batch the confusion counts of the runs
    it touched are re-derived from those runs' stored predictions."""
    spark = outputs.sparkSession
    preds = VersionedTable(
        spark, f"{root}/predictions", PREDICTION_COLUMNS,
        merge=lambda df: df.dropDuplicates(["run_id", "model", "row_no"]),
        part=part_name(F.col("run_id")), range_keys=["run_id", "row_no", "model"],
    )
    confusion = VersionedTable(
        spark, f"{root}/confusion", CONFUSION_COLUMNS, merge=lambda df: df,
        part=part_name(F.col("run_id")), range_keys=["run_id", "model"],
    )

    def step(batch: DataFrame, number: int, stream: str) -> None:
        batch = batch.select(*PREDICTION_COLUMNS).persist()
        try:
            touched = preds.parts_of(batch)
            preds.upsert(batch, number, stream)
            confusion.replace(P.confusion_matrix(preds.read(touched), min_votes), number, stream, touched)
        finally:
            batch.unpersist()

    _run_batches(outputs, step, checkpoint)
    return VoteMetrics(preds, confusion)
