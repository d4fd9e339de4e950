"""Operators over scans: voxel deliveries, trace marks and patch centres.

Keys are voxel positions ``(scan_id, x, y, z)``.  Grouping by a voxel never
gathers much (a voxel has a handful of deliveries or marks), and every
per-scan or per-slice figure is computed from per-voxel partial aggregates, so
a scan holding a large share of all rows is still reduced map-side first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voxelspark.functions.features import DEFAULT_THRESHOLD
from voxelspark.operators.sampling import uniform

VOXEL = ["scan_id", "x", "y", "z"]

# Neighbourhood half-sizes of a 21 x 21 x 7 patch: x +-10, y +-10, z +-3.
HALF_XY = 10
HALF_Z = 3

#: Deliveries that a task groups by voxel at a time, on average.
ROWS_PER_TASK = 2_000_000


def _latest_delivery() -> Column:
    """Struct whose maximum is the winning delivery of a voxel: latest
    ``received_at``; then a non-null intensity; then the larger intensity,
    NaN above all numbers (Spark's double ordering)."""
    return F.struct(
        F.col("received_at"),
        F.col("intensity").isNotNull().alias("has_value"),
        F.col("intensity"),
        F.col("acquired_at"),
    )


def merge_voxels(deliveries: DataFrame) -> DataFrame:
    """One row per voxel: the latest delivery and the number of deliveries.

    Accepts raw deliveries or an earlier result of this function (rows with a
    ``deliveries`` column), so a stored volume and a new batch merge with the
    same code: max of the winner, sum of the counts.  The merge is
    associative and commutative, so any batching gives the same rows.
    """
    count = F.col("deliveries") if "deliveries" in deliveries.columns else F.lit(1).cast("long")
    merged = deliveries.select(*VOXEL, _latest_delivery().alias("_w"), count.alias("_k")).groupBy(*VOXEL).agg(
        F.max("_w").alias("_w"), F.sum("_k").cast("long").alias("deliveries")
    )
    return merged.select(
        *VOXEL,
        F.col("_w.intensity").alias("intensity"),
        F.col("_w.acquired_at").alias("acquired_at"),
        F.col("_w.received_at").alias("received_at"),
        "deliveries",
    )


def _latest_mark() -> Column:
    return F.struct(F.col("marked_at"), F.col("mark_id"), F.col("label"))


def current_trace(marks: DataFrame) -> DataFrame:
    """Current label of every marked voxel: the latest mark (marked_at, then
    mark_id) wins; with mark and distinct tracer counts."""
    per_voxel = marks.groupBy(*VOXEL).agg(
        F.max(_latest_mark()).alias("_m"),
        F.count(F.lit(1)).alias("marks"),
        F.countDistinct("tracer").alias("tracers"),
    )
    return per_voxel.select(
        *VOXEL,
        F.col("_m.label").cast("int").alias("label"),
        "marks",
        "tracers",
        F.col("_m.marked_at").alias("last_marked_at"),
    )


def trace_disagreements(marks: DataFrame) -> DataFrame:
    per_voxel = marks.groupBy(*VOXEL).agg(
        F.sum((F.col("label") == 1).cast("long")).alias("ones"),
        F.sum((F.col("label") == 0).cast("long")).alias("zeros"),
        F.countDistinct("tracer").alias("tracers"),
        F.max(_latest_mark()).alias("_m"),
        F.min("marked_at").alias("first_marked_at"),
        F.max("marked_at").alias("last_marked_at"),
    )
    return per_voxel.where((F.col("ones") > 0) & (F.col("zeros") > 0)).select(
        *VOXEL,
        "ones",
        "zeros",
        "tracers",
        F.col("_m.label").cast("int").alias("final_label"),
        "first_marked_at",
        "last_marked_at",
    )


def trace_zone(trace: DataFrame, reach: int = 2) -> DataFrame:
    """``traced`` for every voxel within ``reach`` of the trace on each axis: true on the trace
    itself, false beside it, where a trace drawn by hand may be off."""
    on = trace.where("label = 1").select(*VOXEL)
    beside = on
    for axis in "xyz":  # one axis after another, so that a voxel is copied five times and not 125
        beside = beside.withColumn(axis, F.explode(F.sequence(F.col(axis) - reach, F.col(axis) + reach))).distinct()
    both = on.withColumn("traced", F.lit(True)).union(beside.withColumn("traced", F.lit(False)))
    return both.groupBy(*VOXEL).agg(F.max("traced").alias("traced"))


def valid_intensity(v: Column) -> Column:
    return v.isNotNull() & ~F.isnan(v) & (v >= 0) & (v <= 255)


def scan_summary(deliveries: DataFrame, volumes: DataFrame) -> DataFrame:
    """Extent, deliveries, bad intensities and mean brightness per scan."""
    per_voxel = deliveries.select(*VOXEL, _latest_delivery().alias("_w")).groupBy(*VOXEL).agg(
        F.max("_w").alias("_w"),
        F.count(F.lit(1)).alias("_k"),
        F.min(F.col("_w.acquired_at")).alias("_first"),
        F.max(F.col("_w.received_at")).alias("_last"),
    )
    v = F.col("_w.intensity")
    summary = per_voxel.groupBy("scan_id").agg(
        F.count(F.lit(1)).alias("positions"),
        F.sum("_k").cast("long").alias("deliveries"),
        F.min("x").alias("min_x"),
        F.max("x").alias("max_x"),
        F.min("y").alias("min_y"),
        F.max("y").alias("max_y"),
        F.min("z").alias("min_z"),
        F.max("z").alias("max_z"),
        F.sum(v.isNull().cast("long")).alias("nulls"),
        F.sum((v.isNotNull() & F.isnan(v)).cast("long")).alias("nans"),
        F.sum((v.isNotNull() & ~F.isnan(v) & ((v < 0) | (v > 255))).cast("long")).alias("out_of_range"),
        F.avg(F.when(valid_intensity(v), v)).alias("mean_intensity"),
        F.min("_first").alias("first_acquired"),
        F.max("_last").alias("last_received"),
    )
    sites = volumes.select("scan_id", "site")
    return summary.join(sites, "scan_id", "left").select(
        "scan_id", "site", "positions", "deliveries", "min_x", "max_x", "min_y", "max_y",
        "min_z", "max_z", "nulls", "nans", "out_of_range", "mean_intensity",
        "first_acquired", "last_received",
    )


def dealt_by_voxel(deliveries: DataFrame) -> DataFrame:
    """``deliveries`` dealt by voxel over tasks of some ``ROWS_PER_TASK`` rows.

    Voxels take little room in files, so one task could read a hundred million of them.  Whatever
    keeps something for each voxel then stays small, however large the table.
    """
    least = int(deliveries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return deliveries.repartition(max(least, -(-deliveries.count() // ROWS_PER_TASK)), *VOXEL)


def positions(deliveries: DataFrame) -> DataFrame:
    """Distinct voxel positions that have any delivery."""
    return deliveries.select(*VOXEL).distinct()


def scan_class_share(deliveries: DataFrame, trace: DataFrame) -> DataFrame:
    """Foreground share per scan from the current trace, and stray marks."""
    pos = positions(dealt_by_voxel(deliveries.select(*VOXEL))).withColumn("_pos", F.lit(True))
    fg = trace.where(F.col("label") == 1).select(*VOXEL).withColumn("_fg", F.lit(True))
    both = pos.join(fg, VOXEL, "full_outer")
    per_scan = both.groupBy("scan_id").agg(
        F.count("_pos").alias("positions"),
        F.sum((F.col("_pos").isNotNull() & F.col("_fg").isNotNull()).cast("long")).alias("foreground"),
        F.sum((F.col("_pos").isNull() & F.col("_fg").isNotNull()).cast("long")).alias("stray_marks"),
    )
    return per_scan.where(F.col("positions") > 0).select(
        "scan_id",
        "positions",
        "foreground",
        F.round(F.col("foreground") / F.col("positions"), 6).alias("share"),
        "stray_marks",
    )


def volume_completeness(deliveries: DataFrame, volumes: DataFrame) -> DataFrame:
    """Per slice: declared vs delivered positions, positions outside the
    declared size, and whether any position was delivered again later."""
    per_voxel = dealt_by_voxel(deliveries.select(*VOXEL, "received_at")).groupBy(*VOXEL).agg(
        (F.min("received_at") < F.max("received_at")).alias("_again"))
    v = per_voxel.join(volumes.select("scan_id", "nx", "ny"), "scan_id", "left")
    listed = F.col("nx").isNotNull()
    inside = (F.col("x") >= 0) & (F.col("x") < F.col("nx")) & (F.col("y") >= 0) & (F.col("y") < F.col("ny"))
    per_slice = v.groupBy("scan_id", "z").agg(
        F.sum(F.when(~listed | inside, 1).otherwise(0)).cast("long").alias("present"),
        F.sum(F.when(listed & ~inside, 1).otherwise(0)).cast("long").alias("_outside"),
        F.max(F.col("nx").cast("long") * F.col("ny").cast("long")).alias("_expected"),
        F.max("_again").alias("resent"),
        F.max(listed).alias("_listed"),
    )
    return per_slice.select(
        "scan_id",
        "z",
        "present",
        F.when(F.col("_listed"), F.col("_outside")).cast("long").alias("outside"),
        F.when(F.col("_listed"), F.col("_expected")).cast("long").alias("expected"),
        F.when(F.col("_listed"), F.col("_expected") - F.col("present")).cast("long").alias("missing"),
        "resent",
    )


def late_slices(deliveries: DataFrame, max_delay_s: int = 3600) -> DataFrame:
    per_slice = deliveries.groupBy("scan_id", "z").agg(
        F.min("acquired_at").alias("acquired"),
        F.min("received_at").alias("first_received"),
        F.count(F.lit(1)).alias("slice_rows"),
    )
    delay = F.floor(
        (F.unix_micros("first_received") - F.unix_micros("acquired")) / F.lit(1_000_000)
    ).cast("long")
    return per_slice.withColumn("delay_s", delay).where(F.col("delay_s") > max_delay_s).select(
        "scan_id", "z", "acquired", "first_received", "delay_s", "slice_rows"
    )


def intensity_histogram(current: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Sixteen bins of width 16 over 0-255; null, NaN and out-of-range go to bin -1."""
    v = F.col("intensity")
    bin_ = F.when(valid_intensity(v), F.least(F.floor(v / 16), F.lit(15))).otherwise(-1).cast("int")
    above = (v.isNotNull() & ~F.isnan(v) & (v > threshold)).cast("long")
    return current.groupBy("scan_id", bin_.alias("bin")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(above).alias("above_threshold")
    )


def intensity_quantiles(current: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """q50, q90, q99, q999 of valid current intensities per scan.

    ``percentile_approx`` keeps a mergeable sketch per scan, so the largest
    scan is summarised map-side like the others; its rank error is at most
    ``1 / accuracy`` of the scan's values.
    """
    v = F.col("intensity")
    q = F.percentile_approx(v, [0.5, 0.9, 0.99, 0.999], accuracy)
    agg = current.where(valid_intensity(v)).groupBy("scan_id").agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q")
    )
    return agg.select(
        "scan_id",
        "n",
        *[F.col("_q")[i].alias(name) for i, name in enumerate(("q50", "q90", "q99", "q999"))],
    )


def complete_positions(pos: DataFrame, half_xy: int = HALF_XY, half_z: int = HALF_Z) -> DataFrame:
    """Positions whose whole box x±half_xy, y±half_xy, z±half_z is present.

    A box is complete exactly when every line through it is, so three range
    windows, along y, then x, then z, each keep the positions whose line
    segment around them is complete.  Window partitions are single lines of
    the volume, never a whole scan.
    """
    def along(df: DataFrame, axis: str, others: list[str], half: int) -> DataFrame:
        w = Window.partitionBy("scan_id", *others).orderBy(axis).rangeBetween(-half, half)
        return df.withColumn("_c", F.count(F.lit(1)).over(w)).where(F.col("_c") == 2 * half + 1).drop("_c")

    s1 = along(pos.select(*VOXEL), "y", ["x", "z"], half_xy)
    s2 = along(s1, "x", ["y", "z"], half_xy)
    return along(s2, "z", ["x", "y"], half_z)


def tile_summary(deliveries: DataFrame, tile: tuple[int, int, int] = (21, 21, 7)) -> DataFrame:
    """Per tile of a scan: voxels present, and those with a complete neighbourhood."""
    def counted(pos: DataFrame, present: int) -> DataFrame:
        tiles = [F.floor(F.col(axis) / size).cast("int").alias(f"tile_{axis}") for axis, size in zip("xyz", tile)]
        return pos.select("scan_id", *tiles, F.lit(present).alias("present"), F.lit(1 - present).alias("complete"))

    pos = positions(deliveries)
    both = counted(pos, 1).unionByName(counted(complete_positions(pos), 0))
    return both.groupBy("scan_id", "tile_x", "tile_y", "tile_z").agg(
        F.sum("present").alias("present"), F.sum("complete").alias("complete"))


def project(current: DataFrame, trace: DataFrame) -> DataFrame:
    """The brightest valid voxel over all slices at each x and y, and whether the
    trace passes there."""
    v, column = F.col("intensity"), ["scan_id", "x", "y"]
    brightest = F.max(F.when(valid_intensity(v), F.struct(v.alias("v"), (-F.col("z")).alias("up"))))
    flat = current.groupBy(*column).agg(brightest.alias("_b"))
    traced = trace.where("label = 1").select(*column).distinct().withColumn("_t", F.lit(True))
    return flat.join(traced, column, "left").select(
        *column, F.col("_b.v").alias("brightness"), (-F.col("_b.up")).cast("int").alias("bright_z"),
        F.coalesce("_t", F.lit(False)).alias("traced"))


def centre_overlap(centres: DataFrame) -> DataFrame:
    """Per test centre: train centres whose patch shares voxels with its own, and the
    most voxels shared with one of them.

    ``centres`` are those with a complete neighbourhood.  They meet in bins as large
    as a patch, a test centre in its own bin and the 26 around it.  Centres on one
    voxel count as one row there, so a bin never holds more than 3,087."""
    sides = {"x": 2 * HALF_XY + 1, "y": 2 * HALF_XY + 1, "z": 2 * HALF_Z + 1}
    train = centres.where("purpose = 'train'").groupBy(*VOXEL).agg(F.count(F.lit(1)).alias("n"))
    tests = centres.where("purpose = 'test'")
    near, shared = tests.select(*VOXEL).distinct(), F.lit(1)
    for axis, side in sides.items():
        bin_ = F.floor(F.col(axis) / side)
        train = train.withColumn(f"_b{axis}", bin_).withColumnRenamed(axis, f"_{axis}")
        near = near.withColumn(f"_b{axis}", F.explode(F.sequence(bin_ - 1, bin_ + 1)))
        shared = shared * F.greatest(side - F.abs(F.col(axis) - F.col(f"_{axis}")), F.lit(0))
    pairs = near.join(train, ["scan_id", *(f"_b{axis}" for axis in sides)]).withColumn("_s", shared).where("_s > 0")
    found = pairs.groupBy(*VOXEL).agg(F.sum("n").alias("_n"), F.max("_s").alias("_most"))
    return tests.join(found, VOXEL, "left").select(
        "centre_id", "scan_id", F.coalesce("_n", F.lit(0)).cast("long").alias("train_centres"),
        F.coalesce("_most", F.lit(0)).cast("int").alias("max_shared"))


def normalized_purpose(purpose: Column) -> Column:
    return F.lower(F.trim(purpose))


def label_centres(centres: DataFrame, deliveries: DataFrame, trace: DataFrame) -> DataFrame:
    """Label, completeness, purpose and sharing of every patch centre."""
    complete = complete_positions(positions(deliveries)).withColumn("complete", F.lit(True))
    labels = trace.select(*VOXEL, F.col("label").alias("_label"))
    shared = centres.groupBy(*VOXEL).agg((F.count(F.lit(1)) > 1).alias("shared"))
    out = (
        centres.select("centre_id", *VOXEL, "purpose")
        .join(labels, VOXEL, "left")
        .join(complete, VOXEL, "left")
        .join(shared, VOXEL, "inner")
    )
    return out.select(
        "centre_id",
        *VOXEL,
        normalized_purpose(F.col("purpose")).alias("purpose"),
        F.coalesce(F.col("_label"), F.lit(0)).cast("int").alias("label"),
        F.coalesce(F.col("complete"), F.lit(False)).alias("complete"),
        "shared",
    )


SAMPLE_SEED = 424242


def sample_centres(
    deliveries: DataFrame, trace: DataFrame, fraction: float = 0.005, seed: int = SAMPLE_SEED
) -> DataFrame:
    """Every traced foreground candidate and a ``fraction`` of the others.

    Candidates are positions with a complete neighbourhood.  Background is
    drawn per position from a seeded hash, so the choice is repeatable.
    """
    cand = complete_positions(positions(deliveries))
    labelled = cand.join(trace.select(*VOXEL, F.col("label").alias("_l")), VOXEL, "left").select(
        *VOXEL, F.coalesce(F.col("_l"), F.lit(0)).cast("int").alias("label")
    )
    keep = (F.col("label") == 1) | (uniform(seed, VOXEL) < F.lit(float(fraction)))
    return labelled.where(keep)
