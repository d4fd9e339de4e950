"""Jobs over scans: voxel deliveries, trace marks and patch centres.

Each function takes a session and the folder holding the tables and returns a
DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxelspark.operators import cleaning, fibres, sinks
from voxelspark.operators import patches as PX
from voxelspark.operators import volume as V
from voxelspark.operators.volume_table import VolumeTable
from voxelspark.session import run_folder
from voxelspark.sources.tables import patch_centres, scan_volumes, scan_voxels, trace_marks


def _deliveries(spark: SparkSession, folder: str) -> DataFrame:
    return scan_voxels(spark, folder)


def _trace(spark: SparkSession, folder: str) -> DataFrame:
    return V.current_trace(trace_marks(spark, folder))


def current_volume(spark: SparkSession, folder: str) -> DataFrame:
    return V.merge_voxels(_deliveries(spark, folder))


def merge_voxel_batches(
    spark: SparkSession, folder: str, table: str | None = None, batch_id: str | None = None
) -> DataFrame:
    """Merge the deliveries into a volume table and return the table.

    With ``batch_id`` the deliveries are one new batch, which the id must name:
    a batch merged before changes nothing.  Without it they are all deliveries so
    far, and the table is derived from them anew, unless they are unchanged.
    """
    vt = VolumeTable(spark, table or run_folder(spark, "volume"))
    batch = _deliveries(spark, folder)
    if batch_id is not None:
        vt.upsert(batch, batch_id=batch_id)
        return vt.read()
    n, total = batch.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*batch.columns).cast("decimal(38,0)"))).first()
    vt.replace(V.merge_voxels(batch), batch_id=f"all {n} {total}")
    return vt.read()


def current_trace(spark: SparkSession, folder: str) -> DataFrame:
    return _trace(spark, folder)


def trace_disagreements(spark: SparkSession, folder: str) -> DataFrame:
    return V.trace_disagreements(trace_marks(spark, folder))


def trace_fibres(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Connected fibres of the current trace; the fibre of every voxel is written to ``out``."""
    out = out or run_folder(spark, "trace_fibres")
    sinks.write_table(fibres.label_fibres(_trace(spark, folder).where("label = 1")), out)
    return fibres.measure_fibres(spark.read.parquet(out))


def clean_volumes(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """All scans with even brightness and without specks, written by scan to ``out``."""
    # Merged once and read back, as the levels and the cleaning both need all of it.
    current, merged = current_volume(spark, folder).select(*V.VOXEL, "intensity"), f"{run_folder(spark, 'clean_volumes')}/merged"
    sinks.write_table(current, merged)
    out, clean = out or run_folder(spark, "clean_volumes"), cleaning.clean_volume(spark.read.schema(current.schema).parquet(merged))
    sinks.write_partitioned(clean, out, "scan_id")
    return spark.read.schema(clean.schema).parquet(out).select(*clean.columns)


def scan_summary(spark: SparkSession, folder: str) -> DataFrame:
    return V.scan_summary(_deliveries(spark, folder), scan_volumes(spark, folder))


def scan_class_share(spark: SparkSession, folder: str) -> DataFrame:
    return V.scan_class_share(_deliveries(spark, folder), _trace(spark, folder))


def volume_completeness(spark: SparkSession, folder: str) -> DataFrame:
    return V.volume_completeness(_deliveries(spark, folder), scan_volumes(spark, folder))


def late_slices(spark: SparkSession, folder: str) -> DataFrame:
    return V.late_slices(_deliveries(spark, folder))


def intensity_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return V.intensity_histogram(current_volume(spark, folder))


def intensity_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    return V.intensity_quantiles(current_volume(spark, folder))


def label_centres(spark: SparkSession, folder: str) -> DataFrame:
    centres = patch_centres(spark, folder)
    return V.label_centres(centres, PX.near_centres(_deliveries(spark, folder), centres), _trace(spark, folder))


def test_centre_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Test centres whose patch shares voxels with training patches."""
    return V.centre_overlap(label_centres(spark, folder).where("complete"))


def scan_tile_summary(spark: SparkSession, folder: str, tile: tuple[int, int, int] = (21, 21, 7)) -> DataFrame:
    """Voxels to classify per tile, to size the classification of a whole volume."""
    return V.tile_summary(_deliveries(spark, folder), tile)


def project_scans(spark: SparkSession, folder: str) -> DataFrame:
    """A flat picture of every scan, for people to look at."""
    return V.project(current_volume(spark, folder), _trace(spark, folder))


def sample_centres(spark: SparkSession, folder: str, fraction: float = 0.005) -> DataFrame:
    return V.sample_centres(_deliveries(spark, folder), _trace(spark, folder), fraction)


def labelled_centres(spark: SparkSession, folder: str) -> DataFrame:
    """Centres with their current trace label (0 when unmarked) and normalised purpose."""
    trace = _trace(spark, folder).select(*V.VOXEL, F.col("label").alias("_l"))
    return patch_centres(spark, folder).join(trace, V.VOXEL, "left").select(
        "centre_id",
        *V.VOXEL,
        V.normalized_purpose(F.col("purpose")).alias("purpose"),
        F.coalesce(F.col("_l"), F.lit(0)).cast("int").alias("label"),
    )


def extract_patches(spark: SparkSession, folder: str) -> DataFrame:
    near = PX.near_centres(_deliveries(spark, folder), patch_centres(spark, folder))
    return PX.extract_patches(V.merge_voxels(near), labelled_centres(spark, folder))


def _pixel_text(v: F.Column) -> F.Column:
    """A pixel as patch-file text: integers without a decimal point, other
    values in Spark's round-tripping decimal form, null and NaN as ``NaN``."""
    whole = v.isNotNull() & ~F.isnan(v) & (v == F.floor(v)) & (F.abs(v) < F.lit(1e15))
    return (
        F.when(v.isNull() | F.isnan(v), F.lit("NaN"))
        .when(whole, v.cast("long").cast("string"))
        .otherwise(v.cast("string"))
    )


def patch_line_values(patches: DataFrame) -> DataFrame:
    """``(folder, centre_id, value)``: pixels in index order, then the label."""
    text = F.concat_ws(",", F.transform("pixels", _pixel_text), F.col("label").cast("string"))
    return patches.select(F.col("purpose").alias("folder"), "centre_id", text.alias("value"))


def export_patch_lines(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the train and test patches as headerless text lines, one folder
    per purpose, and return the lines written."""
    out = out or run_folder(spark, "patch_export")
    patches = extract_patches(spark, folder).where(F.col("purpose").isin("train", "test"))
    lines = patch_line_values(patches).checkpoint(eager=True)
    for purpose in ("train", "test"):
        lines.where(F.col("folder") == purpose).select("value").write.mode("errorifexists").text(f"{out}/{purpose}")
    return lines


# Reference SQL (DuckDB dialect, tables registered as views under their own
# names), stating the same results with window ranking and an offset
# self-join, for tests to compare with.

_CURRENT_VOXELS = """
WITH r AS (
  SELECT *,
         ROW_NUMBER() OVER (
           PARTITION BY scan_id, x, y, z
           ORDER BY received_at DESC, intensity IS NOT NULL DESC, intensity DESC NULLS LAST, acquired_at DESC
         ) AS rn,
         COUNT(*) OVER (PARTITION BY scan_id, x, y, z) AS deliveries
  FROM scan_voxels
),
cur AS (
  SELECT scan_id, x, y, z, intensity, acquired_at, received_at, deliveries FROM r WHERE rn = 1
),
marks AS (
  SELECT *,
         ROW_NUMBER() OVER (PARTITION BY scan_id, x, y, z ORDER BY marked_at DESC, mark_id DESC) AS rn
  FROM trace_marks
),
trace AS (
  SELECT m.scan_id, m.x, m.y, m.z, m.label, k.marks, k.tracers, m.marked_at AS last_marked_at
  FROM marks m
  JOIN (SELECT scan_id, x, y, z, COUNT(*) AS marks, COUNT(DISTINCT tracer) AS tracers
        FROM trace_marks GROUP BY scan_id, x, y, z) k USING (scan_id, x, y, z)
  WHERE m.rn = 1
)
"""

MERGE_VOXEL_BATCHES_SQL = _CURRENT_VOXELS + "SELECT * FROM cur"

CURRENT_TRACE_SQL = _CURRENT_VOXELS + "SELECT * FROM trace"

TRACE_DISAGREEMENTS_SQL = _CURRENT_VOXELS + """
SELECT t.scan_id, t.x, t.y, t.z,
       CAST(SUM(CASE WHEN m.label = 1 THEN 1 ELSE 0 END) AS BIGINT) AS ones,
       CAST(SUM(CASE WHEN m.label = 0 THEN 1 ELSE 0 END) AS BIGINT) AS zeros,
       t.tracers, t.label AS final_label, min(m.marked_at) AS first_marked_at, t.last_marked_at
FROM trace t JOIN trace_marks m USING (scan_id, x, y, z)
GROUP BY t.scan_id, t.x, t.y, t.z, t.tracers, t.label, t.last_marked_at
HAVING SUM(CASE WHEN m.label = 1 THEN 1 ELSE 0 END) > 0 AND SUM(CASE WHEN m.label = 0 THEN 1 ELSE 0 END) > 0"""

TRACE_FIBRES_SQL = _CURRENT_VOXELS.replace("WITH", "WITH RECURSIVE", 1) + """,
fg AS (SELECT scan_id, z, y, x FROM trace WHERE label = 1),
reached AS (
  SELECT scan_id, z, y, x, z AS to_z, y AS to_y, x AS to_x FROM fg
  UNION
  SELECT r.scan_id, r.z, r.y, r.x, n.z, n.y, n.x
  FROM reached r JOIN fg n ON n.scan_id = r.scan_id
    AND abs(n.z - r.to_z) <= 1 AND abs(n.y - r.to_y) <= 1 AND abs(n.x - r.to_x) <= 1
),
named AS (SELECT scan_id, z, y, x, min((to_z, to_y, to_x)) AS first FROM reached GROUP BY ALL)
SELECT scan_id, first[3] AS first_x, first[2] AS first_y, first[1] AS first_z, max(z) AS last_z,
       min(x) AS min_x, max(x) AS max_x, min(y) AS min_y, max(y) AS max_y, COUNT(*) AS voxels
FROM named GROUP BY scan_id, first"""

SCAN_SUMMARY_SQL = _CURRENT_VOXELS + """,
raw AS (SELECT scan_id, min(acquired_at) AS first_acquired, max(received_at) AS last_received
        FROM scan_voxels GROUP BY scan_id),
s AS (
  SELECT scan_id, COUNT(*) AS positions, CAST(SUM(deliveries) AS BIGINT) AS deliveries,
         min(x) AS min_x, max(x) AS max_x, min(y) AS min_y, max(y) AS max_y, min(z) AS min_z, max(z) AS max_z,
         CAST(SUM(CASE WHEN intensity IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS nulls,
         CAST(SUM(CASE WHEN isnan(intensity) THEN 1 ELSE 0 END) AS BIGINT) AS nans,
         CAST(SUM(CASE WHEN NOT isnan(intensity) AND (intensity < 0 OR intensity > 255) THEN 1 ELSE 0 END) AS BIGINT)
           AS out_of_range,
         avg(intensity) FILTER (WHERE NOT isnan(intensity) AND intensity BETWEEN 0 AND 255) AS mean_intensity
  FROM cur GROUP BY scan_id
)
SELECT s.scan_id, v.site, s.positions, s.deliveries, s.min_x, s.max_x, s.min_y, s.max_y, s.min_z, s.max_z,
       s.nulls, s.nans, s.out_of_range, s.mean_intensity, raw.first_acquired, raw.last_received
FROM s JOIN raw USING (scan_id) LEFT JOIN scan_volumes v USING (scan_id)"""

SCAN_CLASS_SHARE_SQL = _CURRENT_VOXELS + """,
pos AS (SELECT DISTINCT scan_id, x, y, z FROM scan_voxels),
fg AS (SELECT scan_id, x, y, z FROM trace WHERE label = 1),
p AS (
  SELECT pos.scan_id, COUNT(*) AS positions, COUNT(fg.x) AS foreground
  FROM pos LEFT JOIN fg USING (scan_id, x, y, z) GROUP BY pos.scan_id
),
stray AS (
  SELECT fg.scan_id, COUNT(*) AS stray_marks
  FROM fg LEFT JOIN pos USING (scan_id, x, y, z) WHERE pos.x IS NULL GROUP BY fg.scan_id
)
SELECT p.scan_id, p.positions, p.foreground, round(p.foreground / p.positions, 6) AS share,
       COALESCE(stray.stray_marks, 0) AS stray_marks
FROM p LEFT JOIN stray USING (scan_id)"""

VOLUME_COMPLETENESS_SQL = """
WITH pos AS (
  SELECT scan_id, x, y, z, COUNT(DISTINCT received_at) AS times FROM scan_voxels GROUP BY scan_id, x, y, z
)
SELECT p.scan_id, p.z,
       COUNT(DISTINCT CASE WHEN v.scan_id IS NULL OR (p.x >= 0 AND p.x < v.nx AND p.y >= 0 AND p.y < v.ny)
                           THEN (p.x, p.y) END) AS present,
       CASE WHEN max(v.nx) IS NOT NULL THEN
         COUNT(DISTINCT CASE WHEN NOT (p.x >= 0 AND p.x < v.nx AND p.y >= 0 AND p.y < v.ny) THEN (p.x, p.y) END)
       END AS outside,
       CAST(max(CAST(v.nx AS BIGINT) * v.ny) AS BIGINT) AS expected,
       CAST(max(CAST(v.nx AS BIGINT) * v.ny) AS BIGINT)
         - COUNT(DISTINCT CASE WHEN v.scan_id IS NULL OR (p.x >= 0 AND p.x < v.nx AND p.y >= 0 AND p.y < v.ny)
                               THEN (p.x, p.y) END) AS missing,
       bool_or(p.times >= 2) AS resent
FROM pos p LEFT JOIN scan_volumes v USING (scan_id)
GROUP BY p.scan_id, p.z"""

LATE_SLICES_SQL = """
WITH s AS (
  SELECT scan_id, z, min(acquired_at) AS acquired, min(received_at) AS first_received, COUNT(*) AS slice_rows
  FROM scan_voxels GROUP BY scan_id, z
)
SELECT scan_id, z, acquired, first_received,
       CAST(floor((epoch_us(first_received) - epoch_us(acquired)) / 1000000.0) AS BIGINT) AS delay_s, slice_rows
FROM s
WHERE floor((epoch_us(first_received) - epoch_us(acquired)) / 1000000.0) > 3600"""

INTENSITY_HISTOGRAM_SQL = _CURRENT_VOXELS + """
SELECT scan_id,
       CAST(CASE WHEN intensity IS NOT NULL AND NOT isnan(intensity) AND intensity BETWEEN 0 AND 255
                 THEN least(floor(intensity / 16), 15) ELSE -1 END AS INTEGER) AS bin,
       COUNT(*) AS n,
       CAST(SUM(CASE WHEN NOT isnan(intensity) AND intensity > 20 THEN 1 ELSE 0 END) AS BIGINT) AS above_threshold
FROM cur GROUP BY ALL"""

_CENTRE_BOXES = _CURRENT_VOXELS + """,
offs AS (
  SELECT dx, dy, dz, 441 * (dz + 3) + 21 * (dx + 10) + (dy + 10) AS idx
  FROM range(-10, 11) a(dx), range(-10, 11) b(dy), range(-3, 4) c(dz)
),
boxes AS (
  SELECT c.centre_id, o.idx, v.intensity, v.x IS NOT NULL AS present
  FROM patch_centres c CROSS JOIN offs o
  LEFT JOIN cur v ON v.scan_id = c.scan_id AND v.x = c.x + o.dx AND v.y = c.y + o.dy AND v.z = c.z + o.dz
),
complete AS (
  SELECT centre_id, bool_and(present) AS complete, list(intensity ORDER BY idx) AS pixels
  FROM boxes GROUP BY centre_id
)
"""

SCAN_TILE_SUMMARY_SQL = """
WITH pos AS (SELECT DISTINCT scan_id, x, y, z FROM scan_voxels),
lines AS (
  SELECT *, COUNT(*) OVER (PARTITION BY scan_id, x, z ORDER BY y RANGE BETWEEN 10 PRECEDING AND 10 FOLLOWING) AS n
  FROM pos
),
planes AS (
  SELECT *, SUM(n) OVER (PARTITION BY scan_id, y, z ORDER BY x RANGE BETWEEN 10 PRECEDING AND 10 FOLLOWING) AS nn
  FROM lines
),
boxes AS (
  SELECT *, SUM(nn) OVER (PARTITION BY scan_id, x, y ORDER BY z RANGE BETWEEN 3 PRECEDING AND 3 FOLLOWING) AS nnn
  FROM planes
)
SELECT scan_id, CAST(floor(x / 21) AS INTEGER) AS tile_x, CAST(floor(y / 21) AS INTEGER) AS tile_y,
       CAST(floor(z / 7) AS INTEGER) AS tile_z, COUNT(*) AS present,
       CAST(SUM(CASE WHEN nnn = 3087 THEN 1 ELSE 0 END) AS BIGINT) AS complete
FROM boxes GROUP BY ALL"""

PROJECT_SCANS_SQL = _CURRENT_VOXELS + """,
ranked AS (
  SELECT scan_id, x, y, z, intensity,
         ROW_NUMBER() OVER (PARTITION BY scan_id, x, y ORDER BY intensity DESC, z) AS place
  FROM cur WHERE NOT isnan(intensity) AND intensity BETWEEN 0 AND 255
)
SELECT p.scan_id, p.x, p.y, r.intensity AS brightness, r.z AS bright_z,
       EXISTS (SELECT 1 FROM trace t WHERE t.scan_id = p.scan_id AND t.x = p.x AND t.y = p.y AND t.label = 1) AS traced
FROM (SELECT DISTINCT scan_id, x, y FROM scan_voxels) p
LEFT JOIN ranked r ON r.scan_id = p.scan_id AND r.x = p.x AND r.y = p.y AND r.place = 1"""

LABEL_CENTRES_SQL = _CENTRE_BOXES + """
SELECT c.centre_id, c.scan_id, c.x, c.y, c.z, lower(trim(c.purpose)) AS purpose,
       CAST(COALESCE(t.label, 0) AS INTEGER) AS label, k.complete,
       (SELECT COUNT(*) FROM patch_centres o
         WHERE o.scan_id = c.scan_id AND o.x = c.x AND o.y = c.y AND o.z = c.z) > 1 AS shared
FROM patch_centres c
JOIN complete k USING (centre_id)
LEFT JOIN trace t ON t.scan_id = c.scan_id AND t.x = c.x AND t.y = c.y AND t.z = c.z"""

EXTRACT_PATCHES_SQL = _CENTRE_BOXES + """
SELECT c.centre_id, c.scan_id, c.x, c.y, c.z, lower(trim(c.purpose)) AS purpose, k.pixels,
       CAST(COALESCE(t.label, 0) AS INTEGER) AS label
FROM patch_centres c
JOIN complete k USING (centre_id)
LEFT JOIN trace t ON t.scan_id = c.scan_id AND t.x = c.x AND t.y = c.y AND t.z = c.z
WHERE k.complete"""

TEST_CENTRE_OVERLAP_SQL = _CENTRE_BOXES + """,
whole AS (
  SELECT c.*, lower(trim(c.purpose)) AS use FROM patch_centres c JOIN complete k USING (centre_id) WHERE k.complete
)
SELECT a.centre_id, a.scan_id, COUNT(b.centre_id) AS train_centres,
       CAST(COALESCE(max((21 - abs(a.x - b.x)) * (21 - abs(a.y - b.y)) * (7 - abs(a.z - b.z))), 0) AS INTEGER)
         AS max_shared
FROM whole a
LEFT JOIN whole b ON b.use = 'train' AND a.scan_id = b.scan_id
  AND abs(a.x - b.x) <= 20 AND abs(a.y - b.y) <= 20 AND abs(a.z - b.z) <= 6
WHERE a.use = 'test' GROUP BY ALL"""
