"""Jobs over raw patch lines (the ``patch_lines`` table).

Each function takes a session and the folder holding the tables and returns a
DataFrame.  Parsing drops invalid lines and reports how many it dropped.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxelspark.functions import geometry
from voxelspark.functions.features import DEFAULT_THRESHOLD, nonzero_count, normalized, thresholded, to_vector
from voxelspark.operators import patch_stats, sampling
from voxelspark.operators.augment import augment_foreground as _augment
from voxelspark.session import run_folder
from voxelspark.sources import patch_lines as PL
from voxelspark.sources.tables import patch_lines, spread

LOG = logging.getLogger(__name__)


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return spread(patch_lines(spark, folder).select("file", "line", "value"))


def parsed(spark: SparkSession, folder: str, report: bool = False) -> DataFrame:
    """Valid labelled lines of train/ and test/ (drop mode)."""
    lines = _lines(spark, folder)
    if report:
        bad = PL.invalid_counts(lines.where(PL.in_folders(F.col("file"), PL.LABELLED_FOLDERS)))
        if bad:
            LOG.warning("parse_patches: dropped invalid lines %s", bad)
    return PL.parse(lines)


def _rows(spark: SparkSession, folder: str) -> DataFrame:
    return parsed(spark, folder).select("file", "line", "pixels", "label")


def read_patches(spark: SparkSession, folder: str) -> DataFrame:
    return PL.split_fields(_lines(spark, folder))


def validate_patch_lines(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    """Judge every line, and write the invalid ones with their reason to the
    ``quarantine`` folder, by default in a folder of the run."""
    out = run_folder(spark, "patch_lines")
    judged = PL.validate(_lines(spark, folder), keep_invalid=True)
    judged.write.parquet(f"{out}/judged")
    stored = spark.read.schema(judged.schema).parquet(f"{out}/judged")
    stored.where("NOT valid").select("file", "line", "folder", "reason", "value").write.parquet(quarantine or f"{out}/quarantine")
    return stored.drop("value")


def parse_patches(spark: SparkSession, folder: str) -> DataFrame:
    return parsed(spark, folder, report=True)


def with_row_id(spark: SparkSession, folder: str, which: str | None = None) -> DataFrame:
    return PL.with_row_id(_lines(spark, folder), which)


def dense_features(spark: SparkSession, folder: str) -> DataFrame:
    return _rows(spark, folder).select("file", "line", to_vector(F.col("pixels")).alias("features"), "label")


def normalized_features(spark: SparkSession, folder: str) -> DataFrame:
    return _rows(spark, folder).select(
        "file", "line", to_vector(normalized(F.col("pixels"))).alias("features"), "label"
    )


def threshold_features(spark: SparkSession, folder: str, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    rows = _rows(spark, folder).select(
        "file", "line", thresholded(F.col("pixels"), threshold).alias("_f"), "label"
    )
    return rows.select(
        "file", "line", to_vector(F.col("_f")).alias("features"), nonzero_count(F.col("_f")).alias("kept"), "label"
    )


def filter_class(spark: SparkSession, folder: str, k: int = 1) -> DataFrame:
    return sampling.filter_class(_rows(spark, folder), k)


def _train(spark: SparkSession, folder: str) -> DataFrame:
    return PL.parse(_lines(spark, folder), folders=("train",)).select("file", "line", "pixels", "label")


def split_rows(spark: SparkSession, folder: str, seed: int = sampling.SPLIT_SEED) -> DataFrame:
    return sampling.split_rows(_train(spark, folder), ["file", "line"], seed).select("file", "line", "split")


def rebalance(spark: SparkSession, folder: str, background_fraction: float = 1.0) -> DataFrame:
    """Split 2 of the training rows with background sampled at ``background_fraction``."""
    split2 = sampling.split_rows(_train(spark, folder), ["file", "line"]).where(F.col("split") == 2)
    return sampling.rebalance(split2.drop("split"), ["file", "line"], background_fraction)


def union_patches(spark: SparkSession, folder: str) -> DataFrame:
    rows = parsed(spark, folder)
    train = rows.where(F.col("folder") == "train").select("file", "line", "pixels", "label")
    test = rows.where(F.col("folder") == "test").select("file", "line", "pixels", "label")
    return sampling.union_patches(train, test)


def class_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return sampling.class_distribution(parsed(spark, folder), ["folder"])


def class_weights(spark: SparkSession, folder: str) -> DataFrame:
    return sampling.class_weights(_train(spark, folder)).select("file", "line", "label", "weight")


def threshold_density(spark: SparkSession, folder: str) -> DataFrame:
    return patch_stats.threshold_density(parsed(spark, folder), ["folder", "label"])


def _variant(spark: SparkSession, folder: str, variant: str) -> DataFrame:
    return _rows(spark, folder).select(
        "file", "line", geometry.apply_variant(F.col("pixels"), variant).alias("pixels"), "label"
    )


def rotate90(spark: SparkSession, folder: str) -> DataFrame:
    return _variant(spark, folder, "rotate90")


def rotate180(spark: SparkSession, folder: str) -> DataFrame:
    return _variant(spark, folder, "rotate180")


def rotate270(spark: SparkSession, folder: str) -> DataFrame:
    return _variant(spark, folder, "rotate270")


def mirror(spark: SparkSession, folder: str) -> DataFrame:
    return _variant(spark, folder, "mirror")


def mirror_rotate(spark: SparkSession, folder: str, angles: tuple[int, ...] = (90, 180, 270)) -> DataFrame:
    """Each row once per angle: mirrored, then rotated by that angle."""
    rows = _rows(spark, folder)
    perms = F.create_map(
        *[x for a in angles for x in (F.lit(a), F.lit(geometry.permutation(geometry.mirror_rotate_name(a))))]
    )
    per_angle = rows.withColumn("angle", F.explode(F.array(*[F.lit(a) for a in angles])))
    return per_angle.select(
        "file",
        "line",
        F.col("angle").cast("int"),
        geometry.gather(F.col("pixels"), F.element_at(perms, F.col("angle"))).alias("pixels"),
        "label",
    )


def augment_foreground(spark: SparkSession, folder: str) -> DataFrame:
    return _augment(_rows(spark, folder)).select("file", "line", "variant", "pixels", "label")


def augmented_features(spark: SparkSession, folder: str, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Parse, augment and threshold in one narrow plan."""
    return _augment(_rows(spark, folder)).select(
        "file", "line", "variant", to_vector(thresholded(F.col("pixels"), threshold)).alias("features"), "label"
    )


def augment_training_only(spark: SparkSession, folder: str) -> DataFrame:
    """Augment train/ rows; test/ rows pass once as 'identity'."""
    rows = parsed(spark, folder).withColumnRenamed("folder", "role")
    return _augment(rows, augment=F.col("role") == "train").select(
        "file", "line", "role", "variant", "pixels", "label"
    )


def mean_patch_by_label(spark: SparkSession, folder: str) -> DataFrame:
    return patch_stats.mean_patch(parsed(spark, folder), ["folder", "label"])


# Candidate thresholds compared by threshold_sweep: 0 to 60 in steps of 5.
SWEEP_THRESHOLDS = tuple(range(0, 61, 5))


def threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """How many pixels each candidate threshold keeps, per folder and label,
    to judge the fixed threshold of 20 against its neighbours."""
    return patch_stats.threshold_sweep(parsed(spark, folder), ["folder", "label"], SWEEP_THRESHOLDS)


def duplicate_patch_lines(spark: SparkSession, folder: str) -> DataFrame:
    return patch_stats.duplicate_lines(_lines(spark, folder))


def approx_distinct_lines(spark: SparkSession, folder: str) -> DataFrame:
    return patch_stats.approx_distinct_lines(_lines(spark, folder))


# Reference SQL (DuckDB dialect, tables registered as views under their own
# names), stating the same results with list lambdas, for tests to compare with.

_CHECKED_LINES = """
WITH l AS (
  SELECT file, line, split_part(file, '/', 1) AS folder, regexp_replace(value, ',+$', '') AS s
  FROM patch_lines
),
f AS (SELECT *, string_split(s, ',') AS fields FROM l),
v AS (SELECT *, list_transform(fields, lambda x: TRY_CAST(trim(x) AS DOUBLE)) AS vals FROM f),
c AS (
  SELECT file, line, folder, CAST(len(fields) AS INTEGER) AS n_fields, vals,
         CASE
           WHEN len(fields) <> CASE WHEN folder IN ('train', 'test') THEN 3088 ELSE 3087 END THEN 'width'
           WHEN list_bool_or(list_transform(fields, lambda x: trim(x) = '')) THEN 'empty'
           WHEN list_bool_or(list_transform(vals, lambda x: x IS NULL)) THEN 'not_number'
           WHEN folder IN ('train', 'test') AND vals[-1] NOT IN (0, 1) THEN 'label'
         END AS reason
  FROM v
),
parsed AS (
  SELECT file, line, folder, vals[1:3087] AS pixels, CAST(vals[-1] AS INTEGER) AS label
  FROM c WHERE folder IN ('train', 'test') AND reason IS NULL
)
"""

READ_PATCHES_SQL = """
SELECT file, line,
       list_transform(string_split(regexp_replace(value, ',+$', ''), ','), lambda x: trim(x)) AS fields,
       CAST(len(string_split(regexp_replace(value, ',+$', ''), ',')) AS INTEGER) AS n_fields
FROM patch_lines"""

VALIDATE_PATCH_LINES_SQL = _CHECKED_LINES + """
SELECT file, line, folder, n_fields AS fields, reason, reason IS NULL AS valid FROM c"""

PARSE_PATCHES_SQL = _CHECKED_LINES + "SELECT file, line, folder, pixels, label FROM parsed"

WITH_ROW_ID_SQL = """
SELECT file, line, CAST(ROW_NUMBER() OVER (ORDER BY file, line) - 1 AS BIGINT) AS row_id
FROM patch_lines"""

FILTER_CLASS_SQL = _CHECKED_LINES + "SELECT file, line, pixels, label FROM parsed WHERE label = 1"

UNION_PATCHES_SQL = _CHECKED_LINES + "SELECT file, line, pixels, label FROM parsed"

SPLIT_ROWS_SQL = _CHECKED_LINES + """,
u AS (
  SELECT file, line,
         CAST(('0x' || substr(md5('11:' || file || ':' || CAST(line AS VARCHAR)), 1, 8)) AS UBIGINT)
           / 4294967296.0 AS u
  FROM parsed WHERE folder = 'train'
)
SELECT file, line,
       CAST(CASE WHEN u < 0.33333333333333337 THEN 0 WHEN u < 0.6666666666666667 THEN 1 ELSE 2 END AS INTEGER) AS split
FROM u"""

REBALANCE_SQL = _CHECKED_LINES + """
SELECT file, line, pixels, label FROM parsed
WHERE folder = 'train'
  AND CAST(('0x' || substr(md5('11:' || file || ':' || CAST(line AS VARCHAR)), 1, 8)) AS UBIGINT)
        / 4294967296.0 >= 0.6666666666666667"""

CLASS_DISTRIBUTION_SQL = _CHECKED_LINES + """,
t AS (SELECT folder, COUNT(*) AS total FROM parsed GROUP BY folder),
k AS (SELECT folder, label, COUNT(*) AS n FROM parsed GROUP BY folder, label)
SELECT t.folder, CAST(l.label AS INTEGER) AS label, COALESCE(k.n, 0) AS n,
       round(COALESCE(k.n, 0) / t.total, 6) AS share
FROM t CROSS JOIN (VALUES (0), (1)) AS l(label)
LEFT JOIN k ON k.folder = t.folder AND k.label = l.label"""

CLASS_WEIGHTS_SQL = _CHECKED_LINES + """,
tr AS (SELECT * FROM parsed WHERE folder = 'train'),
k AS (SELECT label, COUNT(*) AS n_label FROM tr GROUP BY label)
SELECT tr.file, tr.line, tr.label, (SELECT COUNT(*) FROM tr) / (2.0 * k.n_label) AS weight
FROM tr JOIN k USING (label)"""

THRESHOLD_DENSITY_SQL = _CHECKED_LINES + """,
r AS (
  SELECT folder, label,
         len(list_filter(pixels, lambda v: v > 20 AND NOT isnan(v))) AS kept,
         len(list_filter(pixels, lambda v: isnan(v))) AS nans
  FROM parsed
)
SELECT folder, label, COUNT(*) AS n_rows, CAST(min(kept) AS INTEGER) AS min_kept,
       CAST(max(kept) AS INTEGER) AS max_kept, avg(kept) AS mean_kept, CAST(sum(nans) AS BIGINT) AS nan_pixels
FROM r GROUP BY folder, label"""

# Source index of output index i in each variant: slice s = i // 441,
# row r = (i % 441) // 21, column c = i % 21, m = 20.
_SOURCE_INDEX = {
    "rotate90": "441 * (i // 441) + 21 * (20 - i % 21) + (i % 441) // 21",
    "rotate180": "441 * (i // 441) + 21 * (20 - (i % 441) // 21) + (20 - i % 21)",
    "rotate270": "441 * (i // 441) + 21 * (i % 21) + (20 - (i % 441) // 21)",
    "mirror": "441 * (i // 441) + 21 * (20 - (i % 441) // 21) + i % 21",
    "mirror_rotate90": "441 * (i // 441) + 21 * (i % 21) + (i % 441) // 21",
    "mirror_rotate180": "441 * (i // 441) + 21 * ((i % 441) // 21) + (20 - i % 21)",
    "mirror_rotate270": "441 * (i // 441) + 21 * (20 - i % 21) + (20 - (i % 441) // 21)",
}


def _gathered(variant: str) -> str:
    return f"list_transform(range(3087), lambda i: pixels[{_SOURCE_INDEX[variant]} + 1])"


ROTATE90_SQL = _CHECKED_LINES + f"SELECT file, line, {_gathered('rotate90')} AS pixels, label FROM parsed"
ROTATE180_SQL = _CHECKED_LINES + f"SELECT file, line, {_gathered('rotate180')} AS pixels, label FROM parsed"
ROTATE270_SQL = _CHECKED_LINES + f"SELECT file, line, {_gathered('rotate270')} AS pixels, label FROM parsed"
MIRROR_SQL = _CHECKED_LINES + f"SELECT file, line, {_gathered('mirror')} AS pixels, label FROM parsed"

MIRROR_ROTATE_SQL = _CHECKED_LINES + " UNION ALL ".join(
    f"SELECT file, line, {a} AS angle, {_gathered(f'mirror_rotate{a}')} AS pixels, label FROM parsed"
    for a in (90, 180, 270)
)

AUGMENT_FOREGROUND_SQL = _CHECKED_LINES + "SELECT file, line, 'identity' AS variant, pixels, label FROM parsed" + "".join(
    f" UNION ALL SELECT file, line, '{v}' AS variant, {_gathered(v)} AS pixels, label FROM parsed WHERE label = 1"
    for v in _SOURCE_INDEX
)

AUGMENT_TRAINING_ONLY_SQL = _CHECKED_LINES + (
    "SELECT file, line, folder AS role, 'identity' AS variant, pixels, label FROM parsed"
    + "".join(
        f" UNION ALL SELECT file, line, folder AS role, '{v}' AS variant, {_gathered(v)} AS pixels, label"
        f" FROM parsed WHERE label = 1 AND folder = 'train'"
        for v in _SOURCE_INDEX
    )
)

MEAN_PATCH_BY_LABEL_SQL = _CHECKED_LINES + """,
e AS (SELECT folder, label, unnest(pixels) AS v, unnest(range(3087)) AS pos FROM parsed),
a AS (SELECT folder, label, pos, avg(v) FILTER (WHERE NOT isnan(v)) AS m FROM e GROUP BY folder, label, pos),
n AS (SELECT folder, label, COUNT(*) AS n FROM parsed GROUP BY folder, label)
SELECT a.folder, a.label, n.n, list(a.m ORDER BY a.pos) AS mean_pixels
FROM a JOIN n USING (folder, label)
GROUP BY a.folder, a.label, n.n"""

DUPLICATE_PATCH_LINES_SQL = """
WITH g AS (
  SELECT value, COUNT(*) AS copies, COUNT(DISTINCT file) AS files,
         COUNT(DISTINCT split_part(file, '/', 1)) AS folders,
         min(struct_pack(f := file, l := line)) AS first
  FROM patch_lines GROUP BY value HAVING COUNT(*) >= 2
)
SELECT first.f AS first_file, first.l AS first_line, copies, files, folders FROM g"""

THRESHOLD_SWEEP_SQL = _CHECKED_LINES + """,
k AS (
  SELECT folder, label, CAST(t AS DOUBLE) AS threshold,
         len(list_filter(pixels, lambda v: v > t AND NOT isnan(v))) AS kept
  FROM parsed CROSS JOIN range(0, 61, 5) AS r(t)
)
SELECT folder, label, threshold, COUNT(*) AS n_rows, avg(kept) AS mean_kept,
       CAST(SUM(CASE WHEN kept > 0 THEN 1 ELSE 0 END) AS BIGINT) AS rows_with_any
FROM k GROUP BY folder, label, threshold"""
