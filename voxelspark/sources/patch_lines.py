"""Raw patch lines: splitting, validation, parsing and row ids.

A patch file holds headerless comma-separated lines: the pixel intensities of
one patch, then (under ``train/`` and ``test/``) its label, 0 or 1.  Lines
arrive as rows ``(file, line, value)``.  The folder is the part of ``file``
before the first ``/``.

Splitting and casting run as built-in array expressions: ``split`` once per
line, then one cast of the whole ``array<string>`` to ``array<double>``, which
Spark generates code for.  No row passes through Python.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voxelspark.functions.features import fenced
from voxelspark.operators.ordering import dense_position

LABELLED_FOLDERS = ("train", "test")
UNLABELLED_FOLDERS = ("score",)

# White space trimmed around each field.
_WS = " \t\r\n\f\u000b"


@dataclass(frozen=True)
class PatchShape:
    """A patch is ``depth`` slices of ``side`` x ``side`` pixels.

    Index of cell (slice s, row r, column c) = side²·s + side·r + c.
    """

    side: int = 21
    depth: int = 7

    @property
    def width(self) -> int:
        return self.side * self.side * self.depth


DEFAULT_SHAPE = PatchShape()


def folder_of(file: Column) -> Column:
    return F.substring_index(file, "/", 1)


def in_folders(file: Column, folders: tuple[str, ...]) -> Column:
    """``folder_of(file) IN folders``, written as prefix tests, which Spark
    pushes into the Parquet scan (row groups whose paths cannot match are
    skipped)."""
    cond = None
    for f in folders:
        c = file.startswith(f + "/") | (file == f)
        cond = c if cond is None else cond | c
    return cond if cond is not None else F.lit(False)


#: What ends a line, after which ``$`` in a pattern still matches.
_LINE_ENDS = "\n\r\u0085\u2028\u2029"


def _stripped(value: Column) -> Column:
    """The line without trailing commas.  Only a line that may have some is searched, as lines are long."""
    may = reduce(Column.__or__, [value.endswith(end) for end in "," + _LINE_ENDS])
    return F.when(may, F.regexp_replace(value, ",+$", "")).otherwise(value)


def split_fields(lines: DataFrame) -> DataFrame:
    """``read_patches``: ``(file, line, fields, n_fields)`` for every line.

    Trailing commas are dropped, the rest split on ``,`` and each field
    trimmed; an empty inner field stays an empty string.
    """
    fields = F.split(_stripped(F.col("value")), ",", -1)
    return lines.select(
        "file",
        "line",
        F.transform(fields, lambda f: F.trim(f, F.lit(_WS))).alias("fields"),
    ).withColumn("n_fields", F.size("fields").cast("int"))


def _checked(lines: DataFrame, shape: PatchShape, keep_value: bool = False) -> DataFrame:
    """Adds ``folder``, ``n_fields``, ``values`` (array<double>) and ``reason``.

    The line is split and cast once, behind a fence, so the checks and the
    later pixel gathers read the parsed array instead of re-parsing it.
    """
    # Each step reads the previous one's column more than once, so Catalyst
    # keeps the line stripped once and split once.
    split = lines.select(
        "file", "line", folder_of(F.col("file")).alias("folder"), "value",
        _stripped(F.col("value")).alias("_line"),
    ).select("*", F.split("_line", ",", -1).alias("_fields"))
    base = fenced(
        split,
        n_fields=F.size("_fields").cast("int"),
        values=F.expr("try_cast(_fields AS array<double>)"),
    ).drop("_fields")
    if not keep_value:
        base = base.drop("value")
    labelled = F.col("folder").isin(*LABELLED_FOLDERS)
    expected = F.when(labelled, F.lit(shape.width + 1)).otherwise(F.lit(shape.width))
    not_number = F.exists("values", lambda v: v.isNull())
    # An empty field is no number either, so only lines with such a field are searched for one.
    empty = F.col("_line").rlike(r"(^|,)[ \t\r\n\f\x0B]*(,|$)")
    last = F.element_at("values", -1)
    reason = (
        F.when(F.col("n_fields") != expected, "width")
        .when(not_number & empty, "empty")
        .when(not_number, "not_number")
        .when(labelled & ~last.isin(0.0, 1.0), "label")
    )
    return base.withColumn("reason", reason).drop("_line")


def validate(lines: DataFrame, shape: PatchShape = DEFAULT_SHAPE, keep_invalid: bool = False) -> DataFrame:
    """``validate_patch_lines``: one row per line with the first failing check.

    Checks, in order: ``width`` (not 3,088 fields under train/ and test/, or
    3,087 elsewhere), ``empty`` (an empty field), ``not_number`` (a field
    that does not parse as a double), ``label`` (train/ and test/ only: last
    value not 0 or 1).  With ``keep_invalid``, ``value`` is the text of invalid lines.
    """
    text = [F.when(F.col("reason").isNotNull(), F.col("value")).alias("value")] if keep_invalid else []
    return _checked(lines, shape, keep_value=keep_invalid).select(
        "file",
        "line",
        "folder",
        F.col("n_fields").alias("fields"),
        "reason",
        F.col("reason").isNull().alias("valid"),
        *text,
    )


def quarantine(lines: DataFrame, shape: PatchShape = DEFAULT_SHAPE) -> DataFrame:
    """Invalid lines with their folder, reason and original text (works on streams)."""
    return (
        _checked(lines, shape, keep_value=True)
        .where(F.col("reason").isNotNull())
        .select("file", "line", "folder", "reason", "value")
    )


class InvalidPatchLines(ValueError):
    pass


def parse(
    lines: DataFrame,
    shape: PatchShape = DEFAULT_SHAPE,
    mode: str = "drop",
    folders: tuple[str, ...] = LABELLED_FOLDERS,
) -> DataFrame:
    """``parse_patches``: ``(file, line, folder, pixels, label)`` for valid
    labelled lines.

    ``mode='drop'`` drops invalid lines; ``mode='strict'`` counts them first
    and fails when there are any.
    """
    if mode not in ("drop", "strict"):
        raise ValueError(f"mode must be 'drop' or 'strict', got {mode!r}")
    checked = _checked(lines.where(in_folders(F.col("file"), folders)), shape)
    if mode == "strict":
        bad = checked.where(F.col("reason").isNotNull()).groupBy("reason").count().collect()
        if bad:
            detail = ", ".join(f"{r['reason']}: {r['count']}" for r in bad)
            raise InvalidPatchLines(f"invalid patch lines ({detail})")
    valid = checked.where(F.col("reason").isNull()).select("file", "line", "folder", "values")
    return fenced(
        valid,
        pixels=F.slice("values", 1, shape.width),
        label=F.element_at("values", -1).cast("int"),
    ).drop("values")


def parse_and_judge(lines: DataFrame, shape: PatchShape = DEFAULT_SHAPE) -> DataFrame:
    """``(file, line, folder, reason, pixels, label)`` for every line.

    ``reason`` is null for valid lines; the others have no pixels.  Jobs that need the patches and
    the number of bad lines write this once and read both from there.
    """
    valid = F.col("reason").isNull()
    return _checked(lines, shape).select(
        "file", "line", "folder", "reason", F.when(valid, F.slice("values", 1, shape.width)).alias("pixels"),
        F.when(valid & F.col("folder").isin(*LABELLED_FOLDERS), F.element_at("values", -1)).cast("int").alias("label"))


def parse_unlabelled(lines: DataFrame, shape: PatchShape = DEFAULT_SHAPE, folders: tuple[str, ...] = UNLABELLED_FOLDERS) -> DataFrame:
    """Valid unlabelled lines as ``(file, line, folder, pixels)``; no field is read as a label."""
    checked = _checked(lines.where(in_folders(F.col("file"), folders)), shape)
    return checked.where(F.col("reason").isNull()).select(
        "file", "line", "folder", F.col("values").alias("pixels")
    )


def invalid_counts(lines: DataFrame, shape: PatchShape = DEFAULT_SHAPE) -> dict[str, int]:
    """Number of invalid lines per reason (an action over ``file`` and ``value`` only)."""
    rows = (
        _checked(lines, shape)
        .where(F.col("reason").isNotNull())
        .groupBy("reason")
        .count()
        .collect()
    )
    return {r["reason"]: int(r["count"]) for r in rows}


def with_row_id(lines: DataFrame, folder: str | None = None) -> DataFrame:
    """Dense 0-based ``row_id`` in input order: file path (bytewise), then line.

    ``folder`` picks one folder; ``None`` numbers all lines.  Ids do not
    depend on how the files were split for reading.
    """
    rows = lines.select("file", "line")
    if folder is not None:
        rows = rows.where(in_folders(F.col("file"), (folder,)))
    return dense_position(rows, [], ["file", "line"], out_col="row_id")
