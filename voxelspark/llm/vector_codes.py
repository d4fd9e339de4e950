"""Compress vectors into short codes: one codebook entry for each part of a vector.

Vectors become integers and are cut into equal parts.  Each part position has a
codebook of a few entries, refined by rounds of assigning every part to its nearest
entry and moving each entry to the mean of its parts.  All arithmetic is on integers,
so the codes do not depend on how the rows are divided.

Equal parts are counted once for the whole corpus and stored in lexicographic order,
which is the depth-first order of a trie over their dimensions.  Parts that begin alike
share the path from the root, and with it the distances to all entries that the path has
added up; each leaf takes the nearest entry and adds its part to that entry's sum, times
its count.  Only these sums, of a fixed size, reach the driver after each round.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxelspark.session import run_folder, ship_package

#: Leaves of the trie that are walked at once.
LEAVES = 1 << 14


@dataclass(frozen=True)
class Codebooks:
    """``entries[part, entry, dimension]`` as integers, for components multiplied by ``scale``."""

    entries: np.ndarray
    scale: int


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For parts in lexicographic order: the nearest entry (ties to the lower index) and its
    squared distance.

    A depth-first walk over the trie of all parts, some thousand leaves at a time.  A node's
    distances are its parent's plus one dimension, computed once for all leaves below it.
    The open path goes on into the next leaves.
    """
    n, depth = parts.shape
    nearest, error = np.zeros(n, np.int64), np.zeros(n, np.int64)
    path = np.zeros((depth, len(entries)), np.int64)
    for low in range(0, n, LEAVES):
        leaves = parts[low : low + LEAVES]
        before = parts[low - 1] if low else leaves[0] + 1
        new = np.zeros(len(leaves), bool)  # leaves that leave the path of the leaf before, up to this dimension
        above, node_above = np.zeros((1, len(entries)), np.int64), np.zeros(len(leaves), np.int64)
        for d in range(depth):
            new = new | (leaves[:, d] != np.append(before[d], leaves[:-1, d]))
            first, node = np.flatnonzero(new), np.cumsum(new)  # node 0 is the open path
            step = leaves[first, d, None] - entries[None, :, d]
            above = np.concatenate([path[d : d + 1], above[node_above[first]] + step * step])
            path[d], node_above = above[node[-1]], node
        nearest[low : low + LEAVES] = above.argmin(1)[node_above]
        error[low : low + LEAVES] = above.min(1)[node_above]
    return nearest, error


def _matrix(lists: pa.Array) -> np.ndarray:
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def integer_vectors(vectors: DataFrame, vector_col: str, scale: int) -> DataFrame:
    """Rows whose vector has components, all finite, with ``whole``: each one's floor(scale * x)."""
    v = F.col(vector_col)
    finite = (F.size(v) > 0) & F.forall(v, lambda x: F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False)))
    whole = F.transform(v, lambda x: F.floor(x.cast("double") * scale).cast("bigint"))
    return vectors.where(finite).withColumn("whole", whole)


def _moved(sums: list, entries: np.ndarray) -> np.ndarray:
    moved = entries.copy()
    for row in sums:
        moved[row.part, row.entry] = [total // row.n for total in map(int, row.total)]
    return moved


def learn_codebooks(
    vectors: DataFrame, *, id_col: str = "vec_id", vector_col: str = "embedding", parts: int = 8, entries: int = 16,
    rounds: int = 6, scale: int = 4096,
) -> Codebooks:
    """Codebooks fitted on all vectors, starting from those with the smallest ids.

    Vectors that are null or empty, or hold a null, NaN or infinite component, are passed over, and
    rows without an id do not start a codebook.  With fewer vectors than ``entries`` the
    codebooks are as much shorter.  All other vectors need the same length, a multiple
    of ``parts``.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    rows = integer_vectors(vectors, vector_col, scale)
    # Of rows that share an id, the least vector comes first, so that the start is always the same.
    start = rows.where(F.col(id_col).isNotNull()).orderBy(id_col, "whole").limit(entries).select("whole").collect()
    if not start:
        return Codebooks(np.zeros((parts, 0, 0), np.int64), scale)
    width = len(start[0].whole)
    if width % parts:
        raise ValueError(f"vectors of {width} components can't be cut into {parts} equal parts")
    size = width // parts
    books = np.array([r.whole for r in start], np.int64).reshape(-1, parts, size).transpose(1, 0, 2)

    cut = F.transform(F.sequence(F.lit(0), F.lit(parts - 1)), lambda p: F.slice("whole", p * size + 1, F.lit(size)))
    counted = rows.select(F.posexplode(cut).alias("part", "values")).groupBy("part", "values").agg(F.count(F.lit(1)).alias("n"))
    stored = f"{run_folder(spark, 'vector_parts')}/distinct"
    counted.repartitionByRange("part", "values").sortWithinPartitions("part", "values").write.parquet(stored)
    distinct = spark.read.parquet(stored)

    for _ in range(rounds):
        def weigh(batches: Iterator[pa.RecordBatch], books: np.ndarray = books) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                part, n = (batch.column(c).to_numpy() for c in ("part", "n"))
                values, found = _matrix(batch.column("values")), []
                for p in np.unique(part):
                    here = part == p
                    leaves, weight = values[here], n[here]
                    entry, _ = nearest_entries(leaves, books[p])
                    total = np.zeros(books[p].shape, np.int64)
                    np.add.at(total, entry, leaves * weight[:, None])
                    count = np.bincount(entry, weight, len(total)).astype(np.int64)
                    found += [(int(p), e, count[e], total[e]) for e in np.flatnonzero(count)]
                if found:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(column, kind) for column, kind in zip(
                            zip(*found), (pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64())), strict=True)],
                        ["part", "entry", "n", "total"])

        sums = distinct.mapInArrow(weigh, "part int, entry int, n bigint, total array<bigint>")
        by_dimension = [F.sum(F.col("total")[d].cast("decimal(38,0)")).alias(f"d{d}") for d in range(size)]
        sums = sums.groupBy("part", "entry").agg(F.sum("n").alias("n"), *by_dimension)
        books = _moved(sums.select("part", "entry", "n", F.array(*[f"d{d}" for d in range(size)]).alias("total")).collect(), books)
    return Codebooks(books, scale)


def encode(vectors: DataFrame, books: Codebooks, *, vector_col: str = "embedding") -> DataFrame:
    """``row, codes, error`` for every vector with only finite components.

    ``row`` holds the input's columns, ``codes`` the index of the nearest entry of each part,
    and ``error`` the sum of their squared distances, as integers.  Equal parts of a batch are
    looked up once, by the same walk as in training.
    """
    ship_package(vectors.sparkSession)
    entries = books.entries

    @F.arrow_udf("struct<codes:array<int>,error:bigint>")
    def look_up(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for whole in batches:
            rows = _matrix(whole) if len(whole) else np.zeros((0, entries[0].size), np.int64)
            codes, error = np.zeros((len(rows), len(entries)), np.int32), np.zeros(len(rows), np.int64)
            for p, part in enumerate(np.split(rows, len(entries), axis=1)):
                leaves, leaf = np.unique(part, axis=0, return_inverse=True)
                entry, distance = nearest_entries(leaves, entries[p])
                codes[:, p], error = entry[leaf.ravel()], error + distance[leaf.ravel()]
            lists = pa.ListArray.from_arrays(
                pa.array(np.arange(len(rows) + 1, dtype=np.int32) * len(entries)), pa.array(codes.ravel()))
            yield pa.StructArray.from_arrays([lists, pa.array(error)], ["codes", "error"])

    rows = integer_vectors(vectors.select(F.struct("*").alias("row"), F.col(vector_col).alias("vector")), "vector", books.scale)
    if not entries.size:
        return rows.select("row", F.array().cast("array<int>").alias("codes"), F.lit(0).cast("bigint").alias("error")).limit(0)
    return rows.select("row", look_up("whole").alias("found")).select("row", "found.*")
