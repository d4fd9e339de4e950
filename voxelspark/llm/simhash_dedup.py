"""Near-duplicate documents by SimHash fingerprints and BK-trees.

Two fingerprints of 64 bits that differ in at most ``r`` bits agree on all but
``r`` of eight 8-bit blocks.  Every distinct fingerprint is therefore sent to
one shard for each way to choose the blocks that agree, keyed by their bits,
and linked fingerprints meet in at least one shard.  Within a shard only the
bits of ``r`` blocks vary, so no shard, however alike the documents, can hold
more than 2^(8r) fingerprints.  Each shard builds a BK-tree, whose children are
keyed by their Hamming distance to the parent, and looks up its own members
along edges within the radius.  Links leave a shard as a forest, one row a
fingerprint, and are joined to components by alternating star contractions.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voxelspark.llm import text_arrays as T
from voxelspark.llm.xxh64 import span_digests
from voxelspark.operators.graph import components, least_reached
from voxelspark.session import ship_package, work_root

BLOCKS = 8
#: Lookups that one step follows at once, to bound memory.
FRONTIER = 1 << 16


def text_fingerprints(texts: pa.Array, shingle_words: int = 3) -> np.ndarray:
    """For each text, the majority of the bits of its shingles' XXH64 (seed 42).

    Words are separated by ASCII white space and joined by one space; A-Z count
    as a-z.  A text of fewer words than a shingle is one shingle, and one
    without words has fingerprint 0.
    """
    out = np.zeros(len(texts), np.uint64)
    for low, data, offsets in T.blocks(texts):
        inside = ~T.WHITE[data]
        starts, ends, words = T.spans(inside, offsets)
        if not len(starts):
            continue
        # each word with one space behind it
        length = ends - starts + 1
        behind = np.cumsum(length)
        joined = np.full(behind[-1], 32, np.uint8)
        letters = np.ones(behind[-1], bool)
        letters[behind - 1] = False
        joined[letters] = T.LOWER[data[inside]]

        size = np.diff(words)
        shingles = np.where(size > 0, np.maximum(size - shingle_words + 1, 1), 0)
        bounds = np.append(0, np.cumsum(shingles))
        row = np.repeat(np.arange(len(size)), shingles)
        first = np.arange(bounds[-1]) - bounds[row] + words[row]
        last = np.minimum(first + shingle_words, words[row + 1]) - 1
        hashes = span_digests(joined, (behind - length)[first], behind[last] - 1, 42)
        bits = 2 * row_bit_counts(hashes, bounds) > shingles[:, None]
        out[low : low + len(size)] = np.packbits(bits, axis=1, bitorder="little").view("<u8")[:, 0]
    return out


def row_bit_counts(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For each row of values, how many have each of the 64 bits set, lowest first.

    Every sixteenth bit is added in 16 bits of its own, so rows are added up in
    parts of at most 65,535 values.
    """
    parts = np.unique(np.concatenate([bounds[:-1][np.diff(bounds) > 0], np.arange(0, len(values), 65535)]))
    counts = np.zeros((len(parts), 4, 16), np.int64)
    for bit in range(16):
        lanes = (values >> np.uint64(bit)) & np.uint64(0x0001000100010001)
        counts[:, :, bit] = np.add.reduceat(lanes, parts).astype("<u8").view("<u2").reshape(-1, 4)
    total = np.zeros((len(bounds) - 1, 64), np.int64)
    np.add.at(total, np.searchsorted(bounds, parts, "right") - 1, counts.reshape(-1, 64))
    return total


def fingerprints(text: Column, shingle_words: int = 3) -> Column:
    """Fingerprints of a text column, as signed 64-bit integers."""

    @F.arrow_udf("bigint")
    def column(texts: pa.Array) -> pa.Array:
        return pa.array(text_fingerprints(texts, shingle_words).view(np.int64))

    return column(text)


def build_trees(shard: np.ndarray, points: np.ndarray, width: int) -> np.ndarray:
    """BK-trees over the points of every shard, all at once, level by level.

    Points of a shard are adjacent.  ``child[p, d]`` is the child of ``p`` at
    distance ``d``, or -1; the first point of a shard is its root.
    """
    child = np.full((len(points), width + 1), -1, np.int64)
    rest = np.arange(len(points))
    group = shard
    while len(rest):
        first = np.ones(len(rest), bool)
        first[1:] = group[1:] != group[:-1]
        nodes = rest[first]
        under = nodes[np.cumsum(first) - 1][~first]
        rest = rest[~first]
        distance = np.bitwise_count(points[rest] ^ points[under]).astype(np.int64)
        group = under * (width + 1) + distance
        order = np.argsort(group, kind="stable")
        rest, group = rest[order], group[order]
        begins = np.ones(len(rest), bool)
        begins[1:] = group[1:] != group[:-1]
        child.reshape(-1)[group[begins]] = rest[begins]
    return child


def tree_links(points: np.ndarray, roots: np.ndarray, child: np.ndarray, radius: int) -> Iterator[np.ndarray]:
    """Pairs of points within ``radius`` of each other, found from the roots down."""
    width = child.shape[1] - 1
    stack = [np.stack([q, roots[q]]) for q in np.array_split(np.arange(len(points)), len(points) // FRONTIER + 1)]
    while stack:
        query, node = stack.pop()
        if len(query) > FRONTIER:
            half = len(query) // 2
            stack += [np.stack([query[half:], node[half:]])]
            query, node = query[:half], node[:half]
        distance = np.bitwise_count(points[query] ^ points[node]).astype(np.int64)
        near = (distance <= radius) & (node < query)
        yield np.stack([query[near], node[near]])
        for edge in range(-radius, radius + 1):
            at = distance + edge
            valid = (at >= 1) & (at <= width)
            below = child[node[valid], at[valid]]
            if (below >= 0).any():
                stack.append(np.stack([query[valid][below >= 0], below[below >= 0]]))


def _new_shards(keys: np.ndarray) -> np.ndarray:
    new = np.ones(keys.shape[1], bool)
    new[1:] = (keys[:, 1:] != keys[:, :-1]).any(axis=0)
    return new


def link_shards(keys: np.ndarray, points: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links of every point to the least one that it reaches in its own shard.

    Points are sorted by shard; ``keys`` has a column for each.
    """
    new = _new_shards(keys)
    size = np.diff(np.append(np.flatnonzero(new), len(points)))
    several = np.repeat(size > 1, size)
    points, new = points[several], new[several]
    if not len(points):
        return points, points
    shard = np.cumsum(new) - 1
    child = build_trees(shard, points, (64 // BLOCKS) * radius)
    found = list(tree_links(points, np.flatnonzero(new)[shard], child, radius))
    top = least_reached(len(points), np.concatenate(found, axis=1))
    linked = top != np.arange(len(points))
    return points[linked], points[top[linked]]


def fingerprint_links(distinct: DataFrame, radius: int) -> DataFrame:
    """``a, b``: links within shards that join all fingerprints within ``radius``."""
    shards = []
    for choice, blocks in enumerate(combinations(range(BLOCKS), BLOCKS - radius)):
        mask = int.from_bytes(bytes(255 * (block in blocks) for block in range(BLOCKS)), "big", signed=True)
        shards.append(F.struct(F.lit(choice).alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(mask)).alias("bits")))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Hands on whole shards; the rows that wait are those of one shard."""
        rows = np.zeros((3, 0), np.int64)
        for batch in batches:
            rows = np.concatenate([rows, np.stack([c.to_numpy().astype(np.int64) for c in batch.columns])], axis=1)
            whole = int(np.flatnonzero(_new_shards(rows[:2]))[-1]) if rows.shape[1] else 0
            if whole:
                yield out(rows[:, :whole])
                rows = rows[:, whole:]
        yield out(rows)

    def out(rows: np.ndarray) -> pa.RecordBatch:
        links = link_shards(rows[:2], rows[2].view(np.uint64), radius)
        return pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in links], names=["a", "b"])

    return (
        distinct.select("fingerprint", F.explode(F.array(*shards)).alias("shard"))
        .select("shard.choice", "shard.bits", "fingerprint")
        .repartition("choice", "bits")
        .sortWithinPartitions("choice", "bits", "fingerprint")
        .mapInArrow(link, "a bigint, b bigint")
    )


def near_duplicates(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
    shingle_words: int = 3, max_distance: int = 2,
) -> DataFrame:
    """``doc`` (the id), ``fingerprint`` and ``component`` for every input row.

    ``component`` is the least id that a document reaches over fingerprints that
    differ in at most ``max_distance`` bits, its own included; null ids are
    passed over unless a component has no other.  Texts without words have
    fingerprint 0 and are linked like any other.
    """
    spark = docs.sparkSession
    ship_package(spark)
    work_root(spark)
    marked = docs.select(
        F.col(id_col).alias("doc"), fingerprints(F.col(text_col), shingle_words).alias("fingerprint")).checkpoint()
    classes = marked.groupBy("fingerprint").agg(F.min("doc").alias("least"))
    roots = components(fingerprint_links(classes.select("fingerprint"), max_distance))
    rooted = classes.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "least", F.coalesce("component", "fingerprint").alias("root"))
    names = rooted.groupBy("root").agg(F.min("least").alias("component"))
    return marked.join(rooted.join(names, "root").select("fingerprint", "component"), "fingerprint").select(
        "doc", "fingerprint", "component")
