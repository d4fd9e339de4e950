"""Find passages that repeat anywhere in a corpus, by content-defined chunks.

A gear hash rolls over the bytes of a text, and a chunk ends wherever its upper
bits are all zero.  The places depend only on the last 32 bytes, so text put in
front of a passage shifts its chunks but does not change them.  Chunks are
compared by digest.  Neighbouring chunks that repeat form a passage, and only
passages long enough are reported, as single short chunks may repeat by chance.

The first place of each digest in the corpus keeps its chunk; the others are
repeats.  Digests are counted with partial aggregation before any shuffle, so
a very common chunk arrives as one row from each task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxelspark.llm import text_arrays as T
from voxelspark.session import run_folder, ship_package

#: Upper bits that are zero at the end of a chunk: 32 bytes a chunk on average.
CUT_BITS = 5
#: Bytes that a passage of repeated chunks has at least.  Chunks cut at its ends take
#: some 30 bytes each, so passages of 50 words and more are found.
PASSAGE_BYTES = 150

GEAR = np.random.default_rng(11).integers(0, 1 << 32, 256, np.uint32)
PASSAGE_TYPE = pa.list_(pa.struct([("start", pa.int32()), ("size", pa.int32()), ("later", pa.int32())]))
CHUNK_TYPE = "array<struct<digest:bigint,start:int,size:int>>"


def chunk_ends(data: np.ndarray, offsets: np.ndarray, cut_bits: int = CUT_BITS) -> np.ndarray:
    """Ends of all chunks; the end of a row always is one.

    The rolling hash ``h = 2 h + gear[byte]`` over the last 32 bytes is summed up in
    five doublings.
    """
    h = GEAR[data]
    for step in (1, 2, 4, 8, 16):
        h[step:] += h[:-step] << np.uint32(step)
    ends = np.flatnonzero(h >> np.uint32(32 - cut_bits) == 0) + 1
    return np.union1d(ends, offsets[1:][np.diff(offsets) > 0])


def text_chunks(texts: pa.Array, cut_bits: int = CUT_BITS) -> pa.Array:
    """Digest, first byte and size of every chunk of each text."""
    counts, parts = [np.zeros(1, np.int64)], [np.zeros((3, 0), np.int64)]
    for _, data, offsets in T.blocks(texts):
        ends = chunk_ends(data, offsets, cut_bits)
        starts = np.append(0, ends[:-1])[: len(ends)]
        row = np.searchsorted(offsets, starts, "right") - 1
        counts.append(np.bincount(row, minlength=len(offsets) - 1))
        parts.append(np.stack([T.span_hashes(data, starts, ends).view(np.int64), starts - offsets[row], ends - starts]))
    digest, start, size = np.concatenate(parts, axis=1)
    chunks = pa.StructArray.from_arrays(
        [pa.array(digest), pa.array(start.astype(np.int32)), pa.array(size.astype(np.int32))], ["digest", "start", "size"])
    return pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(counts)).astype(np.int32)), chunks)


def corpus_chunks(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``doc, digest, start, size``: one row a chunk."""

    @F.arrow_udf(CHUNK_TYPE)
    def chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from map(text_chunks, T.slices(texts))

    found = docs.select(F.col(id_col).alias("doc"), chunks(F.col(text_col)).alias("chunks"))
    return found.select("doc", F.inline("chunks"))


def join_chunks(chunks: pa.ListArray, passage_bytes: int) -> pa.Array:
    """Passages of neighbouring chunks: first byte, size, and bytes that came earlier in the corpus."""
    bounds = chunks.offsets.to_numpy().astype(np.int64)
    flat = chunks.values.slice(bounds[0], bounds[-1] - bounds[0])
    start, size, later = (flat.field(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in range(3))
    row = np.repeat(np.arange(len(chunks)), np.diff(bounds))
    order = np.lexsort((start, row))
    start, size, later, row = start[order], size[order], later[order], row[order]
    new = np.ones(len(start), bool)
    new[1:] = (start[1:] != start[:-1] + size[:-1]) | (row[1:] != row[:-1])
    begins = np.flatnonzero(new)
    if not len(begins):
        return pa.array([[]] * len(chunks), PASSAGE_TYPE)
    sizes = np.add.reduceat(size, begins)
    long = sizes >= passage_bytes
    found = [x[long].astype(np.int32) for x in (start[begins], sizes, np.add.reduceat(size * later, begins))]
    ends = np.append(0, np.cumsum(np.bincount(row[begins][long], minlength=len(chunks)))).astype(np.int32)
    return pa.ListArray.from_arrays(
        pa.array(ends), pa.StructArray.from_arrays([pa.array(x) for x in found], fields=list(PASSAGE_TYPE.value_type)))


def repeated_passages(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", passage_bytes: int = PASSAGE_BYTES
) -> DataFrame:
    """``doc, passages, repeated_bytes`` for each document that shares a passage with another.

    ``passages`` has ``start`` and ``size`` in bytes of UTF-8, and ``later``: how many of
    these bytes occur earlier in the corpus, in order of id and place, and can
    be removed without losing the text.  All holders of a passage are reported.
    Rows that share an id are one document, and rows without an id are passed
    over; null and empty texts have no chunks.
    """
    ship_package(docs.sparkSession)

    @F.arrow_udf("array<struct<start:int,size:int,later:int>>")
    def passages(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunks in batches:
            yield join_chunks(chunks, passage_bytes)

    chunks = corpus_chunks(docs.where(F.col(id_col).isNotNull()), id_col, text_col)
    place = F.struct("doc", "start")
    repeated = chunks.groupBy("digest").agg(F.min(place).alias("first"), F.max("doc").alias("last"))
    # Stored, so that the join deals both sides anew and Spark can split a very common digest.
    stored = f"{run_folder(docs.sparkSession, 'repeated_chunks')}/digests"
    repeated.where("first.doc <> last").select("digest", "first").write.parquet(stored)
    repeated = docs.sparkSession.read.parquet(stored)
    shared = chunks.join(repeated, "digest").select("doc", F.struct("start", "size", (place != F.col("first")).alias("later")).alias("chunk"))
    return (
        shared.groupBy("doc").agg(F.collect_list("chunk").alias("chunks"))
        .select("doc", passages("chunks").alias("passages"))
        .where("size(passages) > 0")
        .withColumn("repeated_bytes", F.expr("aggregate(passages.size, 0L, (total, n) -> total + n)"))
    )
