"""Remove lines that many documents share.

The keys of all lines are range-partitioned and sorted by key, document and
position, and each partition is read as a stream: documents are counted as a
key goes by, and the positions of its lines come out once it has been seen in
enough of them.  What returns to the documents is a compressed bitmap of the
lines to keep, not text.

Ranges are cut by key *and* document, so a key that holds a third of all lines
is spread over many partitions.  Only the first and the last key of a partition
can go on in another one; their counts are added up beforehand, two rows for
each partition.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voxelspark.llm import text_arrays as T
from voxelspark.session import ship_package, work_root

WHITE = b" \t\n\v\f\r"
LINE_TYPE = "array<struct<high:bigint,low:bigint,position:int>>"


def line_keys(text: str | None, min_chars: int) -> list[tuple[int, int, int]]:
    """``(high, low, position)`` of each line whose key is long enough.

    A key is the line without white space at its ends and with A-Z in lower
    case, as a 128-bit hash.
    """
    out = []
    for position, line in enumerate((text or "").encode().lower().split(b"\n")):
        key = line.strip(WHITE)
        if len(key) >= min_chars and (min_chars < 2 or len(key.decode()) >= min_chars):
            digest = xxhash.xxh3_128_digest(key)
            out.append((
                int.from_bytes(digest[:8], "big", signed=True),
                int.from_bytes(digest[8:], "big", signed=True), position))
    return out


def _document(id_col: str, text_col: str) -> list[Column]:
    """A document is its id with its text, so rows that share an id stay apart."""
    return [F.col(id_col).alias("doc"), F.xxhash64(id_col, text_col).alias("doc_key")]


def sorted_lines(docs: DataFrame, id_col: str, text_col: str, min_chars: int) -> DataFrame:
    """One row a line, range-partitioned and sorted by key, document and position."""

    @F.arrow_udf(LINE_TYPE)
    def keys(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.struct([("high", pa.int64()), ("low", pa.int64()), ("position", pa.int32())])
        for texts in (part for batch in batches for part in T.slices(batch)):
            found = [line_keys(t, min_chars) for t in texts.to_pylist()]
            flat = np.array([k for keys in found for k in keys], np.int64).reshape(-1, 3)
            values = pa.StructArray.from_arrays(
                [pa.array(flat[:, 0]), pa.array(flat[:, 1]), pa.array(flat[:, 2].astype(np.int32))], fields=list(kind))
            ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
            yield pa.ListArray.from_arrays(pa.array(ends), values)

    order = ["high", "low", "doc", "doc_key"]
    return (
        docs.select(*_document(id_col, text_col), keys(F.col(text_col)).alias("lines"))
        .select("doc", "doc_key", F.explode("lines").alias("line"))
        .select("line.high", "line.low", "doc", "doc_key", "line.position")
        .repartitionByRange(*order)
        .sortWithinPartitions(*order, "position")
    )


def _columns(batch: pa.RecordBatch, *names: str) -> list[np.ndarray]:
    return [batch.column(n).to_numpy(zero_copy_only=False) for n in names]


def _runs(batch: pa.RecordBatch, key: tuple | None, doc: int | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where a key begins, where a document of a key begins, and the run of every row.

    Run 0 goes on with ``key``, the last key of the batch before.
    """
    high, low, docs = _columns(batch, "high", "low", "doc_key")
    new_key, new_doc = np.ones((2, len(high)), bool)
    new_key[1:] = (high[1:] != high[:-1]) | (low[1:] != low[:-1])
    new_key[0] = key != (high[0], low[0])
    new_doc[1:] = docs[1:] != docs[:-1]
    new_doc[0] = doc != docs[0]
    return new_key, new_key | new_doc, np.cumsum(new_key)


def _end_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``part, high, low, docs`` of the first and the last key of a partition."""
    first, key, doc, count = None, None, None, 0
    for batch in batches:
        if not batch.num_rows:
            continue
        _, new_doc, run = _runs(batch, key, doc)
        high, low, docs = _columns(batch, "high", "low", "doc_key")
        counts = np.bincount(run, weights=new_doc, minlength=run[-1] + 1).astype(np.int64)
        counts[0] += count
        if first is None and (key is not None or run[-1] > 1) and run[-1] > 0:
            k = 0 if key is not None else 1
            first = (*(key or (high[0], low[0])), counts[k])
        key, doc, count = (high[-1], low[-1]), docs[-1], counts[-1]
    if key is not None:
        rows = [r for r in (first, (*key, count)) if r]
        part = TaskContext.get().partitionId()
        yield pa.RecordBatch.from_arrays(
            [pa.array([part] * len(rows), pa.int32()), *(pa.array([int(r[i]) for r in rows], pa.int64()) for i in range(3))],
            names=["part", "high", "low", "docs"])


def shared_lines(lines: DataFrame, min_documents: int, keep_first: bool) -> DataFrame:
    """``doc, doc_key, position`` of lines whose key is in enough documents."""
    lines = lines.checkpoint()  # both passes must see the same partitions
    ends: dict[tuple[int, int], list[int]] = {}
    counted = lines.mapInArrow(_end_counts, "part int, high bigint, low bigint, docs bigint")
    for e in sorted(counted.collect()):  # two rows a partition at most
        total = ends.setdefault((e.high, e.low), [0, e.part])
        total[0] += e.docs

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        key, doc, count, waiting = None, None, 0, []
        first_doc, first_position = np.zeros((2, 1), np.int64)
        for batch in batches:
            if not batch.num_rows:
                continue
            new_key, new_doc, run = _runs(batch, key, doc)
            high, low, docs, positions = _columns(batch, "high", "low", "doc_key", "position")
            counts = np.bincount(run, weights=new_doc, minlength=run[-1] + 1).astype(np.int64)
            counts[0] += count
            drop = np.ones(len(run), bool)
            if keep_first:  # equal rows are one document, so the first line is there once for each of them
                first_doc = np.append(first_doc[-1], docs[new_key])
                first_position = np.append(first_position[-1], positions[new_key])
                drop = (docs != first_doc[run]) | (positions != first_position[run])
            for row in {0, len(run) - 1}:
                if known := ends.get((int(high[row]), int(low[row]))):
                    counts[run[row]] = known[0]
                    if keep_first and known[1] < part:  # begins in an earlier partition
                        drop[run == run[row]] = True
            shared = counts >= min_documents
            out = batch.select(["doc", "doc_key", "position"])
            if run[0] == 0 and shared[0]:
                yield from waiting
            if run[0] != 0 or run[-1] != 0 or shared[0]:
                waiting = []
            yield out.filter(pa.array(drop & shared[run]))
            if not shared[-1]:  # so far in few documents, and may go on
                waiting.append(out.filter(pa.array(drop & (run == run[-1]))))
            key, doc, count = (int(high[-1]), int(low[-1])), docs[-1], counts[-1]

    kind = lines.schema["doc"].dataType.simpleString()
    return lines.mapInArrow(stream, f"doc {kind}, doc_key bigint, position int")


def pack_bitmap(dropped: list[int]) -> bytes:
    """Compressed bits, 1 for a line to keep; lines beyond the last bit are kept."""
    bits = np.ones((max(dropped, default=-1) // 8 + 1) * 8, bool)  # whole bytes
    bits[dropped] = False
    return zlib.compress(np.packbits(bits).tobytes())


def unpack_bitmap(bitmap: bytes | None, n_lines: int) -> np.ndarray:
    keep = np.ones(n_lines, bool)
    if bitmap:
        bits = np.unpackbits(np.frombuffer(zlib.decompress(bitmap), np.uint8))[:n_lines]
        keep[: len(bits)] = bits
    return keep


def keep_bitmaps(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
    min_documents: int = 10, min_chars: int = 1, keep_first: bool = False,
) -> DataFrame:
    """``doc, doc_key, keep`` for each document that loses lines.

    Lines are split at line feeds.  A key found in at least ``min_documents``
    documents loses all its lines, or with ``keep_first`` all but the first one
    in order of document and position.  Equal rows are one document.  Keys of
    fewer than ``min_chars`` characters are left alone, so with 1 empty lines
    stay.
    """
    spark = docs.sparkSession
    ship_package(spark)
    work_root(spark)

    @F.arrow_udf("binary")
    def pack(positions: pa.Array) -> pa.Array:
        return pa.array([pack_bitmap(p) for p in positions.to_pylist()], pa.binary())

    shared = shared_lines(sorted_lines(docs, id_col, text_col, min_chars), min_documents, keep_first)
    grouped = shared.groupBy("doc", "doc_key").agg(F.collect_set("position").alias("positions"))
    return grouped.select("doc", "doc_key", pack("positions").alias("keep"))


def drop_shared_lines(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", **rule: object
) -> DataFrame:
    """``doc`` (the whole input row), ``kept_text``, ``n_lines`` and ``n_dropped``.

    Takes what ``keep_bitmaps`` takes.  Every input row comes back; a null text
    is one empty line.
    """
    bitmaps = keep_bitmaps(docs, id_col=id_col, text_col=text_col, **rule)

    @F.arrow_udf("struct<kept_text:string,n_lines:bigint,n_dropped:bigint>")
    def cut(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, bitmaps in batches:
            low = 0
            for part in T.slices(texts):
                yield cut_part(part, bitmaps.slice(low, len(part)))
                low += len(part)

    def cut_part(texts: pa.Array, bitmaps: pa.Array) -> pa.Array:
        rows = []
        for text, bitmap in zip(texts.to_pylist(), bitmaps.to_pylist(), strict=True):
            lines = (text or "").split("\n")
            keep = unpack_bitmap(bitmap, len(lines))
            kept = [line for line, k in zip(lines, keep.tolist(), strict=True) if k] if bitmap else lines
            rows.append(("\n".join(kept), len(lines), len(lines) - len(kept)))
        texts, lengths, dropped = zip(*rows, strict=True) if rows else ((), (), ())
        return pa.StructArray.from_arrays(
            [pa.array(texts, pa.string()), pa.array(lengths, pa.int64()), pa.array(dropped, pa.int64())],
            ["kept_text", "n_lines", "n_dropped"])

    left = docs.select(F.struct("*").alias("row"), *_document(id_col, text_col)).alias("a")
    same = F.col("a.doc").eqNullSafe(F.col("b.doc")) & (F.col("a.doc_key") == F.col("b.doc_key"))
    return (
        left.join(bitmaps.alias("b").hint("shuffle_hash"), same, "left")
        .select("row", cut(F.col(f"row.{text_col}"), F.col("b.keep")).alias("cut"))
        .select(F.col("row").alias("doc"), "cut.*")
    )
