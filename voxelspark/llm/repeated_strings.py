"""Remove long strings of bytes that occur more than once in a corpus.

Suffixes of the texts are put in order, where equal beginnings are neighbours.  For each
suffix, the nearest ones on either side that start at an earlier place of the corpus give
its longest previous factor: the longest string from here on that also occurs before.
Bytes under a factor of the wanted length are repeats.

The corpus is far too large for one such order, so it is dealt by content.  In each string
of the wanted length, the half-length gram with the least hash is its anchor.  Equal strings
have equal anchors, so only places with the same anchor have to be put in order together.
Places in a row with one anchor form a record.  Equal records are counted by digest and enter
the order once, at their first place.  An anchor that has one record, however often it is
copied, needs no order at all, and one with too many for a task compares each string by its
hash instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voxelspark.llm import text_arrays as T
from voxelspark.session import run_folder, ship_package

#: Different records of one anchor that are put in order together; those of an anchor with
#: more are compared by hashes.
ORDERED_RECORDS = 2048
#: Places that are put in order at once, or one anchor's if it has more.
PLACES = 1 << 16

RECORD = "struct<anchor:bigint,digest:bigint,start:int,places:int>"
RUN = "struct<start:int,places:int>"


def record_spans(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Anchor hash, first place and number of places of each record of a block of texts."""
    gram = length // 2
    n, window = len(data) - length + 1, length - gram + 1
    if n <= 0:
        return (np.zeros(0, np.uint64), *np.zeros((2, 0), np.int64))
    at = np.arange(len(data) - gram + 1)
    grams = T.span_hashes(data, at, at + gram)
    # The hash above, the place below: the least of them is the leftmost one with the least hash.
    least, width = (grams & np.uint64(0xFFFFFFFF00000000)) | at.astype(np.uint64), 1
    while 2 * width <= window:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    least = np.minimum(least[:n], least[window - width :][:n])
    anchor = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    whole = np.zeros(n + 1, np.int64)  # places whose string ends inside its text
    low, high = offsets[:-1], offsets[1:] - length + 1
    np.add.at(whole, low[high > low], 1)
    np.add.at(whole, high[high > low], -1)
    place = np.flatnonzero(np.cumsum(whole[:-1]))
    row = np.searchsorted(offsets, place, "right")
    new = np.append(True, (anchor[place[1:]] != anchor[place[:-1]]) | (row[1:] != row[:-1]))[: len(place)]
    first = np.flatnonzero(new)
    return grams[anchor[place[first]]], place[first], np.diff(np.append(first, len(place)))


def _lists(counts: np.ndarray, fields: dict[str, np.ndarray]) -> pa.Array:
    ends = pa.array(np.append(0, np.cumsum(counts)).astype(np.int32))
    return pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays([pa.array(x) for x in fields.values()], list(fields)))


def text_records(texts: pa.Array, length: int) -> pa.Array:
    """The records of each text, with a digest of all bytes that their strings cover."""
    counts, parts = [], [np.zeros((4, 0), np.int64)]
    for _, data, offsets in T.blocks(texts):
        anchor, start, places = record_spans(data, offsets, length)
        row = np.searchsorted(offsets, start, "right") - 1
        counts.append(np.bincount(row, minlength=len(offsets) - 1))
        digest = T.span_hashes(data, start, start + places + length - 1)
        parts.append(np.stack([anchor.view(np.int64), digest.view(np.int64), start - offsets[row], places]))
    anchor, digest, start, places = np.concatenate(parts, axis=1)
    return _lists(np.concatenate([np.zeros(0, np.int64), *counts]), {
        "anchor": anchor, "digest": digest, "start": start.astype(np.int32), "places": places.astype(np.int32)})


def longest_previous_factors(order: np.ndarray, common: np.ndarray) -> np.ndarray:
    """For each suffix: the longest beginning that it shares with one at an earlier place.

    ``order`` lists the places 0, 1, ... in suffix order; ``common[i]`` is the length that the
    suffixes ``order[i]`` and ``order[i + 1]`` share.  On either side in this order, the nearest
    smaller place has the longest match.  It is found by jumps: where a neighbour's place is
    larger, go on from the neighbour's own candidate.
    """
    n, factor = len(order), np.zeros(len(order), np.int64)
    for places, shared in ((order, common), (order[::-1], common[::-1])):
        to, match = np.arange(-1, n - 1), np.append(0, shared)
        while len(larger := np.flatnonzero((to >= 0) & (places[to] > places))):
            match[larger] = np.minimum(match[larger], match[to[larger]])
            to[larger] = to[to[larger]]
        factor[places] = np.maximum(factor[places], np.where(to >= 0, match, 0))
    return factor


def repeated_places(strings: np.ndarray, later_too: bool) -> np.ndarray:
    """Which of the equally long strings (rows of bytes, in order of place) occur before, or anywhere else."""
    n, length = strings.shape
    order = np.argsort(np.ascontiguousarray(strings).view(f"S{length}").ravel(), kind="stable")
    ranked = strings[order]
    differ = ranked[1:] != ranked[:-1]
    common = np.where(differ.any(1), differ.argmax(1), length)
    found = longest_previous_factors(order, common) >= length
    if later_too:  # the same from the end of the corpus
        found |= longest_previous_factors(n - 1 - order, common)[::-1] >= length
    return found


def _runs(found: np.ndarray, places: np.ndarray) -> pa.Array:
    """Runs of found places in each record."""
    offsets = np.append(0, np.cumsum(places))
    starts, ends, bounds = T.spans(found, offsets) if len(found) else (*np.zeros((2, 0), np.int64), np.zeros(len(offsets), np.int64))
    counts = np.diff(bounds)
    begin = starts - np.repeat(offsets[:-1], counts)
    return _lists(counts, {"start": begin.astype(np.int32), "places": (ends - starts).astype(np.int32)})


def compare_records(batches: Iterator[pa.RecordBatch], length: int, later_too: bool) -> Iterator[pa.RecordBatch]:
    """Add ``runs`` of repeated places to records that arrive in order of anchor, then place."""
    def compared(rows: pa.Table) -> pa.RecordBatch:
        text = rows.column("bytes").combine_chunks()
        edges = np.frombuffer(text.buffers()[1], np.int32)[text.offset : text.offset + len(text) + 1].astype(np.int64)
        data = np.frombuffer(text.buffers()[2], np.uint8)
        places = np.diff(edges) - length + 1
        at = np.repeat(edges[:-1] - np.append(0, np.cumsum(places))[:-1], places) + np.arange(places.sum())
        strings = np.lib.stride_tricks.sliding_window_view(data, length)[at]
        kept = rows.select(["doc_id", "doc_hash", "start"]).combine_chunks()
        runs = _runs(repeated_places(strings, later_too), places)
        return pa.RecordBatch.from_arrays([*(c.combine_chunks() for c in kept.columns), runs], [*kept.column_names, "runs"])

    waiting: pa.Table | None = None
    for batch in batches:
        if not batch.num_rows:
            continue
        waiting = pa.concat_tables([waiting, pa.table(batch)]) if waiting else pa.table(batch)
        anchor = waiting.column("anchor").to_numpy()
        closed = np.flatnonzero(anchor[1:] != anchor[:-1]) + 1  # the last anchor may go on
        done, size = 0, np.cumsum(pa.compute.binary_length(waiting.column("bytes")).to_numpy() - length + 1)
        while len(closed) and size[closed[-1] - 1] - (size[done - 1] if done else 0) >= PLACES:
            fits = closed[(closed > done)]
            end = fits[np.searchsorted(size[fits - 1], (size[done - 1] if done else 0) + PLACES)]
            yield compared(waiting.slice(done, end - done))
            done = end
        waiting = waiting.slice(done)
    if waiting:
        yield compared(waiting)


def cut_out(texts: pa.Array, spans: pa.Array, length: int) -> pa.Array:
    """What is left of each text without the bytes under its repeated places."""
    sizes, removed, runs, kept = [], [], [], []
    for low, data, offsets in T.blocks(texts):
        mine = spans.slice(low, len(offsets) - 1)
        flat = mine.flatten()
        row = np.repeat(np.arange(len(mine)), pa.compute.list_value_length(mine).fill_null(0).to_numpy())
        start = flat.field("start").to_numpy().astype(np.int64) + offsets[row]
        cover = np.zeros(len(data) + 1, np.int32)
        np.add.at(cover, start, 1)
        np.add.at(cover, start + flat.field("places").to_numpy() + length - 1, -1)
        gone = np.cumsum(cover[:-1]) > 0
        sizes.append(np.diff(offsets))
        removed.append(T.row_sums(gone.astype(np.int64), offsets))
        runs.append(np.diff(T.spans(gone, offsets)[2]) if len(gone) else np.zeros(len(offsets) - 1, np.int64))
        kept.append(data[~gone])
    none = np.zeros(0, np.int64)
    sizes, removed, runs = (np.concatenate([none, *x]) for x in (sizes, removed, runs))
    ends = np.append(0, np.cumsum(sizes - removed)).astype(np.int32)
    data = np.concatenate([np.zeros(0, np.uint8), *kept])
    left = pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(ends), pa.py_buffer(data)])
    return pa.StructArray.from_arrays(
        [pa.array(sizes), pa.array(removed), pa.array(runs), left], ["n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeated_strings(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", length: int = 200, keep_first: bool = True
) -> DataFrame:
    """``doc, n_bytes, n_removed, n_spans, kept``: every document without its repeated strings.

    A byte goes when a string of ``length`` bytes of UTF-8 over it also starts earlier in the
    corpus, in order of id and place; with ``keep_first`` false, when it starts anywhere else.
    Strings do not cross documents, may overlap, and are judged on the texts as given.
    ``doc`` holds the input's columns; ``kept`` is binary, as a cut may fall inside a
    character.  ``n_spans`` counts the runs of removed bytes.

    Null texts are empty, and texts under ``length`` bytes stay whole.  Rows without an id come
    first.  Rows that are equal in id and text are copies of each other, but at one
    place: without ``keep_first`` they lose everything, with it all of them keep the text.
    """
    spark = docs.sparkSession
    ship_package(spark)
    out = run_folder(spark, "repeated_strings")

    def written(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{out}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{out}/{name}")

    @F.arrow_udf(f"array<{RECORD}>")
    def records_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for part in T.slices(texts):
                yield text_records(part, length)

    @F.arrow_udf("struct<n_bytes:bigint,n_removed:bigint,n_spans:bigint,kept:binary>")
    def without(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, spans in batches:
            low = 0
            for part in T.slices(texts):
                yield cut_out(part, spans.slice(low, len(part)), length)
                low += len(part)

    @F.arrow_udf("array<bigint>")
    def string_hashes(parts: pa.Array) -> pa.Array:
        counts, found = [], [np.zeros(0, np.uint64)]
        for _, data, offsets in T.blocks(parts):
            places = np.diff(offsets) - length + 1
            at = np.repeat(offsets[:-1] - np.append(0, np.cumsum(places))[:-1], places) + np.arange(places.sum())
            counts.append(places)
            found.append(T.span_hashes(data, at, at + length))
        ends = np.append(0, np.cumsum(np.concatenate([np.zeros(0, np.int64), *counts]))).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(found).view(np.int64)))

    key = {"doc_id": F.col(id_col), "doc_hash": F.xxhash64(text_col)}
    texts = docs.select(F.struct("*").alias("doc"), *[c.alias(name) for name, c in key.items()], F.col(text_col).alias("text"))
    record = texts.select("doc_id", "doc_hash", records_of("text").alias("records")).select(
        "doc_id", "doc_hash", F.inline("records"))
    records = written(record, "records")

    # Anchors that occur again, with one record or several.
    anchors = written(records.groupBy("anchor").agg(
        F.count(F.lit(1)).alias("n"), (F.min("digest") < F.max("digest")).alias("mixed")).where("n > 1").select("anchor", "mixed"), "anchors")
    again = written(records.join(anchors, "anchor"), "again")
    place = F.struct("doc_id", "doc_hash", "start", "places")
    distinct = written(again.groupBy("anchor", "digest").agg(
        F.count(F.lit(1)).alias("n"), F.min(place).alias("first"), F.max("mixed").alias("mixed")), "distinct")

    # Copies of a whole record: each repeats the first one, and that one repeats them.
    copies = again.join(distinct.where("n > 1").select("anchor", "digest", "first"), ["anchor", "digest"])
    if keep_first:
        copies = copies.where(place != F.col("first"))
    whole = copies.select("doc_id", "doc_hash", "start", "places")

    # Other records of the same anchor may share a part of their strings.
    kinds = distinct.where("mixed").groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds"))
    first = distinct.where("mixed").join(kinds, "anchor").select("anchor", "n", "kinds", "first.*")
    in_doc = first.groupBy("doc_id", "doc_hash").agg(F.collect_list(F.struct("anchor", "n", "kinds", "start", "places")).alias("found"))
    same = _same_doc("texts", "found")
    distinct_texts = texts.select("doc_id", "doc_hash", "text").dropDuplicates(["doc_id", "doc_hash"])
    cut = distinct_texts.alias("texts").join(in_doc.alias("found"), same).select(
        "texts.doc_id", "texts.doc_hash", F.col("text").cast("binary").alias("text"), F.inline("found")).select(
        "doc_id", "doc_hash", "anchor", "n", "kinds", "start",
        F.substring("text", F.col("start") + 1, F.col("places") + (length - 1)).alias("bytes"))
    cut = written(cut, "parts")

    ordered = (
        cut.where(F.col("kinds") <= ORDERED_RECORDS).select("anchor", "doc_id", "doc_hash", "start", "bytes")
        .repartition("anchor").sortWithinPartitions("anchor", "doc_id", "doc_hash", "start"))
    id_type = docs.schema[id_col].dataType.simpleString()
    runs = ordered.mapInArrow(
        lambda batches: compare_records(batches, length, not keep_first),
        f"doc_id {id_type}, doc_hash bigint, start int, runs array<{RUN}>")
    partly = runs.select("doc_id", "doc_hash", F.col("start").alias("from"), F.inline("runs")).select(
        "doc_id", "doc_hash", (F.col("from") + F.col("start")).alias("start"), "places")

    hashed = cut.where(F.col("kinds") > ORDERED_RECORDS).select(
        "anchor", "doc_id", "doc_hash", "start", F.posexplode(string_hashes("bytes")).alias("step", "string")).select(
        "anchor", "string", "doc_id", "doc_hash", (F.col("start") + F.col("step")).alias("start"))
    spot = F.struct("doc_id", "doc_hash", "start")
    common = written(hashed.groupBy("anchor", "string").agg(F.count(F.lit(1)).alias("n"), F.min(spot).alias("first")).where("n > 1"), "common")
    very_common = hashed.join(common, ["anchor", "string"])
    if keep_first:
        very_common = very_common.where(spot != F.col("first"))
    repeated = whole.unionByName(partly).unionByName(very_common.select("doc_id", "doc_hash", "start", F.lit(1).alias("places")))

    spans = repeated.groupBy("doc_id", "doc_hash").agg(F.collect_list(F.struct("start", "places")).alias("spans"))
    result = texts.alias("texts").join(spans.alias("spans"), _same_doc("texts", "spans"), "left")
    return result.select("doc", without(F.col("text"), F.col("spans.spans")).alias("left")).select("doc", "left.*")


def _same_doc(a: str, b: str) -> Column:
    return F.col(f"{a}.doc_id").eqNullSafe(F.col(f"{b}.doc_id")) & (F.col(f"{a}.doc_hash") == F.col(f"{b}.doc_hash"))
