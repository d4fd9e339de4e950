"""Find benchmark items inside documents, also when a few words were changed.

Texts are sequences of word hashes.  A random walk (the CGK embedding) copies
the word under a pointer at every step and moves the pointer on if a random bit
of that word and step says so.  Two sequences at a small edit distance then
agree on most steps, so edits become mismatches at fixed places.  A few steps,
sampled at random, make a key; repeated samples and several windows for each item
make enough keys that at least one agrees with the target recall.

Documents are walked from every few words on, and items from each of their
words that leaves room for a window, so one or more starts always fall together.
Windows are as long as the items allow, in a few size classes.

Documents have far more windows than could be shuffled.  A Bloom filter of
all item keys, of a bounded size, goes to every task and leaves the few that an item
may share.  These are joined with the items by key, and each pair is then compared
exactly: an item is found where its edit distance in words is at most a given
share of its length.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxelspark.llm import text_arrays as T
from voxelspark.session import run_folder, ship_package

#: Words are runs of ASCII letters and digits and of all other characters beyond ASCII.
INSIDE = T.byte_table(re.sub(rb"[^0-9A-Za-z\x80-\xff]", b"", bytes(range(256))))

#: Size classes: least words of an item, words of its window, words between starts in a
#: document.  From 13 words on, two or more windows that begin at such a start fit in every item.
SIZES = ((48, 20, 8), (24, 10, 4), (13, 8, 2), (5, 5, 1), (4, 4, 1), (3, 3, 1), (2, 2, 1), (1, 1, 1))
#: Keys of a window, and steps sampled for a key.
SAMPLES, SAMPLED = 6, 6

#: Bits of a key from which its places in the filter are read.
PROBES = (0, 11, 22, 33)
#: The filter has at most 2 ** 30 bits (128 MB).  That is enough for some four million item keys; with
#: more, more windows pass it and are joined in vain, and the result stays the same.
MAX_FILTER_BITS = 30
#: Bits that ``bitmap_construct_agg`` puts into one value.
BITMAP_BITS = 1 << 15

NO_WINDOWS = tuple(np.zeros(0, kind) for kind in (np.int64, np.int64, np.uint64, np.int64))
WINDOWS_TYPE = "struct<words:array<bigint>,windows:array<struct<key:bigint,at:int,size:int>>>"


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words with a 0 behind each row, and where every row begins.

    Case and punctuation do not count.
    """
    data = T.LOWER[data]
    starts, ends, words = T.spans(INSIDE[data], offsets)
    rows = np.arange(len(words))
    hashes = np.zeros(len(starts) + len(words) - 1, np.uint64)
    hashes[np.arange(len(starts)) + np.repeat(rows[:-1], np.diff(words))] = T.span_hashes(data, starts, ends)
    return hashes, words + rows


def walk_keys(words: np.ndarray, start: np.ndarray, window: int) -> np.ndarray:
    """For each sample, the keys of the walks over the windows that begin at ``start``.

    A walk stays on the last word of its window, and on the 0 behind its row, whose bits
    never move it on.  An item that is copied word for word so always has the same keys.
    """
    random = np.random.default_rng(window)
    steps = window + window // 2
    samples = [np.sort(random.choice(steps, min(SAMPLED, steps), replace=False)) for _ in range(SAMPLES)]
    factors = random.integers(0, 1 << 63, steps, np.uint64) * np.uint64(2) + np.uint64(1)
    samples = list({tuple(s): s for s in samples}.values())  # short walks have few different ones
    keys = np.zeros((len(samples), len(start)), np.uint64)
    at, last = start.copy(), start + window - 1
    for step in range(max(s[-1] for s in samples) + 1):
        turned = words.take(at) * factors[step]
        for k, sample in enumerate(samples):
            if step in sample:
                keys[k] ^= turned
                keys[k] *= factors[0]
        at += (turned >> np.uint64(63)).view(np.int64)
        np.minimum(at, last, out=at)
    return T.mixed(keys + np.uint64(window))


def item_windows(words: np.ndarray, bounds: np.ndarray, least_words: int = 1) -> Iterator[tuple[np.ndarray, ...]]:
    """``row, place, key, window size`` of every window within an item of ``least_words`` or more."""
    size, upper = np.diff(bounds) - 1, np.inf
    for least, window, _ in SIZES:
        item = np.flatnonzero((size >= max(least, least_words)) & (size < upper))
        upper, room = least, size[item] - window + 1
        row, place = np.repeat(item, room), np.arange(room.sum()) - np.repeat(np.cumsum(room) - room, room)
        for keys in walk_keys(words, bounds[row] + place, window):
            yield row, place, keys, np.full(len(row), window)


@dataclass
class Filter:
    """A Bloom filter of item keys, and the sizes of the windows that they come from."""

    table: np.ndarray
    sizes: frozenset[int]

    def passed(self, keys: np.ndarray) -> np.ndarray:
        """Places in ``keys`` of those that may be an item's."""
        left, mask = np.arange(len(keys)), np.uint64(8 * len(self.table) - 1)
        for probe in PROBES:
            bit = ((keys[left] >> np.uint64(probe)) & mask).view(np.int64)
            left = left[(self.table.take(bit >> 3) >> (bit & 7).astype(np.uint8)) & 1 > 0]
        return left


def text_windows(words: np.ndarray, bounds: np.ndarray, known: Filter) -> Iterator[tuple[np.ndarray, ...]]:
    """``row, place, key, window size`` of the windows of all texts that pass the filter."""
    size = np.diff(bounds) - 1
    for _, window, stride in SIZES:
        if window not in known.sizes:
            continue
        starts = -(-size // stride)
        row = np.repeat(np.arange(len(size)), starts)
        place = (np.arange(len(row)) - np.repeat(np.cumsum(starts) - starts, starts)) * stride
        for keys in walk_keys(words, bounds[row] + place, window):
            left = known.passed(keys)
            yield row[left], place[left], keys[left], np.full(len(left), window)


def _windows(known: Broadcast | None, least_words: int = 1):
    """Words and windows of a text column: an item's, or a document's that pass ``known``; null without any."""

    @F.arrow_udf(WINDOWS_TYPE)
    def windows(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in (part for batch in batches for part in T.slices(batch)):
            parts = []
            for _, data, offsets in T.blocks(texts):
                words, bounds = word_hashes(data, offsets)
                found = text_windows(words, bounds, known.value) if known else item_windows(words, bounds, least_words)
                parts.append(_window_lists(words, bounds, [NO_WINDOWS, *found]))
            yield pa.chunked_array(parts).combine_chunks()

    return windows.asNondeterministic()  # so that a filter on the result doesn't compute it again


def _window_lists(words: np.ndarray, bounds: np.ndarray, found: list[tuple[np.ndarray, ...]]) -> pa.StructArray:
    row, place, keys, size = map(np.concatenate, zip(*found, strict=True))
    order, count = np.argsort(row, kind="stable"), np.bincount(row, minlength=len(bounds) - 1)
    columns = [keys.view(np.int64)[order], place[order].astype(np.int32), size[order].astype(np.int32)]
    found = pa.StructArray.from_arrays([pa.array(c) for c in columns], ["key", "at", "size"])
    used = np.repeat(count > 0, np.diff(bounds))
    used[bounds[1:] - 1] = False
    ends = lambda sizes: pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32))
    texts = pa.array(words.view(np.int64)[used[: len(words)]])
    lists = [
        pa.ListArray.from_arrays(ends(np.where(count > 0, np.diff(bounds) - 1, 0)), texts),
        pa.ListArray.from_arrays(ends(count), found)]
    return pa.StructArray.from_arrays(lists, ["words", "windows"], mask=pa.array(count == 0))


def best_alignment(item: np.ndarray, text: np.ndarray) -> tuple[int, int, int]:
    """``(edits, begin, end)`` of the part of ``text`` nearest to the whole item."""
    cost = np.zeros(len(text) + 1, np.int64)
    begin = np.arange(len(text) + 1)
    steps = np.arange(len(text) + 1)
    for word in item:
        diagonal = np.append(cost[0] + 1, cost[:-1] + (text != word))
        drop = cost + 1
        source = np.where(diagonal <= drop, np.append(begin[0], begin[:-1]), begin)
        best = np.minimum(diagonal, drop)
        # a run of extra words in the text costs one each: a running minimum of best - position
        low = np.minimum.accumulate(best - steps)
        last = np.maximum.accumulate(np.where(best - steps == low, steps, 0))
        cost, begin = low + steps, source[last]
    end = int(np.argmin(cost))
    return int(cost[end]), int(begin[end]), end


def _alignment(max_edits: float):
    """The best place of an item in a part of a text; null if it has too many edits."""
    kind = pa.struct([("edits", pa.int32()), ("begin", pa.int32()), ("words", pa.int32())])

    def rows(lists: pa.Array) -> list[np.ndarray]:
        return np.split(lists.flatten().to_numpy(), np.cumsum(pc.list_value_length(lists).to_numpy())[:-1])

    def nearest(item: np.ndarray, text: np.ndarray) -> dict[str, int] | None:
        limit = int(max_edits * len(item))
        if np.isin(item, text).sum() < len(item) - limit:  # every other word costs an edit
            return None
        edits, begin, end = best_alignment(item, text)
        return {"edits": edits, "begin": begin, "words": end - begin} if edits <= limit else None

    @F.arrow_udf("struct<edits:int,begin:int,words:int>")
    def alignment(items: pa.Array, texts: pa.Array) -> pa.Array:
        return pa.array([nearest(*pair) for pair in zip(rows(items), rows(texts), strict=True)] if len(items) else [], kind)

    return alignment.asNondeterministic()


def _stored(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _filter(keys: DataFrame) -> Filter:
    """The filter of all item keys; its bits are set in tasks."""
    count, sizes = keys.agg(F.count("key"), F.collect_set("size")).first()
    width = min(MAX_FILTER_BITS, max(BITMAP_BITS.bit_length(), count.bit_length() + 8))
    places = [F.shiftrightunsigned("key", probe).bitwiseAND(F.lit((1 << width) - 1)) for probe in PROBES]
    bits = keys.select(F.explode(F.array(*places)).alias("bit"))
    table = np.zeros((1 << width) // 8, np.uint8)
    block = F.expr(f"bit div {BITMAP_BITS}").alias("block")
    for number, part in bits.groupBy(block).agg(F.bitmap_construct_agg(F.col("bit") % BITMAP_BITS)).collect():
        table[number * BITMAP_BITS // 8 :][: len(part)] = np.frombuffer(part, np.uint8)
    return Filter(table, frozenset(sizes))


def _matches(
    docs: DataFrame, benchmark: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
    item_text_col: str = "text", max_edits: float = 0.2, least_words: int = 1,
) -> DataFrame:
    """``doc, digest`` (of the text) and ``item, word, words, edits`` of every item found in a row of ``docs``."""
    spark = docs.sparkSession
    ship_package(spark)
    out = run_folder(spark, "decontamination")
    texts = benchmark.select(F.col(item_col).cast("bigint").alias("item"), F.col(item_text_col).alias("text")).dropna().distinct()
    items = _stored(
        texts.select("item", _windows(None, least_words)("text").alias("found")).where("found IS NOT NULL")
        .select(F.monotonically_increasing_id().alias("entry"), "item", "found.*"), f"{out}/items")
    keys = items.select("entry", F.inline("windows"))
    known = spark.sparkContext.broadcast(_filter(keys))
    found = _stored(
        docs.select(F.col(id_col).alias("doc"), F.md5(text_col).alias("digest"), _windows(known)(text_col).alias("found"))
        .where("found IS NOT NULL")
        .select(F.monotonically_increasing_id().alias("row"), "doc", "digest", "found.*"), f"{out}/texts")

    # a window that many texts hold is hot on this side only, where Spark splits it
    pairs = found.select("row", F.inline("windows")).join(
        keys.select("entry", "key", F.col("at").alias("shift")), "key").select(
        "row", "entry", (F.col("at") - F.col("shift")).alias("start")).distinct()
    spare = F.floor(F.lit(float(max_edits)) * F.size("own")).cast("int")
    low = F.greatest(F.lit(0), F.col("start") - spare)
    near = pairs.join(items.select("entry", "item", F.col("words").alias("own")), "entry").join(
        found.select("row", "doc", "digest", F.col("words").alias("text")), "row").select(
        "row", "doc", "digest", "item", "own", low.alias("low"),
        F.slice("text", low + 1, F.col("start") + F.size("own") + spare - low).alias("part"))
    best = near.select("row", "doc", "digest", "item", "low", _alignment(max_edits)("own", "part").alias("at")).where(
        "at IS NOT NULL").groupBy("row", "item").agg(
        F.first("doc").alias("doc"), F.first("digest").alias("digest"),
        F.min(F.struct("at.edits", (F.col("low") + F.col("at.begin")).alias("word"), "at.words")).alias("best"))
    return best.select("doc", "digest", "item", "best.word", "best.words", "best.edits")


def contaminated(docs: DataFrame, benchmark: DataFrame, **rule: object) -> DataFrame:
    """``doc, item, word, words, edits``: one row for each item found in a row of ``docs``.

    ``word`` and ``words`` say where it is, ``edits`` how many words differ (at most ``max_edits``, as a share of the item's).
    Items of fewer than five words are found word for word only, those of fewer than
    ``least_words`` not at all.  Items without an id or text, and texts that are null or
    empty, are never found.  Of repeated rows, each one has its own results.
    """
    return _matches(docs, benchmark, **rule).drop("digest")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, *, text_col: str = "text", least_words: int = 5, **rule: object
) -> DataFrame:
    """The rows of ``docs`` in whose text no benchmark item is found, with or without an id.

    Items under ``least_words`` are left out, as most texts that hold these few words are clean.
    """
    rows = docs.select(F.struct("*").alias("doc"), F.md5(text_col).alias("digest"))
    found = _matches(rows.select(F.lit(None).alias("id"), f"doc.{text_col}"), benchmark,
                     id_col="id", text_col=text_col, least_words=least_words, **rule)
    leaks = _stored(found.select("digest").distinct(), f"{run_folder(docs.sparkSession, 'decontamination')}/leaks")
    return rows.join(leaks, "digest", "left_anti").select("doc.*")
