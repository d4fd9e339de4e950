"""How far the word use of each source departs from that of the others in its language.

Every source's share of each term is compared with the share in another source, or in
the whole language, by the squared difference over the latter.  A share depends on a
term's count alone, so terms with the same pair of counts contribute the same.  For each
source and count, a bitmap marks the terms that have this count there.  ANDing two
bitmaps and counting the bits left gives the number of terms with a given pair of counts,
which is multiplied by the difference for that pair; terms missing from a source are what
its bitmaps leave over.

The terms of a language are dealt into blocks of about a thousand, so a bitmap has a few
dozen words, and no task holds more of a language than a block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voxelspark.llm import text_arrays as T
from voxelspark.session import ship_package, work_root

#: Bytes of terms: letters of ASCII and all bytes of other characters.
TERM = np.zeros(256, bool)
TERM[128:] = TERM[ord("A") : ord("Z") + 1] = TERM[ord("a") : ord("z") + 1] = True

#: Bytes of text whose terms are counted before they leave the task.
COUNT_BYTES = 1 << 20
#: Terms of a language that one task compares at once.
BLOCK_TERMS = 1024
#: A share of 1 as an integer.
WHOLE = 1_000_000_000

COUNTS = "lang string, source string, term string, n bigint, docs bigint"


def count_terms(texts: pa.Array, group: np.ndarray) -> Iterator[tuple[np.ndarray, pa.Array, np.ndarray, np.ndarray]]:
    """For parts of the texts: group, term, occurrences and texts that hold it, for each pair of the first two."""
    for low, data, offsets in T.blocks(texts, COUNT_BYTES):
        data = T.LOWER[data]
        starts, ends, bounds = T.spans(TERM[data], offsets)
        if not len(starts):
            continue
        row = np.repeat(np.arange(len(offsets) - 1), np.diff(bounds))
        term, of = T.span_hashes(data, starts, ends), group[low + row]
        order = np.lexsort((row, term, of))
        row, term, of = row[order], term[order], of[order]
        new = np.append(True, (of[1:] != of[:-1]) | (term[1:] != term[:-1]))
        first = np.flatnonzero(new)
        docs = np.add.reduceat((new | np.append(True, row[1:] != row[:-1])).astype(np.int64), first)
        begin, size = starts[order[first]], (ends - starts)[order[first]]
        edges = np.append(0, np.cumsum(size))
        chars = data[np.arange(edges[-1]) + np.repeat(begin - edges[:-1], size)]
        terms = pa.Array.from_buffers(
            pa.string(), len(first), [None, pa.py_buffer(edges.astype(np.int32)), pa.py_buffer(chars)])
        yield of[first], terms, np.diff(np.append(first, len(row))), docs


def term_counts(docs: DataFrame) -> DataFrame:
    """``lang, source, term, n, docs``: how often a source uses each term, and in how many documents."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lang, source = (batch.column(name).dictionary_encode() for name in ("lang", "source"))
            many = max(len(source.dictionary), 1)
            group = lang.indices.to_numpy().astype(np.int64) * many + source.indices.to_numpy()
            for of, terms, n, found in count_terms(batch.column("text"), group):
                yield pa.RecordBatch.from_arrays(
                    [lang.dictionary.take(pa.array(of // many)), source.dictionary.take(pa.array(of % many)), terms,
                     pa.array(n), pa.array(found)], ["lang", "source", "term", "n", "docs"])

    return docs.mapInArrow(count, COUNTS).groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def share(n: str, total: str, terms: str) -> Column:
    """The share of a term found ``n`` times, as if each term occurred once more."""
    above = f"{WHOLE} * cast({n} + 1 AS decimal(28,0))"
    return F.expr(f"1 + ({above}) div cast(greatest({total} + {terms}, 1) AS decimal(28,0))").cast("bigint")


def departure(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


def compare_sources(block: pa.Table) -> pa.Table:
    """``source, item, value``: for each pair of sources, their departure over the terms of a block.

    A row holds a source's count ``n`` and share ``p`` of a term; each source has one row without
    a term, for the terms it lacks.
    """
    source, term = (block.column(name).combine_chunks().dictionary_encode() for name in ("source", "term"))
    names, terms, of = source.dictionary, len(term.dictionary), source.indices.to_numpy()
    n, p = block.column("n").to_numpy(), block.column("p").to_numpy()
    lacking, held = np.zeros(len(names), np.int64), n > 0
    lacking[of[~held]] = p[~held]

    # One bitmap for each source and count, in order of source.
    slot = term.indices.fill_null(0).to_numpy().astype(np.int64)[held]
    (level_of, _), level = np.unique(np.stack([of[held], n[held]]), axis=1, return_inverse=True)
    level = level.ravel()
    maps = np.zeros((len(level_of), terms // 64 + 1), np.uint64)
    np.bitwise_or.at(maps, (level, slot >> 6), np.uint64(1) << (slot & 63).astype(np.uint64))
    level_p = np.zeros(len(level_of), np.int64)
    level_p[level] = p[held]
    size = np.bitwise_count(maps).sum(1, dtype=np.int64)
    edges = np.searchsorted(level_of, np.arange(len(names) + 1))

    def by_source(values: np.ndarray) -> np.ndarray:
        total = np.zeros((*values.shape[:-1], values.shape[-1] + 1), np.int64)
        np.cumsum(values, axis=-1, out=total[..., 1:])
        return total[..., edges[1:]] - total[..., edges[:-1]]

    value, sizes = np.zeros((len(names), len(names)), np.int64), by_source(size)
    for a in range(len(names)):
        mine = slice(edges[a], edges[a + 1])
        joint = np.zeros((edges[a + 1] - edges[a], len(level_of)), np.int64)
        for word in range(maps.shape[1]):
            joint += np.bitwise_count(maps[mine, word, None] & maps[None, :, word])
        both = by_source(joint)
        pa_, p0 = level_p[mine, None], lacking[a]
        value[a] = (
            by_source((joint * departure(pa_, level_p)).sum(0) + (size - joint.sum(0)) * departure(p0, level_p))
            + ((size[mine, None] - both) * departure(pa_, lacking)).sum(0)
            + (terms - sizes[a] - sizes + both.sum(0)) * departure(p0, lacking))
    a, b = np.nonzero(~np.eye(len(names), dtype=bool))
    return pa.table([names.take(pa.array(a)), names.take(pa.array(b)), pa.array(value[a, b])], ["source", "item", "value"])


def audit_sources(
    docs: DataFrame, *, text_col: str = "text", lang_col: str = "lang", source_col: str = "source", min_documents: int = 3,
    top_terms: int = 200,
) -> DataFrame:
    """``lang, source, part, item, value, rank``: what sets each source apart within its language.

    Terms are runs of letters, in lower case for A to Z; those in fewer than ``min_documents``
    documents of the language are left out.  Rows of part ``pair`` compare a source with each
    other one, those of part ``term`` list the terms it uses more than its language does,
    up to ``top_terms``.  The largest departures come first, ties in the order of the items.

    Null texts, languages and sources count as empty strings.  Every source of a language is
    compared, also one without a term; a language with one source has no pairs.  Repeated rows
    count as often as they occur.
    """
    spark = docs.sparkSession
    ship_package(spark)
    work_root(spark)
    named = {"lang": lang_col, "source": source_col, "text": text_col}
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name) for name, c in named.items()])
    one_term = Window.partitionBy("lang", "term")
    counts = (
        term_counts(docs)
        .withColumns({"in_docs": F.sum("docs").over(one_term), "lang_n": F.sum("n").over(one_term)})
        .where(F.col("in_docs") >= min_documents)
        .select("lang", "source", "term", "n", "lang_n").checkpoint())

    first = F.row_number().over(one_term.orderBy("source")) == 1
    langs = counts.select("lang", "n", first.cast("bigint").alias("first")).groupBy("lang").agg(
        F.sum("first").alias("terms"), F.sum("n").alias("lang_total"))
    sources = (
        docs.select("lang", "source").distinct()
        .join(counts.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
        .join(langs, "lang", "left").na.fill(0)
        .withColumn("blocks", F.greatest(F.ceil(F.col("terms") / BLOCK_TERMS), F.lit(1)).cast("int"))
        .checkpoint())

    held = counts.join(sources, ["lang", "source"]).withColumn("p", share("n", "total", "terms"))
    block = F.pmod(F.xxhash64("term"), F.col("blocks")).cast("int")
    lacking = sources.select(
        "lang", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), "source",
        F.lit(None).cast("string").alias("term"), F.lit(0).cast("bigint").alias("n"),
        share("0", "total", "terms").alias("p"))
    blocks = held.select("lang", block.alias("block"), "source", "term", "n", "p").union(lacking)

    def compare(key: tuple, rows: pa.Table) -> pa.Table:
        found = compare_sources(rows)
        return found.add_column(0, "lang", pa.array([key[0].as_py()] * len(found), pa.string()))

    pairs = blocks.groupBy("lang", "block").applyInArrow(compare, "lang string, source string, item string, value bigint")
    pairs = pairs.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))

    q = share("lang_n", "lang_total", "terms")
    own = held.withColumn("q", q).where("p > q").select(
        "lang", "source", F.col("term").alias("item"), F.expr("(p - q) * (p - q) div q").alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))

    def ranked(rows: DataFrame, part: str) -> DataFrame:
        return rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", rank.alias("rank"))

    return ranked(pairs, "pair").union(ranked(own, "term").where(F.col("rank") <= top_terms))
