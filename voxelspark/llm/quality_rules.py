"""Quality rules whose cutoffs are chosen with a bound on false rejections.

Every rule is a ratio measured on the whole text and rejects a document above
a cutoff.  Cutoffs come from labelled documents: per stratum, one sequence of settings
for all rules together is tried, from the most lenient to the strictest, so that each
setting rejects all that the one before it does.  A setting is accepted while an
exact binomial test shows that it rejects at most a given share of good documents;
testing stops at the first that fails, so trying many settings costs no confidence.
The error probability is divided among all strata (Bonferroni), so that with
probability ``confidence`` no stratum loses more than ``max_false_rejection`` of the good
documents that pass the base rule to all other rules together.  Where labels are too few to show that, the rules
reject nothing; for 2 % at a confidence of 95 % and four strata, 217 good documents do.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from itertools import takewhile
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voxelspark.llm import text_arrays as T
from voxelspark.session import ship_package

SYMBOLS = T.byte_table(b"#*$%&|<>")
NEWLINE = T.byte_table(b"\n")
CAPITALS = T.byte_table(bytes(range(65, 91)))

COUNTS = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals",
)
COUNTS_TYPE = "struct<" + ",".join(f"{c}:bigint" for c in COUNTS) + ">"

#: What each rule measures, as SQL over the counts; no words: 0.
RULES = {
    "symbols": "n_symbols / word_chars",
    "repeated_lines": "n_dup_lines / n_lines",
    "repeated_words": "n_repeat_words / n_words",
    "capitals": "n_capitals / word_chars",
}
#: The most lenient and the strictest cutoff of each rule, and the number of settings from one to the other.
LIMITS = {"symbols": (0.9, 0.02), "repeated_lines": (0.9, 0.1), "repeated_words": (0.5, 0.1), "capitals": (0.9, 0.1)}
SETTINGS = 18
CUTOFFS = {name: np.geomspace(*limits, SETTINGS).round(4).tolist() for name, limits in LIMITS.items()}

MAX_STRATA = 10_000


def count_texts(texts: pa.Array) -> dict[str, np.ndarray]:
    """The counts of every whole text.

    Words are runs of bytes other than ASCII white space; ``n_lines`` counts
    lines with a word, ``n_dup_lines`` those equal to an earlier one, and
    ``n_repeat_words`` the words that lie in any window of three words found
    twice or more in the text.
    """
    out = {c: np.zeros(len(texts), np.int64) for c in COUNTS}
    for low, data, offsets in T.blocks(texts):
        rows = slice(low, low + len(offsets) - 1)
        white = T.WHITE[data]
        starts, ends, words = T.spans(~white, offsets)
        out["n_words"][rows] = np.diff(words)
        out["word_chars"][rows] = T.row_sums(~white & ((data & 0xC0) != 0x80), offsets)
        out["n_symbols"][rows] = T.row_sums(SYMBOLS[data], offsets)
        out["n_capitals"][rows] = T.row_sums(CAPITALS[data], offsets)

        line_starts, line_ends, lines = T.spans(~NEWLINE[data], offsets)
        full = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
        row = np.repeat(np.arange(len(offsets) - 1), np.diff(lines))[full]
        key = T.span_hashes(data, line_starts[full], line_ends[full])
        out["n_lines"][rows] = np.bincount(row, minlength=len(offsets) - 1)
        first = np.unique(_within_rows(key, row), return_index=True)[1]
        distinct = np.bincount(row[first], minlength=len(offsets) - 1)
        out["n_dup_lines"][rows] = out["n_lines"][rows] - distinct

        h = T.span_hashes(data, starts, ends)
        if len(h) < 3:
            continue
        row = np.repeat(np.arange(len(offsets) - 1), np.diff(words))
        whole = np.flatnonzero(row[2:] == row[:-2])
        key = T.mixed(T.mixed(h[whole]) + h[whole + 1]) + h[whole + 2]
        key = _within_rows(key, row[whole])
        order = np.argsort(key)
        same = key[order[1:]] == key[order[:-1]]
        again = np.zeros(len(key), bool)
        again[order[1:]] |= same
        again[order[:-1]] |= same
        covered, found = np.zeros(len(h), bool), whole[again]
        for step in range(3):
            covered[found + step] = True
        out["n_repeat_words"][rows] = T.row_sums(covered, words)
    return out


def _within_rows(key: np.ndarray, row: np.ndarray) -> np.ndarray:
    """Keys that are equal only if key and row are."""
    return T.mixed(key + T.mixed(row.astype(np.uint64) + np.uint64(1)))


def text_counts(text: Column) -> Column:
    """Struct of the counts of a text column; a null text has no words."""

    @F.arrow_udf(COUNTS_TYPE)
    def counts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in (part for batch in batches for part in T.slices(batch)):
            found = count_texts(texts)
            yield pa.StructArray.from_arrays([pa.array(found[c]) for c in COUNTS], list(COUNTS))

    return counts.asNondeterministic()(text)  # so that a filter on the counts doesn't make them again


def base_failed(counts: str = "") -> Column:
    """Fewer than 50 words, or over half of the words in repeated windows."""
    return F.expr(f"{counts}n_words < 50 OR 100 * {counts}n_repeat_words > 50 * {counts}n_words")


def _rule(name: str, counts: str) -> Column:
    top, bottom = RULES[name].split(" / ")
    return F.expr(f"coalesce(try_divide({counts}{top}, {counts}{bottom}), 0D)")


def binomial_at_most(k: int, n: int, p: float) -> float:
    """P(X <= k) for X ~ Binomial(n, p), summed exactly in logarithms."""
    if k >= n:
        return 1.0
    i = np.arange(1, k + 1)
    steps = np.log((n - i + 1) / i) + math.log(p / (1 - p))
    logs = n * math.log1p(-p) + np.concatenate([[0.0], np.cumsum(steps)])
    top = logs.max()
    return min(1.0, float(np.exp(logs - top).sum() * math.exp(top)))


def choose_cutoffs(
    good: DataFrame, max_false_rejection: float = 0.02, confidence: float = 0.95
) -> DataFrame:
    """``stratum, symbols, ...``: the cutoffs of the strictest safe setting.

    ``good`` has ``stratum`` and ``counts`` of documents labelled good.
    Cutoffs are null where no setting is safe.  One row of sums per stratum reaches the
    driver; more than ``MAX_STRATA`` strata are an error.
    """
    rejected = [
        F.count_if(reduce(or_, [_rule(name, "counts.") > cutoffs[setting] for name, cutoffs in CUTOFFS.items()]))
        for setting in range(SETTINGS)]
    strata = good.groupBy("stratum").agg(F.count(F.lit(1)).alias("n"), F.array(*rejected).alias("rejected")).limit(
        MAX_STRATA + 1).collect()
    if len(strata) > MAX_STRATA:
        raise ValueError(f"more than {MAX_STRATA} strata: choose a coarser column")
    error = (1 - confidence) / max(1, len(strata))

    def strictest(rejected: list[int], n: int) -> list[float | None]:
        safe = list(takewhile(lambda k: binomial_at_most(k, n, max_false_rejection) <= error, rejected))
        return [cutoffs[len(safe) - 1] if safe else None for cutoffs in CUTOFFS.values()]

    kind = good.schema["stratum"].dataType.simpleString()
    return good.sparkSession.createDataFrame(
        [(s["stratum"], *strictest(s["rejected"], s["n"])) for s in strata],
        f"stratum {kind}, " + ", ".join(f"{name} double" for name in CUTOFFS))


def _kept(counts: str, cutoffs: str) -> Column:
    """False if the base rule or a rule of the stratum rejects; no cutoff keeps."""
    kept = ~base_failed(counts)
    for name in RULES:
        limit = F.col(f"{cutoffs}{name}")
        kept &= F.coalesce(_rule(name, counts) <= limit, F.lit(True))
    return kept


def learn_cutoffs(
    docs: DataFrame, labels: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
    stratum_col: str = "lang", good_col: str = "quality", **limits: float,
) -> DataFrame:
    """Cutoffs per stratum from all labelled documents; see ``choose_cutoffs``.

    Documents that fail the base rule are left out, as no cutoff changes what becomes of them.
    Counts are made before the join with the labels, so no text is shuffled.
    """
    ship_package(docs.sparkSession)
    counted = docs.select(
        F.col(id_col).alias("doc"), F.col(stratum_col).alias("stratum"), text_counts(F.col(text_col)).alias("counts"))
    good = labels.where(F.col(good_col) == 1).select(F.col(id_col).alias("doc")).distinct()
    return choose_cutoffs(counted.join(good, "doc").where(~base_failed("counts.")), **limits)


def judge(
    docs: DataFrame, cutoffs: DataFrame, *, text_col: str = "text", stratum_col: str = "lang"
) -> DataFrame:
    """``doc`` (the whole input row), ``counts``, ``base_failed`` and ``kept``.

    A null or empty text has no words and fails the base rule.  A null stratum
    is one of its own.  Repeated rows are judged alike, each one kept or not.
    """
    ship_package(docs.sparkSession)
    row = docs.select(F.struct("*").alias("doc"), text_counts(F.col(text_col)).alias("counts"))
    cut = F.broadcast(cutoffs.select(F.struct("*").alias("cut")))  # at most MAX_STRATA rows
    return row.join(cut, F.col(f"doc.{stratum_col}").eqNullSafe(F.col("cut.stratum")), "left").select(
        "doc", "counts", base_failed("counts.").alias("base_failed"), _kept("counts.", "cut.").alias("kept"))
