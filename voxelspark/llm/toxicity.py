"""Toxicity scores from embeddings of character n-grams.

Every word is a bag of its n-grams of four to six bytes, word ends included.
The n-grams of a window of words are looked up in a table of embeddings and
averaged, and a linear softmax turns the average into a probability.  Table and
softmax are trained together.  A misspelt word shares most n-grams with the
word it stands for, and so its embedding.  A text scores as its worst window, so
that one insult counts the same in a short text and in a long one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voxelspark.llm import text_arrays as T
from voxelspark.session import ship_package

SIZES = (4, 5, 6)
BUCKET_BITS = 18
DIMENSIONS = 8
WINDOW_WORDS = 4
#: Bytes that form words, in lower case; all others are 0.
LETTERS = np.where(T.byte_table(bytes([*range(48, 58), *range(97, 123), *range(128, 256)]))[T.LOWER], T.LOWER, 0).astype(np.uint8)


@dataclass
class Grams:
    """N-grams of all windows of some texts.

    ``bucket[k][i]`` is the n-gram of ``SIZES[k]`` bytes that begins at byte ``i``, 0
    if there is none.  Window ``w`` begins at byte ``starts[w]``, row ``r`` at
    window ``rows[r]``.
    """

    bucket: list[np.ndarray]
    starts: np.ndarray
    rows: np.ndarray

    def window_sums(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, self.starts) if len(self.starts) else np.zeros(0, values.dtype)

    def sizes(self) -> np.ndarray:
        return self.window_sums(sum((b > 0).astype(np.int32) for b in self.bucket))


def grams(data: np.ndarray, offsets: np.ndarray) -> Grams:
    rows = np.arange(len(offsets))
    letters = np.insert(LETTERS[data], offsets, 0)  # texts do not touch
    offsets = offsets + rows
    inside = letters > 0
    starts, _, words = T.spans(inside, offsets)
    number = np.arange(len(starts)) - np.repeat(words[:-1], np.diff(words))
    first = number % WINDOW_WORDS == 0
    # an n-gram may begin at the end of the word before
    after = np.concatenate([letters, np.zeros(max(SIZES), np.uint8)]).astype(np.uint32)
    full = np.concatenate([inside, np.zeros(max(SIZES), bool)])
    n, code, valid, bucket = len(letters), after[: len(letters)], np.ones(len(letters), bool), []
    for place in range(1, max(SIZES)):
        code = code * np.uint32(0x01000193) + after[place : place + n]
        if place > 1:
            valid = valid & full[place - 1 : place - 1 + n]  # only its ends may lie outside a word
        if place + 1 in SIZES:
            spread = (code * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKET_BITS)
            bucket.append(np.where(valid, np.maximum(spread, 1), 0).astype(np.int32))
    counts = np.append(0, np.cumsum(first))
    return Grams(bucket, starts[first] - 1, counts[words])


@dataclass
class Model:
    """The score of each n-gram (its embedding times the softmax weights) and the bias."""

    scores: np.ndarray
    bias: float

    def window_logits(self, found: Grams) -> np.ndarray:
        total = found.window_sums(sum(self.scores.take(b) for b in found.bucket))
        return total / np.maximum(found.sizes(), 1) + self.bias

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability of the worst window of every text; no words: that of the bias alone."""
        out = np.full(len(texts), 1 / (1 + np.exp(-self.bias)))
        for low, data, offsets in T.blocks(texts):
            found = grams(data, offsets)
            logits = self.window_logits(found)
            full = np.flatnonzero(np.diff(found.rows))
            if len(full):
                worst = np.maximum.reduceat(logits, found.rows[full])
                out[low + full] = 1 / (1 + np.exp(-np.clip(worst, -30, 30)))
        return out


def _tokens(found: Grams, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """N-grams of the chosen windows, and the window of each."""
    ends = np.append(found.starts[1:], len(found.bucket[0]))
    size = np.where(chosen, ends - found.starts, 0)
    window = np.repeat(np.arange(len(chosen)), size)
    place = np.arange(len(window)) + np.repeat(found.starts - np.cumsum(size) + size, size)
    token = np.concatenate([b[place] for b in found.bucket])
    return token[token > 0], np.concatenate([window] * len(found.bucket))[token > 0]


def _common(found: Grams, least_texts: int) -> np.ndarray:
    """Whether each n-gram is in at least so many of the texts."""
    seen = np.zeros(1 << BUCKET_BITS, np.int64)
    ends = np.append(found.starts, len(found.bucket[0]))[found.rows]
    for low, high in zip(ends[:-1], ends[1:], strict=True):
        seen[np.unique(np.concatenate([b[low:high] for b in found.bucket]))] += 1
    seen[0] = 0
    return seen >= least_texts


def train(
    texts: list[str], labels: list[int], *, rounds: int = 5, steps: int = 25, rate: float = 0.05,
    decay: float = 1e-3, least_texts: int = 12, clean_windows: int = 6, seed: int = 0,
) -> Model:
    """Fit embeddings and softmax by full gradients (Adam) over windows of the texts.

    Only whole texts are labelled.  In the first round all windows of a toxic
    text count as toxic; later, only its worst window by the model so far does.
    Clean texts give their worst windows, in the first round any.  N-grams of
    fewer than ``least_texts`` texts stay neutral.  Every fifth text is kept out of
    all this; at the end the bias is set to where the worst windows of these clean
    and toxic texts are told apart best.
    """
    data = [np.frombuffer(t.encode(), np.uint8) for t in texts]
    found = grams(np.concatenate([*data, np.zeros(0, np.uint8)]), np.cumsum([0, *map(len, data)]))
    windows = np.diff(found.rows)
    text = np.repeat(np.arange(len(windows)), windows)
    toxic = np.repeat(np.array(labels, bool), windows)
    if not toxic.any() or toxic.all():
        return Model(np.zeros(1 << BUCKET_BITS, np.float32), 5.0 if toxic.any() else -5.0)
    random = np.random.default_rng(seed)
    aside = text % 5 == 0
    common, size = _common(found, least_texts), np.maximum(found.sizes(), 1)
    table = random.normal(0, 0.1, (1 << BUCKET_BITS, DIMENSIONS)) * common[:, None]
    weights = random.normal(0, 0.1, (2, DIMENSIONS))
    bias, moments, step = np.zeros(()), {}, 0

    def adam(name: str, value: np.ndarray, gradient: np.ndarray) -> np.ndarray:
        mean, square = moments.get(name, (0, 0))
        moments[name] = mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        return value - rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)

    def worst_first() -> tuple[np.ndarray, np.ndarray]:
        """Logits of all windows, and each one's place in its text from the worst down."""
        logits = Model((table @ (weights[1] - weights[0])).astype(np.float32), float(bias)).window_logits(found)
        order = np.lexsort((-logits, text))
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order)) - found.rows[text]
        return logits, place

    for turn in range(rounds):
        if turn:
            place = worst_first()[1]
            used = np.where(toxic, place == 0, place < clean_windows)
        else:
            used = toxic | (random.random(len(text)) < clean_windows / windows[text])
        used &= ~aside
        token, window = _tokens(found, used)
        known = np.flatnonzero(np.bincount(token, minlength=1 << BUCKET_BITS) * common)
        kept = common[token]
        token, window = np.searchsorted(known, token[kept]), window[kept]
        part, moments, step = table[known], {}, 0
        share = np.where(toxic, 0.5 / max((toxic & used).sum(), 1), 0.5 / max((~toxic & used).sum(), 1)) * used
        for step in range(1, steps + 1):
            turned = weights[1] - weights[0]
            logits = np.bincount(window, (part @ turned)[token], len(size)) / size + bias
            error = (1 / (1 + np.exp(-np.clip(logits, -30, 30))) - toxic) * share
            pull = np.bincount(token, (error / size)[window], len(known))
            side = part.T @ pull
            part = adam("table", part, pull[:, None] * turned + decay * part / len(known))
            weights = adam("weights", weights, np.stack([-side, side]))
            bias = adam("bias", bias, error.sum())
        table[known] = part

    logits, place = worst_first()
    top = np.flatnonzero((place == 0) & aside)
    top = top[np.argsort(logits[top])]
    wrong = np.append(0, np.cumsum(np.where(toxic[top], 1, -1)))  # with so many texts below the cut
    cut = int(np.argmin(wrong))
    edge = logits[top[max(cut - 1, 0) : cut + 1]].mean() if len(top) else 0
    return Model((table @ (weights[1] - weights[0])).astype(np.float32), float(bias - edge))


def learn(
    docs: DataFrame, labels: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
    max_texts: int = 4000, max_chars: int = 20_000,
) -> Model:
    """Train on at most ``max_texts`` labelled texts of at most ``max_chars`` characters.

    They are chosen by a hash of the id, so the sample is the same each time.
    """
    chosen = labels.where(F.col(label_col).isNotNull()).select(F.col(id_col).alias("doc"), F.col(label_col).cast("int").alias("label"))
    chosen = chosen.orderBy(F.xxhash64("doc"), "doc").limit(max_texts)
    texts = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text")).where(F.length("text") <= max_chars)
    rows = texts.join(F.broadcast(chosen), "doc").select("doc", "text", "label").limit(max_texts).collect()
    rows = sorted(rows)
    return train([r.text for r in rows], [r.label for r in rows])


def toxicity(text: Column, model: Model, docs: DataFrame) -> Column:
    """Score from 0 to 1 of each whole text, higher for toxic ones; null texts are empty."""
    ship_package(docs.sparkSession)
    sent = docs.sparkSession.sparkContext.broadcast(model)  # a megabyte

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(sent.value.score(texts))

    return score(text)
