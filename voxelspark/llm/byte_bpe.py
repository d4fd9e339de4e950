"""Byte-level BPE: texts to token ids with tiktoken, and ids back to bytes.

The driver reads the rank file and broadcasts its bytes (under a megabyte for
50,000 tokens), so executors need no file of their own.  Long texts are encoded
in pieces, cut only where the split pattern ends a match whatever surrounds it,
so the ids are those of the whole text.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from voxelspark.llm import text_arrays as T
from voxelspark.session import ship_package

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Characters after which the next safe boundary is looked for.
PIECE_CHARS = 100_000
#: A match that holds a visible character never reaches over white space behind it.
SAFE_BOUNDARY = re.compile(r"(?<=\S)(?=[ \n])")
#: Runs of white space that the split pattern's look-ahead can't be trusted with.
LONG_WHITE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")
#: Rows whose decoded texts are handed on at once.
DECODED_ROWS = 100
#: Largest rank file that is broadcast.
MAX_RANK_BYTES = 64 << 20


def pieces(text: str, piece_chars: int = PIECE_CHARS) -> Iterator[str]:
    """The text in order, cut at safe boundaries at least ``piece_chars`` apart."""
    start = 0
    while len(text) - start > piece_chars and (cut := SAFE_BOUNDARY.search(text, start + piece_chars)):
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


@lru_cache(2)
def encoding(ranks: bytes) -> tiktoken.Encoding:
    """The encoding that a rank file describes, without special tokens."""
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding(
        "ranks", pat_str=SPLIT_PATTERN, special_tokens={},
        mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs})


def encode_text(bpe: tiktoken.Encoding, text: str) -> np.ndarray:
    """Token ids of a whole text.

    A long run of white space is one match, without its last character if
    something follows; it is encoded by itself, as the library runs out of stack
    when it looks for that match.
    """
    ids, start = [], 0
    for run in LONG_WHITE.finditer(text):
        end = run.end() - (run.end() < len(text))
        ids += [bpe.encode_ordinary(p) for p in pieces(text[start : run.start()])]
        ids.append(bpe._encode_single_piece(text[run.start() : end]))
        start = end
    ids += [bpe.encode_ordinary(p) for p in pieces(text[start:])]
    return np.concatenate([np.array(i, np.int32) for i in ids])


def read_ranks(spark: SparkSession, path: str) -> Broadcast:
    """The bytes of a rank file on the driver's disk, for ``encode`` and ``decode``."""
    ship_package(spark)
    with open(path, "rb") as file:
        ranks = file.read(MAX_RANK_BYTES + 1)
    if len(ranks) > MAX_RANK_BYTES:
        raise ValueError(f"{path} is larger than {MAX_RANK_BYTES} bytes")
    return spark.sparkContext.broadcast(ranks)


def encode(text: Column, ranks: Broadcast) -> Column:
    """Token ids of each whole text, as an array; a null text has none."""

    @F.arrow_udf("array<int>")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = encoding(ranks.value)
        for texts in (part for batch in batches for part in T.slices(batch)):
            rows = [encode_text(bpe, text.as_py() or "") for text in texts]
            ends = np.cumsum([0, *map(len, rows)]).astype(np.int32)
            flat = np.concatenate(rows) if rows else np.zeros(0, np.int32)
            yield pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))

    return ids(text)


def decode(ids: Column, ranks: Broadcast) -> Column:
    """The bytes that token ids stand for, also where they are no valid UTF-8."""

    @F.arrow_udf("binary")
    def texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = encoding(ranks.value)
        for rows in batches:
            for low in range(0, len(rows), DECODED_ROWS):
                part = rows.slice(low, DECODED_ROWS)
                yield pa.array([bpe.decode_bytes(r.as_py() or []) for r in part], pa.binary())

    return texts(ids)
