"""Whole columns of text as byte arrays: words, lines and their hashes by numpy.

A text column arrives in Python tasks as an Arrow array, whose bytes lie in one
buffer.  The functions here find spans (words, lines, chunks) in that buffer
and hash them all at once, so no Python object is made for each word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; a longer text makes a block of its own.
BLOCK_BYTES = 1 << 18

_BASE = np.uint64(0x9E3779B97F4A7C17)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def byte_table(chars: bytes, rest: bool = False) -> np.ndarray:
    """A lookup table over bytes: True for ``chars`` (False if ``rest``)."""
    table = np.full(256, rest)
    table[list(chars)] = not rest
    return table


#: Space, tab, line feed, vertical tab, form feed and carriage return.
WHITE = byte_table(b" \t\n\v\f\r")
#: A to Z in lower case, every other byte itself.
LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)


def blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(first row, bytes, offsets)`` of consecutive rows; null texts are empty.

    ``offsets`` has one entry more than the block has rows; row ``i`` is
    ``bytes[offsets[i]:offsets[i + 1]]``.
    """
    n = len(texts)
    if not n:
        return
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, where, data = texts.buffers()
    at = np.frombuffer(where, kind)[texts.offset : texts.offset + n + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    low = 0
    while low < n:
        high = max(low + 1, int(np.searchsorted(at, at[low] + block_bytes, "right")) - 1)
        yield low, data[at[low] : at[high]], at[low : high + 1] - at[low]
        low = high


def slices(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[pa.Array]:
    """The same rows in parts of about ``block_bytes``.

    A function over an iterator of batches may hand on its result in such parts,
    so a task never holds what it makes of thousands of rows.
    """
    for low, _, offsets in blocks(texts, block_bytes):
        yield texts.slice(low, len(offsets) - 1)


def spans(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of True in ``inside`` that do not cross rows.

    Returns their starts, their ends (exclusive) and, per row, the index of its
    first run (with one entry more than there are rows).
    """
    begin, last = inside.copy(), inside.copy()
    begin[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(inside))]
    begin[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(begin)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_TABLES: dict[str, np.ndarray] = {}


def _tables(n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    if len(_TABLES.get("up", ())) < n:
        size = max(n, BLOCK_BYTES + 1)
        random = np.random.default_rng(7).integers(0, 1 << 64, 256, np.uint64, endpoint=False)
        _TABLES.update(up=_powers(_BASE, size), down=_powers(_BASE_INVERSE, size), byte=random)
    return _TABLES["up"], _TABLES["down"], _TABLES["byte"]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of splitmix64)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of ``data[start:end]`` for every span, by content alone.

    Polynomial hashes read off one running sum over the whole block.
    """
    up, down, byte = _tables(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(byte[data] * up[: len(data)], out=total[1:])
    return mixed((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def row_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values[bounds[i]:bounds[i + 1]]`` for every row ``i``."""
    total = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=total[1:])
    return total[bounds[1:]] - total[bounds[:-1]]
