"""XXH64 of many short spans of one byte array at once.

Gives what ``xxhash.xxh64_intdigest`` gives for each span.  Spans are handled
by length, so every step of the hash is one numpy operation for all of them.
"""

from __future__ import annotations

import numpy as np
import xxhash

P1, P2, P3, P4, P5 = (np.uint64(p) for p in (
    0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5))

#: Longer spans, and lengths of fewer spans than this, go to the library one by one.
LONGEST, FEWEST = 256, 16


def _turn(x: np.ndarray, bits: int) -> np.ndarray:
    return (x << np.uint64(bits)) | (x >> np.uint64(64 - bits))


def _round(total: np.ndarray, lane: np.ndarray) -> np.ndarray:
    return _turn(total + lane * P2, 31) * P1


def _same_length(lanes: np.ndarray, start: np.ndarray, length: int, seed: int) -> np.ndarray:
    """Hashes of spans of one length; ``lanes[i]`` holds the eight bytes from ``i`` on."""
    at = 0
    with np.errstate(over="ignore"):
        if length >= 32:
            first = np.uint64(seed)
            sums = [first + P1 + P2, first + P2, first, first - P1]
            while length - at >= 32:
                sums = [_round(s, lanes[start + at + 8 * i]) for i, s in enumerate(sums)]
                at += 32
            h = _turn(sums[0], 1) + _turn(sums[1], 7) + _turn(sums[2], 12) + _turn(sums[3], 18)
            for s in sums:
                h = (h ^ _round(np.uint64(0), s)) * P1 + P4
        else:
            h = np.full(len(start), np.uint64(seed) + P5)
        h = h + np.uint64(length)
        while length - at >= 8:
            h = _turn(h ^ _round(np.uint64(0), lanes[start + at]), 27) * P1 + P4
            at += 8
        if length - at >= 4:
            h = _turn(h ^ ((lanes[start + at] & np.uint64(0xFFFFFFFF)) * P1), 23) * P2 + P3
            at += 4
        while length > at:
            h = _turn(h ^ ((lanes[start + at] & np.uint64(0xFF)) * P5), 11) * P1
            at += 1
        h = (h ^ (h >> np.uint64(33))) * P2
        h = (h ^ (h >> np.uint64(29))) * P3
        return h ^ (h >> np.uint64(32))


def span_digests(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int) -> np.ndarray:
    """XXH64 of ``data[start:end]`` for every span."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    lanes = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    size = np.minimum(ends - starts, LONGEST + 1).astype(np.uint16)
    order = np.argsort(size, kind="stable")
    cuts = np.searchsorted(size[order], np.arange(LONGEST + 3))
    out = np.zeros(len(starts), np.uint64)
    for length in np.flatnonzero(np.diff(cuts)).tolist():
        spans = order[cuts[length] : cuts[length + 1]]
        if length > LONGEST or len(spans) < FEWEST:
            for i in spans.tolist():
                out[i] = xxhash.xxh64_intdigest(data[starts[i] : ends[i]].tobytes(), seed)
        else:
            out[spans] = _same_length(lanes, starts[spans], length, seed)
    return out
