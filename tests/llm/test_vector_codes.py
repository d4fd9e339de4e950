"""Codes of vectors against plain rounds of assigning and averaging."""

from __future__ import annotations

import math

import numpy as np

from voxelspark.llm import vector_codes as V

SCHEMA = "vec_id bigint, embedding array<float>, codes string"


def plain_codes(parts: np.ndarray, entries: int, rounds: int):
    books = parts[:entries].transpose(1, 0, 2).copy()
    for step in range(rounds + 1):
        distance = ((parts[:, :, None, :] - books[None]) ** 2).sum(-1)
        nearest = distance.argmin(-1)
        if step == rounds:
            return books, nearest, distance.min(-1).sum(1)
        for p, e in np.ndindex(*books.shape[:2]):
            if len(mine := parts[nearest[:, p] == e, p]):
                books[p, e] = [int(total) // len(mine) for total in mine.sum(0)]


def test_codes_equal_plain_rounds(spark):
    rng = np.random.default_rng(3)
    rows = np.concatenate([np.repeat(rng.normal(size=(1, 6)), 40, 0), rng.integers(-2, 3, (80, 6)) / 4]).astype(np.float32)
    odd = [(None, rows[5].tolist(), "x"), (-3, None, "x"), (-2, [1.0, math.nan] * 3, "x"), (-1, [None] * 6, "x"), (-4, [], "x"), (-5, [math.inf] * 6, "x")]
    vectors = spark.createDataFrame([(i, r.tolist(), "x") for i, r in enumerate(rows)] + odd, SCHEMA)
    whole = np.floor(np.concatenate([rows, rows[5:6]]).astype(float) * 64).astype(int).reshape(-1, 3, 2)
    want_books, want, error = plain_codes(whole, 5, 4)
    books = V.learn_codebooks(vectors.repartition(7), parts=3, entries=5, rounds=4, scale=64)
    assert (books.entries == want_books).all()
    got = {r.row.vec_id: (r.codes, r.error, r.row.codes) for r in V.encode(vectors, books).collect()}
    assert got == {i: (want[k].tolist(), error[k], "x") for k, i in enumerate([*range(len(rows)), None])}


def test_the_walk_goes_on_from_one_part_of_the_trie_to_the_next(monkeypatch):
    monkeypatch.setattr(V, "LEAVES", 7)
    parts = np.unique(np.random.default_rng(1).integers(0, 4, (200, 4)), axis=0)
    entries = np.array([[1, 1, 1, 1], [1, 1, 1, 1], [3, 0, 2, 2]])
    distance = ((parts[:, None] - entries[None]) ** 2).sum(-1)
    nearest, error = V.nearest_entries(parts, entries)
    assert (nearest == distance.argmin(1)).all() and (error == distance.min(1)).all()


def test_without_vectors(spark):
    none = spark.createDataFrame([(1, None, "x")], SCHEMA)
    assert V.encode(none, V.learn_codebooks(none)).collect() == []
    assert V.encode(none.limit(0), V.learn_codebooks(none.limit(0))).collect() == []
