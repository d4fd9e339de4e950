"""Removal of repeated strings against a look at every string of every text."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest

from voxelspark.llm import repeated_strings as R

SCHEMA = "doc_id bigint, text string, kept string, anchor int"


def plain_removal(texts, length, keep_first):
    places = defaultdict(list)
    texts = [(text or "").encode() for text in texts]
    for at in [(i, s) for i, text in enumerate(texts) for s in range(len(text) - length + 1)]:
        places[texts[at[0]][at[1] : at[1] + length]].append(at)
    result = []
    for i, text in enumerate(texts):
        gone = np.zeros(len(text) + 1, bool)
        for s in range(len(text) - length + 1):
            same = places[text[s : s + length]]
            if len(same) > 1 and (not keep_first or same[0] != (i, s)):
                gone[s : s + length] = True
        runs = int((gone[1:] > gone[:-1]).sum() + gone[0])
        result.append((len(text), int(gone.sum()), runs, bytes(c for c, g in zip(text, gone) if not g)))
    return result


@pytest.mark.parametrize("ordered", [2048, 2])
@pytest.mark.parametrize("keep_first", [True, False])
def test_equals_a_look_at_every_string(spark, monkeypatch, ordered, keep_first):
    monkeypatch.setattr(R, "ORDERED_RECORDS", ordered)
    draw = random.Random(8)
    word = lambda: "".join(draw.choices("abcdeé字", k=draw.randrange(1, 9)))
    passage = [" ".join(word() for _ in range(30)) for _ in range(4)]
    texts = [" ".join([word(), draw.choice(passage)[draw.randrange(40) :], word(), draw.choice(passage)]) for _ in range(60)]
    near = passage[0].replace("a", "b", 3)
    texts += [None, "", "short", "a" * 300, "ab" * 90, near, near, passage[1], "xyz" * 20_000 + passage[2]]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], SCHEMA).repartition(6)
    got = R.remove_repeated_strings(docs, length=40, keep_first=keep_first).collect()
    rows = {r.doc.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got}
    assert len(got) == len(texts) and [rows[i] for i in range(len(texts))] == plain_removal(texts, 40, keep_first)


def test_rows_without_an_id_and_equal_rows(spark):
    text = "a passage made up for this test, long enough to count"
    docs = spark.createDataFrame([(None, text, "x", 1), (1, text, "x", 1), (1, text, "x", 1), (1, "other", "x", 1)], SCHEMA)
    first = R.remove_repeated_strings(docs, length=40).collect()
    assert sorted((r.doc.doc_id or 0, r.n_removed) for r in first) == [(0, 0), (1, 0), (1, len(text)), (1, len(text))]
    none = R.remove_repeated_strings(docs, length=40, keep_first=False).collect()
    assert sorted(r.n_removed for r in none) == [0] + [len(text)] * 3
    assert R.remove_repeated_strings(docs.limit(0)).collect() == []


def test_longest_previous_factors():
    text = "abracadabra_abra"
    order = np.array(sorted(range(len(text)), key=lambda i: text[i:]))
    share = lambda a, b: next((k for k in range(len(text)) if text[a + k : a + k + 1] != text[b + k : b + k + 1] or b + k >= len(text) or a + k >= len(text)), 0)
    common = np.array([share(a, b) for a, b in zip(order, order[1:])])
    assert R.longest_previous_factors(order, common).tolist() == [max([share(j, i) for j in range(i)], default=0) for i in range(len(text))]
