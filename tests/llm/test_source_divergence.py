"""Departures between sources against a plain count of every term in every source."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from voxelspark.llm import source_divergence as S

SCHEMA = "text string, lang string, source string, n int, term string"
TERM = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")
LOWER = {i: i + 32 for i in range(65, 91)}


def plain_audit(docs, min_documents, top):
    found, uses = Counter(), defaultdict(Counter)
    for text, lang, source, *_ in docs:
        terms = [t.translate(LOWER) for t in TERM.findall(text or "")]
        uses[lang or "", source or ""].update(terms)
        found.update({(lang or "", t) for t in terms})
    rows = set()
    for lang in {lang for lang, _ in uses}:
        kept = [t for (of, t), n in found.items() if of == lang and n >= min_documents]
        counts = {s: uses[of, s] for of, s in uses if of == lang}

        def shares(count, kept=kept):
            total = sum(count[t] for t in kept)
            return {t: 1 + S.WHOLE * (count[t] + 1) // (total + len(kept)) for t in kept}

        of_lang, of_source = shares(sum(counts.values(), Counter())), {s: shares(c) for s, c in counts.items()}
        for s, p in of_source.items():
            pairs = [(-sum((p[t] - q[t]) ** 2 // q[t] for t in kept), o.encode()) for o, q in of_source.items() if o != s]
            terms = [(-((p[t] - of_lang[t]) ** 2 // of_lang[t]), t.encode()) for t in kept if counts[s][t] and p[t] > of_lang[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                rows |= {(lang, s, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(items, 1)}
    return rows


def test_equals_plain_counts(spark, monkeypatch):
    monkeypatch.setattr(S, "BLOCK_TERMS", 20)  # several blocks a language
    draw = random.Random(5)
    words = [f"{a}{b}" for a in ("ab", "Cd", "é", "字", "zZ") for b in "abcdefghijklm"]
    docs = [
        (" ".join(draw.choices(words, [1 / (i + 1) for i in range(len(words))], k=draw.randrange(60))), draw.choice(["en", "de", None]),
         draw.choice(["a", "b", "é", None]), 1, "x") for _ in range(150)]
    docs += [(None, "en", "silent", 1, "x"), ("12 3_4", "nothing", "a", 1, "x"), ("", "nothing", "b", 1, "x"), docs[0], docs[0]]
    docs.append(("long " * 30_000 + "end", "en", "a", 1, "x"))
    got = S.audit_sources(spark.createDataFrame(docs, SCHEMA).repartition(5), min_documents=3, top_terms=7).collect()
    assert len(got) == len(set(map(tuple, got))) and set(map(tuple, got)) == plain_audit(docs, 3, 7)


def test_without_documents(spark):
    assert S.audit_sources(spark.createDataFrame([], SCHEMA)).collect() == []
