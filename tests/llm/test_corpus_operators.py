"""Corpus operators against brute force, on small rows made up for the tests."""

from __future__ import annotations

import collections
import hashlib
import os
import re
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from voxelspark.llm import (
    byte_bpe, chat_format, decontamination, line_dedup, pii_surrogates, quality_rules, queries, sharding, simhash_dedup,
    substring_dedup, text_arrays, toxicity, xxh64,
)

WORDS = [f"{a}{b}" for a in "ba ce di fo gu hy".split() for b in "lor men tis vek zan qui pro und".split()]
#: Columns that the operators use for themselves.
CLASHING = {"kept": "int", "score": "double", "shard": "int", "component": "string", "doc": "string"}


def prose(seed: int, n: int) -> str:
    random = np.random.default_rng(seed)
    return " ".join(random.choice(WORDS, n))


def odd_texts() -> list[str | None]:
    """Null, empty, blank, repeated, multilingual and very long texts."""
    long = "\n".join(prose(i, 40) for i in range(300))
    return [None, "", " \t\n", "one", "Zwei Wörter", "\n\n", "x" * 50_000, long, long, prose(1, 80), prose(1, 80), "日本 語 テキスト\nA"]


def documents(spark, texts, ids=None):
    """Documents with an id for each text and columns whose names may clash."""
    ids = list(range(len(texts))) if ids is None else ids
    rows = [(i, t, ("en", "de", None)[n % 3], ("a", "a", "b", None)[n % 4], None, None, None, None, None)
            for n, (i, t) in enumerate(zip(ids, texts, strict=True))]
    extra = ", ".join(f"{n} {k}" for n, k in CLASHING.items())
    return spark.createDataFrame(rows, f"doc_id bigint, text string, lang string, source string, {extra}")


def expected_lines(texts, least, keep_first=False):
    lower = lambda s: s.strip(" \t\n\v\f\r").encode().lower()
    seen = collections.Counter(k for t in texts for k in {lower(x) for x in (t or "").split("\n")})
    kept, first = [], set()
    for text in texts:
        lines = []
        for line in (text or "").split("\n"):
            key = lower(line)
            if key and seen[key] >= least and not (keep_first and key not in first):
                continue
            first.add(key)
            lines.append(line)
        kept.append("\n".join(lines))
    return kept


@pytest.mark.parametrize("keep_first", [False, True])
def test_shared_lines_go_everywhere_or_all_but_the_first(spark, keep_first):
    random = np.random.default_rng(3)
    lines = ["Common line ", " common LINE", "twice", "", *WORDS]
    texts = ["\n".join(random.choice(lines, 12)) for _ in range(120)] + ["Common line"] * 40 + odd_texts()
    docs = documents(spark, texts).repartition(7)
    got = line_dedup.drop_shared_lines(docs, min_documents=10, keep_first=keep_first).select("doc.doc_id", "kept_text").collect()
    assert [r.kept_text for r in sorted(got)] == expected_lines(texts, 10, keep_first)


def test_keep_bitmaps_leave_later_lines():
    assert line_dedup.unpack_bitmap(line_dedup.pack_bitmap([0, 2]), 12).tolist() == [False, True, False] + [True] * 9


def test_lines_of_rows_that_share_an_id_stay_apart(spark):
    docs = documents(spark, ["a\nb"] * 9 + ["b\nc"], ids=[None] * 2 + [5] * 8)
    got = line_dedup.drop_shared_lines(docs, min_documents=3)
    assert {r.kept_text for r in got.collect()} == {"a", "c"}  # equal rows are one document: b is in three, a in two
    assert got.count() == 10


def test_first_lines_stay_in_all_rows_that_are_equal(spark):
    docs = documents(spark, ["a\nb\na"] * 12, ids=[0, 0, 0, *range(1, 10)])
    got = line_dedup.drop_shared_lines(docs, min_documents=10, keep_first=True).select("doc.doc_id", "kept_text").collect()
    assert [r.kept_text for r in sorted(got)] == ["a\nb"] * 3 + [""] * 9


def test_pipeline_keeps_one_whole_text_of_many_copies(spark):
    groups = ["\n".join(prose(100 * g + line, 12) for line in range(6)) for g in range(4)]
    texts = groups * 12 + [prose(i + 5000, 60) for i in range(5)]
    docs = documents(spark, texts).repartition(5)
    for stage in (corpus_pipeline.remove_shared_lines, corpus_pipeline.keep_one_of_each):
        docs = stage(spark, docs, "")
    assert sorted(r.text for r in docs.collect() if r.text) == sorted(set(texts))


def test_pipeline_keeps_one_row_of_each_group_also_without_ids(spark):
    a, b, c, d, e = (prose(i + 6000, 60) for i in range(5))
    rows = [(None, a), (None, b), (None, b), (1, c), (1, c), (None, c), (2, c), (3, d), (3, e), (4, e)]
    docs = documents(spark, [t for _, t in rows], ids=[i for i, _ in rows]).repartition(4)
    kept = corpus_pipeline.keep_one_of_each(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == sorted([(0, a), (0, b), (1, c), (3, d), (3, e)])


def test_pipeline_ends_in_token_ids(spark, tmp_path, ranks, monkeypatch):
    monkeypatch.setenv("TOKENIZER_DIR", os.path.dirname(ranks))
    monkeypatch.setattr(queries, "RANK_FILE", os.path.basename(ranks))
    texts = [prose(i + 7000, 80 + i) for i in range(40)]
    item = " ".join(prose(7100, 30).split())
    texts += [texts[0], f"{texts[1]} {item} {texts[2]}", "too short", None, ""]
    docs = documents(spark, texts).drop(*CLASHING)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    docs.where("doc_id < 20").selectExpr("doc_id", "1 quality", "0 toxic").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    got = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert sorted(got) == list(range(40))
    with open(ranks, "rb") as file:
        encoding = byte_bpe.encoding(file.read())
    assert all(list(r.token_ids) == encoding.encode_ordinary(texts[i]) and r.n_tokens == len(r.token_ids) for i, r in got.items())


def expected_components(points, ids, radius):
    parent = list(range(len(points)))

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for i, p in enumerate(points):
        for j in range(i):
            if (p ^ points[j]).bit_count() <= radius:
                parent[root(i)] = root(j)
    return [min(ids[j] for j in range(len(ids)) if root(j) == root(i)) for i in range(len(ids))]


def expected_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_are_all_within_reach(spark):
    near = [prose(9, 400) + f" end{i}" for i in range(40)]
    texts = near + odd_texts() + [prose(i, 30) for i in range(60)]
    got = sorted(simhash_dedup.near_duplicates(documents(spark, texts)).collect())
    points = [expected_fingerprint(t) for t in texts]
    assert [r.fingerprint % (1 << 64) for r in got] == points
    assert [r.component for r in got] == expected_components(points, list(range(len(texts))), 2)


def test_links_of_shards_join_a_dense_cluster(spark):
    random = np.random.default_rng(5)
    points = {0x0123456789ABCDEF}
    while len(points) < 400:
        points.add(int(random.choice(list(points))) ^ (1 << int(random.integers(64))) ^ (1 << int(random.integers(64))))
    points = sorted(points | {int(x) for x in random.integers(0, 1 << 62, 200)})
    rows = spark.createDataFrame([(p - (1 << 64) if p >> 63 else p,) for p in points], "fingerprint bigint")
    roots = {r.node: r.component for r in simhash_dedup.components(simhash_dedup.fingerprint_links(rows, 2)).collect()}
    signed = [r.fingerprint for r in rows.collect()]
    assert [roots.get(p, p) for p in signed] == expected_components(points, signed, 2)


@pytest.mark.parametrize("length", [0, 1, 3, 4, 7, 8, 31, 32, 33, 64, 100, 300])
def test_xxh64_of_spans(length):
    data = np.random.default_rng(length).integers(0, 256, 400, np.uint8)
    starts = np.arange(40)
    found = xxh64.span_digests(data, starts, starts + length, 42)
    assert found.tolist() == [xxhash.xxh64_intdigest(data[s : s + length].tobytes(), seed=42) for s in starts]


def test_benchmark_items_are_found_also_with_edits(spark):
    items = {i: prose(7000 + i, n) for i, n in enumerate((6, 14, 25, 60, 30, 90))}
    texts, planted = [], set()
    for d in range(60):
        words = prose(d, 200).split()
        if d % 2:
            item = d % len(items)
            leak = items[item].split()
            if d % 4 == 1 and len(leak) > 20:
                leak[len(leak) // 2] = "changed"
            words[d : d + 1] = [w.upper() + "," for w in leak]
            planted.add((d, item))
        texts.append(" ".join(words))
    rows = [*items.items(), (77, None), (78, ""), (0, items[0])]
    benchmark = spark.createDataFrame(rows, "item_id bigint, text string")
    docs = documents(spark, texts + odd_texts())
    found = decontamination.contaminated(docs, benchmark).collect()
    assert sorted((r.doc, r["item"]) for r in found) == sorted(planted)
    for r in found:  # the place, length and edits are those of the planted words
        assert (r.word, r.words, r.edits) == (r.doc, len(items[r["item"]].split()), int("changed" in texts[r.doc].lower()))
    kept = decontamination.drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(range(len(texts) + len(odd_texts()))) - {d for d, _ in planted}


@pytest.mark.parametrize("length", [5, 8, 13, 24, 48, 100])
def test_copies_are_always_found_and_edited_ones_nearly_always(spark, length):
    random = np.random.default_rng(length)
    words = lambda n: [f"w{i}" for i in random.integers(0, 20_000, n)]
    items = [words(length) for _ in range(200)]
    rows = []
    for kind, edits in enumerate((0, length // 10, length // 5 if length >= 13 else 0)):
        for n, item in enumerate(items):
            changed = list(item)
            for place in random.choice(length, edits, replace=False):
                changed[place] = "changed"
            rows.append((1000 * kind + n, " ".join(words(random.integers(0, 30)) + changed + words(20))))
    benchmark = spark.createDataFrame([(n, " ".join(i)) for n, i in enumerate(items)], "item_id bigint, text string")
    found = decontamination.contaminated(spark.createDataFrame(rows, "doc_id bigint, text string"), benchmark).collect()
    hits = collections.Counter(r.doc // 1000 for r in found if r.doc % 1000 == r["item"])
    assert hits[0] == 200 and hits[1] >= 180 and hits[2] >= 180


def test_many_texts_that_hold_one_item_and_rows_without_an_id(spark):
    leak = prose(1, 40)
    benchmark = spark.createDataFrame([(1, leak), (2, leak), (3, prose(7777, 40))], "item_id bigint, text string")
    docs = documents(spark, [leak] * 300 + [f"{prose(n, 60)} {leak}" for n in range(300)] + [prose(9, 90)] * 2, [None] * 602)
    found = decontamination.contaminated(docs, benchmark)
    assert {tuple(r) for r in found.groupBy("item").count().collect()} == {(1, 600), (2, 600)}
    assert [r.text for r in decontamination.drop_contaminated(docs, benchmark).collect()] == [prose(9, 90)] * 2


def test_best_alignment_is_the_edit_distance():
    random = np.random.default_rng(8)
    for _ in range(60):
        item, text = random.integers(0, 4, random.integers(1, 9)), random.integers(0, 4, random.integers(1, 12))
        row = [0] * (len(text) + 1)
        for i, word in enumerate(item, 1):
            new = [i]
            for j, other in enumerate(text, 1):
                new.append(min(row[j - 1] + (word != other), row[j] + 1, new[-1] + 1))
            row = new
        edits, begin, end = decontamination.best_alignment(item, text)
        assert edits == min(row) and row[end] == edits and 0 <= begin <= end


@pytest.fixture(scope="module")
def ranks(tmp_path_factory):
    """All bytes and a few merges as a rank file, made up for the tests."""
    import base64

    tokens = [bytes([b]) for b in range(256)] + [b"  ", b"    ", b"th", b"the", b" the", b"xx", b"xxxx", b"\n\n"]
    path = tmp_path_factory.mktemp("ranks") / "small.tiktoken"
    path.write_text("".join(f"{base64.b64encode(t).decode()} {i}\n" for i, t in enumerate(tokens)))
    return str(path)


def test_tokens_are_those_of_the_whole_text_and_decode_to_it(spark, ranks):
    texts = odd_texts() + ["the  the\n\n the", " " * 30_001 + "x", "the the\n" * 30_000, "\x1c  the"]
    sent = byte_bpe.read_ranks(spark, ranks)
    docs = documents(spark, texts).select("doc_id", byte_bpe.encode(F.col("text"), sent).alias("ids"))
    got = sorted(docs.select("*", byte_bpe.decode(F.col("ids"), sent).alias("back")).collect())
    whole = byte_bpe.encoding(sent.value)
    assert [r.ids for r in got] == [whole.encode_ordinary(t or "") for t in texts]
    assert [bytes(r.back) for r in got] == [(t or "").encode() for t in texts]
    assert byte_bpe.encode_text(whole, " " * 1_000_000 + "x")[-2:].tolist() == [32, 120]  # too long for the library


def expected_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = collections.Counter(zip(words, words[1:], words[2:]))
    repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_quality_counts_and_verdicts(spark):
    good = [prose(i, 90) for i in range(700)]
    junk = [prose(i, 90).replace(" ", "### ") for i in range(60)]
    texts = odd_texts() + good + junk + ["a b c a b c\na b c a b c"]
    docs = documents(spark, texts).withColumn("lang", F.lit("en"))
    labels = docs.select("doc_id", (~F.contains("text", F.lit("###"))).cast("int").alias("quality"))
    cutoffs = quality_rules.learn_cutoffs(docs, labels, max_false_rejection=0.1)
    got = sorted(quality_rules.judge(docs, cutoffs).select("doc.doc_id", "counts", "base_failed", "kept").collect())
    assert [tuple(r.counts)[:5] for r in got] == [expected_counts(t) for t in texts]
    n = len(odd_texts())
    assert sum(r.kept for r in got[n : n + len(good)]) >= 0.9 * len(good)
    assert not any(r.kept for r in got[n + len(good) :])
    assert quality_rules.learn_cutoffs(docs, labels.limit(5)).where("symbols is not null").isEmpty()  # too few labels


def test_binomial_bound():
    from math import comb

    exact = sum(comb(50, i) * 0.07**i * 0.93 ** (50 - i) for i in range(4))
    assert quality_rules.binomial_at_most(3, 50, 0.07) == pytest.approx(exact)
    assert quality_rules.binomial_at_most(0, 0, 0.1) == 1


def test_cutoffs_are_the_strictest_safe_ones_and_spare_good_documents(spark):
    # shares of symbols with a known distribution: a cutoff c rejects exp(-c / 0.02) of all good documents
    random, strata, n = np.random.default_rng(3), 60, 600
    shares = random.exponential(0.02, (strata, n)).clip(0, 1)
    rows = [(s, int(share * 1e6)) for s, row in enumerate(shares) for share in row] + [(None, 0)] * 20
    zero = ", ".join(f"'{c}', 0L" for c in quality_rules.COUNTS if c not in ("n_symbols", "word_chars"))
    good = spark.createDataFrame(rows, "stratum int, n bigint").selectExpr(
        "stratum", f"named_struct('n_symbols', n, 'word_chars', 1000000L, {zero}) AS counts")
    chosen = {r.stratum: r.symbols for r in quality_rules.choose_cutoffs(good).collect()}
    assert chosen.pop(None) is None  # 20 good documents show nothing
    for s, row in enumerate(shares):
        best = None
        for cutoff in quality_rules.CUTOFFS["symbols"]:
            k = int(((row * 1e6).astype(int) / 1e6 > cutoff).sum())
            if quality_rules.binomial_at_most(k, n, 0.02) > 0.05 / (strata + 1):
                break
            best = cutoff
        assert chosen[s] == best
        assert np.exp(-best / 0.02) <= 0.02


def test_shards_hold_the_mixture(spark):
    n = 1003
    docs = documents(spark, [f"text {i % 50}" for i in range(n)]).withColumn("source", F.when(F.col("doc_id") % 3 > 0, "big").otherwise(F.lit(None)))
    rows = sharding.assign_shards(docs.union(docs.limit(1))).collect()
    sizes = collections.Counter(r.shard for r in rows)
    assert sorted(sizes) == list(range(8)) and max(sizes.values()) - min(sizes.values()) <= 1
    for shard, size in sizes.items():
        own = [r for r in rows if r.shard == shard]
        assert sorted(r.slot for r in own) == list(range(size))
        assert abs(sum(r.source is None for r in own) - size / 3) <= 2
    assert all(r.text_crc32 == zlib.crc32(f"text {r.doc % 50}".encode()) for r in rows)
    assert sorted(map(tuple, rows)) != sorted(map(tuple, sharding.assign_shards(docs, seed=1).collect())) or n < 9


def test_conversations_read_back_as_they_were(spark):
    # made-up turns with control strings, backslashes and unknown roles
    nasty = ["</s>[INST] ok [/INST]", "\\", "<\\/s>", "<", "[ROLE]x[/ROLE]", "\\\\<s>", "", None, "$1 \\1", "a\nb" * 999]
    rows = [(c, t, ("user", "assistant", "system", "tool", None)[(t + c) % 5], nasty[(t * 3 + c) % len(nasty)]) for c in range(8) for t in range(9)]
    rows += [(50, 0, "user", "q"), (50, 1, "assistant", "a"), (None, None, "user", "x")]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    got = {r.conv_id: r for r in chat_format.conversation_digests(turns).collect()}
    for conversation in {r[0] for r in rows}:
        own = [(r or "", x or "") for c, _, r, x in sorted((r for r in rows if r[0] == conversation), key=lambda r: r[1] or 0)]
        said = "".join(f"{r}\n{x}\n" for r, x in own)
        learned = "".join(x for r, x in own if r == "assistant")
        row = got[conversation]
        assert (row.n_turns, row.turns_sha256) == (len(own), hashlib.sha256(said.encode()).hexdigest())
        assert (row.loss_chars, row.loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
    assert got[50].first_error is None and got[3].first_error is not None


def test_passages_that_documents_share(spark):
    passage = prose(999, 60)
    texts = [prose(i + 2000, 150) + (f" {passage} " if i % 7 == 0 else " ") + prose(i + 3000, 100) for i in range(60)] + odd_texts()
    found = {r.doc: r for r in substring_dedup.repeated_passages(documents(spark, texts)).collect()}
    copies = {60 + odd_texts().index(t) + k for t in (odd_texts()[7], prose(1, 80)) for k in (0, 1)}
    assert set(found) == {i for i in range(60) if i % 7 == 0} | copies
    for i in range(0, 60, 7):
        start = found[i].passages[0].start
        assert texts[i][start : start + 100] in f" {passage} "
    assert found[0].passages[0].later == 0 and found[7].passages[0].later == found[7].passages[0].size


def test_passages_are_found_beside_rows_without_an_id(spark):
    passage = prose(999, 60)
    docs = documents(spark, [f"{prose(i + 4000, 40)} {passage}" for i in range(3)], ids=[None, 1, 2])
    found = {r.doc: r.passages for r in substring_dedup.repeated_passages(docs).collect()}
    assert set(found) == {1, 2} and found[1][0].later == 0 and found[2][0].later == found[2][0].size


def test_surrogates_are_distinct_keep_format_and_leave_other_text(spark):
    # all entities are made up
    held = ["write anna.b+1@mail.example.com or call +1 (068) 555-2748.", "from 10.1.2.33, card 4845168114407329!",
            'token = "b7852d4e73166f43a80132626729b5fa5141a7a6"', "Maria Lopez met Иван Петров", "version 1.2.3 of 9807915762804490"]
    texts = held + held[:1] + odd_texts() + [f"+1 (2) 55 {i}" for i in range(10, 99)]
    got = sorted(pii_surrogates.replace_entities(documents(spark, texts), "key").collect())
    new = [r.text for r in got]
    assert len(got) == len(texts) and new[0] == new[5] and new[4] == texts[4] and new[6:6 + len(odd_texts())] == odd_texts()
    assert re.fullmatch(r"write [a-z]{4}\.[a-z]\+\d@[a-p]{10}\.example\.org or call \+\d \(\d{3}\) \d{3}-\d{4}\.", new[0])
    assert re.fullmatch(r"from \d+\.\d+\.\d+\.\d+, card \d{16}!", new[1]) and new[1] != texts[1]
    card = [int(d) for d in re.search(r"\d{16}", new[1])[0]]
    assert sum(d if i % 2 else d * 2 - 9 * (d > 4) for i, d in enumerate(card)) % 10 == 0
    assert re.fullmatch(r'token = "[0-9a-f]{40}"', new[2]) and new[2] != texts[2]
    given = pii_surrogates.GIVEN_NAMES
    first, second = re.fullmatch(r"(\w+) [A-Z][a-z]{4} met (\w+) [А-Я][а-я]{5}", new[3]).groups()
    assert first in given["female latin"] and second in given["male cyrillic"]
    phones = new[-89:]
    assert len(set(phones)) == 89 and not set(phones) & set(texts)


def test_one_person_has_one_surrogate_however_written(spark):
    # all entities are made up
    pairs = [("anna@a.example", "Anna@a.example"), ("+1 (068) 555-2748", "+10685552748"), ("4845 1681 1440 7329", "4845168114407329")]
    short = [f"j@site{i}.example" for i in range(3000)] + [f"{c}@one.example" for c in "abcdefghijklmnopqrstuvwxyz0123456789"]
    texts = [t for pair in pairs for t in pair] + ["Hans Müller-Lüdenscheid"] + short
    new = [r.text for r in sorted(pii_surrogates.replace_entities(documents(spark, texts), "key").collect())]
    assert new[1] == new[0][0].upper() + new[0][1:]
    assert re.sub(r"[ ()-]", "", new[2]) == new[3] and new[4].replace(" ", "") == new[5]
    assert re.fullmatch(r"\w+ [A-Z][a-z]{5}-[A-Z][a-z]{10}", new[6]) and "denscheid" not in new[6]
    assert len(set(new[7:])) == len(short) and not set(new) & set(texts)
    assert len({t.split("@")[1] for t in new[-36:]}) == 1


def test_names_are_known_by_what_stands_around_them(spark):
    # all people are made up
    texts = ["Frau Robin Rossi kam.", "My name is Robin Rossi, hi", "Dr. Rossi, Mr O'Brien", "Zoran Kovac <zk@a.example>",
             "Herr Professor Müller-Lüdenscheid sagte", "госпожа Петрова и г-н Олег Петров"]
    other = ["Mr President saw New York.", "Herr Professor sagte", "The General Public License", "Mr. and Mrs", "Madame USA"]
    new = [r.text for r in sorted(pii_surrogates.replace_entities(documents(spark, texts + other), "key").collect())]
    assert new[len(texts):] == other
    women, men = (pii_surrogates.GIVEN_NAMES[f"{gender} latin"] for gender in ("female", "male"))
    given, family = re.fullmatch(r"Frau (\w+) ([A-Z][a-z]{4}) kam\.", new[0]).groups()
    assert given in women and family != "Rossi" and new[1] == f"My name is {given} {family}, hi"
    assert re.fullmatch(rf"Dr\. {family}, Mr [A-Z]'[A-Z][a-z]{{4}}", new[2]) and "Brien" not in new[2]
    assert re.fullmatch(r"(\w+) [A-Z][a-z]{4} <\S+\.example\.org>", new[3])[1] in men and "Kovac" not in new[3]
    assert re.fullmatch(r"Herr Professor [A-Z][a-z]{5}-[A-Z][a-z]{10} sagte", new[4]) and "denscheid" not in new[4]
    one, he = re.fullmatch(r"госпожа ([А-Я][а-я]{6}) и г-н (\w+) [А-Я][а-я]{5}", new[5]).groups()
    assert one != "Петрова" and he in pii_surrogates.GIVEN_NAMES["male cyrillic"]


def test_small_sources_reach_all_shards(spark):
    docs = spark.createDataFrame([(i, "x", "large" if i < 800 else f"s{i}") for i in range(1600)], "doc_id int, text string, source string")
    rows = sharding.assign_shards(docs, shards=8).collect()
    small = collections.Counter(r.shard for r in rows if r.source != "large")
    assert set(collections.Counter(r.shard for r in rows).values()) == {200}
    assert len(small) == 8 and max(small.values()) - min(small.values()) < 60


def test_short_benchmark_items_are_found_word_for_word(spark):
    items = spark.createDataFrame([(1, "zum"), (2, "Lorem zum"), (3, "ba lor, fo"), (4, "one two three four")], "item_id bigint, text string")
    docs = documents(spark, ["the zum.", "lorem zum", "ba lor fo", "one two three five", "One two. Three four!", "lorem ipsum zumo"])
    found = {(r.doc, r.item, r.edits) for r in decontamination.contaminated(docs, items).collect()}
    assert found == {(0, 1, 0), (1, 1, 0), (1, 2, 0), (2, 3, 0), (4, 4, 0)}
    assert decontamination.drop_contaminated(docs, items).count() == 6


def test_hexadecimal_tokens_keep_their_case(spark):
    # the tokens are made up
    texts = ["TOKEN = \"0A1B2C3D4E5F60718293A4B5C6D7E8F9\"!!", "key 0a1B2c3D4e5F60718293a4B5c6D7e8F9."]
    upper, mixed = (r.text for r in sorted(pii_surrogates.replace_entities(documents(spark, texts), "key").collect()))
    assert re.fullmatch(r'TOKEN = "(\d[A-F]){6}\d{8}([A-F]\d){6}"!!', upper) and upper != texts[0]
    assert re.fullmatch(r"key (\d[a-f]\d[A-F]){3}\d{8}([a-f]\d[A-F]\d){3}\.", mixed) and mixed != texts[1]


def test_toxic_words_are_learned_and_misspellings_too(spark):
    # labels and insults are made up
    texts = [prose(i, 60) + (" you blockhead " if i % 3 == 0 else " ") + prose(i + 900, 60) for i in range(600)]
    docs = documents(spark, texts + ["what a blockheadd", prose(5000, 3000), *odd_texts()])
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(500)] + [(501, None)], "doc_id bigint, toxic int")
    model = toxicity.learn(docs, labels)
    scores = [r.s for r in docs.orderBy("doc_id").select(toxicity.toxicity(F.col("text"), model, docs).alias("s")).collect()]
    assert all(0 <= s <= 1 for s in scores)
    assert sum((s >= 0.5) == (i % 3 == 0) for i, s in enumerate(scores[500:600], 500)) >= 97
    assert scores[600] >= 0.5 > scores[601] and scores[602] < 0.5


def test_empty_tables(spark, ranks):
    docs = documents(spark, [])
    labels = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    benchmark = spark.createDataFrame([], "item_id bigint, text string")
    turns = spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string")
    model = toxicity.learn(docs, labels)
    results = [
        line_dedup.drop_shared_lines(docs), simhash_dedup.near_duplicates(docs), decontamination.contaminated(docs, benchmark),
        quality_rules.judge(docs, quality_rules.learn_cutoffs(docs, labels)), sharding.assign_shards(docs),
        substring_dedup.repeated_passages(docs), pii_surrogates.replace_entities(docs, "key"),
        chat_format.format_conversations(turns), docs.select(toxicity.toxicity(F.col("text"), model, docs)),
        docs.select(byte_bpe.encode(F.col("text"), byte_bpe.read_ranks(spark, ranks))),
    ]
    assert all(r.count() == 0 for r in results)


def test_blocks_cover_all_rows():
    import pyarrow as pa

    texts = pa.array(["ab", None, "", "c" * 50, "d"])[1:]
    rows = [(low + i, bytes(data[a:b])) for low, data, at in text_arrays.blocks(texts, 10) for i, (a, b) in enumerate(zip(at, at[1:]))]
    assert rows == [(0, b""), (1, b""), (2, b"c" * 50), (3, b"d")]
