"""Corpus operators against plain versions, on small made-up texts with odd rows."""

from __future__ import annotations

import hashlib
import itertools
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm.exact_copies import exact_copies
from tessera.llm.host_quality import host_quality
from tessera.llm.repeated_passages import remove_repeated_passages, repeated_fragments
from tessera.llm.similar_documents import InvertedLists, similar_documents
from tessera.llm.source_mix import mix_sources, settle_with_rest

WORD = re.compile(r"[^\x20\x09-\x0D]+")
# Extra columns whose names the operators use themselves.
COLUMNS = "doc_id bigint, text string, source string, row string, size string, kept string, run string, node string, words string"


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Made-up texts with copies, near copies, shared passages, repeated rows, NULLs, blanks and a very long text."""
    draw = random.Random(7)
    words = ["".join(draw.choices("abcdefgéß漢", k=draw.randint(1, 9))) for _ in range(3000)]
    text = lambda n: " ".join(draw.choices(words, k=n))
    passage = text(60)
    texts = [text(draw.randint(1, 300)) for _ in range(60)]
    texts += [t.replace(" ", "\n\t ", 3) for t in texts[:8]]
    for t in texts[8:20] * 2:
        parts = t.split(" ")
        parts[draw.randrange(len(parts))] = "changed"
        texts.append(" ".join(parts))
    texts += [f"{text(20)} {passage} {text(20)}" for _ in range(12)]
    texts += [None, "", "  \n ", "one", "One", "one two", "a b c", "a b c " * 400, "x" * 5000, text(20000), "same line\n" * 9]
    found = [(i, t, f"s{i % 3}" if i % 7 else None) for i, t in enumerate(texts)]
    return found + found[3:6] + [(None, "no identifier", "s1"), (None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(*r, "r", "z", "k", "u", "n", "w") for r in rows], COLUMNS).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], COLUMNS)


def test_exact_copies(docs, rows, empty):
    groups: dict[str, list] = {}
    for doc, text, _ in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(doc)
    expected = Counter()
    for text, ids in groups.items():
        keep = min((i for i in ids if i is not None), default=None)
        for i in ids:
            expected[i, keep, len(ids), hashlib.sha256(text.encode()).hexdigest()] += 1
    got = exact_copies(docs).collect()
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got) == expected
    kept = [r for r in got if r.kept]
    assert len(kept) == len(groups) and all(r.doc_id == r.keep_id for r in kept)
    assert exact_copies(empty).collect() == []


def test_exact_copies_of_one_text_over_many_partitions(spark):
    copies = spark.range(5000).select(F.col("id").alias("doc_id"), F.lit("the same text").alias("text"))
    got = exact_copies(copies).agg(F.min("keep_id"), F.max("keep_id"), F.min("group_size"), F.sum(F.col("kept").cast("int"))).first()
    assert tuple(got) == (0, 0, 5000, 1)


def shingles(text: str | None, k: int) -> set:
    words = WORD.findall((text or "").translate({i: i + 32 for i in range(65, 91)}))
    return {tuple(words[i:i + k]) for i in range(len(words) - k + 1)} if len(words) >= k else {tuple(words)} if words else set()


@pytest.mark.parametrize(("words", "percent", "block"), [(3, 90, 5_000_000), (5, 80, 5_000_000), (3, 90, 500), (2, 60, 5_000_000)])
def test_similar_documents(docs, rows, empty, words, percent, block):
    sets = {doc: shingles(text, words) for doc, text, _ in rows if doc is not None}
    root = {doc: doc for doc in sets}

    def top(doc):
        while root[doc] != doc:
            doc = root[doc]
        return doc

    for a, b in itertools.combinations(sets, 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((top(a), top(b)))
            root[high] = low
    got = similar_documents(docs, words, percent, block_shingles=block).collect()
    assert len(got) == len(rows)
    for r in got:
        if r.doc_id is None:
            assert r.component_id is None
        else:
            assert (r.n_shingles, r.component_id) == (len(sets[r.doc_id]), top(r.doc_id))
    assert similar_documents(empty, words, percent).collect() == []


def test_similar_documents_search_every_text_of_an_identifier(spark):
    """Made-up texts: identifier 5 has two of them, near 1 and 9, and identifier 7 shares one with 3 and has one near 8."""
    draw = random.Random(9)
    a, b, c, d = (" ".join(f"w{draw.randrange(10**6)}" for _ in range(100)) for _ in range(4))
    rows = [(1, a), (5, a + " end"), (5, b), (9, b + " end"), (3, c), (7, c), (7, d), (8, d + " end"), (2, "alone"), (5, None)]
    for order in (rows, rows[::-1]):
        got = similar_documents(spark.createDataFrame(order, "doc_id int, text string").coalesce(1)).collect()
        assert Counter((r.doc_id, r.component_id) for r in got) == Counter(
            {(1, 1): 1, (5, 1): 3, (9, 1): 1, (3, 3): 1, (7, 3): 2, (8, 3): 1, (2, 2): 1})


@pytest.mark.parametrize("percent", [60, 90, 100])
def test_inverted_lists_find_the_similar_sets(percent):
    """Sets of one to 60 numbers, many of them shared by most sets; only wanted members are found."""
    draw = np.random.default_rng(3)
    sets = [np.unique(draw.integers(0, 60, n)).astype(np.uint64) for n in range(1, 60)]
    sets += [np.append(s, np.uint64(100 + i)) for i, s in enumerate(sets)] + sets[:9] + [sets[0][:0]]
    members = np.array([i for i, s in enumerate(sets) if len(s) and i % 10])
    wanted = np.arange(len(sets)) % 3 > 0
    lists = InvertedLists(sets, members)
    for query, own in enumerate(sets[:-1]):
        shared = {m: len(np.intersect1d(own, sets[m])) for m in members.tolist() if wanted[m]}
        assert lists.search(query, percent, wanted).tolist() == [
            m for m, n in shared.items() if 100 * n >= percent * (len(own) + len(sets[m]) - n)]


@pytest.mark.parametrize(("length", "hot"), [(200, 8_000_000), (200, 1000), (64, 8_000_000)])
def test_repeated_passages(docs, rows, empty, length, hot):
    count = Counter(raw[i:i + length] for _, text, _ in rows for raw in [(text or "").encode()] for i in range(len(raw) - length + 1))
    expected = Counter()
    for doc, text, _ in rows:
        raw, reach, kept = (text or "").encode(), 0, bytearray()
        for i, byte in enumerate(raw):
            if i <= len(raw) - length and count[raw[i:i + length]] > 1:
                reach = i + length
            if i >= reach:
                kept.append(byte)
        expected[doc, bytes(kept)] += 1
    got = remove_repeated_passages(docs, length, block_bytes=3000, hot_bytes=hot).collect()
    assert Counter((r.doc_id, bytes(r.kept_bytes)) for r in got) == expected
    assert remove_repeated_passages(empty, length).collect() == []


def test_repeated_rows_add_no_pairs(spark):
    """A made-up text that stands in the table 20 and 80 times."""
    text = " ".join(f"word{i}" for i in range(400))
    spans = {n: repeated_fragments(spark.createDataFrame([(1, text)] * n, "row bigint, text string"), 200, 300_000, 8_000_000).count()
             for n in (20, 80)}
    assert 0 < spans[80] <= 4 * spans[20] and spans[20] % 20 == 0


def test_source_mix(spark, docs, rows, empty):
    sizes = [len(WORD.findall(text or "")) for _, text, _ in rows]
    mixed = mix_sources(docs).collect()
    assert Counter((r.doc_id, r.size) for r in mixed) == Counter((r[0], n) for r, n in zip(rows, sizes))
    totals: dict = {}
    for (_, _, source), n in zip(rows, sizes):
        totals[source] = totals.get(source, 0) + n
    order = sorted(totals, key=lambda s: (s is None, s))
    weight = dict(zip(order, itertools.cycle((3, 1, 2))))
    target, left, free = {}, 1.5 * sum(sizes), set(order)
    while free:  # hand the budget out by weight, again and again without the sources that are full
        level = left / sum(weight[s] for s in free)
        full = {s for s in free if level * weight[s] > 2 * totals[s]}
        target |= {s: 2.0 * totals[s] if full else level * weight[s] for s in full or free}
        left -= sum(2 * totals[s] for s in full)
        free = free - full if full else set()
    for source in order:
        own = [r for r in mixed if r.source == source]
        assert all(r.source_size == totals[source] and abs(r.target - target[source]) < 1e-6 for r in own)
        assert all(r.taken in (0, r.size, 2 * r.size) for r in own)
        assert abs(sum(r.taken for r in own) - target[source]) <= max(r.size for r in own)
    again = mix_sources(docs.repartition(3)).collect()
    assert Counter(map(tuple, again)) == Counter(map(tuple, mixed))
    assert mix_sources(empty).collect() == []


def test_source_mix_over_a_tree_of_buckets(spark, monkeypatch):
    monkeypatch.setattr("tessera.llm.source_mix.BUCKET_ROWS", 50)
    monkeypatch.setattr("tessera.llm.source_mix.FAN_IN", 4)
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("w "), (F.col("id") % 40).cast("int")).alias("text"),
                                    F.concat(F.lit("s"), F.col("id") % 3).alias("source"))
    for r in mix_sources(docs).groupBy("source").agg(F.first("target").alias("target"), F.sum("taken").alias("taken")).collect():
        assert abs(r.taken - r.target) <= 40


def test_one_long_document_does_not_spoil_the_mix(spark):
    sizes = {"a": [3000] + [100] * 90, "b": [50] * 300}
    docs = spark.createDataFrame([(i, "w " * n, source) for source, all_sizes in sizes.items() for i, n in enumerate(all_sizes)],
                                 "doc_id int, text string, source string")
    for r in mix_sources(docs).groupBy("source").agg(F.first("target").alias("target"), F.sum("taken").alias("taken")).collect():
        assert abs(r.taken - r.target) <= 100


def test_settling_against_the_rest_keeps_expected_words():
    size, part, rest = 300, 0.3, 1000
    outcomes = [(p, settle_with_rest(size, part, rest, 0.3, 0.3, draw)) for p, draw in ((part, 0.1), (1 - part, 0.9))]
    for _, (new, change) in outcomes:
        assert new in (0.0, 1.0) and abs(size * (new - part) + rest * change) < 1e-9
    assert abs(sum(p * change for p, (_, change) in outcomes)) < 1e-12
    assert settle_with_rest(5000, part, rest, 0.3, 0.3, 0.5) is None


def test_host_quality(docs, rows, empty):
    got = {(r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in host_quality(docs).collect()}
    expected = set()
    for doc, text, _ in rows:
        text = text or ""
        words = WORD.findall(text)
        windows = Counter(zip(words, words[1:], words[2:]))
        inside = {j for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for j in (i, i + 1, i + 2)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        expected.add((doc, len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)),
                      len(inside), len(words) < 50 or 100 * len(inside) > 50 * len(words)))
    assert got == expected
    assert host_quality(empty).collect() == []


def test_host_quality_is_stricter_on_bad_hosts(spark):
    """Made-up hosts: one of clean texts, one with many broken ones; the same borderline text stands on both."""
    clean = " ".join(f"word{i}" for i in range(80))
    symbols = clean.replace("word1", "#word1")
    rows = [("good", clean)] * 200 + [("good", symbols)] + [("bad", clean)] * 50 + [("bad", symbols)] * 50
    docs = spark.createDataFrame([(i, text, host) for i, (host, text) in enumerate(rows)], "doc_id int, text string, source string")
    got = host_quality(docs).collect()
    assert {(r.host, r.broken, r.kept) for r in got} == {("good", 0, True), ("good", 1, True), ("bad", 0, True), ("bad", 1, False)}
    assert not any(c in " ".join(host_quality(docs)._jdf.queryExecution().executedPlan().toString().split()) for c in ("Python", "Arrow"))


def test_clean_texts_are_not_rejected_for_a_framing_line_or_their_length(spark):
    """Made-up texts: a line at top and end, long prose that uses its phrases again, and texts that do repeat themselves."""
    draw = random.Random(11)
    plain = lambda n, start=0: " ".join(f"w{start + i}" for i in range(n))
    phrases = [plain(3, 10 * i) for i in range(10_000)]
    prose = " ".join(" ".join((phrase, plain(1, 200_000 + i))) for i, phrase in enumerate(phrases + phrases[:4000]))
    line, chapter = "one short line of eight words stands here", plain(3000, 500_000)
    slogan = " ".join(f"buy it now {plain(5, 5 * i)}" for i in range(40))
    texts = {"framed": (f"{line}\n{plain(55)}\n{line}", 0), "long": (prose, 0), "slogan": (slogan, 1),
             "chapter twice": (f"{chapter} {plain(12_000)} {chapter}", 1),
             "phrases": (" ".join(draw.sample([plain(3, 10 * i) for i in range(6)] * 2 + [plain(1, 900 + i) for i in range(60)], 72)), 1)}
    docs = spark.createDataFrame([(name, text, "host") for name, (text, _) in texts.items()], "doc_id string, text string, source string")
    got = {r.doc_id: r for r in host_quality(docs).collect()}
    assert {name: r.broken for name, r in got.items()} == {name: broken for name, (_, broken) in texts.items()}
    assert all(0.2 * r.n_words < r.n_repeat_words <= 0.5 * r.n_words for r in got.values())


def test_hosts_are_compared_with_the_whole_corpus(spark):
    """Made-up hosts: ten with 15% broken texts, one with 40%, and one with a single text, which is broken."""
    clean = " ".join(f"word{i}" for i in range(80))
    broken = {f"usual{i}": (15, 100) for i in range(10)} | {"bad": (40, 100), "tiny": (1, 1)}
    docs = spark.createDataFrame([(clean.replace("word1", "#word1") if i < k else clean, host) for host, (k, n) in broken.items()
                                  for i in range(n)], "text string, source string").withColumn("doc_id", F.monotonically_increasing_id())
    got = {(r.host, r.broken, r.kept) for r in host_quality(docs).collect()}
    assert got == {(host, b, not b or host != "bad") for host in broken for b in (0, 1)} - {("tiny", 0, True)}


def test_the_worse_a_host_the_less_a_text_may_exceed_the_limits(spark):
    """Made-up hosts that fail 15%, 20% and 30% of the time, each with texts of more and more symbols."""
    clean = [f"word{i}" for i in range(100)]
    marked = lambda n: " ".join("#" + w if i < n else w for i, w in enumerate(clean))
    shares = {"better": 15, "usual": 20, "worse": 30}
    rows = [(marked(12 + i % 20 if i < 10 * share else 0), host) for host, share in shares.items() for i in range(1000)]
    docs = spark.createDataFrame(rows, "text string, source string").withColumn("doc_id", F.monotonically_increasing_id())
    got = host_quality(docs).where("broken > 0").groupBy("host").agg(
        F.max(F.when(F.col("kept"), F.col("n_symbols"))).alias("most"), F.min(F.when(~F.col("kept"), F.col("n_symbols"))).alias("least"))
    most = {r.host: r.most for r in got.collect() if r.least is None or r.least == r.most + 1}
    assert set(most) == set(shares) and most["worse"] < most["usual"] < most["better"]


def test_source_mix_returns_large_identifiers_beside_a_missing_one(spark):
    ids = [None, *(2**53 + i for i in range(1, 40, 2))]
    docs = spark.createDataFrame([(i, "one two three", "s") for i in ids], "doc_id bigint, text string, source string")
    runs = [sorted(mix_sources(docs.repartition(n)).collect(), key=str) for n in (1, 4)]
    assert runs[0] == runs[1] and {r.doc_id for r in runs[0]} == set(ids)
