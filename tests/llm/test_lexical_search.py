"""Ranked search against a plain scan of all documents, on made-up texts with odd rows."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import tessera.llm.lexical_search as search
from tessera.llm.lexical_search import search_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
COLUMNS = "doc_id bigint, text string, id string, terms string, score string, rank string"


def terms_of(text: str | None) -> Counter:
    return Counter(TERM.findall(re.sub("[A-Z]", lambda m: m.group().lower(), text or "")))


def plain_search(docs: list[tuple], items: list[tuple], k: int) -> list[tuple]:
    known = [(i, c, sum(c.values())) for i, c in ((i, terms_of(t)) for i, t in docs) if c]
    total, df = sum(n for _, _, n in known), Counter(t for _, c, _ in known for t in c)
    found = []
    for item, text in items:
        scores = []
        for doc, counts, n in known:
            m = 75 + 25 * n * len(known) // total
            score = sum(repeats * math.floor(1000 * math.log((2 * len(known) + 2) / (2 * df[t] + 1)))
                        * (10**9 * counts[t] // (1000 * counts[t] + 12 * m)) for t, repeats in terms_of(text).items() if t in counts)
            if score > 0:
                scores.append((-score, doc))
        found += [(item, place, doc, -score) for place, (score, doc) in enumerate(sorted(scores)[:k], 1)]
    return sorted(found)


def test_search_equals_a_plain_scan(spark, monkeypatch):
    """Ties, repeated rows and queries, NULLs, texts without terms, a very long one, over several shards and query blocks."""
    draw = random.Random(5)
    words = ["".join(draw.choices("abcXYZé漢09", k=draw.randint(1, 3))) for _ in range(300)]
    text = lambda n: draw.choice([" ", ", ", "_"]).join(draw.choices(words, k=n))
    docs = [(i, text(draw.randint(1, 80))) for i in range(300)]
    docs += [(1000 + i, docs[7][1]) for i in range(30)] + [docs[3], docs[3]]
    docs += [(2000, None), (2001, ""), (2002, " _-! "), (2003, text(50_000))]
    items = [(i, text(draw.randint(1, 25))) for i in range(40)] + [(90, docs[7][1]), (91, None), (92, "?!"), (93, "unheard")]
    monkeypatch.setattr(search, "SHARD_POSTINGS", 1000)
    monkeypatch.setattr(search, "BLOCK_QUERIES", 15)
    found = search_documents(spark.createDataFrame([(*d, "i", "t", "s", "r") for d in docs], COLUMNS),
                             spark.createDataFrame(items + items[:3], "item_id int, text string"), k=7)
    assert sorted(tuple(r) for r in found.collect()) == plain_search(docs, items, 7)


def test_search_of_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a b", "", "", "", "")], COLUMNS), spark.createDataFrame([(1, "a")], "item_id int, text string")
    assert search_documents(docs.limit(0), items).count() == 0
    assert search_documents(docs, items.limit(0)).count() == 0


def test_a_search_stops_before_the_end_of_its_lists():
    """One document leads in all lists, so the first positions settle it."""
    import numpy as np
    docs = np.tile(np.arange(5000), 2)
    lists = search.ImpactLists(np.repeat([1, 2], 5000), docs, 10_000 - docs)
    found, scores = lists.search(np.array([1, 2]), np.array([1, 1]), 1)
    assert len(found) < 10 and found[scores.argmax()] == 0
