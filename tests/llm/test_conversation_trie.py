"""The prefix trie against a plain version, on made-up conversations with odd rows."""

from __future__ import annotations

import hashlib
import random

import tessera.llm.conversation_trie as trie
from tessera.llm.conversation_trie import conversation_trie

COLUMNS = "conv_id bigint, turn int, role string, text string, depth string, a string, n_turns string"


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members: dict[tuple, list[int]] = {}
    for conv, turns in conversations.items():
        for n in range(len(turns) + 1):
            members.setdefault(tuple(turns[:n]), []).append(conv)
    below, nodes = {}, set()
    for node in sorted(members, key=len, reverse=True):
        children = [c for c in members if len(c) == len(node) + 1 and c[:-1] == node]
        leaves = sum(below[c][0] for c in children) or 1
        saved = sum(below[c][1] for c in children) + (len(members[node]) - 1) * (len(node[-1][1]) if node else 0)
        below[node] = leaves, saved
        ends = ",".join(str(c) for c in sorted(members[node]) if len(conversations[c]) == len(node))
        nodes.add((min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]), len(children),
                   leaves, saved, hashlib.sha256(ends.encode()).hexdigest()))
    return nodes


def test_trie_equals_a_plain_one(spark, monkeypatch):
    """Shared beginnings, equal conversations, repeated turns, NULLs, a long one and one without turns."""
    monkeypatch.setattr(trie, "HOT_POINT", 0.05)
    draw = random.Random(3)
    said = [("user", "Hi"), ("assistant", "Hi"), ("user", ""), ("", "é漢"), ("user", "x" * 50_000)]
    conversations = {c: draw.choices(said, k=draw.randint(0, 5)) for c in range(-5, 90)}
    conversations |= {c: [said[0]] * 3 for c in range(90, 140)}
    conversations[140] = [said[1]] * 12
    conversations |= {150 + n: [said[0], said[3]] * (n // 2) + [said[0]] * (n % 2) for n in range(40)}  # each a turn longer than the last
    rows = [(c, i or None, role or None, text or None) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    rows.append((None, 1, "user", "belongs to no conversation"))
    turns = spark.createDataFrame([(*r, "d", "a", "n") for r in rows], COLUMNS).repartition(3)
    everyone = spark.createDataFrame([(c,) for c in conversations], "conv_id bigint")
    assert {tuple(r) for r in conversation_trie(turns, everyone).collect()} == plain_trie(conversations)


def test_turns_at_the_same_place_are_ordered_alike_on_every_run(spark):
    rows = [(1, 0, "user", "b"), (1, 0, "user", "a"), (2, 0, "user", "a"), (2, 0, "user", "b"), (2, 0, "user", "b")]
    turns = spark.createDataFrame([(*r, "", "", "") for r in rows], COLUMNS)
    found = {tuple(r)[:4] for r in conversation_trie(turns).collect()}
    # The two texts come in the same order in both conversations, wherever the repeated one stands.
    assert {(1, 0, None, 2), (1, 1, 1, 2)} <= found and len(found) in (4, 5)


def test_no_conversations(spark):
    assert conversation_trie(spark.createDataFrame([], COLUMNS)).count() == 0
