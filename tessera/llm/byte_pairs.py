"""Byte-level BPE encoding and decoding with the ranks of an existing vocabulary.

A text is split by the vocabulary's pattern and each part is merged for
itself.  A segment tree over the part's byte positions holds in its root the
lowest rank of all neighbouring pairs, the leftmost of equal ones.  A merge
changes the pairs of two live neighbours and removes one, which are three
updates along the tree's height.  Parts of similar length are merged side by
side with numpy, one tree per row.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from tessera.llm.steps import small_batches

# The split pattern published with the vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
NONE = np.int64(1 << 60)
# Parts kept encoded between texts, and bytes of text whose parts are looked up together.
CACHED, AT_ONCE = 400_000, 500_000


class Vocabulary:
    """Token ranks, and the rank of every pair of tokens that merges into another."""

    def __init__(self, path: str) -> None:
        with open(path, "rb") as lines:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.tokens = [b""] * (max(self.ranks.values()) + 1)
        pairs = {}
        for token, rank in self.ranks.items():
            self.tokens[rank] = token
            for i in range(1, len(token)):
                left, right = self.ranks.get(token[:i]), self.ranks.get(token[i:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = rank
        self.pairs = np.array(sorted(pairs), np.int64)
        self.merged = np.array([pairs[p] for p in self.pairs.tolist()], np.int64)
        self.single = np.array([self.ranks[bytes([b])] for b in range(256)], np.int64)

    @classmethod
    def restore(cls, state: dict) -> Vocabulary:
        """The vocabulary with the given attributes, which are plain values and so can be broadcast."""
        vocabulary = cls.__new__(cls)
        vars(vocabulary).update(state)
        return vocabulary

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each merged pair, or ``NONE``; a negative token stands for no neighbour."""
        key = left << np.int64(32) | right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where((self.pairs[at] == key) & (left >= 0) & (right >= 0), self.merged[at], NONE)


def merge_parts(vocabulary: Vocabulary, parts: list[bytes], width: int) -> list[list[int]]:
    """Tokens of each part; ``width`` is a power of two that no part exceeds."""
    rows = len(parts)
    sizes = np.array([len(p) for p in parts])
    raw = np.frombuffer(b"".join(p.ljust(width, b"\0") for p in parts), np.uint8).reshape(rows, width)
    place = np.arange(width)
    live = place < sizes[:, None]
    # One more column on each side of the bytes stands for no neighbour.
    tokens = np.full((rows, width + 2), -1, np.int64)
    tokens[:, 1:-1] = np.where(live, vocabulary.single[raw], -1)
    after = np.tile(np.arange(1, width + 3), (rows, 1))
    before = np.tile(np.arange(-1, width + 1), (rows, 1))
    tree = np.full((rows, 2 * width), NONE)
    ranks = vocabulary.pair_ranks(tokens[:, 1:-1].ravel(), tokens[:, 2:].ravel()).reshape(rows, width)
    tree[:, width:] = np.where(ranks < NONE, ranks * width + place, NONE)
    level = width
    while level > 1:
        tree[:, level // 2:level] = np.minimum(tree[:, level:2 * level:2], tree[:, level + 1:2 * level:2])
        level //= 2

    def update(row: np.ndarray, at: np.ndarray, rank: np.ndarray) -> None:
        node = at - 1 + width
        tree[row, node] = np.where(rank < NONE, rank * width + at - 1, NONE)
        while node[0] > 1:
            node = node >> 1
            tree[row, node] = np.minimum(tree[row, 2 * node], tree[row, 2 * node + 1])

    open_rows = np.arange(rows)
    while len(open_rows := open_rows[tree[open_rows, 1] < NONE]):
        row, best = open_rows, tree[open_rows, 1]
        at = best % width + 1
        gone = after[row, at]
        right, left = after[row, gone], before[row, at]
        tokens[row, at], live[row, gone - 1] = best // width, False
        after[row, at], before[row, right] = right, at
        update(row, gone, np.full(len(row), NONE))
        update(row, at, vocabulary.pair_ranks(tokens[row, at], tokens[row, right]))
        has_left = left > 0
        if has_left.any():
            row, left, at = row[has_left], left[has_left], at[has_left]
            update(row, left, vocabulary.pair_ranks(tokens[row, left], tokens[row, at]))
    flat, ends = tokens[:, 1:-1][live].tolist(), np.cumsum(live.sum(axis=1)).tolist()
    return [flat[a:b] for a, b in zip([0, *ends], ends)]


class Encoder:
    """Encodes texts and remembers the parts it has met."""

    def __init__(self, vocabulary: Vocabulary, pattern: str = PATTERN) -> None:
        self.vocabulary, self.pattern = vocabulary, regex.compile(pattern)
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids, self.starts, self.counts = np.zeros(0, np.uint32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _learn(self, parts: list[str]) -> None:
        encoded, waiting = {}, {}
        for part in parts:
            raw = part.encode("utf-8", "surrogatepass")
            if (rank := self.vocabulary.ranks.get(raw)) is not None:
                encoded[part] = [rank]
            else:
                waiting.setdefault(1 << (len(raw) - 1).bit_length(), []).append((part, raw))
        for width, group in waiting.items():
            step = max(1, 500_000 // width)
            for i in range(0, len(group), step):
                some = group[i:i + step]
                encoded.update(zip((p for p, _ in some), merge_parts(self.vocabulary, [raw for _, raw in some], width)))
        counts = np.fromiter(map(len, encoded.values()), np.int64, len(encoded))
        self.known.update(zip(encoded, range(len(self.known), len(self.known) + len(encoded))))
        self.starts = np.append(self.starts, len(self.ids) + np.cumsum(counts) - counts)
        self.counts = np.append(self.counts, counts)
        self.ids = np.append(self.ids, np.fromiter((t for e in encoded.values() for t in e), np.uint32, int(counts.sum())))

    def encode_parts(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of all parts in a row, and how many each part has."""
        if len(self.known) > CACHED:
            self._forget()
        if new := set(parts) - self.known.keys():
            self._learn(sorted(new))
        kind = np.fromiter(map(self.known.__getitem__, parts), np.int64, len(parts))
        counts = self.counts[kind]
        at = np.arange(int(counts.sum())) + np.repeat(self.starts[kind] - np.cumsum(counts) + counts, counts)
        return self.ids[at], counts

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text as little-endian unsigned 32-bit integers."""
        if len(texts) == 1 and len(texts[0]) > AT_ONCE:
            parts = (m[0] for m in self.pattern.finditer(texts[0]))
            return [b"".join(self.encode_parts(some)[0].astype("<u4").tobytes()
                             for some in iter(lambda: list(islice(parts, AT_ONCE // 5)), []))]
        split = [self.pattern.findall(t) for t in texts]
        ids, counts = self.encode_parts([p for parts in split for p in parts])
        ends = np.append(0, np.cumsum(counts))[np.cumsum([0, *map(len, split)])]
        raw = ids.astype("<u4").tobytes()
        return [raw[4 * a:4 * b] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]


def vocabulary_path(folder: str | None = None) -> str:
    """The rank file in the given folder, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def encode_texts(docs: DataFrame, rank_file: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id, n_tokens, token_ids``, the ids as little-endian unsigned 32-bit integers.

    ``rank_file`` is read once where the job starts; its size bounds what each
    task receives.  A NULL text counts as empty and has no tokens; repeated
    rows are encoded each for itself; an empty table gives an empty result;
    other columns of ``docs`` are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vars(Vocabulary(rank_file or vocabulary_path())))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(Vocabulary.restore(shared.value))
        for batch in small_batches(batches, "text", AT_ONCE):
            ids = encoder.encode([t or "" for t in batch.column("text").to_pylist()])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary())],
                names=["doc_id", "n_tokens", "token_ids"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.selectExpr(f"`{id_col}` as doc_id", f"`{text_col}` as text").mapInArrow(
        run, f"doc_id {kind}, n_tokens bigint, token_ids binary")


def decode_tokens(encoded: DataFrame, rank_file: str | None = None) -> DataFrame:
    """The rows of ``encode_texts`` with ``text_bytes``, the bytes that their tokens stand for."""
    tokens = encoded.sparkSession.sparkContext.broadcast(Vocabulary(rank_file or vocabulary_path()).tokens)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = tokens.value
        for batch in small_batches(batches, "token_ids"):
            texts = [b"".join(map(known.__getitem__, np.frombuffer(ids or b"", "<u4").tolist()))
                     for ids in batch.column("token_ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())],
                                             names=[*batch.schema.names, "text_bytes"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(run, f"{fields}, text_bytes binary")
