"""Remove long passages that occur more than once, found with a run-length compressed index.

A byte is removed when it lies in a ``length``-byte string that also starts
somewhere else in the corpus.  An index of the whole corpus would not fit one
machine, so the strings are first dealt out by content: every string of that
length contains an anchor, the range of ``ANCHOR`` bytes in it with the
smallest hash, and equal strings have equal anchors.  Neighbouring strings
with the same anchor form one fragment of text.  Fragments whose anchor
occurs once in the corpus cannot repeat and are left out; of equal fragments
one is indexed.

Each task then concatenates its fragments, builds their Burrows-Wheeler
transform in run-length form, keeps suffix positions and common-prefix
lengths at the ends of the runs only, and streams the fragments over these
samples to get the matching statistics: for each position the length of the
longest match that starts elsewhere.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.steps import small_batches
from tessera.llm.text_hashes import RangeHasher, text_bytes
from tessera.sources.steps import write_step

ANCHOR = 32
# Bytes of a text whose anchors are computed at a time.
PIECE = 250_000


def window_anchors(hashes: np.ndarray, width: int) -> np.ndarray:
    """For each run of ``width`` neighbouring hashes the position of its smallest, the leftmost of equal ones."""
    n = len(hashes)
    ranked = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(n, dtype=np.uint64)
    blocks = np.full(-(-n // width) * width, np.uint64(2**64 - 1))
    blocks[:n] = ranked
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    last = n - width + 1
    return (np.minimum(behind[:last], ahead[width - 1:width - 1 + last]) & np.uint64(0xFFFFFFFF)).astype(np.int64)


def _fragments(length: int):
    """The fragments of each text: where they start and end, the anchor's hash and the hash of the whole fragment."""

    def pieces(batches: Iterator[pa.RecordBatch]):
        """Some whole texts, or a part of a long one that overlaps the next by a window."""
        for batch in small_batches(batches, "text", PIECE):
            raw, starts = text_bytes(batch.column("text"))
            rows = batch.column("row").to_numpy(zero_copy_only=False)
            if len(starts) > 2 or len(raw) <= 2 * PIECE:
                yield rows, raw, starts, 0
            else:
                for at in range(0, len(raw) - length + 1, PIECE):
                    part = raw[at:at + PIECE + length - 1]
                    yield rows, part, np.array([0, len(part)]), at

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = RangeHasher()
        for rows, raw, starts, shift in pieces(batches):
            if len(raw) < length:
                continue
            hasher.load(raw)
            at = np.arange(len(raw) - ANCHOR + 1)
            hashes = hasher.ranges(at, at + ANCHOR)
            anchor = window_anchors(hashes, length - ANCHOR + 1)
            text = np.searchsorted(starts, at[:len(anchor)], side="right") - 1
            inside = at[:len(anchor)] + length <= starts[text + 1]
            new = np.ones(len(anchor), bool)
            new[1:] = (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])
            first = np.flatnonzero(new & inside)
            # A fragment ends before the next one starts, or at its text's last window.
            ends = np.append(np.flatnonzero(new), len(anchor))
            last = np.minimum(ends[np.searchsorted(ends, first, side="right")] - 1, starts[text[first] + 1] - length)
            yield pa.RecordBatch.from_arrays(
                [pa.array(rows[text[first]]), pa.array(first - starts[text[first]] + shift),
                 pa.array((last - first + length).astype(np.int32)), pa.array(hashes[anchor[first]].view(np.int64)),
                 pa.array(hasher.ranges(first, last + length).view(np.int64))],
                names=["row", "start", "size", "anchor", "body"])

    return run


class RunLengthIndex:
    """Run-length form of the Burrows-Wheeler transform of a text, with samples at the ends of its runs.

    Inside a run, neighbouring suffixes are preceded by the same byte, so the
    common prefix of a suffix with its neighbour is one byte shorter than that
    of the suffix one position earlier.  Samples at the runs' ends therefore
    give all common prefixes while the text is streamed once.
    """

    def __init__(self, text: np.ndarray, least: int) -> None:
        self.size = len(text)
        order = self._suffix_order(text)
        before = np.where(order > 0, text[order - 1].astype(np.int16), -1)
        ends = np.flatnonzero(before[1:] != before[:-1])  # a run ends here, the next starts one further
        self.run_bytes = before[np.append(ends, len(order) - 1)]
        self.run_last, self.run_next = order[ends].astype(np.int64), order[ends + 1].astype(np.int64)
        del order, before
        self.shared = self._common_prefix(text, self.run_last, self.run_next, least)

    @staticmethod
    def _suffix_order(text: np.ndarray) -> np.ndarray:
        """Suffixes in sorted order, by prefix doubling from eight bytes on; only those still tied are sorted again."""
        n = len(text)
        padded = np.append(text, np.zeros(8, np.uint8))
        key = np.zeros(n, np.uint64)
        for i in range(8):
            key <<= np.uint64(8)
            key |= padded[i:n + i]
        order = np.argsort(key).astype(np.int32)
        key = key[order]
        rank = np.zeros(n + 1, np.int32)  # 0 behind the end of the text
        slots, tied, depth = np.arange(n, dtype=np.int32), order, 8
        while True:
            new = np.append(True, key[1:] != key[:-1])
            # Equal suffixes get the slot of the first of them.
            rank[tied] = slots[np.flatnonzero(new)][np.cumsum(new, dtype=np.int32) - 1] + 1
            still = ~(new & np.append(new[1:], True))
            slots, tied = slots[still], tied[still]
            if not len(slots):
                return order
            key = rank[tied].astype(np.int64)
            key *= n + 1
            key += rank[np.minimum(tied.astype(np.int64) + depth, n)]
            again = np.argsort(key)
            tied, key = tied[again], key[again]
            order[slots] = tied
            depth *= 2

    @staticmethod
    def _common_prefix(text: np.ndarray, a: np.ndarray, b: np.ndarray, least: int) -> np.ndarray:
        """Length of the common prefix of the suffixes at ``a`` and ``b``, by binary search over range hashes.

        Prefixes shorter than ``least`` count as 0.
        """
        hasher, n = RangeHasher(), len(text)
        hasher.load(text)
        out = np.zeros(len(a), np.int64)
        long = np.flatnonzero(np.maximum(a, b) + least <= n)
        long = long[text[a[long] + least - 1] == text[b[long] + least - 1]]
        long = long[hasher.ranges(a[long], a[long] + least) == hasher.ranges(b[long], b[long] + least)]
        a, b, known = a[long], b[long], np.full(len(long), least)
        step = 1 << max(int(n).bit_length() - 1, 0)
        while step:
            longer = np.flatnonzero(np.maximum(a, b) + known + step <= n)
            x, y = a[longer] + known[longer], b[longer] + known[longer]
            known[longer[hasher.ranges(x, x + step) == hasher.ranges(y, y + step)]] += step
            step >>= 1
        out[long] = known
        return out

    def matching_statistics(self) -> np.ndarray:
        """For each position the length of the longest string from there that also starts elsewhere in the text.

        Lengths below ``least`` are not exact, but stay below it.
        """
        best = np.zeros(self.size, np.int64)
        for sampled in (self.run_last, self.run_next):
            reach = np.zeros(self.size, np.int64)
            reach[sampled] = sampled + self.shared
            np.maximum(best, np.maximum.accumulate(reach) - np.arange(self.size), out=best)
        return best


def repeated_windows(fragments: list[bytes], copies: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fragments with repeated ``length``-byte strings, and where the first and the last of these start.

    ``copies`` says how often each fragment occurs; the fragments themselves differ.
    """
    sizes = np.array([len(x) for x in fragments], np.int64)
    text = np.frombuffer(b"\xff".join(fragments) + b"\xff", np.uint8)  # no UTF-8 text holds this byte
    matches = RunLengthIndex(text, length).matching_statistics()
    number = np.repeat(np.arange(len(sizes)), sizes + 1)
    offset = np.arange(len(text)) - np.repeat(np.cumsum(sizes + 1) - sizes - 1, sizes + 1)
    hit = np.flatnonzero((offset <= sizes[number] - length) & ((matches >= length) | (copies[number] > 1)))
    found, first = np.unique(number[hit], return_index=True)
    last = np.append(first[1:], len(hit)) - 1
    return found, offset[hit[first]], offset[hit[last[:len(found)]]]


def _index_blocks(length: int, block_bytes: int):
    """Index the fragments of a partition sorted by anchor, some anchors at a time."""

    def marks(rows: list[tuple]) -> pa.RecordBatch:
        anchors, bodies, copies, texts = zip(*rows)
        found, first, last = repeated_windows(list(texts), np.array(copies), length)
        return pa.RecordBatch.from_arrays(
            [pa.array([anchors[i] for i in found], pa.int64()), pa.array([bodies[i] for i in found], pa.int64()),
             pa.array(first, pa.int64()), pa.array(last, pa.int64())], names=["anchor", "body", "first", "last"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("anchor", "body", "copies", "fragment"))):
                if held and row[:2] == held[-1][:2]:  # from a repeated row, which "copies" counts already
                    continue
                if size > block_bytes and row[0] != held[-1][0]:
                    yield marks(held)
                    held, size = [], 0
                held.append(row)
                size += len(row[3])
        if held:
            yield marks(held)

    return run


def _window_hashes(length: int):
    """A hash for every window of each fragment."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = RangeHasher()
        for batch in small_batches(batches, "fragment", 200_000):
            raw, starts = text_bytes(batch.column("fragment"))
            hasher.load(raw)
            count = np.diff(starts) - length + 1
            row = np.repeat(np.arange(len(count)), count)
            offset = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
            at = starts[row] + offset
            yield pa.RecordBatch.from_arrays(
                [batch.column(c).take(pa.array(row)) for c in ("anchor", "body", "copies")]
                + [pa.array(offset), pa.array(hasher.ranges(at, at + length).view(np.int64))],
                names=["anchor", "body", "copies", "offset", "window"])

    return run


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the spans of each text and remove them."""
    for batch in small_batches(batches, "text", PIECE):
        kept, runs = [], []
        for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist()):
            raw, merged = (text or "").encode(), []
            for span in sorted((s["start"], s["end"]) for s in spans or ()):
                if merged and span[0] <= merged[-1]["end"]:
                    merged[-1]["end"] = max(merged[-1]["end"], span[1])
                else:
                    merged.append({"start": span[0], "end": span[1]})
            edges = [0, *(x for s in merged for x in (s["start"], s["end"])), len(raw)]
            kept.append(b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2])))
            runs.append(merged)
        span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(kept, pa.binary()), pa.array(runs, pa.list_(span))],
                                         names=["doc_id", "kept_bytes", "removed"])


def repeated_fragments(texts: DataFrame, length: int, block_bytes: int, hot_bytes: int) -> DataFrame:
    """``row, start, end``: the byte ranges of ``row, text`` that hold repeated windows."""
    fragments = write_step(texts.mapInArrow(
        _fragments(length), "row bigint, start bigint, size int, anchor bigint, body bigint"), "fragments")
    # Written first, so that the join can split an anchor that very many fragments share.
    twice = write_step(fragments.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("anchor"), "anchors")
    shared = write_step(fragments.join(twice, "anchor"), "shared-fragments")

    kinds = shared.groupBy("anchor", "body").agg(F.count(F.lit(1)).alias("copies"),
                                                 F.min(F.struct("row", "start", "size")).alias("sample"))
    wanted = kinds.groupBy(F.col("sample.row").alias("row")).agg(
        F.collect_list(F.struct("anchor", "body", "copies", "sample.start", "sample.size")).alias("parts"))
    # As many parts as the text has fragments at most.
    part = lambda p: F.struct(p["anchor"].alias("anchor"), p["body"].alias("body"), p["copies"].alias("copies"),
                              F.substring(F.col("raw"), (p["start"] + 1).cast("int"), p["size"]).alias("fragment"))
    pieces = (texts.join(wanted, "row").select(F.col("text").cast("binary").alias("raw"), "parts")
              .select(F.explode(F.transform("parts", part)).alias("p")).select("p.*"))

    # An anchor with more text than a task can index is compared window by window instead, spread over all tasks.
    volume = shared.select("anchor", "body", "size").distinct().groupBy("anchor").agg(F.sum("size").alias("volume"))
    hot = write_step(volume.where(F.col("volume") > hot_bytes).select("anchor"), "hot-anchors")
    marks = (pieces.join(hot, "anchor", "left_anti").repartition("anchor").sortWithinPartitions("anchor", "body")
             .mapInArrow(_index_blocks(length, block_bytes), "anchor bigint, body bigint, first bigint, last bigint"))
    if not hot.isEmpty():
        windows = pieces.join(hot, "anchor").mapInArrow(
            _window_hashes(length), "anchor bigint, body bigint, copies bigint, offset bigint, window bigint")
        again = windows.groupBy("anchor", "window").agg(F.sum("copies").alias("n")).where("n > 1").drop("n")
        marks = marks.unionByName(windows.join(again, ["anchor", "window"]).groupBy("anchor", "body")
                                  .agg(F.min("offset").alias("first"), F.max("offset").alias("last")))
    # Windows of one fragment all overlap, so together they cover one range.
    return shared.join(marks, ["anchor", "body"]).select(
        "row", (F.col("start") + F.col("first")).alias("start"), (F.col("start") + F.col("last") + length).alias("end"))


def remove_repeated_passages(docs: DataFrame, length: int = 200, id_col: str = "doc_id", text_col: str = "text",
                             block_bytes: int = 300_000, hot_bytes: int = 8_000_000) -> DataFrame:
    """One row per document: ``doc_id, kept_bytes, removed``.

    ``removed`` lists the maximal byte ranges (end exclusive) covered by
    ``length``-byte strings that start at least twice in the corpus, and
    ``kept_bytes`` holds the remaining bytes; a cut may fall inside a
    character.  Matches never cross texts.  All copies of a passage go, so the
    result does not depend on an order of documents.  A NULL text counts as
    empty; repeated rows count as copies of each other; an empty table gives
    an empty result.  Other columns of ``docs`` are not read.
    """
    row = F.xxhash64(F.col(id_col), F.col(text_col)).alias("row")
    texts = docs.select(row, F.col(text_col).alias("text"))
    spans = (repeated_fragments(texts, length, block_bytes, hot_bytes)
             .groupBy("row").agg(F.collect_set(F.struct("start", "end")).alias("spans")))
    # The identifiers join the spans first, so that the texts are shuffled once for all of this.
    named = docs.select(row, F.col(id_col).alias("doc_id")).distinct().join(spans, "row", "left")
    kind = docs.schema[id_col].dataType.simpleString()
    joined = texts.join(named, "row").select("doc_id", "text", "spans")
    return joined.mapInArrow(
        _cut, f"doc_id {kind}, kept_bytes binary, removed array<struct<start:bigint,end:bigint>>")
