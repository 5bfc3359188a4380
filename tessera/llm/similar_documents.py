"""Near-duplicate documents: an exact Jaccard join on word shingles by T-occurrence search.

Two documents are linked when their shingle sets are similar enough, and the
result names each document's group of linked documents.  The join has two
parts:

* A cheap, complete filter.  Similar sets must share one of their few rarest
  shingles, and this also holds within a fixed sample of all shingles.  So
  only the sampled shingles are counted over the corpus, and only documents
  that share a rare one can be linked.  They form small candidate groups.
* T-occurrence search inside each candidate group (DivideSkip): for every
  document the short inverted lists of its shingles are merged and counted,
  the long ones are probed by binary search, and the documents that reach the
  required overlap are linked.

Documents with equal sets enter the join once.  Candidate groups beyond a
size limit are cut into blocks that are searched pair by pair.  Sets are
compared by 64-bit shingle hashes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import log2

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.steps import small_batches
from tessera.llm.text_hashes import RangeHasher, mix, shingle_sets
from tessera.operators.graphs import connected_components
from tessera.operators.joins import broadcast_if_small
from tessera.sources.steps import write_step

# Shingles of a candidate group that one task searches at a time.
BLOCK_SHINGLES = 5_000_000


def prefix_size(size: int, percent: int) -> int:
    """Of the rarest shingles of a set, so many that a similar set must hold one of them."""
    return size - -(-percent * size // 100) + 1


def _sketch(words: int, percent: int):
    """Size, digest and sampled shingles of each text; ``wide`` has all shingles where the sample is too small."""
    limit = np.uint64(min(2 * (100 - percent) / 100, 1) * (2**64 - 2**12))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = RangeHasher()
        for batch in small_batches(batches, "text"):
            size, digest, keys, wide = [], [], [], []
            for shingles in shingle_sets(batch.column("text"), words, hasher):
                sample = shingles[:np.searchsorted(shingles, limit)]
                enough = len(sample) >= prefix_size(len(shingles), percent) or not len(shingles)
                size.append(len(shingles))
                digest.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None)
                keys.append(sample.view(np.int64))
                wide.append(None if enough else mix(shingles).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("row"), pa.array(size, pa.int64()), pa.array(digest, pa.binary()),
                 pa.array(keys, pa.list_(pa.int64())), pa.array(wide, pa.list_(pa.int64()))],
                names=["doc_id", "row", "n_shingles", "digest", "keys", "wide"])

    return run


class InvertedLists:
    """The members of a candidate group that hold each shingle, for T-occurrence search."""

    def __init__(self, sets: list[np.ndarray], members: np.ndarray) -> None:
        self.sets, self.sizes = sets, np.array([len(s) for s in sets], np.int64)
        self.members = members
        shingles = np.concatenate([sets[m] for m in members])
        order = np.argsort(shingles, kind="stable")  # keeps each list sorted by member
        shingles = shingles[order]
        first = np.concatenate([[True], shingles[1:] != shingles[:-1]])
        self.shingles, self.starts = shingles[first], np.append(np.flatnonzero(first), len(shingles))
        # All lists in one sorted array: an entry is the number of its list times the number of sets, plus the member.
        self.entries = np.repeat(members, self.sizes[members])[order]
        self.entries += (np.cumsum(first) - 1) * len(sets)

    def search(self, query: int, percent: int, wanted: np.ndarray) -> np.ndarray:
        """Members with ``wanted`` set that are similar to ``query``."""
        own = self.sets[query]
        at = np.searchsorted(self.shingles, own)
        at = at[(at < len(self.shingles)) & (self.shingles[np.minimum(at, len(self.shingles) - 1)] == own)]
        least = -(-percent * len(own) // 100)
        if len(at) < least:
            return at[:0]
        lengths = self.starts[at + 1] - self.starts[at]
        at = at[np.argsort(lengths, kind="stable")]
        long = min(least - 1, int(least / (0.01 * log2(lengths.max() + 1) + 1)))
        short, long_lists = at[:len(at) - long], np.sort(at[len(at) - long:])
        found = np.concatenate([self.entries[a:b] for a, b in zip(self.starts[short].tolist(), self.starts[short + 1].tolist())])
        found %= len(self.sets)
        candidates, overlap = np.unique(found[wanted[found]], return_counts=True)
        # Sets whose sizes differ too much are not similar, whatever they share.
        sizes = self.sizes[candidates]
        near = (overlap >= least - long) & (100 * np.minimum(sizes, len(own)) >= percent * np.maximum(sizes, len(own)))
        candidates, overlap, sizes = candidates[near], overlap[near], sizes[near]
        if len(candidates):
            probes = (long_lists[:, None] * len(self.sets) + candidates).ravel()
            place = np.minimum(np.searchsorted(self.entries, probes), len(self.entries) - 1)
            overlap += (self.entries[place] == probes).reshape(long, len(candidates)).sum(axis=0)
        return candidates[100 * overlap >= percent * (len(own) + sizes - overlap)]


def linked_sets(sets: list[np.ndarray], percent: int) -> list[int]:
    """For each set, the first set of its group of linked sets.

    A group is grown from one set outwards.  Sets that have been reached are
    no longer searched for, and the lists are rebuilt whenever half of their
    members are gone, so large groups of copies take few steps.
    """
    root = list(range(len(sets)))
    waiting = np.array([len(s) > 0 for s in sets])
    lists = InvertedLists(sets, np.flatnonzero(waiting)) if waiting.any() else None
    for start in range(len(sets)):
        if not waiting[start]:
            continue
        waiting[start], border = False, [start]
        while border and waiting.any():
            if 2 * waiting.sum() < len(lists.members):
                lists = InvertedLists(sets, np.flatnonzero(waiting))
            for other in lists.search(border.pop(), percent, waiting).tolist():
                waiting[other], root[other] = False, start
                border.append(other)
    return root


def _search_group(words: int, percent: int):
    def run(group: pa.Table) -> pa.Table:
        _, first = np.unique(group.column("row").to_numpy(), return_index=True)
        group = group.take(first)
        hasher = RangeHasher()
        sets = [s for part in small_batches(group.select(["text"]).to_batches(), "text")
                for s in shingle_sets(part.column("text"), words, hasher)]
        ids = group.column("doc_id")
        links = pa.table({"a": ids, "b": ids.take(pa.array(linked_sets(sets, percent)))})
        return links.filter(pa.compute.not_equal(links["a"], links["b"]))

    return run


def candidate_groups(sketches: DataFrame, percent: int) -> DataFrame:
    """``node, root``: documents that may be linked, by candidate group; documents in no group have no partner."""
    size = F.col("n_shingles")
    quota = size - F.ceil(size * percent / 100).cast("long") + 1
    keys = sketches.select("doc_id", quota.alias("quota"), F.size("keys").alias("n"), F.lit(0).alias("level"),
                           F.explode("keys").alias("key"))
    wide = sketches.where("wide is not null").select("doc_id", quota.alias("quota"), F.size("wide").alias("n"),
                                                     F.lit(1).alias("level"), F.explode("wide").alias("key"))
    # n and quota follow from the document, so they are looked up later instead of being shuffled with each key.
    rows = keys.unionByName(wide)
    shared = rows.groupBy("key").agg(F.count(F.lit(1)).alias("df")).where("df > 1")
    own = Window.partitionBy("doc_id", "level")
    rare = (rows.join(shared, "key").withColumn("place", F.row_number().over(own.orderBy("df", "key")))
            .withColumn("n_shared", F.count(F.lit(1)).over(own))
            .where("place + n - n_shared <= quota").select("doc_id", "key"))
    rare = write_step(rare, "rare")
    heads = rare.groupBy("key").agg(F.min("doc_id").alias("head"), F.max("doc_id").alias("last")).where("head <> last")
    return connected_components(rare.join(heads, "key").select(F.col("doc_id").alias("a"), F.col("head").alias("b")))


def similar_documents(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text",
                      block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id``.

    Documents are linked when ``100 * intersection >= percent * union`` of
    their sets of ``words``-word shingles; ``component_id`` is the smallest
    identifier reachable over links.  Texts that are NULL or have no words
    have an empty set and are linked with nothing.  Rows that share an
    identifier count as one document for linking and are all returned; a row
    without identifier is linked with nothing.  An empty table gives an empty
    result; other columns of ``docs`` are not read.
    """
    # Texts are searched by a hash of identifier and text, as an identifier may have several; links name identifiers.
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), F.xxhash64(id_col, text_col).alias("row"))
    kind = texts.schema["doc_id"].dataType.simpleString()
    sketches = write_step(texts.mapInArrow(
        _sketch(words, percent),
        f"doc_id {kind}, row bigint, n_shingles bigint, digest binary, keys array<bigint>, wide array<bigint>"), "sketches")
    known = sketches.where("digest is not null and doc_id is not null")
    equal = known.groupBy("digest").agg(F.min("doc_id").alias("node"), F.min("row").alias("searched"),
                                        F.count(F.lit(1)).alias("n")).where("n > 1")
    copies = write_step(known.select("doc_id", "row", "digest").join(equal, "digest").where("doc_id <> node or row <> searched")
                        .select("doc_id", "node", "row", "searched").distinct(), "equal-sets")
    single = (known.join(broadcast_if_small(copies.where("row <> searched").select("row")), "row", "left_anti")
              .select(F.col("row").alias("doc_id"), "n_shingles", "keys", "wide"))

    groups = write_step(candidate_groups(single, percent), "candidates")
    sizes = groups.join(single.select(F.col("doc_id").alias("node"), "n_shingles"), "node")
    blocks = (sizes.groupBy("root").agg(F.ceil(F.sum("n_shingles") / block_shingles).cast("long").alias("blocks")))
    placed = write_step(groups.join(blocks, "root").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks"))), "blocks")
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    parts = (texts.join(broadcast_if_small(placed), F.col("row") == F.col("node")).withColumn("other", other)
             .select("root", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "doc_id", "row", "text"))
    links = parts.groupBy("root", "i", "j").applyInArrow(_search_group(words, percent), f"a {kind}, b {kind}")
    # Documents with equal sets are linked with the first of them.
    members = write_step(connected_components(
        links.unionByName(copies.where("doc_id <> node").select(F.col("doc_id").alias("a"), F.col("node").alias("b")))), "components")
    return (sketches.select("doc_id", "n_shingles").join(members, F.col("doc_id") == F.col("node"), "left")
            .select("doc_id", "n_shingles", F.coalesce("root", "doc_id").alias("component_id")))
