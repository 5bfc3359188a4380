"""Ranked lexical search of many queries over a corpus, with integer scores that any engine can repeat.

A document's score for a query sums an impact of each query term.  The
documents are dealt over shards.  In each shard every term has an impact list,
and the Best Position Algorithm finds the shard's best documents: it reads the
lists from the top, looks up each new document in all other lists directly,
and keeps for each list the last position up to which everything has been
seen.  No unseen document can score more than the impacts at these positions
together, so a shard is done when that sum is below its k-th best score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.steps import small_batches
from tessera.llm.text_hashes import LOWER, RangeHasher, text_bytes
from tessera.sources.steps import write_step

# Postings that one shard holds, queries that visit it together, and bits of the filter on query terms (as a power of 2).
SHARD_POSTINGS, BLOCK_QUERIES, FILTER_BITS = 1_000_000, 20_000, 24
# Terms are made of ASCII letters and digits and of everything beyond ASCII.
IN_TERM = np.zeros(256, bool)
IN_TERM[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True


def count_terms(wanted: np.ndarray | None):
    """For each text the number of terms, and each distinct ``wanted`` term (by 64-bit hash) with its occurrences."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = RangeHasher()
        for batch in small_batches(batches, "text"):
            raw, starts = text_bytes(batch.column("text"))
            hasher.load(LOWER[raw])
            inside = np.concatenate([[False], IN_TERM[raw], [False]])
            cut = np.zeros(len(raw) + 1, bool)  # a text starts here, so a term may not go on
            cut[starts] = True
            begins = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
            terms = hasher.ranges(begins, np.flatnonzero(inside[:-1] & (~inside[1:] | cut)))
            text = np.searchsorted(starts, begins, side="right") - 1
            length = np.bincount(text, minlength=batch.num_rows)
            if wanted is not None:
                kept = wanted[(terms >> np.uint64(64 - FILTER_BITS)).astype(np.int64)]
                terms, text = terms[kept], text[kept]
            terms = terms.view(np.int64)
            order = np.lexsort((terms, text))
            terms, text = terms[order], text[order]
            new = np.flatnonzero(np.concatenate([[True], (terms[1:] != terms[:-1]) | (text[1:] != text[:-1])])[:len(terms)])
            edges = pa.array(np.searchsorted(text[new], np.arange(batch.num_rows + 1)), pa.int32())
            listed = lambda values: pa.ListArray.from_arrays(edges, pa.array(values, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(length, pa.int64()), listed(terms[new]), listed(np.diff(np.append(new, len(terms))))],
                names=["id", "length", "terms", "counts"])

    return run


def term_filter(terms: DataFrame) -> np.ndarray:
    """A table of fixed size that is True for the first bits of every ``term``; Spark builds it in 512 parts."""
    place = F.shiftrightunsigned("term", 64 - FILTER_BITS) + 1
    parts = terms.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    found = np.zeros(2**FILTER_BITS, bool)
    for part, bits in parts.collect():
        found[(part - 1) * 32768:part * 32768] = np.unpackbits(np.frombuffer(bits, np.uint8), bitorder="little")
    return found


class ImpactLists:
    """For each term of a shard the documents that hold it, by falling impact and by document."""

    def __init__(self, terms: np.ndarray, docs: np.ndarray, impacts: np.ndarray) -> None:
        by_doc = np.argsort(terms, kind="stable")  # postings come in the order of documents
        self.docs, self.impacts = docs[by_doc], impacts[by_doc]
        self.terms, self.starts = np.unique(terms[by_doc], return_index=True)
        self.starts = np.append(self.starts, len(terms))
        self.order = np.lexsort((-self.impacts, terms[by_doc]))
        self.places = np.empty_like(self.order)
        self.places[self.order] = np.arange(len(self.order))
        self.n_docs = int(docs.max()) + 1 if len(docs) else 0

    def search(self, terms: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents that include the ``k`` best ones, all ties with the last included, and their scores."""
        at = np.searchsorted(self.terms, terms)
        held = (at < len(self.terms)) & (weights > 0)
        held[held] = self.terms[at[held]] == terms[held]
        lists = [(self.starts[i], self.starts[i + 1], w) for i, w in zip(at[held].tolist(), weights[held].tolist())]
        scores, known = np.zeros(self.n_docs, np.int64), np.zeros(self.n_docs, bool)
        seen, best = [np.zeros(end - start, bool) for start, end, _ in lists], [0] * len(lists)
        done, depth = 0, 2 * k
        while True:
            read = [self.docs[self.order[start + done:min(start + depth, end)]] for start, end, _ in lists if start + done < end]
            if not read:
                break
            new = np.unique(np.concatenate(read))
            new = new[~known[new]]
            known[new] = True
            bound = 0
            for i, (start, end, weight) in enumerate(lists):
                place = start + np.minimum(np.searchsorted(self.docs[start:end], new), end - start - 1)
                there = self.docs[place] == new
                scores[new[there]] += weight * self.impacts[place[there]]
                seen[i][self.places[place[there]] - start] = True
                if best[i] < end - start:
                    ahead = seen[i][best[i]:]
                    best[i] = end - start if ahead.all() else best[i] + int(ahead.argmin())
                if best[i] < end - start:
                    bound += weight * int(self.impacts[self.order[start + max(best[i] - 1, 0)]])
            found = scores[known]
            if len(found) >= k and np.partition(found, len(found) - k)[len(found) - k] > bound:
                break
            done, depth = depth, 2 * depth
        docs = np.flatnonzero(known & (scores > 0))
        return docs, scores[docs]


def _search_shard(k: int, n_docs: int, n_terms: int):
    """The best documents of one shard for each query that visits it."""

    def flat(table: pa.Table, name: str) -> np.ndarray:
        return table.column(name).combine_chunks().flatten().to_numpy(zero_copy_only=False)

    def run(docs: pa.Table, queries: pa.Table) -> pa.Table:
        held = np.repeat(np.arange(docs.num_rows), docs.column("terms").combine_chunks().value_lengths().to_numpy(zero_copy_only=False))
        length = docs.column("length").to_numpy()
        norm = 75 + 25 * length * n_docs // max(n_terms, 1)
        count = flat(docs, "counts")
        lists = ImpactLists(flat(docs, "terms"), held, 1_000_000_000 * count // (1000 * count + 12 * norm[held]))
        query, row, score = [], [], []
        for i, (terms, weights) in enumerate(zip(queries.column("terms").to_pylist(), queries.column("weights").to_pylist())):
            found, scores = lists.search(np.array(terms, np.int64), np.array(weights, np.int64), k)
            if len(found) > k:  # what ties with the last one stays
                kept = scores >= np.partition(scores, len(scores) - k)[len(scores) - k]
                found, scores = found[kept], scores[kept]
            query.append(np.full(len(found), i))
            row.append(found)
            score.append(scores)
        joined = lambda parts: pa.array(np.concatenate([np.zeros(0, np.int64), *parts]), pa.int64())
        return pa.table({"query": queries.column("query").take(joined(query)), "doc_id": docs.column("id").take(joined(row)),
                         "score": joined(score)})

    return run


def search_documents(docs: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "doc_id", text_col: str = "text",
                     query_id_col: str = "item_id", query_text_col: str = "text") -> DataFrame:
    """The ``k`` best documents of each query: ``item_id, rank, doc_id, score``, equal scores by ascending ``doc_id``.

    With N documents that have a term, L terms in them, n terms in a document
    and df documents that hold a term, a term that occurs tf times adds
    ``w * ((10^9 * tf) div (1000 * tf + 12 * m))``, where
    ``w = floor(1000 * ln((2N + 2) / (2df + 1)))`` and
    ``m = 75 + (25 * n * N) div L``.  A term repeated in the query counts each
    time.  Documents without a common term are not returned, so NULL and empty
    texts match nothing.  Repeated document rows are ranked each for itself;
    repeated query rows count as one query.  Very long texts are read whole.
    An empty table gives an empty result; other columns are not read.
    """
    kind, query_kind = docs.schema[id_col].dataType.simpleString(), queries.schema[query_id_col].dataType.simpleString()
    schema = lambda of: f"id {of}, length bigint, terms array<bigint>, counts array<bigint>"
    asked = queries.select(F.struct(F.col(query_id_col).alias("item_id"), F.xxhash64(query_text_col).alias("h")).alias("id"),
                           F.col(query_text_col).alias("text")).dropDuplicates(["id"])
    asked = write_step(asked.mapInArrow(count_terms(None), schema(f"struct<item_id:{query_kind},h:bigint>"))
                       .select("id", F.explode(F.arrays_zip("terms", "counts")).alias("t"))
                       .select("id", F.col("t.terms").alias("term"), F.col("t.counts").alias("repeats")), "query-terms")
    postings = write_step(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
                          .mapInArrow(count_terms(term_filter(asked)), schema(kind)).where("length > 0"), "postings")
    n_docs, n_terms, n_postings = postings.agg(F.count(F.lit(1)), F.coalesce(F.sum("length"), F.lit(0)),
                                               F.coalesce(F.sum(F.size("terms")), F.lit(0))).first()
    held = postings.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    weight = F.floor(1000 * F.log((2 * F.lit(n_docs) + 2) / (2 * F.col("df") + 1))).cast("long")
    weighted = write_step(asked.join(held, "term").groupBy("id").agg(F.collect_list(F.struct("term", (weight * F.col("repeats")).alias("weight"))).alias("t"))
                          .select(F.col("id").alias("query"), F.col("t.term").alias("terms"), F.col("t.weight").alias("weights")), "queries")
    shards, blocks = n_postings // SHARD_POSTINGS + 1, weighted.count() // BLOCK_QUERIES + 1
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    # A shard holds a bounded number of postings and is visited by a bounded block of queries.
    dealt = (postings.where(F.size("terms") > 0).withColumn("shard", F.pmod(F.xxhash64("id", "length", "terms"), F.lit(shards)).cast("int"))
             .withColumn("block", every(blocks)))
    visits = (weighted.withColumn("block", F.pmod(F.xxhash64("query"), F.lit(blocks)).cast("int")).withColumn("shard", every(shards)))
    found = dealt.groupBy("shard", "block").cogroup(visits.groupBy("shard", "block")).applyInArrow(
        _search_shard(k, n_docs, n_terms), f"query struct<item_id:{query_kind},h:bigint>, doc_id {kind}, score bigint")
    best = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select(F.col("query.item_id").alias("item_id"), "rank", "doc_id", "score"))
