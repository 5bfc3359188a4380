"""Exact deduplication by sorting the corpus on its content.

Texts are compared after every run of white space has become one space.
Sampled splitters range-partition the rows by content, each partition is
sorted (spilling to disk where needed), equal texts then stand side by side,
and a comparison of whole neighbouring texts finds the groups.  A group of
copies may span many partitions: rows are also split by identifier, and the
groups are joined again over partition edges.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.steps import SPACE, shuffle_partitions
from tessera.sources.steps import write_step

FIRST, LAST = 1, 2


def _mark_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the runs of equal neighbouring texts; add the partition's first and last text as edge rows."""
    base = TaskContext.get().partitionId() << 40
    run, last_text, last_row = -1, None, None
    names = ["doc_id", "text_sha256", "run", "first", "edge", "edge_text"]

    def edge(row: tuple, kind: int) -> pa.RecordBatch:
        doc, sha, text, number = row
        return pa.RecordBatch.from_arrays(
            [doc, sha, pa.array([number], pa.int64()), pa.array([False]), pa.array([kind], pa.int32()),
             pa.array([text], pa.string())], names=names)

    for batch in batches:
        n = batch.num_rows
        if not n:
            continue
        text = batch.column("norm")
        new = [text[0].as_py() != last_text]
        if n > 1:
            new += pc.not_equal(text.slice(1), text.slice(0, n - 1)).to_pylist()
        runs = []
        for starts in new:
            run += starts
            runs.append(base + run)
        doc, sha = batch.column("doc_id"), batch.column("text_sha256")
        if last_row is None:
            yield edge((doc.slice(0, 1), sha.slice(0, 1), text[0].as_py(), runs[0]), FIRST)
        last_text = text[n - 1].as_py()
        last_row = (doc.slice(n - 1, 1), sha.slice(n - 1, 1), last_text, runs[-1])
        yield pa.RecordBatch.from_arrays(
            [doc, sha, pa.array(runs, pa.int64()), pa.array(new), pa.array([0] * n, pa.int32()), pa.nulls(n, pa.string())],
            names=names)
    if last_row is not None:
        yield edge(last_row, LAST)


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    ``keep_id`` is the smallest identifier among the equal texts and ``kept``
    marks its row, one in each group even if rows repeat the identifier too.
    A NULL text counts as empty; a NULL identifier is only kept where a group
    has no other.  An empty table gives an empty result; other columns of
    ``docs`` are not read.
    """
    # Splitters are short whatever the texts' length: a prefix, a hash and the identifier.
    rows = docs.select(F.col(id_col).alias("doc_id"),
                       F.regexp_replace(F.coalesce(text_col, F.lit("")), SPACE, " ").alias("norm"))
    rows = rows.select("doc_id", "norm", F.substring("norm", 1, 16).alias("head"), F.xxhash64("norm").alias("h"))
    by_id = F.col("doc_id").asc_nulls_last()
    ordered = (rows.repartitionByRange(shuffle_partitions(docs), "head", "h", by_id)
               .sortWithinPartitions("head", "h", "norm", by_id)
               .select("doc_id", "norm", F.sha2(F.col("norm").cast("binary"), 256).alias("text_sha256")))
    id_type = docs.schema[id_col].dataType.simpleString()
    marked = write_step(ordered.mapInArrow(
        _mark_runs, f"doc_id {id_type}, text_sha256 string, run bigint, first boolean, edge int, edge_text string"), "copies")

    runs = marked.where("edge = 0").groupBy("run").agg(F.min("doc_id").alias("keep_id"),
                                                       F.count(F.lit(1)).alias("group_size"))
    runs = (runs.join(_joined_runs(marked), "run", "left")
            .select("run", F.coalesce("head_run", "run").alias("head_run"), "keep_id", "group_size"))
    groups = runs.groupBy("head_run").agg(F.min("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
    members = (runs.select("run", "head_run").join(groups.where("group_size > 1"), "head_run")
               .select("run", "head_run", "keep_id", "group_size"))
    keep = F.coalesce("keep_id", "doc_id")
    return (marked.where("edge = 0").join(members, "run", "left")
            .select("doc_id", keep.alias("keep_id"), F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
                    (F.col("first") & (F.coalesce("head_run", "run") == F.col("run"))).alias("kept"), "text_sha256"))


def _joined_runs(marked: DataFrame) -> DataFrame:
    """For each run that goes on from the partition before: the run that its group starts with.

    The window runs over one row per partition, so its size is the number of
    partitions, not of documents.
    """
    pid = F.shiftright("run", 40)
    first = marked.where(F.col("edge") == FIRST).select(pid.alias("pid"), F.col("run").alias("first_run"),
                                                        F.col("edge_text").alias("first_text"))
    last = marked.where(F.col("edge") == LAST).select(pid.alias("pid"), F.col("run").alias("last_run"),
                                                      F.col("edge_text").alias("last_text"))
    order = Window.orderBy("pid")
    spans = (first.select("pid", "first_run").join(last.select("pid", "last_run"), "pid")
             .withColumn("before", F.lag("pid").over(order)))
    same = (spans.select("pid", "before").join(first.select("pid", "first_text"), "pid")
            .join(last.select(F.col("pid").alias("before"), "last_text"), "before")
            .where("first_text = last_text").select("pid", F.lit(True).alias("goes_on")))
    through = F.coalesce("goes_on", F.lit(False)) & (F.col("first_run") == F.col("last_run"))
    start = F.last(F.when(~through, F.col("last_run")), ignorenulls=True).over(
        order.rowsBetween(Window.unboundedPreceding, -1))
    return (spans.join(same, "pid", "left").withColumn("head_run", start)
            .where("goes_on").select(F.col("first_run").alias("run"), "head_run"))
