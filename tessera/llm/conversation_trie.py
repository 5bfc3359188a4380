"""The prefix trie of conversations: which beginnings they share, and what training on each beginning once would save.

Every distinct sequence of first turns is a node, and every node belongs to
the longest conversation that starts with it.  So a conversation has a run of
nodes of its own at its end, below the point where a longer one goes on.  The
trie is summed up by truncation peeling: conversations are cut back from their
ends to the point where they meet a longer one, hand over what was summed up
so far, and the merged ones are cut back in turn until only the root is left.
A whole run is cut at a time, so the longest conversation does not decide the
number of passes.

A turn is known by a 120-bit digest of its place, role and text, and a
beginning by the exclusive or of its turns' digests, so texts are read once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.steps import shuffle_partitions
from tessera.sources.steps import write_step

# A node where more than this share of all runs meet is joined by broadcast; there are at most 1,000 of them.
HOT_POINT = 0.001


def conversation_prefixes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """``conv_id, depth, n_turns, a, b, up_a, up_b, chars``: one row per conversation and number of first turns, 0 included.

    ``a, b`` identify the beginning and ``up_a, up_b`` the one without its
    last turn; ``chars`` is the length of the last turn's text.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    said = turns.where("conv_id is not null").select(
        "conv_id", "turn", F.char_length(text).cast("long").alias("chars"),
        F.md5(F.concat(F.char_length(role), F.lit(":"), role, text)).alias("said"))
    in_order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "said")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    placed = said.withColumn("depth", F.row_number().over(in_order))
    digest = F.md5(F.concat_ws(":", "depth", "said"))
    part = lambda start: F.conv(F.substring(digest, start, 15), 16, 10).cast("long")
    placed = placed.withColumn("own_a", part(1)).withColumn("own_b", part(17))
    begun = (placed.withColumn("a", F.bit_xor("own_a").over(so_far)).withColumn("b", F.bit_xor("own_b").over(so_far))
             .withColumn("n_turns", F.count(F.lit(1)).over(Window.partitionBy("conv_id")))
             .select("conv_id", F.col("depth").cast("long").alias("depth"), "n_turns", "a", "b",
                     F.col("a").bitwiseXOR(F.col("own_a")).alias("up_a"), F.col("b").bitwiseXOR(F.col("own_b")).alias("up_b"), "chars"))
    zero = F.lit(0).cast("long")
    lengths = turns.groupBy("conv_id").agg(F.count(F.lit(1)).alias("n"))
    roots = (conversations.select("conv_id", zero.alias("n")).unionByName(lengths).where("conv_id is not null")
             .groupBy("conv_id").agg(F.max("n").alias("n_turns"))
             .select("conv_id", zero.alias("depth"), "n_turns", *[zero.alias(c) for c in ("a", "b", "up_a", "up_b", "chars")]))
    return begun.unionByName(roots)


def _write_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the sorted identifiers of each node to comma-separated pieces; a node may have several."""
    for batch in batches:
        a, b, ids = (batch.column(c).to_pylist() for c in ("a", "b", "conv_id"))
        starts = [i for i in range(len(ids)) if not i or (a[i], b[i]) != (a[i - 1], b[i - 1])]
        pieces = [",".join(map(str, ids[i:j])) for i, j in zip(starts, starts[1:] + [len(ids)])]
        yield pa.RecordBatch.from_arrays([batch.column(c).take(pa.array(starts, pa.int64())) for c in ("a", "b", "conv_id")]
                                         + [pa.array(pieces, pa.string())], names=["a", "b", "first", "piece"])


def _digest_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest the pieces of each node, which follow each other in order; only the digest is held."""
    names, node, digest = ["a", "b", "ends_sha256"], None, None
    for batch in batches:
        done = []
        for *key, piece in zip(*(batch.column(c).to_pylist() for c in ("a", "b", "piece"))):
            if key == node:
                digest.update(b",")
            else:
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = key, hashlib.sha256()
            digest.update(piece.encode())
        yield pa.RecordBatch.from_arrays([pa.array([d[i] for d in done], t) for i, t in enumerate((pa.int64(), pa.int64(), pa.string()))],
                                         names=names)
    if node:
        yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (*node, digest.hexdigest())], names=names)


def ending_digests(prefixes: DataFrame) -> DataFrame:
    """``a, b, ends_sha256``: a digest of the ascending identifiers of the conversations that end at each node.

    Many conversations may end at one node.  Their identifiers are sorted and
    written out by all tasks; only the finished pieces of a node come together.
    """
    partitions, node = shuffle_partitions(prefixes), ["a", "b"]
    ended = prefixes.where("depth = n_turns").select(*node, "conv_id")
    pieces = (ended.repartitionByRange(partitions, *node, "conv_id").sortWithinPartitions(*node, "conv_id")
              .mapInArrow(_write_ids, "a bigint, b bigint, first bigint, piece string"))
    return (pieces.repartition(partitions, *node).sortWithinPartitions(*node, "first")
            .mapInArrow(_digest_ids, "a bigint, b bigint, ends_sha256 string"))


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node of the trie over ``turns`` (``conv_id, turn, role, text``), the textless root at depth 0 included.

    * ``conv_id``: the smallest conversation that starts with the node's turns; ``parent_conv_id``: that of the node
      without the last turn, NULL for the root.
    * ``n_convs``: conversations that start with it; ``n_children``: nodes one turn longer; ``n_leaves``: nodes of its
      subtree without children, possibly itself.
    * ``saved_tokens``: characters that need not be read again in its subtree when every node is read once.
    * ``ends_sha256``: digest of the comma-joined identifiers of the conversations that end with it.

    ``conversations`` (``conv_id``) adds conversations without turns.  Turns
    are ordered by ``turn``, NULL first, and equal ones by a digest of role and
    text; NULL roles and texts are empty; repeated rows are turns of their own.
    Rows without ``conv_id`` belong to no conversation and are left out.  Very
    long texts are only digested.  Empty tables give an empty result; other
    columns are not read.
    """
    turns = turns.select("conv_id", "turn", "role", "text")
    prefixes = write_step(conversation_prefixes(turns, conversations or turns), "prefixes")
    longest = F.max(F.struct("n_turns", (-F.col("conv_id")).alias("id")))
    nodes = write_step(
        prefixes.groupBy("a", "b").agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), longest.alias("longest"),
                                       *[F.min(c).alias(c) for c in ("depth", "up_a", "up_b", "chars")])
        .select("a", "b", "up_a", "up_b", "conv_id", "depth", "n_convs", (-F.col("longest.id")).alias("owner"),
                ((F.col("n_convs") - 1) * F.col("chars")).alias("saved"), (F.col("depth") < F.col("longest.n_turns")).cast("long").alias("goes_on")),
        "nodes")
    runs = write_step(_meeting_points(nodes), "runs")
    received = write_step(_peel(runs), "received")
    upwards = Window.partitionBy("owner").orderBy(F.desc("depth"))
    got = lambda name: F.coalesce(name, F.lit(0))
    return (nodes.join(received, ["owner", "depth"], "left")
            .join(runs.select("owner", F.col("top_depth").alias("depth"), "parent_conv_id"), ["owner", "depth"], "left")
            .withColumn("above", F.lead("conv_id").over(upwards))
            .withColumn("n_leaves", 1 + F.sum(got("leaves")).over(upwards))
            .withColumn("saved_tokens", F.sum(F.col("saved") + got("saved_below")).over(upwards))
            .join(ending_digests(prefixes), ["a", "b"], "left")
            .select("conv_id", "depth", F.coalesce("above", "parent_conv_id").alias("parent_conv_id"), "n_convs",
                    (F.col("goes_on") + got("runs")).alias("n_children"), "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256")))


def _meeting_points(nodes: DataFrame) -> DataFrame:
    """``owner, top_depth, saved, to_owner, to_depth, parent_conv_id``: each run of nodes and where it meets a longer conversation.

    A node where very many runs meet does not gather them in one task.
    """
    top = F.min(F.struct("depth", "up_a", "up_b"))
    runs = (nodes.groupBy("owner").agg(top.alias("top"), F.sum("saved").alias("saved"))
            .select("owner", F.col("top.depth").alias("top_depth"), "saved", "top.up_a", "top.up_b").where("top_depth > 0"))
    runs = write_step(runs, "run-tops")
    meeting = runs.groupBy(F.col("up_a").alias("a"), F.col("up_b").alias("b")).agg(F.count(F.lit(1)).alias("n"))
    points = write_step(nodes.join(meeting, ["a", "b"]).select(
        F.col("a").alias("up_a"), F.col("b").alias("up_b"), F.col("owner").alias("to_owner"), F.col("depth").alias("to_depth"),
        F.col("conv_id").alias("parent_conv_id"), "n"), "meeting-points")
    limit, on = HOT_POINT * runs.count(), ["up_a", "up_b"]
    marked = runs.join(F.broadcast(points.where(F.col("n") > limit)), on, "left")
    rest = runs.join(F.broadcast(points.where(F.col("n") > limit).select(*on)), on, "left_anti").join(points.where(F.col("n") <= limit), on)
    return marked.where("n is not null").unionByName(rest).drop("n", *on)


def _peel(runs: DataFrame) -> DataFrame:
    """``owner, depth, runs, leaves, saved_below``: what each node receives from the runs that meet there and all below them."""
    # A run has one leaf, its end.
    sent = runs.select("owner", F.lit(1).cast("long").alias("leaves"), "saved")
    received = runs.groupBy(F.col("to_owner").alias("owner"), F.col("to_depth").alias("depth")).agg(
        F.count(F.lit(1)).alias("runs"), F.lit(0).cast("long").alias("leaves"), F.lit(0).cast("long").alias("saved_below"))
    parts = [received]
    while not sent.isEmpty():
        met = write_step(sent.join(runs.select("owner", "to_owner", "to_depth"), "owner")
                         .groupBy(F.col("to_owner").alias("owner"), F.col("to_depth").alias("depth"))
                         .agg(F.lit(0).cast("long").alias("runs"), F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved_below")), "met")
        parts.append(met)
        # The longer conversation hands on what it received, except the one that owns the root.
        sent = met.join(runs.select("owner"), "owner", "left_semi").groupBy("owner").agg(
            F.sum("leaves").alias("leaves"), F.sum("saved_below").alias("saved"))
    return reduce(DataFrame.unionByName, parts).groupBy("owner", "depth").agg(
        *[F.sum(c).alias(c) for c in ("runs", "leaves", "saved_below")])
