"""Mix sources to target weights with dependent (pivotal) rounding of copies.

Every source gets a target number of words; each of its documents should
appear ``target / source size`` times on average.  The whole part of that
number is taken as it is.  The fractions are rounded in pairs: two documents
exchange expected words until one of them is settled at zero or one extra
copy, which leaves the source's expected total unchanged.  A document much
longer than all that follow exchanges words with all of them at once, so that
no long document stays open to the end.  Buckets of documents are rounded side
by side and hand one open document each to the next level, a reduction tree
that ends with one open document per source.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.steps import WORD, shuffle_partitions
from tessera.sources.steps import write_step

# Documents that one bucket of the first level holds on average, and buckets joined by each later level.
BUCKET_ROWS, FAN_IN = 100_000, 1_000


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """``source, source_size, target`` for rows of ``source, size``.

    Sources take the ``weights`` in turn by code point order, NULL last.
    Together they get ``share`` times all words, by weight; a target stops at
    ``most`` times its source's words and the excess goes to the others by
    weight.  The windows run over one row per source.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    named = per_source.withColumn("place", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("place") % len(weights) + 1).cast("int"))
    everything = Window.partitionBy(F.lit(1))
    filled = (named.withColumn("weight", weight).withColumn("cap", F.col("source_size") * float(most))
              .withColumn("budget", F.sum("source_size").over(everything) * float(share)))
    # Sources reach their cap in the order of cap / weight; the level of the first that does not holds for the rest.
    order = Window.orderBy(F.col("cap") / F.col("weight"), "place")
    capped = F.coalesce(F.sum("cap").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    filled = filled.withColumn("level", (F.col("budget") - capped) / rest)
    fits = F.col("level") * F.col("weight") <= F.col("cap")
    level = F.min(F.when(fits, F.struct(F.col("cap") / F.col("weight"), "place", "level"))).over(everything)["level"]
    return filled.select("source", "source_size",
                         F.coalesce(F.least(F.col("cap"), level * F.col("weight")), F.col("cap")).alias("target"))


def settle_pair(size_a: int, part_a: float, size_b: int, part_b: float, draw: float) -> tuple[float, float]:
    """Move expected words between two documents until one fraction is 0 or 1.

    ``size_a * part_a + size_b * part_b`` stays as it is, and so does each
    fraction's expected value over ``draw``, a uniform number in [0, 1).
    """
    up = min(size_a * (1 - part_a), size_b * part_b)
    down = min(size_a * part_a, size_b * (1 - part_b))
    words = up if draw * (up + down) < down else -down
    a, b = part_a + words / size_a, part_b - words / size_b
    snap = lambda x: 0.0 if x < 1e-9 else 1.0 if x > 1 - 1e-9 else x
    return snap(a), snap(b)


def settle_with_rest(size: int, part: float, rest: int, low: float, high: float, draw: float) -> tuple[float, float] | None:
    """Settle a document at 0 or 1 against ``rest`` words of others: its new part, and the change of all of theirs.

    Their parts lie between ``low`` and ``high``.  None if the words do not fit
    there, since a part must stay between 0 and 1 whatever is drawn.
    """
    up, down = -size * (1 - part) / rest, size * part / rest
    if low + up <= 1e-9 or high + down >= 1 - 1e-9:
        return None
    return (1.0, up) if draw < part else (0.0, down)


def _round_buckets(last_level: bool):
    """A pass over rows sorted by (bucket, source) and falling size that leaves at most one open row of each group."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = ["doc_id", "source", "size", "part", "bucket"]
        group = held = schema = None
        held_draw = rest = shift = 0

        for batch in batches:
            done, schema = [], pa.schema([batch.schema.field(c) for c in columns])
            extra = zip(*(batch.column(c).to_pylist() for c in ["draw", "last_draw", "words", "low", "high"]))
            for row, (draw, last_draw, words, low, high) in zip(zip(*(batch.column(c).to_pylist() for c in columns)), extra):
                row = list(row)
                if (row[4], row[1]) != group:
                    if held:
                        done.append(leave(held, held_draw))
                    group, held, rest, shift = (row[4], row[1]), None, words, 0.0
                if held and held[2] > 2 * row[2]:
                    settled = settle_with_rest(held[2], held[3], rest, low + shift, high + shift, held_draw)
                    if settled:
                        held[3], shift = settled[0], shift + settled[1]
                        done.append(held)
                        held = None
                rest -= row[2]
                row[3] += shift
                if held is None:
                    held, held_draw = row, last_draw
                    continue
                held[3], row[3] = settle_pair(held[2], held[3], row[2], row[3], draw)
                done += [x for x in (held, row) if not 0 < x[3] < 1]
                if not 0 < held[3] < 1:
                    held, held_draw = (row, last_draw) if 0 < row[3] < 1 else (None, 0)
            yield table(done, schema)
        if held:
            yield table([leave(held, held_draw)], schema)

    def table(rows: list[list], schema: pa.Schema) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], field.type) for i, field in enumerate(schema)], schema=schema)

    def leave(row: list, draw: float) -> list:
        """The open row of a finished group: for the next level, or drawn if there is none."""
        if last_level:
            row[3] = float(draw < row[3])
        return row

    return run


def round_parts(parts: DataFrame) -> DataFrame:
    """Settle every fraction ``part`` of ``doc_id, source, size, part`` at 0 or 1, keeping each source's total.

    Each source's total of ``size * part`` changes by less than the size of
    one document, the last open one; large documents are settled first, so
    that this is a small one.  The draws come from hashes of the rows, so a
    rerun gives the same result however the rows are partitioned.
    """
    rows = parts.count()
    buckets = -(-rows // BUCKET_ROWS)
    kind = parts.schema["doc_id"].dataType.simpleString()
    level, settled = 0, []
    open_rows = parts.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "source", "size"), F.lit(max(buckets, 1))))
    while True:
        draw = lambda use: F.pmod(F.xxhash64("doc_id", "source", "size", F.lit(level), F.lit(use)), F.lit(1 << 30)) / float(1 << 30)
        # A bucket's rows are few, so one task can sum them up.
        group = Window.partitionBy("bucket", "source")
        ordered = (open_rows.withColumn("draw", draw("pair")).withColumn("last_draw", draw("last"))
                   .repartition(shuffle_partitions(parts), "bucket")
                   .withColumn("words", F.sum("size").over(group))
                   .withColumn("low", F.min("part").over(group)).withColumn("high", F.max("part").over(group))
                   .sortWithinPartitions("bucket", "source", F.desc("size"), "draw", "doc_id"))
        step = write_step(ordered.mapInArrow(
            _round_buckets(buckets <= 1), f"doc_id {kind}, source string, size bigint, part double, bucket bigint"),
            "mix")
        is_open = (F.col("part") > 0) & (F.col("part") < 1)
        settled.append(step.where(~is_open).select("doc_id", "source", "size", "part"))
        if buckets <= 1:
            return reduce(DataFrame.unionByName, settled)
        open_rows = step.where(is_open).withColumn("bucket", F.floor(F.col("bucket") / FAN_IN))
        buckets, level = -(-buckets // FAN_IN), level + 1


def mix_sources(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """How often each document enters the mix: ``doc_id, source, size, source_size, target, copies, taken``.

    ``size`` is the number of words (0 for NULL or blank text), ``copies`` a
    whole number up to ``ceil(most)`` and ``taken`` their product.  See
    ``source_targets`` for the targets.  NULL is a source of its own.  Repeated
    rows are drawn each for itself.  Documents without words get no copies.
    An empty table gives an empty result.
    """
    sizes = write_step(docs.select(
        F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
        F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long").alias("size")), "sizes")
    targets = write_step(source_targets(sizes, weights, share, most), "targets")
    # One row per source; Spark broadcasts it while it is small and splits skewed sources otherwise.
    times = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    planned = (sizes.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
               .withColumn("whole", F.when(F.col("size") > 0, F.floor(times + 1e-9)).otherwise(0))
               .withColumn("part", F.when(F.col("size") > 0, F.greatest(times - F.col("whole"), F.lit(0.0))).otherwise(0.0)))
    fraction = F.col("part") > 1e-9
    even = planned.where(~fraction).select("doc_id", "source", "size", F.lit(0.0).alias("part"))
    extra = round_parts(planned.where(fraction).select("doc_id", "source", "size", "part"))
    return (extra.unionByName(even)
            .join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
            .withColumn("copies", (F.when(F.col("size") > 0, F.floor(times + 1e-9)).otherwise(0) + F.col("part")).cast("long"))
            .select("doc_id", "source", "size", "source_size", "target", "copies",
                    (F.col("copies") * F.col("size")).alias("taken")))
