"""Read large files that each hold one JSON array, split over many tasks.

Spark's multi-line reader parses such a file in one task.  Here the file is
read as lines, which Spark splits.  A line break never stands inside a JSON
text value, so each line tells on its own by how much it opens or closes
brackets.  The sums of all earlier parts of the file then give the depth at
which a part starts.  From there each task follows its lines in order and joins
those of an element, so lines are neither sorted nor shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.sources.steps import write_step

QUOTED = r'"(?:[^"\\]|\\.)*"'


def _before(totals: DataFrame, value: str) -> DataFrame:
    """Add ``before``, the sum of ``value`` over all earlier parts of the file, to a table of one row per part."""
    earlier = Window.partitionBy("file").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return totals.withColumn("before", F.coalesce(F.sum(value).over(earlier), F.lit(0)))


def _join_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text of the elements of each part, from its lines in order.

    ``number`` counts the elements that have begun in the part.  An element
    whose lines lie in several batches or parts gives several rows, which are
    not ``whole`` and stand in the order of ``place``.
    """
    piece, depth, number, place = None, 0, 0, 0
    for batch in batches:
        pieces = batch["piece"].to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(pieces)) + 1).tolist(), len(pieces)]
        for start, end in zip(cuts, cuts[1:]):
            if start == end:
                continue
            lines = batch.slice(start, end - start)
            if pieces[start] != piece:
                piece, depth, number = pieces[start], lines["before"][0].as_py(), 0
            after = depth + np.cumsum(lines["opened"].to_numpy())
            depths = np.concatenate(([depth], after[:-1]))
            begins = (depths == 1) & lines["filled"].to_numpy(zero_copy_only=False)
            inside = (depths > 1) | begins
            begun = begins[inside]
            depth = int(after[-1])
            if not len(begun):
                continue
            firsts = np.flatnonzero(begun)
            starts = firsts if begun[0] else np.concatenate(([0], firsts))
            numbers = number + np.cumsum(begun)[starts]
            texts = pa.ListArray.from_arrays(pa.array(np.append(starts, len(begun)), pa.int32()), lines["value"].filter(pa.array(inside)))
            whole = begun[starts]
            whole[-1] = False
            yield pa.RecordBatch.from_pydict({
                "piece": pa.array(np.full(len(starts), piece)), "number": pa.array(numbers.astype("int64")),
                "place": pa.array(place + np.arange(len(starts))), "whole": pa.array(whole),
                "text": pc.binary_join(texts, "\n")})
            number, place = int(numbers[-1]), place + len(starts)


def read_json_array(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """One row per element of the JSON arrays at ``path``: ``file``, ``record_number`` and the columns of ``schema``.

    ``record_number`` counts from 1 in every file, over all elements.  Each
    file is one array of objects, and each object begins on a line of its own,
    as every indenting writer leaves it.  A field that does not fit its type
    is NULL, and an element that is no object has only NULLs.
    """
    bare = F.regexp_replace("value", QUOTED, "")
    count = lambda marks: F.length(bare) - F.length(F.translate(bare, marks, ""))
    lines = spark.read.text(path, recursiveFileLookup=True).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("part"), "value",
        (count("{[") - count("}]")).cast("long").alias("opened"))
    # One row per part of a file, whose size Spark bounds.
    parts = write_step(_before(lines.groupBy("file", "part").agg(F.sum("opened").alias("opened")), "opened").select(
        "file", "part", "before", F.monotonically_increasing_id().alias("piece")), "json-parts")
    filled = ~F.ltrim("value").rlike(r"^[\],]?\s*$")
    texts = write_step(lines.join(F.broadcast(parts), ["file", "part"]).select("piece", "before", "opened", filled.alias("filled"), "value")
                       .mapInArrow(_join_lines, "piece long, number long, place long, whole boolean, text string"), "json-elements")
    begun = parts.drop("before").join(texts.groupBy("piece").agg(F.max("number").alias("begun")), "piece", "left")
    placed = texts.join(F.broadcast(_before(begun, "begun").drop("begun")), "piece").withColumn("record_number", F.col("before") + F.col("number"))
    # Only the few elements that lie across a border are gathered.
    cut = placed.where(~F.col("whole")).groupBy("file", "record_number").agg(
        F.sort_array(F.collect_list(F.struct("part", "place", "text"))).alias("texts"))
    joined = cut.select("file", "record_number", F.array_join(F.transform("texts", lambda x: x["text"]), "\n").alias("text"))
    elements = placed.where("whole").select("file", "record_number", "text").unionByName(joined)
    element = F.from_json(F.regexp_replace("text", r",\s*$", ""), schema)
    return elements.select("file", "record_number", element.alias("_element")).select("file", "record_number", "_element.*")
