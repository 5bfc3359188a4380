"""Tables whose partitions are replaced as complete versions, while readers stay on the version they started with.

The rows of every version lie in a folder of their own beside the older ones.
A small log names the versions that are complete; it is written after the
rows, so a reader sees all of a new version or none of it, and what a failed
run left behind is never read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LOG = "dt date, version int, published_on date, load string, row_count bigint, new_rows bigint"


def published_versions(spark: SparkSession, target: str) -> DataFrame:
    """The log of complete versions, one row each; empty before the first publication."""
    path = f"{target}/log"
    try:
        return spark.read.schema(LOG).parquet(path)
    except Exception as missing:
        if "PATH_NOT_FOUND" not in str(missing):
            raise
        return spark.createDataFrame([], LOG)


def publish_days(rows: DataFrame, target: str) -> DataFrame:
    """Publish each day of ``rows`` anew for every arrival date that brought rows of it; returns the log of all versions.

    ``rows`` has the columns ``dt`` (the day a row belongs to) and ``arrived``
    (the date it came in).  The version published on a date holds all rows of
    the day that had arrived by then.  Dates up to the last published one are
    done, so a daily run writes one version of the days it touches, and the
    first run catches up with the whole past in one pass.
    """
    spark = rows.sparkSession
    log = published_versions(spark, target)
    last = log.agg(F.max("published_on")).first()[0]
    before = log.groupBy("dt").agg(F.max("version").alias("before"))
    arrivals = rows.select("dt", F.col("arrived").alias("published_on")).distinct()
    if last:
        arrivals = arrivals.where(F.col("published_on") > F.lit(last))
    # A day has at most one version for each date, so its versions are numbered in one small window.
    pending = (arrivals.join(before, "dt", "left").withColumn(
        "version", (F.coalesce("before", F.lit(0)) + F.expr("row_number() OVER (PARTITION BY dt ORDER BY published_on)")).cast("int"))
        .select("dt", "version", "published_on"))
    if pending.isEmpty():
        return log
    load = uuid.uuid4().hex
    folder = f"{target}/rows/load={load}"
    (rows.join(pending, "dt").where(F.col("arrived") <= F.col("published_on"))
     .write.partitionBy("dt", "version").parquet(folder))
    written = spark.read.schema(", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
                                + ", version int, published_on date").parquet(folder)
    (written.groupBy("dt", "version", "published_on")
     .agg(F.count(F.lit(1)).alias("row_count"), F.count_if(F.col("arrived") == F.col("published_on")).alias("new_rows"))
     .withColumn("load", F.lit(load)).select("dt", "version", "published_on", "load", "row_count", "new_rows")
     .coalesce(1).write.mode("append").parquet(f"{target}/log"))
    return published_versions(spark, target)


def read_versions(spark: SparkSession, target: str, schema: str, log: DataFrame) -> DataFrame:
    """The rows of the versions in ``log``, with ``dt`` and ``version``; ``schema`` lists the rows' own columns."""
    stored = spark.read.schema(f"{schema}, dt date, version int, load string").parquet(f"{target}/rows")
    # The log has one row for each day and version; its keys also select the folders that are read.
    return stored.join(F.broadcast(log.select("dt", "version", "load")), ["dt", "version", "load"], "left_semi").drop("load")


def read_days(spark: SparkSession, target: str, schema: str, as_of: str | None = None) -> DataFrame:
    """The rows of the newest version of every day, or of the newest one published by the date ``as_of``.

    The versions are chosen when this is called: later publications do not
    change what the result returns.  ``schema`` lists the columns of the rows.
    """
    log = published_versions(spark, target)
    if as_of:
        log = log.where(F.col("published_on") <= F.lit(as_of).cast("date"))
    newest = log.groupBy("dt").agg(F.max(F.struct("version", "load")).alias("v")).select("dt", "v.*")
    return read_versions(spark, target, schema, newest).drop("version")
