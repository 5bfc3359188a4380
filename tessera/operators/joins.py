"""Joins Spark has no single operator for: as-of, time-range, salted and hot-key joins.

None of them pairs all rows of a key with each other: range conditions are
made selective with an extra equi-join column (a day bucket), and hot keys
are either salted or sent through a size-checked broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.keys import row_salt

# Largest estimated size of a side we broadcast explicitly.
BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int | None:
    """Catalyst's size estimate of ``df`` in bytes, or None when it has none."""
    try:
        stats = df._jdf.queryExecution().optimizedPlan().stats()
        return int(str(stats.sizeInBytes()))
    except Exception:
        return None


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_LIMIT_BYTES) -> DataFrame:
    """Hint a broadcast only when the optimizer's size estimate is known and below ``limit``.

    Above it, or without an estimate, the frame is returned unchanged and
    Spark (with adaptive execution) picks a shuffle join.
    """
    size = estimated_bytes(df)
    if size is not None and size <= limit:
        return F.broadcast(df)
    return df


def join_time_range(events: DataFrame, windows: DataFrame, ts: str, start: str, end: str,
                    on: Sequence[str] = (), how: str = "inner", bucket: str = "day") -> DataFrame:
    """Events inside half-open windows ``[start, end)``; a NULL end is open-ended.

    Each window is exploded to the ``bucket`` periods it covers (bounded by
    the events' time span for open ends), then joined on (keys, period) and
    filtered by the exact range, so the join never pairs all events with all
    windows of a key.
    """
    tmax = events.agg(F.max(ts)).scalar()
    upper = F.coalesce(F.col(end), tmax)
    w = (windows.withColumn("_bucket", F.explode(F.sequence(F.date_trunc(bucket, F.col(start)),
                                                      F.greatest(F.date_trunc(bucket, upper),
                                                                 F.date_trunc(bucket, F.col(start))),
                                                      F.expr(f"INTERVAL 1 {bucket.upper()}")))))
    e = events.withColumn("_bucket", F.date_trunc(bucket, F.col(ts)))
    cond = [e["_bucket"] == w["_bucket"]] + [e[k] == w[k] for k in on]
    cond.append(e[ts] >= w[start])
    cond.append(w[end].isNull() | (e[ts] < w[end]))
    joined = e.join(w, cond, how)
    return joined.drop(e["_bucket"]).drop(w["_bucket"])


def join_as_of(facts: DataFrame, versions: DataFrame, fact_key: str, dim_key: str, ts: str,
               valid_from: str, valid_to: str, bucket: str = "day") -> DataFrame:
    """Left join each fact to the version valid at its time: ``valid_from <= ts < valid_to``.

    A NULL ``valid_to`` is open-ended; facts with no valid version (or a
    NULL key) keep NULL version columns.  Each version is clipped to the time
    span of its own key's facts and exploded to the ``bucket`` periods it
    covers there, then joined on (key, bucket).  Versions of one key do not
    overlap, so the exploded rows per key are about its fact span in buckets
    plus its version count, and a frequently changing key only meets the
    versions of each fact's own period.
    """
    span = (facts.where(F.col(fact_key).isNotNull()).groupBy(F.col(fact_key).alias("_sk"))
            .agg(F.min(ts).alias("_tmin"), F.max(ts).alias("_tmax")))
    v = versions.join(span, versions[dim_key] == span["_sk"])
    lo = F.greatest(F.col(valid_from), F.col("_tmin"))
    hi = F.least(F.coalesce(F.col(valid_to), F.col("_tmax")), F.col("_tmax"))
    v = (v.where(lo <= hi)
         .withColumn("_bucket", F.explode(F.sequence(F.date_trunc(bucket, lo), F.date_trunc(bucket, hi),
                                                     F.expr(f"INTERVAL 1 {bucket.upper()}"))))
         .drop("_sk", "_tmin", "_tmax"))
    f = facts.withColumn("_bucket", F.date_trunc(bucket, F.col(ts)))
    cond = [f[fact_key] == v[dim_key], f["_bucket"] == v["_bucket"], f[ts] >= v[valid_from],
            v[valid_to].isNull() | (f[ts] < v[valid_to])]
    joined = f.join(v, cond, "left")
    return joined.drop(f["_bucket"]).drop(v["_bucket"])


def join_salted(fact: DataFrame, dim: DataFrame, key: str, salts: int = 10, how: str = "inner",
                salt_from: Sequence[str] | None = None) -> DataFrame:
    """Equi join that spreads each key over ``salts`` tasks; the result equals the plain join.

    Fact rows get a salt from a hash of their own values (deterministic, so a
    retried task computes the same salt); dimension rows are replicated once
    per salt value.
    """
    cols = list(salt_from or fact.columns)
    f = fact.withColumn("_salt", F.pmod(row_salt(*cols), F.lit(salts)).cast("int"))
    d = dim.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return f.join(d, [key, "_salt"], how).drop("_salt")


def join_hot_keys(fact: DataFrame, dim: DataFrame, key: str, hot: DataFrame, how: str = "inner",
                  rows_per_task: int = 1_000_000) -> DataFrame:
    """Equi join that spreads the rows of known hot keys over several tasks; the result equals the plain join.

    ``hot`` is a small frame of key values and their ``count`` (for example the
    top keys of a frequency check, whose limit bounds its size).  Each of them
    is split into as many parts as its count needs at ``rows_per_task``, and
    only its own dimension rows are repeated for the parts.  Both tables are
    read once.
    """
    parts = F.broadcast(hot.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.ceil(F.sum("count") / rows_per_task).cast("int").alias("_parts")))
    split = lambda df: df.join(parts, key, "left").withColumn("_parts", F.coalesce("_parts", F.lit(1)))
    f = split(fact).withColumn("_part", F.pmod(row_salt(*fact.columns), F.col("_parts")).cast("int")).drop("_parts")
    d = split(dim).withColumn("_part", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1))).drop("_parts")
    return f.join(d, [key, "_part"], how).drop("_part")


def row_index(df: DataFrame, order: Sequence[Column], name: str = "row_index") -> DataFrame:
    """A 0-based global position by ``order`` without a single-partition window.

    Rows are range-partitioned and sorted; each partition's offset is the
    count of rows in earlier partitions (a table with one row per partition).
    """
    from pyspark.sql import Window
    from tessera.session import shared_dir
    shared_dir(df.sparkSession)
    nparts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    s = (df.repartitionByRange(nparts, *order).sortWithinPartitions(*order)
         .withColumn("_mid", F.monotonically_increasing_id())).checkpoint()
    s = s.withColumn("_pid", F.shiftright("_mid", 33)).withColumn("_loc", F.col("_mid").bitwiseAND((1 << 33) - 1))
    counts = s.groupBy("_pid").agg(F.count(F.lit(1)).alias("_c"), F.min("_loc").alias("_l0"))
    offs = counts.withColumn("_off", F.coalesce(F.sum("_c").over(
        Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    # One row per partition: its size is bounded by the partition count.
    return (s.join(F.broadcast(offs), "_pid")
            .withColumn(name, F.col("_off") + F.col("_loc") - F.col("_l0"))
            .drop("_mid", "_pid", "_loc", "_c", "_l0", "_off"))
