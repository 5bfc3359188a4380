"""Aggregates beyond ``groupBy().agg()``: exact distributed percentiles and bucketing helpers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.session import shared_dir


def value_positions(df: DataFrame, group: Sequence[str], value: str, num_partitions: int | None = None) -> DataFrame:
    """One row per group and distinct value: ``_first`` (0-based position of its first row by ascending value),
    ``_count`` (its rows), ``_n`` and ``_sum`` (rows and total of the group).

    Rows with a NULL ``value`` are dropped; NULL group keys form their own
    group.  Equal values are counted first, with partial aggregation, so a value
    that most rows share is one row afterwards.  The counts are
    range-partitioned by (group, value), which spreads a large group over many
    tasks, and summed up within each partition; a table with one row per
    (group, partition) gives the counts of earlier partitions.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(*group, value).agg(F.count(F.lit(1)).alias("_count"))
    return count_positions(counts, group, value, num_partitions)


def count_positions(counts: DataFrame, group: Sequence[str], value: str, num_partitions: int | None = None) -> DataFrame:
    """``value_positions`` of rows that are counted already: one row per group and ``value``, with ``_count``."""
    spark: SparkSession = counts.sparkSession
    shared_dir(spark)
    nparts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    g = list(group)
    # Written once, so that every later use sees the same partition numbers.
    placed = (counts.repartitionByRange(nparts, *[F.col(c).asc_nulls_first() for c in g], F.col(value).asc())
              .withColumn("_part", F.spark_partition_id()).checkpoint())
    parts = placed.groupBy(*g, "_part").agg(F.sum("_count").alias("_rows"),
                                            F.sum(F.col(value).cast("double") * F.col("_count")).alias("_total"))
    whole = Window.partitionBy(*g)
    earlier = whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select(*[F.col(c).alias(f"_k{i}") for i, c in enumerate(g)], F.col("_part").alias("_kp"),
                           F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_offset"),
                           F.sum("_rows").over(whole).alias("_n"), F.sum("_total").over(whole).alias("_sum"))
    within = Window.partitionBy(*g, "_part").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    same = [F.col(c).eqNullSafe(F.col(f"_k{i}")) for i, c in enumerate(g)] + [F.col("_part") == F.col("_kp")]
    return (placed.withColumn("_before", F.coalesce(F.sum("_count").over(within), F.lit(0))).join(offsets, same)
            .select(*g, value, (F.col("_offset") + F.col("_before")).alias("_first"), "_count", "_n", "_sum"))


def exact_percentiles(df: DataFrame, group: Sequence[str], value: str, probs: dict[str, float],
                      num_partitions: int | None = None, with_mean: bool = False, accuracy: int = 10_000) -> DataFrame:
    """Exact percentiles per group with linear interpolation between closest ranks.

    The value at position ``p * (n - 1)`` of a group's ascending values,
    counting from 0, interpolated between its neighbours (pandas' default).

    A first pass brackets every wanted position of a large group between two
    values of a sketch, whose ranks are wrong by at most ``n / accuracy``.  A
    second pass counts the rows below each bracket and keeps only the few values
    inside it, so the values are not shuffled.  Groups of up to
    ``5 * accuracy`` rows are kept whole.  Returns ``group + [n] + probs``, and
    ``mean`` after ``n`` with ``with_mean``.
    """
    g = list(group)
    values = df.select(*g, F.col(value).cast("double").alias("_v")).where("_v is not null")
    # NaN is the largest value, which a sketch does not know.
    known = F.when(F.isnan("_v"), F.lit(float("inf"))).otherwise(F.col("_v"))
    wide, clip = 2 / accuracy, lambda p: min(max(p, 0.0), 1.0)
    edges = [clip(p + side) for p in probs.values() for side in (-wide, wide)]
    bounds = values.groupBy(*[F.col(c).alias(f"_b{i}") for i, c in enumerate(g)]).agg(
        F.count(F.lit(1)).alias("_all"), F.avg("_v").alias("_mean"),
        F.percentile_approx(known, edges, accuracy).alias("_edges"))
    whole = F.col("_all") <= 5 * accuracy

    entry = lambda i, v: F.struct(F.lit(i).alias("_i"), v.cast("double").alias("_v"))

    def mark(i: int, p: float) -> Column:
        """The place of a value for one percentile: NULL below the bracket, itself inside, nothing above."""
        low, high = F.col("_edges")[2 * i], F.col("_edges")[2 * i + 1]
        below = F.lit(p > wide) & (F.col("_v") < low)
        inside = F.lit(p + wide >= 1) | (F.col("_v") <= high) | (high == float("inf"))
        return F.when(below, entry(i, F.lit(None))).when(inside, entry(i, F.col("_v")))

    same = [F.col(c).eqNullSafe(F.col(f"_b{i}")) for i, c in enumerate(g)]
    joined = values.join(bounds, same) if g else values.join(F.broadcast(bounds))
    keys = [*g, "_all", "_mean", "_i"]
    # A value of a small group serves all percentiles, under the number -1.
    marks = F.when(whole, F.array(entry(-1, F.col("_v")))).otherwise(F.array_compact(F.array(*[mark(i, p) for i, p in enumerate(probs.values())])))
    counts = (joined.select(*g, "_all", "_mean", F.explode(marks).alias("_m"))
              .select(*g, "_all", "_mean", "_m.*").groupBy(*keys, "_v").agg(F.count(F.lit(1)).alias("_count")))
    # NULL sorts first, so the rows below a bracket count before the values inside.
    placed = count_positions(counts, keys, "_v", num_partitions)
    holds = lambda position: (F.col("_first") <= position) & (position < F.col("_first") + F.col("_count"))
    picks, outs = [], []
    for i, (name, p) in enumerate(probs.items()):
        position = F.lit(p) * (F.col("_all") - 1)
        for end, place in (("lo", F.floor(position)), ("hi", F.ceil(position))):
            picks.append(F.max(F.when(F.col("_i").isin(i, -1) & holds(place), F.col("_v"))).alias(f"_{end}_{name}"))
        outs.append((F.col(f"_lo_{name}") + (F.col(f"_hi_{name}") - F.col(f"_lo_{name}")) * (position - F.floor(position))).alias(name))
    return placed.groupBy(*g, "_all", "_mean").agg(*picks).select(
        *g, F.col("_all").alias("n"), *([F.col("_mean").alias("mean")] if with_mean else []), *outs)


def rank_and_cume(df: DataFrame, group: Sequence[str], value: str, rank_name: str = "pct_rank",
                  cume_name: str = "cume") -> DataFrame:
    """``percent_rank`` and ``cume_dist`` of every row by ascending ``value`` within ``group``.

    pct_rank = (r - 1) / (n - 1) with r the lowest shared rank (0 when
    n = 1); cume = rows with value <= this one / n.  Both follow from the
    value's position, so rows are only joined with ``value_positions``, and
    adaptive execution splits that join where a value is frequent.
    """
    g = list(group)
    places = value_positions(df, g, value)
    places = places.select(*[F.col(c).alias(f"_t{i}") for i, c in enumerate(g)], F.col(value).alias("_tv"),
                           "_first", "_count", "_n")
    cond = [F.col(c).eqNullSafe(F.col(f"_t{i}")) for i, c in enumerate(g)] + [F.col(value) == F.col("_tv")]
    pct = F.when(F.col("_n") == 1, F.lit(0.0)).otherwise(F.col("_first") / (F.col("_n") - 1))
    cume = (F.col("_first") + F.col("_count")) / F.col("_n")
    return df.join(places, cond).select(*df.columns, pct.cast("double").alias(rank_name), cume.cast("double").alias(cume_name))


def range_bucket(c: Column, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Label of the half-open range ``[edges[i], edges[i+1])`` holding ``c``; the last range is open."""
    expr = None
    for i, label in enumerate(labels):
        lo = edges[i]
        hi = edges[i + 1] if i + 1 < len(edges) else None
        cond = (c >= lo) if hi is None else ((c >= lo) & (c < hi))
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def value_shares(df: DataFrame, col: str, count_name: str = "count", pct_name: str = "pct",
                 scale: int = 2) -> DataFrame:
    """Count and percentage share of each non-NULL value, rounded half up to ``scale`` decimals.

    The total is a scalar subquery over the grouped counts, evaluated once.
    """
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias(count_name))
    total = counts.agg(F.sum(count_name)).scalar()
    pct = F.round(F.col(count_name).cast("decimal(20,0)") * 100 / total.cast("decimal(20,0)"), scale)
    return counts.withColumn(pct_name, pct.cast(f"decimal({3 + scale},{scale})"))


def distribution_stats(df: DataFrame, group: Sequence[str], value: str,
                       probs: dict[str, float] | None = None) -> DataFrame:
    """Per group: n, mean, exact percentiles (linear interpolation) and mode (smallest on ties).

    Count, mean and percentiles come from one ``exact_percentiles`` pass (no
    group held by one task); the mode is a hash aggregate with partial
    reduction over (group, value) counts.
    """
    probs = probs or {"median": 0.5, "p95": 0.95, "p99": 0.99}
    g = list(group)
    vals = df.where(F.col(value).isNotNull())
    pct = exact_percentiles(vals, g, value, probs, with_mean=True)
    # Counted per value first, so no task holds all values of a group.
    counts = vals.groupBy(*g, value).agg(F.count(F.lit(1)).alias("_count"))
    modes = (counts.groupBy(*g).agg(F.min(F.struct(-F.col("_count"), F.col(value).alias("v")))["v"].alias("mode"))
             .select(*[F.col(c).alias(f"_g{i}") for i, c in enumerate(g)], "mode"))
    cond = [F.col(c).eqNullSafe(F.col(f"_g{i}")) for i, c in enumerate(g)]
    joined = pct.join(modes, cond) if g else pct.join(modes)
    return joined.select(*g, "n", "mean", *probs.keys(), "mode")
