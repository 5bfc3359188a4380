"""Window-style operators that stay balanced when one key holds a large share of rows.

A plain ``Window.partitionBy(key)`` sends every row of a key to one task; with
a key holding a third of the data that task holds a third of the data.  The
operators here either reduce with partial aggregation (``latest_per_key``)
or split each key into time buckets and stitch the bucket edges together
(``lag_lead``), so no task ever needs a whole key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.sources.steps import write_step


def _cols(cs) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cs]


def _null_safe(df: DataFrame, key: str, bucket: Column) -> DataFrame:
    """``df`` with key and bucket as structs ``_k`` and ``_b``: a struct that holds NULL equals itself, so no row is lost."""
    return df.withColumn("_k", F.struct(F.col(key))).withColumn("_b", F.struct(bucket.alias("b")))


def split_hot_keys(df: DataFrame, key: str, rows_per_task: int) -> tuple[DataFrame, DataFrame | None]:
    """The rows of ordinary keys, which a plain window can hold, and those of keys with more than ``rows_per_task`` rows.

    The second part is None where no key has that many.  There can be no more
    such keys than the row count divided by ``rows_per_task``.  NULL is a key.
    """
    counts = df.groupBy(F.col(key).alias("_hot")).agg(F.count(F.lit(1)).alias("_n"))
    hot = write_step(counts.where(F.col("_n") > rows_per_task).select("_hot"), "hot-keys")
    if hot.isEmpty():
        return df, None
    same = F.col(key).eqNullSafe(F.col("_hot"))
    return df.join(hot, same, "left_anti"), df.join(hot, same, "left_semi")


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                   columns: Sequence[str] | None = None, newest: bool = True) -> DataFrame:
    """One row per key: the row with the greatest (or, with ``newest=False``, least) ``order`` tuple.

    Implemented as ``max(struct(order..., payload...))`` per key, a hash
    aggregate with map-side partial reduction, so a hot key is reduced in
    every task before the shuffle instead of being sorted in one task.
    Ties on the whole order tuple are broken by the payload columns, in the
    same direction.  Returns keys, order columns and payload columns.
    """
    order = list(order)
    columns = [c for c in (columns if columns is not None else df.columns) if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in order + columns])
    agg = F.max(packed) if newest else F.min(packed)
    return (df.groupBy(*keys).agg(agg.alias("_w"))
            .select(*keys, *[F.col(f"_w.{c}").alias(c) for c in order + columns]))


def lag_lead(df: DataFrame, key: str, bucket: Column | None, order: Sequence[str],
             value: str, prev_name: str, next_name: str, prev_order_name: str | None = None,
             position_name: str | None = None) -> DataFrame:
    """Previous and next ``value`` of each row within ``key`` in ``order``.

    Rows are windowed per (key, bucket), where ``bucket`` is a coarse,
    monotone function of the order (such as the hour of the event time);
    each bucket's first and last rows are collected per (key, bucket) with
    partial aggregation and linked to the neighbouring buckets by a small
    window over bucket edges.  The result equals a plain per-key lag/lead.
    ``prev_order_name`` optionally returns the previous row's first order column,
    and ``position_name`` the row's 1-based position within its key.
    Without ``bucket`` each key is one window, which takes a single shuffle
    and suits keys that one task can hold (see ``split_hot_keys``).
    """
    order_cols = list(order)
    first_col = order_cols[0]
    if bucket is None:
        w = Window.partitionBy(key).orderBy(*order_cols)
        linked = {prev_name: F.lag(value).over(w), next_name: F.lead(value).over(w)}
        if prev_order_name:
            linked[prev_order_name] = F.lag(first_col).over(w)
        if position_name:
            linked[position_name] = F.row_number().over(w)
        return df.withColumns(linked)
    b = _null_safe(df, key, bucket)
    w = Window.partitionBy("_k", "_b").orderBy(*order_cols)
    inner = (b.withColumn("_prev", F.lag(value).over(w))
             .withColumn("_prevo", F.lag(first_col).over(w))
             .withColumn("_next", F.lead(value).over(w))
             .withColumn("_rn", F.row_number().over(w))
             .withColumn("_cnt", F.count(F.lit(1)).over(Window.partitionBy("_k", "_b"))))
    edge_struct = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order_cols)],
                           F.col(value).alias("_v"))
    # Bucket edges come from the windowed rows, which are already partitioned
    # by (key, bucket): the aggregate needs no further shuffle.
    edges = (inner.where((F.col("_rn") == 1) | (F.col("_rn") == F.col("_cnt")))
             .groupBy("_k", "_b")
             .agg(F.min(edge_struct).alias("_first"), F.max(edge_struct).alias("_last"),
                  F.max("_cnt").alias("_bc")))
    ew = Window.partitionBy("_k").orderBy("_b")
    links = (edges
             .withColumn("_pb_last", F.lag("_last").over(ew))
             .withColumn("_nb_first", F.lead("_first").over(ew))
             .withColumn("_off", F.coalesce(F.sum("_bc").over(ew.rowsBetween(Window.unboundedPreceding, -1)),
                                            F.lit(0)))
             .select("_k", "_b", F.col("_pb_last._v").alias("_pb_v"), F.col("_pb_last._o0").alias("_pb_o"),
                     F.col("_nb_first._v").alias("_nb_v"), "_off"))
    j = inner.join(links, on=["_k", "_b"], how="inner")
    out = (j.withColumn(prev_name, F.when(F.col("_rn") == 1, F.col("_pb_v")).otherwise(F.col("_prev")))
           .withColumn(next_name, F.when(F.col("_rn") == F.col("_cnt"), F.col("_nb_v")).otherwise(F.col("_next"))))
    if prev_order_name:
        out = out.withColumn(prev_order_name,
                             F.when(F.col("_rn") == 1, F.col("_pb_o")).otherwise(F.col("_prevo")))
    if position_name:
        out = out.withColumn(position_name, (F.col("_off") + F.col("_rn")).cast("int"))
    return out.drop("_k", "_b", "_prev", "_prevo", "_next", "_rn", "_cnt", "_pb_v", "_pb_o", "_nb_v", "_off")


def top_n_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], n: int,
                    rank_name: str = "rank") -> DataFrame:
    """The first ``n`` rows of each group in ``order`` (``row_number``, no shared ranks).

    Spark plans ``row_number() <= n`` as a per-partition group limit before
    the window shuffle, so each task forwards at most ``n`` rows per group.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w)).where(F.col(rank_name) <= n)


def interpolate_linear(df: DataFrame, part: str, pos: str, value: str, out: str) -> DataFrame:
    """Linear fill by position within ``part``.

    Leading gaps stay NULL, trailing gaps take the last known value, and a gap
    between two known values is filled on the straight line between them.
    """
    before = Window.partitionBy(part).orderBy(pos).rowsBetween(Window.unboundedPreceding, 0)
    after = Window.partitionBy(part).orderBy(pos).rowsBetween(0, Window.unboundedFollowing)
    known_pos = F.when(F.col(value).isNotNull(), F.col(pos))
    prev_v = F.last(value, ignorenulls=True).over(before)
    prev_p = F.last(known_pos, ignorenulls=True).over(before)
    next_v = F.first(value, ignorenulls=True).over(after)
    next_p = F.first(known_pos, ignorenulls=True).over(after)
    filled = (F.when(F.col(value).isNotNull(), F.col(value))
              .when(prev_v.isNull(), F.lit(None))
              .when(next_v.isNull(), prev_v)
              .otherwise(prev_v + (next_v - prev_v) * (F.col(pos) - prev_p).cast("double")
                         / (next_p - prev_p).cast("double")))
    return df.withColumn(out, filled.cast("double"))


def row_number_bucketed(df: DataFrame, key: str, bucket: Column, order: Sequence[str], name: str) -> DataFrame:
    """1-based position of each row within ``key`` in ``order``, computed per (key, bucket).

    ``bucket`` must be monotone in the order.  Each row's position is its
    position in its bucket plus the row counts of the key's earlier buckets
    (a small per-bucket table), so no task sorts a whole key.
    """
    b = _null_safe(df, key, bucket)
    inner = b.withColumn("_rn", F.row_number().over(Window.partitionBy("_k", "_b").orderBy(*order)))
    counts = b.groupBy("_k", "_b").agg(F.count(F.lit(1)).alias("_c"))
    offs = counts.withColumn("_off", F.coalesce(F.sum("_c").over(
        Window.partitionBy("_k").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    return (inner.join(offs, ["_k", "_b"])
            .withColumn(name, (F.col("_off") + F.col("_rn")).cast("int"))
            .drop("_k", "_b", "_rn", "_c", "_off"))


def prev_max_bucketed(df: DataFrame, key: str, bucket: Column, order: Sequence[str], value: str,
                      name: str) -> DataFrame:
    """Largest ``value`` among the rows before each row within ``key`` in ``order`` (NULL for the first).

    Computed as max(previous rows in the same bucket, all rows of the key's
    earlier buckets); ``bucket`` must be monotone in the order.
    """
    b = _null_safe(df, key, bucket)
    w = Window.partitionBy("_k", "_b").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    inner = b.withColumn("_pm", F.max(value).over(w))
    per = b.groupBy("_k", "_b").agg(F.max(value).alias("_bm"))
    offs = per.withColumn("_prevb", F.max("_bm").over(
        Window.partitionBy("_k").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)))
    return (inner.join(offs, ["_k", "_b"])
            .withColumn(name, F.greatest("_pm", "_prevb"))
            .drop("_k", "_b", "_pm", "_bm", "_prevb"))


def running_sum_bucketed(df: DataFrame, key: str, bucket: Column | None, order_col: str, value: str,
                         name: str, rows_order: Sequence[str] | None = None) -> DataFrame:
    """Running sum of ``value`` within ``key`` up to and including rows with equal ``order_col``.

    Range-frame semantics (ties share one total); with ``rows_order`` (a
    unique order) the sum is row by row instead.  The sum runs per (key,
    bucket) and adds the totals of the key's earlier buckets; ``bucket`` must
    be monotone in the order so tied rows share a bucket.  Without ``bucket``
    each key is one window, as in ``lag_lead``.
    """
    part = Window.partitionBy(key) if bucket is None else Window.partitionBy("_k", "_b")
    if rows_order:
        w = part.orderBy(*rows_order).rowsBetween(Window.unboundedPreceding, 0)
    else:
        w = part.orderBy(order_col).rangeBetween(Window.unboundedPreceding, 0)
    if bucket is None:
        return df.withColumn(name, F.sum(value).over(w))
    b = _null_safe(df, key, bucket)
    inner = b.withColumn("_rs", F.sum(value).over(w))
    per = b.groupBy("_k", "_b").agg(F.sum(value).alias("_bt"))
    offs = per.withColumn("_before", F.sum("_bt").over(
        Window.partitionBy("_k").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)))
    return (inner.join(offs, ["_k", "_b"])
            .withColumn(name, F.col("_rs") + F.coalesce(F.col("_before"), F.lit(0)))
            .drop("_k", "_b", "_rs", "_bt", "_before"))
