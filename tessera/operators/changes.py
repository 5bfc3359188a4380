"""Change capture and slowly changing dimensions as DataFrame transforms.

Stored Parquet tables cannot be updated in place, so every operator computes
the new state and callers write it to a new location.  Comparisons of
attribute values are NULL-safe: NULL equals NULL and differs from any value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.windows import lag_lead, prev_max_bucketed, split_hot_keys


def _differs(a_prefix: str, b_prefix: str, cols: Sequence[str]) -> Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | ~F.col(f"{a_prefix}{c}").eqNullSafe(F.col(f"{b_prefix}{c}"))
    return cond


def update_where(df: DataFrame, predicate: Column, assignments: dict[str, Column]) -> DataFrame:
    """Set ``assignments`` (column -> expression) on rows where ``predicate`` is true, in one select."""
    hit = F.coalesce(predicate, F.lit(False))
    return df.select(*[(F.when(hit, assignments[c]).otherwise(F.col(c)).alias(c) if c in assignments else F.col(c))
                       for c in df.columns])


def cdc_diff(old: DataFrame, new: DataFrame, key: str, compare: Sequence[str]) -> DataFrame:
    """Tag changed keys I (new only), D (old only) or U (both, values differ); unchanged keys are omitted.

    One full outer join with presence flags.  I and U rows carry the new
    values, D rows the old ones.
    """
    o = old.select(key, *[F.col(c).alias(f"o_{c}") for c in compare], F.lit(True).alias("_in_old"))
    n = new.select(key, *[F.col(c).alias(f"n_{c}") for c in compare], F.lit(True).alias("_in_new"))
    j = o.join(n, key, "full_outer")
    op = (F.when(F.col("_in_old").isNull(), "I")
          .when(F.col("_in_new").isNull(), "D")
          .when(_differs("o_", "n_", compare), "U"))
    vals = [F.when(F.col("_in_new").isNull(), F.col(f"o_{c}")).otherwise(F.col(f"n_{c}")).alias(c) for c in compare]
    return j.select(key, op.alias("cdc_op"), *vals).where(F.col("cdc_op").isNotNull())


def cdc_apply(old: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Remove D and U keys from ``old`` and add the I and U rows: the newer snapshot."""
    cols = old.columns
    gone = changes.where(F.col("cdc_op").isin("D", "U")).select(key)
    added = changes.where(F.col("cdc_op").isin("I", "U")).select(*cols)
    return old.join(gone, key, "left_anti").unionByName(added)


def applied_rows(feed: DataFrame, key: str, batch: str, ts: str, tie: Sequence[str]) -> DataFrame:
    """Rows that take effect when a change feed is applied batch by batch.

    Rows are applied in (batch, ts) order; a row whose ``ts`` is not later
    than every earlier row's of the same key is stale and dropped.  The kept
    rows therefore have strictly increasing ``ts`` per key, so ``ts`` alone
    orders them afterwards.  The running maximum is bucketed by batch.
    """
    marked = prev_max_bucketed(feed, key, F.col(batch), [ts, *tie], ts, "_prev_max")
    return marked.where(F.col("_prev_max").isNull() | (F.col(ts) > F.col("_prev_max"))).drop("_prev_max")


def with_previous(rows: DataFrame, key: str, ts: str, cols: Sequence[str]) -> DataFrame:
    """Attach ``prev_<c>`` (the key's previous row by ``ts``) for each of ``cols`` and ``is_first``.

    The lag runs per (key, day of ``ts``) and is stitched across days, so a
    key that changes very often is not held by one task.
    """
    packed = rows.withColumn("_vals", F.struct(*[F.col(c) for c in cols]))
    linked = lag_lead(packed, key, F.date_trunc("day", ts), [ts], "_vals", "_prev_vals", "_next_vals")
    out = linked.withColumn("is_first", F.col("_prev_vals").isNull())
    for c in cols:
        out = out.withColumn(f"prev_{c}", F.col(f"_prev_vals.{c}"))
    return out.drop("_vals", "_prev_vals", "_next_vals")


def changes_only(rows: DataFrame, key: str, ts: str, tracked: Sequence[str]) -> DataFrame:
    """Rows that insert a key or change any tracked column against the key's previous row."""
    prev = with_previous(rows, key, ts, tracked)
    changed = F.col("is_first")
    for c in tracked:
        changed = changed | ~F.col(c).eqNullSafe(F.col(f"prev_{c}"))
    return prev.where(changed)


def _linked_changes(applied: DataFrame, key: str, ts: str, tracked: Sequence[str]) -> DataFrame:
    """``version_rows`` for applied rows of keys with very many of them, window by window of a day."""
    starts = changes_only(applied, key, ts, tracked)
    previous = F.struct(*[F.col(f"prev_{c}").alias(c) for c in tracked]).alias("previous")
    return lag_lead(starts.select(key, ts, *tracked, previous), key, F.date_trunc("day", ts), [ts], ts,
                    "_prev_start", "valid_to", position_name="version").drop("_prev_start")


def version_rows(feed: DataFrame, key: str, batch: str, ts: str, tie: Sequence[str], tracked: Sequence[str],
                 rows_per_task: int = 1_000_000) -> DataFrame:
    """Every version of every key in a change feed: ``key, ts, tracked, version, previous, valid_to, latest``.

    The feed is applied as ``applied_rows`` says, and each applied row that
    differs from the one before it in a tracked column starts a version at
    ``ts``.  ``previous`` holds the tracked values of the version before (no
    values in version 1), ``latest`` those of the key's last version.  One
    shuffle and one sort of the feed give all of this; only keys with more
    than ``rows_per_task`` rows are computed in parts instead.
    """
    rows, hot = split_hot_keys(feed.select(key, *dict.fromkeys([batch, ts, *tie, *tracked])), key, rows_per_task)
    columns = [key, ts, *tracked, "version", "previous", "valid_to", "latest"]
    # Applied rows keep their order, so all windows share the sort of the first one.
    in_order = Window.partitionBy(key).orderBy(batch, ts, *tie)
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    whole = in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    values = F.struct(*tracked)
    applied = (rows.withColumn("_top", F.max(ts).over(earlier))
               .where(F.col("_top").isNull() | (F.col(ts) > F.col("_top"))))
    starts = (applied.withColumn("previous", F.lag(values).over(in_order))
              .where(F.col("previous").isNull() | (F.col("previous") != values)))
    out = (starts.withColumn("version", F.row_number().over(in_order)).withColumn("valid_to", F.lead(ts).over(in_order))
           .withColumn("latest", F.last(values).over(whole)).select(*columns))
    if hot is None:
        return out
    parts = _linked_changes(applied_rows(hot, key, batch, ts, tie), key, ts, tracked)
    latest = (parts.groupBy(F.col(key).alias("_of")).agg(F.max(F.struct(ts, *tracked)).alias("_last"))
              .select("_of", F.struct(*[F.col(f"_last.{c}").alias(c) for c in tracked]).alias("latest")))
    return out.unionByName(parts.join(latest, F.col(key).eqNullSafe(F.col("_of"))).select(*columns))


def scd2_versions(applied: DataFrame, key: str, ts: str, tracked: Sequence[str]) -> DataFrame:
    """Type 2 versions: each change opens a version; valid_to is the next version's start (NULL if open)."""
    return _linked_changes(applied, key, ts, tracked).select(
        key, "version", *tracked, F.col(ts).alias("valid_from"), "valid_to", F.col("valid_to").isNull().alias("is_current"))


def scd1_state(versions: DataFrame, key: str, ts: str, overwrite: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """Type 1 state from ``version_rows``: ``overwrite`` columns take the last values, ``keep`` columns the first;
    ``last_updated`` is the time of the last version that inserted the key or changed an overwrite column."""
    changed = F.col("version") == 1
    for c in overwrite:
        changed = changed | ~F.col(c).eqNullSafe(F.col(f"previous.{c}"))
    agg = versions.groupBy(key).agg(
        F.max(F.struct("version", *overwrite)).alias("_last"), F.min(F.struct("version", *keep)).alias("_first"),
        F.max(F.when(changed, F.col(ts))).alias("last_updated"))
    return agg.select(key, *[F.col(f"_last.{c}").alias(c) for c in overwrite],
                      *[F.col(f"_first.{c}").alias(c) for c in keep], "last_updated")
