"""Relational helpers whose semantics go beyond one Spark call.

Plain selections, renames, unions and single joins are written directly with
the DataFrame API in the jobs; the helpers here pin down NULL handling,
SQL-compatible NOT IN, row alignment and similar details.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.keys import row_salt
from tessera.operators.joins import row_index


def filter_pattern(df: DataFrame, col: str, pattern: str, ignore_case: bool = False) -> DataFrame:
    """SQL LIKE match (``%`` and ``_`` wildcards), optionally case-insensitive."""
    c = F.col(col)
    return df.where(c.ilike(pattern) if ignore_case else c.like(pattern))


def filter_missing(df: DataFrame, cols: Sequence[str], missing: bool = True) -> DataFrame:
    """Rows with (or, with ``missing=False``, without) a NULL or empty value in any of ``cols``."""
    any_missing = F.lit(False)
    for c in cols:
        any_missing = any_missing | F.col(c).isNull() | (F.col(c).cast("string") == "")
    return df.where(any_missing if missing else ~any_missing)


def cast_columns(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Cast columns with ``try_cast``: text that does not convert becomes NULL instead of failing."""
    return df.select(*[F.col(c).try_cast(types[c]).alias(c) if c in types else F.col(c) for c in df.columns])


def sql_pipeline(spark: SparkSession, text: str, args: dict | None = None) -> DataFrame:
    """Run parameterised SQL (named ``:markers``; table names through ``IDENTIFIER(:t)``)."""
    return spark.sql(text, args=args or {})


def join_right_semi(left: DataFrame, right: DataFrame, on) -> DataFrame:
    """Right rows with a match in ``left``, not multiplied."""
    return right.join(left, on, "left_semi")


def join_right_anti(left: DataFrame, right: DataFrame, on) -> DataFrame:
    """Right rows with no match in ``left``."""
    return right.join(left, on, "left_anti")


def join_self(df: DataFrame, key: str, parent: str, keep: Sequence[str]) -> DataFrame:
    """Each row with its parent's ``keep`` columns (prefixed ``parent_``), NULL for roots."""
    p = df.select(F.col(key).alias("_pk"), *[F.col(c).alias(f"parent_{c}") for c in keep])
    return df.join(p, df[parent] == p["_pk"], "left").drop("_pk")


def not_in(df: DataFrame, col: str, other: DataFrame, other_col: str) -> DataFrame:
    """SQL ``col NOT IN (SELECT other_col ...)``: no rows at all when the subquery yields a NULL.

    A plain anti join, which shuffles where the subquery is large, and a
    single row that says whether the subquery is empty or yields a NULL.
    """
    values = other.select(F.col(other_col).alias("_v"))
    seen = values.agg(F.count(F.lit(1)).alias("_n"), F.count_if(F.col("_v").isNull()).alias("_nulls"))
    return (df.join(values, df[col] == F.col("_v"), "left_anti").crossJoin(F.broadcast(seen))
            .where((F.col("_n") == 0) | ((F.col("_nulls") == 0) & F.col(col).isNotNull())).drop("_n", "_nulls"))


def above_group_average(df: DataFrame, col: str, group: Sequence[str] = ()) -> DataFrame:
    """Rows whose ``col`` exceeds the average of their group (or of the whole table).

    The averages are an aggregate joined back (NULL-safe), not a window, so a
    large group is reduced in every task before the shuffle.
    """
    g = list(group)
    if not g:
        return df.where(F.col(col) > df.agg(F.avg(col)).scalar())
    avgs = df.groupBy(*g).agg(F.avg(col).alias("_avg"))
    avgs = avgs.select(*[F.col(c).alias(f"_g{i}") for i, c in enumerate(g)], "_avg")
    cond = [F.col(c).eqNullSafe(F.col(f"_g{i}")) for i, c in enumerate(g)]
    return df.join(avgs, cond).where(F.col(col) > F.col("_avg")).drop("_avg", *[f"_g{i}" for i in range(len(g))])


def join_by_position(left: DataFrame, right: DataFrame, order_left: Sequence[Column],
                     order_right: Sequence[Column], how: str = "inner") -> DataFrame:
    """Align two tables by row position in the given orders (distributed row index, then equi join)."""
    li = row_index(left, order_left, "_pos")
    ri = row_index(right, order_right, "_pos")
    return li.join(ri, "_pos", how).drop("_pos")


def top_k(df: DataFrame, order: Sequence[Column], k: int, predicate=None) -> DataFrame:
    """Best k rows after an optional filter; Spark plans ``orderBy().limit()`` as a distributed top-k."""
    if predicate is not None:
        df = df.where(predicate)
    return df.orderBy(*order).limit(k)


def slice_rows(df: DataFrame, order: Sequence[Column], offset: int, n: int) -> DataFrame:
    """Rows ``offset`` .. ``offset + n - 1`` of the ordered table (LIMIT / OFFSET)."""
    return df.orderBy(*order).offset(offset).limit(n)


def top_k_frequent(df: DataFrame, col: str, k: int) -> DataFrame:
    """The k most frequent values (ties by value), the usual check for a skewed join key."""
    return (df.groupBy(col).agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.desc("count"), F.asc_nulls_first(col)).limit(k))


def pick_within_budget(df: DataFrame, part: str, price: str, budget: float) -> DataFrame:
    """Per group, the cheapest items whose running total stays within ``budget``."""
    from tessera.operators.windows import running_sum_bucketed
    bucket = F.floor(F.log2(F.greatest(F.col(price).cast("double"), F.lit(1e-9)) + 1) * 16)
    # Equal prices are added one by one, so some of them may still fit.
    with_total = running_sum_bucketed(df.withColumn("_tie", row_salt(*df.columns)), part, bucket, price, price, "_running",
                                      rows_order=[price, "_tie"])
    return with_total.where(F.col("_running") <= budget).drop("_running", "_tie")
