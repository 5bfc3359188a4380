"""Data quality operators: profiles, duplicates, orphans and rule-based rejects."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.aggregates import exact_percentiles


def profile(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per numeric column: count, NULL share, mean, sample deviation, min, quartiles and max (doubles).

    Columns are stacked into (column_name, value) rows and profiled per
    column; quartiles are exact (linear interpolation) and distributed.
    """
    long = df.select(*[F.col(c).cast("double").alias(c) for c in cols]).unpivot(
        [], list(cols), "column_name", "value")
    basic = long.groupBy("column_name").agg(
        F.count("value").alias("count"),
        (F.count_if(F.col("value").isNull()) / F.count(F.lit(1))).cast("double").alias("null_share"),
        F.avg("value").alias("mean"), F.stddev_samp("value").alias("stddev"),
        F.min("value").alias("min"), F.max("value").alias("max"))
    q = exact_percentiles(long, ["column_name"], "value", {"q1": 0.25, "median": 0.5, "q3": 0.75})
    return (basic.join(q.drop("n"), "column_name", "left")
            .select("column_name", "count", "null_share", "mean", "stddev", "min", "q1", "median", "q3", "max"))


def duplicate_keys(df: DataFrame, keys: Sequence[str], count_name: str = "count") -> DataFrame:
    """Key values seen more than once, with their counts."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name)).where(F.col(count_name) > 1)


def duplicate_rows(df: DataFrame, keys: Sequence[str], count_name: str = "copies") -> DataFrame:
    """Every row whose key is duplicated, with the key's count (aggregate joined back NULL-safely)."""
    dup = duplicate_keys(df, keys, count_name)
    dup = dup.select(*[F.col(k).alias(f"_d{i}") for i, k in enumerate(keys)], count_name)
    cond = [F.col(k).eqNullSafe(F.col(f"_d{i}")) for i, k in enumerate(keys)]
    return df.join(dup, cond).drop(*[f"_d{i}" for i in range(len(keys))])


def orphan_check(child: DataFrame, parent: DataFrame, key: str, parent_key: str | None = None) -> DataFrame:
    """Child rows whose foreign key has no parent row (NULL keys are orphans too)."""
    pk = parent.select(F.col(parent_key or key).alias("_pk")).distinct()
    return child.join(pk, child[key] == pk["_pk"], "left_anti")


def split_rejects(df: DataFrame, rules: Sequence[tuple[str, object]]) -> tuple[DataFrame, DataFrame]:
    """Valid rows and rejected rows with every broken rule (``reasons``), in rule order."""
    reasons = F.array_compact(F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules]))
    checked = df.withColumn("reasons", reasons)
    return (checked.where(F.size("reasons") == 0).drop("reasons"), checked.where(F.size("reasons") > 0))
