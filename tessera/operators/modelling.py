"""Dimensional modelling operators: calendars, dimensions with stable keys, junk dimensions,
factless facts, periodic snapshots and drill-across comparisons."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.keys import stable_key


def build_dim_date(days: DataFrame) -> DataFrame:
    """Calendar attributes for a column ``full_date``: yyyyMMdd key, day, month, names, year."""
    d = F.col("full_date")
    return days.select(
        (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int").alias("date_key"),
        d, F.dayofmonth(d).alias("day"), F.month(d).alias("month"),
        F.date_format(d, "MMMM").alias("month_name"), F.year(d).alias("year"),
        F.date_format(d, "EEEE").alias("weekday"))


def calendar(lo: Column, hi: Column, spark) -> DataFrame:
    """Every day from ``lo`` to ``hi`` (scalar columns, e.g. scalar subqueries) with calendar attributes."""
    days = spark.range(1).select(F.explode(F.sequence(lo, hi, F.expr("INTERVAL 1 DAY"))).alias("full_date"))
    return build_dim_date(days)


def build_dimension(df: DataFrame, natural_key: Sequence[str], attrs: Sequence[str], key_name: str) -> DataFrame:
    """Distinct natural keys with their attributes and a stable surrogate key computed from the natural key."""
    return (df.select(*natural_key, *attrs).dropDuplicates(list(natural_key))
            .withColumn(key_name, stable_key(*natural_key)))


def junk_dimension(facts: DataFrame, flags: Sequence[str], key_name: str) -> tuple[DataFrame, DataFrame]:
    """Replace flag columns by one key per flag combination; returns (facts with key, dimension)."""
    keyed = facts.withColumn(key_name, stable_key(*flags))
    dim = keyed.select(key_name, *flags).distinct()
    return keyed.drop(*flags), dim


def factless_fact(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Which key combinations occurred, without a measure."""
    return df.select(*keys).distinct()


def periodic_snapshot(movements: DataFrame, key: str, date: str, amount: str) -> DataFrame:
    """Daily balance per key from its first movement day to the last day of all movements.

    Days without movement carry the balance forward; a period's value is its
    last day's balance, never a sum of balances.
    """
    daily = movements.groupBy(key, date).agg(F.sum(amount).alias("net_amount"))
    last_day = daily.agg(F.max(date)).scalar()
    spine = (daily.groupBy(key).agg(F.min(date).alias("_first"))
             .select(key, F.explode(F.sequence("_first", last_day)).alias(date)))
    days = spine.join(daily, [key, date], "left").withColumn("net_amount", F.coalesce("net_amount", F.lit(0)))
    w = Window.partitionBy(key).orderBy(date).rowsBetween(Window.unboundedPreceding, 0)
    return days.withColumn("balance", F.sum("net_amount").over(w))


def drill_across(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Compare two aggregated facts through shared dimension columns; missing measures are 0."""
    j = left.join(right, list(on), "full_outer")
    measures = [c for c in j.columns if c not in on]
    return j.select(*on, *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in measures])


def ratio_metric(df: DataFrame, keys: Sequence[str], num: Column, den: Column, name: str) -> DataFrame:
    """A non-additive rate computed from summed components: sum(num) / sum(den), NULL when the sum is 0."""
    return (df.groupBy(*keys).agg(F.sum(num).alias("_n"), F.sum(den).alias("_d"))
            .withColumn(name, F.try_divide(F.col("_n").cast("double"), F.col("_d").cast("double")))
            .drop("_n", "_d"))
