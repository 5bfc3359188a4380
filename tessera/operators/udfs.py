"""User functions: a SQL function, a vectorised scalar UDF, a grouped aggregate and pandas-style code.

Built-in expressions are always preferred; these exist for logic users bring
themselves, and run through Arrow batches (never row at a time).
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf


def register_day_name_after(spark: SparkSession, name: str = "day_name_after") -> None:
    """SQL function: English weekday name of ``d`` plus ``n`` days (a temporary SQL function)."""
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(d DATE, n INT) RETURNS STRING "
              "RETURN date_format(date_add(d, n), 'EEEE')")


@pandas_udf("string")
def short_label(names: pd.Series, width: pd.Series) -> pd.Series:
    """Vectorised scalar UDF: names longer than ``width`` are cut and end with '...'."""
    w = width.fillna(10).astype(int)
    out = [n if n is None or len(n) <= k else n[: max(k - 3, 0)] + "..." for n, k in zip(names, w)]
    return pd.Series(out, dtype=object)


@pandas_udf("double")
def spread(values: pd.Series) -> float:
    """Grouped aggregate UDF: max - min of a group's values (a group must fit in memory)."""
    v = values.dropna()
    return float(v.max() - v.min()) if len(v) else float("nan")


def grouped_udaf(df: DataFrame, keys: list[str], col: str) -> DataFrame:
    """Apply the ``spread`` aggregate per group."""
    return df.groupBy(*keys).agg(spread(F.col(col)).alias(f"{col}_spread"))


def pandas_on_spark(df: DataFrame, fn) -> DataFrame:
    """Run pandas-style code on distributed data through the pandas API on Spark."""
    return fn(df.pandas_api()).to_spark()
