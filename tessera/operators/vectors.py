"""Arithmetic on array columns, element by element, inside generated code."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distance_to_centroid(df: DataFrame, group: str, vector: str, size: int, name: str = "distance") -> DataFrame:
    """Add the Euclidean distance of each ``vector`` of ``size`` numbers to the mean vector of its ``group``.

    The means are partial sums per element, one small row per group, however
    many vectors a group has.  Rows of a NULL group form a group; a NULL
    vector has no distance and no part in the mean.
    """
    means = df.groupBy(F.struct(group).alias("_of")).agg(F.array(*[F.avg(F.get(vector, F.lit(i))) for i in range(size)]).alias("_mean"))
    squares = F.zip_with(vector, "_mean", lambda a, b: (a - b) * (a - b))
    return (df.withColumn("_of", F.struct(group)).join(means, "_of")
            .withColumn(name, F.sqrt(F.aggregate(squares, F.lit(0.0), lambda total, x: total + x))).drop("_of", "_mean"))
