"""Loading the raw tables a job reads.

Each raw table is one Parquet data set named ``<data_dir>/<name>.parquet``.
Reads are lazy: selections and filters applied later are pushed into the
Parquet scan by Catalyst (``PushedFilters`` / ``ReadSchema`` in the plan).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.session import use_utc


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table; time-zone sensitive columns are read in UTC."""
    use_utc(spark)
    return spark.read.parquet(table_path(data_dir, name))
