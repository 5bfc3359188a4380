"""Intermediate results in the shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from tessera.session import shared_dir


def write_step(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder below ``spark.checkpoint.dir`` and read it back.

    This cuts the lineage at a table that every executor reaches, so a lost
    executor costs only its running tasks.
    """
    path = f"{shared_dir(df.sparkSession)}/steps/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
