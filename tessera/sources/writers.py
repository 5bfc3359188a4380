"""Writers: partitioned, compacted and clustered Parquet layouts.

Partitioned writes range-partition rows by (partition columns, row hash)
before writing, so each task writes one or two files of about one shuffle
partition's size and a hot partition value is spread over many tasks and
files instead of one.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.keys import row_salt


def _num_tasks(spark: SparkSession, n: int | None) -> int:
    return n or int(spark.conf.get("spark.sql.shuffle.partitions"))


def write_partitioned(df: DataFrame, path: str, cols: Sequence[str], num_tasks: int | None = None,
                      mode: str = "overwrite", dynamic: bool = True, compression: str = "snappy",
                      spread: bool = True) -> None:
    """Write Parquet partitioned by ``cols``.

    With ``dynamic`` overwrite only the partitions present in ``df`` are
    replaced, so a rerun over the same input leaves the data set unchanged
    and other partitions are kept.  With ``spread`` (the default) rows are
    range-partitioned by (partition columns, row hash) first, which costs a
    shuffle but gives files of about one shuffle partition and splits a hot
    partition value over many tasks.  Without it each scan task sorts its own
    rows by the partition columns and writes one file per value it holds: no
    shuffle, suited to input that already arrives grouped by those columns
    (compaction can merge the smaller files later).
    """
    spark = df.sparkSession
    if spread:
        salt = F.pmod(row_salt(*df.columns), F.lit(1 << 20))
        laid = (df.withColumn("_salt", salt)
                .repartitionByRange(_num_tasks(spark, num_tasks), *cols, "_salt")
                .sortWithinPartitions(*cols)
                .drop("_salt"))
    else:
        laid = df.sortWithinPartitions(*cols)
    (laid.write.mode(mode)
     .option("partitionOverwriteMode", "dynamic" if dynamic else "static")
     .option("compression", compression)
     .partitionBy(*cols).parquet(path))


def write_compacted(df: DataFrame, path: str, partition_col: str, bytes_per_row: float,
                    target_bytes: int = 256 * 1024 * 1024, compression: str = "snappy") -> int:
    """Rewrite ``df`` into as few files per partition value as ``target_bytes`` allows.

    Files per partition = ceil(rows * bytes_per_row / target_bytes).  Each row
    goes to one of its partition's files by a hash of its values, one output
    task per file, and ``maxRecordsPerFile`` caps a file at the target even
    when two files share a task.  Returns the number of files planned.
    """
    rows_per_file = max(1, int(target_bytes / max(bytes_per_row, 1e-9)))
    per_part = df.groupBy(partition_col).agg(F.count(F.lit(1)).alias("_rows"))
    files = per_part.select(F.col(partition_col).alias("_part"), F.ceil(F.col("_rows") / F.lit(rows_per_file)).alias("_files"))
    total = files.agg(F.sum("_files")).collect()[0][0] or 1
    tagged = (df.join(files, F.col(partition_col).eqNullSafe(F.col("_part"))).drop("_part")
              .withColumn("_file", F.pmod(row_salt(*df.columns), F.col("_files"))))
    out = tagged.repartition(int(total), partition_col, "_file").drop("_files", "_file")
    (out.write.mode("overwrite").option("compression", compression)
     .option("maxRecordsPerFile", rows_per_file)
     .partitionBy(partition_col).parquet(path))
    return int(total)


def zorder_key(df: DataFrame, cols: Sequence[str], bits: int = 16):
    """Morton (Z-order) key interleaving ``bits`` bits of each numeric, date or timestamp column.

    Each column is scaled onto [0, 2**bits - 1] by its minimum and maximum
    (scalar subqueries); NULL maps to 0.  Rows close in every column get close
    keys, so range-partitioning by the key clusters all columns at once.
    """
    scaled = []
    top = (1 << bits) - 1
    for c in cols:
        x = F.col(c)
        if isinstance(df.schema[c].dataType, (T.TimestampType, T.TimestampNTZType)):
            x = F.unix_micros(x.cast("timestamp"))
        elif isinstance(df.schema[c].dataType, T.DateType):
            x = F.unix_date(x)
        x = x.cast("double")
        lo = df.agg(F.min(x)).scalar()
        hi = df.agg(F.max(x)).scalar()
        span = F.when(hi > lo, hi - lo).otherwise(F.lit(1.0))
        scaled.append(F.coalesce(F.floor((x - lo) / span * top), F.lit(0)).cast("long"))
    k = len(scaled)
    key = F.lit(0).cast("long")
    for b in range(bits):
        for i, v in enumerate(scaled):
            bit = F.shiftright(v, b).bitwiseAND(F.lit(1))
            key = key.bitwiseOR(F.shiftleft(bit, b * k + i))
    return key


def write_clustered(df: DataFrame, path: str, cols: Sequence[str], num_files: int | None = None,
                    compression: str = "snappy", zorder: bool = False) -> None:
    """Write files that each hold a narrow range of ``cols`` (byte order, NULL first), sorted inside.

    Range partitioning samples the data to choose boundaries, so a hot value
    of the first column is split across files by the later columns.  With
    ``zorder`` the files are clustered on the interleaved bits of all columns
    instead, so filters on any of them can skip files.
    """
    spark = df.sparkSession
    if zorder:
        laid = (df.withColumn("_z", zorder_key(df, cols))
                .repartitionByRange(_num_tasks(spark, num_files), "_z").sortWithinPartitions("_z").drop("_z"))
    else:
        order = [F.col(c).asc_nulls_first() for c in cols]
        laid = df.repartitionByRange(_num_tasks(spark, num_files), *order).sortWithinPartitions(*order)
    laid.write.mode("overwrite").option("compression", compression).parquet(path)
