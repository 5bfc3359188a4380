"""File readers and loaders: CSV, JSON, ORC, text and Parquet with declared or evolving schemas.

Readers are lazy and take paths as arguments.  Schema inference costs an extra
pass over the files, so it is opt-in; without it CSV columns are strings and
are cast later with ``try_cast``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT_COLUMN = "_corrupt_record"


def read_csv(spark: SparkSession, path: str, header: bool = True, infer: bool = False) -> DataFrame:
    """CSV scan; without inference every column is a string."""
    return spark.read.option("header", header).option("inferSchema", infer).csv(path)


def read_csv_dialect(spark: SparkSession, path: str, schema: T.StructType | str, sep: str = ",",
                     quote: str = '"', escape: str = "\\", header: bool = True) -> DataFrame:
    """CSV with a custom dialect; malformed rows are kept with their raw text in ``_corrupt_record``."""
    st = schema if isinstance(schema, T.StructType) else T._parse_datatype_string(schema)
    if CORRUPT_COLUMN not in st.fieldNames():
        st = T.StructType(st.fields + [T.StructField(CORRUPT_COLUMN, T.StringType())])
    return (spark.read.schema(st).option("header", header).option("sep", sep).option("quote", quote)
            .option("escape", escape).option("mode", "PERMISSIVE")
            .option("columnNameOfCorruptRecord", CORRUPT_COLUMN).csv(path))


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """One JSON object per line (nested structs allowed)."""
    r = spark.read
    return (r.schema(schema) if schema is not None else r).json(path)


def read_json_documents(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """Pretty-printed JSON documents or top-level arrays: one row per object or array element.

    Multi-line JSON is parsed per file, so parallelism comes from the number of files.
    """
    r = spark.read.option("multiLine", True)
    return (r.schema(schema) if schema is not None else r).json(path)


def parquet_copy(spark: SparkSession, src: str, dst: str, predicate: str | None = None) -> DataFrame:
    """Copy Parquet rows matching ``predicate`` (pushed into the scan) to ``dst``; returns the copy."""
    df = spark.read.parquet(src)
    if predicate:
        df = df.where(predicate)
    df.write.mode("overwrite").parquet(dst)
    return spark.read.parquet(dst)


def read_evolved(spark: SparkSession, paths: Sequence[str], schema: T.StructType | str) -> DataFrame:
    """Parquet files written with different column sets, read by name into ``schema``.

    Missing columns are NULL and extra columns are ignored.
    """
    return spark.read.schema(schema).parquet(*paths)


def write_for_lookups(df: DataFrame, path: str, key: str) -> DataFrame:
    """Store ORC files in which a lookup by ``key`` skips most stripes; returns the stored table.

    Rows are sorted by ``key``, so few files hold a given value, and each
    stripe has a Bloom filter of its values.  A frequent value is spread over
    several files.
    """
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (df.repartitionByRange(tasks, F.col(key), F.xxhash64(*[F.col(f"`{c}`") for c in df.columns])).sortWithinPartitions(key)
     .write.mode("overwrite").option("orc.bloom.filter.columns", key).option("orc.bloom.filter.fpp", "0.01").orc(path))
    return df.sparkSession.read.schema(df.schema).orc(path)


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line, stripped of surrounding white space, with its file name."""
    return (spark.read.text(path)
            .select(F.regexp_replace("value", r"^\s+|\s+$", "").alias("line"),
                    F.col("_metadata.file_name").alias("file_name")))


def write_csv(df: DataFrame, path: str, codec: str | None = None, partition_by: Sequence[str] = (),
              n_files: int | None = None) -> None:
    """Overwrite ``path`` with CSV and a header, optionally compressed, partitioned or in ``n_files`` files."""
    out = df.repartition(n_files) if n_files else df
    w = out.write.mode("overwrite").option("header", True)
    if codec:
        w = w.option("compression", codec)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.csv(path)


def write_bucketed(df: DataFrame, table: str, key: str, buckets: int, path: str) -> DataFrame:
    """Save a table hash-bucketed and sorted by ``key``, so later joins on ``key`` skip the shuffle.

    Rows are first dealt out by ``key``, so that a bucket is one file and not one for every writing task.
    """
    (df.repartition(buckets, key).write.mode("overwrite").bucketBy(buckets, key).sortBy(key).option("path", path).saveAsTable(table))
    return df.sparkSession.table(table)


def scan_files(spark: SparkSession, path: str, pattern: str | None = None, fmt: str = "csv",
               options: dict | None = None) -> DataFrame:
    """Rows with the name of the file they came from; files chosen by a regular expression on the name."""
    df = spark.read.format(fmt).options(**(options or {})).load(path)
    df = df.withColumn("file_name", F.col("_metadata.file_name")).withColumn("file_path", F.col("_metadata.file_path"))
    if pattern:
        df = df.where(F.col("file_name").rlike(pattern))
    return df


def load_new_files(rows: DataFrame, loaded: DataFrame | None, file_col: str = "source_file",
                   force: bool = False) -> DataFrame:
    """Rows of files not in the ``loaded`` log (one column ``file_col``); all rows when forced."""
    if force or loaded is None:
        return rows
    return rows.join(loaded.select(file_col).distinct(), file_col, "left_anti")


def load_transformed(df: DataFrame, exprs: Sequence) -> DataFrame:
    """Omit, cast and reorder columns while loading (a projection of SQL expressions or Columns)."""
    return df.select(*[F.expr(e) if isinstance(e, str) else e for e in exprs])


def load_by_name(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Match source columns to ``schema`` case-insensitively; unmatched target columns are typed NULLs."""
    lookup = {c.lower(): c for c in df.columns}
    cols = []
    for f in schema.fields:
        src = lookup.get(f.name.lower())
        cols.append((F.col(src).try_cast(f.dataType) if src else F.lit(None).cast(f.dataType)).alias(f.name))
    return df.select(*cols)


def load_validated(spark: SparkSession, path: str, schema: T.StructType | str, header: bool = True
                   ) -> tuple[DataFrame, DataFrame]:
    """Parse CSV against ``schema``; returns (good rows, rejected raw lines)."""
    df = read_csv_dialect(spark, path, schema, header=header).cache()
    good = df.where(F.col(CORRUPT_COLUMN).isNull()).drop(CORRUPT_COLUMN)
    bad = df.where(F.col(CORRUPT_COLUMN).isNotNull()).select(CORRUPT_COLUMN)
    return good, bad


def insert_rows(df: DataFrame, path: str, overwrite: bool = False, fmt: str = "parquet") -> DataFrame:
    """Append rows (a repeated append duplicates them) or overwrite the data set; returns its contents."""
    df.write.mode("overwrite" if overwrite else "append").format(fmt).save(path)
    return df.sparkSession.read.format(fmt).load(path)


def create_table(spark: SparkSession, name: str, query: DataFrame | None = None, location: str | None = None,
                 fmt: str = "parquet") -> DataFrame:
    """A table from a query at ``location``, or an external table over existing files at ``location``."""
    if query is not None:
        w = query.write.mode("overwrite").format(fmt)
        if location:
            w = w.option("path", location)
        w.saveAsTable(name)
    else:
        spark.catalog.createTable(name, path=location, source=fmt)
        spark.catalog.refreshTable(name)
    return spark.table(name)


def create_view(df: DataFrame, name: str) -> DataFrame:
    """A named view over a query; a view can expose a subset of rows and columns."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def read_jdbc_partitioned(spark: SparkSession, url: str, table: str, column: str, lower: int, upper: int,
                          partitions: int, properties: dict | None = None) -> DataFrame:
    """Parallel range scan of a database table: ``partitions`` queries striding ``column``.

    ``lower`` and ``upper`` only set the stride; rows outside them are still
    read (by the first and last partition), never filtered.
    """
    return spark.read.jdbc(url, table, column=column, lowerBound=lower, upperBound=upper,
                           numPartitions=partitions, properties=properties or {})
