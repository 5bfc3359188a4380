"""Jobs that hand tables over as files or take them in: JSON documents, CSV records, changing schemas.

Files are read with a declared schema, never an inferred one, so a file
cannot change the type of a column and no extra pass is needed.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import strict_json
from tessera.plans.retail import invoice_rules, split_rejects
from tessera.plans.star import order_documents
from tessera.session import new_run_path, use_utc
from tessera.sources.files import CORRUPT_COLUMN, read_evolved
from tessera.sources.json_arrays import read_json_array
from tessera.sources.steps import write_step
from tessera.sources.tables import read_table
from tessera.streaming.clicks import parse_requests

ORDER_DOCUMENT_SCHEMA = """o_orderkey bigint, o_custkey bigint, line_count int,
    lines array<struct<linenumber: int, partkey: bigint, quantity: double, extendedprice: double>>"""

INVOICE_SCHEMA = """invoice_no string, stock_code string, description string, quantity int, invoice_date string,
    unit_price double, customer_id string, country string"""

ORDER_FILE_SCHEMA = """order_id string, item_id bigint, customer_id string, qty int, amount decimal(12,2),
    status string, updated_at timestamp, ingested_at timestamp, source_file string, channel string,
    schema_version int"""


def order_json_exchange(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Publish one JSON document per order and load the files back as one row per order line.

    Orders without lines keep one row with NULL line columns.
    """
    target = target or new_run_path(spark, "order_documents_json")
    order_documents(spark, data_dir).write.mode("overwrite").option("compression", "gzip").json(target)
    docs = spark.read.schema(ORDER_DOCUMENT_SCHEMA).option("mode", "FAILFAST").json(target)
    return (docs.select("o_orderkey", "o_custkey", "line_count", F.explode_outer("lines").alias("line"))
            .select("o_orderkey", "o_custkey", "line_count", "line.*"))


ORDER_JSON_EXCHANGE_SQL = """
SELECT o.o_orderkey, o.o_custkey, CAST(COALESCE(n.lines, 0) AS INTEGER) AS line_count, l.l_linenumber AS linenumber,
       l.l_partkey AS partkey, l.l_quantity AS quantity, l.l_extendedprice AS extendedprice
FROM orders o LEFT JOIN lineitem l ON l.l_orderkey = o.o_orderkey
LEFT JOIN (SELECT l_orderkey, COUNT(*) AS lines FROM lineitem GROUP BY 1) n ON n.l_orderkey = o.o_orderkey
"""


def load_invoice_files(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Load invoice lines from CSV files with a header; records without all eight fields are set aside.

    Text fields are quoted, with inner quotes doubled, and may hold line
    breaks; an empty field without quotes is NULL.  One pass writes both
    parts of ``target``: ``damaged=false`` holds the accepted lines and
    ``damaged=true`` the rest, with their first fields and ``raw_record``.
    """
    target = target or new_run_path(spark, "invoice_files")
    records = (spark.read.schema(f"{INVOICE_SCHEMA}, {CORRUPT_COLUMN} string")
               .options(header=True, quote='"', escape='"', multiLine=True, lineSep="\n", mode="PERMISSIVE",
                        columnNameOfCorruptRecord=CORRUPT_COLUMN, recursiveFileLookup=True,
                        # A text no field can hold by chance, so that quoted empty text stays apart from NULL.
                        nullValue=uuid.uuid4().hex)
               .csv(folder).withColumnRenamed(CORRUPT_COLUMN, "raw_record")
               .withColumn("damaged", F.col("raw_record").isNotNull()))
    records.write.mode("overwrite").partitionBy("damaged").parquet(target)
    return spark.read.schema(records.schema).parquet(target).drop("raw_record")


def locate_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """The records of delivered JSON files that break a validation rule, by their place in the file, with all reasons.

    ``folder`` holds one array of invoice lines per partner country.
    """
    checked = split_rejects(read_json_array(spark, folder, INVOICE_SCHEMA), invoice_rules())
    return checked.where(~F.col("valid")).select("country", "record_number", "invoice_no", "stock_code", "reasons")


def merge_order_files(spark: SparkSession, folder: str) -> DataFrame:
    """Order files of every schema version as one table, columns matched by name.

    Files lie in ``schema_version=<n>`` folders.  A column that a file lacks is
    NULL, and one that the target schema lacks is ignored.
    """
    use_utc(spark)
    return read_evolved(spark, [folder], ORDER_FILE_SCHEMA)


# Levels of nested objects that one pass over the rows enters.
LEVELS_PER_ROUND = 6


def variant_fields(df: DataFrame, value: str, keep: list[str]) -> DataFrame:
    """The distinct (path, json_type) pairs of all fields of the object ``value``, as ``fields`` beside the columns ``keep``.

    Objects nested in objects are entered to any depth, arrays are not.  Each
    round goes some levels deeper and takes only the rows that have them.
    """
    kind = F.schema_of_variant
    types = {"OBJECT": "object", "ARRAY": "array", "STRING": "string", "BOOLEAN": "boolean", "VOID": "null"}
    kinds = F.create_map(*[F.lit(x) for pair in types.items() for x in pair])
    entries = lambda v: F.map_entries(F.coalesce(F.try_variant_get(v, "$", "map<string,variant>"), F.expr("cast(map() as map<string,variant>)")))
    placed = lambda v, prefix: F.transform(entries(v), lambda e: F.struct(F.concat(prefix, e["key"]).alias("path"), e["value"].alias("value")))
    named = lambda level: F.transform(level, lambda e: F.struct(
        e["path"].alias("path"),
        F.coalesce(F.try_element_at(kinds, F.regexp_extract(kind(e["value"]), "^[A-Z]+", 0)), F.lit("number")).alias("json_type")))
    none = F.expr("cast(array() as array<struct<path:string,json_type:string>>)")
    inner = lambda level: F.flatten(F.transform(
        F.filter(level, lambda e: kind(e["value"]).startswith("OBJECT")), lambda e: placed(e["value"], F.concat(e["path"], F.lit(".")))))
    rows, done = df.select(*keep, none.alias("fields"), placed(F.col(value), F.lit("")).alias("level")), []
    while True:
        for _ in range(LEVELS_PER_ROUND):
            rows = rows.withColumn("fields", F.array_union("fields", named("level"))).withColumn("level", inner("level"))
        stored = write_step(rows, "fields")
        done.append(stored.where(F.size("level") == 0).drop("level"))
        rows = stored.where(F.size("level") > 0)
        if rows.isEmpty():
            return reduce(DataFrame.unionByName, done)


def click_request_field_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields and value types of accepted click request bodies: how many bodies have them, and since when."""
    requests = read_table(spark, data_dir, "click_requests")
    accepted = parse_requests(requests, keep=["body"]).where(F.col("status") == "accepted")
    found = variant_fields(accepted.withColumn("object", strict_json(F.col("body").cast("string"))), "object", ["received_at"])
    fields = (found.select("received_at", F.explode("fields").alias("f")).groupBy("f")
              .agg(F.count(F.lit(1)).alias("bodies"), F.min("received_at").alias("first_received"),
                   F.max("received_at").alias("last_received")))
    return fields.select("f.*", "bodies", (F.col("bodies") / found.count()).alias("share"), "first_received", "last_received")
