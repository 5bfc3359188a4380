"""Prepare a training corpus from a table of documents: filter, deduplicate, mix and encode.

``STAGES`` lists the stages in order.  Each takes ``(spark, docs, data_dir)``
and returns a DataFrame that is written and read again as the next stage's
``docs``.  All but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.byte_pairs import decode_tokens, encode_texts
from tessera.llm.exact_copies import exact_copies
from tessera.llm.host_quality import host_quality
from tessera.llm.similar_documents import similar_documents
from tessera.llm.source_mix import mix_sources
from tessera.operators.joins import broadcast_if_small
from tessera.sources.steps import write_step
from tessera.sources.tables import read_table

# Identifies a row by all its values, since identifiers may repeat; equal rows share it.
KEY = "row_key_of_stage"
COPIES = "row_copies_of_stage"


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.withColumn(KEY, F.xxhash64(*[F.col(f"`{c}`") for c in docs.columns]))


def _without(keyed: DataFrame, dropped: DataFrame) -> DataFrame:
    """The rows whose key is not in ``dropped``, a narrow list that is broadcast while it is small."""
    listed = write_step(dropped.select(F.col("doc_id").alias(KEY)).distinct(), "dropped")
    return keyed.join(broadcast_if_small(listed), KEY, "left_anti").drop(KEY)


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality rules accept, judged together with their host."""
    keyed = _keyed(docs)
    return _without(keyed, host_quality(keyed, id_col=KEY).where(~F.col("kept")))


def exact_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group whose texts are equal but for white space: the one with the smallest identifier."""
    keyed = _keyed(docs)
    again = write_step(keyed.groupBy(KEY).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(KEY), "equal-rows")
    if not again.isEmpty():
        repeated = broadcast_if_small(again)
        keyed = keyed.join(repeated, KEY, "left_anti").unionByName(
            keyed.join(repeated, KEY, "left_semi").dropDuplicates([KEY]))
    groups = exact_copies(keyed.select(F.struct("doc_id", KEY).alias("id"), "text"), id_col="id")
    return _without(keyed, groups.where(~F.col("kept")).select(F.col(f"doc_id.{KEY}").alias("doc_id")))


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group linked by a similarity of at least 0.8 on five-word shingles."""
    keyed = _keyed(docs)
    return _without(keyed, similar_documents(keyed, words=5, percent=80, id_col=KEY).where("doc_id <> component_id"))


def source_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them: none, one or several rows each."""
    keyed = _keyed(docs)
    taken = write_step(mix_sources(keyed, id_col=KEY).where("copies > 0")
                       .groupBy(F.col("doc_id").alias(KEY)).agg(F.max("copies").cast("int").alias(COPIES)), "taken")
    return (keyed.join(broadcast_if_small(taken), KEY)
            .withColumn(COPIES, F.explode(F.sequence(F.lit(1), F.col(COPIES)))).select(*docs.columns))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The tokens of every document of the mix, and the digest of the text that they decode to."""
    return decode_tokens(encode_texts(docs)).withColumn("text_sha256", F.sha2("text_bytes", 256)).drop("text_bytes")


STAGES = [
    ("quality_rules", quality_rules),
    ("exact_dedup", exact_dedup),
    ("near_duplicates", near_duplicates),
    ("source_mix", source_mix),
    ("encode", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = write_step(stage(spark, docs, data_dir), name)
    return docs
