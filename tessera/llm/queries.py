"""The corpus operators applied to whole tables; each function takes ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.byte_pairs import decode_tokens, encode_texts
from tessera.llm.exact_copies import exact_copies
from tessera.llm.host_quality import host_quality
from tessera.llm.language_id import predict_languages, train_language_model
from tessera.llm.lexical_search import search_documents
from tessera.llm.personal_data import personal_data
from tessera.llm.repeated_passages import remove_repeated_passages
from tessera.llm.similar_documents import similar_documents
from tessera.llm.source_mix import mix_sources
from tessera.llm.toxicity import score_toxicity, train_toxicity
from tessera.operators.joins import broadcast_if_small
from tessera.sources.tables import read_table


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the 200-byte strings that occur more than once."""
    cut = remove_repeated_passages(read_table(spark, data_dir, "documents"), length=200)
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, r: total + r["end"] - r["start"])
    return cut.select("doc_id", (F.length("kept_bytes") + removed).alias("n_bytes"), removed.alias("n_removed"),
                      F.size("removed").cast("long").alias("n_spans"), F.sha2("kept_bytes", 256).alias("kept_sha256"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document enter a mix of 150% of the corpus, with sources weighted 3, 1, 2 in turn."""
    mixed = mix_sources(read_table(spark, data_dir, "documents"), weights=(3, 1, 2), share=1.5, most=2.0)
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of at least 0.9 on three-word shingles."""
    return similar_documents(read_table(spark, data_dir, "documents"), words=3, percent=90)


def host_quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures of each document and the verdict of the rules, judged together with its host."""
    judged = host_quality(read_table(spark, data_dir, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "broken", "excess", "failure_rate")


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose texts are equal but for white space, and the one of each group that stays."""
    return exact_copies(read_table(spark, data_dir, "documents"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in each document."""
    found = personal_data(read_table(spark, data_dir, "documents"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select("doc_id", count("email"), count("ip"), count("card"), count("phone"),
                        F.sha2(joined(F.filter("spans", lambda s: s["kind"].isin("email", "ip", "card", "phone"))), 256).alias("base_sha256"),
                        joined("spans").alias("spans"), count("iban"), count("national"), count("secret"),
                        F.size("spans").cast("long").alias("n_spans"), F.transform("spans", lambda s: s["score"]).alias("scores"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of each document; a fifth of the documents, drawn by identifier, is kept out of training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = train_language_model(docs.where(~held_out))
    return predict_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of each document's tokens and of the bytes they decode to."""
    encoded = encode_texts(read_table(spark, data_dir, "documents"))
    return decode_tokens(encoded).select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"),
                                         F.sha2("text_bytes", 256).alias("decoded_sha256"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity score of each document; a fifth of the documents, drawn by identifier, is kept out of training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    labels = read_table(spark, data_dir, "labels").where("toxic is not null").select("doc_id", "toxic").distinct()
    model = train_toxicity(docs.where(~held_out).select("doc_id", "text").join(broadcast_if_small(labels), "doc_id"))
    return score_toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score",
                                              (F.col("score") >= 0.5).cast("int").alias("predicted"), "n_matches")


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that best match each benchmark item, to find where a benchmark has leaked into the corpus."""
    return search_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), k=20)
