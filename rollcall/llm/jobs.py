"""The corpus operators applied to the standard tables below a folder: one function per job."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.llm import bpe, chat_perspectives, collocations, decontamination, language_id, licenses, main_text, near_duplicates
from rollcall.llm import quality_thresholds, repeated_passages, sharding
from rollcall.session import cut_lineage

SHARDS = 24


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One of the text tables, as stored."""
    return spark.read.parquet(f"{root}/{name}.parquet")


def tokenizer_file() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every document, with digests of the ids and of the text decoded from them."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    out = bpe.decode(bpe.encode(docs, tokenizer_file()), tokenizer_file())
    return out.select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's shard and place in it, and its shard if there were one more."""
    text = F.coalesce("text", F.lit(""))
    docs = table(spark, root, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    placed = sharding.place(docs, "doc_id", sharding.layout(SHARDS))
    placed = sharding.place(placed, "doc_id", sharding.layout(SHARDS + 1), "grown_shard")
    return sharding.number_slots(placed, "doc_id").select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", F.col("slot").cast("long"), "grown_shard")


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark words and items found in every document."""
    found = decontamination.measure(table(spark, root, "documents"), table(spark, root, "benchmark"))
    return found.select(
        F.col("doc").alias("doc_id"), "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def conversation_perspectives(spark: SparkSession, root: str) -> DataFrame:
    """Every conversation rendered from each participant's side."""
    return chat_perspectives.perspectives(table(spark, root, "conversations"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's group of near-duplicates; the one with the smallest id is kept."""
    found = near_duplicates.near_duplicates(table(spark, root, "documents"))
    return found.select(
        F.col("doc").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"), (F.col("doc") == F.col("component")).alias("kept"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Every document's language, learned from the labelled documents outside fold 2."""
    docs = table(spark, root, "documents")
    held_out = F.coalesce(language_id.fold() == 2, F.lit(False))
    model = language_id.train(docs.where(~held_out))
    found = language_id.identify(docs.select("doc_id", "text", held_out.alias("held_out")), model)
    return found.select("doc_id", "held_out", "lang_pred", "score", "rejected")


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without passages of 200 bytes that occur twice."""
    found = repeated_passages.remove_repeated(table(spark, root, "documents").select("doc_id", "text"))
    return found.select(
        "doc_id", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"), "n_removed", "n_spans",
        F.sha2("kept_bytes", 256).alias("kept_sha256"))


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """Every licence notice or text in the documents."""
    return licenses.scan(table(spark, root, "documents")).withColumnRenamed("doc", "doc_id")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    pages = main_text.extract(table(spark, root, "pages"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def judged_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's measures and whether it passes the quality rules, with cutoffs by language."""
    measured = quality_thresholds.measure(table(spark, root, "documents").select("doc_id", "lang", "text")).drop("text")
    measured = cut_lineage(measured, "measures")
    good = table(spark, root, "labels").where("quality = 1 and toxic = 0").select("doc_id").distinct()
    cutoffs = quality_thresholds.choose_cutoffs(measured.join(good, "doc_id"), "lang", "doc_id")
    judged = quality_thresholds.judge(measured, cutoffs, "lang")
    return judged.select("doc_id", *quality_thresholds.MEASURES, "base_failed", "kept")


def phrase_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 best phrases of each language."""
    return collocations.collocations(table(spark, root, "documents")).withColumnRenamed("grp", "lang")
