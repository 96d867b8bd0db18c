"""Clean a document table for training, stage by stage.

Each stage takes the documents that the stage before it kept and returns the documents it keeps, with
the same columns; the last one adds their tokens. Every stage's result is stored, so a later stage
starts from files and a lost executor costs no more than a part of one stage.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.llm import bpe, decontamination, jobs, language_id, near_duplicates, repeated_passages
from rollcall.session import cut_lineage

TEXT_ROWS = 2000  # whole texts sent to a Python worker at once; Spark's own 10,000 suits narrow rows
Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def on_texts(stage: Stage) -> Stage:
    """Run a stage with batches of at most TEXT_ROWS rows. The session keeps the setting, as the result is computed later."""

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        rows = "spark.sql.execution.arrow.maxRecordsPerBatch"
        if not 0 < int(spark.conf.get(rows)) <= TEXT_ROWS:
            spark.conf.set(rows, TEXT_ROWS)
        return stage(spark, docs, sf_dir)

    return run_stage


@on_texts
def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without letters and texts that no language model can predict."""
    found = language_id.identify(docs, language_id.train(docs))
    return found.where(~F.col("rejected")).select(docs.columns)


@on_texts
def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates, and of rows that share an id the longest."""
    found = near_duplicates.near_duplicates(docs).where("doc is not null")
    found = found.groupBy(F.col("doc").alias("_of")).agg(F.count("*").alias("rows"), F.bool_and(F.col("doc") == F.col("component")).alias("first"))
    aside = cut_lineage(found.where("rows > 1 or not first"), "copies")
    same = F.col("doc_id") == F.col("_of")
    shared = docs.join(aside.where("first"), same, "left_semi").groupBy("doc_id").agg(
        F.max(F.struct(F.coalesce(F.length("text"), F.lit(-1)).alias("_size"), *docs.columns)).alias("_kept"))
    return docs.join(aside, same, "left_anti").unionByName(shared.select(*[F.col("_kept")[c].alias(c) for c in docs.columns]))


@on_texts
def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 200 bytes or more that occur twice; characters cut in half go as well."""
    found = repeated_passages.remove_repeated(docs)
    rest = F.arrow_udf(repeated_passages.readable, "string")("kept_bytes")
    changed = F.col("n_removed") > 0
    return found.withColumn("text", F.when(changed, rest).otherwise(F.col("text"))).withColumn(
        "n_chars", F.when(changed, F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType)).select(docs.columns)


@on_texts
def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    return decontamination.remove_contaminated(docs, jobs.table(spark, sf_dir, "benchmark"))


@on_texts
def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the tokens of each text."""
    return bpe.encode(docs, jobs.tokenizer_file())


STAGES = [
    ("language", known_language),
    ("near-duplicates", one_of_each),
    ("repeated passages", without_repeats),
    ("benchmark passages", without_benchmark),
    ("tokens", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents below sf_dir."""
    docs = jobs.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
