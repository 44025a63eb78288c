"""From raw documents to training tokens, stage by stage.

Toxic documents, exact copies, near copies and documents with benchmark
passages are dropped in turn, each stage working on what the one before kept.
The last stage turns the rest into SentencePiece tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wherewise.llm import decontaminate, exact_dedup, jobs, near_dedup, pieces, toxicity
from wherewise.llm.storage import remove_stage, write_stage


def keep_civil(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    labels = jobs.table(spark, sf_dir, "labels").where(~jobs.held_out())
    return toxicity.drop_toxic(docs, toxicity.train(docs, labels))


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return exact_dedup.drop_duplicates(docs)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return near_dedup.drop_near_duplicates(docs)


def keep_free_of_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return decontaminate.drop_leaks(docs, jobs.table(spark, sf_dir, "benchmark"))


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return pieces.encode_documents(docs, jobs.tokenizer_file("piece_bpe_32k.model", None))


STAGES = [
    ("toxicity", keep_civil),
    ("exact_dedup", keep_distinct),
    ("near_dedup", keep_one_of_near_copies),
    ("decontamination", keep_free_of_benchmarks),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; only the last stage's table stays on disk."""
    docs, before = jobs.table(spark, sf_dir, "documents"), None
    for _, stage in STAGES:
        path = write_stage(stage(spark, docs, sf_dir))
        if before:
            remove_stage(spark, before)
        docs, before = spark.read.parquet(path), path
    return docs
