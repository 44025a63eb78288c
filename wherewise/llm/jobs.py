"""The corpus operators applied to the tables of a source folder.

Every job is a function of ``(spark, source_dir)`` and reads whole tables:
``documents``, and where needed ``labels``, ``benchmark`` or ``pages``. Jobs
that need a tokenizer read it from the folder in ``TOKENIZER_DIR`` unless told
otherwise.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import (decontaminate, exact_dedup, html_text, language_model, licenses, near_dedup, packing, pieces, pii, secret_ledger,
               toxicity, whitening)


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def held_out(folds: int = 3, fold: int = 1) -> Column:
    """Whether a document is kept for testing, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold


def toxicity_model(spark: SparkSession, source_dir: str) -> toxicity.ToxicityModel:
    """The model of all labels but those held out."""
    labels = table(spark, source_dir, "labels").where(~held_out())
    return toxicity.train(table(spark, source_dir, "documents"), labels)


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which documents are near copies of one another, and which one of each class stays."""
    return near_dedup.mark_near_duplicates(table(spark, source_dir, "documents"))


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """How toxic each document is, and whether its label was held out of training."""
    scores = toxicity.score_documents(table(spark, source_dir, "documents"), toxicity_model(spark, source_dir))
    return scores.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score", "predicted")


def exact_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which documents repeat another one, and which copy stays."""
    return exact_dedup.mark_duplicates(table(spark, source_dir, "documents"))


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.main_texts(table(spark, source_dir, "pages"))


def secrets(spark: SparkSession, source_dir: str, ledger_path: str | None = None) -> DataFrame:
    """Credentials in documents, each distinct text scanned once; with a ledger, once over all runs."""
    return secret_ledger.find_secrets(table(spark, source_dir, "documents"), ledger_path)


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which documents hold passages of benchmark items."""
    return (decontaminate.mark_leaks(table(spark, source_dir, "documents"), table(spark, source_dir, "benchmark"))
            .drop("items"))


def piece_tokens(spark: SparkSession, source_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Every document as SentencePiece tokens with merge dropout, checked by decoding them."""
    return pieces.encode_documents(table(spark, source_dir, "documents"),
                                   tokenizer_file("piece_bpe_32k.model", tokenizers))


def license_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licence notices in documents."""
    return licenses.find_licenses(table(spark, source_dir, "documents"))


def personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data in documents."""
    return pii.find_personal_data(table(spark, source_dir, "documents"))


def packed_tokens(spark: SparkSession, source_dir: str, tokenizers: str | None = None) -> DataFrame:
    """All documents as packed token-id matrices."""
    return packing.packed_matrices(table(spark, source_dir, "documents"),
                                   tokenizer_file("byte_bpe_50k.tiktoken", tokenizers))


def whitened_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The sixteen leading principal components of every embedding, each with variance one."""
    found = whitening.whiten(table(spark, source_dir, "embeddings"))
    return found.withColumn("deviation", F.expr("try_cast(deviation as long)"))


def language_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """How likely each document is, by a language model of six sevenths of them."""
    scores, _ = language_model.score(table(spark, source_dir, "documents"), ~held_out(7, 2))
    return scores.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")
