"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame, which is
written as Parquet and read again as the next stage's ``docs``. All stages but
the last return the columns of ``documents``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickframe.llm import near_duplicates, quality_classifier, quality_rules, secret_scan, sequence_packing
from tickframe.llm.word_ids import tokenizer_file
from tickframe.workspace import fresh_dir, save_and_reload


def passing_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops texts that fail the fixed rules or are outliers for their language and source."""
    return quality_rules.keep_usual_documents(docs)


def of_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops texts that the quality classifier scores low."""
    return quality_classifier.keep_good_documents(docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    return near_duplicates.keep_one_per_class(docs)


def with_masked_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Masks live-looking secrets in the texts."""
    return secret_scan.mask_secrets(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs the texts into training sequences, one row per piece with its token ids."""
    return sequence_packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality rules", passing_quality_rules),
    ("quality classifier", of_good_quality),
    ("near-duplicates", without_near_duplicates),
    ("secrets", with_masked_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to ``documents``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = fresh_dir(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        docs = save_and_reload(stage(spark, docs, sf_dir), f"{folder}/{k}")
    return docs
