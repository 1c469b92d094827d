"""Jobs over a folder of tables: each applies one operator to its whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickframe.llm import (
    bpe_lexicon,
    near_duplicates,
    nearest_neighbours,
    personal_data,
    piece_prefixes,
    quality_classifier,
    quality_rules,
    secret_scan,
    sequence_packing,
    token_alignment,
    url_rules,
)
from tickframe.llm.word_ids import tokenizer_file


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near-duplicates of every document; documents alone in
    their class have ``class_rows`` 1."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text")
    return near_duplicates.near_duplicate_classes(documents).select("doc_id", "class_id", "class_rows")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in sequences of 4,096 tokens, one row per piece, with
    checksums of the ids."""
    packed = sequence_packing.pack_documents(_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
    return sequence_packing.with_id_checksums(packed)


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document and whether it passes the quality rules."""
    judged = quality_rules.judge_documents(_table(spark, data_dir, "documents"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance"
    )


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of every document's ids and decoded text."""
    documents = _table(spark, data_dir, "documents")
    return bpe_lexicon.encode_documents(documents, tokenizer_file("byte_bpe_50k.json"), with_ids=False)


def piece_encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of every document's ids under the SentencePiece model."""
    documents = _table(spark, data_dir, "documents")
    return piece_prefixes.encode_documents(documents, tokenizer_file("piece_bpe_32k.model"), with_ids=False)


def aligned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of the two vocabularies line up in every document."""
    documents = _table(spark, data_dir, "documents")
    return token_alignment.align_documents(
        documents, tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"), with_groups=False
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document, with examples told from live ones."""
    return secret_scan.span_digests(secret_scan.scan_documents(_table(spark, data_dir, "documents")))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document."""
    return personal_data.scan_documents(_table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rule and verdict of every page's URL under the example rules."""
    pages = _table(spark, data_dir, "pages").select("page_id", "url")
    return url_rules.judge_urls(pages, url_rules.example_rules(spark)).select("row.page_id", "host", "path", "rule", "verdict")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document and whether it is kept."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text")
    scored = quality_classifier.with_scores(documents, quality_classifier.fit_scorer(documents))
    return scored.selectExpr("row.doc_id", "score", f"score >= {quality_classifier.MIN_SCORE} AS kept")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest rows of every hundredth embedding."""
    embeddings = _table(spark, data_dir, "embeddings")
    return nearest_neighbours.nearest_neighbours(embeddings, embeddings.where("vec_id % 100 = 0"))
