"""The operators applied to a folder of tables, each over its whole table.

Every function takes (spark, folder), where ``folder`` holds the tables as
``<name>.parquet``, and returns a DataFrame with one row per document, page or
piece.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quay.llm import (bpe, decontaminate, main_text, near_duplicates, packing, personal_data, quality_model, quality_rules, secret_spans,
                      token_alignment)
from quay.sources.landing import read_table

#: Vocabulary file, below the folder that TOKENIZER_DIR names on every machine.
TOKENIZER = "$TOKENIZER_DIR/word_bpe_49k.json"
#: Two vocabularies whose tokens are aligned: byte-level, and pieces with byte fallback.
ALIGNED = "$TOKENIZER_DIR/byte_bpe_50k.json", "$TOKENIZER_DIR/piece_bpe_32k.model"
MOST_TOKENS = 2048


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every web page, without what surrounds it."""
    return main_text.extract_main_text(read_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("bigint"))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds one training sequence."""
    counted = bpe.count_tokens(read_table(spark, folder, "documents"), TOKENIZER)
    return counted.withColumn("over_limit", F.col("n_tokens") > MOST_TOKENS)


def rule_based_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether the quality rules keep it."""
    return quality_rules.judge_quality(read_table(spark, folder, "documents"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-identical documents that each document belongs to, and which one of it stays."""
    return near_duplicates.near_duplicates(read_table(spark, folder, "documents"), size=4)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that repeat ten or more consecutive words of a benchmark item."""
    found = decontaminate.find_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return decontaminate.passage_report(found)


def leaked_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document: counts by form, and the places of all."""
    return secret_spans.secret_report(secret_spans.find_secrets(read_table(spark, folder, "documents"), keep=["doc_id"]))


def learned_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learned from the labelled ones."""
    return quality_model.score_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every tokenized document lies in the training sequences, with a checksum of its tokens."""
    packed = packing.pack_documents(read_table(spark, folder, "documents"), TOKENIZER, size=MOST_TOKENS)
    return packed.select("doc_id", "start", (F.octet_length("ids") / packing.ID_BYTES).cast("bigint").alias("length"),
                         F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two vocabularies lie over each other in every document, and how common their pairs are."""
    return token_alignment.alignment_report(token_alignment.align_tokens(read_table(spark, folder, "documents"), *ALIGNED, keep=["doc_id"]))


def leaked_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts by kind, and the places of all."""
    return personal_data.personal_data_report(personal_data.find_personal_data(read_table(spark, folder, "documents"), keep=["doc_id"]))
