"""Clean a document table and pack it for training, one stage after the other.

Each stage takes (spark, docs, folder), where ``folder`` holds the other tables,
and returns a DataFrame. All but the last return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quay.llm.decontaminate import find_passages
from quay.llm.near_duplicates import distinct_texts
from quay.llm.packing import pack_documents
from quay.llm.quality_rules import keep_good
from quay.llm.queries import TOKENIZER
from quay.llm.secret_spans import find_secrets, redact_secrets
from quay.session import fresh_dir
from quay.sources.landing import read_table


def _whole(docs: DataFrame) -> DataFrame:
    """The text beside the whole row, whose columns then clash with none of an operator's."""
    return docs.select(F.struct(*docs.columns).alias("document"), "text")


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that keep all quality rules."""
    return keep_good(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row of each group of near-duplicates."""
    return distinct_texts(docs)


def unseen_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that share no passage with the benchmark."""
    found = find_passages(_whole(docs), read_table(spark, folder, "benchmark"), keep=["document"])
    return found.filter("n_hit = 0").select("document.*")


def documents_without_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with a mark in place of each credential."""
    clean = redact_secrets(find_secrets(_whole(docs)))
    new = {"text": F.col("text"), "n_chars": F.length("text")}
    return clean.select(*(new[f.name].cast(f.dataType).alias(f.name) if f.name in new else F.col("document")[f.name].alias(f.name)
                          for f in docs.schema))


def packed_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token sequences of at most 2048 tokens, as pieces of documents."""
    return pack_documents(docs, TOKENIZER)


STAGES = [
    ("quality rules", good_documents),
    ("near-duplicates", distinct_documents),
    ("benchmark passages", unseen_documents),
    ("secrets", documents_without_secrets),
    ("packing", packed_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table ``documents``; each one's result is written to the shared folder and read again."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        path = fresh_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
