"""From raw documents to packed training sequences.

Each stage works on the rows that the one before it kept, written as Parquet and read again:
poor documents go, then toxic ones, then all but one of each group of near duplicates, then
those that hold benchmark passages; the rest is tokenized and packed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.llm import decontamination, packing, quality, simhash, toxicity
from ledgerline.llm.jobs import table, tokenizer_file
from ledgerline.operators.staging import stage


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules and classifier keep."""
    model = quality.fit(docs, table(spark, sf_dir, "labels"), "doc_id", "text", "quality")
    return quality.drop_poor(docs, "text", model)


def harmless_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that don't read as toxic."""
    model = toxicity.fit(docs, table(spark, sf_dir, "labels"), "doc_id", "text", "toxic")
    return toxicity.drop_toxic(docs, "text", model)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs, "doc_id", "text")


def unseen_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    items = table(spark, sf_dir, "benchmark")
    return decontamination.drop_contaminated(docs, "text", items, "item_id", "text")


def training_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' tokens in sequences of several context sizes."""
    return packing.pack(docs, "doc_id", "text", tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality rules", good_documents),
    ("toxicity", harmless_documents),
    ("near duplicates", distinct_documents),
    ("benchmark decontamination", unseen_documents),
    ("packing", training_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``; returns the packed pieces."""
    docs = table(spark, sf_dir, "documents")
    for _, work in STAGES:
        docs = stage(work(spark, docs, sf_dir), "corpus")
    return docs
