"""Corpus jobs over a folder of tables: documents, labels, benchmark and pages.

Each job is ``job(spark, source)``, as in the rest of the library.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import decontamination, infill, language, lm_scoring, neighbours, packing, quality, sharding, simhash, toxicity
from ledgerline.llm.url_filter import Rule, judge_urls

SHARDS = 40
URL_RULES = [
    Rule("allow", "org/"),
    Rule("block", "example.org/es/"),
    Rule("block", "example.org/en/1"),
    Rule("allow", "com/fr/"),
    Rule("block", "com/de/"),
]


def table(spark: SparkSession, source: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the one TOKENIZER_DIR names."""
    return f"{folder or os.environ['TOKENIZER_DIR']}/{name}"


def held_out() -> Column:
    """True for the quarter of documents that no model learns from."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def document_shards(spark: SparkSession, source: str) -> DataFrame:
    """The shard of every document, by bytes, and its place there."""
    placed = sharding.shard(table(spark, source, "documents"), "doc_id", "text", SHARDS)
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def benchmark_leaks(spark: SparkSession, source: str) -> DataFrame:
    """Documents that hold a benchmark item, whole or rearranged."""
    docs, items = table(spark, source, "documents"), table(spark, source, "benchmark")
    return decontamination.find_passages(docs, "doc_id", "text", items, "item_id", "text")


def domain_scores(spark: SparkSession, source: str) -> DataFrame:
    """How much more documents read like those labelled good and harmless than like all."""
    docs = table(spark, source, "documents")
    good = table(spark, source, "labels").where("quality = 1 and toxic = 0").select("doc_id")
    return lm_scoring.score_documents(docs, "doc_id", "text", good)


def packed_documents(spark: SparkSession, source: str, tokenizers: str | None = None) -> DataFrame:
    """Where every piece of every document lies in the training sequences."""
    file = tokenizer_file("word_bpe_49k.json", tokenizers)
    pieces = packing.pack(table(spark, source, "documents"), "doc_id", "text", file)
    return pieces.select(
        "doc_id",
        "start",
        (F.octet_length("ids") / 4).cast("long").alias("length"),
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "context",
        "step_group",
    )


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """The language of every document, learnt from those that are not held out."""
    docs = table(spark, source, "documents")
    model = language.fit(docs.where(~held_out()), "doc_id", "text", "lang")
    found = language.predict(docs, "text", ["doc_id"], model)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, source: str) -> DataFrame:
    """Counts and verdict of the quality rules and classifier for every document."""
    docs = table(spark, source, "documents")
    model = quality.fit(docs, table(spark, source, "labels"), "doc_id", "text", "quality")
    judged = quality.judge(docs, "text", ["doc_id"], model)
    return judged.select(*[c for c in judged.columns if c != "score"], "score")


def document_toxicity(spark: SparkSession, source: str) -> DataFrame:
    """The toxicity of every document, learnt from labels of those that are not held out."""
    docs, labels = table(spark, source, "documents"), table(spark, source, "labels")
    model = toxicity.fit(docs, labels.where(~held_out()), "doc_id", "text", "toxic")
    scored = toxicity.score(docs, "text", ["doc_id"], model)
    predicted = (F.col("score") >= toxicity.THRESHOLD).cast("int")
    return scored.select("doc_id", held_out().alias("held_out"), "score", predicted.alias("predicted"))


def page_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Which crawled pages the URL rules allow."""
    return judge_urls(table(spark, source, "pages"), "url", ["page_id"], URL_RULES)


def document_groups(spark: SparkSession, source: str) -> DataFrame:
    """The SimHash fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(table(spark, source, "documents"), "doc_id", "text")
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def infilled_documents(spark: SparkSession, source: str) -> DataFrame:
    """Every document cut in three for fill-in-the-middle training, as digests of the training
    text and of the document read back from it."""
    docs = table(spark, source, "documents").select("doc_id", "text")
    made = infill.fill_in_middle(docs, "doc_id", "text")
    return made.select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"),
        F.sha2(infill.restored("output", "form").cast("binary"), 256).alias("restored_sha256"),
    )


def embedding_neighbours(spark: SparkSession, source: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one, among all others."""
    vectors = table(spark, source, "embeddings")
    index = neighbours.build_index(vectors, "vec_id", "embedding")
    found = neighbours.nearest(index, vectors.where("vec_id % 50 = 0"), "vec_id", "embedding", 5)
    return found.select("query_id", "rank", "vec_id", "score")
