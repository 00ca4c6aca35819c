"""The text pipeline: from raw documents to clean, different, tokenised training text.

Each stage takes the session, the documents that the stage before it kept, and the folder of
input tables. What it returns is written as Parquet in the cluster's shared folder and read
back as the next stage's input, so a lost executor costs at most one stage's tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.llm import bpe, decontamination, exact_dedup, quality, queries, simhash
from txrisk.llm.common import stored, table


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier does not reject."""
    model = queries.quality_model(spark, sf_dir, docs)
    return quality.keep_good(docs, "text", model, queries.QUALITY_THRESHOLD)


def different_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document for each text."""
    return exact_dedup.drop_exact_duplicates(docs, "doc_id", "text")


def dissimilar_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document for each group of near copies."""
    return simhash.drop_near_duplicates(docs, "doc_id", "text", queries.SHINGLE_WORDS, queries.MAX_BITS)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with every passage of a benchmark item cut out."""
    kept = decontamination.remove_items(docs, "text", table(spark, sf_dir, "benchmark"), "item_id", "text")
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def token_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's token ids and the text they decode to."""
    tokens = bpe.encode_texts(docs, "doc_id", "text", queries.tokenizer_file())
    n_tokens = (F.octet_length("token_ids") / 4).cast("long")
    return tokens.select(F.col("id").alias("doc_id"), n_tokens.alias("n_tokens"), "token_ids", F.col("decoded").alias("text"))


STAGES = [
    ("quality", good_documents),
    ("exact_dedup", different_documents),
    ("near_dedup", dissimilar_documents),
    ("decontamination", without_benchmarks),
    ("tokens", token_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to the documents of ``sf_dir``."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"stage-{name}")
    return docs
