"""Each text operator applied to its table of a data folder, with production parameters.

Every function takes the session and the folder and reads the whole table. Results carry
checksums of texts, ids and spans, so that two runs can be compared without their content.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.llm import (
    bpe,
    decontamination,
    exact_dedup,
    language_model,
    personal_data,
    quality,
    repeats,
    sharding,
    simhash,
    source_audit,
    url_filter,
    warc,
)
from txrisk.llm.common import table

SHINGLE_WORDS, MAX_BITS = 3, 2
N_SHARDS = 16
QUALITY_THRESHOLD = 0.3
REPEAT_BYTES = 200


def joined_hash(parts: Column) -> Column:
    return F.sha2(F.concat_ws(",", parts), 256)


def tokenizer_file(folder: str | None = None) -> str:
    """The content of the byte-level BPE tokenizer in ``folder``, by default TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def benchmark_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document lie in passages of benchmark items, and of which items."""
    docs, items = table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark")
    found = decontamination.find_items(docs, "text", items, "item_id", "text", carry=["doc_id"])
    n_hit = F.aggregate("hit_spans", F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["start"])
    return found.select(
        "row.doc_id", "n_words", n_hit.alias("n_hit"), F.size("item_ids").cast("long").alias("n_items"),
        joined_hash(F.col("item_ids")).alias("items_sha256"), (n_hit > 0).alias("contaminated"),
    )


def repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document lies in passages of 200 bytes or more that occur elsewhere too."""
    docs = table(spark, tables_dir, "documents")
    cut = repeats.remove_repeats(docs, "text", REPEAT_BYTES, carry=["doc_id"])
    n_removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["start"])
    return cut.select(
        "row.doc_id", (F.octet_length("kept") + n_removed).alias("n_bytes"), n_removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )


def held_out(doc_id: Column, remainder: int) -> Column:
    """A fixed fifth of the documents."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == remainder


def quality_model(spark: SparkSession, tables_dir: str, docs: DataFrame) -> quality.QualityModel:
    """The quality model learned from the labels of documents that are not held out."""
    labels = table(spark, tables_dir, "labels").where(~held_out(F.col("doc_id"), 0))
    return quality.fit_quality(docs, labels, "doc_id", "text", "quality")


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The probability that a reader would call a document good, learned from labels."""
    docs = table(spark, tables_dir, "documents")
    scored = quality.score_quality(docs, "text", quality_model(spark, tables_dir, docs), carry=["doc_id"])
    return scored.select(
        "row.doc_id", F.coalesce(held_out(F.col("row.doc_id"), 0), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each document, the one that stays of all documents with the same text."""
    links = exact_dedup.exact_duplicates(table(spark, tables_dir, "documents"), "doc_id", "text")
    return links.withColumnRenamed("id", "doc_id")


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The records of WARC archives written from all pages, as read back from the files."""
    folder = warc.write_archives(table(spark, tables_dir, "pages"), "page_id", "url", "html")
    found = warc.read_archives(spark, folder)
    return found.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and the group of near copies it belongs to."""
    groups = simhash.near_duplicates(table(spark, tables_dir, "documents"), "doc_id", "text", SHINGLE_WORDS, MAX_BITS)
    return groups.select(
        F.col("id").alias("doc_id"),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The number and checksum of each document's tokens, and the checksum of the decoded text."""
    encoded = bpe.encode_texts(table(spark, tables_dir, "documents"), "doc_id", "text", tokenizer_file())
    return encoded.select(
        F.col("id").alias("doc_id"),
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard and slot of each document, and its shard if there were one more."""
    tree = sharding.even_tree(N_SHARDS)
    rows = sharding.assign_shards(
        table(spark, tables_dir, "documents"), "doc_id", "text", tree, sharding.even_tree(N_SHARDS + 1)
    )
    return rows.select(
        F.col("id").alias("doc_id"), "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard"
    )


def language_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How probable each document is to a language model that has not seen the held-out fifth."""
    docs = table(spark, tables_dir, "documents")
    is_held_out = F.coalesce(held_out(F.col("doc_id"), 1), F.lit(False))
    scored = language_model.score_texts(docs, "text", ~is_held_out, carry=["doc_id"])
    return scored.select(
        "row.doc_id", F.coalesce(held_out(F.col("row.doc_id"), 1), F.lit(False)).alias("held_out"),
        "n_tokens", "n_known", "train_tokens", "base_score", "score",
    )


def personal_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document holds e-mail and network addresses, card and phone numbers."""
    docs = table(spark, tables_dir, "documents")
    found = personal_data.find_personal_data(docs, "text", carry=["doc_id"])
    names = F.array(*map(F.lit, personal_data.KINDS))
    listed = lambda c: F.transform(c, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["stop"]))
    count = lambda k: F.size(F.filter("base", lambda s: s["kind"] == k)).cast("long")
    return found.select(
        "row.doc_id", *[count(k).alias(f"n_{kind}") for k, kind in enumerate(personal_data.KINDS)],
        joined_hash(listed("base")).alias("base_sha256"), F.concat_ws(",", listed("spans")).alias("spans"),
    )


#: Hosts and paths that the archive takes or leaves whatever their words.
URL_RULES = [
    ("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"), ("com", "/de/", "block"),
]


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether to keep each page by its URL: by rules first, by a vocabulary of URL words else."""
    judged = url_filter.judge_urls(table(spark, tables_dir, "pages"), "url", URL_RULES, carry=["page_id"])
    return judged.select("row.page_id", "host", "path", "rule", "verdict")


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the sources of each language differ in their words, and by which words."""
    return source_audit.audit_sources(table(spark, tables_dir, "documents"), "lang", "source", "text")
