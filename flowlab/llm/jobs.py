"""The operators applied to stored tables, as jobs that take (spark, data_dir)."""
from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlab.llm import byte_bpe, language, toxicity
from flowlab.llm.benchmark_leaks import leaks
from flowlab.llm.exact_duplicates import exact_duplicate_groups
from flowlab.llm.near_duplicates import near_duplicate_groups
from flowlab.llm.page_text import page_text
from flowlab.llm.repeated_lines import drop_repeated_lines
from flowlab.llm.simhash_duplicates import simhash_groups
from flowlab.llm.token_counts import token_count
from flowlab.llm.web_archives import read_archives, write_archives
from flowlab.sources.tables import read_table

# Texts of more tokens than this don't fit the context of a small model.
CONTEXT_TOKENS = 2048
# From this score on a text counts as toxic.
TOXIC_FROM = 0.7
# At most so many confirmed toxic documents are looked up to learn from.
CONFIRMED_DOCUMENTS = 20_000

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"


def tokenizer_file(name: str) -> str:
    """Path of a vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(key: Column) -> Column:
    """Whether a row is kept from training, so that it can test what was learned: a third of all rows."""
    return F.coalesce(F.crc32(key.cast("string")) % 3 == 1, F.lit(False))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and word-level tokens of every document, and whether it exceeds a small model's context."""
    counted = read_table(spark, data_dir, "documents").select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_count(spark, F.col("text"), tokenizer_file(WORD_TOKENIZER)).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def fit_toxicity(documents: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """Learn toxicity from the documents that are not held out.

    Confirmed are those marked toxic in ``labels``; all others count as
    unlabelled, and the labels only say how many of them are toxic.
    """
    marked = labels.where(~held_out(F.col("doc_id")) & F.col("toxic").isNotNull())
    toxic = marked.where("toxic = 1").select("doc_id").distinct()
    prior = marked.agg(F.avg((F.col("toxic") == 1).cast("int"))).first()[0] or 0.0
    # a bounded number of ids, so that no text has to be shuffled to find the confirmed ones
    confirmed = toxic.orderBy(F.xxhash64("doc_id"), "doc_id").limit(CONFIRMED_DOCUMENTS)
    texts = (documents.where(~held_out(F.col("doc_id"))).select("doc_id", "text")
             .join(F.broadcast(confirmed.withColumn("confirmed", F.lit(True))), "doc_id", "left")
             .select("text", F.coalesce("confirmed", F.lit(False)).alias("confirmed")))
    return toxicity.fit(texts, prior)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of them."""
    documents = read_table(spark, data_dir, "documents")
    model = fit_toxicity(documents, read_table(spark, data_dir, "labels"))
    scored = documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                              toxicity.toxicity_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def document_byte_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document's byte-level token ids and of the bytes they decode to."""
    encoded = read_table(spark, data_dir, "documents").select(
        "doc_id", byte_bpe.round_trip(spark, F.col("text"), tokenizer_file(BYTE_RANKS)).alias("tokens"))
    return encoded.select("doc_id", "tokens.*").select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from two thirds of them."""
    documents = read_table(spark, data_dir, "documents")
    model = language.fit(documents.where(~held_out(F.col("doc_id"))))
    found = documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                             language.language_of(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of nearly equal documents that each document belongs to; its first one is kept."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"), "doc_id", "text")
    return groups.select(F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"),
                         (F.col("id") == F.col("component")).alias("kept"))


def document_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each benchmark item found in a document, with the passage and its distance from the item."""
    found = leaks(F.col("text"), read_table(spark, data_dir, "benchmark"), "item_id", "text", short_items=True)
    return (read_table(spark, data_dir, "documents").select("doc_id", F.explode(found).alias("leak"))
            .select("doc_id", F.col("leak.item").alias("item_id"), "leak.distance", "leak.passage"))


def document_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of equal documents that each document belongs to, and which one stays."""
    groups = exact_duplicate_groups(read_table(spark, data_dir, "documents"), "doc_id", "text")
    return groups.select(F.col("id").alias("doc_id"), "keep_id", "group_size", (F.col("id") == F.col("keep_id")).alias("kept"),
                         F.lower(F.hex("digest")).alias("text_sha256"))


def document_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines each document loses because an earlier one holds them, and a fingerprint of the rest."""
    left = drop_repeated_lines(read_table(spark, data_dir, "documents"), "doc_id", "text")
    return left.select("document.doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def page_archive_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to web archives and list the records read back from them."""
    pages = read_table(spark, data_dir, "pages")
    back = read_archives(write_archives(pages, "page_id", "url", "html"))
    kind = pages.schema["page_id"].dataType
    # a revisit record tells the length and digest of the payload that it stands for
    return back.select(F.col("id").cast(kind).alias("page_id"), F.col("payload_length").alias("payload_bytes"),
                       F.col("digest").alias("payload_digest"), F.col("type").alias("record_type"),
                       F.col("refers_to").cast(kind).alias("refers_to"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The visible text of every page, laid out as a reader sees it."""
    return read_table(spark, data_dir, "pages").select("page_id", "url", page_text(F.col("html")).alias("text"))


def document_fingerprint_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document, and the group of documents whose fingerprints are nearly equal."""
    groups = simhash_groups(read_table(spark, data_dir, "documents"), "doc_id", "text")
    return groups.select(F.col("id").alias("doc_id"), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
                         F.col("component").alias("component_id"))
