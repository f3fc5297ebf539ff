"""Prepare a document collection for training, stage by stage.

Each stage takes (spark, docs, sf_dir) and works on all documents that the one
before it kept.  All but the last return the columns of ``documents``; the last
returns the encoded documents.  ``run`` writes each stage's result as Parquet
in the cluster's shared folder and reads it again for the next.
"""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlab.llm import byte_bpe, jobs
from flowlab.llm.benchmark_leaks import leaks
from flowlab.llm.near_duplicates import near_duplicate_groups
from flowlab.llm.repeated_lines import WHITE_SPACE, drop_repeated_lines
from flowlab.llm.stored import rows_with, stored
from flowlab.llm.toxicity import toxicity_score
from flowlab.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out the documents that count as toxic."""
    model = jobs.fit_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(toxicity_score(F.col("text"), model) < jobs.TOXIC_FROM)


def drop_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take lines out of a document that an earlier one holds; a document of which nothing is left goes.

    Documents that were blank before stay as they are.
    """
    left = drop_repeated_lines(docs, "doc_id", "text")
    left = left.where((F.col("n_dropped") == 0) | (F.translate("text", WHITE_SPACE, "") != ""))
    columns = {c: F.col("document")[c] for c in docs.columns}
    # a document that lost nothing keeps its text as it was, null included
    columns["text"] = F.when(F.col("n_dropped") > 0, F.col("text")).otherwise(columns["text"])
    if "n_chars" in columns:
        columns["n_chars"] = F.when(F.col("n_dropped") > 0, F.length("text").cast(docs.schema["n_chars"].dataType)
                                    ).otherwise(columns["n_chars"])
    return left.select(*[column.alias(name) for name, column in columns.items()])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of nearly equal ones, and documents without an id."""
    groups = near_duplicate_groups(docs, "doc_id", "text")
    gone = stored(groups.where("id != component").select(F.col("id").alias("doc_id")).distinct(), "near-duplicates")
    return rows_with(docs, gone, "doc_id", absent=True)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out the documents that hold an item of a benchmark."""
    found = leaks(F.col("text"), read_table(spark, sf_dir, "benchmark"), "item_id", "text")
    return docs.where(F.size(found) == 0)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, and whether they decode to its text."""
    tokens = byte_bpe.round_trip(spark, F.col("text"), jobs.tokenizer_file(jobs.BYTE_RANKS))
    whole = F.col("tokens.decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return docs.withColumn("tokens", tokens).select(
        "doc_id", "lang", "source", "tokens.ids", F.size("tokens.ids").alias("n_tokens"), whole.alias("round_trip"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_lines),
    ("near dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_leaks),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages applied to the documents table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
