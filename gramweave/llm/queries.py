"""Corpus jobs over a folder of tables: each applies one operator to its whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gramweave.llm.benchmarks import find_benchmark_items
from gramweave.llm.byte_bpe import Tokenizer
from gramweave.llm.divergence import rate_distributions
from gramweave.llm.filter_audit import audit_filters
from gramweave.llm.jaccard import similar_documents
from gramweave.llm.lines import drop_shared_lines
from gramweave.llm.quality import fit_quality, rate_quality
from gramweave.llm.ranked_search import rank_documents
from gramweave.llm.sharding import balanced_shards
from gramweave.llm.substrings import remove_repeated_strings
from gramweave.sources.tables import read_table

SHARDS = 24


def remove_repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sizes and a digest of every document without the 400-byte strings that occur more than once."""
    return remove_repeated_strings(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"]).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def encode_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the text decoded from them, for every document."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    tokenizer = Tokenizer(spark, path)
    encoded = read_table(spark, sf_dir, "documents").select("doc_id", tokenizer.encode(F.col("text")).alias("ids"))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(tokenizer.decode(F.col("ids")), 256).alias("decoded_sha256"),
    )


def shard_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents in 24 shards of equal row counts, equal texts together where they fit."""
    text = F.coalesce("text", F.lit(""))
    rows = read_table(spark, sf_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        F.md5("text").alias("text_md5"),
    )
    return balanced_shards(rows, "text_md5", SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def group_similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of 0.9 or more of their three-word shingles."""
    return similar_documents(read_table(spark, sf_dir, "documents"), n=3, threshold=90).drop("text_key")


def rate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Class probabilities of every document and whether it is kept for training."""
    docs = read_table(spark, sf_dir, "documents")
    return rate_quality(docs.select("doc_id", "text"), fit_quality(docs, read_table(spark, sf_dir, "labels"))).drop("text")


def dedup_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Line counts and a digest of the text left after dropping lines that five documents or more share."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return drop_shared_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("kept_text", F.lit("")), 256).alias("kept_sha256")
    )


def find_leaked_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that contain benchmark items, with the share of each item's shingles found."""
    return find_benchmark_items(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))


def audit_document_filters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What five filters remove from each source, in every order, and how many labelled documents that costs.

    A: under 200 words; B: under half of the words distinct; C: over 2 % capitals; D: holds
    a mark that prose lacks; E: a copy of a document with a smaller id.
    """
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, sf_dir, "documents").select(
        "doc_id", "source", text.alias("text"), F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "").alias("words")
    )
    n_words = F.size("words")
    filters = {
        "A": n_words < 200,
        "B": 100 * F.size(F.array_distinct("words")) < 50 * n_words,
        "C": 100 * F.regexp_count("text", F.lit("[A-Z]")) > 2 * F.length("text"),
        "D": F.col("text").rlike("[#$%&*|]"),
    }
    labels = read_table(spark, sf_dir, "labels")
    marks = labels.select("doc_id", (F.col("quality") == 1).alias("good"), (F.col("toxic") == 1).alias("toxic"))
    return audit_filters(docs, filters, F.col("source"), copies="E", marks=marks)


def rate_document_distributions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Plain counts of every document and whether its characters and words are spread as in its language."""
    return rate_distributions(read_table(spark, sf_dir, "documents"))


def rank_for_benchmark(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return rank_documents(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
