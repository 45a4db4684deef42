"""Corpus jobs over the tables of a folder: each takes (spark, root) and returns a DataFrame."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsebank.llm import (
    encoding,
    fill_middle,
    line_dedup,
    ngram_join,
    packing,
    quality_rules,
    setsketch,
    sharding,
    substring_dedup,
    token_counts,
    topk_search,
    vector_codes,
    weak_labels,
)

SHARDS = 8
CONTEXT_TOKENS = 2048
END_ID = 2


def documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def word_tokenizer() -> str:
    """The word-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Shard and slot of every document, now and with one more shard."""
    placed = sharding.assign_shards(documents(spark, root), SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    return encoding.encode(documents(spark, root), word_tokenizer()).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Training sequences of at most 4096 tokens: one row for each piece of a document."""
    return packing.pack(documents(spark, root), word_tokenizer(), END_ID).drop("ids")


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Token count of every document, and whether it exceeds a context of 2048 tokens."""
    counts = token_counts.count_tokens(documents(spark, root), word_tokenizer())
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def judged_documents(spark: SparkSession, root: str) -> DataFrame:
    """Word statistics of every document and the verdict of the quality rules."""
    return quality_rules.judge(documents(spark, root))


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the passages of 35 words that appear anywhere else too."""
    marked = substring_dedup.repeated_passages(documents(spark, root).select("doc_id", "text"))
    cut = substring_dedup.cut_passages(marked)
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    vectors = spark.read.parquet(f"{root}/embeddings.parquet")
    return topk_search.top_k(vectors, vectors.where(F.col("vec_id") % 50 == 0))


def documents_without_common_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that three or more documents share."""
    cut = line_dedup.deduplicate_lines(documents(spark, root).select("doc_id", "text"))
    return cut.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


def near_duplicate_classes(spark: SparkSession, root: str) -> DataFrame:
    """Documents whose sets of 3-word shingles are at least 90 percent alike, by class."""
    return ngram_join.near_duplicates(documents(spark, root), n=3, percent=90)


def classified_documents(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document by a classifier trained on weak labels."""
    return weak_labels.classify(documents(spark, root))


def sketched_duplicate_classes(spark: SparkSession, root: str) -> DataFrame:
    """Documents whose sets of 4-word shingles are at least 80 percent alike, by class."""
    return setsketch.near_duplicates(documents(spark, root), n=4, percent=80)


def compressed_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Four-byte code of every embedding, with its error and a digest of the codebooks."""
    codes, codebooks = vector_codes.compress(spark.read.parquet(f"{root}/embeddings.parquet"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return vector_codes.with_label_errors(codes).select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def fill_in_middle_documents(spark: SparkSession, root: str) -> DataFrame:
    """Form, cuts and digests of every document's fill-in-the-middle training text."""
    framed = fill_middle.frame_texts(documents(spark, root))
    return fill_middle.digests(fill_middle.fill_in_middle(framed))
