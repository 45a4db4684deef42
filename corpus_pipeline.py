"""From raw documents to training sequences: judge, deduplicate and pack a whole corpus.

`run(spark, root)` reads `documents.parquet` below `root` and applies `STAGES` in turn.  Each
stage is a function of (spark, docs, root); its result is written as Parquet below the cluster's
checkpoint folder and read again as the next one's documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsebank.llm import line_dedup, ngram_join, packing, quality_rules, substring_dedup
from pulsebank.llm.queries import END_ID, documents, word_tokenizer
from pulsebank.llm.storage import stored


def _with_text(cut: DataFrame, docs: DataFrame, text: Column) -> DataFrame:
    """The columns of `docs` with another text (and its length), without texts that have no word left."""
    rows = cut.withColumn("text", text).where(F.col("text").rlike(quality_rules.WORD))
    if "n_chars" in docs.columns:
        rows = rows.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return rows.select(*docs.columns)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take out lines that a source repeats, and documents that fail the quality rules."""
    cleaned = quality_rules.clean(docs)
    return _with_text(cleaned, docs, F.col("text"))


def drop_common_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Leave each line that three or more documents share in one of them."""
    return _with_text(line_dedup.deduplicate_lines(docs), docs, F.col("kept_text"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group that is at least 80 percent alike in 5-word shingles."""
    return ngram_join.keep_one(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take out passages of 35 words and more that appear anywhere else too."""
    cut = substring_dedup.cut_text(substring_dedup.repeated_passages(docs))
    return _with_text(cut, docs, F.col("text"))


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Encode the documents and cut them into training sequences of at most 4096 tokens."""
    return packing.pack(docs, word_tokenizer(), END_ID)


STAGES = [
    ("quality rules", apply_quality_rules),
    ("line dedup", drop_common_lines),
    ("near duplicates", drop_near_duplicates),
    ("substring dedup", drop_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """The training sequences of the documents below `root`."""
    docs = documents(spark, root)
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, root)
