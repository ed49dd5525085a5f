"""One query per operator over a folder of Parquet tables.

Each takes a session and the folder and returns the operator's result for the
whole table under the column names its users join on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.llm import (
    alignment, chat, decontamination, exact_dedup, mixing, packing, paragraph_dedup, repeated_spans, shingle_join, token_files, toxicity, vector_join
)


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def exact_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents are exact copies, and which copy stays."""
    found = exact_dedup.exact_copies(_table(spark, base_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


def mixed_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words a mixture of all sources takes of each document."""
    plan = mixing.plan_mix(_table(spark, base_dir, "documents"))
    return plan.select(F.col("id").alias("doc_id"), "size", "source_size", "target", "taken", "shards")


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """The documents packed into token sequences, one row per piece."""
    return packing.pack(_table(spark, base_dir, "documents")).withColumnRenamed("id", "doc_id")


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones that are not held out."""
    docs = _table(spark, base_dir, "documents").select("doc_id", "text")
    labels = _table(spark, base_dir, "labels").select(F.col("doc_id").alias("labelled_id"), "toxic")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    examples = docs.where(~held_out).join(labels, on=F.col("doc_id") == F.col("labelled_id")).select("text", "toxic")
    scored = toxicity.score(docs, toxicity.train(examples)).withColumnRenamed("id", "doc_id")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "sentence", "sentence_score"
    )


def shingle_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents linked by 85 % equal four-word shingles."""
    found = shingle_join.near_duplicates(_table(spark, base_dir, "documents"), words=4, percent=85)
    return found.select(F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"))


def token_files_read_back(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's place, length and checksum in the compressed token files."""
    return token_files.through_files(_table(spark, base_dir, "documents")).withColumnRenamed("id", "doc_id")


def repeated_paragraphs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Paragraphs and passages that repeat an earlier one, with the one that stays."""
    found = paragraph_dedup.repeated_paragraphs(_table(spark, base_dir, "documents"))
    return found.withColumnsRenamed({"id": "doc_id", "keep_id": "keep_doc_id"})


def near_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links and components of all embeddings at a cosine of 0.95."""
    found = vector_join.near_vectors(_table(spark, base_dir, "embeddings"))
    return found.select(F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"), (F.col("id") == F.col("component")).alias("kept"))


def formatted_chats(spark: SparkSession, base_dir: str) -> DataFrame:
    """All conversations with repaired roles, rendered turn by turn."""
    return chat.format_chats(_table(spark, base_dir, "conversations")).withColumnRenamed("conv", "conv_id")


def without_repeated_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document without byte strings of 400 that occur elsewhere."""
    return repeated_spans.remove_repeats(_table(spark, base_dir, "documents")).withColumnRenamed("id", "doc_id").drop("kept")


def benchmark_text_in_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of every document repeat benchmark items, and which items."""
    found = decontamination.find_benchmark_text(_table(spark, base_dir, "documents"), _table(spark, base_dir, "benchmark"))
    return found.select(
        F.col("id").alias("doc_id"), "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def aligned_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the tokens of two vocabularies line up in every document."""
    return alignment.align(_table(spark, base_dir, "documents"), digest=True).withColumnsRenamed({"id": "doc_id", "groups": "groups_sha256"})
