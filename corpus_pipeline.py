"""From raw documents to packed token sequences.

Five stages, each on all documents that the one before kept: drop toxic documents,
exact copies and near copies, mix the sources to their weights, and pack the rest.
Further columns of the documents are carried along, and an empty table gives an empty
result. Every stage is a function of (spark, docs, base_dir) and returns a DataFrame, which
:func:`run` writes as Parquet and reads again for the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.llm import exact_dedup, mixing, packing, shingle_join, toxicity
from postlens.plans.workspace import materialise

TOXIC = 0.5  # documents that score this or more are rejected


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents whose toxicity score is below the limit.

    The model learns from the table ``labels``, by ``doc_id``. Scores depend on the
    text alone; NULL and empty texts stay. Without labelled documents all stay.
    """
    labels = spark.read.parquet(f"{base_dir}/labels.parquet").select(F.col("doc_id").alias("labelled_id"), F.col("toxic").alias("label"))
    examples = docs.select("doc_id", "text").join(labels, on=F.col("doc_id") == F.col("labelled_id")).select("text", "label")
    return toxicity.keep_below(docs, toxicity.train(examples, label_col="label"), TOXIC)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each distinct text, that with the largest id; NULL counts as empty."""
    return exact_dedup.keep_one_copy(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group linked by 80 % equal five-word shingles.

    Documents without words are linked with nothing and stay.
    """
    return shingle_join.keep_one_of_each(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents left out or repeated so that the sources meet their weights."""
    return mixing.mix_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Pieces of the documents with their places in token sequences."""
    return packing.pack(docs).withColumnRenamed("id", "doc_id")


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
