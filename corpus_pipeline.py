"""Prepare a training corpus from raw documents, stage by stage.

Each stage takes (spark, docs, data_dir) and works on all that the one before kept. Its
result is written as Parquet, and read again as the next one's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import bpe, exact_dedup, mixing, near_dedup, quality
from quarry.llm.storage import read_documents, stored
from quarry.session import new_area


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that the quality classifier accepts. Texts that are NULL, empty or blank go."""
    model = quality.learnt_model(spark, docs, data_dir)
    rows = docs.select(F.struct("*").alias("doc"), "text")  # whatever the columns of documents are called
    return quality.score_documents(rows, model).filter("quality_score >= 0.5").select("doc.*")


def without_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each text, with the largest id; of rows that repeat both, one."""
    return exact_dedup.drop_copies(docs, exact_dedup.DigestIndex(spark, new_area(spark, "digest-index")))


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: five-word shingles, similarity 0.8 or more."""
    return near_dedup.drop_near_copies(docs)


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents, each as often as its source's weight asks for, with their ``position`` in training from 0 to 1.

    A NULL source is one like any other. A column ``position`` of the documents is replaced.
    """
    return mixing.mix_documents(docs, position="position")


def encoded(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of the training stream by position, and a digest of the text decoded from them."""
    return bpe.encode_documents(docs, keep=["position"], decoded=True).select(
        "position", "doc_id", "ids", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("decoded", 256).alias("decoded_sha256"))


STAGES = [
    ("quality classifier", good_quality),
    ("exact dedup", without_copies),
    ("near dedup", without_near_copies),
    ("source mix", mixed),
    ("encoding", encoded),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The encoded training stream of all documents, in training order."""
    docs = read_documents(spark, data_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs.orderBy("position", "doc_id")  # files are read back in any order
