"""Jobs on sorted tables: a page of the largest documents, an ordered holdout."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.ordered import slice_rows, split_ordered
from quarry.sources.raw import read_raw


def largest_documents(spark: SparkSession, data_dir: str, skip: int = 100, take: int = 100) -> DataFrame:
    """One page of the documents from the largest down."""
    docs = read_raw(spark, data_dir, "documents").select("doc_id", "n_chars")
    return slice_rows(docs, [F.desc_nulls_last("n_chars"), F.asc("doc_id")], skip, take).select("position", "doc_id", "n_chars")


def ordered_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first four fifths of the vectors train, the others test."""
    return split_ordered(read_raw(spark, data_dir, "embeddings").select("vec_id"), ["vec_id"])


# ------------------------------------------------------ reference SQL (DuckDB)

LARGEST_DOCUMENTS_SQL = """
SELECT row_number() OVER (ORDER BY n_chars DESC NULLS LAST, doc_id NULLS FIRST) AS position, doc_id, n_chars
FROM documents QUALIFY position BETWEEN 101 AND 200
"""

ORDERED_HOLDOUT_SQL = """
SELECT vec_id, row_number() OVER (ORDER BY vec_id NULLS FIRST) AS position,
       CASE WHEN position <= 4 * count(*) OVER () // 5 THEN 'train' ELSE 'test' END AS split
FROM embeddings
"""
