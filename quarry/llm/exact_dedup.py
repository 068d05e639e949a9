"""Exact deduplication against a persistent index of text digests.

The index is a table of SHA-256 digests, bucketed and sorted by digest. A batch of
documents is reduced to digests, joined with the index without moving the index, and
the digests that are new are appended. Texts are equal when their UTF-8 bytes are.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.storage import join_groups, read_documents, stored
from quarry.session import new_area


class DigestIndex:
    """Digests of all texts seen so far, each with the id of the document that stays.

    ``path`` is a folder that outlives the session; opening it again continues the
    index. ``buckets`` is fixed when the index is made: choose it so that one bucket of
    the full index suits one task. It defaults to the session's shuffle partitions.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        self.spark = spark
        self.table = "digest_index_" + hashlib.md5(path.encode()).hexdigest()[:16]
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        spark.sql(f"""CREATE TABLE IF NOT EXISTS {self.table} (digest BINARY, keep_id BIGINT) USING parquet
                      CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION '{path}'""")

    def read(self) -> DataFrame:
        return self.spark.table(self.table)

    def append(self, fresh: DataFrame) -> None:
        """Add rows whose digests the index lacks; each bucket is written by one task."""
        fresh.select("digest", "keep_id").repartition(self.buckets, "digest").write.insertInto(self.table)


def text_digest(text: str = "text"):
    """SHA-256 of the text's UTF-8 bytes; NULL counts as the empty text."""
    return F.unhex(F.sha2(F.coalesce(F.col(text), F.lit("")), 256))


def match_documents(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """Compare each document with the index and with the rest of its batch.

    Returns one row for each of ``docs``: ``doc_id``, ``digest``, ``keep_id`` (the
    document that stays), ``group_size`` (equal texts in this batch) and ``kept``. Of
    equal texts in a batch the largest ``doc_id`` stays, NULL being the smallest; a text
    that the index knew before keeps the document named there. Of rows that repeat both
    id and text, one stays. Running a batch again gives the same result. An empty batch
    gives no rows.
    """
    digests = stored(docs.select("doc_id", text_digest().alias("digest"),
                                 F.monotonically_increasing_id().alias("row")), "digests")
    groups = digests.groupBy("digest").agg(F.max(F.struct("doc_id", "row")).alias("last"),
                                           F.count("*").alias("group_size"))
    fresh = groups.join(index.read(), "digest", "left_anti")
    index.append(fresh.select("digest", F.col("last.doc_id").alias("keep_id")))
    known = stored(groups.join(index.read(), "digest"), "digest-groups")
    return join_groups(digests, known, "digest", "group_size", digests.count()).select(
        "doc_id", "digest", "keep_id", "group_size",
        ((F.col("row") == F.col("last.row")) & F.col("doc_id").eqNullSafe(F.col("keep_id"))).alias("kept"))


def drop_copies(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """The documents that stay, with all their columns. See match_documents."""
    stay = match_documents(docs, index).groupBy("digest", "doc_id").agg(
        F.max("kept").alias("kept"), F.count("*").alias("rows")).filter("kept")
    row = docs.select(F.struct("*").alias("doc"), F.col("doc_id").alias("id"), text_digest().alias("text_digest"))
    found = row.join(stay.hint("merge"), F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("text_digest") == F.col("digest")))
    repeated = found.filter("rows > 1").dropDuplicates(["text_digest", "id"])
    return found.filter("rows = 1").unionByName(repeated).select("doc.*")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document the one that stays of all with exactly its text, through a new index."""
    index = DigestIndex(spark, new_area(spark, "digest-index"))
    return match_documents(read_documents(spark, data_dir), index).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


#: The same result by one grouping, for comparison in tests.
EXACT_COPIES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW same AS (PARTITION BY coalesce(text, ''))
"""
