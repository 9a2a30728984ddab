"""Exact deduplication against a persistent index of text digests.

The index is a Parquet table bucketed and sorted by digest.  A new batch is reduced to one
row per digest, anti-joined with the index by a sort-merge join that leaves the index where
it lies, and the digests that are new are appended.  The index remembers which batch added
a digest, so running a batch again repeats its first result.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.llm.rows import keep_rows, stored, text_digest
from ratewise.session import ensure_checkpoint_dir


class DigestIndex:
    """Digests of all texts kept so far: ``text_sha256``, ``keep_id``, ``batch``.

    ``path`` lies on storage that all executors share.  ``buckets`` is fixed when the index
    is created; choose it so that a bucket fits a task at the size the index will reach.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = 64, id_type: str = "bigint"):
        self.spark, self.path, self.buckets = spark, path, buckets
        self.name = f"text_digests_{uuid.uuid5(uuid.NAMESPACE_URL, path).hex}"
        spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name} (text_sha256 STRING, keep_id {id_type}, batch STRING) "
                  f"USING parquet CLUSTERED BY (text_sha256) SORTED BY (text_sha256) INTO {buckets} BUCKETS "
                  f"LOCATION '{path}'")

    def table(self) -> DataFrame:
        return self.spark.table(self.name)

    def append(self, rows: DataFrame) -> None:
        (rows.select("text_sha256", "keep_id", "batch").write.mode("append").format("parquet")
         .bucketBy(self.buckets, "text_sha256").sortBy("text_sha256").option("path", self.path).saveAsTable(self.name))


def deduplicate(docs: DataFrame, index: DigestIndex, batch: str, id_column: str = "doc_id",
                text_column: str = "text") -> DataFrame:
    """Decide for every row of ``docs`` whether it stays, and add the new texts to the index.

    Returns ``id_column, keep_id, group_size, kept, text_sha256``.  Of equal texts in the
    batch the row with the largest id stays, unless an earlier batch holds the text: then
    none stays and ``keep_id`` names the earlier row.  A null text is an empty text, a null
    id is smaller than any other, and of rows equal in both exactly one stays.  An empty
    batch gives an empty result.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    rows = docs.select(F.col(id_column).alias("doc_id"), text_digest(text_column).alias("text_sha256"),
                       F.monotonically_increasing_id().alias("row")).checkpoint()
    groups = rows.groupBy("text_sha256").agg(
        F.max("doc_id").alias("keep_id"), F.coalesce(F.max_by("row", "doc_id"), F.min("row")).alias("keep_row"),
        F.count(F.lit(1)).alias("group_size")).withColumn("batch", F.lit(batch))
    index.append(groups.join(index.table().hint("merge"), "text_sha256", "left_anti"))

    held = index.table().select("text_sha256", F.col("keep_id").alias("held_id"), F.col("batch").alias("held_by"))
    decided = groups.join(held.hint("merge"), "text_sha256").select(
        "text_sha256", "group_size", F.col("held_id").alias("keep_id"),
        F.when(F.col("held_by") == F.col("batch"), F.col("keep_row")).alias("keep_row"))
    return (rows.join(stored(decided, "dedup-groups"), "text_sha256")
            .select(F.col("doc_id").alias(id_column), "keep_id", "group_size",
                    F.coalesce(F.col("row") == F.col("keep_row"), F.lit(False)).alias("kept"), "text_sha256"))


def drop_copies(docs: DataFrame, index: DigestIndex, batch: str, id_column: str = "doc_id",
                text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` that :func:`deduplicate` keeps, with all their columns."""
    decisions = deduplicate(docs, index, batch, id_column, text_column)
    return keep_rows(docs, decisions.filter("kept"), id_column, text_column)
