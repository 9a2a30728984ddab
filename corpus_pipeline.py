"""From raw documents to packed training windows, one operator after another.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame, which is written to
the shared scratch folder and read again as the next stage's ``docs``.  All stages but the
last return rows and columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratewise.llm import decontamination, exact_dedup, near_dedup, packing, quality
from ratewise.llm.queries import learned_quality
from ratewise.llm.rows import stored
from ratewise.session import scratch_dir
from ratewise.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality model rejects."""
    return docs.filter(learned_quality(spark, data_dir).score() >= quality.CUT_SCORE)


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each text."""
    index = exact_dedup.DigestIndex(spark, scratch_dir(spark, "digest-index"))
    return exact_dedup.drop_copies(docs, index, "corpus")


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return near_dedup.drop_near_copies(docs, shingle=3, max_distance=2)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a passage of a benchmark item."""
    return decontamination.drop_contaminated(docs, read_table(spark, data_dir, "benchmark"), window=10)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack what is left into training windows."""
    return packing.pack_windows(docs)


STAGES = [
    ("quality", keep_good),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("benchmark passages", drop_benchmark_passages),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The packed windows of a folder's ``documents``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
