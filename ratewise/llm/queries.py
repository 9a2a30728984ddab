"""Corpus jobs over the tables ``documents``, ``labels`` and ``benchmark`` of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.llm import (decontamination, exact_dedup, importance, infilling, line_dedup, near_dedup, packing, pii, quality, sharding,
                          simple8b, tokens)
from ratewise.llm.rows import free_name, whole_text
from ratewise.session import scratch_dir
from ratewise.sources.tables import read_table

#: One row in HOLDOUT_FOLDS is held out from learning.
HOLDOUT_FOLDS = 5
SHARDS = 24
END_ID = 2


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % HOLDOUT_FOLDS == 0


def learned_quality(spark: SparkSession, data_dir: str) -> quality.QualityModel:
    """The quality model of a folder's labelled documents, held-out rows excluded."""
    labels = read_table(spark, data_dir, "labels").filter(~_held_out())
    return quality.learn_quality(read_table(spark, data_dir, "documents"), labels)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document and whether it passes the cut."""
    model = learned_quality(spark, data_dir)
    return (read_table(spark, data_dir, "documents").select("doc_id", _held_out().alias("held_out"), model.score().alias("score"))
            .withColumn("predicted", (F.col("score") >= quality.CUT_SCORE).cast("int")))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents into shards by their id, then report where each one lies."""
    path = scratch_dir(spark, "shards")
    schema = sharding.write_shards(read_table(spark, data_dir, "documents"), path, "doc_id", SHARDS)
    text = whole_text()
    placed = sharding.read_shards(spark, path, schema, [
        F.col("doc_id"), (F.octet_length(text) + F.lit(8)).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"), sharding.shard_of(F.col("doc_id"), SHARDS + 1).alias("grown_shard"),
    ])
    return placed.toDF("doc_id", "size", "text_crc32", "law", "grown_shard", "shard", "slot").select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token-id files, then report each one's place and checksum from the files."""
    path = scratch_dir(spark, "token-files")
    simple8b.write_token_files(read_table(spark, data_dir, "documents"), path, _tokenizer("word_bpe_49k.json"), END_ID)
    return simple8b.token_checksums(spark, path)


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays of each group of equal texts, decided against a new index."""
    index = exact_dedup.DigestIndex(spark, scratch_dir(spark, "digest-index"))
    return exact_dedup.deduplicate(read_table(spark, data_dir, "documents"), index, "first")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document."""
    return pii.personal_data(read_table(spark, data_dir, "documents"))


def document_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into training windows, near copies apart."""
    docs = read_table(spark, data_dir, "documents")
    group = free_name(docs, "near_group")
    return packing.pack_windows(near_dedup.with_component(docs, group), cluster_column=group)


def document_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_dedup.near_duplicates(read_table(spark, data_dir, "documents"), shingle=3, max_distance=2)


def document_token_counts(spark: SparkSession, data_dir: str, limit: int = 512) -> DataFrame:
    """Size in bytes and tokens of every document, and whether it exceeds ``limit`` tokens."""
    counted = read_table(spark, data_dir, "documents").select(
        "doc_id", F.octet_length(whole_text()).cast("long").alias("n_bytes"),
        tokens.token_count(_tokenizer("byte_bpe_50k.json")).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages of ten words or more in every document."""
    return decontamination.contamination(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), window=10)


def document_infilling(spark: SparkSession, data_dir: str) -> DataFrame:
    """How every document was rearranged for filling in its middle, with digests of the output and of the text rebuilt from it."""
    made = read_table(spark, data_dir, "documents").select("doc_id", infilling.fill_in_middle().alias("made")).select("doc_id", "made.*")
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(infilling.original_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"))


def document_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of the documents, drawn by how much their words resemble the benchmark's; the others have no rank."""
    return importance.resample(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), ngrams=1)


def document_repeated_lines(spark: SparkSession, data_dir: str, min_docs: int = 10) -> DataFrame:
    """Number of lines of every document, how many of them occur in ``min_docs`` documents or more, and a digest of the rest."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return line_dedup.drop_repeated_lines(docs, min_docs, keep_first=False).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
