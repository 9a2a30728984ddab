"""Ingest uploaded rating files as they land, exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.sources.rating_files import parse_rating_lines
from ratewise.streaming.common import read_landing, run

LINE_SCHEMA = "line_id bigint, file_name string, line_no int, line string"


def stream_ingest_rating_lines(spark: SparkSession, landing: str, out: str, checkpoint: str,
                               files_per_batch: int = 1, available_now: bool = True) -> None:
    """Validate the lines of each landed file and append them to two tables.

    Valid lines go to ``<out>/ratings`` as typed rows, invalid ones with their
    reason to ``<out>/quarantine``.  Each batch writes its own ``batch=<id>``
    folder in both, replacing it if the batch is replayed after a restart, and the
    checkpoint fixes which files belong to which batch; so every file lands
    exactly once, even when a run stops part way through.
    """
    lines = read_landing(spark, landing, LINE_SCHEMA, files_per_batch)
    parsed = parse_rating_lines(lines).select("line_id", "file_name", "line_no", "line", "user_id",
                                              "item_id", "score", "reason")

    def land(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            (batch.filter(F.col("reason").isNull()).select("line_id", "user_id", "item_id", "score")
             .write.mode("overwrite").parquet(f"{out}/ratings/batch={batch_id}"))
            (batch.filter(F.col("reason").isNotNull()).select("line_id", "file_name", "line_no", "line", "reason")
             .write.mode("overwrite").parquet(f"{out}/quarantine/batch={batch_id}"))
        finally:
            batch.unpersist()

    run(parsed, land, checkpoint, "append", available_now=available_now)


def read_landed(spark: SparkSession, out: str) -> tuple[DataFrame, DataFrame]:
    """The typed ratings and the quarantine written by :func:`stream_ingest_rating_lines`."""
    ratings = spark.read.parquet(f"{out}/ratings").select("line_id", "user_id", "item_id", "score")
    quarantine = spark.read.parquet(f"{out}/quarantine").drop("batch")
    return ratings, quarantine
