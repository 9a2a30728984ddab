"""Word counts kept current as lines of text arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.operators import text as tx
from ratewise.sources.keyed_table import LIVE, KeyedTable
from ratewise.streaming.common import read_landing, run

LINE_SCHEMA = "line_id bigint, file_name string, line_no int, line string"


def _replace_counts(old: DataFrame, new: DataFrame) -> DataFrame:
    fresh = new.select("word", "cnt")
    kept = old.join(fresh.select("word"), "word", "left_anti").select("word", "cnt")
    return kept.unionByName(fresh).withColumn(LIVE, F.lit(True))


def stream_word_counts(spark: SparkSession, landing: str, table_path: str, checkpoint: str,
                       buckets: int = 64, available_now: bool = True):
    """Count words of the lines landing in ``landing`` into a published counts table.

    The running totals live in the streaming state store (saved in
    ``checkpoint``); each batch emits the new totals of the words it touched, and
    those rows replace the stored ones in the keyed table at ``table_path``.  The
    totals are absolute, so replaying a batch after a restart writes the same rows.
    """
    table = KeyedTable(spark, table_path, ["word"], buckets)
    if not table.exists():
        table.create(spark.createDataFrame([], "word string, cnt bigint"))
    lines = read_landing(spark, landing, LINE_SCHEMA)
    counts = tx.word_count(tx.tokenize(lines, "line"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        table.apply(batch.select("word", F.col("cnt").cast("bigint")), _replace_counts, batch_id)

    run(counts, publish, checkpoint, "update", available_now=available_now, name=None)
    return table
