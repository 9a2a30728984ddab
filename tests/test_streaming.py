"""Streaming jobs survive a stop: run on part of the input, add the rest, run again."""

from __future__ import annotations

import datetime as dt
import os
import time

import pytest
from ratewise.operators import text as tx
from ratewise.session import scratch_dir
from ratewise.streaming import text as ts

SCHEMA = ("rating_id long, user_id long, item_id long, score double, action string, "
          "rated_at timestamp, ingested_at timestamp, client string")


def _land(spark, df, landing):
    folder = landing[len("file:"):] if landing.startswith("file:") else landing
    before = set(os.listdir(folder)) if os.path.isdir(folder) else set()
    df.coalesce(1).write.mode("append").parquet(landing)
    stamp = time.time()
    for name in sorted(set(os.listdir(folder)) - before):
        os.utime(os.path.join(folder, name), (stamp, stamp))
    time.sleep(1.1)


def test_word_counts_resume_without_loss_or_double_counting(spark):
    lines = [(i, "f", i, text) for i, text in enumerate(["a b", "b  c", "", "a", "   ", "c c c"])]
    df = spark.createDataFrame(lines, "line_id long, file_name string, line_no int, line string")
    landing, root = scratch_dir(spark, "landing"), scratch_dir(spark, "wc")
    _land(spark, df.filter("line_id < 3"), landing)
    ts.stream_word_counts(spark, landing, f"{root}/t", f"{root}/cp", buckets=4)
    _land(spark, df.filter("line_id >= 3"), landing)
    table = ts.stream_word_counts(spark, landing, f"{root}/t", f"{root}/cp", buckets=4)
    ts.stream_word_counts(spark, landing, f"{root}/t", f"{root}/cp", buckets=4)
    expected = sorted(map(tuple, tx.word_count(tx.tokenize(df)).collect()))
    assert sorted(map(tuple, table.read().collect())) == expected


def _events(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)
