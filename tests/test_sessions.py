"""Traffic sessions from parts in any order, and as a stream with late records."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from compare import diff_rows
from ratewise.operators.sessions import join_sessions, sessions_of
from ratewise.session import scratch_dir
from ratewise.streaming.flows import RECORD_SCHEMA, stream_traffic_sessions

START = dt.datetime(2024, 2, 28, 23, 0, tzinfo=dt.timezone.utc)


def records(spark, minutes: list, phone: str = "1"):
    rows = [(k, phone, None, None if k % 3 == 0 else k, None, START + dt.timedelta(minutes=m)) for k, m in enumerate(minutes)]
    return spark.createDataFrame(rows, RECORD_SCHEMA)


def test_pauses_of_exactly_half_an_hour_go_on(spark):
    found = sessions_of(records(spark, [0, 30, 60, 90, 120.0001, 121, 121, 300])).orderBy("started_at").collect()
    assert [(r.records, r.up_total, r.down_total) for r in found] == [(4, 3, None), (3, 9, None), (1, 7, None)]
    assert found[0].ended_at - found[0].started_at == dt.timedelta(minutes=90)


def test_order_and_parts_do_not_matter(spark):
    minutes = [(k * 7919) % 3000 for k in range(150)]
    table = records(spark, minutes).union(records(spark, minutes[:40], "2"))
    whole = sessions_of(table).collect()
    parts = [sessions_of(table.filter(F.col("record_id") % 3 == k)) for k in range(3)]
    assert diff_rows(join_sessions(parts[2].union(parts[0]).union(parts[1])).collect(), whole) is None


def test_late_records_close_gaps_in_the_stored_sessions(spark):
    landing, root = scratch_dir(spark, "landing"), scratch_dir(spark, "sessions")
    table = records(spark, [0, 50, 500, 25, 520, 480, 1000, 75])
    for part in ("record_id < 3", "record_id BETWEEN 3 AND 5", "record_id > 5"):
        table.filter(part).coalesce(1).write.mode("append").parquet(landing)
        stored = stream_traffic_sessions(spark, landing, f"{root}/table", f"{root}/checkpoint", buckets=2)
    assert diff_rows(stored.read().collect(), sessions_of(table).collect()) is None
    assert sorted(r.records for r in stored.read().collect()) == [1, 3, 4]
