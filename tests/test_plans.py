"""Plan shape: filters and column pruning reach the Parquet scan."""

from __future__ import annotations

import re

from ratewise.plans import flow, ratings, text


def _scans(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [line for line in plan.splitlines() if "FileScan" in line or "Scan parquet" in line]


def _read_columns(scan_line):
    schema = re.search(r"ReadSchema: struct<(.*?)>", scan_line).group(1)
    return {field.split(":")[0] for field in schema.split(",")}


def test_projections_are_pruned_at_the_scan(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    (scan,) = _scans(flow.flow_by_phone(spark, data_dir))
    assert _read_columns(scan) == {"phone", "up_flow", "down_flow"}
    (scan,) = _scans(text.word_count(spark, data_dir))
    assert _read_columns(scan) == {"line"}


def test_filters_are_pushed_to_the_scan(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    (scan,) = _scans(ratings.daily_rating_counts(spark, data_dir))
    assert "EqualTo(action,rate)" in scan
    assert "client" in _read_columns(scan) and "score" not in _read_columns(scan)
    (scan,) = _scans(flow.top_hosts_by_traffic(spark, data_dir))
    assert "IsNotNull(host)" in scan
    for scan in _scans(ratings.current_of(spark, data_dir)):
        assert "In(action, [rate,unrate]" in scan
        assert "client" not in _read_columns(scan) and "ingested_at" not in _read_columns(scan)
