"""Rare characters, names and numbers in text files, and destinations that exist."""

from __future__ import annotations

import os
import re
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F
from ratewise.functions.parsing import render_double
from ratewise.operators.graph import connected_components
from ratewise.operators.recommender import cooccurrence
from ratewise.plans.matrix import transpose_matrix_text
from ratewise.session import scratch_dir


def test_doubles_read_back_from_plain_decimals(spark):
    values = [1e25, 1e-20, 1.23456789012e-10, -4.5e-7, 1.7976931348623157e308, 5e-324, 12345678.9, 1e7, -1.5e22, 0.001, 5.0, 4.5, 0.0]
    df = spark.createDataFrame([(v,) for v in values], "v double").select("v", render_double("v").alias("text"))
    for v, text in df.collect():
        assert float(text) == v and "E" not in text and "." in text, (v, text)
    assert spark.range(1).select(render_double(F.lit(None).cast("double"))).first()[0] is None


def test_doubles_are_written_with_the_fewest_digits(spark):
    rng = np.random.default_rng(8)
    values = [-1.6130484589462314e17, 2e-3, 1e23, 9007199254740993.0, 0.1 + 0.2, *(rng.normal(size=2_000) * 10.0 ** rng.integers(-30, 30, 2_000)).tolist()]
    df = spark.createDataFrame([(v,) for v in values], "v double").select("v", render_double("v").alias("text"))
    for v, text in df.collect():
        assert float(text) == v and len(text.strip("-0.").replace(".", "").strip("0")) <= len(Decimal(repr(v)).normalize().as_tuple().digits), (v, text)


def test_matrix_names_stay_text_and_a_second_run_writes_nothing(spark):
    lines = spark.createDataFrame([(1, "01", "r\ta_1"), (2, "1", "r\tb_2"), (3, "1", "broken")],
                                  "line_id long, matrix_name string, line string")
    root = scratch_dir(spark, "matrix")
    got = transpose_matrix_text(lines, f"{root}/out", f"{root}/errors")
    assert sorted(map(tuple, got.collect())) == [("01", "a", "r_1"), ("1", "b", "r_2")]
    with pytest.raises(FileExistsError):
        transpose_matrix_text(lines, f"{root}/out", f"{root}/other")
    assert not os.path.exists(f"{root}/other".removeprefix("file:"))


def test_long_paths_are_one_component(spark):
    path = [1, *range(400, 1, -1)]
    edges = spark.createDataFrame(list(zip(path, path[1:])), "src long, dst long")
    nodes = spark.range(1, 402).withColumnRenamed("id", "node")
    got = {r.node: r.component for r in connected_components(nodes, edges).collect()}
    assert got == {n: 1 for n in range(1, 401)} | {401: 401}
