"""Sparse matrices as text, and traffic totals."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ratewise.operators import flow as fl
from ratewise.operators import matrix as mx
from ratewise.plans.matrix import transpose_matrix_text
from ratewise.session import scratch_dir
from ratewise.sources.matrix_text import matrix_cells, matrix_errors

# A small matrix made up for the test: explicit zero, negative, repeated cell, trailing comma.
EXAMPLE = ["1\t1_0,2_3,3_-1", "2\t1_1.50,3_5", "10\t2_7,2_8,"]


def _lines(spark, lines, name="m"):
    return spark.createDataFrame([(i, name, l) for i, l in enumerate(lines)], "line_id long, matrix_name string, line string")


def test_transpose_example(spark):
    lines = _lines(spark, EXAMPLE)
    assert matrix_cells(lines).count() == 7
    root = scratch_dir(spark, "mx")
    rows = transpose_matrix_text(lines, f"{root}/t", f"{root}/e")
    assert sorted((r.row_id, r.cells) for r in rows.collect()) == [
        ("1", "1_0,2_1.50"), ("2", "1_3,10_7,10_8"), ("3", "1_-1,2_5")]
    with pytest.raises(Exception, match="already exists"):
        transpose_matrix_text(lines, f"{root}/t", f"{root}/e2")


def test_malformed_lines_are_set_aside(spark):
    # Matrix lines made up for the test, most deliberately malformed.
    lines = _lines(spark, ["1 1_2", "2\t", "3\t,,", "4\t1_2,5", "5\t1_2,_", "6\t_3", "7\t1_2\textra"])
    reasons = {r.line_id: r.reason for r in matrix_errors(lines).collect()}
    assert reasons == {0: "no_tab", 1: "no_cells", 2: "no_cells", 3: "bad_cell", 4: "bad_cell"}
    cells = sorted(map(tuple, matrix_cells(lines).select("row_id", "col_id", "val").collect()))
    assert cells == [("6", "", "3"), ("7", "1", "2")]


def test_transposing_twice_is_identity_and_needs_no_shuffle(spark):
    cells = matrix_cells(_lines(spark, EXAMPLE))
    twice = mx.transpose(mx.transpose(cells))
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, cells.collect()))
    plan = mx.transpose(cells)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan


def test_matrices_never_mix(spark):
    lines = _lines(spark, ["1\t1_a"], "m1").unionByName(_lines(spark, ["1\t1_b"], "m2"))
    rows = mx.matrix_rows(mx.transpose(matrix_cells(lines))).collect()
    assert sorted((r.matrix_name, r.row_id, len(r.cells)) for r in rows) == [("m1", "1", 1), ("m2", "1", 1)]


def test_flow_totals(spark):
    df = spark.createDataFrame([(100, 250), (0, 0), (3000000000, 3000000000), (None, 5)], "up_flow long, down_flow long")
    totals = [r.sum_flow for r in fl.flow_total(df).collect()]
    assert totals == [350, 0, 6000000000, None]
    assert fl.flow_total(df).select(fl.render_flow()).first()[0] == "100\t250\t350"


def test_flow_total_overflow_raises(spark):
    df = spark.createDataFrame([(9223372036854775807, 1)], "up_flow long, down_flow long")
    with pytest.raises(Exception, match="(?i)overflow"):
        fl.flow_total(df).collect()


def test_sum_total_counts_only_complete_records(spark):
    df = spark.createDataFrame([("p", None, 5), ("p", 3, None), ("q", None, None)],
                               "phone string, up_flow long, down_flow long")
    got = {r.phone: tuple(r)[1:] for r in fl.flow_by_phone(df).collect()}
    assert got == {"p": (2, 3, 5, None), "q": (1, None, None, None)}
    assert fl.host_traffic(df.withColumn("host", F.lit(" A.x "))).first().host == "a.x"
