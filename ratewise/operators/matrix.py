"""Sparse matrices kept as cells ``(matrix_name, row_id, col_id, val)``.

Cells stay in coordinate form for all work, so no single row ever has to fit in
one value until it is rendered for output.  Transposing is a projection that swaps
two labels and needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def transpose(cells: DataFrame) -> DataFrame:
    """Move every cell ``(r, c, v)`` to ``(c, r, v)`` within its matrix."""
    return cells.select("matrix_name", F.col("col_id").alias("row_id"),
                        F.col("row_id").alias("col_id"), "val")


def matrix_rows(cells: DataFrame) -> DataFrame:
    """One row per ``(matrix_name, row_id)`` with its ``(col_id, val)`` cells.

    Cells are ordered by column label then value as strings, in byte order; repeated
    cells appear as often as listed.
    """
    return cells.groupBy("matrix_name", "row_id").agg(
        F.sort_array(F.collect_list(F.struct("col_id", "val"))).alias("cells"))


def render_cells(cells_col: str = "cells"):
    """``col_val,col_val`` text of a row's cells."""
    return F.array_join(F.transform(F.col(cells_col), lambda c: F.concat(c["col_id"], F.lit("_"), c["val"])), ",")


def matrix_stats(cells: DataFrame) -> DataFrame:
    """Per matrix: distinct row labels, distinct column labels and cells.

    Each distinct count is its own two-step aggregation (per label, then per
    matrix), so a large matrix is counted by many tasks.
    """
    rows = cells.groupBy("matrix_name", "row_id").agg(F.count(F.lit(1)).alias("_n"))
    per_rows = rows.groupBy("matrix_name").agg(F.count(F.lit(1)).alias("n_rows"),
                                               F.sum("_n").cast("bigint").alias("n_cells"))
    cols = cells.select("matrix_name", "col_id").distinct().groupBy("matrix_name").agg(
        F.count(F.lit(1)).alias("n_cols"))
    return per_rows.join(cols, "matrix_name").select("matrix_name", "n_rows", "n_cols", "n_cells")


def multiply(cells: DataFrame, pairs: DataFrame) -> DataFrame:
    """``(left_name, right_name, row_id, col_id, val)``: the product of each pair of matrices.

    ``cells`` has numeric values; repeated cells add up.  ``pairs`` names the matrices to
    multiply.  A cell of the product is there if any of its terms is, even if they sum to 0.
    """
    cells = cells.groupBy("matrix_name", "row_id", "col_id").agg(F.sum("val").alias("val"))
    left = pairs.join(cells.select(F.col("matrix_name").alias("left_name"), "row_id", F.col("col_id").alias("inner_id"),
                                   F.col("val").alias("left_val")), "left_name")
    right = pairs.join(cells.select(F.col("matrix_name").alias("right_name"), F.col("row_id").alias("inner_id"), "col_id",
                                    F.col("val").alias("right_val")), "right_name")
    return (left.join(right, ["left_name", "right_name", "inner_id"])
            .groupBy("left_name", "right_name", "row_id", "col_id")
            .agg(F.sum(F.col("left_val") * F.col("right_val")).alias("val")))
